"""Streaming jobs that keep history and state tables up to date as sample files arrive."""
