"""Data sources and sinks: landing tables, stored tables and output files."""
