"""Analytics over telemetry ingested from a fleet of database servers."""

__version__ = "0.1.0"
