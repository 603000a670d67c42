"""Change data capture on Spark: capture, transport, ingestion and table maintenance."""

__version__ = "0.1.0"
