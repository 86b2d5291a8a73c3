"""Weather-station streams, storage and poultry analytics on Apache Spark."""

__version__ = "0.2.0"
