"""Multi-athlete training analytics on Apache Spark: loads, marts, studies and forecasts."""

__version__ = "0.1.0"
