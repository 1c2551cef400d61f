"""Anomaly and drift detection for factory sensor readings, on PySpark."""

__version__ = "0.1.0"
