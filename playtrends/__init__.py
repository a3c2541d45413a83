"""Spark pipelines for music play events: charts, first-year archives and table maintenance."""

__version__ = "0.1.0"
