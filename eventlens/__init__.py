"""Clickstream, web-log and sensor analytics on Apache Spark."""

__version__ = "0.1.0"
