"""Retail demand, stock and pricing analytics on Apache Spark."""

__version__ = "0.1.0"
