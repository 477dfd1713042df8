"""Flattening business-review exports into a star schema, on Spark."""

__version__ = "0.1.0"
