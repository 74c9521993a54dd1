"""Spark jobs that monitor sellers' listing uploads to a marketplace."""

__version__ = "0.1.0"
