"""Batch and streaming analytics for text, sensor readings, catalogs and signed networks on Spark."""

__version__ = "0.1.0"
