"""Batch and streaming tag analytics for game catalogs, built on PySpark."""

__version__ = "0.1.0"
