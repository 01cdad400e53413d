"""Spark jobs for loading market price bars, building data marts and running analytics."""

__version__ = "0.1.0"
