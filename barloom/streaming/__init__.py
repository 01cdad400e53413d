"""Structured Streaming jobs that resume from a checkpoint, process all available data, and stop.

Bars can arrive weeks late and must not be dropped, so no watermark could safely evict entries
from Spark's state store, and it would grow as large as the history. These jobs keep their state
in the output table instead, and each micro-batch reads and rewrites only the affected partitions.
"""
