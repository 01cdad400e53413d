"""A Spark session tuned for the jobs. Results never depend on these settings."""

import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by a hot symbol, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small load that touches many partitions should not write all its files in one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Unlike the default INT96, this type has the statistics needed for time filter pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording a Python call site costs several calls into the JVM for every expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or stream reuses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, each stream would recompile the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, ``spark-submit`` decides where it runs."""
    builder = SparkSession.builder.appName("barloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def register_pickle_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so its functions are serialized with the tasks.

    Executors then need only pandas and NumPy installed, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
