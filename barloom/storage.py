"""Paths on the cluster's shared storage, and scratch space for intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from copy import copy
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class StoragePath:
    """A path on any Hadoop-compatible file system, accessed with Spark's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = str(location).rstrip("/")
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        child = copy(self)
        child._location = f"{self._location}/{name}"
        return child

    @property
    def _path(self) -> JavaObject:
        return self._hadoop_path(self._location)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically in any process."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self}")

    def touch(self) -> None:
        self._files.create(self._path).close()

    def move_to(self, target: StoragePath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")


class OwnedFolder(StoragePath):
    """A uniquely named directory created by this run. A run may delete only directories it owns."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)


class ScratchFolder(OwnedFolder):
    """A temporary directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent, label)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._files.cancelDeleteOnExit(self._path)


_scratch_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Create an empty scratch directory that all executors can access.

    It is created under ``spark.checkpoint.dir`` or, if that is unset, ``spark.sql.warehouse.dir``.
    """
    scratch_dir = ScratchFolder(spark, _scratch_root(spark), label)
    if (scoped_dirs := _scratch_scope.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch directories created inside the block when it exits."""
    scoped_dirs: list[ScratchFolder] = []
    token = _scratch_scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


def materialize(
    df: DataFrame, label: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and return a DataFrame that reads it back.

    Unlike a cache, the result truncates lineage, survives executor loss, and gives later joins
    accurate size statistics. It is bound to the ``reader`` session, by default that of ``df``.
    """
    spark = reader or df.sparkSession
    scratch_dir = scratch_folder(spark, label)
    df.write.parquet(f"{scratch_dir}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _materialized[materialized_df] = scratch_dir
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing results of ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _materialized.pop(df).remove()


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    fallback = (
        StoragePath(spark, spark.conf.get("spark.sql.warehouse.dir")) / "_scratch"
    )
    if fallback.uri().startswith("file:") and not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return str(fallback)
