"""The landing zone, where fetchers write vendor responses as JSON Lines, one per line."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators.skew import repartition_if_needed
from barloom.sources.tables import ddl
from barloom.storage import StoragePath

# Payloads may be malformed, but we control the envelope, so a truncated line fails the job.
_READ_OPTIONS = {"mode": "FAILFAST", "recursiveFileLookup": "true", "timeZone": "UTC"}
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Gzip files are not splittable, so cap the number of records per file.
COMPRESSED_JSON = {
    **JSON_WRITE_OPTIONS,
    "compression": "gzip",
    "maxRecordsPerFile": "500",
}


@dataclass(frozen=True)
class Feed:
    """The envelope schema and payload parser for one type of vendor response.

    ``parser`` adds ``records``, ``record_count``, and a rejection ``reason`` that is null for
    valid responses. ``contents`` declares the types of ``records`` and of any metadata columns
    that a load uses to decide whether to read the records.
    """

    name: str
    columns: Mapping[str, str]
    id_column: str
    subject_column: str
    parser: Callable[[DataFrame], DataFrame]
    contents: Mapping[str, str]

    @property
    def parsed_columns(self) -> dict[str, str]:
        return {**self.contents, "record_count": "bigint", "reason": "string"}

    def parse(self, responses: DataFrame) -> DataFrame:
        """Add ``records`` and ``record_count`` to valid responses, and ``reason`` to the rest."""
        # Parsing costs far more per byte than reading; don't let a few large files cap parallelism.
        responses = repartition_if_needed(responses, self.id_column)

        null_checks = [F.isnull(name) for name in self.columns if name != "payload"]
        reason = F.when(F.greatest(*null_checks), "incomplete envelope").otherwise(
            F.col("reason")
        )
        parsed_df = self.parser(responses).withColumn("reason", reason)

        is_valid = F.col("reason").isNull()
        parse_result = F.struct(
            *[F.when(is_valid, F.col(name)).alias(name) for name in self.contents],
            F.when(is_valid, F.col("record_count").cast("long")).alias("record_count"),
            "reason",
        )
        # Emit these columns from a generator. Otherwise predicate pushdown would copy the whole
        # parse expression into every filter on them.
        return parsed_df.select(*responses.columns, F.inline(F.array(parse_result)))


class Landing:
    """A landing directory with one subdirectory per feed, each read recursively.

    Reads both plain and gzipped files. With ``compress``, new files are written gzipped.
    """

    def __init__(self, spark: SparkSession, root: str, compress: bool = False):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self._write_options = COMPRESSED_JSON if compress else JSON_WRITE_OPTIONS

    def folder(self, feed: Feed) -> StoragePath:
        return self.root / feed.name

    def read(self, feed: Feed) -> DataFrame:
        """Read all landed responses for a feed."""
        reader = self.spark.read.schema(ddl(feed.columns)).options(**_READ_OPTIONS)
        return reader.json(str(self.folder(feed)))

    def read_new(
        self, feed: Feed, ingested_files: DataFrame | None
    ) -> DataFrame | None:
        """Read responses from files not in ``ingested_files``, adding a ``file`` path column.

        Ingested files are listed but never opened. Return ``None`` if ``ingested_files`` is given
        and covers every file.
        """
        file_path = F.col("_metadata.file_path").alias("file")
        responses = self.read(feed).select("*", file_path)
        if ingested_files is None:
            return responses
        file_reader = self.spark.read.format("binaryFile").options(**_READ_OPTIONS)
        files_df = file_reader.load(str(self.folder(feed))).select(file_path)
        new_files = [
            row.file
            for row in files_df.join(
                ingested_files.distinct(), "file", "left_anti"
            ).collect()
        ]
        return responses.filter(F.col("file").isin(new_files)) if new_files else None

    def read_stream(
        self, feed: Feed, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a feed's responses as a streaming DataFrame."""
        reader = self.spark.readStream.schema(ddl(feed.columns)).options(
            **_READ_OPTIONS
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.json(str(self.folder(feed)))

    def deliver(self, feed: Feed, responses: DataFrame) -> None:
        """Append responses to the feed's landing directory as new files."""
        writer = responses.select(*feed.columns).write.options(**self._write_options)
        writer.mode("append").json(str(self.folder(feed)))
