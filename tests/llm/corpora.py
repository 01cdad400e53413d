"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"

# The operators' intermediate column names, in varying case, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "entry identity Copies count text_hash fingerprint root group shard start spans anchor score "
    "quality statistics size weight node address norm rank a.b"
).split()


def table(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a DataFrame from rows, coalesced to at most three partitions."""
    names = [field.split()[0] for field in schema.split(", ")]
    arrow_table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(names)}
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(3)


def embeddings(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "vec_id long, embedding array<double>")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def random_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
