"""Settings for building the training corpus, shared by the queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.boosting import BoostedTrees
from barloom.llm.mixing import compute_source_targets
from barloom.llm.packing import pack_documents
from barloom.llm.quality import train_classifier
from barloom.operators.skew import repartition_if_needed

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
PASSAGE_WORDS = 50

SOURCE_WEIGHTS = (5, 2, 1)
MIX_RATIO = 1.5
MAX_REPEATS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 4096

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of expensive-to-process rows, with enough partitions to use the full cluster."""
    return repartition_if_needed(read_table(spark, data_dir, name))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set reserved for classifier evaluation."""
    return (F.crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def quality_classifier(documents: DataFrame, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on a dataset's labels, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_classifier(documents, labels.filter(~is_held_out(F.col("doc_id"))))


def compute_mix_targets(documents: DataFrame) -> DataFrame:
    return compute_source_targets(documents, SOURCE_WEIGHTS, MIX_RATIO, MAX_REPEATS)


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences and add a checksum of each chunk's token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(
        documents, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_TOKENS
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_length",
        "ids",
    )
