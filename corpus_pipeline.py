"""Five-stage pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the dataset directory. All but the last stage preserve the input columns, including
any extra ones. Every stage returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import recipe
from barloom.llm.frames import checkpoint, unique_column_name
from barloom.llm.mixing import resample_documents
from barloom.llm.quality import filter_by_quality
from barloom.llm.simhash import drop_near_duplicates
from barloom.llm.substring_dedup import remove_repeated_passages
from barloom.storage import discard


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the dataset's labels.

    Null text is treated as empty, and duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs, recipe.quality_classifier(docs, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate cluster.

    Exact duplicates share a cluster, as do all texts without words.
    """
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ID, and update ``n_chars``.

    Rows with all their words removed are dropped. Rows with nothing removed pass through
    unchanged, including duplicates and rows with no ID or text.
    """
    removed_count_column = unique_column_name(docs, "n_removed")
    is_unchanged = F.col(removed_count_column) == 0
    return (
        remove_repeated_passages(
            docs, recipe.PASSAGE_WORDS, count_as=removed_count_column
        )
        .filter(is_unchanged | (F.col("text") != ""))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .drop(removed_count_column)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source toward its target size, emitting each row up to twice with the same ID.

    Null is treated as a separate source. Sources without any words are excluded.
    """
    return resample_documents(docs, recipe.compute_mix_targets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per segment with its IDs.

    Duplicate rows are packed separately. Null or empty text yields only the end-of-document token.
    """
    return recipe.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, checkpointing each stage's output to Parquet."""
    docs = recipe.read_texts(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        stage_input = docs
        docs = checkpoint(stage(spark, docs, sf_dir), name)
        if stage_index:
            discard(stage_input)
    return docs
