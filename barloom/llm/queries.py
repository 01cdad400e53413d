"""Queries that run each operator with production settings on a dataset directory's full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import recipe
from barloom.llm.extraction import extract_main_text
from barloom.llm.graph_search import nearest_neighbours
from barloom.llm.licenses import scan_licenses
from barloom.llm.mixing import sample_copy_counts
from barloom.llm.quality import QUALITY_THRESHOLD, quality_score
from barloom.llm.recipe import read_table, read_texts
from barloom.llm.simhash import near_duplicate_groups
from barloom.llm.substring_dedup import remove_repeated_passages
from barloom.llm.top_k import top_k
from barloom.llm.url_filter import (
    extract_alias_links,
    apply_url_rules,
    create_rule_table,
)
from barloom.llm.words import word_count, split_words


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_texts(spark, data_dir, "documents")
    classifier = recipe.quality_classifier(documents, data_dir)
    return documents.select(
        "doc_id",
        recipe.is_held_out(F.col("doc_id")).alias("held_out"),
        quality_score(F.col("text"), classifier).alias("score"),
    ).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_texts(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, by a rule or via a blocked alias."""
    pages = read_table(spark, data_dir, "pages")
    verdicts = apply_url_rules(
        pages, create_rule_table(spark, recipe.URL_RULES), extract_alias_links(pages)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, and its source's target."""
    documents = read_texts(spark, data_dir, "documents")
    return (
        sample_copy_counts(documents, recipe.compute_mix_targets(documents))
        .withColumn("size", word_count(F.col("text")))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 5 approximate cosine nearest neighbours of every 50th embedding by graph search."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words substring deduplication removes from each document, and hash the rest."""
    documents = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    return (
        remove_repeated_passages(documents, recipe.PASSAGE_WORDS)
        .withColumn("kept", split_words(F.col("text")))
        .select(
            "doc_id",
            (F.size("kept") + F.col("n_removed")).alias("n_words"),
            "n_removed",
            F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares, with the position and text of every notice."""
    documents = read_table(spark, data_dir, "documents")
    return scan_licenses(documents).select("doc_id", "licenses", "findings")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 matches by quantized inner product for every 100th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0), k=10, scale=1024
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest document id in its near-duplicate group."""
    documents = read_texts(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        documents, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, and its checksum."""
    return recipe.pack_with_checksums(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )
