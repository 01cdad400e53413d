"""Tests for per-source target sizes and document resampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from barloom.llm import queries
from barloom.llm.mixing import (
    sample_copy_counts,
    resample_documents,
    compute_source_targets,
)
from tests.llm.corpora import random_text, table, with_conflicting_columns

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 100, "é": 600, "￿": 0, "😀": 190, None: 100}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    targets = compute_source_targets(
        table(spark, rows, SOURCE_DOCUMENT_SCHEMA), (5, 2, 1), 1.5, max_repeats=2
    )
    assert {
        row.source: (row.source_size, row.weight, row.target)
        for row in targets.collect()
    } == {
        "B": (10, 5, 20),
        "a": (100, 2, 200),
        "é": (600, 1, 700),
        "￿": (0, 5, 0),
        "😀": (190, 2, 380),
        None: (100, 1, 200),
    }


def test_weights_cycle_in_source_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    documents = session.range(500).select(
        F.format_string("s%03d", "id").alias("source")
    )
    targets = (
        compute_source_targets(documents, (5, 2, 1), size=F.lit(1))
        .orderBy("source")
        .collect()
    )
    assert [row.weight for row in targets] == ([5, 2, 1] * 200)[:500]


def test_copy_counts_are_floor_or_ceil_of_rate_and_independent_of_partitioning(spark):
    rows = [(doc_id, "two words", "abc"[doc_id % 3]) for doc_id in range(6000)]
    documents = table(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    targets = compute_source_targets(documents, {"a": 9, "b": 1})
    copy_counts = Counter(
        row.doc_id for row in resample_documents(documents, targets).collect()
    )
    for source_index, rate in enumerate([2.7, 0.3, 0]):
        source_counts = [copy_counts[doc_id] for doc_id in range(source_index, 6000, 3)]
        assert set(source_counts) <= {int(rate), int(rate) + 1}
        assert sum(source_counts) / 2000 == pytest.approx(rate, abs=0.04)
    repartitioned = sample_copy_counts(documents.repartition(5), targets).where(
        "copies > 0"
    )
    assert dict(repartitioned.select("doc_id", "copies").collect()) == copy_counts


def test_upsamples_edge_case_rows_unchanged(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x", None),
        (3, random_text(200_000, 0), "a"),
    ]
    rows += [(4, "y", "b")] * 2
    documents = with_conflicting_columns(
        table(spark, [*rows, (5, " \t", "blank")], SOURCE_DOCUMENT_SCHEMA)
    )
    mixed = resample_documents(
        documents, compute_source_targets(documents, [1], total_ratio=9, max_repeats=2)
    )
    assert Counter(mixed.collect()) == Counter(documents.collect()[:-1] * 2)


def test_empty_table(spark):
    documents = table(spark, [], SOURCE_DOCUMENT_SCHEMA)
    assert (
        resample_documents(
            documents, compute_source_targets(documents, (5, 2, 1))
        ).count()
        == 0
    )


def test_sample_mix_approximates_total_target_size(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir).toPandas()
    expected_total = 1.5 * result["size"].sum()
    assert result.groupby("source").target.first().sum() == pytest.approx(
        expected_total
    )
    assert result.taken.sum() == pytest.approx(expected_total, rel=0.05)
    assert (result.taken <= 2 * result["size"]).all()
