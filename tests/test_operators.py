"""Test operators against brute-force results, with low thresholds to exercise large-data paths."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from barloom.operators import bars, conform, pairing, versions
from barloom.operators.components import connected_components
from barloom.operators.intervals import covered_hour_intervals
from barloom.operators.median import group_with_median
from barloom.operators.neighbours import nearest_neighbours
from barloom.sources.tables import ASSET_HOURLY, EQUITY_DAILY, SYMBOL_PAIRS
from tests.builders import (
    HOUR,
    bar,
    equity_daily_bar,
    make_dataframe,
    instant,
    pair,
    records,
)
from tests.compare import assert_same_rows


def test_conform_orders_casts_and_drops_columns(spark):
    df = make_dataframe(
        spark, {"extra": "string", "b": "string", "a": "bigint"}, [("x", "1.5", 2)]
    )
    assert records(conform.conform_schema(df, {"a": "double", "b": "double"})) == [
        (2.0, 1.5)
    ]
    with pytest.raises(AnalysisException):
        conform.conform_schema(df, {"missing": "double"})
    with pytest.raises(Exception, match="extra must be double, not x"):
        conform.conform_schema(df, {"extra": "double"}).collect()


def test_union_batches_matches_columns_by_name_and_keeps_duplicates(spark):
    df = make_dataframe(spark, {"a": "bigint", "b": "bigint"}, [(1, 2)])
    assert records(conform.union_batches(df, df.select("b", "a"))) == [(1, 2), (1, 2)]
    assert conform.union_batches().isEmpty()
    assert conform.union_batches(schema="a long").columns == ["a"]


def test_order_by_time_sorts_repeated_dst_hours_chronologically(spark):
    times = [instant("2024-11-03 00:00") + n * HOUR for n in range(4)]
    expected = [
        bar(t, symbol, trades=n) for symbol in "AB" for n, t in enumerate(times)
    ]
    df = bars.order_by_time(
        make_dataframe(spark, ASSET_HOURLY, expected[::-1]), "open_time_utc"
    )
    assert df.toArrow().to_pylist() == expected


def test_current_bars_keeps_latest_version_even_with_nulls(spark):
    old = bar("2024-01-02 10:00", loaded="2024-01-03", close=1.0)
    new = bar("2024-01-02 10:00", loaded="2024-01-04", close=None, coin="renamed")
    df = versions.current_bars(make_dataframe(spark, ASSET_HOURLY, [new, old, new]))
    assert df.toArrow().to_pylist() == [new]


def test_equity_deduplication_prefers_highest_volume_then_highest_close(spark):
    rows = [
        equity_daily_bar("2024-01-02", volume=v, close=c)
        for v, c in [(5, 9.0), (7, None), (7, 1.0)]
    ]
    deduplicated = versions.deduplicate_equity_bars(
        make_dataframe(spark, EQUITY_DAILY, rows), "date_local"
    )
    assert records(deduplicated, "volume", "close") == [(7, 1.0)]


def test_pairs_are_broadcast_only_within_size_threshold(spark):
    hourly = make_dataframe(
        spark, ASSET_HOURLY, [bar("2024-01-02", symbol) for symbol in ("AAA", "BBB")]
    )
    pairs = make_dataframe(spark, SYMBOL_PAIRS, [pair(), pair(), pair(None)])
    assert records(pairing.prefilter_paired_markets(hourly, pairs), "symbol") == [
        ("AAA",)
    ]
    assert pairing.prefilter_paired_markets(hourly, pairs, broadcast_bytes=10) is hourly


def test_covered_hour_intervals_match_hours_with_data(spark):
    rng = random.Random(1)
    hours = {*range(-70, 130), *rng.sample(range(130, 900), 400)}
    start = instant("1970-01-01 00:00Z")
    rows = [
        bar(start + h * HOUR + timedelta(minutes=m)) for h in hours for m in (0, 59)
    ]
    intervals = records(
        covered_hour_intervals(make_dataframe(spark, ASSET_HOURLY, rows)),
        "first_hour",
        "last_hour",
    )
    assert [
        hour for first, last in intervals for hour in range(first, last + 1)
    ] == sorted(hours)


@pytest.mark.parametrize("values_per_task", [1000, 10**6])
def test_median_is_exact_for_any_group_size_and_distribution(spark, values_per_task):
    rng = np.random.default_rng(5)
    groups = {
        "two passes": rng.standard_cauchy(150_000),
        "odd": rng.normal(size=20_001),
        "gap in the middle": np.r_[rng.random(5000), 1e9 + rng.random(5000)],
        "tied middle": np.r_[np.zeros(9000), rng.normal(size=9000)],
        "tied lower half": np.r_[np.zeros(5000), 1 + rng.random(5000)],
        "tied upper half": np.r_[np.full(5000, 2.0), rng.random(5000)],
        "constant": np.full(3000, 7.0),
        "just too large": rng.random(1002),
        "small": np.array([4.0, 1.0]),
    }
    pdf = pd.concat(
        pd.DataFrame({"key": key, "value": values}) for key, values in groups.items()
    )
    df = spark.createDataFrame(pdf).repartition(7)
    result = group_with_median(
        df, ["key"], "value", "median", F.max("value"), values_per_task=values_per_task
    )
    assert records(result) == sorted(
        (key, max(values), statistics.median(values)) for key, values in groups.items()
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(2500, leaf) for leaf in range(2000, 2100)],
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]

    components = defaultdict(set)
    for left, right in edges:
        merged = components[left] | components[right] | {left, right}
        components.update(dict.fromkeys(merged, merged))
    result = connected_components(
        make_dataframe(spark, {"a": "bigint", "b": "bigint"}, edges + [(9999, 9999)])
    )
    assert records(result) == sorted(
        (n, min(c)) for n, c in components.items() if n != min(c)
    )


def test_neighbour_search_handles_large_cluster_of_near_duplicates(spark):
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(30, 40))
    vectors = centroids[rng.integers(30, size=1500)] + rng.normal(size=(1500, 40)) * 0.7
    vectors[:500] = vectors[0] + rng.normal(size=(500, 40)) * 0.01
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.r_[np.zeros(500, int), np.arange(1, 1001)]
    df = spark.createDataFrame(
        [
            (str(n), [str(labels[n])], list(range(-5, 35)), vectors[n].tolist())
            for n in range(1500)
        ],
        "id string, labels array<string>, dimensions array<int>, values array<double>",
    )
    result = nearest_neighbours(df, 5, block_size=64).rows.toPandas()

    masked_similarity = np.where(labels[:, None] == labels, 0, vectors @ vectors.T)
    expected = masked_similarity[
        result["id"].astype(int), result["neighbour"].astype(int)
    ]
    assert result["similarity"].to_numpy() == pytest.approx(expected)
    assert result.groupby("id")["neighbour"].nunique().eq(5).sum() == 1500
    assert result["similarity"].sum() >= 0.93 * np.sort(masked_similarity)[:, -5:].sum()


@pytest.mark.parametrize(("dimensions", "share"), [(6, 0.1), (24, 0.6)])
def test_neighbour_search_prunes_candidates_for_random_vectors(
    spark, dimensions, share
):
    vectors = np.random.default_rng(3).normal(size=(3000, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(
        [
            (str(n), [str(n)], [*range(dimensions)], row)
            for n, row in enumerate(vectors.tolist())
        ],
        "id string, labels array<string>, dimensions array<int>, values array<double>",
    )
    result = nearest_neighbours(df, 5, block_size=64)
    exact_top_k_sum = np.sort(vectors @ vectors.T)[:, -6:-1].sum()
    assert result.rows.toPandas()["similarity"].sum() >= 0.93 * exact_top_k_sum
    assert result.candidates <= share * len(vectors)


@pytest.mark.parametrize(
    "other", [[("a", 1.0001)], [("a", None)], [("A", 1.0)], [("a", 1.0)] * 2]
)
def test_assert_same_rows_detects_small_differences(spark, other):
    schema = {"key": "string", "value": "double"}
    with pytest.raises(AssertionError):
        assert_same_rows(
            make_dataframe(spark, schema, [("a", 1.0)]),
            make_dataframe(spark, schema, other),
        )
