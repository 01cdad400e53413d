"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target size divided by the total size of its documents. Each
document is emitted ``floor(rate)`` times, plus once more with probability equal to the fractional
part of the rate. Sampling is hash-based, so it is deterministic across reruns and task retries.

A source is never shuffled into a single task, and the table of sources stays distributed, so a
source can be anything from a whole crawl to one website.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import (
    checkpoint,
    deterministic_uniform,
    unique_column_name,
    with_lookup,
)
from barloom.llm.words import word_count

Weights = Mapping[str | None, float] | Sequence[float]


def compute_source_targets(
    documents: DataFrame,
    weights: Weights,
    total_ratio: float = 1.0,
    max_repeats: int = 4,
    size: Column | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``weight`` and ``target`` size in the mix.

    A budget of ``total_ratio`` times the corpus size is allocated to the sources by weight. Each
    target is capped at ``max_repeats`` times its source's size, and the excess is redistributed by
    weight. If all sources are capped, the mix is smaller than requested.

    ``weights`` maps sources to weights, defaulting to 0. If it is a sequence, the weights are
    assigned round-robin to the sources in code point order. Null counts as a source and sorts last.
    ``size`` is the document size expression, word count by default; null sizes count as 0.
    """
    size = word_count(F.col("text")) if size is None else size
    sources = documents.groupBy("source").agg(
        F.zeroifnull(F.sum(size)).alias("source_size")
    )
    sources = _with_weights(checkpoint(sources, "sources"), weights)
    max_target = F.col("source_size") * float(max_repeats)
    target_per_weight = _solve_target_per_weight(sources, total_ratio, max_target)
    return sources.withColumn(
        "target", F.least(max_target, F.col("weight") * target_per_weight)
    )


def sample_copy_counts(
    documents: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Add the source's ``source_size`` and ``target`` and a sampled ``copies`` count to each row.

    Existing columns with these names are replaced. A source with no size or no target gets zero
    copies. Sampling is keyed on ``doc_id``, or on ``text`` if the id is null, so duplicate rows get
    the same count.
    """
    return with_lookup(
        documents,
        targets,
        {"source": F.col("source")},
        lambda source: {
            "source_size": source["source_size"],
            "target": source["target"],
            "copies": _copy_count(source, seed),
        },
    )


def resample_documents(
    documents: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Emit each row unchanged, as many times as its count from ``sample_copy_counts``."""
    copies_col = unique_column_name(documents, "copies")
    with_counts = with_lookup(
        documents,
        targets,
        {"source": F.col("source")},
        lambda source: {copies_col: _copy_count(source, seed)},
    )
    return with_counts.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    ).drop(copies_col)


def _copy_count(source: Column, seed: int) -> Column:
    rate = F.zeroifnull(F.try_divide(source["target"], source["source_size"]))
    uniform_sample = deterministic_uniform(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
    )
    return (F.floor(rate) + (uniform_sample < rate % 1).cast("int")).cast("int")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    weight_array = F.lit([float(weight) for weight in weights])
    weight_index = (F.col("place") % len(weights)).cast("int")
    return (
        _with_source_index(sources)
        .withColumn("weight", weight_array[weight_index])
        .drop("place")
    )


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add a zero-based index in source order, collecting only one summary row per partition."""
    ordered = sources.orderBy(F.asc_nulls_last("source")).withColumns(
        {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
    )
    ordered = checkpoint(ordered, "ordered-sources")
    partition_stats = sorted(
        ordered.groupBy("part").agg(F.min("serial"), F.count("*")).collect()
    )
    row_offsets = accumulate(
        (num_rows for _, _, num_rows in partition_stats), initial=0
    )
    id_offsets = F.map_from_arrays(
        F.lit([partition_id for partition_id, _, _ in partition_stats]).cast(
            "array<int>"
        ),
        F.lit(
            [
                offset - min_id
                for (_, min_id, _), offset in zip(partition_stats, row_offsets)
            ]
        ).cast("array<long>"),
    )
    source_index = id_offsets[F.col("part")] + F.col("serial")
    return ordered.select(*sources.columns, source_index.alias("place"))


def _solve_target_per_weight(
    sources: DataFrame, total_ratio: float, max_target: Column
) -> float:
    """Find the target size per unit of weight by raising it until no more sources hit their cap."""
    budget = F.sum("source_size") * float(total_ratio)
    target_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * target_per_weight >= max_target
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            budget - F.sum(F.when(is_capped, max_target).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return target_per_weight
        target_per_weight = max(target_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped
