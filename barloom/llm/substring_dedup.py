"""Remove passages duplicated from earlier documents, using sharded Aho-Corasick automata.

Matching every document against every shard would be quadratic in corpus size. Instead, each
document is split into segments (see ``phrases``) that are partitioned by anchor, so a segment
goes only to the one shard that can contain its passages.

1. Scan all documents once to extract anchors. Segments whose anchor occurs in only one document
   are filtered out before any of their text is shuffled.
2. Extract the text of the remaining segments and deduplicate it, so many copies become one row.
3. In each shard, verify the repeated passages word by word, compile them into an automaton, and
   match the shard's segments against it.
4. Join the matches back to the documents.

A common phrase can be the anchor of a very large number of distinct segments. To keep shard sizes
bounded, the segments of such a hot anchor (flagged ``crowded``) are exploded into windows, which
are sharded individually.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import hash_bucket, checkpoint, unique_column_name, with_lookup
from barloom.llm.phrases import locate_passages, split_anchored_segments, remove_spans
from barloom.llm.words import to_utf8_bytes
from barloom.operators.skew import join_aggregate
from barloom.session import register_pickle_by_value
from barloom.storage import discard

register_pickle_by_value(__name__)

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_DOCUMENT_BATCH_SIZE = 256


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    shard_size: int = 1024,
    count_as: str = "n_removed",
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each row's ``text``.

    The remaining words keep their spacing. Null texts and texts with nothing to remove are
    unchanged. The number of words removed is written to the ``count_as`` column, replacing it if
    it exists. All rows and all other columns are preserved.
    """

    @F.arrow_udf("struct<text: binary, n_removed: long>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            (
                remove_spans(text.as_py(), doc_spans.as_py())
                if doc_spans.is_valid
                else (None, 0)
            )
            for text, doc_spans in zip(texts, spans, strict=True)
        ]
        return pa.array(
            results, pa.struct({"text": pa.binary(), "n_removed": pa.int64()})
        )

    def build_result_column(entry: Column) -> dict[str, Column]:
        # Spark would re-evaluate a deterministic UDF for any filter on its result.
        nondeterministic_udf = remove_spans_udf.asNondeterministic()
        return {
            result_col: nondeterministic_udf(
                F.when(entry.isNotNull(), to_utf8_bytes(F.col("text"))), entry["spans"]
            )
        }

    result_col = unique_column_name(documents, f"{count_as}_and_text")
    spans = find_repeated_spans(documents, window, shard_size)
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    return (
        with_lookup(documents, spans, join_keys, build_result_column)
        .withColumn(
            "text", F.coalesce(F.col(result_col)["text"].cast("string"), "text")
        )
        .withColumn(count_as, F.col(result_col)["n_removed"])
        .drop(result_col)
    )


def find_repeated_spans(
    documents: DataFrame, window: int = 50, shard_size: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``spans`` for each document that repeats earlier text.

    The spans, which may overlap, cover exactly the runs of ``window`` words that also occur in a
    document with a smaller id. Each has ``start`` and ``end`` word offsets, and the smallest such
    id as its ``origin``. Repeats within a document, or between rows with the same id, don't count.
    Rows with a null id are ignored. Each shard contains about ``shard_size`` segments.
    """
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        to_utf8_bytes(F.col("text")).alias("text"),
    )
    anchors = checkpoint(_extract_anchors(texts, window), "anchors")
    segments = checkpoint(
        _extract_segment_texts(texts, _find_shared_segments(anchors, shard_size)),
        "stretches",
    )
    discard(anchors)
    shard_inputs = checkpoint(_build_shard_inputs(segments, window), "pieces")

    def to_document_span(span: Column) -> Column:
        doc_offsets = [
            (F.col("start") + span[field]).alias(field) for field in ("start", "end")
        ]
        return F.struct(*doc_offsets, span["origin"].alias("origin"))

    segment_positions = segments.select(
        *_DOCUMENT_KEY, "start", _digest("text").alias("wording")
    )
    duplicate_spans = F.filter("spans", lambda span: span["origin"] < F.col("doc_id"))
    spans = (
        join_aggregate(
            segment_positions,
            _match_segment_spans(shard_inputs, window, shard_size),
            ["wording"],
        )
        .filter(F.size(duplicate_spans) > 0)
        .groupBy(_DOCUMENT_KEY)
        .agg(
            F.flatten(
                F.collect_set(F.transform(duplicate_spans, to_document_span))
            ).alias("spans")
        )
    )
    spans = checkpoint(spans, "spans")
    discard(segments, shard_inputs)
    return spans


def _extract_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return the anchor and word offsets of every segment in every document."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            segments = [
                split_anchored_segments(text.as_py(), window) for text in batch["text"]
            ]
            row_indices = np.repeat(
                np.arange(len(segments)),
                [doc_segments.shape[1] for doc_segments in segments],
            )
            yield pa.record_batch(
                [
                    *batch.select(_DOCUMENT_KEY).take(row_indices).columns,
                    *np.hstack(segments),
                ],
                [*_DOCUMENT_KEY, "anchor", "start", "end"],
            )

    return texts.mapInArrow(
        extract_anchors,
        "doc_id long, text_hash long, anchor long, start long, end long",
    )


def _find_shared_segments(anchors: DataFrame, shard_size: int) -> DataFrame:
    """Collect into ``stretches`` each document's segments whose anchor another document shares."""
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(
            (F.min("doc_id") < F.max("doc_id")).alias("recurs"),
            (F.count("*") > shard_size).alias("crowded"),
        )
        .filter("recurs")
    )
    return (
        join_aggregate(anchors, shared_anchors, ["anchor"])
        .groupBy(_DOCUMENT_KEY)
        .agg(
            F.collect_set(F.struct("anchor", "crowded", "start", "end")).alias(
                "stretches"
            )
        )
    )


def _extract_segment_texts(texts: DataFrame, shared_segments: DataFrame) -> DataFrame:
    """Return one row per segment in ``shared_segments``, with its words as ``text``."""

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            segment_texts = []
            for text, segments in zip(batch["text"], batch["stretches"], strict=True):
                words = text.as_py().split()
                bounds = (
                    segments.values.field(field).to_numpy()
                    for field in ("start", "end")
                )
                segment_texts += [
                    b" ".join(words[start:end]) for start, end in zip(*bounds)
                ]
            row_indices = np.repeat(
                np.arange(len(batch)), batch["stretches"].value_lengths()
            )
            yield pa.record_batch(
                [
                    *batch.select(_DOCUMENT_KEY).take(row_indices).columns,
                    *batch["stretches"].flatten().flatten(),
                    pa.array(segment_texts, pa.binary()).view(pa.string()),
                ],
                [*_DOCUMENT_KEY, "anchor", "crowded", "start", "end", "text"],
            )

    return texts.join(
        shared_segments.repartition("text_hash"), _DOCUMENT_KEY
    ).mapInArrow(
        extract_texts,
        "doc_id long, text_hash long, anchor long, crowded boolean, start long, end long, "
        "text string",
    )


def _build_shard_inputs(segments: DataFrame, window: int) -> DataFrame:
    """Deduplicate segments and explode those with a hot anchor into individual windows."""
    is_hot_anchor = F.col("crowded")
    words = F.split("text", " ")
    offsets = F.sequence(
        F.lit(0), F.when(is_hot_anchor, F.size(words) - window).otherwise(0)
    )
    window_text = F.array_join(F.slice(words, F.col("offset") + 1, window), " ")
    return (
        segments.groupBy("anchor", "crowded", "text")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .withColumn("wording", _digest("text"))
        .withColumn("offset", F.explode(offsets))
        .withColumn("text", F.when(is_hot_anchor, window_text).otherwise(F.col("text")))
        .withColumns(
            {
                "piece": F.when(is_hot_anchor, _digest("text")).otherwise(
                    F.col("wording")
                ),
                "anchor": F.when(is_hot_anchor, F.xxhash64("text")).otherwise(
                    F.col("anchor")
                ),
            }
        )
    )


def _match_segment_spans(
    shard_inputs: DataFrame, window: int, shard_size: int
) -> DataFrame:
    """Return the matched ``spans`` of each distinct segment, keyed by text digest (``wording``)."""
    windows = (
        shard_inputs.filter("crowded")
        .groupBy("anchor", "piece", "text")
        .agg(F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc"))
    )
    matches = (
        windows.union(shard_inputs.filter(~F.col("crowded")).select(windows.columns))
        .withColumn("shard", hash_bucket("anchor", shard_inputs.count(), shard_size))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: locate_passages(shard, window),
            "piece binary, start long, end long, origin long",
        )
    )
    segment_offsets = [
        (F.col("offset") + F.col(field)).alias(field) for field in ("start", "end")
    ]
    return (
        shard_inputs.select("piece", "wording", "offset")
        .join(matches, "piece")
        .groupBy("wording")
        .agg(F.collect_set(F.struct(*segment_offsets, "origin")).alias("spans"))
    )


def _digest(text_col: str) -> Column:
    return F.substring(F.unhex(F.sha2(text_col, 256)), 1, 16)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
            yield batch.slice(start, _DOCUMENT_BATCH_SIZE)
