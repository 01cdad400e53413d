"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are randomly assigned to groups of a few megabytes, and each group is tokenized and
packed independently. This needs a single shuffle of the raw text, which is smaller than its token
ids. A document is split only if it exceeds the sequence capacity.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import hash_bucket
from barloom.llm.tokenizing import TOKEN_DTYPE, TextEncoder
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "padded_length long, ids binary"
)
# Per-row overhead added to the text size, so that a group of empty texts is also bounded.
_ROW_BYTES = 64
# Groups in the same task share its cache of tokenized words.
_GROUPS_PER_TASK = 16


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 4096,
    group_bytes: int = 2**22,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is encoded as its tokens followed by ``eos_id``, ``doc_tokens`` ids in total; null
    or empty text yields only ``eos_id``. A piece holds ``length`` tokens beginning at ``start``,
    stored in ``ids`` as little-endian uint32. It is placed at ``offset`` in sequence
    ``sequence_id``, with no gaps between pieces. A sequence's ``padded_length`` is ``capacity``, or
    its unpadded length if that is a power of two.

    All rows are packed, including duplicates and rows with a null id, and duplicates are
    distributed like any other rows. Columns other than ``doc_id`` and ``text`` are ignored. The
    output is deterministic for the same input and partitioning.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    row_bytes = F.zeroifnull(F.octet_length("text")) + _ROW_BYTES
    total_bytes = texts.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    num_groups = max(1, -(-total_bytes // group_bytes))
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        -(-num_groups // _GROUPS_PER_TASK), min(num_groups, parallelism)
    )
    encoder = TextEncoder(tokenizer_file)

    # Hash the row position so that duplicates spread across groups. Sorting first keeps the
    # assignment deterministic when a task is retried.
    position_hash = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    return (
        texts.sortWithinPartitions("doc_id", "text")
        .withColumn("group", hash_bucket(position_hash, total_bytes, group_bytes))
        .repartition(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, encoder, eos_id, capacity), _PIECE_SCHEMA
        )
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return each sequence's padded ``ids`` with the ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_bytes = (F.col("padded_length") * TOKEN_DTYPE.itemsize).cast("int")
    return (
        pieces.groupBy("sequence_id", "padded_length")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids,
                padded_bytes,
                F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def first_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Assign items, longest first, to the first bin that fits, and return their bins and offsets.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space
    in its subtree, so finding and updating a bin take logarithmic time. Items of equal length keep
    their input order.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for index, length in sorted(enumerate(lengths), key=lambda pair: -pair[1]):
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[index], offsets[index] = node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _pack_group(
    group: pa.Table, encoder: TextEncoder, eos_id: int, capacity: int
) -> pa.Table:
    group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    eos_bytes = np.array(eos_id, TOKEN_DTYPE).tobytes()
    bytes_per_token = TOKEN_DTYPE.itemsize
    piece_metadata, pieces = [], []
    for row_index, ids in enumerate(encoder.encode(group["text"].combine_chunks())):
        ids += eos_bytes
        num_tokens = len(ids) // bytes_per_token
        for start in range(0, num_tokens, capacity):
            piece_metadata.append(
                (row_index, start, min(capacity, num_tokens - start), num_tokens)
            )
            pieces.append(
                ids[start * bytes_per_token : (start + capacity) * bytes_per_token]
            )

    row_indices, starts, lengths, doc_tokens = np.array(piece_metadata, np.int64).T
    bins, offsets = np.array(first_fit_decreasing(lengths.tolist(), capacity), np.int64)
    seq_lengths = np.bincount(bins, lengths).astype(np.int64)[bins]
    return pa.table(
        {
            "doc_id": group["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens,
            "sequence_id": (group["group"][0].as_py() << 32) + bins,
            "offset": offsets,
            "padded_length": np.where(
                np.bitwise_count(seq_lengths) == 1, seq_lengths, capacity
            ),
            "ids": pa.array(pieces, pa.binary()),
        }
    ).take(np.lexsort([offsets, bins]))
