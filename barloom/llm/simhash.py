"""Near-duplicate documents by SimHash (Charikar, 2002), compared exactly, tile against tile.

A tile is a bounded batch of distinct fingerprints with one population count. Two tiles are
compared in full, by exclusive-or and bit counts, unless their population counts differ by more
than the radius: then none of their fingerprints can be near each other.

That alone spares only a constant share of the work. So the fingerprints are first dealt into
shards, once for each of ``radius + 1`` bands of bits, and tiles meet only within their shard.
Near fingerprints agree on at least one band, so no link is lost.
"""

from collections.abc import Iterator
from itertools import batched, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barloom.llm.frames import hash_bucket, checkpoint, unique_column_name, salt_groups
from barloom.llm.words import to_utf8_bytes
from barloom.operators.components import connected_components
from barloom.operators.skew import join_aggregate
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_TILE_KEY = ["shard", "population", "part"]


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """A text's 64-bit fingerprint: the bits that over half of its shingles' XXH64 hashes have.

    A to Z are lower-cased, and a repeated shingle counts each time. A text with fewer words is
    one shingle. A null text, or one without words, has the fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprints(to_utf8_bytes(text))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """For every row, repeats included: ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are linked if at most ``radius`` bits differ. The component is the smallest id
    that links lead to, the row's own included; it is null only if all those ids are.
    """
    members = _assign_components(
        documents.select("doc_id", "text"), shingle_words, radius
    )
    leaders = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = join_aggregate(members, leaders, ["root"])
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Exactly one row, unchanged, of each component: one with the smallest id, null last.

    Among rows with that id, a hash of all their columns decides, so the choice doesn't depend on
    the order of the input. All texts without words, null included, form one component.
    """
    keepers = (
        _assign_components(documents, shingle_words, radius)
        .groupBy("root")
        .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_hash")).alias("first"))
    )
    # One plain key lets the join use the shuffle that merges repeated rows, so texts move once.
    key = unique_column_name(documents, "identity")
    identities = keepers.select(
        F.concat_ws("/", "first.doc_id", "first.row_hash").alias(key)
    )
    return (
        documents.withColumn(key, F.concat_ws("/", "doc_id", _row_hash()))
        .dropDuplicates([key])
        .join(identities, key, "left_semi")
        .drop(key)
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = 8192, tile_size: int = 1024
) -> DataFrame:
    """Links ``(one, other)`` that connect all values of ``fingerprint`` within ``radius`` bits.

    Each tile pair reports a spanning forest instead of all its close pairs. A crowded shard
    just has more tiles, and its tile pairs are spread over the cluster.
    """
    distinct = checkpoint(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    count = distinct.count()
    value = F.col("fingerprint")
    shards = [
        hash_bucket(value.bitwiseAND(mask), count, shard_size) * (radius + 1) + band
        for band, mask in enumerate(_band_masks(radius + 1))
    ]
    dealt = distinct.select(
        value,
        F.explode(F.array(*shards)).alias("shard"),
        F.bit_count(value).alias("population"),
    )
    tiles = salt_groups(dealt, ["shard", "population"], "fingerprint", tile_size)
    tiles = checkpoint(
        tiles.groupBy(_TILE_KEY).agg(F.collect_list(value).alias("hosts")), "tiles"
    )

    within_reach = F.sequence("population", F.col("population") + radius)
    tile_pairs = (
        tiles.select(
            F.struct(_TILE_KEY).alias("home"),
            F.col("hosts").alias("visitors"),
            "shard",
            F.explode(within_reach).alias("population"),
        )
        .join(tiles.select(_TILE_KEY), ["shard", "population"])
        .filter(F.col("home") <= F.struct(_TILE_KEY))
        .join(tiles, _TILE_KEY)
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.empty((2, 0), np.int64)]
            for pair in zip(*batch.columns, strict=True):
                visitors, hosts = (tile.values.to_numpy() for tile in pair)
                distances = np.bitwise_count(
                    (visitors[:, None] ^ hosts).view(np.uint64)
                )
                rows, columns = np.nonzero(distances <= radius)
                links.append(
                    _spanning_forest(np.array([visitors[rows], hosts[columns]]))
                )
            yield pa.record_batch(list(np.hstack(links)), ["one", "other"])

    return tile_pairs.select("visitors", "hosts").mapInArrow(
        compare, "one long, other long"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Each row's id, hash and fingerprint, and the fingerprint at its component's root."""
    prints = documents.select(
        "doc_id",
        _row_hash().alias("row_hash"),
        simhash(F.col("text"), shingle_words).alias("fingerprint"),
    )
    prints = checkpoint(prints, "fingerprints")
    roots = connected_components(find_hamming_edges(prints, radius)).toDF(
        "fingerprint", "root"
    )
    return prints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _row_hash() -> Column:
    # Maps can be hashed only as text.
    return F.xxhash64("text", F.struct("*").dropFields("text").cast("string"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, skip, None) for skip in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    votes, shingles = np.zeros(64, np.int64), 0
    for chunk in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.fromiter(chunk, np.uint64, len(chunk)).view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        shingles += len(chunk)
    return np.packbits(2 * votes > shingles).view(np.int64).item()


def _band_masks(bands: int) -> list[int]:
    """Signed 64-bit masks of nearly equal width that together cover every bit once."""
    bounds = (64 * band // bands for band in range(bands + 1))
    masks = [2**high - 2**low for low, high in pairwise(bounds)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _spanning_forest(links: np.ndarray) -> np.ndarray:
    """Replace links, given as two rows, by one from each node to the least of its component."""
    nodes, ends = np.unique(links, return_inverse=True)
    least = np.arange(len(nodes))
    while np.not_equal(*(labels := least[ends.reshape(links.shape)])).any():
        np.minimum.at(least, labels.max(axis=0), labels.min(axis=0))
        least = least[least]
    return np.array([nodes, nodes[least]])[:, nodes != nodes[least]]
