"""Bloom filters that exclude unmatched rows from a join's shuffle.

The other side's join keys are hashed into a fixed-size bitmap, which is broadcast. More keys only
raise the false positive rate; there are never false negatives.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_week
from barloom.functions.columns import ColumnOrName

# Maximum number of rows in a bitmap. Each row holds two longs.
BLOOM_FILTER_WORDS = 2**19


class BloomSplit(NamedTuple):
    """Rows split into possible matches (``candidates``) and definite non-matches (``rest``)."""

    candidates: DataFrame
    rest: DataFrame


def split_by_bloom_filter(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[ColumnOrName],
    num_words: int = BLOOM_FILTER_WORDS,
) -> BloomSplit:
    """Split ``df``, without shuffling it, by whether ``other_df`` may contain each row's ``keys``.

    The keys must have the same types on both sides. Null is treated as a regular key value.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words)).alias("sieve_word")
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = other_df.groupBy(word_index).agg(F.bit_or(bit).alias("sieve_bits"))
    joined = df.select("*", word_index).join(F.broadcast(bitmap), "sieve_word", "left")
    might_match = F.bit_get(F.zeroifnull("sieve_bits"), bit_index) == 1
    return BloomSplit(
        *[
            joined.filter(condition).select(*df.columns)
            for condition in (might_match, ~might_match)
        ]
    )


def split_bars_by_week_overlap(bars: DataFrame, other_bars: DataFrame) -> BloomSplit:
    """Split hourly bars by whether ``other_bars`` may contain the same symbol and week.

    Bars cover consecutive hours, so weekly keys saturate the filter far more slowly than bar keys.
    """
    return split_by_bloom_filter(
        bars, other_bars, ["symbol", epoch_week("open_time_utc")]
    )
