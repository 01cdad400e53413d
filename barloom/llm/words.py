"""Shared tokenization: a word is a sequence of characters other than ASCII whitespace.

Code running in tasks gets the same tokens by calling ``bytes.split`` on the UTF-8 encoded text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into words without normalizing them. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def to_utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")
