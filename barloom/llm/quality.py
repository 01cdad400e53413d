"""Document quality classifier using boosted trees over whole-text statistics.

The model is trained on a bounded sample of labelled documents and serialized with the tasks as a
few small arrays. Scoring is a single pass with no shuffle, and depends only on the text.
"""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.boosting import BoostedTrees, fit_boosted_trees
from barloom.llm.frames import checkpoint, deterministic_uniform
from barloom.llm.words import to_utf8_bytes
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

QUALITY_THRESHOLD = 0.3

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "full_stops": b".",
    "pauses": b",;:",
    "outbursts": b"!?",
    "symbols": b"#$%&*+=@^_~",
    "separators": b"|/\\",
    "brackets": b"()[]{}<>",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [np.isin(range(256), list(chars)) for chars in _BYTE_CLASSES.values()], float
)

# The most common function words in English, German, French and Spanish.
_STOP_WORDS = frozenset(
    b"the of and to a in is that for with der die und den von zu das mit "
    b"de la le et les des un du que el en y los del las por".split()
)


def text_statistics(text: bytes) -> dict[str, float]:
    """Compute size, character class, word length and repetition features for a UTF-8 text.

    All features are 0 for an empty text.
    """
    words = text.lower().split()
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_trigrams = max(len(words) - 2, 0)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    per_byte, per_word, per_line = (
        1 / max(len(units), 1) for units in (text, words, lines)
    )
    return {
        **dict(zip(_BYTE_CLASSES, class_counts * per_byte, strict=True)),
        "words": len(words),
        "word_length": lengths.sum() * per_word,
        "longest_word": lengths.max(initial=0),
        "short_words": np.count_nonzero(lengths <= 3) * per_word,
        "long_words": np.count_nonzero(lengths >= 9) * per_word,
        "stop_words": sum(word_counts.get(word, 0) for word in _STOP_WORDS) * per_word,
        "distinct_words": len(word_counts) * per_word,
        "commonest_word": max(word_counts.values(), default=0) * per_word,
        "repeated_triples": (n_trigrams - len(set(zip(words, words[1:], words[2:]))))
        * per_word,
        "line_length": len(words) * per_line,
        "finished_lines": sum(line[-1] in b'.!?"' for line in lines) * per_line,
        "repeated_lines": (len(lines) - len(set(lines))) * per_line,
        "repeated_line_bytes": (sum(map(len, lines)) - sum(map(len, set(lines))))
        * per_byte,
    }


STATISTIC_NAMES = tuple(text_statistics(b""))


def train_classifier(
    documents: DataFrame, labels: DataFrame, max_rows: int = 40_000
) -> BoostedTrees:
    """Train boosted trees on ``labels`` (``doc_id`` and a ``quality`` of 0 or 1).

    At most ``max_rows`` labelled documents are sampled by a hash of their id; their features are
    collected to the driver, but not their text. Labels that are null or match no document are
    ignored, and multiple labels for one id are averaged. With no labels, every text scores 0.5.
    """

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _statistics_matrix(texts)], pa.binary()
        )

    labelled = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    labelled = checkpoint(labelled, "labelled")
    # Downsample first so that each partition doesn't send max_rows rows to the final sort.
    candidates = labelled.filter(
        deterministic_uniform("doc_id") * labelled.count() < 2 * max_rows
    )
    sampled_labels = candidates.orderBy(deterministic_uniform("doc_id")).limit(max_rows)
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            extract_features(to_utf8_bytes(F.col("text"))).alias("statistics"),
        )
        .distinct()
        .orderBy(F.xxhash64("doc_id", "statistics"))
        .limit(max_rows)
        .toArrow()
    )
    features = np.frombuffer(b"".join(sample["statistics"].to_pylist())).reshape(
        -1, len(STATISTIC_NAMES)
    )
    return fit_boosted_trees(features, sample["quality"].to_numpy())


def quality_score(text: Column, classifier: BoostedTrees) -> Column:
    """Return the probability that a text is high quality. Null is scored as an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.probabilities(_statistics_matrix(texts)))

    return score(to_utf8_bytes(text))


def filter_by_quality(
    documents: DataFrame, classifier: BoostedTrees, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, unchanged and with duplicates."""
    return documents.filter(quality_score(F.col("text"), classifier) >= threshold)


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    rows = [list(text_statistics(text.as_py()).values()) for text in texts]
    return np.array(rows, float).reshape(-1, len(STATISTIC_NAMES))
