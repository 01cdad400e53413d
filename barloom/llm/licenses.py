"""Detect license notices using conditional compression.

The words around a keyword such as "license" form a candidate block. The block is compressed
without a dictionary, then with each template as a raw Zstandard dictionary; it compresses better
if it contains the template. Templates are ranked by that saving and confirmed with a word-level
diff, since a single word can distinguish two licenses. A short notice saves so few bytes that the
surrounding text can cancel the gain, so templates are pruned only for missing words, never for a
low saving.

Matching ignores case, punctuation, line breaks and comment markers, except that a short notice
with inserted words must lie within one clause. Documents are independent, so the scan is a single
pass without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from barloom.llm.license_templates import standard_templates
from barloom.llm.words import to_utf8_bytes
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

Templates = Sequence[tuple[str, str]]

_KEYWORD_PATTERN = re.compile(
    r"\b(?:licen[cs]|copyright|reserved|permi[st]|warrant|redistribut|domain|commons|cc0?\b)",
    re.IGNORECASE,
)
_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.\d+)*")
# Words that a match must not add or omit, because they change the license terms.
_DISTINGUISHING_WORDS = frozenset(
    "not no non never lesser library affero nc nd sa commercial noncommercial noderivatives "
    "noderivs sharealike".split()
)
# Words between "under" and a license name that indicate a mention rather than a declaration.
_DISQUALIFYING_WORDS = frozenset(
    "based but compatible derived different except excluding incompatible instead like modified "
    "neither nor similar than unlike variant which without".split()
)
# Words allowed inside a license name, because they can't change which license it refers to.
_NEUTRAL_WORDS = frozenset(
    "are expressly hereby is open other software source v version".split()
)
# Jurisdiction-neutral edition names, which are optional in a license name.
_EDITION_WORDS = frozenset("international unported".split())
# Patterns that reject a match: a negated "under the ... License", or a suffix that makes the name
# refer to a different license.
_NEGATION_PATTERN = re.compile(
    r"(?:\bnot|n['’]t|\bnever|\bno\s+longer)\s+(?:(?:be|been)\s+)?"
    r"(?:(?:available|distributed|licen[cs]ed|offered|provided|published|released)\s+)?under\Z",
    re.IGNORECASE,
)
_NAME_SUFFIX_PATTERN = re.compile(r"-(?!only\b|or-later\b)\w")
_SENTENCE_END_PATTERN = re.compile(r"(?<!\bv)[.;!?](?!\w)", re.IGNORECASE)
_NEGATION_LOOKBACK_CHARS = 80
_WORDS_PER_EDIT = 8
# Maximum number of words inserted in a short notice: enough for "the terms and conditions of the".
_FEW_WORDS = 6
# Lower levels skip entropy coding for short inputs, and that jump in size can hide a short notice.
_COMPRESSION_LEVEL = 19
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saving": pa.float64(),
            "missing": pa.list_(pa.string()),
            "added": pa.list_(pa.string()),
        }
    )
)


class Finding(NamedTuple):
    """A license notice spanning ``start`` to ``end``, with its differences from the template.

    ``saving`` is near 1 if the template's dictionary saves as many bytes on the block as on the
    template text itself. For a short notice it varies widely and can be negative.
    """

    license: str
    start: int
    end: int
    saving: float
    missing: list[str]
    added: list[str]


def scan_licenses(
    documents: DataFrame, templates: Templates | None = None
) -> DataFrame:
    """Add ``findings`` and ``licenses`` columns for the notices detected in each row's ``text``.

    Both arrays are empty if the text is null, empty or has no notice. Existing columns with these
    names are replaced. All other columns and all rows, including duplicates, are preserved.
    """
    return documents.withColumn(
        "findings", license_findings(F.col("text"), templates)
    ).withColumn(
        "licenses", F.array_sort(F.array_distinct(F.col("findings")["license"]))
    )


def license_findings(text: Column, templates: Templates | None = None) -> Column:
    """Return an array column of the ``Finding`` records in ``text``, ordered by position.

    Character offsets are zero-based and end-exclusive.
    """
    templates = standard_templates() if templates is None else templates
    for name, template_text in templates:
        if not _KEYWORD_PATTERN.search(template_text):
            raise ValueError(
                f"a template of {name} has no cue word, so it could never be found"
            )

    @F.arrow_udf(from_arrow_type(_FINDINGS_ARROW_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates)
        for texts in batches:
            keyword_mask = pc.match_substring_regex(
                texts, _KEYWORD_PATTERN.pattern, ignore_case=True
            ).to_pylist()
            findings = [
                (
                    scanner.scan(text.as_py().decode(errors="replace"))
                    if has_keyword
                    else []
                )
                for text, has_keyword in zip(texts, keyword_mask, strict=True)
            ]
            yield pa.array(findings, _FINDINGS_ARROW_TYPE)

    return scan(to_utf8_bytes(text))


class LicenseScanner:
    """Matches text against license templates, using compressors initialized once per task."""

    def __init__(self, templates: Templates):
        self._alone = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL)
        self._templates = [_Template(*template, self._alone) for template in templates]
        self._margin = max((template.reach for template in self._templates), default=0)
        self._longest = max(
            (len(t.words) + t.stretch for t in self._templates), default=1
        )

    def scan(self, text: str) -> list[Finding]:
        """Return all notices in ``text``, resolving overlaps in favour of more matching words.

        Matches that are negated or end partway through a longer license name are excluded.
        """
        findings = [
            finding
            for tokens in self._runs(text)
            for finding in self._notices(text, tokens)
        ]
        return sorted(findings, key=lambda finding: finding.start)

    def _runs(self, text: str) -> Iterator[list[re.Match]]:
        """Yield contiguous runs of tokens around keywords, without tokenizing the whole text."""
        search_pos = 0
        while keyword_match := _KEYWORD_PATTERN.search(text, search_pos):
            tokens = _words_before(text, keyword_match.start(), self._margin)
            last_keyword_index = len(tokens)
            for token in _WORD_PATTERN.finditer(text, keyword_match.start()):
                if _KEYWORD_PATTERN.match(token[0]):
                    last_keyword_index = len(tokens)
                elif len(tokens) - last_keyword_index > 2 * self._margin:
                    break
                tokens.append(token)
            search_pos = tokens[last_keyword_index].end()
            yield tokens[: last_keyword_index + self._margin + 1]

    def _notices(self, text: str, tokens: list[re.Match]) -> Iterator[Finding]:
        """Split a token run into overlapping blocks of bounded length and yield their notices.

        Each block reports only the notices that start before the next block. The overlap is long
        enough to contain those notices in full.
        """
        words = [_normalize_word(token[0]) for token in tokens]
        stride = 2 * self._longest
        for start in range(0, len(words), stride):
            block = slice(start, start + stride + self._longest)
            while finding := self._best_notice(words[block], tokens[block], stride):
                first = start + finding.start
                last = start + finding.end - 1
                first_token = tokens[first]
                last_token = tokens[last]
                negation = _NEGATION_PATTERN.search(
                    text,
                    max(first_token.end() - _NEGATION_LOOKBACK_CHARS, 0),
                    first_token.end(),
                )
                if not (negation or _NAME_SUFFIX_PATTERN.match(text, last_token.end())):
                    yield finding._replace(
                        start=first_token.start(), end=last_token.end()
                    )
                words[first : last + 1] = [""] * (last + 1 - first)

    def _best_notice(
        self, block: list[str], tokens: list[re.Match], start_limit: int
    ) -> Finding | None:
        """Return the best match in the block that starts before ``start_limit``, if any.

        Gapped matches rank below aligned ones so their inserted words never consume another notice.
        """
        block_words = set(block)
        candidates = [
            template
            for template in self._templates
            if template.could_be_among(block_words)
        ]
        if not candidates:
            return None
        content = " ".join(block).encode()
        baseline_size = len(self._alone.compress(content))
        savings = [
            (template.saving(content, baseline_size), template)
            for template in candidates
        ]
        confirmed = []
        for saving, template in sorted(savings, key=lambda pair: -pair[0]):
            aligned = template.confirm(block, saving)
            gapped = template.confirm_stretched(block, tokens, saving)
            # An alignment that covers only the end of a notice would miss a preceding negation.
            if aligned and gapped and gapped.start < aligned.start < gapped.end:
                aligned = None
            for finding in (aligned, gapped):
                if finding and finding.start < start_limit:
                    score = (
                        len(template.words)
                        - 2 * len(finding.missing)
                        - len(finding.added)
                    )
                    confirmed.append(((finding is aligned, score), finding))
        return max(confirmed, key=lambda pair: pair[0])[1] if confirmed else None


class _Template:
    def __init__(
        self, name: str, text: str, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.name = name
        self.words = [_normalize_word(word) for word in _WORD_PATTERN.findall(text)]
        self.tolerance = len(self.words) // _WORDS_PER_EDIT
        self._required, self._pattern = self.words, None
        if not self.tolerance or self.words[0] == "under":
            self._required, self._pattern = _build_gapped_pattern(self.words)
        self.stretch = max(self.tolerance, _FEW_WORDS if self._pattern else 0)
        keyword_distances = np.abs(
            np.subtract.outer(range(len(self.words)), _keyword_positions(self.words))
        )
        self.reach = int(keyword_distances.min(axis=1).max()) + self.stretch

        content = " ".join(self.words).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=dictionary
        )
        self._own_saving = len(baseline_compressor.compress(content)) - len(
            self._compressor.compress(content)
        )

    def could_be_among(self, block_words: set[str]) -> bool:
        """Return False only if too many required words are missing for the template to match."""
        return sum(word not in block_words for word in self._required) <= self.tolerance

    def saving(self, content: bytes, baseline_size: int) -> float:
        return (baseline_size - len(self._compressor.compress(content))) / max(
            self._own_saving, 1
        )

    def confirm(self, block: list[str], saving: float) -> Finding | None:
        """Align the template around its longest match in the block and validate the differences."""
        anchor = SequenceMatcher(
            None, self.words, block, autojunk=False
        ).find_longest_match()
        if not anchor.size:
            return None
        offset = max(anchor.b - anchor.a - self.tolerance, 0)
        window = block[offset : anchor.b - anchor.a + len(self.words) + self.tolerance]
        matches = SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_matching_blocks()
        template_indices = {match.a + i for match in matches for i in range(match.size)}
        block_indices = {
            offset + match.b + i for match in matches for i in range(match.size)
        }

        start = min(block_indices)
        end = max(block_indices) + 1
        missing = [
            word for i, word in enumerate(self.words) if i not in template_indices
        ]
        added = [block[i] for i in range(start, end) if i not in block_indices]
        lacks_version = any(word[0].isdigit() for word in missing)
        differences = missing + added
        if (
            len(differences) > self.tolerance
            or lacks_version
            or _DISTINGUISHING_WORDS & set(differences)
        ):
            return None
        return Finding(self.name, start, end, saving, missing, added)

    def confirm_stretched(
        self, block: list[str], tokens: list[re.Match], saving: float
    ) -> Finding | None:
        """Return the first single-clause match of a short template, allowing a few extra words."""
        if not self._pattern:
            return None
        content, text = " ".join(block), tokens[0].string
        for match in self._pattern.finditer(content):
            start = content.count(" ", 0, match.start())
            matched_words = match[0].split()
            end = start + len(matched_words)
            name_start = start + len(match["lead"].split())
            missing = _remove_first_occurrences(self.words, matched_words)
            added = _remove_first_occurrences(matched_words, self.words)
            sentence_break = _SENTENCE_END_PATTERN.search(
                text, tokens[start].start(), tokens[end - 1].end()
            )
            has_comma_before_name = (
                "," in text[tokens[start].start() : tokens[name_start].start()]
            )
            if len(added) <= _FEW_WORDS and not (
                sentence_break or has_comma_before_name
            ):
                return Finding(self.name, start, end, saving, missing, added)
        return None


def _build_gapped_pattern(words: list[str]) -> tuple[list[str], re.Pattern]:
    """Return a short notice's required words and a regex that matches them with gaps.

    The article between "under" and the license name may be replaced by a few words that don't
    change the meaning. The name and version must match in full, with only neutral words inserted.
    """
    name_start = words.index("under") + 1 if "under" in words[:-1] else 0
    prefix = words[:name_start]
    name = [word for word in words[name_start:] if word not in _EDITION_WORDS]
    if prefix and len(name) > 1 and name[0] in ("a", "an", "the"):
        name = name[1:]
    excluded_regex = "|".join(
        sorted({"under", *_DISTINGUISHING_WORDS, *_DISQUALIFYING_WORDS})
    )
    gap_regex = rf"(?:(?!(?:{excluded_regex}) )\S+ ){{0,{_FEW_WORDS + 1}}}?"
    prefix_regex = f"{re.escape(' '.join(prefix))} {gap_regex}" if prefix else ""
    neutral_regex = "|".join(sorted(_NEUTRAL_WORDS | _EDITION_WORDS))
    name_regex = f" (?:(?:{neutral_regex}) )*".join(map(re.escape, name))
    return prefix + name, re.compile(
        rf"(?<!\S)(?P<lead>{prefix_regex}){name_regex}(?!\S)"
    )


def _remove_first_occurrences(words: list[str], to_remove: list[str]) -> list[str]:
    """Return ``words`` in order, without the first occurrence of each item in ``to_remove``."""
    remaining = list(words)
    for word in to_remove:
        if word in remaining:
            remaining.remove(word)
    return remaining


def _words_before(text: str, position: int, count: int) -> list[re.Match]:
    """Return the last ``count`` words before ``position``, doubling the lookback as needed."""
    start, tokens = position, []
    while start and len(tokens) <= count:
        start = max(2 * start - position - count - 1, 0)
        tokens = list(_WORD_PATTERN.finditer(text, start, position))
    return tokens[max(len(tokens) - count, 0) :]


def _keyword_positions(words: list[str]) -> list[int]:
    return [i for i, word in enumerate(words) if _KEYWORD_PATTERN.match(word)]


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens").removesuffix(".0")
