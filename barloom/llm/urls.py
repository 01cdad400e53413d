"""Column expressions for parsing URLs and extracting canonical links and redirects.

URLs are split on delimiters without validation, so malformed input never raises an error. A URL
that is null or has no ``://`` has an empty host and path.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments and scripts are matched too, with an empty group, so that tags inside them are skipped.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing ASCII."""
    host = _extract_first_group(url, r"://([^/?#]*)")
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_first_group(url, r"://[^/?#]*([^?#]*)")


def extract_address(url: Column) -> Column:
    """Strip the scheme name and fragment, which do not affect which page a URL identifies."""
    host, query = extract_host(url), _extract_first_group(url, r"://[^?#]*([^#]*)")
    return F.when(host != "", F.concat(F.lit("://"), host, extract_path(url), query))


def normalize_address(url: Column) -> Column:
    """Strip ``www.`` or ``m.``, index files and UTM parameters, as typical site redirects do."""
    address = extract_address(url)
    for pattern, replacement in (
        (r"^://(?:www|m)\.(?=[^/?]*\.)", "://"),
        (r"^(://[^/?]*)(?=\?|\z)", "$1/"),
        (r"^(://[^?]*/)index\.(?:html?|php)(?=\?|\z)", "$1"),
        (r"(?<=[?&])utm_\w+=[^&]*&?", ""),
        (r"[?&]\z", ""),
    ):
        address = F.regexp_replace(address, pattern, replacement)
    return address


def extract_alias_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_target = _extract_first_group(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN
        )
        raw_target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_target
        )
        return F.replace(F.trim(raw_target), F.lit("&amp;"), F.lit("&"))

    tags = F.regexp_extract_all(html, F.lit(_LINK_OR_META_PATTERN), 1)
    return F.filter(
        F.transform(tags, extract_target), lambda reference: reference != ""
    )


def resolve_url(base_url: Column, reference: Column) -> Column:
    """Resolve a reference against ``base_url``. Return null for opaque URIs such as ``mailto:``."""
    raw_path, suffix = _extract_first_group(
        reference, r"^([^?#]*)"
    ), _extract_first_group(reference, r"(?s)^[^?#]*(.*)")
    path = (
        F.when(raw_path == "", extract_path(base_url))
        .when(raw_path.startswith("/"), raw_path)
        .otherwise(
            F.concat(
                _extract_first_group(extract_path(base_url), r"(?s)^(.*)/"),
                F.lit("/"),
                raw_path,
            )
        )
    )
    return (
        F.when(reference.rlike(r"^[A-Za-z][\w+.-]*://"), reference)
        .when(reference.rlike(r"^[A-Za-z][\w+.-]*:"), None)
        .when(reference.startswith("//"), F.concat(F.lit(":"), reference))
        .when(reference.startswith("#"), base_url)
        .otherwise(
            F.concat(
                F.lit("://"), extract_host(base_url), _remove_dot_segments(path), suffix
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        child = F.concat(acc, F.array(segment))
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = _extract_first_group(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)"""
    )
    return F.regexp_replace(raw_value, r"""^["']""", "")


def _extract_first_group(text: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(text, F.lit("")), pattern, 1)
