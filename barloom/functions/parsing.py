"""Strict parsers for vendor text. They never raise on malformed input."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's cast also accepts "NaN", "1d" and hexadecimal, none of which is a valid vendor price.
_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# ISO 8601 with four capture groups: date, hours and minutes, seconds, offset.
_ISO_TIME_PATTERN = (
    r"^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?$"
)

# Years 1 to 9999 in epoch milliseconds, less a day at each end to stay valid in every time zone.
_EPOCH_MS_RANGE = (-62_135_510_400_000, 253_402_214_399_999)

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_CSV_LINE_PATTERN = rf'(?:[^"\n]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}|")++'
_CSV_FIELD_PATTERN = rf",({_QUOTED_FIELD_PATTERN}(?=,|$)|[^,]*+)"

# Matches a two-level header written as a tuple, such as ('Close', 'XYZ'). Captures the first level.
TWO_LEVEL_HEADER_PATTERN = r"""^\(\s*['"]([^'"]*)['"]\s*,.*\)$"""


def parse_strict_json(
    text: Column,
    schema: str,
    sentinel_template: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse text as exactly one JSON value matching ``schema``; return null otherwise.

    ``from_json`` ignores trailing content after the first value, so the text is wrapped in an
    array that ends with a sentinel. The sentinel is the text's own hash, which the input cannot
    forge to close the array early. ``sentinel_template`` is a JSON value matching the schema with
    a ``%d`` placeholder for the sentinel, and ``get_sentinel`` extracts it after parsing.
    """
    sentinel = F.shiftrightunsigned(F.xxhash64(text), 12)
    wrapped = F.concat(
        F.lit("["), text, F.format_string(f",{sentinel_template}]", sentinel)
    )
    parsed = F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(values: Column) -> Column:
        sentinel_matches = get_sentinel(F.get(values, 1)).try_cast("long") == sentinel
        return F.when(sentinel_matches, F.get(values, 0))

    # Transform a single-element array so the check reuses the result instead of parsing again.
    return F.get(F.transform(F.array(parsed), unwrap_if_valid), 0)


def number_or_nan(text: Column) -> Column:
    """Parse text as a double. Null stays null, and non-numeric text becomes NaN."""
    return F.when(~text.rlike(_NUMBER_PATTERN), float("nan")).otherwise(
        text.try_cast("double")
    )


def any_not_finite(*values: Column) -> Column:
    """Check whether any value is infinite or NaN. Spark orders NaN above infinity."""
    return F.greatest(F.lit(0.0), *[F.abs(value) for value in values]) >= float("inf")


def whole_number(text: Column) -> Column:
    """Parse integer-valued text, such as ``12``, ``12.0`` or ``1.2e1``, as a long; else null."""
    # Even try_cast raises or hangs on an exponent in the millions, so limit the length first.
    is_safe_to_cast = text.rlike(r"^[^eE]{1,60}([eE][+-]?\d{1,3}\s*)?$")
    decimal_value = F.when(is_safe_to_cast, text).try_cast("decimal(38, 18)")
    return F.when(
        text.rlike(r"^\d{1,18}(\.0*)?$"),
        F.substring_index(text, ".", 1).try_cast("long"),
    ).when(decimal_value == F.floor(decimal_value), decimal_value.try_cast("long"))


def is_epoch_ms(value: Column) -> Column:
    """Check whether a value is integer epoch milliseconds in timestamp range; never null."""
    return F.coalesce(value.between(*_EPOCH_MS_RANGE) & (value % 1 == 0), F.lit(False))


def parse_iso_instant(text: Column) -> Column:
    """Parse ISO 8601 text as an instant, assuming UTC if it has no offset; null if malformed."""

    def get_group(index: int, default: str) -> Column:
        extracted = F.regexp_extract(text, _ISO_TIME_PATTERN, index)
        return F.when(extracted != "", extracted).otherwise(default)

    has_seconds = F.substring(text, 17, 1) == ":"
    normalized = (
        F.when(has_seconds & F.substring(text, 20, 40).rlike("[Z+-]"), text)
        .when(has_seconds, F.concat(text, F.lit("Z")))
        .otherwise(
            F.concat(
                get_group(1, ""),
                F.lit(" "),
                get_group(2, "00:00"),
                F.lit(":00"),
                get_group(4, "Z"),
            )
        )
    )
    return F.when(text.rlike(_ISO_TIME_PATTERN), normalized.try_cast("timestamp"))


def parse_iso_date(text: Column) -> Column:
    """Parse the date part of ISO 8601 text without time zone conversion; null if malformed."""
    is_valid = text.rlike(r"^\d{4}-\d\d-\d\d$") | parse_iso_instant(text).isNotNull()
    return F.when(is_valid, F.substring(text, 1, 10).try_cast("date"))


def parse_csv_rows(text: Column) -> Column:
    """Parse a CSV document into an array of rows, each an array of unquoted fields.

    ``from_csv`` parses one line against a fixed schema, whereas each of these documents has
    its own header. Blank lines are dropped.
    """
    normalized = F.replace(F.ltrim(text, F.lit("\ufeff")), F.lit("\r\n"), F.lit("\n"))
    lines = F.regexp_extract_all(normalized, F.lit(_CSV_LINE_PATTERN), 0)
    return F.transform(
        F.filter(lines, lambda line: line.rlike(r"\S")), _parse_csv_fields
    )


def _parse_csv_fields(line: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    unquoted = F.transform(
        fields, lambda field: F.regexp_replace(field, r'(?s)^"(.*)"$', "$1")
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def header_name(header: Column) -> Column:
    """Normalize a header to a trimmed, lowercase name, using the first level if it has two."""
    return F.lower(
        F.trim(F.regexp_replace(F.trim(header), TWO_LEVEL_HEADER_PATTERN, "$1"))
    )
