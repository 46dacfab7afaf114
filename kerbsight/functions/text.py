"""Strict string parsers that return null for malformed input instead of raising.

Spark's casts are lenient: they trim whitespace, and accept `2025-7` as a timestamp and `1d` as a
number. A regex therefore validates the format first, and the cast only checks the range.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export values treated as null, whether quoted or not. Case-sensitive, so NULL does not match.
NULL_TOKENS = ("", "null")

_INTEGER = r"[+-]?\d++"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_SECONDS = r":[0-5]\d(?:\.\d{1,6})?"

# Expected export format for each data type.
_EXPORT_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|NaN",
    "timestamp_ntz": rf"{_DATE} \d\d:\d\d{_SECONDS}",
}

_UTC_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_WALL_TIME = rf"\A{_DATE}(?:\z|[T ]\d\d:\d\d(?:{_SECONDS})?(?={_UTC_OFFSET}?\z))"

# Quotes escape commas only when they enclose the whole field. `from_csv` accepts unterminated
# quotes, so a line truncated in the middle of "12" would be parsed as ending in 1.
CSV_FIELD = r'(?>"(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def parse_export_value(text: Column, data_type: str) -> Column:
    """Parse an export field as `data_type`, returning null if it is invalid."""
    return F.when(
        text.rlike(rf"\A(?:{_EXPORT_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )


def extract_export_fields(line: Column, data_types: Iterable[str]) -> Column:
    """Extract and unquote all fields after the first, if each is null or matches its type's format.

    A single regex validates the whole line, which is several times faster than one per field.
    Valid values contain no commas or quotes, so a plain split is safe after validation.
    """
    value_patterns = (
        "|".join((_EXPORT_PATTERNS[data_type], *NULL_TOKENS))
        for data_type in data_types
    )
    fields_pattern = ",".join(
        f'(?:{pattern}|"(?:{pattern})")' for pattern in value_patterns
    )
    matched = F.get(
        F.regexp_extract_all(line, F.lit(rf"\A{CSV_FIELD},({fields_pattern})\z")), 0
    )
    return F.split(F.replace(matched, F.lit('"')), ",")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields without validating them or removing quotes."""
    quoted_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({CSV_FIELD}),")
    )
    return F.when(line.contains('"'), quoted_split).otherwise(F.split(line, ","))


def unquote_csv_field(field: Column) -> Column:
    """Strip a field's enclosing quotes, and convert null tokens to null."""
    is_null = field.isin(*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS))
    unquoted = F.when(
        field.startswith('"'), F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    )
    return F.when(~is_null, unquoted.otherwise(field))


def segment_number(text: Column) -> Column:
    """Parse a client's segment ID as a bigint, allowing surrounding whitespace and leading zeros."""
    return F.regexp_extract(text, rf"\A\s*+({_INTEGER})\s*+\z", 1).try_cast("bigint")


def parse_iso_wall_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp as `timestamp_ntz`.

    A UTC offset is accepted but ignored: parking depends on local time, so 08:30+02:00 is 08:30.
    """
    return F.regexp_extract(text, _ISO_WALL_TIME, 0).try_cast("timestamp_ntz")
