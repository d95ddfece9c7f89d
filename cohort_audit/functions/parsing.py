"""Parse numbers and timestamps from raw strings. Malformed input yields null regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timezone,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    typeof,
    when,
)

# Accepted formats. Spark's own casts are more lenient, accepting values such as a bare year or time of day.
INTEGER_PATTERN = r"^\s*([+-]?\d+)(?:\.\d*)?\s*\z"
CANONICAL_TIMESTAMP_PATTERN = r"^[1-9]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
ISO_TIMESTAMP_PATTERN = r"^\s*((?!0000)\d{4}-\d\d-\d\d)(?:[ T](\d\d:\d\d:\d\d(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?)?\s*\z"


def parse_int(column: str) -> Column:
    """Parse a 32-bit integer with optional sign and surrounding whitespace, truncating any fractional part."""
    text = col(column).cast("string")
    digits = when(octet_length(text) == 1, text).otherwise(
        regexp_extract(text, INTEGER_PATTERN, 1)
    )
    return digits.try_cast("int")


def parse_timestamp(column: str) -> Column:
    """Parse a timestamp in the format ``YYYY-MM-DD[( |T)HH:MM:SS[.fraction][Z|+HH:MM]]``.

    Strings without an offset are read as UTC regardless of the session time zone. Timestamp columns are unchanged.
    """
    value = col(column)
    text = value.cast("string")

    def extract_group(group: int, default: str) -> Column:
        return coalesce(
            nullif(regexp_extract(text, ISO_TIMESTAMP_PATTERN, group), lit("")),
            lit(default),
        )

    # Fast path: nearly all rows use the canonical format, which needs one match and, in a UTC session, no zone lookup.
    canonical_text = when(current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        concat(text, lit("Z"))
    )
    iso_text = concat(
        regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1),
        lit(" "),
        extract_group(2, "00:00:00"),
        extract_group(3, "Z"),
    )
    normalized = when(text.rlike(CANONICAL_TIMESTAMP_PATTERN), canonical_text).when(
        text.rlike(ISO_TIMESTAMP_PATTERN), iso_text
    )
    is_timestamp = typeof(value) == "timestamp"
    return when(is_timestamp, value.try_cast("timestamp")).otherwise(
        normalized.try_cast("timestamp")
    )
