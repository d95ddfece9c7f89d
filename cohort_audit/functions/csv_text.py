"""Parse CSV text stored in a column. Multiline fields are not supported."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

LEADING_BYTE_ORDER_MARK = r"^\uFEFF"
LINE_END = r"\r?\n"
# Possessive quantifiers keep matching time linear in the line length.
FIELD_AND_COMMA = r'((?:"[^"]*+"|[^,])*+),'
ENCLOSING_QUOTES = r'(?s)^"(.*)"\z'


def csv_lines(content: Column) -> Column:
    """Split file content into lines, dropping empty and space-only lines. Null content yields an empty array."""
    text = regexp_replace(coalesce(content, lit("")), LEADING_BYTE_ORDER_MARK, "")
    return F.filter(split(text, LINE_END), lambda line: trim(line) != "")


def csv_fields(line: Column) -> Column:
    """Split a line into fields on commas outside double quotes, preserving the quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(FIELD_AND_COMMA), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquoted(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape any doubled quotes inside it."""
    unescaped = replace(
        regexp_replace(field, ENCLOSING_QUOTES, "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unescaped).otherwise(field)
