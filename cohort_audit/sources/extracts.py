"""Parse CSV extracts from external hospitals, which vary in column order, quoting and line endings.

Spark's CSV reader applies one header to all files, so it cannot read these together. Instead, each extract is a row
``(extract_id, table_name, file_name, body)`` that is parsed using its own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    size,
    struct,
    transform,
)

from cohort_audit.frames import with_columns_evaluated_once
from cohort_audit.functions.csv_text import csv_fields, csv_lines, unquoted
from cohort_audit.schema import REQUIRED_COLUMNS


def _required_column_names() -> Column:
    table_names = lit(list(REQUIRED_COLUMNS))
    column_names = array(*(lit(list(columns)) for columns in REQUIRED_COLUMNS.values()))
    return map_from_arrays(table_names, column_names)[col("table_name")]


def _parse_extracts(extracts: DataFrame) -> DataFrame:
    """Filter to extracts of known tables and add their ``lines``, ``header`` and ``missing`` required columns."""
    known_tables_df = extracts.filter(col("table_name").isin(*REQUIRED_COLUMNS))
    with_lines_df = with_columns_evaluated_once(
        known_tables_df, lines=csv_lines(col("body"))
    )
    header = transform(csv_fields(coalesce(get("lines", 0), lit(""))), unquoted)
    return with_columns_evaluated_once(with_lines_df, header=header).withColumn(
        "missing", array_except(_required_column_names(), "header")
    )


def check_extracts(extracts: DataFrame) -> DataFrame:
    """Return an ``accepted`` flag, ``missing`` columns and ``records`` count for each patients or admissions extract."""
    return _parse_extracts(extracts).select(
        "extract_id",
        "table_name",
        "file_name",
        (size("missing") == 0).alias("accepted"),
        "missing",
        greatest(size("lines") - 1, lit(0)).cast("bigint").alias("records"),
    )


def get_rejected_extracts(extracts: DataFrame) -> DataFrame:
    """Return the original extracts that lack required columns, with those columns listed in ``missing``."""
    return (
        _parse_extracts(extracts)
        .filter(size("missing") > 0)
        .select(*extracts.columns, "missing")
    )


def parse_extract_rows(extracts: DataFrame, table_name: str) -> DataFrame:
    """Parse a table's accepted extracts into one row per data line, with required columns as untrimmed strings.

    Empty fields and missing trailing fields are null. ``ragged`` flags lines whose field count
    differs from the header's.
    """
    required_columns = REQUIRED_COLUMNS[table_name]
    accepted_df = _parse_extracts(
        extracts.filter(col("table_name") == table_name)
    ).filter(size("missing") == 0)
    layouts_df = accepted_df.select(
        "extract_id",
        "lines",
        size("header").alias("width"),
        struct(
            *(
                (array_position("header", name) - 1).cast("int").alias(name)
                for name in required_columns
            )
        ).alias("at"),
    )
    records_df = (
        layouts_df.select(
            "extract_id",
            "width",
            "at",
            posexplode("lines").alias("line_number", "line"),
        )
        .filter(col("line_number") > 0)
        # Each file is a single input row, so repartition to avoid parsing a very large file in one task.
        .repartition("extract_id", "line_number")
        .withColumn("fields", csv_fields(col("line")))
    )
    return records_df.select(
        "extract_id",
        *(
            nullif(unquoted(get("fields", col("at")[name])), lit("")).alias(name)
            for name in required_columns
        ),
        (size("fields") != col("width")).alias("ragged"),
    )
