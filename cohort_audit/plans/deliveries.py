"""Jobs that validate and ingest ``csv_extracts``, the CSV files delivered by other hospitals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohort_audit import files
from cohort_audit.operators.cohort import build_cohort
from cohort_audit.runtime import map_concurrently, new_scratch_path
from cohort_audit.sources.extracts import (
    check_extracts,
    parse_extract_rows,
    get_rejected_extracts,
)
from cohort_audit.sources.tables import load_table, store_table


def extract_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each extract for its table's required columns and report all missing columns."""
    return check_extracts(load_table(spark, data_dir, "csv_extracts")).drop("file_name")


def extract_admissions_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the admissions extracts into one raw table, rejecting files with missing required columns."""
    (admissions,) = _load_deliveries(
        spark,
        data_dir,
        output_dir or new_scratch_path(spark, "deliveries"),
        "admissions",
    )
    return admissions


def extract_cohort_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the cohort from all extracts, so an admission can join to a patient record from any file.

    IDs remain strings and must match exactly.
    """
    folder = output_dir or new_scratch_path(spark, "deliveries")
    patients, admissions = _load_deliveries(
        spark, data_dir, folder, "patients", "admissions"
    )
    return store_table(
        build_cohort(patients, admissions), files.join_path(folder, "cohort")
    )


def _load_deliveries(
    spark: SparkSession, data_dir: str, folder: str, *tables: str
) -> list[DataFrame]:
    """Write and return a raw table for each of ``tables``. Rejected extracts are written to ``rejected_files``."""
    extracts = load_table(spark, data_dir, "csv_extracts").filter(
        col("table_name").isin(*tables)
    )
    outputs = {table: parse_extract_rows(extracts, table) for table in tables}
    outputs["rejected_files"] = get_rejected_extracts(extracts)
    *raw_dfs, _ = map_concurrently(
        spark,
        lambda name: store_table(outputs[name], files.join_path(folder, name)),
        outputs,
    )
    return raw_dfs
