"""Data quality jobs that validate the source tables and stored predictions before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from cohort_audit import files
from cohort_audit.frames import union_all
from cohort_audit.operators import quality
from cohort_audit.plans.inputs import (
    load_cohort,
    load_prediction_rows,
    load_source_tables,
)
from cohort_audit.runtime import new_scratch_path
from cohort_audit.schema import REQUIRED_COLUMNS
from cohort_audit.sources.tables import load_table, store_table


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, distinct and unparseable values in each required source column."""
    return union_all(
        quality.profile_columns(load_table(spark, data_dir, table), table)
        for table in REQUIRED_COLUMNS
    )


def admission_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine admissions that would be dropped from or distort the cohort, and return each with all its violations.

    A single write routes every raw row to exactly one of two partitions of ``checked_admissions``:
    ``verdict=quarantine`` and ``verdict=clean``.
    """
    patients, admissions = load_source_tables(spark, data_dir)
    quality_status = when(size("reasons") > 0, "quarantine").otherwise("clean")
    path = files.join_path(
        output_dir or new_scratch_path(spark, "quality"), "checked_admissions"
    )
    checked_df = store_table(
        quality.with_quality_violations(admissions, patients).withColumn(
            "verdict", quality_status
        ),
        path,
        ["verdict"],
    )
    quarantined_df = checked_df.filter(col("verdict") == "quarantine")
    return quarantined_df.select(
        "hadm_id", "subject_id", "copies", "reasons"
    ).distinct()


def patient_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate patient keys, whether their records conflict, and the resulting join fan-out."""
    return quality.find_registration_conflicts(*load_source_tables(spark, data_dir))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all admissions by the cohort rule that excludes them, if any, and compare attrition by gender."""
    return quality.compute_attrition(*load_source_tables(spark, data_dir))


def frequent_patient_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient IDs with an implausible share of admissions, such as placeholders for unidentified patients."""
    frequent_keys = quality.find_frequent_keys(
        load_table(spark, data_dir, "admissions"), "subject_id"
    )
    return frequent_keys.withColumnRenamed("n", "stays")


def prediction_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model's predictions cover the cohort and still match its gender and label values."""
    return quality.reconcile_predictions(
        load_prediction_rows(spark, data_dir), load_cohort(spark, data_dir)
    )
