"""Loaders for the input DataFrames shared by the jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohort_audit.functions.rates import has_label
from cohort_audit.operators.cohort import (
    NUMERIC_FEATURES,
    build_cohort,
    with_model_inputs,
)
from cohort_audit.operators.settings import with_defaults
from cohort_audit.operators.splits import FOLDS, split_by_key
from cohort_audit.runtime import materialize
from cohort_audit.sources.reports import log_rows
from cohort_audit.sources.tables import load_table, load_tables

IDENTITY_COLUMNS = ("subject_id", "hadm_id", "gender", "label")
PROTECTED_STAY_ATTRIBUTES = ("insurance", "language", "marital_status", "race")
PROTECTED_ATTRIBUTES = ("gender", *PROTECTED_STAY_ATTRIBUTES)


def load_source_tables(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] | None = None
) -> list[DataFrame]:
    """Load raw ``patients`` and ``admissions`` with at least the required columns and ``extra_cols`` (default: all)."""
    return load_tables(spark, data_dir, ("patients", "admissions"), extra_cols)


def load_cohort(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Load the cohort, including the source columns in ``extra_cols``."""
    return build_cohort(*load_source_tables(spark, data_dir, extra_cols), extra_cols)


def load_feature_rows(
    spark: SparkSession, data_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Load the cohort rows that a model can score."""
    return with_model_inputs(load_cohort(spark, data_dir, extra_cols))


def load_labelled_rows(
    spark: SparkSession,
    data_dir: str,
    extra_cols: Sequence[str] = (),
    folds: int = FOLDS,
) -> DataFrame:
    """Load the labelled feature rows, with ``fold`` and ``side`` (train/test) assigned by patient."""
    return split_by_key(
        load_feature_rows(spark, data_dir, extra_cols).filter(has_label()), folds=folds
    )


def materialize_labelled_rows(
    spark: SparkSession,
    data_dir: str,
    extra_cols: Sequence[str] = (),
    folds: int = FOLDS,
) -> DataFrame:
    """Materialize the columns of :func:`load_labelled_rows` that models need, for jobs that read multiple splits."""
    labelled_df = load_labelled_rows(spark, data_dir, extra_cols, folds)
    return materialize(
        labelled_df.select(
            *IDENTITY_COLUMNS, *extra_cols, *NUMERIC_FEATURES, "fold", "side"
        )
    )


def audit_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the audit settings with defaults applied. Rows with an unknown attribute are logged and skipped."""
    settings = with_defaults(load_table(spark, data_dir, "audit_settings"))
    is_known_attribute = col("protected_attribute").isin(*PROTECTED_ATTRIBUTES)
    skip_message = (
        f"Setting skipped (known attributes: {', '.join(PROTECTED_ATTRIBUTES)})"
    )
    log_rows(skip_message, settings.filter(~is_known_attribute), logging.WARNING)
    return settings.filter(is_known_attribute)


def load_prediction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored predictions of all models."""
    return load_table(spark, data_dir, "predictions")
