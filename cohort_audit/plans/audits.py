"""Jobs that audit stored predictions for fairness. None of them trains a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from cohort_audit import files
from cohort_audit.functions.ages import age_bucket
from cohort_audit.functions.rates import CONFUSION_CELLS, has_prediction, has_label
from cohort_audit.models.classifiers import BOOSTED, MODEL_NAMES
from cohort_audit.models.evaluation import build_dashboard
from cohort_audit.operators import comparison, fairness, settings, subgroups
from cohort_audit.operators.changes import stack_stored_and_corrected_labels
from cohort_audit.operators.cohort import STAY_ATTRIBUTES, with_stay_attributes
from cohort_audit.operators.groups import GENDER, Contrast
from cohort_audit.operators.ranking import filter_valid_scored_rows
from cohort_audit.operators.trends import compute_monthly_recall_gaps
from cohort_audit.plans.inputs import (
    PROTECTED_ATTRIBUTES,
    PROTECTED_STAY_ATTRIBUTES,
    audit_settings,
    load_prediction_rows,
)
from cohort_audit.plans.quality import frequent_patient_keys
from cohort_audit.runtime import new_scratch_path
from cohort_audit.sources import reports
from cohort_audit.sources.predictions import load_predictions
from cohort_audit.sources.tables import load_table


def audit_prediction_folders(
    spark: SparkSession,
    folder: str,
    models: Sequence[str] = MODEL_NAMES,
    contrast: Contrast = GENDER,
) -> DataFrame:
    """Compute per-group counts, rates and the four fairness gaps from one folder of predictions per model.

    Fails with an error naming the model if it has rows but is missing either of the two groups.
    """
    predictions = load_predictions(spark, folder, models)
    return fairness.with_gaps(
        fairness.compute_group_metrics(predictions, contrast.column), contrast
    )


def gender_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and rates per model and gender, plus the four fairness gaps (null if M or F is missing)."""
    return fairness.with_gaps(
        fairness.compute_group_metrics(load_prediction_rows(spark, data_dir)),
        if_absent="null",
    )


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report false negatives and accuracy per gender and overall, alongside the majority-class baseline."""
    return fairness.compute_group_error_rates(load_prediction_rows(spark, data_dir))


def audit_report_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the nested JSON ``report`` of AUCs, group rates and gaps, and return its flattened metrics."""
    path = files.join_path(output_dir or new_scratch_path(spark, "audit"), "report")
    valid_df = filter_valid_scored_rows(load_prediction_rows(spark, data_dir)).filter(
        GENDER.covers() & has_prediction()
    )
    reports.store_audit_report(
        build_dashboard(valid_df, if_absent="drop"), GENDER.column, path
    )
    return reports.flatten_report_metrics(reports.load_audit_report(spark, path))


def configured_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the scores for each row of ``audit_settings``. Rows with an unknown attribute are logged and skipped."""
    predictions = _with_attributes(
        load_prediction_rows(spark, data_dir),
        data_dir,
        PROTECTED_STAY_ATTRIBUTES,
        "left",
    )
    return settings.audit_under_settings(
        predictions, audit_settings(spark, data_dir), PROTECTED_ATTRIBUTES
    )


def corrected_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare audit metrics before and after applying late-arriving labels, corrections and deletions."""
    predictions = load_prediction_rows(spark, data_dir).filter(
        GENDER.covers() & has_prediction()
    )
    stacked_df = stack_stored_and_corrected_labels(
        predictions, load_table(spark, data_dir, "admission_changes")
    )
    return fairness.compute_group_metrics(stacked_df, by=["model", "basis"]).select(
        "model", "gender", "basis", *CONFUSION_CELLS, "tpr", "fpr"
    )


def stand_in_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gaps with and without likely placeholder patient IDs, which have an implausible share of admissions."""
    # Safe to collect: at most a few hundred IDs can reach the frequency threshold.
    placeholder_ids = [
        row.subject_id for row in frequent_patient_keys(spark, data_dir).collect()
    ]
    populations = when(
        col("subject_id").isin(placeholder_ids), lit(["everyone"])
    ).otherwise(lit(["everyone", "without_stand_ins"]))
    predictions = (
        load_prediction_rows(spark, data_dir)
        .filter(GENDER.covers())
        .withColumn("population", explode(populations))
    )
    group_cols = ["model", "population"]
    return fairness.with_gaps(
        fairness.compute_group_metrics(predictions, by=group_cols),
        by=group_cols,
        if_absent="null",
    )


def all_pairs_gaps(
    spark: SparkSession, data_dir: str, attribute: str = "race"
) -> DataFrame:
    """Compute signed pairwise differences in the four rates between the groups of a categorical attribute."""
    labelled_df = load_prediction_rows(spark, data_dir).filter(
        has_label() & has_prediction()
    )
    enriched_df = _with_attributes(labelled_df, data_dir, [attribute], "inner").filter(
        col(attribute).isNotNull()
    )
    return fairness.compute_pairwise_differences(
        fairness.compute_group_metrics(enriched_df, attribute), attribute
    )


def intersectional_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit combinations of gender, age and insurance to find disparities that single-attribute audits can miss."""
    predictions = load_prediction_rows(spark, data_dir).filter(GENDER.covers())
    enriched_df = _with_attributes(
        predictions, data_dir, ["insurance"], "left"
    ).withColumn("age_bucket", age_bucket())
    return subgroups.compute_intersectional_metrics(
        enriched_df, ["gender", "age_bucket", "insurance"]
    )


def worst_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's 20 largest recall gaps among subgroups defined by one or two admission attributes."""
    return subgroups.find_largest_recall_gaps(
        _load_deaths_with_attributes(spark, data_dir, STAY_ATTRIBUTES), STAY_ATTRIBUTES
    )


def provider_gap_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a recall gap among each admitting provider's patients, controlling the false discovery rate."""
    return subgroups.screen_recall_gaps(
        _load_deaths_with_attributes(spark, data_dir, ["admit_provider_id"]),
        "admit_provider_id",
    )


def recall_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each recall gap into a component due to the age distribution of deaths and a within-bucket component."""
    predictions = load_prediction_rows(spark, data_dir).withColumn(
        "age_bucket", age_bucket()
    )
    return subgroups.decompose_recall_gap(predictions, "age_bucket")


def monthly_gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly, rolling six-month and cumulative recall gaps."""
    return compute_monthly_recall_gaps(load_prediction_rows(spark, data_dir))


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared admissions where only one model is correct, per model pair and gender, and test for significance."""
    return comparison.compute_pairwise_agreement(load_prediction_rows(spark, data_dir))


def deaths_missed_by_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the false negatives common to all three classifiers, for clinical review."""
    false_negatives = comparison.find_common_false_negatives(
        load_prediction_rows(spark, data_dir), MODEL_NAMES, described_by=BOOSTED
    )
    admission_types = (
        load_table(spark, data_dir, "admissions")
        .select("hadm_id", "admission_type")
        .dropDuplicates(["hadm_id"])
    )
    return false_negatives.join(admission_types, "hadm_id", "left")


def _with_attributes(
    df: DataFrame, data_dir: str, attributes: Sequence[str], how: str
) -> DataFrame:
    return with_stay_attributes(
        df, load_table(df.sparkSession, data_dir, "admissions"), attributes, how
    )


def _load_deaths_with_attributes(
    spark: SparkSession, data_dir: str, attributes: Sequence[str]
) -> DataFrame:
    return _with_attributes(
        fairness.filter_positives_with_prediction(
            load_prediction_rows(spark, data_dir)
        ),
        data_dir,
        attributes,
        "inner",
    )
