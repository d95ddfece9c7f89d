"""Jobs that evaluate stored scores for ranking performance, calibration and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_audit.operators import calibration, ranking
from cohort_audit.operators.groups import GENDER
from cohort_audit.operators.trends import compute_quarterly_drift
from cohort_audit.plans.inputs import load_prediction_rows

BY_MODEL_AND_GENDER = ("model", "gender")
CAPACITY_PERCENTS = (1, 5, 10, 20)


def ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and PR AUC."""
    return ranking.compute_exact_auc(load_prediction_rows(spark, data_dir))


def binned_ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and PR AUC with about 1,000 bins, for datasets too large to shuffle."""
    return ranking.compute_binned_auc(load_prediction_rows(spark, data_dir))


def group_ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute within-group and cross-group AUC to compare each model's ranking performance by gender."""
    return ranking.compute_within_and_cross_group_auc(
        load_prediction_rows(spark, data_dir)
    )


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on each model's ROC and precision-recall curves."""
    return ranking.compute_curve_points(load_prediction_rows(spark, data_dir))


def top_risk_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report selection and recall by group when review capacity is limited to the top k% of scores."""
    return ranking.compute_top_percent_metrics(
        load_prediction_rows(spark, data_dir), CAPACITY_PERCENTS
    )


def score_distribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum gender gap in selection rate over all thresholds, separately for deaths and survivors."""
    return ranking.compute_distribution_gaps(load_prediction_rows(spark, data_dir))


def calibration_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reliability table of predicted versus observed mortality per model and gender."""
    return calibration.build_reliability_table(
        _load_male_female_predictions(spark, data_dir), BY_MODEL_AND_GENDER
    )


def group_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling per model and gender, so that equal scores correspond to equal risk."""
    return calibration.fit_platt_scaling(
        _load_male_female_predictions(spark, data_dir), BY_MODEL_AND_GENDER
    )


def group_isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression that maps scores to mortality rates per model and gender."""
    return calibration.fit_isotonic_regression(
        _load_male_female_predictions(spark, data_dir), BY_MODEL_AND_GENDER
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect quarterly score drift from the first-year baseline per model and gender. Labels are not required."""
    return compute_quarterly_drift(
        _load_male_female_predictions(spark, data_dir), BY_MODEL_AND_GENDER
    )


def _load_male_female_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_prediction_rows(spark, data_dir).filter(GENDER.covers())
