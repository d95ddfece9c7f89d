"""Jobs that test gender gaps for statistical significance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from cohort_audit.operators import resampling, significance
from cohort_audit.plans.inputs import load_prediction_rows


def gap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-proportion z-test on each of a model's four fairness gaps."""
    return significance.run_rate_gap_tests(load_prediction_rows(spark, data_dir))


def auc_gap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a model's AUC differs between men and women."""
    return significance.auc_gap_test(load_prediction_rows(spark, data_dir))


def patient_clustered_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cluster-robust confidence interval for the recall gap, accounting for multiple rows per patient."""
    return significance.compute_clustered_recall_gap(
        load_prediction_rows(spark, data_dir)
    )


def bootstrap_gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for each model's four fairness gaps from 1,000 bootstrap resamples."""
    return resampling.bootstrap_rate_gaps(load_prediction_rows(spark, data_dir))


def permutation_gap_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether recall is lower for women than for men, using 2,000 permutations stratified by age decade."""
    return resampling.stratified_recall_permutation_test(
        load_prediction_rows(spark, data_dir), floor(col("age") / 10)
    )
