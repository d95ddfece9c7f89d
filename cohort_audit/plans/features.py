"""Jobs that prepare model inputs: splits, encodings and derived features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohort_audit.operators import categories, splits
from cohort_audit.operators.cohort import (
    NUMERIC_FEATURES,
    STAY_ATTRIBUTES,
    featurize,
    preview_features,
)
from cohort_audit.operators.groups import GENDER
from cohort_audit.operators.timeline import compute_admission_history
from cohort_audit.plans.inputs import load_cohort, load_feature_rows
from cohort_audit.runtime import materialize
from cohort_audit.sources.tables import load_table

ONE_HOT_COLUMNS = ("admission_type", "insurance", "language")


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of the first five cohort rows, ordered by ID."""
    return preview_features(featurize(load_cohort(spark, data_dir)))


def random_row_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = splits.TEST_SHARE,
    seed: int = splits.SEED,
) -> DataFrame:
    """Randomly assign each featurized row to the training or test set."""
    df = load_feature_rows(spark, data_dir).select(
        "subject_id", "hadm_id", "gender", "label"
    )
    return splits.split_at_random(df, test_share, seed)


def patient_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to five folds and a train/test split by patient, so no patient appears in both sets."""
    return splits.split_by_key(
        load_feature_rows(spark, data_dir).select("subject_id", "hadm_id")
    )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows whose patient is also in the training set when splitting by admission instead of by patient."""
    return splits.measure_leakage(
        splits.split_by_key(load_feature_rows(spark, data_dir), key="hadm_id")
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each categorical column's values by frequency, reserving the last index for null and unseen values."""
    columns = [*STAY_ATTRIBUTES, "admit_provider_id"]
    return categories.index_categories(load_cohort(spark, data_dir, columns), columns)


def one_hot_features(
    spark: SparkSession, data_dir: str, categorical: Sequence[str] = ONE_HOT_COLUMNS
) -> DataFrame:
    """Fit one-hot encodings on the training set and build a sparse feature vector for every row."""
    categories.validate_no_protected_feature(categorical, GENDER.column)
    id_cols = ("subject_id", "hadm_id", "side")
    split_df = splits.split_by_key(load_feature_rows(spark, data_dir, categorical))
    features_df = materialize(
        split_df.select(*id_cols, *categorical, *NUMERIC_FEATURES)
    )
    train, _ = splits.get_train_test_sets(features_df)
    return categories.with_one_hot_vectors(features_df, train, categorical).select(
        *id_cols, "size", "slots", "entries"
    )


def admission_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient history features per admission. Unlike length of stay, these are known at admission time."""
    return compute_admission_history(load_table(spark, data_dir, "admissions"))


def gender_proxy_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each candidate categorical feature's association with gender, to detect proxies before training."""
    return categories.compute_group_association(
        load_cohort(spark, data_dir, STAY_ATTRIBUTES), STAY_ATTRIBUTES
    )
