"""Assign rows to train/test splits and folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    conv,
    count_if,
    floor,
    lit,
    md5,
    rand,
    substring,
    when,
)

from cohort_audit.frames import explode_structs, named_struct
from cohort_audit.functions.rates import count_where, safe_ratio
from cohort_audit.operators.groups import GENDER, Contrast

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
TEST_FOLD, VALIDATION_FOLD = 0, 1


def _split_name(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def split_at_random(
    rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``side``, independently assigning each row to ``test`` with probability ``test_share``, else ``train``.

    Matches the sampling of ``DataFrame.randomSplit``, but in one pass instead of one per split. Rows are first
    sorted within partitions so that task retries are deterministic. The result depends on the input
    partitioning; use :func:`split_by_key` to avoid this.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    return rows.sortWithinPartitions(*rows.columns).withColumn(
        "side", _split_name(rand(seed) >= 1 - test_share)
    )


def split_by_key(
    rows: DataFrame, key: str = "subject_id", folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold`` based on a hash of the key, and ``side``, which is ``test`` for fold 0.

    Rows with the same key always get the same fold, regardless of partitioning or the other rows in the input.
    """
    folds_df = rows.withColumn(
        "fold", floor(_hash_to_uniform(key, seed) * folds).cast("int")
    )
    return folds_df.withColumn("side", _split_name(col("fold") == TEST_FOLD))


def hold_out_people(
    rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``side`` for a patient-level holdout of any size, using the same hash as :func:`split_by_key`.

    A ``test_share`` of 0.2 reproduces that function's default split.
    """
    return rows.withColumn(
        "side", _split_name(_hash_to_uniform("subject_id", seed) < test_share)
    )


def _hash_to_uniform(key: str, seed: int) -> Column:
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(1 << 32)


def get_train_test_sets(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets."""
    return split_df.filter(col("side") == "train"), split_df.filter(
        col("side") == "test"
    )


def get_train_validation_test_sets(
    split_df: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the training (folds 2 and up), validation (fold 1) and test (fold 0) sets."""
    fold = col("fold")
    return (
        split_df.filter(fold > VALIDATION_FOLD),
        split_df.filter(fold == VALIDATION_FOLD),
        split_df.filter(fold == TEST_FOLD),
    )


def measure_leakage(split_df: DataFrame, contrast: Contrast = GENDER) -> DataFrame:
    """Count, per group, the test patients who also appear in the training set, and their test rows."""
    is_test = col("side") == "test"
    patient_counts_df = split_df.groupBy("subject_id").agg(
        bool_or(~is_test).alias("trained_on"),
        *contrast.counts(train=~is_test, test=is_test),
    )
    group_counts = explode_structs(
        named_struct(group=value, train=col(f"train_{side}"), test=col(f"test_{side}"))
        for side, value in contrast.values.items()
    )
    in_test = col("test") > 0
    in_train = col("trained_on")
    return (
        patient_counts_df.select("trained_on", group_counts)
        .filter(in_test | (col("train") > 0))
        .groupBy(col("group").alias(contrast.column))
        .agg(
            F.sum("train").alias("train_rows"),
            F.sum("test").alias("test_rows"),
            count_where(in_train, "test").alias("leaked_rows"),
            count_if(in_test).alias("test_patients"),
            count_if(in_test & in_train).alias("leaked_patients"),
        )
        .withColumn("leaked_share", safe_ratio("leaked_rows", "test_rows"))
    )
