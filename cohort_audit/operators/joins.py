"""Equi-joins that handle data skew by salting hot keys."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cohort_audit.frames import quote_column_names
from cohort_audit.runtime import get_shuffle_partitions

# Number of equal-sized logical splits per shuffle task. A key is hot if its rows exceed one split.
SPLITS_PER_TASK = 8
MAX_SPLITS = 20_000
SAMPLED_ROWS_PER_SPLIT = 25
# Spark estimates table size from compressed files, where a row may take 2 bytes versus over 100 when broadcast.
MAX_BROADCAST_ROWS = 500_000
# A sort-merge join task sorts its partition of both sides in memory. This many rows take a few hundred megabytes.
ROWS_PER_TASK = 2_000_000


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``lookup_df``, handling skewed join keys in ``rows``.

    If ``lookup_df`` is within the session's broadcast threshold, Spark broadcasts it. Otherwise, hot keys
    are detected by sampling and salted across tasks, and only their matching rows in ``lookup_df`` are
    replicated. Sampling affects partition balance, never the result.

    Pass ``keys_from`` to sample it instead of ``rows`` when it has the same keys and is cheaper to read.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or a left join, not {how!r}")
    salt_cols = []
    if not fits_broadcast(lookup_df):
        key = _key_hash(_resolve_join_key_types(rows, lookup_df, on))
        keys_df = rows if keys_from is None else keys_from
        rows, lookup_df, salt_cols = _salt_hot_keys(
            rows, lookup_df, key, _hot_keys(keys_df, key, keys_df.count()), "salt"
        )
    return rows.join(lookup_df, [*on, *salt_cols], how).drop(*salt_cols)


def make_many_to_many_join(
    right: DataFrame, on: Sequence[str], keys_from: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner-joins to ``right`` like :func:`skew_aware_join`, handling skew on both sides.

    The hot keys of ``right`` are sampled from ``keys_from`` once and cached across calls. If ``keys_from`` exceeds
    ``MAX_BROADCAST_ROWS`` and the left side is large, a sort-merge join is used regardless of the file size of
    ``right``. The partition count is increased if the session's shuffle partitions would exceed ``ROWS_PER_TASK`` each.
    """
    get_right_count = cache(keys_from.count)

    def is_right_small() -> bool:
        return get_right_count() <= MAX_BROADCAST_ROWS

    @cache
    def get_right_hot_keys(key_schema: StructType) -> tuple[list[int], int]:
        return _hot_keys(keys_from, _key_hash(key_schema), get_right_count())

    def join(left: DataFrame) -> DataFrame:
        if fits_broadcast(right) and is_right_small():
            return left.join(right, list(on))
        key_schema = _resolve_join_key_types(left, right, on)
        key = _key_hash(key_schema)
        left_count = left.count()
        left, salted_right, left_salt = _salt_hot_keys(
            left, right, key, _hot_keys(left, key, left_count), "left_salt"
        )
        salted_right, left, right_salt = _salt_hot_keys(
            salted_right, left, key, get_right_hot_keys(key_schema), "right_salt"
        )
        salt_cols = [*left_salt, *right_salt]
        if not fits_broadcast(left):
            num_partitions = _get_num_partitions(
                left.sparkSession, left_count + get_right_count()
            )
            if num_partitions > get_shuffle_partitions(left.sparkSession):
                keys = [
                    *(col(field.name).cast(field.dataType) for field in key_schema),
                    *salt_cols,
                ]
                left = left.repartition(num_partitions, *keys)
                salted_right = salted_right.repartition(num_partitions, *keys)
            if not is_right_small():
                # After column pruning, even a table over the broadcast threshold may look small to Spark.
                salted_right = salted_right.hint("merge")
        return left.join(salted_right, [*on, *salt_cols]).drop(*salt_cols)

    return join


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _get_num_partitions(spark: SparkSession, size: int) -> int:
    """Return the partition count for ``size`` rows, at least the session's number of shuffle partitions."""
    return max(get_shuffle_partitions(spark), math.ceil(size / ROWS_PER_TASK))


def _resolve_join_key_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> StructType:
    """Return the schema of the join keys after type widening."""
    return left.select(*on).union(right.select(*on)).schema


def _key_hash(key_schema: StructType) -> Column:
    """Hash the join keys after casting to ``key_schema``, so equal keys hash the same on both sides."""
    return xxhash64(*(col(field.name).try_cast(field.dataType) for field in key_schema))


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: Column,
    hot_keys: tuple[list[int], int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add the join key ``salt_col`` if any key is hot. Return both sides and a list of the added column names."""
    hot_hashes, num_salts = hot_keys
    if not hot_hashes:
        return skewed_df, other_df, []
    is_hot = key.isin(hot_hashes)
    # Hashing row values spreads distinct rows, and the partition ID spreads exact duplicates. Unlike a
    # random salt, both are deterministic across task retries.
    salt = pmod(
        F.hash(*_get_id_columns(skewed_df), spark_partition_id()), lit(num_salts)
    )
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return (
        skewed_df.withColumn(salt_col, when(is_hot, salt).otherwise(0)),
        other_df.withColumn(salt_col, all_salts),
        [salt_col],
    )


def _get_id_columns(rows: DataFrame) -> list[str]:
    """Return the ID columns, or all columns if there are none. Hashing every column prevents column pruning."""
    return quote_column_names(
        [name for name in rows.columns if name.endswith("_id")] or rows.columns
    )


def _hot_keys(rows: DataFrame, key: Column, size: int) -> tuple[list[int], int]:
    """Sample from the ``size`` input rows and return the hot key hashes and the salt count the hottest key needs."""
    sample_size = (
        min(_get_num_partitions(rows.sparkSession, size) * SPLITS_PER_TASK, MAX_SPLITS)
        * SAMPLED_ROWS_PER_SPLIT
    )
    sample_df = rows.select(key).sample(
        fraction=sample_size / max(size, sample_size), seed=0
    )
    key_counts = Counter(row[0] for row in sample_df.collect())
    hot_hashes = sorted(
        key for key, count in key_counts.items() if count > SAMPLED_ROWS_PER_SPLIT
    )
    return hot_hashes, math.ceil(
        max(key_counts.values(), default=0) / SAMPLED_ROWS_PER_SPLIT
    )
