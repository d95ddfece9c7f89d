"""Join rows to their group aggregates when the keys may be heavily skewed.

Partial aggregation shuffles at most one row per group and task. The aggregates are materialized and joined back,
with hot keys salted according to their exact row counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from cohort_audit.operators.joins import fits_broadcast
from cohort_audit.runtime import materialize, materialize_result, get_shuffle_partitions

ROWS_PER_SALT = 200
# Salt at most this many of the largest groups per shuffle task. Any other group is a small fraction of a task's input.
SALTED_GROUPS_PER_TASK = 8


def group_size() -> Column:
    """Return the row count aggregate that :func:`skew_join_groups` uses to detect hot keys."""
    return count("*").alias("group_size")


def skew_join_groups(
    df: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    strategy: str | None = "merge",
) -> DataFrame:
    """Inner or left join to the materialized ``groups``, which has one row per key with its ``group_size`` in ``df``.

    ``strategy`` is a join hint. Pass ``None`` if ``groups`` does not grow with ``df``: Spark broadcasts it if it fits.
    """
    if strategy is None and fits_broadcast(groups):
        return df.join(groups, list(on), how)
    salting_limit = SALTED_GROUPS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    hot_keys = (
        groups.filter(col("group_size") > ROWS_PER_SALT)
        .orderBy(desc("group_size"), *on)
        .limit(salting_limit)
    )
    required_salts = least(
        ceil(col("group_size") / ROWS_PER_SALT), lit(salting_limit)
    ).cast("int")
    salt_counts = broadcast(hot_keys.select(*on, required_salts.alias("salts")))
    num_salts = coalesce("salts", lit(1))
    # Row content spreads distinct rows and the partition id spreads duplicates; both are stable across task retries.
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salt = pmod(F.hash(*hashable_cols, spark_partition_id()), num_salts)
    left = df.join(salt_counts, list(on), "left").withColumn("salt", salt).drop("salts")
    right = groups.join(salt_counts, list(on), "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return left.join(
        right.hint(strategy) if strategy else right, [*on, "salt"], how
    ).drop("salt", "salts")


def with_group_aggregate(df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Add ``agg_expr`` and ``group_size``, aggregated by ``key``, to each row. Reads ``df`` twice."""
    base_df = df.drop("group_size")
    return skew_join_groups(
        base_df, materialize(base_df.groupBy(key).agg(agg_expr, group_size())), [key]
    )


def find_duplicate_key_rows(
    df: DataFrame, key: str, weight: Column | int = 1
) -> DataFrame:
    """Materialize the rows with a duplicate ``key``, adding ``group_size``. Each row counts as ``weight`` occurrences."""

    def find_duplicates() -> DataFrame:
        materialized = materialize(df)
        counts = materialized.groupBy(key).agg(F.sum(lit(weight)).alias("group_size"))
        return skew_join_groups(
            materialized, materialize(counts.filter("group_size > 1")), [key]
        )

    return materialize_result(df.sparkSession, find_duplicates)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``id`` in the edge list ``pairs`` (``a``, ``b``) to its ``component``, the smallest reachable id.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until only stars remain. No step increases the
    edge count, and the number of steps is logarithmic in the component size.
    """
    low, high = col("low"), col("high")
    edges = _materialize_edges(pairs, col("a"), col("b"))
    while True:
        symmetric_edges = edges.select(low.alias("id"), high.alias("other")).union(
            edges.select(high, low)
        )
        nodes = materialize(
            symmetric_edges.groupBy("id").agg(
                F.min("other").alias("least"), group_size()
            )
        )
        if nodes.filter("least < id AND group_size > 1").isEmpty():
            return edges.select(high.alias("id"), low.alias("component"))
        # Connect each node's larger neighbours (large-star), then its smaller ones (small-star), to its smallest one.
        joined = skew_join_groups(edges, nodes.withColumnRenamed("id", "low"), ["low"])
        large_star_edges = materialize(
            joined.select(least("least", low).alias("low"), high)
        )
        joined = with_group_aggregate(
            large_star_edges, "high", F.min(low).alias("least")
        )
        edges = _materialize_edges(
            joined, col("least"), when(low == col("least"), high).otherwise(low)
        )


def _materialize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = least(src, dst).alias("low"), greatest(src, dst).alias("high")
    return materialize(df.filter(src != dst).select(*endpoints).distinct())
