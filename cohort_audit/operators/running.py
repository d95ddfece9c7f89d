"""Skew-resistant running aggregates for groups of any size.

A window partitioned by group processes each group in a single task, and one model or placeholder patient
can account for a third of a table. Instead, the sorted rows are split into ranges of roughly equal size, each
with its own window partition. Groups that span a range boundary get an offset from their preceding ranges.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    floor,
    from_json,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cohort_audit.frames import with_count_below
from cohort_audit.runtime import materialize, get_shuffle_partitions

# Up to this total row count, a single range is faster than range partitioning.
MAX_ROWS_UNCUT = 100_000
ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 32_768
SAMPLED_ROWS_PER_RANGE = 16


def assign_range_ids(
    df: DataFrame, by: Sequence[str], order: Sequence[Column]
) -> tuple[DataFrame, int]:
    """Materialize ``df``, split it into ranges of roughly equal size, and return it with the range count.

    Within a group, the added ``range_id`` is non-decreasing in ``order``. ``crosses_cut`` is true for every
    group that spans multiple ranges, and possibly for others. Boundaries are sampled and then embedded as
    literals, so range assignment is stable across task retries. Rows with equal ``by`` and ``order`` values
    share a range: pre-aggregate large ties, or add a tie-breaker column to ``order``.
    """
    materialized_df = materialize(df)
    row_count = materialized_df.count()
    if row_count <= MAX_ROWS_UNCUT:
        return (
            materialized_df.withColumns(
                {"crosses_cut": lit(False), "range_id": lit(0)}
            ),
            1,
        )

    group_hash = xxhash64(lit(0), *by)
    sort_key = struct(
        group_hash.alias("group"),
        *(expr.alias(f"order_{index}") for index, expr in enumerate(order)),
    )
    num_ranges = min(
        max(
            4 * get_shuffle_partitions(df.sparkSession),
            math.ceil(row_count / ROWS_PER_RANGE),
        ),
        MAX_RANGES,
    )
    sample_size = num_ranges * SAMPLED_ROWS_PER_RANGE
    sample_df = materialized_df.sample(
        fraction=sample_size / max(row_count, sample_size), seed=0
    ).select(sort_key.alias("key"))
    sorted_keys = (
        sample_df.orderBy("key").limit(2 * sample_size).select(to_json("key")).collect()
    )
    bounds = list(
        dict.fromkeys(
            row[0]
            for row in sorted_keys[SAMPLED_ROWS_PER_RANGE::SAMPLED_ROWS_PER_RANGE]
        )
    )

    bounds_array = from_json(
        lit(f"[{','.join(bounds)}]"), ArrayType(sample_df.schema["key"].dataType)
    )
    flagged_df = materialized_df.withColumn(
        "crosses_cut",
        group_hash.isin(sorted({json.loads(bound)["group"] for bound in bounds})),
    )
    return (
        with_count_below(flagged_df, "range_id", bounds_array, sort_key, len(bounds)),
        len(bounds) + 1,
    )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    *,
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_so_far``: the running sum, minimum or maximum per group, including the current row.

    Each column in ``sums`` also gets a group total, ``<column>_total``. ``order`` is ascending, so negate a
    numeric column to sort descending. It should uniquely identify each row within a group.
    """
    agg_funcs = {
        **dict.fromkeys(sums, F.sum),
        **dict.fromkeys(minima, F.min),
        **dict.fromkeys(maxima, F.max),
    }
    ranged_df, num_ranges = assign_range_ids(df, by, order)
    # Until the window is applied, ``<column>_total`` holds each row's contribution to the group total.
    window_input_df = ranged_df.withColumns(
        {"is_lead": lit(False), **{f"{name}_total": col(name) for name in sums}}
    )
    if num_ranges > 1:
        window_input_df = window_input_df.unionByName(
            _build_range_offset_rows(ranged_df, by, agg_funcs, sums),
            allowMissingColumns=True,
        )
        window = Window.partitionBy(*by, "range_id").orderBy(desc("is_lead"), *order)
    else:
        window = Window.partitionBy(*by).orderBy(*order)

    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_cols = {
        f"{name}_so_far": agg_func(name).over(running_window)
        for name, agg_func in agg_funcs.items()
    }
    agg_cols |= {
        f"{name}_total": F.sum(f"{name}_total").over(full_window) for name in sums
    }
    return (
        window_input_df.withColumns(agg_cols)
        .filter(~col("is_lead"))
        .select(*df.columns, *agg_cols)
    )


def _build_range_offset_rows(
    ranged_df: DataFrame,
    by: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
    sums: Sequence[str],
) -> DataFrame:
    """Build a leading offset row for each range of a group that spans a range boundary.

    Its value columns aggregate the preceding ranges, and its totals cover all ranges except its own. Each
    window partition here has one row per range, so at most ``MAX_RANGES`` rows.
    """
    window = Window.partitionBy(*by).orderBy("range_id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        ranged_df.filter("crosses_cut")
        .groupBy(*by, "range_id")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .select(
            *by,
            "range_id",
            lit(True).alias("is_lead"),
            *(
                agg_func(name).over(preceding_window).alias(name)
                for name, agg_func in agg_funcs.items()
            ),
            *(
                (F.sum(name).over(full_window) - col(name)).alias(f"{name}_total")
                for name in sums
            ),
        )
    )


def compute_exact_quantiles(
    value_counts: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: dict[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, with one column per entry in ``probabilities``.

    ``value_counts`` has one row per group and distinct non-null ``value``, with its row count in ``n``.
    This avoids Spark's exact ``percentile``, which buffers all of a group's values in one task's memory.
    """
    cumulative_df = with_running_aggregates(value_counts, by, [col(value)], sums=["n"])

    def value_at(position: Column) -> Column:
        return F.min(when(col("n_so_far") > position, col(value)))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("n_total") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_df.groupBy(*by).agg(
        *(interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )
