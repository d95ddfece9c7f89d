"""Per-group calibration metrics, and recalibration with Platt scaling or isotonic regression."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
)

from cohort_audit.functions.statistics import log_loss, logit, score_bin
from cohort_audit.operators.logistic import (
    fit_logistic_by_group,
    aggregate_label_counts,
)
from cohort_audit.operators.ranking import (
    filter_valid_scored_rows,
    count_labels_by_score,
)
from cohort_audit.operators.running import assign_range_ids
from cohort_audit.runtime import pickle_module_by_value

# Scores are clipped to [epsilon, 1 - epsilon] to keep their log odds finite.
SCORE_EPSILON = 0.000001
RANGES_MERGED_AT_ONCE = 64

pickle_module_by_value(__name__)


def build_reliability_table(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare the mean score with the observed death rate per group, in ten equal-width score bins.

    Each row also includes its group's expected ``calibration_error``, ``brier`` score and ``log_loss``.
    """
    score = col("score")
    label = col("label")
    n = col("n")
    bins = (
        filter_valid_scored_rows(scored_df)
        .groupBy(*by, score_bin().alias("bin"))
        .agg(
            count("*").alias("n"),
            F.sum(label).alias("deaths"),
            avg(score).alias("mean_score"),
            avg(label).alias("death_rate"),
            F.abs(avg(label) - avg(score)).alias("calibration_error"),
            avg(F.pow(score - label, 2)).alias("brier"),
            avg(log_loss(score, label, 1 - label)).alias("log_loss"),
        )
    )
    group_window = Window.partitionBy(*by)
    metric_names = ("calibration_error", "brier", "log_loss")
    return bins.withColumns(
        {
            name: F.sum(n * col(name)).over(group_window) / F.sum(n).over(group_window)
            for name in metric_names
        }
    )


def fit_platt_scaling(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit Platt scaling on the log odds of the score, returning ``odds_factor`` and ``slope`` per group.

    Both parameters and ``loss_after`` are null if the score separates the classes, since no finite optimum exists.
    """
    clipped_score = least(
        greatest(col("score"), lit(SCORE_EPSILON)), lit(1 - SCORE_EPSILON)
    )
    label_counts = aggregate_label_counts(
        filter_valid_scored_rows(scored_df).withColumn("score", clipped_score),
        [*by, "score"],
    )
    score = col("score")
    positives = col("positives")
    negatives = col("negatives")

    def has_higher_score(class_count: Column, other_class_count: Column) -> Column:
        return F.max(when(class_count > 0, score)) > F.min(
            when(other_class_count > 0, score)
        )

    classes_overlap = has_higher_score(positives, negatives) & has_higher_score(
        negatives, positives
    )
    platt_params = fit_logistic_by_group(
        label_counts.withColumn("x", logit(score)), by, ["x"], having=classes_overlap
    ).select(
        struct(*by).alias("corrected"),
        exp(col("coefficients")[0]).alias("odds_factor"),
        col("coefficients")[1].alias("slope"),
        col("log_loss").alias("loss_after"),
    )
    n = F.sum(positives + negatives)
    baseline_metrics = label_counts.groupBy(*by).agg(
        n.alias("n"),
        (F.sum(log_loss(score, positives, negatives)) / n).alias("loss_before"),
    )
    joined_df = baseline_metrics.join(
        platt_params, struct(*by) == col("corrected"), "left"
    )
    return joined_df.select(
        *by, "n", "odds_factor", "slope", "loss_before", "loss_after"
    )


def fit_isotonic_regression(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact non-decreasing least-squares fit of label on score per group, as numbered steps.

    Adjacent violators can be pooled in any order, so each score range is first reduced to a few steps
    independently. Adjacent ranges are then merged hierarchically until one remains.
    """
    score_counts = count_labels_by_score(scored_df, by).select(
        *by,
        col("score").alias("low_score"),
        (col("positives") + col("negatives")).alias("n"),
        col("positives").alias("deaths"),
    )
    ranged_df, num_ranges = assign_range_ids(score_counts, by, [col("low_score")])
    initial_steps = ranged_df.select(
        *by,
        "range_id",
        lit(0).alias("step"),
        "low_score",
        col("low_score").alias("high_score"),
        "n",
        "deaths",
    )
    steps = _pool_within_ranges(initial_steps, by)
    while num_ranges > 1:
        num_ranges = math.ceil(num_ranges / RANGES_MERGED_AT_ONCE)
        parent_range_id = (col("range_id") / RANGES_MERGED_AT_ONCE).cast("int")
        steps = _pool_within_ranges(steps.withColumn("range_id", parent_range_id), by)
    return steps.drop("range_id").withColumn("fitted", col("deaths") / col("n"))


def _pool_within_ranges(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge adjacent steps within each range until the death rate is strictly increasing."""
    partition_cols = [*by, "range_id"]
    is_range_start = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("low_score")) == 1
    )
    sorted_steps = steps.withColumn("opens_range", is_range_start).sortWithinPartitions(
        *partition_cols, "low_score"
    )
    return sorted_steps.mapInArrow(pool_batches, steps.schema)


def pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool adjacent violators per range over a stream of sorted batches.

    Only the current batch and the few steps pooled so far are held in memory.
    """
    pooled: list[pa.RecordBatch] = []
    for batch in batches:
        is_range_start = batch["opens_range"].to_numpy(zero_copy_only=False)
        steps = batch.drop_columns("opens_range")
        for start, end in pairwise(
            np.union1d(np.flatnonzero(is_range_start), [0, len(is_range_start)])
        ):
            if is_range_start[start]:
                yield from pooled
                pooled = []
            pooled = [
                _pool_adjacent_violators(pa.concat_batches([*pooled, steps[start:end]]))
            ]
    yield from pooled


def _pool_adjacent_violators(steps: pa.RecordBatch) -> pa.RecordBatch:
    cum_rows, cum_deaths = (
        np.concatenate([[0], steps[name].to_numpy().cumsum()])
        for name in ("n", "deaths")
    )
    # The steps are the edges of the lower convex hull of cumulative deaths against cumulative rows. The rate after
    # a vertex must be positive and at least the rate before it, which prunes most points before the exact loop.
    rates = np.diff(cum_deaths) / np.diff(cum_rows)
    interior_indices = 1 + np.flatnonzero((rates[1:] > 0) & (rates[1:] >= rates[:-1]))
    candidates = np.concatenate([[0], interior_indices, [steps.num_rows]])
    hull: list[tuple[int, int, int]] = []
    for idx, x, y in zip(
        candidates.tolist(),
        cum_rows[candidates].tolist(),
        cum_deaths[candidates].tolist(),
    ):
        while len(hull) > 1:
            (_, x0, y0), (_, x1, y1) = hull[-2:]
            if (y1 - y0) * (x - x1) < (y - y1) * (x1 - x0):
                break
            hull.pop()
        hull.append((idx, x, y))

    vertex_indices = np.array([idx for idx, _, _ in hull])
    pooled = {
        name: steps[name].take(vertex_indices[:-1]) for name in steps.column_names
    }
    pooled.update(
        step=np.arange(1, len(vertex_indices)),
        high_score=steps["high_score"].take(vertex_indices[1:] - 1),
        n=np.diff(cum_rows[vertex_indices]),
        deaths=np.diff(cum_deaths[vertex_indices]),
    )
    return pa.record_batch(list(pooled.values()), steps.schema)
