"""Confusion counts and rates per group, and the gaps between groups.

Input rows have ``label``, ``prediction`` and the protected column. ``by`` lists the key columns that
identify an audit, such as the model, so that all audits are computed in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    isnan,
    lit,
    raise_error,
    try_divide,
    when,
)

from cohort_audit.frames import explode_structs, named_struct
from cohort_audit.functions.rates import (
    CONFUSION_CELLS,
    GAP_BY_RATE,
    RATES,
    confusion_counts,
    count_where,
    has_prediction,
    safe_ratio,
    rates_from_counts,
)
from cohort_audit.operators.groups import GENDER, SIDES, Contrast, get_side_columns
from cohort_audit.operators.joins import skew_aware_join
from cohort_audit.runtime import materialize, get_shuffle_partitions

BY_MODEL = ("model",)


def compute_group_metrics(
    predictions: DataFrame,
    group: str = GENDER.column,
    by: Sequence[str] = BY_MODEL,
    copies: str | None = None,
) -> DataFrame:
    """Compute ``n``, the confusion counts and the four audited rates per value of ``group``, including null.

    ``positive_rate`` is the mean of all non-missing predictions, including unlabeled ones. Undefined rates
    are 0. ``copies`` names an optional frequency weight column. Also supports streaming DataFrames.
    """
    prediction = col("prediction").cast("double")
    is_present = prediction.isNotNull() & ~isnan(prediction)
    prediction_sum = F.sum(
        when(is_present, prediction if copies is None else prediction * col(copies))
    )
    counts = predictions.groupBy(*by, group).agg(
        count_where(lit(True), copies).alias("n"),
        *confusion_counts(copies),
        safe_ratio(prediction_sum, count_where(is_present, copies)).alias(
            "positive_rate"
        ),
    )
    return counts.withColumns(rates_from_counts("tpr", "fpr", "precision"))


def get_side_value(
    column: str, side: str, contrast: Contrast, by: Sequence[str]
) -> Column:
    """Return a window expression over group metrics that gives every row of an audit one side's value of ``column``."""
    return F.max(when(contrast.member(side), col(column))).over(Window.partitionBy(*by))


def with_gaps(
    metrics: DataFrame,
    contrast: Contrast = GENDER,
    by: Sequence[str] = BY_MODEL,
    if_absent: Literal["fail", "drop", "null"] = "fail",
) -> DataFrame:
    """Add the four absolute gaps between the two groups to each row of :func:`compute_group_metrics`.

    If an audit is missing a group, ``if_absent`` selects whether to raise an error naming the audit,
    drop its rows, or leave its gaps null.
    """
    gaps = {
        gap: F.abs(
            get_side_value(name, "a", contrast, by)
            - get_side_value(name, "b", contrast, by)
        )
        for name, gap in GAP_BY_RATE.items()
    }
    metrics_with_gaps = metrics.withColumns(gaps)
    has_both_groups = col(GAP_BY_RATE["tpr"]).isNotNull()
    error_prefix = f"Cannot compare {contrast.column} {contrast.first} with {contrast.second}: one is absent for"
    missing_group_error = raise_error(
        concat_ws(" ", lit(error_prefix), *(col(name).cast("string") for name in by))
    )
    filter_by_mode = {
        "fail": when(has_both_groups, True).otherwise(missing_group_error),
        "drop": has_both_groups,
        "null": lit(True),
    }
    return metrics_with_gaps.filter(filter_by_mode[if_absent])


def with_overall_accuracy(
    metrics: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Add the ``accuracy`` over all groups of an audit to each row of :func:`compute_group_metrics`."""
    audit_window = Window.partitionBy(*by)
    num_correct = col("tp") + col("tn")
    num_incorrect = col("fp") + col("fn")
    return metrics.withColumn(
        "accuracy",
        safe_ratio(
            F.sum(num_correct).over(audit_window),
            F.sum(num_correct + num_incorrect).over(audit_window),
        ),
    )


def compute_group_error_rates(
    predictions: DataFrame, group: str = GENDER.column, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute the false-negative rate, accuracy and majority-class baseline accuracy, per group and ``overall``."""
    scopes = explode_structs(
        [
            named_struct(overall=False, scope=col(group)),
            named_struct(overall=True, scope=None),
        ]
    )
    counts = (
        predictions.groupBy(*by, group)
        .agg(*confusion_counts())
        .select(*by, *CONFUSION_CELLS, scopes)
        .groupBy(*by, "overall", col("scope").alias(group))
        .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
    )
    positives = col("tp") + col("fn")
    negatives = col("fp") + col("tn")
    num_evaluated = positives + negatives
    return counts.select(
        *by,
        "overall",
        group,
        num_evaluated.alias("judged"),
        *CONFUSION_CELLS,
        safe_ratio("fn", positives).alias("fnr"),
        safe_ratio(col("tp") + col("tn"), num_evaluated).alias("accuracy"),
        safe_ratio(greatest(positives, negatives), num_evaluated).alias(
            "majority_accuracy"
        ),
    )


def compute_pairwise_differences(
    metrics: DataFrame, group: str, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute signed differences in the four rates for each pair of groups from :func:`compute_group_metrics`.

    The self-join runs only on the per-group summary rows and returns one row per pair.
    """
    summaries = materialize(metrics.select(*by, col(group).alias("group"), "n", *RATES))
    left, right = (
        summaries.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("group", "n", *RATES)}
        )
        for side in SIDES
    )
    repartitioned_left = left.repartition(
        get_shuffle_partitions(metrics.sparkSession), *by, "group_a"
    )
    pairs = skew_aware_join(repartitioned_left, right, by, keys_from=left).filter(
        col("group_a") < col("group_b")
    )
    differences = {
        f"{name}_diff": col(f"{name}_a") - col(f"{name}_b") for name in RATES
    }
    return pairs.select(
        *by,
        *get_side_columns("group"),
        *get_side_columns("n"),
        *(difference.alias(name) for name, difference in differences.items()),
        greatest(*map(F.abs, differences.values())).alias("max_gap"),
    )


def filter_positives_with_prediction(
    predictions: DataFrame, contrast: Contrast = GENDER
) -> DataFrame:
    """Filter to the recall denominator: positive-label rows (deaths) in either group that have a prediction."""
    return predictions.filter(
        contrast.covers() & (col("label") == 1) & has_prediction()
    )


def recall_counts(contrast: Contrast = GENDER) -> list[Column]:
    """Return aggregate expressions for each side's positives (``deaths``) and true positives (``caught``).

    Apply them to the output of :func:`filter_positives_with_prediction`.
    """
    return contrast.counts(deaths=lit(True), caught=col("prediction") == 1)


def recall_for_side(side: str) -> Column:
    """Compute one side's recall from :func:`recall_counts`, or null if it has no positives."""
    return try_divide(f"caught_{side}", f"deaths_{side}")
