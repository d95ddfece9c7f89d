"""Audit the same scores under multiple settings of protected attribute, positive label and threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get

from cohort_audit.frames import with_count_below
from cohort_audit.functions.arrays import array_literal
from cohort_audit.functions.rates import (
    DEFAULT_THRESHOLD,
    positive_indicator,
    binarize_score,
    has_valid_score,
)
from cohort_audit.operators.categories import unpivot_columns
from cohort_audit.operators.fairness import compute_group_metrics
from cohort_audit.operators.groups import GENDER
from cohort_audit.operators.joins import skew_aware_join

MAX_COARSENING_THRESHOLDS = 10_000


def with_defaults(settings: DataFrame) -> DataFrame:
    """Fill null settings with the defaults: protected attribute gender, positive label 1 and threshold 0.5."""
    return settings.fillna(
        {
            "protected_attribute": GENDER.column,
            "positive_label": 1,
            "threshold": DEFAULT_THRESHOLD,
        }
    )


def _with_bucketed_scores(scored_df: DataFrame, settings: DataFrame) -> DataFrame:
    """Round each score up to the nearest configured threshold, which preserves every predicted label.

    If there are too many thresholds to collect, scores are left unchanged: results are the same, but the
    intermediate aggregate is larger.
    """
    threshold_rows = (
        settings.select("threshold").distinct().take(MAX_COARSENING_THRESHOLDS + 1)
    )
    if len(threshold_rows) > MAX_COARSENING_THRESHOLDS:
        return scored_df
    upper_bounds = array_literal(
        [*sorted(row.threshold for row in threshold_rows), float("inf")]
    )
    bucketed_df = with_count_below(
        scored_df, "exceeded", upper_bounds, col("score"), len(threshold_rows)
    )
    return bucketed_df.withColumn("score", get(upper_bounds, "exceeded"))


def audit_under_settings(
    predictions: DataFrame, settings: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute counts and rates per ``setting_id``, model and ``group_value`` in one pass over the predictions.

    ``settings`` is the output of :func:`with_defaults`. Settings whose protected attribute is not in
    ``attributes`` produce no rows.
    """
    counts_df = (
        _with_bucketed_scores(predictions.filter(has_valid_score()), settings)
        .select("model", "label", "score", unpivot_columns(attributes))
        .groupBy(
            "model", "label", "score", "column_name", col("value").alias("group_value")
        )
        .agg(count("*").alias("rows"))
    )
    positive_label = col("positive_label")
    joined_df = skew_aware_join(
        counts_df,
        settings.withColumnRenamed("protected_attribute", "column_name"),
        ["column_name"],
    )
    recoded_df = joined_df.withColumns(
        {
            "prediction": positive_indicator(
                binarize_score(col("threshold")), positive_label
            ),
            "label": positive_indicator(col("label"), positive_label),
        }
    )
    return compute_group_metrics(
        recoded_df, "group_value", ["setting_id", "model"], copies="rows"
    )
