"""The evaluation dashboard shared by all models: ranking metrics and fairness gaps between groups."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from cohort_audit.functions.rates import GAPS, positive_indicator, has_label
from cohort_audit.models.scoring import PREDICTION_COLUMNS, score_rows
from cohort_audit.operators.fairness import BY_MODEL, compute_group_metrics, with_gaps
from cohort_audit.operators.groups import GENDER, Contrast
from cohort_audit.operators.ranking import (
    compute_auc_from_counts,
    compute_exact_auc,
    sum_counts_by_score,
)
from cohort_audit.runtime import materialize
from cohort_audit.sources.reports import log_rows

AUC_METRICS = ("auc", "aupr")


def build_dashboard(
    predictions: DataFrame,
    contrast: Contrast = GENDER,
    by: Sequence[str] = BY_MODEL,
    if_absent: Literal["fail", "drop", "null"] = "fail",
    positive_label: int = 1,
    copies: str | None = None,
) -> DataFrame:
    """Compute confusion counts and rates per audit and group, with each audit's exact AUC, AUPR and four fairness gaps.

    ``positive_label`` sets the positive class for all metrics. ``predictions`` is scanned twice, so it should be
    materialised. ``copies`` names an optional frequency weight column.
    """
    outcome_cols = ("label", "prediction")
    flagged_df = predictions.withColumn("has_label", has_label())
    recoded_df = flagged_df.withColumns(
        {name: positive_indicator(col(name), positive_label) for name in outcome_cols}
    )
    if positive_label == 0:
        recoded_df = recoded_df.withColumn("score", 1 - col("score"))
    metrics = with_gaps(
        compute_group_metrics(recoded_df, contrast.column, by, copies),
        contrast,
        by,
        if_absent,
    )
    joined_df = metrics.join(
        compute_exact_auc(recoded_df.filter("has_label"), by, copies).select(
            *by, *AUC_METRICS
        ),
        list(by),
    )
    return joined_df.select(
        *(name for name in metrics.columns if name not in GAPS), *AUC_METRICS, *GAPS
    )


def with_model_metrics(predictions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join each prediction to its model's AUC, AUPR and fairness gaps. ``metrics`` has one row per trained model."""
    return predictions.join(broadcast(metrics), "model").select(
        "model", *PREDICTION_COLUMNS, *AUC_METRICS, *GAPS
    )


def log_dashboard(
    predictions: DataFrame, by: Sequence[str], contrast: Contrast = GENDER
) -> None:
    """Log each audit's AUC, AUPR and fairness gaps."""
    summary = build_dashboard(predictions, contrast, by, if_absent="null").select(
        *by, *AUC_METRICS, *GAPS
    )
    log_rows("Held-out quality and gaps", summary.distinct().orderBy(*by))


def materialize_and_log_metrics(predictions: DataFrame, model_name: str) -> DataFrame:
    """Materialise and return one model's predictions, logging their AUC, AUPR and fairness gaps."""
    materialized_df = materialize(predictions)
    log_dashboard(materialized_df.withColumn("model", lit(model_name)), BY_MODEL)
    return materialized_df


def compute_auc_metrics(
    model: PipelineModel, label_counts: DataFrame
) -> tuple[float | None, float | None]:
    """Compute a model's exact AUC and AUPR from the output of ``logistic.aggregate_label_counts``.

    Each distinct input is scored once, however many rows share it. Returns ``(None, None)`` if there are no rows.
    """
    scored_df = score_rows(model, label_counts).withColumn("model", lit(model.uid))
    metrics = compute_auc_from_counts(
        sum_counts_by_score(scored_df, BY_MODEL), BY_MODEL
    ).first()
    return (metrics.auc, metrics.aupr) if metrics else (None, None)
