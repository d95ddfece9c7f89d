"""Search for the smallest sample weight on the underserved group that equalizes recall between two groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cohort_audit.functions.rates import count_where, safe_ratio, rate_fractions
from cohort_audit.models.classifiers import BOOSTED
from cohort_audit.models.scoring import predict, repartition_for_scoring
from cohort_audit.models.training import TrainingSet
from cohort_audit.operators.groups import GENDER, SIDES, Contrast
from cohort_audit.operators.weights import LabelCounts
from cohort_audit.runtime import map_concurrently, materialize, create_literal_df

WEIGHTS_PER_STEP = 3
WEIGHT_GROWTH = 4.0
TOLERANCE = 0.02
RESOLUTION = 1.1


def tune_weight_for_equal_recall(
    train_df: DataFrame,
    validation_df: DataFrame,
    contrast: Contrast = GENDER,
    overrides: Mapping[str, float] | None = None,
    tolerance: float = TOLERANCE,
    resolution: float = RESOLUTION,
) -> DataFrame:
    """Refit boosted trees, upweighting the underserved group's deaths until both groups have the same recall.

    The baseline trial uses balanced class weights only and identifies the underserved group. The weight then grows until
    that group's validation recall trails by at most ``tolerance``, and the search interval narrows until an insufficient
    and a sufficient weight are within a factor of ``resolution``. Each step evaluates several weights concurrently.

    Returns one row per trial. ``chosen`` flags the smallest weight that closes the gap or, failing that, the
    smallest gap. ``stopped`` is the stop reason: ``closed``; ``jumps_over``, if the gap changes sign without falling
    within tolerance; or ``unreachable``, if the gap remains after the weight exceeds the training row count.

    The group is not a model feature, so closing the gap increases false positives in all groups, as reflected in
    ``accuracy`` and the false-positive rates.
    """
    if resolution <= 1:
        raise ValueError(f"The resolution is a factor above 1, not {resolution}")
    spark = train_df.sparkSession
    training_set = TrainingSet(
        train_df, protected=contrast.column, weighted_by=[contrast.column]
    )
    class_weight = LabelCounts.of(
        training_set.cells, contrast.column, copies="n"
    ).balanced()
    outcome_aggs = contrast.counts(
        deaths=col("label") == 1, survivals=col("label") == 0
    )
    counts_by_features = validation_df.groupBy(*training_set.inputs).agg(
        *outcome_aggs, count("*").alias("n")
    )
    validation_counts = materialize(
        repartition_for_scoring(counts_by_features, training_set.inputs)
    )

    def run_trial(weight_col: Column) -> Row:
        return _compute_error_metrics(
            predict(
                training_set.fit(BOOSTED, overrides, weight_col), validation_counts
            ),
            contrast,
        )

    results = {1.0: run_trial(class_weight)}
    underserved, advantaged = (
        ("a", "b") if results[1.0].tpr_a < results[1.0].tpr_b else ("b", "a")
    )
    is_upweighted = contrast.member(underserved) & (col("label") == 1)

    def get_recall_gap(weight: float) -> float:
        return (
            results[weight][f"tpr_{advantaged}"] - results[weight][f"tpr_{underserved}"]
        )

    def get_sufficiency_by_weight() -> dict[float, bool]:
        return {weight: get_recall_gap(weight) <= tolerance for weight in results}

    while weights := get_next_candidate_weights(
        get_sufficiency_by_weight(), resolution, training_set.row_count
    ):
        weight_cols = [
            class_weight * when(is_upweighted, weight).otherwise(1.0)
            for weight in weights
        ]
        results.update(zip(weights, map_concurrently(spark, run_trial, weight_cols)))

    gaps = {weight: abs(get_recall_gap(weight)) for weight in results}
    best_weight = min(gaps, key=lambda weight: (max(gaps[weight], tolerance), weight))
    stop_reason = (
        "closed"
        if gaps[best_weight] <= tolerance
        else (
            "jumps_over" if any(get_sufficiency_by_weight().values()) else "unreachable"
        )
    )
    report = create_literal_df(
        spark,
        [
            (
                trial,
                contrast.values[underserved],
                weight,
                *results[weight],
                gap,
                gap <= tolerance,
                weight == best_weight,
                stop_reason,
            )
            for trial, (weight, gap) in enumerate(gaps.items(), 1)
        ],
        "attempt int, underserved string, weight double, tpr_a double, tpr_b double, fpr_a double, fpr_b double, "
        "accuracy double, equal_opportunity_gap double, closed boolean, chosen boolean, stopped string",
    )
    return contrast.named(report, "tpr", "fpr")


def get_next_candidate_weights(
    sufficiency_by_weight: Mapping[float, bool], resolution: float, ceiling: float
) -> list[float]:
    """Return the next weights to evaluate, or an empty list when the search is finished.

    Weights grow geometrically until one is sufficient, then subdivide the interval below the smallest sufficient one.
    """
    upper_bound = min(
        (
            weight
            for weight, is_sufficient in sufficiency_by_weight.items()
            if is_sufficient
        ),
        default=None,
    )
    if upper_bound is None:
        lower_bound, ratio = max(sufficiency_by_weight), WEIGHT_GROWTH
        finished = lower_bound > ceiling
    else:
        lower_bound = max(
            (weight for weight in sufficiency_by_weight if weight < upper_bound),
            default=upper_bound,
        )
        ratio, finished = (upper_bound / lower_bound) ** (
            1 / (WEIGHTS_PER_STEP + 1)
        ), upper_bound <= lower_bound * resolution
    return (
        []
        if finished
        else [lower_bound * ratio**power for power in range(1, WEIGHTS_PER_STEP + 1)]
    )


def _compute_error_metrics(predictions: DataFrame, contrast: Contrast) -> Row:
    """Compute each group's recall and false-positive rate, and overall accuracy, from pre-aggregated outcome counts."""
    confusion_cells = {
        "tp": (1, "deaths"),
        "fp": (1, "survivals"),
        "fn": (0, "deaths"),
        "tn": (0, "survivals"),
    }
    confusion_aggs = (
        count_where(col("prediction") == prediction, f"{outcome}_{side}").alias(
            f"{cell}_{side}"
        )
        for cell, (prediction, outcome) in confusion_cells.items()
        for side in SIDES
    )
    counts = predictions.agg(*confusion_aggs, F.sum("n").alias("rows"))
    num_correct = col("tp_a") + col("tn_a") + col("tp_b") + col("tn_b")
    rates = (
        safe_ratio(*rate_fractions(f"_{side}")[name]).alias(f"{name}_{side}")
        for name in ("tpr", "fpr")
        for side in SIDES
    )
    return counts.select(
        *rates, safe_ratio(num_correct, "rows").alias("accuracy")
    ).first()
