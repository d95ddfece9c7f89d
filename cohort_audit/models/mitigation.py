"""Compare bias mitigation strategies for closing a recall gap, and measure their trade-offs.

Models are fitted on the training set, all tuning uses the validation set, and only the final evaluation uses the test
set; ``operators.splits.split_by_key`` assigns the rows. Four strategies are compared:

``baseline``       the unmitigated model
``thresholds``     the same scores, with a cutoff per group that matches the best group's validation recall
``class_weights``  refitted with balanced labels and double weight on the group with the lowest recall
``reweighing``     refitted with weights that make label and group independent
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial
from operator import call

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dense_rank, desc, first, lit, when

from cohort_audit.frames import explode_structs, named_struct, union_all
from cohort_audit.functions.rates import (
    DEFAULT_THRESHOLD,
    GAP_BY_RATE,
    GAPS,
    positive_indicator,
    count_where,
    binarize_score,
)
from cohort_audit.models.classifiers import Classifier
from cohort_audit.models.evaluation import AUC_METRICS
from cohort_audit.models.scoring import (
    COPIES_COLUMN,
    deduplicate_with_counts,
    predict,
    score_rows,
)
from cohort_audit.models.training import TrainingSet
from cohort_audit.operators.fairness import (
    compute_group_metrics,
    with_gaps,
    with_overall_accuracy,
)
from cohort_audit.operators.groups import GENDER, SIDES, Contrast
from cohort_audit.operators.ranking import compute_exact_auc
from cohort_audit.operators.splits import get_train_validation_test_sets
from cohort_audit.operators.thresholds import find_cutoffs_for_recall
from cohort_audit.operators.weights import LabelCounts
from cohort_audit.runtime import map_concurrently, materialize

STRATEGY_KEY = ("model", "strategy")
MIN_GROUP_PERCENT = 5


@dataclass(frozen=True)
class MitigationConfig:
    """The ``classifiers`` to evaluate, by name, with training and prediction settings; see ``config.StudyConfig``."""

    classifiers: Mapping[str, Classifier]
    overrides: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    categorical: Sequence[str] = ()
    threshold: float = DEFAULT_THRESHOLD
    positive_label: int = 1


def compare_mitigations(
    split_df: DataFrame, config: MitigationConfig, contrast: Contrast = GENDER
) -> DataFrame:
    """Return fairness metrics for two groups, with one row per model, strategy and group.

    A group without positive validation rows has recall 0, in which case neither group gets a cutoff.
    """
    metrics = _compute_mitigated_metrics(
        split_df.filter(contrast.covers()),
        config,
        contrast.column,
        list(contrast.values.values()),
    )
    return with_gaps(metrics, contrast, STRATEGY_KEY)


def compare_across_groups(
    split_df: DataFrame,
    config: MitigationConfig,
    group_col: str,
    min_percent: int = MIN_GROUP_PERCENT,
) -> DataFrame:
    """Return fairness metrics and ``rank`` for each model and strategy, with one row per value of ``group_col``.

    Values covering under ``min_percent`` of the training rows are too rare to tune on and are merged into the null
    group. Each gap is the maximum rate minus the minimum. AUC metrics always refer to label 1, regardless of
    ``positive_label``.
    """
    train_df, _, _ = get_train_validation_test_sets(split_df)
    frequent_groups = (
        train_df.groupBy(group_col)
        .count()
        .filter(100 * col("count") >= min_percent * train_df.count())
    )
    group_or_null = when(
        col(group_col).isin([value for value, _ in frequent_groups.collect()]),
        col(group_col),
    )
    window = Window.partitionBy(*STRATEGY_KEY)
    gaps = {
        gap: F.max(rate).over(window) - F.min(rate).over(window)
        for rate, gap in GAP_BY_RATE.items()
    }
    return _with_strategy_rank(
        _compute_mitigated_metrics(
            split_df.withColumn(group_col, group_or_null), config, group_col
        ).withColumns(gaps)
    )


def rank_strategies(comparison: DataFrame, contrast: Contrast = GENDER) -> DataFrame:
    """Aggregate the output of :func:`compare_mitigations` to one row per model and strategy, and add ``rank``."""
    strategies = comparison.groupBy(*STRATEGY_KEY).agg(
        F.sum("n").alias("n"),
        *(first(name).alias(name) for name in (*AUC_METRICS, "accuracy")),
        *(
            F.max(when(contrast.member(side), col("tpr"))).alias(f"tpr_{side}")
            for side in SIDES
        ),
        *(first(name).alias(name) for name in GAPS),
    )
    return contrast.named(_with_strategy_rank(strategies), "tpr")


def _with_strategy_rank(strategies: DataFrame) -> DataFrame:
    """Rank each model's strategies by smallest recall gap, then highest accuracy. Rank 1 is the recommendation."""
    window = Window.partitionBy("model").orderBy(
        "equal_opportunity_gap", desc("accuracy"), "strategy"
    )
    return strategies.withColumn("rank", dense_rank().over(window))


def _compute_mitigated_metrics(
    split_df: DataFrame,
    config: MitigationConfig,
    group_col: str,
    required_groups: Sequence[str] = (),
) -> DataFrame:
    """Compute counts, rates, AUC metrics and accuracy by model, strategy and the low-cardinality ``group_col``."""
    spark, (train_df, validation_df, test_df) = (
        split_df.sparkSession,
        get_train_validation_test_sets(split_df),
    )
    training = TrainingSet(
        train_df, config.categorical, protected=group_col, weighted_by=[group_col]
    )
    label_counts = LabelCounts.of(training.cells, group_col, copies="n")
    default_prediction = binarize_score(config.threshold)
    holdout_dfs = validation_df.filter(col("label") == config.positive_label), test_df
    validation_positives, test_counts = (
        deduplicate_with_counts(df, [*training.inputs, group_col, "label"])
        for df in holdout_dfs
    )

    def fit(name: str, weight: Column | None = None) -> PipelineModel:
        return training.fit(
            config.classifiers[name], config.overrides.get(name), weight
        )

    def evaluate(name: str, model: PipelineModel, **predictions: Column) -> DataFrame:
        """Compute group metrics for each strategy that thresholds this model's scores, plus their shared AUCs."""
        columns = lit(name).alias("model"), group_col, "label", "score", COPIES_COLUMN
        scored = materialize(score_rows(model, test_counts).select(*columns))
        per_strategy = explode_structs(
            named_struct(strategy=strategy, prediction=expr)
            for strategy, expr in predictions.items()
        )
        recoded = {
            column: positive_indicator(col(column), config.positive_label)
            for column in ("label", "prediction")
        }
        metrics = compute_group_metrics(
            scored.select("*", per_strategy).withColumns(recoded),
            group_col,
            STRATEGY_KEY,
            COPIES_COLUMN,
        )
        return materialize(
            metrics.join(
                compute_exact_auc(scored, copies=COPIES_COLUMN).select(
                    "model", *AUC_METRICS
                ),
                "model",
            )
        )

    def evaluate_baseline_strategies(name: str) -> DataFrame:
        baseline = fit(name)
        predicted = predict(baseline, validation_positives, config.threshold)
        validation_scores = materialize(
            predicted.select(group_col, "score", "prediction", COPIES_COLUMN)
        )
        is_true_positive = col("prediction") == config.positive_label
        recall_counts = validation_scores.groupBy(group_col).agg(
            count_where(is_true_positive, COPIES_COLUMN), F.sum(COPIES_COLUMN)
        )
        recalls = {
            value: Fraction(true_positives, total)
            for value, true_positives, total in recall_counts.collect()
        }

        def evaluate_thresholds() -> DataFrame:
            cutoffs = []
            if recalls and recalls.keys() >= set(required_groups):
                target_recall = max(recalls.values())
                cutoffs = find_cutoffs_for_recall(
                    validation_scores,
                    group_col,
                    target_recall,
                    config.positive_label,
                    COPIES_COLUMN,
                ).collect()
            group_predictions = (
                when(
                    col(group_col).eqNullSafe(value),
                    (col("score") >= cutoff).cast("double"),
                )
                for value, cutoff in cutoffs
            )
            return evaluate(
                name,
                baseline,
                baseline=default_prediction,
                thresholds=coalesce(*group_predictions, default_prediction),
            )

        def evaluate_class_weights() -> DataFrame:
            weight = label_counts.class_weight(
                _has_lowest_recall(
                    group_col, dict.fromkeys(required_groups, Fraction(0)) | recalls
                )
            )
            return evaluate(name, fit(name, weight), class_weights=default_prediction)

        return union_all(
            map_concurrently(spark, call, [evaluate_thresholds, evaluate_class_weights])
        )

    def evaluate_reweighing(name: str) -> DataFrame:
        return evaluate(
            name, fit(name, label_counts.reweighing()), reweighing=default_prediction
        )

    jobs = [
        partial(func, name)
        for func in (evaluate_baseline_strategies, evaluate_reweighing)
        for name in config.classifiers
    ]
    return with_overall_accuracy(
        union_all(map_concurrently(spark, call, jobs)), STRATEGY_KEY
    )


def _has_lowest_recall(
    group_col: str, recalls: Mapping[str | None, Fraction]
) -> Column:
    """Return whether a row is in the group with the lowest recall. Ties are broken by sort order, nulls first."""
    if not recalls:
        return lit(False)
    return col(group_col).eqNullSafe(
        min(recalls, key=lambda value: (recalls[value], value is not None, value))
    )
