"""Evaluate logistic models on held-out data: by fold, by year and by feature set.

``operators.logistic`` fits all models of a job together, sharing a few passes over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from cohort_audit.frames import union_all
from cohort_audit.functions.arrays import array_literal
from cohort_audit.functions.rates import binarize_score, has_label
from cohort_audit.functions.statistics import log_loss, logistic_probability
from cohort_audit.functions.times import utc_year
from cohort_audit.models.evaluation import build_dashboard
from cohort_audit.operators.cohort import NUMERIC_FEATURES
from cohort_audit.operators.logistic import (
    fit_logistic_by_group,
    aggregate_label_counts,
)
from cohort_audit.operators.ranking import compute_auc_from_counts, sum_counts_by_score
from cohort_audit.operators.splits import FOLDS
from cohort_audit.runtime import map_concurrently, materialize

# Elastic-net parameter grid, as (regularization strength, L1 ratio).
PENALTIES = ((0.0, 0.0), (0.1, 0.0), (0.01, 0.5), (0.1, 0.5))
MIN_PAST_ROWS_PER_LABEL = 20


def _expand_to_training_folds(label_counts: DataFrame, num_folds: int) -> DataFrame:
    """Replicate each row for every ``fold`` whose model trains on it, i.e. all folds except its own."""
    return label_counts.withColumn(
        "fold",
        explode(array_remove(array_literal(range(num_folds), "int"), col("fold"))),
    )


def _score_with_fits(
    df: DataFrame, fits: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Add ``score`` from the matching fitted model, defaulting to 0.5 where there was no training data.

    ``fits`` is safe to broadcast: it has one small row per fold and setting, or per year.
    """
    coefficients = broadcast(
        fits.select(*on, "coefficients", col("n").alias("train_rows"))
    )
    score = coalesce(
        logistic_probability(col("coefficients"), NUMERIC_FEATURES), lit(0.5)
    )
    return df.join(coefficients, on, how).withColumn("score", score)


def out_of_fold_predictions(split_df: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add ``score`` and ``prediction`` from the model trained on all folds except the row's own.

    The input is scanned twice, so it should be materialized.
    """
    labeled_df = split_df.filter(has_label())
    label_counts = aggregate_label_counts(labeled_df, ["fold", *NUMERIC_FEATURES])
    fits = fit_logistic_by_group(
        _expand_to_training_folds(label_counts, num_folds), ["fold"], NUMERIC_FEATURES
    )
    return _score_with_fits(labeled_df, fits, ["fold"], "left").select(
        *split_df.columns, "score", binarize_score().alias("prediction")
    )


def cross_validate_penalties(
    split_df: DataFrame,
    penalties: Sequence[tuple[float, float]] = PENALTIES,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Compute held-out ``auc`` and ``log_loss`` per elastic-net ``setting`` (1-based) and ``fold``.

    ``best`` flags the setting with the highest ``mean_auc``. Ties go to the first setting.
    """
    label_counts = aggregate_label_counts(split_df, ["fold", *NUMERIC_FEATURES])
    setting_ids = explode(sequence(lit(1), lit(len(penalties))))
    by = ["setting", "fold"]
    fits = fit_logistic_by_group(
        _expand_to_training_folds(label_counts, num_folds).withColumn(
            "setting", setting_ids
        ),
        by,
        NUMERIC_FEATURES,
        lasso=element_at(
            array_literal([strength * l1_ratio for strength, l1_ratio in penalties]),
            col("setting"),
        ),
        ridge=element_at(
            array_literal(
                [strength * (1 - l1_ratio) for strength, l1_ratio in penalties]
            ),
            col("setting"),
        ),
    )
    positives = col("positives")
    negatives = col("negatives")
    mean_loss = F.sum(log_loss(col("score"), positives, negatives)) / F.sum(
        positives + negatives
    )
    held_out_counts = sum_counts_by_score(
        _score_with_fits(
            label_counts.withColumn("setting", setting_ids), fits, by, "left"
        ),
        by,
    )
    fold_metrics = compute_auc_from_counts(
        held_out_counts, by, mean_loss.alias("log_loss")
    )

    mean_auc = avg("auc").over(Window.partitionBy("setting")).alias("mean_auc")
    cv_results = materialize(
        fold_metrics.select(
            *by, (positives + negatives).alias("n"), "auc", "log_loss", mean_auc
        )
    )
    best_rows = cv_results.orderBy(desc("mean_auc"), "setting").take(1)
    return cv_results.withColumn(
        "best", col("setting").isin([row.setting for row in best_rows])
    )


def compare_feature_sets(
    train_df: DataFrame, test_df: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build a dashboard with one logistic model per named set of numeric features, keyed by ``inputs``.

    The decision threshold is the training death rate, because at 0.5 a weak model predicts no positives.
    """

    def fit_and_predict(name: str) -> DataFrame:
        features = feature_sets[name]
        label_counts = aggregate_label_counts(train_df, features).withColumn(
            "inputs", lit(name)
        )
        fit = fit_logistic_by_group(label_counts, ["inputs"], features)
        score = logistic_probability(fit.select("coefficients").scalar(), features)
        scored_df = test_df.select(
            lit(name).alias("inputs"), "gender", "label", score.alias("score")
        )
        return materialize(
            scored_df.withColumn(
                "prediction",
                binarize_score(fit.select(col("events") / col("n")).scalar()),
            )
        )

    return build_dashboard(
        union_all(
            map_concurrently(train_df.sparkSession, fit_and_predict, feature_sets)
        ),
        by=["inputs"],
        if_absent="null",
    )


def backtest_by_year(df: DataFrame, group: str = "gender") -> DataFrame:
    """Backtest per UTC admission year and group, training on all stays that ended before that year.

    Years with too few training rows of either label are skipped.
    """
    dated_df = df.withColumns(
        {
            "admit_year": utc_year("admittime"),
            "ended_in": utc_year(greatest("admittime", "dischtime")),
        }
    )
    label_counts = aggregate_label_counts(
        dated_df, ["admit_year", "ended_in", group, *NUMERIC_FEATURES]
    )
    # Timestamps are parsed with four-digit years, which bounds the size of this collect.
    years = array_literal(
        [
            row.admit_year
            for row in label_counts.select("admit_year").distinct().collect()
        ],
        "int",
    )
    train_counts = label_counts.withColumn(
        "admit_year", explode(F.filter(years, lambda year: year > col("ended_in")))
    )
    has_min_rows = (
        least(F.sum("positives"), F.sum("negatives")) >= MIN_PAST_ROWS_PER_LABEL
    )
    fits = fit_logistic_by_group(
        train_counts, ["admit_year"], NUMERIC_FEATURES, having=has_min_rows
    )

    by = ["admit_year", group, "train_rows"]
    n = col("positives") + col("negatives")
    mean_score = (F.sum(n * col("score")) / F.sum(n)).alias("mean_score")
    scored_df = _score_with_fits(label_counts, fits, ["admit_year"], "inner")
    metrics = compute_auc_from_counts(
        sum_counts_by_score(scored_df, by), by, mean_score
    )
    return metrics.select(
        *by, n.alias("n"), col("positives").alias("deaths"), "mean_score", "auc"
    )
