"""Train candidate classifiers concurrently: cross-validation, tree model search and on-demand training requests."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    try_element_at,
    when,
)

from cohort_audit.models.classifiers import (
    BOOSTED,
    DEFAULT_HYPERPARAMETERS,
    FOREST,
    MODEL_NAMES,
    Classifier,
)
from cohort_audit.models.evaluation import AUC_METRICS, compute_auc_metrics
from cohort_audit.models.scoring import COPIES_COLUMN
from cohort_audit.models.training import TrainingSet
from cohort_audit.operators.cohort import NUMERIC_FEATURES
from cohort_audit.operators.logistic import aggregate_label_counts
from cohort_audit.operators.splits import get_train_validation_test_sets
from cohort_audit.runtime import (
    map_concurrently,
    materialize,
    scratch,
    create_literal_df,
)
from cohort_audit.sources.reports import log_rows

TREE_CANDIDATES = ((FOREST, 4), (FOREST, 8), (BOOSTED, 3), (BOOSTED, 5))
PARAMETERS = (
    "max_iter",
    "reg_param",
    "elastic_net_param",
    "num_trees",
    "max_depth",
    "seed",
)
INTEGER_PARAMETERS = ("max_iter", "num_trees", "max_depth", "seed")
# Inclusive lower and upper bounds for each parameter.
INFINITY = float("inf")
PARAMETER_RANGES = {
    "max_iter": (1, INFINITY),
    "reg_param": (0, INFINITY),
    "elastic_net_param": (0, 1),
    "num_trees": (1, INFINITY),
    "max_depth": (0, 30),
    "seed": (-INFINITY, INFINITY),
}


def cross_validate(
    split_df: DataFrame,
    classifiers: Mapping[str, Classifier],
    grids: Mapping[str, Mapping[str, Sequence[float]]] | None = None,
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Return exact out-of-fold AUC metrics per ``model`` and ``fold``, with each model's means across folds.

    ``split_df`` holds materialized, labelled rows with a ``fold``. ``grids`` maps classifier names to hyperparameter
    grids; each combination is a model, named like ``gbt(max_depth=3)``. ``best`` flags the highest ``mean_aupr``,
    with ties broken by model name.
    """
    spark = split_df.sparkSession
    candidates = list(_expand_param_grids(classifiers, grids or {}))

    def evaluate_fold(stats: Row) -> list[tuple]:
        with scratch(spark):
            training = TrainingSet(
                split_df.filter(col("fold") != stats.fold), categorical
            )
            holdout_counts = aggregate_label_counts(
                split_df.filter(col("fold") == stats.fold), training.inputs
            )
            auc_metrics = map_concurrently(
                spark,
                lambda candidate: compute_auc_metrics(
                    training.fit(*candidate[1:]), holdout_counts
                ),
                candidates,
            )
        return [
            (candidate[0], stats.fold, training.row_count, *stats[1:], *metrics)
            for candidate, metrics in zip(candidates, auc_metrics)
        ]

    fold_stats = split_df.groupBy("fold").agg(count("*"), F.sum("label")).collect()
    schema = "model string, fold int, train_rows bigint, n bigint, deaths bigint, auc double, aupr double"
    fold_metrics = create_literal_df(
        spark,
        (
            row
            for rows in map_concurrently(spark, evaluate_fold, fold_stats)
            for row in rows
        ),
        schema,
    )
    # Sum in a fixed order so that models with equal metrics get exactly equal means.
    all_folds = Window.unboundedPreceding, Window.unboundedFollowing
    window = Window.partitionBy("model").orderBy("fold").rowsBetween(*all_folds)
    results = fold_metrics.withColumns(
        {f"mean_{metric}": avg(metric).over(window) for metric in AUC_METRICS}
    )
    best_rows = results.orderBy(desc("mean_aupr"), "model").take(1)
    return results.withColumn(
        "best", col("model").isin([row.model for row in best_rows])
    )


def _expand_param_grids(
    classifiers: Mapping[str, Classifier],
    grids: Mapping[str, Mapping[str, Sequence[float]]],
) -> Iterator[tuple[str, Classifier, dict[str, float]]]:
    """Yield the name, classifier and overrides for each grid combination. Names include the values that vary."""
    for name, classifier in classifiers.items():
        grid = grids.get(name, {})
        for values in product(*grid.values()):
            suffix = ", ".join(
                f"{key}={value}"
                for key, value in zip(grid, values)
                if len(grid[key]) > 1
            )
            yield f"{name}({suffix})" if suffix else name, classifier, dict(
                zip(grid, values)
            )


def search_tree_models(
    train_df: DataFrame,
    validation_df: DataFrame,
    test_df: DataFrame,
    candidates: Sequence[tuple[str, int]] = TREE_CANDIDATES,
    copies: str | None = None,
) -> DataFrame:
    """Validate each ``(model, max_depth)`` candidate and evaluate only the ``chosen`` one on the test set.

    Selection is by highest validation AUPR, then smallest depth. ``copies`` names an optional column holding the
    number of rows that each row represents.
    """
    spark = train_df.sparkSession
    training = TrainingSet(train_df, copies=copies)
    validation_counts = aggregate_label_counts(validation_df, NUMERIC_FEATURES, copies)
    row_counts = (
        training.row_count,
        validation_counts.agg(F.sum(col("positives") + col("negatives"))).first()[0]
        or 0,
    )

    def run_trial(candidate: tuple[str, int]) -> Row:
        name, depth = candidate
        model = training.fit(name, {"max_depth": depth})
        auc, aupr = compute_auc_metrics(model, validation_counts)
        return Row(name=name, depth=depth, model=model, auc=auc, aupr=aupr)

    trials = map_concurrently(spark, run_trial, candidates)
    best_trial = min(trials, key=lambda trial: (-(trial.aupr or 0), trial.depth))
    test_auc, _ = compute_auc_metrics(
        best_trial.model, aggregate_label_counts(test_df, NUMERIC_FEATURES, copies)
    )
    results = create_literal_df(
        spark,
        [
            (
                trial.name,
                trial.depth,
                *row_counts,
                trial.auc,
                trial.aupr,
                trial is best_trial,
            )
            for trial in trials
        ],
        "model string, max_depth int, fit_rows bigint, validation_rows bigint, "
        "validation_auc double, validation_aupr double, chosen boolean",
    )
    return results.withColumn(
        "test_auc", when(col("chosen"), lit(test_auc).cast("double"))
    )


def search_trees_by_fold(
    split_df: DataFrame, candidates: Sequence[tuple[str, int]] = TREE_CANDIDATES
) -> DataFrame:
    """Run :func:`search_tree_models` on labelled rows with a ``fold``. The input need not be materialized.

    A single pass aggregates each fold's duplicate rows into counts, which training, validation and testing all reuse.
    """
    counts = materialize(
        split_df.groupBy("fold", *NUMERIC_FEATURES, "label").agg(
            count("*").alias(COPIES_COLUMN)
        )
    )
    return search_tree_models(
        *get_train_validation_test_sets(counts), candidates, COPIES_COLUMN
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Resolve each request's effective parameters and its ``status``: ``accepted`` or the rejection reason.

    The last non-null override of a parameter takes precedence. Parameters the model does not support are ignored.
    """

    def resolve_parameter(parameter: str) -> Column:
        applicable_models = [
            name for name in MODEL_NAMES if parameter in DEFAULT_HYPERPARAMETERS[name]
        ]
        defaults = (
            when(col("model") == name, DEFAULT_HYPERPARAMETERS[name][parameter])
            for name in applicable_models
        )
        default = coalesce(*defaults).cast("double")
        overrides = F.filter(
            "hyperparameters",
            lambda item: (item["name"] == parameter) & item["value"].isNotNull(),
        )
        return when(
            default.isNotNull(),
            coalesce(try_element_at(overrides, lit(-1))["value"], default),
        )

    def is_valid(parameter: str) -> Column:
        value = col(parameter)
        integer_check = value % 1 == 0 if parameter in INTEGER_PARAMETERS else lit(True)
        return value.isNull() | (
            (F.abs(value) < INFINITY)
            & value.between(*PARAMETER_RANGES[parameter])
            & integer_check
        )

    status = (
        when(~col("model").isin(*MODEL_NAMES).eqNullSafe(True), "unknown_model")
        .when(
            reduce(lambda left, right: left & right, map(is_valid, PARAMETERS)),
            "accepted",
        )
        .otherwise("bad_parameters")
    )
    resolved = requests.select(
        "request_id",
        "model",
        *(resolve_parameter(name).alias(name) for name in PARAMETERS),
    )
    return resolved.withColumn("status", status)


def run_requests(
    requests: DataFrame, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Train a model for each valid request and return its test ``auc``. Invalid requests are rejected and logged.

    Requests that resolve to the same model and parameters share one fit.
    """
    spark = requests.sparkSession
    resolved = resolve_requests(requests)
    is_accepted = col("status") == "accepted"
    rejection_message = f"Request turned down (known models: {', '.join(MODEL_NAMES)})"
    log_rows(rejection_message, resolved.filter(~is_accepted), logging.WARNING)

    training = TrainingSet(train_df)
    test_counts = aggregate_label_counts(test_df, NUMERIC_FEATURES)
    join_key = struct("model", *PARAMETERS)

    def train_and_evaluate(row: Row) -> tuple:
        model = training.fit(
            row.model,
            {
                name: _as_mllib_value(name, row[name])
                for name in DEFAULT_HYPERPARAMETERS[row.model]
            },
        )
        return *row, compute_auc_metrics(model, test_counts)[0]

    # Each of these rows is a training job to launch.
    configs = (
        resolved.filter(is_accepted).select("model", *PARAMETERS).distinct().collect()
    )
    schema = ", ".join(
        ["model string", *(f"{name} double" for name in PARAMETERS), "auc double"]
    )
    results = create_literal_df(
        spark, map_concurrently(spark, train_and_evaluate, configs), schema
    ).select(join_key.alias("recipe"), "auc")
    return resolved.join(results, join_key == col("recipe"), "left").select(
        "request_id",
        when(is_accepted, "trained").otherwise(col("status")).alias("status"),
        *PARAMETERS,
        "auc",
    )


def _as_mllib_value(parameter: str, value: float) -> float | int:
    """Convert a validated value to the type MLlib expects: a 64-bit seed, 32-bit count or double penalty."""
    if parameter == "seed":
        return (int(value) + 2**63) % 2**64 - 2**63
    return min(int(value), 2**31 - 1) if parameter in INTEGER_PARAMETERS else value
