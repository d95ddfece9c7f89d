"""Jobs that mitigate gender gaps through threshold tuning and weighted training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from cohort_audit.frames import union_all
from cohort_audit.functions.rates import CONFUSION_CELLS, DEFAULT_THRESHOLD, GAPS
from cohort_audit.models.classifiers import LOGISTIC, TREE_MODELS
from cohort_audit.models.evaluation import AUC_METRICS, materialize_and_log_metrics
from cohort_audit.models.mitigation import (
    STRATEGY_KEY,
    MitigationConfig,
    compare_across_groups,
    compare_mitigations,
    rank_strategies,
)
from cohort_audit.models.scoring import PREDICTION_COLUMNS, predict
from cohort_audit.models.training import TrainingSet
from cohort_audit.models.weight_search import (
    RESOLUTION,
    TOLERANCE,
    tune_weight_for_equal_recall,
)
from cohort_audit.operators import thresholds
from cohort_audit.operators.equalized_odds import equalize_odds
from cohort_audit.operators.fairness import (
    compute_group_metrics,
    with_gaps,
    with_overall_accuracy,
)
from cohort_audit.operators.groups import GENDER
from cohort_audit.operators.ranking import filter_valid_scored_rows
from cohort_audit.operators.splits import (
    get_train_validation_test_sets,
    split_by_key,
    get_train_test_sets,
)
from cohort_audit.operators.weights import LabelCounts, find_underserved_side
from cohort_audit.plans.inputs import (
    IDENTITY_COLUMNS,
    PROTECTED_STAY_ATTRIBUTES,
    audit_settings,
    load_labelled_rows,
    load_prediction_rows,
    materialize_labelled_rows,
)
from cohort_audit.runtime import (
    map_concurrently,
    materialize,
    materialize_result,
    releases_intermediates,
)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and the four fairness gaps at each shared threshold, to assess whether changing it helps."""
    return thresholds.sweep_shared_threshold(load_prediction_rows(spark, data_dir))


def group_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune per-gender thresholds to equalize recall."""
    return thresholds.tune_cutoffs(load_prediction_rows(spark, data_dir))


def tuned_threshold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune per-gender thresholds on the training set, then evaluate fairness gaps and accuracy on held-out patients."""
    train, test = get_train_test_sets(
        split_by_key(filter_valid_scored_rows(load_prediction_rows(spark, data_dir)))
    )
    predictions = thresholds.apply_shared_and_group_cutoffs(
        test, materialize(thresholds.tune_cutoffs(train))
    )
    metrics = with_overall_accuracy(
        compute_group_metrics(predictions, by=STRATEGY_KEY), STRATEGY_KEY
    )
    audit = with_gaps(metrics, by=STRATEGY_KEY, if_absent="drop")
    return audit.select(*STRATEGY_KEY, "gender", *CONFUSION_CELLS, "accuracy", *GAPS)


def threshold_pair_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the male/female threshold pairs on the Pareto frontier of errors versus recall gap."""
    return thresholds.compute_threshold_pareto_frontier(
        load_prediction_rows(spark, data_dir)
    )


def equalized_odds_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a mixture of two thresholds per gender that equalizes both recall and false-positive rate."""
    return equalize_odds(load_prediction_rows(spark, data_dir))


def net_benefit_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decision curves per model and gender, showing the net benefit at each risk threshold."""
    return thresholds.compute_decision_curves(load_prediction_rows(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign balanced class weights to training rows, doubling the weight for the underserved gender."""
    train = _materialize_training_ids(spark, data_dir)
    is_underserved = _is_underserved_by_baseline(spark, data_dir)
    weight = LabelCounts.of(train).class_weight(is_underserved)
    return train.select(
        *IDENTITY_COLUMNS, is_underserved.alias("boosted"), weight.alias("weight")
    )


def reweighing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight training rows so that label and gender are independent."""
    train = _materialize_training_ids(spark, data_dir)
    return train.select(
        *IDENTITY_COLUMNS, LabelCounts.of(train).reweighing().alias("weight")
    )


@releases_intermediates
def class_weighted_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the logistic model with class weights, score the test set, and log performance and fairness metrics."""
    train, test = get_train_test_sets(materialize_labelled_rows(spark, data_dir))
    is_underserved = _is_underserved_by_baseline(spark, data_dir)
    return _fit_and_predict_weighted(
        train, test, LabelCounts.of(train).class_weight(is_underserved)
    )


@releases_intermediates
def reweighed_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the logistic model with reweighing, score the test set, and log performance and fairness metrics."""
    train, test = get_train_test_sets(materialize_labelled_rows(spark, data_dir))
    return _fit_and_predict_weighted(train, test, LabelCounts.of(train).reweighing())


@releases_intermediates
def mitigation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank per-gender thresholds, class weights and reweighing against the baseline logistic model."""
    comparison = compare_mitigations(
        materialize_labelled_rows(spark, data_dir),
        MitigationConfig({LOGISTIC: LOGISTIC}),
    )
    return rank_strategies(comparison).drop("model")


@releases_intermediates
def tree_mitigation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three mitigation strategies with the baseline for the random forest and boosted tree models."""
    comparison = compare_mitigations(
        materialize_labelled_rows(spark, data_dir),
        MitigationConfig({name: name for name in TREE_MODELS}),
    )
    deaths = (col("tp") + col("fn")).alias("deaths")
    return comparison.select(
        *STRATEGY_KEY, "gender", "n", deaths, *CONFUSION_CELLS, *AUC_METRICS, *GAPS
    )


@releases_intermediates
def configured_mitigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logistic model's mitigation strategies for each row of ``audit_settings``, across all of its groups.

    Rows with an unknown attribute are logged and skipped. Rows with identical parameters share one comparison.
    """
    settings = audit_settings(spark, data_dir)
    split_df = materialize_labelled_rows(spark, data_dir, PROTECTED_STAY_ATTRIBUTES)
    params_key = struct("protected_attribute", "positive_label", "threshold")

    def run_comparison(params: tuple[str, int, float]) -> DataFrame:
        attribute, positive_label, threshold = params
        config = MitigationConfig(
            {LOGISTIC: LOGISTIC}, threshold=threshold, positive_label=positive_label
        )
        comparison = materialize_result(
            spark, lambda: compare_across_groups(split_df, config, attribute)
        )
        keyed_df = comparison.withColumn("choice", struct(*map(lit, params)))
        return keyed_df.withColumnRenamed(attribute, "group_value")

    # Run one comparison per distinct parameter set. If there are none, a default run is needed for the output schema.
    requested_params = [
        row[0] for row in settings.select(params_key).distinct().collect()
    ]
    param_sets = requested_params or [(GENDER.column, 1, DEFAULT_THRESHOLD)]
    joined_df = settings.join(
        union_all(map_concurrently(spark, run_comparison, param_sets)),
        params_key == col("choice"),
    )
    positives = (col("tp") + col("fn")).alias("positives")
    metric_cols = (*CONFUSION_CELLS, *AUC_METRICS, "accuracy", *GAPS, "rank")
    return joined_df.select(
        "setting_id", "strategy", "group_value", "n", positives, *metric_cols
    )


@releases_intermediates
def equal_recall_weight_search(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = TOLERANCE,
    resolution: float = RESOLUTION,
) -> DataFrame:
    """Find the minimum extra weight for the underserved gender that equalizes validation recall for boosted trees."""
    train, validation, _ = get_train_validation_test_sets(
        materialize_labelled_rows(spark, data_dir)
    )
    return tune_weight_for_equal_recall(
        train, validation, tolerance=tolerance, resolution=resolution
    )


def _materialize_training_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = get_train_test_sets(load_labelled_rows(spark, data_dir))
    return materialize(train.select(*IDENTITY_COLUMNS))


def _is_underserved_by_baseline(spark: SparkSession, data_dir: str) -> Column:
    return GENDER.member(
        find_underserved_side(
            load_prediction_rows(spark, data_dir).filter(col("model") == LOGISTIC)
        )
    )


def _fit_and_predict_weighted(
    train: DataFrame, test: DataFrame, weight: Column
) -> DataFrame:
    model = TrainingSet(train, weighted_by=[GENDER.column]).fit(LOGISTIC, weight=weight)
    return materialize_and_log_metrics(
        predict(model, test).select(*PREDICTION_COLUMNS), LOGISTIC
    )
