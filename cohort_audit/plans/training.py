"""Jobs that train, validate and explain classifiers. Data is held out by patient, never by individual stay."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from cohort_audit import files
from cohort_audit.functions.rates import GAPS, has_label
from cohort_audit.models import explanation, selection, validation
from cohort_audit.models.classifiers import (
    BOOSTED,
    FOREST,
    WEAK_L2_PARAMS,
    LOGISTIC,
    MODEL_NAMES,
    TREE_MODELS,
    Classifier,
)
from cohort_audit.models.evaluation import (
    AUC_METRICS,
    build_dashboard,
    log_dashboard,
    materialize_and_log_metrics,
    with_model_metrics,
)
from cohort_audit.models.scoring import (
    PREDICTION_COLUMNS,
    predict,
    score_distinct_inputs,
    score_rows,
)
from cohort_audit.models.training import TrainingSet
from cohort_audit.operators.cohort import NUMERIC_FEATURES
from cohort_audit.operators.groups import GENDER
from cohort_audit.operators.joins import skew_aware_join
from cohort_audit.operators.outcomes import also_as_everyone
from cohort_audit.operators.splits import FOLDS, split_by_key, get_train_test_sets
from cohort_audit.operators.timeline import compute_admission_history
from cohort_audit.plans.deliveries import extract_cohort_build
from cohort_audit.plans.features import ONE_HOT_COLUMNS
from cohort_audit.plans.inputs import (
    IDENTITY_COLUMNS,
    load_cohort,
    load_feature_rows,
    load_labelled_rows,
    materialize_labelled_rows,
)
from cohort_audit.runtime import (
    map_concurrently,
    materialize,
    materialize_result,
    new_scratch_path,
    releases_intermediates,
    scratch,
)
from cohort_audit.sources.predictions import load_predictions, store_predictions
from cohort_audit.sources.tables import load_table, store_table

SCORE_COLUMNS = {
    LOGISTIC: "logistic_score",
    FOREST: "forest_score",
    BOOSTED: "gbt_score",
}
PROXY_CANDIDATES = ("admission_type", "insurance", "marital_status")
SOON_DAYS = 30


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline logistic mortality model and score held-out patients."""
    return _held_out_predictions(spark, data_dir, LOGISTIC)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest mortality model and score held-out patients."""
    return _held_out_predictions(spark, data_dir, FOREST)


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the gradient-boosted mortality model and score held-out patients."""
    return _held_out_predictions(spark, data_dir, BOOSTED)


@releases_intermediates
def train_with_categories(
    spark: SparkSession, data_dir: str, categorical: Sequence[str] = ONE_HOT_COLUMNS
) -> DataFrame:
    """Train the logistic model with categorical admission features added, and log performance and fairness gaps."""
    train, test = get_train_test_sets(
        materialize_labelled_rows(spark, data_dir, categorical)
    )
    predictions = predict(
        TrainingSet(train, categorical).fit(LOGISTIC, WEAK_L2_PARAMS), test
    )
    return materialize_and_log_metrics(
        predictions.select(
            *IDENTITY_COLUMNS, *categorical, *NUMERIC_FEATURES, "score", "prediction"
        ),
        LOGISTIC,
    )


@releases_intermediates
def train_at_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an admission-time model (age and prior stays) with the discharge-time model that needs length of stay."""
    history_features = {
        "log_prior_stays": log1p("prior_stays"),
        "log_recent_stays": log1p("prior_stays_365d"),
        "soon_after_previous": (col("days_since_previous") <= SOON_DAYS)
        .eqNullSafe(True)
        .cast("double"),
    }
    admissions = load_table(spark, data_dir, "admissions")
    history_df = materialize(
        compute_admission_history(admissions)
        .withColumns(history_features)
        .select("hadm_id", *history_features)
    )
    labelled_df = skew_aware_join(
        materialize_labelled_rows(spark, data_dir), history_df, ["hadm_id"]
    )
    feature_sets = {
        "at_admission": ["age_bucket", *history_features],
        "at_discharge": NUMERIC_FEATURES,
    }
    return validation.compare_feature_sets(
        *get_train_test_sets(materialize(labelled_df)), feature_sets
    )


@releases_intermediates
def requested_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each classifier in ``model_requests``, rejecting invalid requests without failing the job."""
    requests = load_table(spark, data_dir, "model_requests")
    return selection.run_requests(
        requests, *get_train_test_sets(materialize_labelled_rows(spark, data_dir))
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the three model pipelines, then reload them to score the full cohort."""
    base_dir = output_dir or new_scratch_path(spark, "scoring")
    save_trained_models(spark, data_dir, files.join_path(base_dir, "models"))
    with scratch(spark):
        scored_df = score_with_saved_models(
            load_cohort(spark, data_dir), files.join_path(base_dir, "models")
        )
        return store_table(scored_df, files.join_path(base_dir, "scored_cohort"))


def external_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the three saved models on stays from external hospitals, which are not used for training."""
    base_dir = output_dir or new_scratch_path(spark, "external")
    models_dir, predictions_dir = (
        files.join_path(base_dir, name) for name in ("models", "external_predictions")
    )
    save_trained_models(spark, data_dir, models_dir)
    external_df = extract_cohort_build(
        spark, data_dir, files.join_path(base_dir, "deliveries")
    ).filter(has_label())

    def score_and_store(name: str) -> None:
        scored_df = PipelineModel.load(files.join_path(models_dir, name)).transform(
            external_df
        )
        store_predictions(scored_df.select(*PREDICTION_COLUMNS), predictions_dir, name)

    map_concurrently(spark, score_and_store, MODEL_NAMES)
    predictions = load_predictions(spark, predictions_dir, MODEL_NAMES)
    audit_df = materialize_result(
        spark, lambda: build_dashboard(predictions, if_absent="null")
    )
    return with_model_metrics(
        predictions, audit_df.select("model", *AUC_METRICS, *GAPS).distinct()
    )


def save_trained_models(
    spark: SparkSession,
    data_dir: str,
    models_dir: str,
    names: Sequence[str] = MODEL_NAMES,
) -> None:
    """Train the named classifiers and save each with its feature stages, overwriting ``<models_dir>/<name>``."""
    with scratch(spark):
        train, _ = get_train_test_sets(load_labelled_rows(spark, data_dir))
        fit = TrainingSet(train).fit
        map_concurrently(
            spark,
            lambda name: fit(name)
            .write()
            .overwrite()
            .save(files.join_path(models_dir, name)),
            names,
        )


def score_with_saved_models(cohort: DataFrame, models_dir: str) -> DataFrame:
    """Return the cohort rows that have a length of stay, scored by each model saved in ``models_dir``."""
    model_paths = [files.join_path(models_dir, name) for name in SCORE_COLUMNS]
    models = map_concurrently(cohort.sparkSession, PipelineModel.load, model_paths)
    return score_distinct_inputs(
        dict(zip(SCORE_COLUMNS.values(), models)), cohort, IDENTITY_COLUMNS
    )


@releases_intermediates
def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the logistic model's regularization with five-fold cross-validation."""
    return validation.cross_validate_penalties(load_labelled_rows(spark, data_dir))


@releases_intermediates
def classifier_cross_validation(
    spark: SparkSession,
    data_dir: str,
    folds: int = FOLDS,
    classifiers: Mapping[str, Classifier] | None = None,
    grids: Mapping[str, Mapping[str, Sequence[float]]] | None = None,
) -> DataFrame:
    """Select a classifier by patient-level cross-validation. Candidates default to the study's three models."""
    candidates = classifiers or {name: name for name in MODEL_NAMES}
    return selection.cross_validate(
        materialize_labelled_rows(spark, data_dir, folds=folds), candidates, grids
    )


def out_of_fold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for every stay, and log performance and fairness gaps per fold and overall."""
    predictions = validation.out_of_fold_predictions(
        materialize_labelled_rows(spark, data_dir)
    )
    materialized_df = materialize(predictions.select(*PREDICTION_COLUMNS, "fold"))
    log_dashboard(also_as_everyone(materialized_df, "fold"), ["fold"])
    return materialized_df


@releases_intermediates
def tree_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tree ensemble and depth with the best validation AUPR, and evaluate only that model on the test set."""
    return selection.search_trees_by_fold(load_labelled_rows(spark, data_dir))


@releases_intermediates
def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each year with a model trained on prior years to check that performance holds for both genders."""
    return validation.backtest_by_year(load_labelled_rows(spark, data_dir))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the baseline model's coefficients, odds ratios and standard errors, overall and per gender."""
    train, _ = get_train_test_sets(load_labelled_rows(spark, data_dir))
    return explanation.coefficient_table(train)


def adjusted_gender_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the female-to-male mortality odds ratio per admission type, adjusted for age and length of stay."""
    group_cols = ["admission_type"]
    return explanation.adjusted_odds_ratios(
        load_labelled_rows(spark, data_dir, group_cols),
        group_cols,
        controls=["age", "los_hours"],
    )


@releases_intermediates
def gender_proxy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for gender proxies by predicting gender from the other features. The score is the probability of F."""
    columns = ("subject_id", "hadm_id", "gender", *PROXY_CANDIDATES, *NUMERIC_FEATURES)
    split_df = split_by_key(
        load_feature_rows(spark, data_dir, PROXY_CANDIDATES).select(*columns)
    )
    train, test = get_train_test_sets(materialize(split_df))
    training_set = TrainingSet(
        train.withColumn("label", GENDER.member("b").cast("int")), PROXY_CANDIDATES
    )
    return score_rows(training_set.fit(LOGISTIC, WEAK_L2_PARAMS), test).select(
        *columns, "score"
    )


@releases_intermediates
def feature_importance_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley feature attributions for the tree models' test scores by gender and for the recall gap."""
    train, test = get_train_test_sets(materialize_labelled_rows(spark, data_dir))
    training_set = TrainingSet(train)
    models = dict(
        zip(TREE_MODELS, map_concurrently(spark, training_set.fit, TREE_MODELS))
    )
    return explanation.shapley_by_group(models, test)


@releases_intermediates
def _held_out_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    train, test = get_train_test_sets(materialize_labelled_rows(spark, data_dir))
    return predict(TrainingSet(train).fit(name), test).select(*PREDICTION_COLUMNS)
