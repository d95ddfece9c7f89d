"""End-to-end study pipeline: cohort, features, three mortality classifiers, and an audit of their predictions.

:func:`run_study` runs everything in one call and persists only the report. :func:`run_stages` runs four stages
that communicate only through these directories, so each can run independently and an interrupted run can resume::

    cohort/  featurized/  split/  models/<model>/  predictions/<model>/  report/

Two optional stages read ``featurized/`` and write ``cross_validation/`` and ``mitigation/``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohort_audit import files
from cohort_audit.config import StudyConfig
from cohort_audit.frames import union_all
from cohort_audit.functions.rates import has_label
from cohort_audit.models.classifiers import build_classifier, describe_estimator
from cohort_audit.models.evaluation import (
    AUC_METRICS,
    build_dashboard,
    with_model_metrics,
)
from cohort_audit.models.mitigation import MitigationConfig, compare_across_groups
from cohort_audit.models.scoring import (
    COPIES_COLUMN,
    PREDICTION_COLUMNS,
    deduplicate_with_counts,
    predict,
    predict_each_input_once,
)
from cohort_audit.models.selection import cross_validate
from cohort_audit.models.training import TrainingSet
from cohort_audit.operators.cohort import (
    count_stays_by_group,
    featurize,
    preview_features,
)
from cohort_audit.operators.ranking import compute_exact_auc
from cohort_audit.operators.splits import (
    VALIDATION_FOLD,
    hold_out_people,
    split_at_random,
    split_by_key,
    get_train_test_sets,
)
from cohort_audit.plans.inputs import load_cohort
from cohort_audit.runtime import (
    map_concurrently,
    materialize,
    materialize_lazily,
    materialize_result,
    new_scratch_path,
    releases_intermediates,
    scratch,
)
from cohort_audit.schema import REQUIRED_COLUMNS
from cohort_audit.sources.predictions import load_predictions
from cohort_audit.sources.reports import load_audit_report, log_rows, store_audit_report
from cohort_audit.sources.stages import (
    StageOutput,
    read_completed_output,
    get_output_version,
)
from cohort_audit.sources.tables import find_table, store_table

log = logging.getLogger(__name__)

# Capped because the report stores all of a model's groups in a single object.
MAX_REPORTED_GROUPS = 10_000


@releases_intermediates
def run_study(spark: SparkSession, study: StudyConfig) -> DataFrame:
    """Run the study from raw tables to the JSON ``report`` and return its metrics, one row per model and group."""
    train, test = get_train_test_sets(
        materialize(
            _split_labelled_rows(featurize(_load_study_cohort(spark, study)), study)
        )
    )
    _require_both_groups(test, study)
    training_set = _build_training_set(train, study)
    deduplicated_test_df = deduplicate_with_counts(
        test, [*training_set.inputs, study.protected_attribute, "label"]
    )

    def train_and_score(name: str) -> DataFrame:
        model = training_set.fit(study.classifiers[name], study.overrides.get(name))
        return materialize(
            predict(model, deduplicated_test_df, study.threshold).withColumn(
                "model", lit(name)
            )
        )

    return _build_audit(
        union_all(map_concurrently(spark, train_and_score, study.classifiers)),
        study,
        COPIES_COLUMN,
    )


def run_stages(spark: SparkSession, study: StudyConfig) -> DataFrame:
    """Run all four stages and return the audit, reusing completed outputs whose inputs are unchanged."""
    for stage in (cohort_stage, feature_stage, training_stage):
        stage(spark, study, resume=True)
    return audit_stage(spark, study)


def cohort_stage(
    spark: SparkSession, study: StudyConfig, resume: bool = False
) -> DataFrame:
    """Write the ``cohort`` output, log its size overall and by gender, and return it."""
    source_fingerprints = [
        files.path_fingerprint(spark, find_table(spark, study.input_dir, name))
        for name in REQUIRED_COLUMNS
    ]
    lineage = {
        "input_dir": study.input_dir,
        "sources": source_fingerprints,
        "columns": _extra_columns(study),
    }
    output = StageOutput(spark, study.output("cohort"), lineage, resume)
    if not output.is_current():
        with scratch(spark):
            log_rows(
                "Cohort size",
                count_stays_by_group(output.store(_load_study_cohort(spark, study))),
            )
    return read_completed_output(spark, output.folder)


def feature_stage(
    spark: SparkSession, study: StudyConfig, resume: bool = False
) -> DataFrame:
    """Build the ``featurized`` output from the stored cohort, log a five-row preview, and return all rows."""
    cohort_path = study.output("cohort")
    output = StageOutput(
        spark,
        study.output("featurized"),
        {"cohort": get_output_version(spark, cohort_path)},
        resume,
    )
    if not output.is_current():
        log_rows(
            "Feature preview",
            preview_features(
                output.store(featurize(read_completed_output(spark, cohort_path)))
            ),
        )
    return read_completed_output(spark, output.folder)


def training_stage(
    spark: SparkSession, study: StudyConfig, resume: bool = False
) -> DataFrame:
    """Train on the stored features, save each model and its test predictions, and return the predictions.

    The split is persisted so that models trained before and after a restart share it, even on a different cluster.
    The test set is materialized once for all models, so scoring never scans the training rows.
    """
    featurized_path = study.output("featurized")
    split_params = {
        "test_share": study.test_share,
        "seed": study.seed,
        "by_person": study.split_by_person,
    }
    split_lineage = {
        "featurized": get_output_version(spark, featurized_path),
        **split_params,
    }
    split_output = StageOutput(spark, study.output("split"), split_lineage, resume)
    if not split_output.is_current():
        split_output.store(
            _split_labelled_rows(read_completed_output(spark, featurized_path), study)
        )
    train, test = get_train_test_sets(read_completed_output(spark, split_output.folder))

    def get_model_output(name: str) -> StageOutput:
        estimator_config = describe_estimator(
            build_classifier(study.classifiers[name], study.overrides.get(name))
        )
        lineage = {
            "split": get_output_version(spark, split_output.folder),
            "categorical": study.categorical,
            **estimator_config,
        }
        return StageOutput(spark, study.output("models", name), lineage, resume)

    model_outputs = {name: get_model_output(name) for name in study.classifiers}
    models_to_train = [
        name for name, output in model_outputs.items() if not output.is_current()
    ]

    def train_and_score(
        name: str,
        training_set: TrainingSet | None,
        get_test_df: Callable[[], DataFrame],
    ) -> None:
        model = None
        if name in models_to_train:
            model = training_set.fit(study.classifiers[name], study.overrides.get(name))
            model_outputs[name].produce(model.write().overwrite().save)
        lineage = {
            "model": get_output_version(spark, model_outputs[name].folder),
            "threshold": study.threshold,
        }
        predictions_output = StageOutput(
            spark, study.output("predictions", name), lineage, resume
        )
        if not predictions_output.is_current():
            model = model or PipelineModel.load(model_outputs[name].folder)
            predictions_output.store(
                predict_each_input_once(model, get_test_df(), study.threshold)
            )

    with scratch(spark):
        shared_training_set = (
            _build_training_set(train, study) if models_to_train else None
        )
        get_test_df = materialize_lazily(test.drop("features"))
        map_concurrently(
            spark,
            lambda name: train_and_score(name, shared_training_set, get_test_df),
            study.classifiers,
        )
    predictions = _load_study_predictions(spark, study)
    auc_df = materialize_result(
        spark, lambda: compute_exact_auc(predictions).select("model", *AUC_METRICS)
    )
    log_rows("Test areas", auc_df)
    return predictions.join(auc_df, "model").select(
        "model", *PREDICTION_COLUMNS, *AUC_METRICS
    )


@releases_intermediates
def audit_stage(spark: SparkSession, study: StudyConfig) -> DataFrame:
    """Audit the stored predictions, write the ``report``, and return the audit with row counts per group."""
    group_col = study.protected_attribute
    audit_df = _build_audit(_load_study_predictions(spark, study), study)
    for output_name, count_col in (
        ("cohort", "cohort_rows"),
        ("featurized", "feature_rows"),
    ):
        stage_df = read_completed_output(spark, study.output(output_name))
        counts_df = stage_df.groupBy(col(group_col).alias("counted")).agg(
            F.count("*").alias(count_col)
        )
        audit_df = audit_df.join(
            counts_df, col(group_col).eqNullSafe(col("counted"))
        ).drop("counted")
    return audit_df


def cross_validation_stage(spark: SparkSession, study: StudyConfig) -> DataFrame:
    """Cross-validate the study's classifiers on the configured number of patient-level folds and write the results."""
    param_grids = {
        name: {key: [value] for key, value in params.items()}
        for name, params in study.overrides.items()
    }
    with scratch(spark):
        results_df = cross_validate(
            _load_rows_with_folds(spark, study),
            study.classifiers,
            param_grids,
            study.categorical,
        )
        return store_table(results_df, study.output("cross_validation"))


def mitigation_stage(spark: SparkSession, study: StudyConfig) -> DataFrame:
    """Rank bias mitigation methods for each classifier using the study config and write the comparison."""
    if study.folds <= VALIDATION_FOLD + 1:
        raise ValueError(
            "Comparing corrections takes at least three folds: to fit, to tune and to measure"
        )
    config = MitigationConfig(
        study.classifiers,
        study.overrides,
        study.categorical,
        study.threshold,
        study.positive_label,
    )
    with scratch(spark):
        comparison_df = compare_across_groups(
            _load_rows_with_folds(spark, study), config, study.protected_attribute
        )
        return store_table(comparison_df, study.output("mitigation"))


def cohort_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the typed cohort of adult stays from the raw patients and admissions tables."""
    return cohort_stage(spark, _default_study(spark, data_dir, output_dir))


def feature_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the cohort and its model features: age bucket and length of stay."""
    study = _default_study(spark, data_dir, output_dir)
    cohort_stage(spark, study, resume=True)
    return feature_stage(spark, study)


def model_training_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the three classifiers, and return their test predictions with AUC and AUPR."""
    study = _default_study(spark, data_dir, output_dir)
    cohort_stage(spark, study, resume=True)
    feature_stage(spark, study, resume=True)
    return training_stage(spark, study)


def added_classifier_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    added: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Run the full study on custom classifiers and return their predictions with the report metrics.

    Defaults to Gaussian naive Bayes, named ``naive_bayes``. The train/test split is by patient.
    """
    added = added or {"naive_bayes": NaiveBayes(modelType="gaussian")}
    study = replace(
        _default_study(spark, data_dir, output_dir),
        models=(),
        added_models=added,
        split_by_person=True,
    )
    run_stages(spark, study)
    metrics_df = load_audit_report(spark, study.output("report")).select(
        "model", *AUC_METRICS, "fairness_gaps.*"
    )
    return with_model_metrics(_load_study_predictions(spark, study), metrics_df)


def _default_study(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> StudyConfig:
    return StudyConfig(data_dir, output_dir or new_scratch_path(spark, "study"))


def _extra_columns(study: StudyConfig) -> list[str]:
    return [study.protected_attribute, *study.categorical]


def _load_study_cohort(spark: SparkSession, study: StudyConfig) -> DataFrame:
    return load_cohort(spark, study.input_dir, _extra_columns(study))


def _load_rows_with_folds(spark: SparkSession, study: StudyConfig) -> DataFrame:
    labelled_df = read_completed_output(spark, study.output("featurized")).filter(
        has_label()
    )
    return split_by_key(labelled_df, folds=study.folds, seed=study.seed)


def _split_labelled_rows(featurized: DataFrame, study: StudyConfig) -> DataFrame:
    split_fn = hold_out_people if study.split_by_person else split_at_random
    return split_fn(featurized.filter(has_label()), study.test_share, study.seed)


def _build_training_set(train: DataFrame, study: StudyConfig) -> TrainingSet:
    return TrainingSet(train, study.categorical, protected=study.protected_attribute)


def _require_both_groups(test: DataFrame, study: StudyConfig) -> None:
    """Fail fast, before training, if either comparison group is missing from the test set."""
    group_counts = test.agg(*study.contrast.counts(n=lit(True))).first()
    if missing_groups := [
        group for group, count in zip(study.groups, group_counts) if not count
    ]:
        raise ValueError(
            f"The test rows have no {study.protected_attribute} {' or '.join(missing_groups)}"
        )


def _load_study_predictions(spark: SparkSession, study: StudyConfig) -> DataFrame:
    for name in study.classifiers:
        get_output_version(spark, study.output("predictions", name))
    return load_predictions(spark, study.output("predictions"), study.classifiers)


def _build_audit(
    predictions: DataFrame, study: StudyConfig, copies: str | None = None
) -> DataFrame:
    if (
        predictions.select(study.protected_attribute).distinct().count()
        > MAX_REPORTED_GROUPS
    ):
        raise ValueError(
            f"{study.protected_attribute} has over {MAX_REPORTED_GROUPS} values, too many for a report"
        )
    audit_df = materialize(
        build_dashboard(
            predictions,
            study.contrast,
            positive_label=study.positive_label,
            copies=copies,
        )
    )
    store_audit_report(audit_df, study.protected_attribute, study.output("report"))
    log.info("The report is in %s", study.output("report"))
    return audit_df
