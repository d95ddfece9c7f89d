"""Tests that jobs run expensive steps once per distinct input, in parallel, while still accounting for every row."""

from dataclasses import replace
from fractions import Fraction
from unittest.mock import Mock

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, lit, spark_partition_id

from cohort_audit import files
from cohort_audit.functions.ages import AGE_BUCKETS
from cohort_audit.functions.rates import CONFUSION_CELLS, GAPS
from cohort_audit.models import pooling, scoring
from cohort_audit.models.classifiers import (
    BOOSTED,
    DEFAULT_HYPERPARAMETERS,
    MODEL_NAMES,
)
from cohort_audit.models.evaluation import AUC_METRICS, build_dashboard
from cohort_audit.models.explanation import shapley_by_group
from cohort_audit.models.mitigation import MitigationConfig, compare_mitigations
from cohort_audit.models.selection import search_tree_models
from cohort_audit.models.training import TrainingSet
from cohort_audit.models.weight_search import tune_weight_for_equal_recall
from cohort_audit.operators.fairness import compute_group_metrics
from cohort_audit.operators.splits import (
    FOLDS,
    get_train_validation_test_sets,
    get_train_test_sets,
)
from cohort_audit.operators.thresholds import find_cutoffs_for_recall
from cohort_audit.operators.weights import LabelCounts
from cohort_audit.plans import study
from cohort_audit.plans.inputs import materialize_labelled_rows
from cohort_audit.plans.training import tree_model_search
from cohort_audit.runtime import (
    map_concurrently,
    materialize_lazily,
    scratch,
    create_literal_df,
)
from tests.support import SMALL_ENSEMBLE_PARAMS, assert_rows_equal

NUM_STAY_LENGTHS = 31
NUM_DISTINCT_INPUTS = 2 * NUM_STAY_LENGTHS


@pytest.fixture(autouse=True)
def small_ensembles(monkeypatch):
    for name, overrides in SMALL_ENSEMBLE_PARAMS.items():
        monkeypatch.setitem(
            DEFAULT_HYPERPARAMETERS, name, DEFAULT_HYPERPARAMETERS[name] | overrides
        )


@pytest.fixture(scope="module")
def alike_dir(spark, tmp_path_factory):
    """Write synthetic tables of 6,000 stays with two ages and few distinct lengths; mortality rises with length."""
    data_dir = tmp_path_factory.mktemp("alike")
    ids_df = spark.range(6_000, numPartitions=2)
    patients_df = ids_df.selectExpr(
        "id AS subject_id",
        "if(id % 2 = 0, 'F', 'M') AS gender",
        "if(id % 3 = 0, 85, 25) AS anchor_age",
    )
    admissions_df = ids_df.selectExpr(
        "id AS subject_id",
        "id AS hadm_id",
        "timestamp_seconds(0) AS admittime",
        f"timestamp_seconds(id % {NUM_STAY_LENGTHS} * 3600) AS dischtime",
        f"int(rand(1) < id % {NUM_STAY_LENGTHS} / 40) AS hospital_expire_flag",
    )
    patients_df.write.parquet(str(data_dir / "patients.parquet"))
    admissions_df.write.parquet(str(data_dir / "admissions.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def split(spark, alike_dir):
    return materialize_labelled_rows(spark, alike_dir)


@pytest.fixture
def scored_per_task(monkeypatch):
    """Record the input row count per partition each time a model is applied."""
    partition_sizes = []
    original_apply_steps = scoring.apply_steps

    def apply_steps_spy(model, df):
        partition_sizes.append(
            [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
        )
        return original_apply_steps(model, df)

    monkeypatch.setattr(scoring, "apply_steps", apply_steps_spy)
    return partition_sizes


def test_weight_search_attempt_scores_each_distinct_input_once(split, scored_per_task):
    train_df, validation_df, _ = get_train_validation_test_sets(split)
    (actual,) = tune_weight_for_equal_recall(
        train_df, validation_df, tolerance=1.0
    ).collect()
    assert list(map(sum, scored_per_task)) == [NUM_DISTINCT_INPUTS]

    model = TrainingSet(train_df, weighted_by=["gender"]).fit(
        BOOSTED, weight=LabelCounts.of(train_df).balanced()
    )
    predictions_df = scoring.predict(model, validation_df)
    rates = [("M", actual.tpr_m, actual.fpr_m), ("F", actual.tpr_f, actual.fpr_f)]
    assert_rows_equal(
        compute_group_metrics(predictions_df, by=[]).select("gender", "tpr", "fpr"),
        rates,
    )
    assert (
        actual.accuracy
        == predictions_df.filter("label = prediction").count() / predictions_df.count()
    )


def test_mitigations_are_evaluated_on_aggregated_rows(split, scored_per_task):
    actual = compare_mitigations(split, MitigationConfig({BOOSTED: BOOSTED}))
    assert (
        len(scored_per_task) == 4
        and max(map(sum, scored_per_task)) <= 4 * NUM_DISTINCT_INPUTS
    )

    train_df, _, test_df = get_train_validation_test_sets(split)
    predictions_df = scoring.predict(
        TrainingSet(train_df, weighted_by=["gender"]).fit(BOOSTED), test_df
    )
    expected = build_dashboard(predictions_df.withColumn("model", lit(BOOSTED))).select(
        "gender", "n", *CONFUSION_CELLS, *AUC_METRICS, *GAPS
    )
    assert_rows_equal(
        actual.filter("strategy = 'baseline'").select(expected.columns), expected
    )


@pytest.mark.parametrize(
    "positive_label, target", [(1, Fraction(4, 5)), (0, Fraction(1, 5))]
)
def test_cutoffs_are_weighted_by_row_count(spark, positive_label, target):
    positives_df = create_literal_df(
        spark,
        [("F", 0.9, 8), ("F", 0.5, 1), ("F", 0.1, 1)],
        "gender string, score double, k long",
    )
    assert_rows_equal(
        find_cutoffs_for_recall(positives_df, "gender", target, positive_label, "k"),
        [("F", 0.9)],
    )


def test_study_audits_aggregated_rows(
    spark, alike_dir, split, scored_per_task, tmp_path
):
    actual = study.run_study(
        spark,
        study.StudyConfig(
            alike_dir, str(tmp_path), models=[BOOSTED], split_by_person=True
        ),
    )
    assert (
        len(scored_per_task) == 1 and sum(scored_per_task[0]) <= 4 * NUM_DISTINCT_INPUTS
    )

    train_df, test_df = get_train_test_sets(split)
    predictions_df = scoring.predict(TrainingSet(train_df).fit(BOOSTED), test_df)
    assert_rows_equal(
        actual, build_dashboard(predictions_df.withColumn("model", lit(BOOSTED)))
    )


def test_shapley_scoring_is_distributed_across_partitions(split, scored_per_task):
    train_df, test_df = get_train_test_sets(split)
    actual = shapley_by_group({BOOSTED: TrainingSet(train_df).fit(BOOSTED)}, test_df)
    (partition_sizes,) = scored_per_task
    assert (
        sum(partition_sizes) == AGE_BUCKETS * NUM_STAY_LENGTHS
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
    assert_rows_equal(
        actual.select("gender", "n").distinct(),
        test_df.groupBy("gender").agg(count("*").alias("n")),
    )


def assert_predictions_match_rowwise_scoring(spark, config, model_name):
    _, test_df = get_train_test_sets(spark.read.parquet(config.output("split")))
    expected = scoring.predict(
        PipelineModel.load(config.output("models", model_name)),
        test_df,
        config.threshold,
    )
    assert_rows_equal(
        spark.read.parquet(config.output("predictions", model_name)), expected
    )


def test_restart_scores_each_distinct_input_once_with_saved_model(
    spark, alike_dir, scored_per_task, tmp_path
):
    initial_config = study.StudyConfig(alike_dir, str(tmp_path), models=[BOOSTED])
    for stage in (study.cohort_stage, study.feature_stage, study.training_stage):
        stage(spark, initial_config)
    restart_config = replace(initial_config, threshold=0.3)
    study.training_stage(spark, restart_config, resume=True)
    assert list(map(sum, scored_per_task)) == [NUM_DISTINCT_INPUTS] * 2
    assert_predictions_match_rowwise_scoring(spark, restart_config, BOOSTED)


@pytest.fixture
def interval_cuts(monkeypatch):
    monkeypatch.setattr("cohort_audit.models.training.MAX_ROWS_UNPOOLED", 0)
    monkeypatch.setattr(
        pooling, "_with_intervals", spy := Mock(wraps=pooling._with_intervals)
    )
    return spy


def test_tree_search_candidates_share_pooled_examples(split, interval_cuts):
    assert search_tree_models(*get_train_validation_test_sets(split)).count() == 4
    assert interval_cuts.call_count == 1


def test_pooled_examples_are_reused_only_for_same_seed_and_weight(
    spark, split, interval_cuts
):
    training_set = TrainingSet(split)
    with scratch(spark):
        first_model = training_set.fit(BOOSTED)
    assert_rows_equal(
        scoring.score_rows(training_set.fit(BOOSTED), split),
        scoring.score_rows(first_model, split),
    )
    assert interval_cuts.call_count == 1
    training_set.fit(BOOSTED, {"seed": 7})
    training_set.fit(BOOSTED, weight=col("label") + 1)
    assert interval_cuts.call_count == 3


def test_training_run_writes_all_test_rows_but_scores_each_distinct_input_once(
    spark, alike_dir, scored_per_task, tmp_path
):
    study.model_training_run(spark, alike_dir, str(tmp_path))
    assert list(map(sum, scored_per_task)) == [NUM_DISTINCT_INPUTS] * len(MODEL_NAMES)
    for name in MODEL_NAMES:
        assert_predictions_match_rowwise_scoring(
            spark, study.StudyConfig(alike_dir, str(tmp_path)), name
        )


def test_tree_search_counts_all_stays_but_materializes_only_aggregates(
    spark, alike_dir, split, monkeypatch
):
    expected = search_tree_models(*get_train_validation_test_sets(split))
    written_row_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        original_parquet(writer, path, **options)
        written_row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    assert_rows_equal(tree_model_search(spark, alike_dir), expected)
    assert max(written_row_counts) <= 2 * FOLDS * NUM_DISTINCT_INPUTS


def test_training_run_shares_materialized_test_set_across_models(
    spark, alike_dir, monkeypatch, tmp_path
):
    scans = []
    original_predict = study.predict_each_input_once

    def predict_spy(model, df, threshold):
        scans.append(
            (frozenset(df.inputFiles()), spark.read.parquet(*df.inputFiles()).count())
        )
        return original_predict(model, df, threshold)

    monkeypatch.setattr(study, "predict_each_input_once", predict_spy)
    actual = study.model_training_run(spark, alike_dir, str(tmp_path))
    _, test_df = get_train_test_sets(spark.read.parquet(str(tmp_path / "split")))
    assert len(set(scans)) == 1 and [size for _, size in scans] == [
        test_df.count()
    ] * len(MODEL_NAMES)
    assert actual.count() == test_df.count() * len(MODEL_NAMES)


def test_lazy_materialization_is_shared_and_scoped_to_declaring_scratch_block(spark):
    with scratch(spark):
        get_materialized_df = materialize_lazily(spark.range(3, numPartitions=1))
        with scratch(spark):
            (path,) = set(
                map_concurrently(
                    spark, lambda _: get_materialized_df().inputFiles()[0], range(4)
                )
            )
        assert get_materialized_df().count() == 3
    assert not files.exists(spark, path)
