"""Tests for classifier training, persistence, selection and explanation."""

import math
from hashlib import md5
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, explode_outer, lit, unwrap_udt

from cohort_audit.models import encoding, scoring
from cohort_audit.models.classifiers import (
    BOOSTED,
    FOREST,
    LOGISTIC,
    MODEL_NAMES,
    OUTPUT_COLUMN,
    build_classifier,
)
from cohort_audit.models.explanation import shapley_by_group
from cohort_audit.models.scoring import predict, score_rows
from cohort_audit.models.selection import resolve_requests
from cohort_audit.models.training import UntrainedModelError, TrainingSet
from cohort_audit.operators.categories import with_one_hot_vectors
from cohort_audit.operators.cohort import NUMERIC_FEATURES
from cohort_audit.operators.splits import get_train_test_sets
from cohort_audit.plans import sql, training
from cohort_audit.plans.features import ONE_HOT_COLUMNS, one_hot_features
from cohort_audit.plans.inputs import load_cohort, materialize_labelled_rows
from cohort_audit.runtime import map_concurrently, create_literal_df
from tests.support import (
    SMALL_ENSEMBLE_PARAMS,
    make_arrow_table,
    assert_rows_equal,
    auc,
    build_design_matrix,
    to_pandas,
    fit_reference_logistic_regression,
    probabilities,
    view,
)

STAYS_SCHEMA = "age_bucket double, los_hours double, label int"


@pytest.fixture(scope="module")
def sides(spark, awkward_dir):
    return get_train_test_sets(
        materialize_labelled_rows(spark, awkward_dir, ONE_HOT_COLUMNS)
    )


@pytest.fixture(scope="module")
def labelled(medium_dir):
    return view("labelled", medium_dir)


@pytest.fixture(scope="module")
def baseline(labelled):
    """Return a scoring function for the reference logistic regression, fitted on the medium training split."""
    train_pdf = labelled.query("side == 'train'")
    coefficients, _ = fit_reference_logistic_regression(
        build_design_matrix(train_pdf, NUMERIC_FEATURES), train_pdf.label
    )
    return lambda pdf: probabilities(
        build_design_matrix(pdf, NUMERIC_FEATURES), coefficients
    )


def test_build_classifier_by_name(spark, caplog):
    forest = build_classifier(FOREST, {"max_depth": 3, "maxDepth": 9})
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed()) == (
        100,
        3,
        42,
    )
    assert "maxDepth" in caplog.text
    with pytest.raises(
        KeyError, match="'svm'.*logistic_regression, random_forest, gbt"
    ):
        build_classifier("svm")


def test_rejects_protected_column_as_feature(spark, sides, awkward_dir):
    with pytest.raises(ValueError, match="protected"):
        TrainingSet(sides[0], ["gender"])
    with pytest.raises(ValueError, match="protected"):
        one_hot_features(spark, awkward_dir, ["insurance", "Gender"])


def test_feature_pipeline_matches_join_based_encoding(sides):
    train_df, test_df = sides
    fit_df = train_df.where(~col("language").eqNullSafe("Veltish"))
    vectors_df = with_one_hot_vectors(test_df, fit_df, ONE_HOT_COLUMNS)
    for row in encoding.apply_steps(
        encoding.fit_feature_pipeline(fit_df, ONE_HOT_COLUMNS), vectors_df
    ).collect():
        dense = row.features.toArray()
        assert len(dense) == row.size
        assert (np.flatnonzero(dense).tolist(), dense[dense != 0].tolist()) == (
            row.slots,
            row.entries,
        )


def test_high_cardinality_categories_get_unique_indices(spark):
    num_categories = 2**18 + 10
    df = spark.range(num_categories + 2).select(
        "id", col("id").cast("string").alias("ward"), lit(0.0).alias("los_hours")
    )
    pipeline = encoding.fit_feature_pipeline(
        df.where(col("id") < num_categories), ["ward"]
    )
    vectors_df = pipeline.transform(df.withColumn("age", lit(18))).select(
        "id", unwrap_udt("features").alias("vector")
    )
    slots = to_pandas(
        vectors_df.select(
            "id", "vector.size", explode_outer("vector.indices").alias("slot")
        )
    )
    assert set(slots["size"]) == {num_categories + len(NUMERIC_FEATURES)}
    assert (
        sorted(slots.slot[slots.id < num_categories]) == list(range(num_categories))
        and slots.slot[slots.id >= num_categories].isna().all()
    )


def test_tree_models_capture_sub_hour_differences_in_length_of_stay(spark):
    # Synthetic stays of about 72 hours, with mortality risk rising steeply within that hour.
    rng = np.random.default_rng(0)
    hours = rng.uniform(72.0, 72.7, 10_000)
    died = rng.random(10_000) < 1 / (1 + np.exp(-10 * (hours - 72.55)))
    stays = [(2.0, *stay) for stay in zip(hours.tolist(), died.astype(int).tolist())]
    train_df, test_df = (
        create_literal_df(spark, subset, STAYS_SCHEMA)
        for subset in (stays[:8_000], stays[8_000:])
    )
    training_set = TrainingSet(train_df)
    scored_pdfs = map_concurrently(
        spark,
        lambda name: to_pandas(score_rows(training_set.fit(name), test_df)),
        MODEL_NAMES,
    )
    logistic_auc, *tree_aucs = (auc(pdf.score, pdf.label) for pdf in scored_pdfs)
    assert logistic_auc > 0.85 and min(tree_aucs) >= logistic_auc - 0.03


def test_gbt_matches_mllib_trained_on_raw_rows(spark):
    # Synthetic stays with distinct lengths, plus one heavily duplicated row.
    rng = np.random.default_rng(1)
    lengths = rng.random(900) * 99
    stays = [
        (float(i % 5), hours, int(rng.random() < hours / 200))
        for i, hours in enumerate(lengths)
    ]
    df = create_literal_df(spark, stays + [(1.0, 7.0, 0)] * 700, STAYS_SCHEMA)
    training_set = TrainingSet(df)
    vectors_df = encoding.apply_steps(training_set.steps, df)
    expected = (
        GBTClassifier(maxIter=3, maxDepth=3, seed=42)
        .fit(vectors_df)
        .transform(vectors_df)
    )
    actual = score_rows(
        training_set.fit(BOOSTED, SMALL_ENSEMBLE_PARAMS[BOOSTED]), df
    ).select("los_hours", "score")
    assert_rows_equal(
        actual,
        expected.select("los_hours", vector_to_array("probability")[1].alias("score")),
    )


@pytest.mark.parametrize("name", [*MODEL_NAMES, "margin"])
def test_loaded_model_outputs_score_and_prediction_with_plain_mllib(
    spark, sides, awkward_dir, tmp_path, name
):
    classifier, overrides = (
        (LinearSVC(), {"max_iter": 5})
        if name == "margin"
        else (name, SMALL_ENSEMBLE_PARAMS.get(name))
    )
    TrainingSet(sides[0]).fit(classifier, overrides, weight=1 + 2 * col("label")).save(
        str(tmp_path / name)
    )
    scored_df = PipelineModel.load(str(tmp_path / name)).transform(
        load_cohort(spark, awkward_dir)
    )
    rows = scored_df.select(OUTPUT_COLUMN, "score", "prediction").collect()
    assert {row.prediction for row in rows} == {0.0, 1.0}
    assert all(
        0 <= row.score <= 1 and row.prediction == (row.score > 0.5) for row in rows
    )
    assert name not in (LOGISTIC, BOOSTED) or all(
        row.score == row[OUTPUT_COLUMN][1] for row in rows
    )


def test_forest_is_independent_of_partitioning(sides):
    train_df, test_df = sides
    model, repartitioned_model = (
        TrainingSet(df).fit(FOREST, SMALL_ENSEMBLE_PARAMS[FOREST])
        for df in (train_df, train_df.repartition(5))
    )
    assert_rows_equal(
        score_rows(model, test_df), score_rows(repartitioned_model, test_df)
    )


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_trains_on_single_negative_example(spark, name):
    df = create_literal_df(spark, [(4.0, 12.0, 0)], STAYS_SCHEMA)
    assert (
        predict(TrainingSet(df).fit(name, SMALL_ENSEMBLE_PARAMS.get(name)), df)
        .first()
        .prediction
        == 0
    )


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_save_and_load_preserves_scores_on_raw_cohort(
    spark, sides, awkward_dir, tmp_path, name
):
    model = TrainingSet(sides[0], ["admission_type"]).fit(
        name, SMALL_ENSEMBLE_PARAMS.get(name)
    )
    model.save(str(tmp_path / name))
    cohort_df = load_cohort(spark, awkward_dir, ["admission_type"])
    assert (
        score_rows(PipelineModel.load(str(tmp_path / name)), cohort_df).collect()
        == score_rows(model, cohort_df).collect()
    )


def test_scoring_deduplicates_inputs_and_preserves_all_rows(
    spark, sides, awkward_dir, monkeypatch
):
    model = TrainingSet(sides[0], ["admission_type"]).fit(
        BOOSTED, SMALL_ENSEMBLE_PARAMS[BOOSTED]
    )
    cohort_df = load_cohort(spark, awkward_dir, ["admission_type"])
    df = cohort_df.union(cohort_df).union(
        cohort_df.withColumn("admission_type", lit(None))
    )
    monkeypatch.setattr(scoring, "score_rows", spy := Mock(wraps=score_rows))
    actual = scoring.score_distinct_inputs({"risk": model}, df, ["hadm_id"])
    assert_rows_equal(
        actual,
        score_rows(model, df, "risk").select("hadm_id", *NUMERIC_FEATURES, "risk"),
    )
    inputs_df = spy.call_args.args[1].select("admission_type", *NUMERIC_FEATURES)
    assert inputs_df.count() == inputs_df.distinct().count()


def test_empty_training_set_scores_one_half_and_cannot_be_saved(
    sides, caplog, tmp_path
):
    train_df, test_df = sides
    model = TrainingSet(train_df.limit(0), ONE_HOT_COLUMNS).fit(LOGISTIC)
    assert_rows_equal(
        predict(model, test_df).select("score", "prediction").distinct(), [(0.5, 0.0)]
    )
    assert "no labelled rows" in caplog.text
    with pytest.raises(UntrainedModelError):
        model.save(str(tmp_path / "model"))
    assert not list(tmp_path.iterdir())


def assert_performance_near_baseline(pdf, scores, baseline):
    assert auc(scores, pdf.label) >= auc(baseline(pdf), pdf.label) - 0.03
    assert scores.mean() == pytest.approx(pdf.label.mean(), abs=0.04)


def test_model_requests_are_resolved_and_validated(spark):
    cases = [
        (
            BOOSTED,
            [
                ("max_depth", 3),
                ("max_depth", 0),
                ("max_depth", None),
                ("num_trees", -1),
            ],
            "accepted",
            0.0,
        ),
        (FOREST, [("seed", -1e30), (None, 1)], "accepted", 8.0),
        (LOGISTIC, [("max_depth", 99)], "accepted", None),
        (FOREST, [("max_depth", 31)], "bad_parameters", 31.0),
        (BOOSTED, [("max_iter", 2.5)], "bad_parameters", 5.0),
        (BOOSTED, [("seed", math.nan)], "bad_parameters", 5.0),
        (LOGISTIC, [("reg_param", math.inf)], "bad_parameters", None),
        (LOGISTIC, [("elastic_net_param", 1.5)], "bad_parameters", None),
        ("GBT", [("max_depth", 3)], "unknown_model", None),
        (None, [], "unknown_model", None),
    ]
    requests = [
        {"request_id": i, "model": model, "hyperparameters": params}
        for i, (model, params, *_) in enumerate(cases)
    ]
    resolved_df = resolve_requests(
        spark.createDataFrame(make_arrow_table("model_requests", requests))
    )
    expected = [(i, status, depth) for i, (_, _, status, depth) in enumerate(cases)]
    assert_rows_equal(resolved_df.select("request_id", "status", "max_depth"), expected)


def test_shapley_values_sum_to_recall_and_score_gaps(sides):
    train_df, _ = sides
    training_set = TrainingSet(train_df)
    model = training_set.fit(
        BOOSTED, SMALL_ENSEMBLE_PARAMS[BOOSTED], weight=1 + col("label")
    )
    effects_pdf = to_pandas(shapley_by_group({BOOSTED: model}, train_df))
    scored_pdf = to_pandas(predict(model, train_df))
    recall = scored_pdf.query("label == 1").groupby("gender").prediction.mean()
    mean_score = scored_pdf.groupby("gender").score.mean()
    totals = effects_pdf.groupby("gender").sum(numeric_only=True)
    assert recall.M != recall.F
    assert list(totals.recall_gap_effect) == pytest.approx([recall.M - recall.F] * 2)
    assert totals.score_effect.M - totals.score_effect.F == pytest.approx(
        mean_score.M - mean_score.F
    )
    assert list(totals.importance_share) == pytest.approx([1, 1])


def test_unused_feature_has_zero_importance(sides):
    df = sides[0].withColumn("label", (col("age_bucket") > 2).cast("int"))
    training_set = TrainingSet(df)
    model = training_set.fit(BOOSTED, {"max_iter": 1, "max_depth": 1})
    importance_df = shapley_by_group({BOOSTED: model}, df).select(
        "feature", "importance_share"
    )
    assert_rows_equal(importance_df, [("age_bucket", 1.0), ("los_hours", 0.0)] * 2)
