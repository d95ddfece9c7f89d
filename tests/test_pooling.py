"""Tests that pooling large tables into far fewer weighted examples gives equivalent tree ensembles."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, when

from cohort_audit.models import training
from cohort_audit.models.classifiers import BOOSTED, FOREST, TREE_MODELS
from cohort_audit.models.encoding import apply_steps
from cohort_audit.models.scoring import score_rows
from cohort_audit.models.training import TrainingSet
from cohort_audit.runtime import materialize
from tests.support import SMALL_ENSEMBLE_PARAMS, assert_rows_equal


def make_synthetic_stays(spark, num_rows):
    """Generate stays with distinct lengths and a mortality risk that increases with length of stay and age."""
    stays_df = spark.range(num_rows, numPartitions=4).select(
        "id",
        (col("id") % 5).cast("double").alias("age_bucket"),
        (rand(1) * 99).alias("los_hours"),
        when(col("id") % 2 == 0, "F").otherwise("M").alias("gender"),
    )
    died = rand(20) < col("los_hours") / 200 + col("age_bucket") / 20
    return materialize(stays_df.withColumn("label", died.cast("int")))


@pytest.fixture
def always_pooled(monkeypatch):
    monkeypatch.setattr(training, "MAX_ROWS_UNPOOLED", 0)


@pytest.fixture
def examples_given(monkeypatch):
    """Record the count and total weight of the training examples passed to each ensemble fit."""
    fit_stats = []
    for estimator_cls in (GBTClassifier, RandomForestRegressor):

        def fit_spy(self, examples_df, *args, original_fit=estimator_cls.fit):
            weight = "weight" if "weight" in examples_df.columns else lit(1)
            fit_stats.append(examples_df.agg(F.count("*"), F.sum(weight)).first())
            return original_fit(self, examples_df, *args)

        monkeypatch.setattr(estimator_cls, "fit", fit_spy)
    return fit_stats


@pytest.mark.parametrize("name", TREE_MODELS)
def test_pooling_reduces_large_table_and_preserves_total_weight(
    spark, examples_given, name
):
    TrainingSet(make_synthetic_stays(spark, 210_000)).fit(
        name, SMALL_ENSEMBLE_PARAMS[name]
    )
    assert examples_given
    for count, weight in examples_given:
        assert count < 700 and weight == pytest.approx(
            210_000, rel=0.01 if name == FOREST else 1e-12
        )


def test_pooled_gbt_matches_mllib_including_unseen_stay_lengths(
    spark, always_pooled, examples_given
):
    stays_df = make_synthetic_stays(spark, 9_000)
    train_df = stays_df.filter(col("id") < 6_000)
    training_set = TrainingSet(train_df)
    actual = score_rows(
        training_set.fit(BOOSTED, {"max_iter": 4, "max_depth": 4}), stays_df
    )
    reference_model = GBTClassifier(maxIter=4, maxDepth=4, seed=42).fit(
        apply_steps(training_set.steps, train_df)
    )
    expected = reference_model.transform(apply_steps(training_set.steps, stays_df))
    assert_rows_equal(
        actual.select("id", "score"),
        expected.select("id", vector_to_array("probability")[1].alias("score")),
    )
    assert examples_given[0][0] <= 640


def test_pooled_forest_bootstraps_individual_rows(spark, always_pooled):
    # Synthetic stays with identical features and 25% mortality, so each tree predicts its bootstrap sample's death rate.
    label = (col("id") % 4 == 0).cast("int").alias("label")
    df = spark.range(10_000).select(
        lit(1.0).alias("age_bucket"), lit(7.0).alias("los_hours"), label
    )
    forest = TrainingSet(df).fit(FOREST, {"num_trees": 40}).stages[-2]
    rates = [tree.predict(Vectors.dense(1.0, 7.0)) for tree in forest.trees]
    standard_error = np.sqrt(0.25 * 0.75 / 10_000)
    assert len(rates) == 40 and np.mean(rates) == pytest.approx(
        0.25, abs=standard_error
    )
    assert np.std(rates) == pytest.approx(standard_error, rel=0.35)


def test_pooled_forest_is_unchanged_by_repartitioning_and_reloading(
    spark, always_pooled, tmp_path
):
    stays_df = make_synthetic_stays(spark, 9_000).withColumn(
        "ward", when(col("id") % 3 == 0, "east")
    )
    train_dfs = stays_df, stays_df.repartition(5)
    model, repartitioned_model = (
        TrainingSet(df, ["ward"]).fit(FOREST, SMALL_ENSEMBLE_PARAMS[FOREST])
        for df in train_dfs
    )
    repartitioned_model.save(str(tmp_path / "forest"))
    loaded_model = PipelineModel.load(str(tmp_path / "forest"))
    assert [tree.depth for tree in loaded_model.stages[-2].trees] == [3] * 5
    assert_rows_equal(score_rows(loaded_model, stays_df), score_rows(model, stays_df))


def test_pooling_is_skipped_for_mostly_distinct_rows(
    spark, always_pooled, examples_given
):
    TrainingSet(make_synthetic_stays(spark, 200)).fit(
        FOREST, SMALL_ENSEMBLE_PARAMS[FOREST]
    )
    assert examples_given == [(200, 200)]
