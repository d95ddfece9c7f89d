"""Tests that tree training jobs preserve their invariants when rows are pooled, as they are for large tables."""

import numpy as np
import pytest

from cohort_audit.models.classifiers import DEFAULT_HYPERPARAMETERS
from cohort_audit.models.training import TrainingSet
from cohort_audit.plans import mitigation, study, training
from tests.support import SMALL_ENSEMBLE_PARAMS, to_pandas


@pytest.fixture(autouse=True)
def only_pools(monkeypatch):
    monkeypatch.setattr("cohort_audit.models.training.MAX_ROWS_UNPOOLED", 0)
    monkeypatch.setattr(
        TrainingSet, "_rows", lambda _: pytest.fail("Trees were given single rows")
    )
    for name, overrides in SMALL_ENSEMBLE_PARAMS.items():
        monkeypatch.setitem(
            DEFAULT_HYPERPARAMETERS, name, DEFAULT_HYPERPARAMETERS[name] | overrides
        )


def test_weight_search_does_not_increase_equal_opportunity_gap(spark, medium_dir):
    actual = to_pandas(mitigation.equal_recall_weight_search(spark, medium_dir))
    assert actual.chosen.sum() == 1
    assert (
        actual.equal_opportunity_gap[actual.chosen].max()
        <= actual.equal_opportunity_gap[actual.attempt == 1].max()
    )


def test_class_weight_mitigation_increases_positive_predictions(spark, medium_dir):
    actual = to_pandas(mitigation.tree_mitigation_comparison(spark, medium_dir))
    predicted_positives = (
        (actual.tp + actual.fp).groupby([actual.strategy, actual.model]).sum()
    )
    assert (
        len(actual) == 16
        and (
            predicted_positives["class_weights"] > predicted_positives["baseline"]
        ).all()
    )


def test_study_runs_end_to_end(spark, medium_dir, tmp_path):
    actual = to_pandas(
        study.run_study(spark, study.StudyConfig(medium_dir, str(tmp_path)))
    )
    assert (
        len(actual) == 6
        and (actual.groupby("gender").n.nunique() == 1).all()
        and actual.auc.min() > 0.75
    )


def test_feature_importance_shares_sum_to_one(spark, medium_dir):
    actual = to_pandas(training.feature_importance_by_gender(spark, medium_dir))
    assert len(actual) == 8 and np.allclose(
        actual.groupby(["model", "gender"]).importance_share.sum(), 1
    )


def test_restart_reuses_saved_models(spark, medium_dir, tmp_path, monkeypatch):
    config = study.StudyConfig(
        medium_dir, str(tmp_path), models=list(SMALL_ENSEMBLE_PARAMS)
    )
    for stage in (study.cohort_stage, study.feature_stage, study.training_stage):
        stage(spark, config)
    monkeypatch.setattr(
        TrainingSet, "fit", lambda *_: pytest.fail("A stored model was trained again")
    )
    assert study.run_stages(spark, config).count() == 4


def test_tree_search_selects_one_candidate(spark, medium_dir):
    actual = to_pandas(training.tree_model_search(spark, medium_dir))
    assert (
        len(actual) == 4
        and actual.chosen.sum() == 1
        and actual.validation_auc.min() > 0.75
    )


def test_training_run_produces_consistent_scores(spark, medium_dir, tmp_path):
    actual = to_pandas(study.model_training_run(spark, medium_dir, str(tmp_path)))
    assert actual.groupby("model").size().nunique() == 1 and actual.auc.min() > 0.75
    assert (
        actual.groupby(["model", "age_bucket", "los_hours"]).score.nunique() == 1
    ).all()
