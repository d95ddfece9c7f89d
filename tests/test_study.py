"""End-to-end tests for the study pipeline: full runs, staged runs and the CLI."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from cohort_audit.config import StudyConfig
from cohort_audit.functions.rates import GAP_BY_RATE
from cohort_audit.models.classifiers import FOREST, LOGISTIC, MODEL_NAMES
from cohort_audit.models.evaluation import build_dashboard
from cohort_audit.plans import study as plan
from cohort_audit.runtime import create_literal_df
from tests.support import SMALL_ENSEMBLE_PARAMS, assert_rows_equal, auc, to_pandas, view


@pytest.fixture
def study(awkward_dir, tmp_path):
    return StudyConfig(
        awkward_dir, str(tmp_path / "out"), overrides=SMALL_ENSEMBLE_PARAMS
    )


def read_report(study):
    lines = [
        line
        for part_file in Path(study.output("report")).glob("*.json")
        for line in part_file.read_text().splitlines()
    ]
    return {entry.pop("model"): entry for entry in map(json.loads, lines)}


def get_completion_times(study):
    root = Path(study.output_dir)
    return {
        str(path.parent.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("_RECIPE.json")
    }


def test_report_matches_returned_metrics(spark, study):
    audit = to_pandas(plan.run_study(spark, study))
    report = read_report(study)
    assert set(report) == set(MODEL_NAMES) and len(audit) == 6
    assert len(set(zip(audit.gender, audit.n, audit.tp + audit.fn))) == 2
    for row in audit.to_dict("records"):
        entry, groups = report[row["model"]], report[row["model"]]["per_group"]
        assert (entry["auc"], entry["aupr"]) == (row["auc"], row["aupr"])
        assert groups[row["gender"]] == {
            "group": row["gender"],
            **{metric: row[metric] for metric in ("n", *GAP_BY_RATE)},
        }
        expected_gaps = {
            gap: abs(groups["M"][rate] - groups["F"][rate])
            for rate, gap in GAP_BY_RATE.items()
        }
        assert entry["fairness_gaps"] == expected_gaps


def test_study_supports_custom_attribute_categorical_features_and_positive_label(
    spark, study
):
    settings = {
        "protected_attribute": "race",
        "groups": ["A", "B"],
        "categorical": ["insurance"],
        "positive_label": 0,
    }
    audit = to_pandas(
        plan.run_study(
            spark, replace(study, models=[LOGISTIC], threshold=1.0, **settings)
        )
    )
    assert {"A", "B", None} <= set(audit.race)
    assert (audit.tp + audit.fp == audit.n).all()


def test_auc_and_aupr_use_configured_positive_label(spark):
    cases = [
        ("M", 1, 0.75, 1.0),
        ("F", 0, 0.5, 0.0),
        ("F", 1, 0.25, 0.0),
        ("F", 9, 0.0, 0.0),
    ]
    rows = [("risk", *case) for case in cases]
    scored_df = create_literal_df(
        spark,
        rows,
        "model string, gender string, label int, score double, prediction double",
    )
    # In ascending score order, the only survivor ranks second, so precision rises from 0 to 0.5.
    assert_rows_equal(
        build_dashboard(scored_df, positive_label=0).select("auc", "aupr").distinct(),
        [(0.5, 0.25)],
    )


def test_cross_validation_and_mitigation_use_custom_classifiers_and_settings(
    spark, study
):
    settings = {
        "protected_attribute": "race",
        "groups": ["A", "B"],
        "threshold": 1.0,
        "folds": 3,
        "models": [LOGISTIC],
    }
    settings |= {
        "added_models": {"stump": DecisionTreeClassifier()},
        "overrides": {"stump": {"max_depth": 0}},
    }
    study = replace(study, **settings)
    plan.cohort_stage(spark, study)
    plan.feature_stage(spark, study)
    cv_results = to_pandas(plan.cross_validation_stage(spark, study))
    mitigation_results = to_pandas(plan.mitigation_stage(spark, study))
    assert len(cv_results) == 6 and set(cv_results.model[cv_results.best]) == {LOGISTIC}
    assert {"A", "B"} <= set(mitigation_results.race) and len(
        set(zip(mitigation_results.model, mitigation_results["rank"]))
    ) == 8
    assert set(mitigation_results.query("model == 'stump'").auc) == {0.5}
    assert not mitigation_results.query("strategy != 'thresholds'")[["tp", "fp"]].any(
        axis=None
    )
    with pytest.raises(ValueError, match="new name"):
        replace(
            study,
            added_models={
                "stump": DecisionTreeClassifier(),
                FOREST: DecisionTreeClassifier(),
            },
        )


def test_invalid_settings_fail_before_training(spark, study):
    with pytest.raises(ValueError, match="no gender X"):
        plan.run_study(spark, replace(study, groups=["M", "X"]))
    with pytest.raises(ValueError, match="protected"):
        replace(study, categorical=["gender"])
    with pytest.raises(KeyError, match="svm"):
        replace(study, overrides={"svm": {}})


def test_report_rejects_high_cardinality_attribute(spark, study, monkeypatch):
    monkeypatch.setattr(plan, "MAX_REPORTED_GROUPS", 1)
    with pytest.raises(ValueError, match="too many"):
        plan.run_study(spark, replace(study, models=[LOGISTIC]))


def test_config_change_reruns_only_dependent_stages(spark, study):
    study = replace(study, models=[LOGISTIC])
    plan.run_stages(spark, study)

    def run_and_get_rebuilt_outputs(updated_study):
        previous_mtimes = get_completion_times(study)
        plan.run_stages(spark, updated_study)
        return {
            stage_dir
            for stage_dir, mtime in get_completion_times(study).items()
            if mtime != previous_mtimes[stage_dir]
        }

    assert run_and_get_rebuilt_outputs(replace(study, threshold=0.3)) == {
        f"predictions/{LOGISTIC}"
    }
    assert run_and_get_rebuilt_outputs(replace(study, seed=1)) == {
        "split",
        f"models/{LOGISTIC}",
        f"predictions/{LOGISTIC}",
    }
