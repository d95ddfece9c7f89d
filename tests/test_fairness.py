"""Tests for the audit operators, using fifteen synthetic scored rows so results can be verified by hand."""

import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cohort_audit.functions.rates import GAPS, binarize_score
from cohort_audit.operators import settings
from cohort_audit.operators.fairness import (
    compute_group_error_rates,
    compute_group_metrics,
    with_gaps,
)
from cohort_audit.operators.groups import GENDER, Contrast
from cohort_audit.operators.significance import auc_gap_test, run_rate_gap_tests
from cohort_audit.operators.thresholds import tune_cutoffs
from cohort_audit.operators.weights import LabelCounts, find_underserved_side
from cohort_audit.plans import sql
from cohort_audit.plans.audits import (
    audit_prediction_folders,
    configured_audit,
    stand_in_sensitivity,
)
from cohort_audit.plans.quality import frequent_patient_keys
from cohort_audit.runtime import create_literal_df
from cohort_audit.sources.predictions import store_predictions
from tests.support import assert_rows_equal, run_sql, view

SCORES = {
    ("M", 1): [0.9, 0.8, 0.6, 0.4],
    ("M", 0): [0.7, 0.65, 0.2],
    ("F", 1): [0.6, 0.5, 0.2],
    ("F", 0): [0.9, 0.4, 0.3, 0.1, 0.05],
}
EXPECTED_GAPS = (13 / 28, 5 / 12, 7 / 15, 1 / 10)


def make_scored_df(spark, scores):
    rows = [
        ("risk", *group_key, score)
        for group_key, values in scores.items()
        for score in values
    ]
    scored_df = create_literal_df(
        spark, rows, "model string, gender string, label int, score double"
    )
    return scored_df.withColumn("prediction", binarize_score())


@pytest.fixture
def scored(spark):
    return make_scored_df(spark, SCORES)


def test_counts_rates_and_gaps(scored):
    assert_rows_equal(
        with_gaps(compute_group_metrics(scored)),
        [
            ("risk", "F", 8, 1, 1, 2, 4, 1 / 4, 1 / 3, 1 / 5, 1 / 2, *EXPECTED_GAPS),
            ("risk", "M", 7, 3, 2, 1, 1, 5 / 7, 3 / 4, 2 / 3, 3 / 5, *EXPECTED_GAPS),
        ],
    )


def test_null_group_is_reported_without_affecting_gaps(spark):
    audit_df = with_gaps(
        compute_group_metrics(make_scored_df(spark, SCORES | {(None, None): [0.9]}))
    )
    assert_rows_equal(
        audit_df.filter("gender IS NULL"),
        [("risk", None, 1, 0, 0, 0, 0, 1.0, 0.0, 0.0, 0.0, *EXPECTED_GAPS)],
    )


def test_missing_group_raises_error_with_model_name(spark, scored, tmp_path):
    store_predictions(scored.drop("model"), str(tmp_path), "complete")
    store_predictions(
        scored.drop("model").filter("gender = 'M'"), str(tmp_path), "men_only"
    )
    assert audit_prediction_folders(spark, str(tmp_path), ["complete"]).count() == 2
    with pytest.raises(SparkRuntimeException, match="absent for men_only"):
        audit_prediction_folders(spark, str(tmp_path), ["complete", "men_only"]).count()


def test_supports_custom_protected_attribute(scored):
    df = scored.withColumn(
        "cover", when(col("gender") == "M", "Private").otherwise("Self pay")
    ).drop("gender")
    contrast = Contrast("cover", "Self pay", "Private")
    assert_rows_equal(
        with_gaps(compute_group_metrics(df, "cover"), contrast)
        .select(*GAPS)
        .distinct(),
        [EXPECTED_GAPS],
    )
    result = run_rate_gap_tests(df, contrast).filter("metric = 'tpr'").first()
    assert (result.n_self_pay, result.n_private, result.z, result.significant) == (
        3,
        4,
        pytest.approx(-1.102396),
        False,
    )


def test_error_rates(scored):
    actual = compute_group_error_rates(scored).select("gender", "fnr", "accuracy")
    assert_rows_equal(
        actual, [("F", 2 / 3, 5 / 8), ("M", 1 / 4, 4 / 7), (None, 3 / 7, 3 / 5)]
    )


def test_cutoffs_target_highest_group_recall_by_default(scored):
    actual = tune_cutoffs(scored).select("gender", "target", "cutoff", "tpr_after")
    assert_rows_equal(actual, [("F", 0.75, 0.5, 2 / 3), ("M", 0.75, 0.6, 0.75)])


def test_cutoffs_use_explicit_target_recall(scored):
    actual = tune_cutoffs(scored, target=0.9).select(
        "gender", "target", "cutoff", "tpr_after"
    )
    assert_rows_equal(actual, [("F", 0.9, 0.2, 1.0), ("M", 0.9, 0.4, 1.0)])


def test_audit_with_and_without_placeholder_ids(spark, medium_dir):
    placeholder_ids = [
        row.subject_id for row in frequent_patient_keys(spark, medium_dir).collect()
    ]
    decisions_pdf = view("decisions", medium_dir).query("gender in ('M', 'F')")
    expected = [
        (
            model,
            population,
            gender,
            len(group_pdf),
            int(group_pdf.is_tp.sum()),
            int(group_pdf.is_fn.sum()),
        )
        for population, population_pdf in (
            ("everyone", decisions_pdf),
            (
                "without_stand_ins",
                decisions_pdf[~decisions_pdf.subject_id.isin(placeholder_ids)],
            ),
        )
        for (model, gender), group_pdf in population_pdf.groupby(["model", "gender"])
    ]
    actual = stand_in_sensitivity(spark, medium_dir)
    assert placeholder_ids
    assert_rows_equal(
        actual.select("model", "population", "gender", "n", "tp", "fn"), expected
    )


def test_ties_resolve_to_higher_cutoff(spark):
    # Floating-point rounding makes 1/3 appear further from 1/2 than 2/3 is.
    tied_df = make_scored_df(spark, {("M", 1): [0.9, 0.1], ("F", 1): [0.4, 0.3, 0.2]})
    assert tune_cutoffs(tied_df).filter("gender = 'F'").first().cutoff == 0.4


def test_perfect_auc_has_zero_variance_and_null_significance(spark):
    perfect_scores = {
        (gender, label): [label / 2 + 0.1, label / 2 + 0.2, label / 2 + 0.3]
        for gender, label in SCORES
    }
    assert_rows_equal(
        auc_gap_test(make_scored_df(spark, perfect_scores)),
        [("risk", 1.0, 1.0, 0.0, 0.0, None, None)],
    )


def test_class_weights_and_reweighing(scored):
    counts = LabelCounts.of(scored)
    is_underserved = GENDER.member(find_underserved_side(scored))
    weights = {
        "by_class": counts.class_weight(is_underserved),
        "reweighed": counts.reweighing(),
    }
    weighted_df = scored.select("gender", "label").withColumns(weights)
    assert_rows_equal(
        weighted_df.distinct(),
        [
            ("F", 0, 15 / 8, 64 / 75),
            ("F", 1, 15 / 7, 56 / 45),
            ("M", 0, 15 / 16, 56 / 45),
            ("M", 1, 15 / 14, 49 / 60),
        ],
    )
    assert math.isclose(weighted_df.agg(F.sum("reweighed")).first()[0], 15)


def test_audit_matches_sql_above_coarsening_limit_and_logs_unknown_settings(
    spark, awkward_dir, monkeypatch, caplog
):
    monkeypatch.setattr(settings, "MAX_COARSENING_THRESHOLDS", 1)
    assert_rows_equal(
        configured_audit(spark, awkward_dir),
        run_sql(sql.render_job_sql("configured_audit"), awkward_dir),
    )
    assert "'protected_attribute': 'Gender'" in caplog.text
