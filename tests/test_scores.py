"""Tests for AUC metrics and calibration against MLlib and brute-force reference implementations."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, rand, struct, when

from cohort_audit.operators import calibration
from cohort_audit.operators.ranking import compute_binned_auc, compute_exact_auc
from cohort_audit.plans import scores
from tests.support import (
    assert_rows_equal,
    to_pandas,
    fit_reference_logistic_regression,
    probabilities,
    view,
)


@pytest.fixture(scope="module")
def hard_scores(spark):
    """Generate synthetic model scores with distributions that are difficult to bin."""
    u, noise = col("u"), col("noise")
    distributions = {
        "smooth": (u, noise < u),
        "narrow": (0.5 + u * 1e-9, noise < u * u),
        "rare": (u, noise < F.pow(u, 400) / 2),
        "tied": (
            when(u.between(0.6, 0.97), 0.8).otherwise(u),
            noise < when(u > 0.97, 0.9).otherwise(0.02),
        ),
        "constant": (lit(0.25), noise < 0.3),
        "no_deaths": (u, lit(False)),
        "only_deaths": (u, lit(True)),
    }
    model_structs = [
        struct(
            lit(name).alias("model"),
            score.alias("score"),
            died.cast("int").alias("label"),
        )
        for name, (score, died) in distributions.items()
    ]
    samples_df = spark.range(40_000, numPartitions=4).select(
        rand(1).alias("u"), rand(99).alias("noise")
    )
    return samples_df.select(inline(array(*model_structs)))


def test_exact_auc_matches_mllib_without_binning(hard_scores, as_on_a_cluster):
    for actual in compute_exact_auc(hard_scores).collect():
        model_df = hard_scores.where(col("model") == actual.model)
        for value, metric in (
            (actual.auc, "areaUnderROC"),
            (actual.aupr, "areaUnderPR"),
        ):
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol="score", metricName=metric, numBins=0
            )
            assert value == pytest.approx(evaluator.evaluate(model_df), abs=1e-9)


def assert_auc_close(estimated_df, exact_df):
    merged_pdf = to_pandas(estimated_df).merge(
        to_pandas(exact_df), on=["model", "positives", "negatives"], how="outer"
    )
    assert ((merged_pdf.auc_x - merged_pdf.auc_y).abs() <= 0.002).all()
    assert ((merged_pdf.aupr_x - merged_pdf.aupr_y).abs() <= 0.01).all()


def test_binned_auc_approximates_exact_auc_on_difficult_distributions(hard_scores):
    assert_auc_close(compute_binned_auc(hard_scores), compute_exact_auc(hard_scores))


def test_binned_auc_approximates_exact_auc_on_edge_case_tables(
    spark, awkward_dir, as_on_a_cluster
):
    assert_auc_close(
        scores.binned_ranking_areas(spark, awkward_dir),
        scores.ranking_areas(spark, awkward_dir),
    )


@pytest.mark.parametrize("merged_at_once", [3, 64])
def test_isotonic_calibration_matches_sequential_pool_adjacent_violators(
    spark, awkward_dir, as_on_a_cluster, monkeypatch, merged_at_once
):
    monkeypatch.setattr(calibration, "RANGES_MERGED_AT_ONCE", merged_at_once)
    expected = []
    for group_key, group_pdf in view("scored_by_gender", awkward_dir).groupby(
        ["model", "gender"]
    ):
        steps = []
        for score, labels in group_pdf.groupby("score").label:
            low_score = score
            n = len(labels)
            deaths = int(labels.sum())
            while steps and Fraction(steps[-1][3], steps[-1][2]) >= Fraction(deaths, n):
                low_score, _, prev_n, prev_deaths = steps.pop()
                n, deaths = n + prev_n, deaths + prev_deaths
            steps.append((low_score, score, n, deaths))
        expected += [
            (*group_key, step_number, *step, step[3] / step[2])
            for step_number, step in enumerate(steps, 1)
        ]
    assert_rows_equal(scores.group_isotonic_calibration(spark, awkward_dir), expected)


def test_batched_isotonic_pooling_matches_single_batch_with_bounded_memory():
    num_rows, rng = 400_000, np.random.default_rng(0)
    score = np.tile(np.arange(num_rows // 2) / (num_rows // 2), 2)
    counts = {
        "n": np.ones(num_rows, int),
        "deaths": (rng.random(num_rows) < score).astype(int),
        "step": np.zeros(num_rows, int),
    }
    points = pa.record_batch(
        {"low_score": score, "high_score": score, **counts, "opens_range": score == 0}
    )
    allocated_bytes = []
    baseline_bytes = pa.total_allocated_bytes()

    def iter_batches():
        for start in range(0, num_rows, 7_000):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.concat_batches([points[start : start + 7_000]])

    assert list(calibration.pool_batches(iter_batches())) == list(
        calibration.pool_batches(iter([points]))
    )
    assert max(allocated_bytes) < points.nbytes / 20


def test_recalibration_matches_maximum_likelihood_estimate(spark, awkward_dir):
    fits_by_group = {
        (row.model, row.gender): row
        for row in scores.group_recalibration(spark, awkward_dir).collect()
    }
    groups = view("scored_by_gender", awkward_dir).groupby(["model", "gender"])
    assert set(fits_by_group) == set(groups.groups)

    def compute_log_loss(probability, labels):
        return -np.log(np.where(labels == 1, probability, 1 - probability)).mean()

    for group_key, group_pdf in groups:
        fit = fits_by_group[group_key]
        score = group_pdf.score.clip(1e-6, 1 - 1e-6)
        died = group_pdf.label == 1
        assert (fit.n, fit.loss_before) == (
            len(group_pdf),
            pytest.approx(compute_log_loss(score, group_pdf.label)),
        )
        if (
            score[died].max() > score[~died].min()
            and score[~died].max() > score[died].min()
        ):
            design_matrix = np.column_stack(
                [np.ones(len(group_pdf)), np.log(score / (1 - score))]
            )
            coefficients, _ = fit_reference_logistic_regression(
                design_matrix, group_pdf.label
            )
            expected = (
                np.exp(coefficients[0]),
                coefficients[1],
                compute_log_loss(
                    probabilities(design_matrix, coefficients), group_pdf.label
                ),
            )
            assert (fit.odds_factor, fit.slope, fit.loss_after) == pytest.approx(
                expected
            )
        else:
            assert (fit.odds_factor, fit.slope, fit.loss_after) == (None, None, None)
