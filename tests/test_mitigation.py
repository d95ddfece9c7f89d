"""Tests that compare bias mitigation strategies with row-level NumPy reference implementations."""

import shutil
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from cohort_audit.models.weight_search import (
    RESOLUTION,
    get_next_candidate_weights,
    tune_weight_for_equal_recall,
)
from cohort_audit.operators.cohort import NUMERIC_FEATURES
from cohort_audit.plans import mitigation
from cohort_audit.runtime import create_literal_df
from tests.support import (
    auc,
    build_design_matrix,
    to_pandas,
    fit_reference_logistic_regression,
    probabilities,
    view,
)


def get_group_sizes(pdf, *columns):
    return pdf.groupby(list(columns)).label.transform("size")


def class_weights(pdf, underserved_group):
    return (
        len(pdf)
        / (2 * get_group_sizes(pdf, "label"))
        * np.where(pdf.gender == underserved_group, 2, 1)
    )


def reweighing(pdf):
    return (
        get_group_sizes(pdf, "gender")
        * get_group_sizes(pdf, "label")
        / (len(pdf) * get_group_sizes(pdf, "gender", "label"))
    )


def scores(pdf, train_pdf, weights=1.0):
    coefficients, _ = fit_reference_logistic_regression(
        build_design_matrix(train_pdf, NUMERIC_FEATURES), train_pdf.label, weights
    )
    return probabilities(build_design_matrix(pdf, NUMERIC_FEATURES), coefficients)


def test_weight_search_closes_recall_gap_when_feasible(spark):
    # Synthetic data: men have long stays and high mortality; women have short stays and low mortality.
    is_male = col("id") % 2 == 0
    df = spark.range(400).select(
        when(is_male, "M").otherwise("F").alias("gender"),
        lit(2.0).alias("age_bucket"),
        when(is_male, 200.0).otherwise(10.0).alias("los_hours"),
        (col("id") < when(is_male, 300).otherwise(40)).cast("int").alias("label"),
    )
    trials = to_pandas(
        tune_weight_for_equal_recall(df, df, overrides={"max_iter": 2, "max_depth": 1})
    )
    assert set(trials.underserved) == {"F"} and set(trials.stopped) == {"closed"}
    assert trials.equal_opportunity_gap[0] == 1 and not trials.closed[0]
    (chosen,) = trials[trials.chosen].itertuples()
    assert (
        chosen.closed
        and chosen.tpr_m == chosen.tpr_f
        and chosen.accuracy < trials.accuracy[0]
    )
    # With balanced classes, the 20 female positives outweigh the 180 negatives once the weight reaches 9 * 170 / 230.
    assert 1 < chosen.weight / (9 * 170 / 230) <= RESOLUTION


def test_weight_search_backtracks_after_overshooting(spark):
    # Synthetic groups of (gender, hours, deaths, survivors). Male recall is 0.5 at any weight. The first
    # female group is predicted positive once the weight reaches 1.5, and the second once it reaches 3.
    groups = [
        ("M", 1.0, 100, 0),
        ("M", 2.0, 100, 130),
        ("F", 3.0, 10, 15),
        ("F", 4.0, 10, 30),
        ("F", 5.0, 0, 45),
    ]
    stays = [
        (gender, 2.0, hours, label)
        for gender, hours, deaths, survivors in groups
        for label in [1] * deaths + [0] * survivors
    ]
    df = create_literal_df(
        spark, stays, "gender string, age_bucket double, los_hours double, label int"
    )
    trials = to_pandas(
        tune_weight_for_equal_recall(df, df, overrides={"max_iter": 1, "max_depth": 4})
    )
    (chosen,) = trials[trials.chosen].itertuples()
    assert list(trials.weight[:4]) == [1, 4, 16, 64] and not trials.closed[:4].any()
    assert (chosen.tpr_m, chosen.tpr_f) == (
        0.5,
        0.5,
    ) and 1.5 < chosen.weight <= 1.5 * RESOLUTION


@pytest.mark.parametrize("needed", [1, 1.01, 5, 70_000, 10**9])
def test_candidates_converge_to_minimum_sufficient_weight_or_exceed_ceiling(needed):
    gap_closed_by_weight = {1.0: needed <= 1}
    while weights := get_next_candidate_weights(
        gap_closed_by_weight, RESOLUTION, ceiling=10**6
    ):
        gap_closed_by_weight |= {weight: weight >= needed for weight in weights}
    if needed < 10**6:
        assert (
            needed
            <= min(filter(gap_closed_by_weight.get, gap_closed_by_weight))
            <= needed * RESOLUTION
        )
    else:
        assert max(gap_closed_by_weight) > 10**6 and not any(
            gap_closed_by_weight.values()
        )


def test_weight_search_job_reports_all_trials_and_stop_reason(spark, small_dir):
    trials = to_pandas(
        mitigation.equal_recall_weight_search(
            spark, small_dir, tolerance=0.25, resolution=4
        )
    )
    (chosen,) = trials[trials.chosen].itertuples()
    assert np.allclose(
        trials.equal_opportunity_gap, (trials.tpr_m - trials.tpr_f).abs()
    )
    assert (
        chosen.stopped == "closed"
        and chosen.weight == trials.weight[trials.equal_opportunity_gap <= 0.25].min()
    )


def compute_mitigated_predictions(pdf, attribute, positive_label, threshold):
    """Return the test rows, with rare attribute values pooled in ``group``, and each strategy's predictions."""
    frequencies = pdf.query("fold > 1")[attribute].value_counts(
        normalize=True, dropna=False
    )
    pdf = pdf.assign(
        group=("=" + pdf[attribute])
        .where(pdf[attribute].map(frequencies) >= 0.05)
        .fillna("")
    )
    train_pdf = pdf.query("fold > 1")
    test_pdf = pdf.query("fold == 0")
    validation_positives = pdf[(pdf.fold == 1) & (pdf.label == positive_label)]
    validation_scores = {
        group: scores(group_pdf, train_pdf)
        for group, group_pdf in validation_positives.groupby("group")
    }

    def compute_recall(predictions):
        return Fraction(int((predictions == positive_label).sum()), len(predictions))

    recalls = {
        group: compute_recall(group_scores > threshold)
        for group, group_scores in validation_scores.items()
    }
    cutoffs = {
        group: min(
            group_scores,
            key=lambda cutoff: (
                abs(compute_recall(group_scores >= cutoff) - max(recalls.values())),
                -cutoff,
            ),
        )
        for group, group_scores in validation_scores.items()
    }
    weight_multipliers = np.where(
        train_pdf.group == min(sorted(recalls), key=recalls.get, default=None), 2, 1
    )
    baseline_predictions = scores(test_pdf, train_pdf) > threshold
    row_cutoffs = test_pdf.group.map(cutoffs).astype(float)
    return test_pdf, {
        "baseline": baseline_predictions,
        "thresholds": np.where(
            row_cutoffs.isna(),
            baseline_predictions,
            scores(test_pdf, train_pdf) >= row_cutoffs,
        ),
        "class_weights": scores(
            test_pdf,
            train_pdf,
            weight_multipliers / get_group_sizes(train_pdf, "label"),
        )
        > threshold,
        "reweighing": scores(
            test_pdf, train_pdf, reweighing(train_pdf.assign(gender=train_pdf.group))
        )
        > threshold,
    }


def test_equalized_odds_rules_achieve_reported_rates_and_maximize_accuracy(
    spark, awkward_dir, as_on_a_cluster
):
    scored_pdf = view("scored_by_gender", awkward_dir)
    rules_pdf = to_pandas(mitigation.equalized_odds_thresholds(spark, awkward_dir))
    assert len(rules_pdf) > 0
    for model, model_rules in rules_pdf.groupby("model"):
        fpr_grid, best_recalls = np.linspace(0, 1, 101), []
        for rule in model_rules.itertuples():
            group_pdf = scored_pdf[
                (scored_pdf.model == model) & (scored_pdf.gender == rule.gender)
            ]
            positive_prob = rule.low_weight * (group_pdf.score >= rule.low_cutoff)
            positive_prob += rule.high_weight * (group_pdf.score >= rule.high_cutoff)
            assert list(positive_prob.groupby(group_pdf.label).mean()) == pytest.approx(
                [rule.fpr, rule.tpr], abs=1e-12
            )
            assert positive_prob.between(0, 1 + 1e-15).all() and {
                rule.low_cutoff,
                rule.high_cutoff,
            } <= set(group_pdf.score)

            cutoffs = np.append(group_pdf.score[group_pdf.label == 1].unique(), [0, 2])[
                :, None
            ]
            fpr, tpr = (
                (group_pdf.score[group_pdf.label == label].to_numpy() >= cutoffs).mean(
                    axis=1
                )
                for label in (0, 1)
            )
            low, high = np.nonzero(fpr[:, None] < fpr)
            interpolation_weights = (
                (target_fpr - fpr[low]) / (fpr[high] - fpr[low])
                for target_fpr in fpr_grid
            )
            best_recalls.append(
                [
                    (tpr[low] + w * (tpr[high] - tpr[low]))[(w >= 0) & (w <= 1)].max()
                    for w in interpolation_weights
                ]
            )
        deaths = model_rules.deaths.sum()
        survivors = model_rules.survivors.sum()
        accuracies = (
            deaths * np.min(best_recalls, axis=0) + survivors * (1 - fpr_grid)
        ) / (deaths + survivors)
        assert len(set(zip(model_rules.tpr, model_rules.fpr))) == 1
        assert (
            accuracies.max() - 1e-12
            <= model_rules.accuracy.min()
            <= accuracies.max() + 0.01
        )
