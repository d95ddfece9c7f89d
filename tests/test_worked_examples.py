"""Edge-case tests for jobs on small synthetic datasets, with all expected values calculated by hand."""

import math
from datetime import UTC, date, datetime

import pytest

from cohort_audit.plans import audits, features, mitigation, scores, significance
from tests.support import assert_rows_equal, write_tables


def make_admission(
    hadm_id, subject_id, admit_time, discharge_time=None, expire_flag="0"
):
    times = {"admittime": admit_time, "dischtime": discharge_time}
    return {
        "hadm_id": hadm_id,
        "subject_id": subject_id,
        **times,
        "hospital_expire_flag": expire_flag,
    }


def add_prediction_ids(rows):
    return [{"prediction_id": i, "model": "risk", **row} for i, row in enumerate(rows)]


def make_scored_predictions(*rows):
    return add_prediction_ids(
        {"gender": gender, "label": label, "score": score}
        for gender, label, score in rows
    )


def deaths(hadm_id, gender, true_positives, false_negatives):
    base_row = {"hadm_id": hadm_id, "gender": gender, "label": 1}
    return [
        base_row | {"prediction": prediction}
        for prediction in [1.0] * true_positives + [0.0] * false_negatives
    ]


def test_admission_history_uses_strictly_earlier_stays_and_inclusive_one_year_lookback(
    spark, tmp_path
):
    admit_times = [
        "2150-01-01",
        "2150-01-01",
        "2151-01-01",
        "2151-01-01 12:00:00",
        "pending",
    ]
    stays = [
        make_admission(hadm_id, 7, admit_time)
        for hadm_id, admit_time in enumerate(admit_times)
    ]
    data_dir = write_tables(
        tmp_path, admissions=[*stays, stays[0], make_admission(9, None, "2150-01-01")]
    )
    expected = [
        (0, 7, 0, 0, None),
        (1, 7, 0, 0, None),
        (2, 7, 2, 2, 365.0),
        (3, 7, 3, 1, 0.5),
    ]
    assert_rows_equal(features.admission_history_features(spark, data_dir), expected)


def test_provider_screen_requires_five_deaths_per_gender_and_ties_share_q_value(
    spark, tmp_path
):
    tp_fn_counts = [
        (5, 0, 0, 5),
        (0, 5, 5, 0),
        (3, 2, 3, 2),
        (4, 0, 0, 9),
        (5, 0, 5, 0),
    ]
    rows = [
        row
        for i, counts in enumerate(tp_fn_counts)
        for row in deaths(i, "M", *counts[:2]) + deaths(i, "F", *counts[2:])
    ]
    stays = [
        {"hadm_id": i, "admit_provider_id": provider_id}
        for i, provider_id in enumerate("abcde")
    ] * 2
    result_df = audits.provider_gap_screen(
        spark,
        write_tables(tmp_path, predictions=add_prediction_ids(rows), admissions=stays),
    )
    z, p = math.sqrt(10), math.erfc(math.sqrt(5))
    assert {row[1]: row[2:] for row in result_df.collect()} == {
        "a": pytest.approx((5, 5, z, p, 1.5 * p, True)),
        "b": pytest.approx((5, 5, -z, p, 1.5 * p, True)),
        "c": pytest.approx((5, 5, 0, 1, 1, False)),
    }


def test_slices_are_ranked_by_absolute_gap_and_then_by_name(spark, tmp_path):
    stay_attributes = [
        {"insurance": "x", "race": "r"},
        {"insurance": "x"},
        {"race": "s"},
    ]
    stays = [
        {"hadm_id": hadm_id, **attributes}
        for hadm_id, attributes in enumerate(stay_attributes, start=1)
    ]
    rows = (
        deaths(1, "M", 1, 4)
        + deaths(1, "F", 5, 0)
        + deaths(2, "M", 5, 0)
        + deaths(2, "F", 0, 5)
    )
    rows += deaths(3, "M", 4, 0) + deaths(3, "F", 0, 9) + deaths(4, "M", 9, 0)
    assert_rows_equal(
        audits.worst_slices(
            spark,
            write_tables(
                tmp_path, predictions=add_prediction_ids(rows), admissions=stays
            ),
        ),
        [
            ("risk", 1, "insurance", "x", "race", "r", 5, 5, -0.8),
            ("risk", 2, "race", "r", None, None, 5, 5, -0.8),
            ("risk", 3, "insurance", "x", None, None, 10, 10, 0.1),
        ],
    )


def test_threshold_frontier_closes_recall_gap_with_one_extra_error(spark, tmp_path):
    # Flagging the female positive at 0.2 adds two false positives. Both recalls are then 1, and zero thresholds are the smallest.
    rows = make_scored_predictions(
        ("M", 1, 0.9),
        ("M", 0, 0.1),
        ("F", 1, 0.8),
        ("F", 1, 0.2),
        ("F", 0, 0.3),
        ("F", 0, 0.3),
    )
    result_df = mitigation.threshold_pair_frontier(
        spark, write_tables(tmp_path, predictions=rows)
    )
    assert_rows_equal(result_df, [("risk", 10, 30, 1, 0.5), ("risk", 10, 0, 2, 0.0)])


def test_top_risk_review_rounds_size_up_and_breaks_ties_by_lowest_id(spark, tmp_path):
    rows = make_scored_predictions(
        ("F", 0, 0.9),
        ("M", 1, 0.9),
        ("F", 1, 0.7),
        *[("M", 0, 0.1)] * 8,
        ("U", 1, 1.0),
        ("F", 1, math.nan),
    )
    result_df = scores.top_risk_review(
        spark, write_tables(tmp_path, predictions=[*rows, rows[0]])
    )
    # Of the 11 valid rows, the four review capacities select 1, 1, 2 and 3 rows.
    expected_female = [(1, 1, 0, 0.9), (5, 1, 0, 0.9), (10, 1, 0, 0.9), (20, 2, 1, 0.7)]
    expected_male = [(1, 0, 0, 0.9), (5, 0, 0, 0.9), (10, 1, 1, 0.9), (20, 1, 1, 0.7)]
    expected = [
        ("risk", capacity, gender, n, selected, 1, true_positives, cutoff)
        for gender, n, group_rows in (
            ("F", 2, expected_female),
            ("M", 9, expected_male),
        )
        for capacity, selected, true_positives, cutoff in group_rows
    ]
    assert_rows_equal(result_df, expected)


def test_drift_compares_later_quarters_with_first_calendar_year(spark, tmp_path):
    dated_scores = [
        ((2150, 1, 1), 0.0),
        ((2150, 12, 31, 23, 59, 59), 0.09),
        ((2151, 1, 1), 1.0),
        ((2151, 3, 31), 0.9),
    ]
    dated_scores += [((2151, 4, 1), 0.02), ((2151, 6, 30), 0.04)]
    rows = add_prediction_ids(
        {"gender": "F", "score": score, "scored_at": datetime(*date_parts, tzinfo=UTC)}
        for date_parts, score in dated_scores
    )
    # Two bins swap the proportions 2.5 / 7 and 0.5 / 7.
    drifted_row = ("risk", "F", date(2151, 1, 1), 2, 2, 0.95, 4 / 7 * math.log(5))
    result_df = scores.score_drift(spark, write_tables(tmp_path, predictions=rows))
    assert_rows_equal(
        result_df, [drifted_row, ("risk", "F", date(2151, 4, 1), 2, 2, 0.03, 0.0)]
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_clustered_confidence_interval_aggregates_by_patient_first(
    spark, tmp_path, copies
):
    cases = [
        (1, "M", 1.0),
        (1, "M", 1.0),
        (2, "M", 1.0),
        (2, "M", 0.0),
        (2, "F", 1.0),
        (3, "F", 0.0),
    ] * copies
    rows = add_prediction_ids(
        {"subject_id": subject_id, "gender": gender, "label": 1, "prediction": p}
        for subject_id, gender, p in cases
    )
    # The three patients contribute 1/8, -3/8 and 2/8.
    std_error = math.sqrt(14) / 8
    result_df = significance.patient_clustered_gap(
        spark, write_tables(tmp_path, predictions=rows)
    )
    assert_rows_equal(
        result_df,
        [
            (
                "risk",
                3,
                0.25,
                std_error,
                0.25 - 1.959964 * std_error,
                0.25 + 1.959964 * std_error,
            )
        ],
    )


def test_model_helps_only_when_net_benefit_exceeds_treat_all_and_treat_none(
    spark, tmp_path
):
    rows = make_scored_predictions(
        ("F", 1, 0.8), ("F", 0, 0.6), ("F", 0, 0.2), ("F", 0, 0.2)
    )
    curve_df = mitigation.net_benefit_by_gender(
        spark, write_tables(tmp_path, predictions=rows)
    )
    assert sorted(row.threshold_pct for row in curve_df.collect() if row.helps) == [
        *range(20, 50),
        *range(60, 80),
    ]
    assert_rows_equal(
        curve_df.filter("threshold_pct = 20"),
        [("risk", "F", 20, 4, 1, 1, 1, 3 / 16, 1 / 16, True)],
    )


def test_equalized_odds_selects_roc_convex_hull_intersection(spark, tmp_path):
    # The ROC convex hull has a vertex at (0, 1/2) for men and (1/2, 1) for women. The hulls intersect at (1/3, 2/3).
    male_rows = [("M", 1, 0.9), ("M", 1, 0.4), ("M", 0, 0.4), ("M", 0, 0.4)]
    female_rows = [("F", 1, 0.7), ("F", 1, 0.7), ("F", 0, 0.7), ("F", 0, 0.1)]
    rows = make_scored_predictions(*male_rows, *female_rows) + [
        row | {"model": "men_only"} for row in make_scored_predictions(*male_rows)
    ]
    assert_rows_equal(
        mitigation.equalized_odds_thresholds(
            spark, write_tables(tmp_path, predictions=rows)
        ),
        [
            ("risk", "M", 2, 2, 0.4, 0.9, 1 / 3, 2 / 3, 2 / 3, 1 / 3, 2 / 3),
            ("risk", "F", 2, 2, 0.1, 0.7, 0.0, 2 / 3, 2 / 3, 1 / 3, 2 / 3),
        ],
    )


def test_configured_audit_logs_every_setting_with_unknown_attribute(
    spark, tmp_path, caplog
):
    settings = [
        {"setting_id": i, "protected_attribute": f"unknown {i}"} for i in range(25)
    ]
    assert (
        audits.configured_audit(
            spark, write_tables(tmp_path, audit_settings=settings)
        ).collect()
        == []
    )
    assert all(f"'unknown {i}'" in caplog.text for i in range(25))
