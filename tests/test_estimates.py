"""Tests that compare sketch and resampling estimates with exact results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cohort_audit.operators.quality import find_frequent_keys
from cohort_audit.operators.resampling import bootstrap_rate_gaps
from cohort_audit.plans import quality, significance, sql
from cohort_audit.plans.inputs import load_prediction_rows
from tests.support import assert_rows_equal, run_sql, view


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1_000
    key = (
        when(bucket < 333, -1)
        .when(bucket < 336, -2)
        .when(bucket < 337, -3)
        .when(bucket < 900, col("id"))
    )
    non_null_count = 900_000
    estimated_counts = dict(
        find_frequent_keys(
            spark.range(1_000_000, numPartitions=20).select(key.alias("key")), "key"
        ).collect()
    )
    assert estimated_counts == {
        -1: pytest.approx(333_000, abs=0.001 * non_null_count),
        -2: pytest.approx(3_000, abs=0.001 * non_null_count),
    }


def test_empty_input_has_no_frequent_keys(spark, empty_dir):
    assert quality.frequent_patient_keys(spark, empty_dir).collect() == []


def test_frequent_patient_keys(spark, medium_dir):
    exact_counts = view("stays", medium_dir).subject_id.value_counts()
    estimated_counts = dict(quality.frequent_patient_keys(spark, medium_dir).collect())
    frequencies = exact_counts / exact_counts.sum()
    assert (
        set(exact_counts[frequencies >= 0.003].index)
        <= set(estimated_counts)
        <= set(exact_counts[frequencies >= 0.002].index)
    )
    assert all(
        abs(count - exact_counts[subject_id]) <= math.ceil(0.001 * exact_counts.sum())
        for subject_id, count in estimated_counts.items()
    )


def test_bootstrap_intervals_agree_with_the_normal_approximation(spark, medium_dir):
    rates = (
        run_sql(sql.render_job_sql("gap_significance"), medium_dir)
        .to_pandas()
        .query("n_m > 0 and n_f > 0")
    )
    intervals = {
        (row.model, row.metric): row
        for row in significance.bootstrap_gap_intervals(spark, medium_dir).collect()
    }
    assert len(intervals) == len(rates)
    for exact in rates.itertuples():
        row, difference = (
            intervals[exact.model, exact.metric],
            exact.rate_m - exact.rate_f,
        )
        std_error = math.sqrt(
            exact.rate_m * (1 - exact.rate_m) / exact.n_m
            + exact.rate_f * (1 - exact.rate_f) / exact.n_f
        )
        assert row.difference == pytest.approx(
            difference
        ) and row.std_error == pytest.approx(std_error, rel=0.15)
        expected_bounds = (difference - 1.96 * std_error, difference + 1.96 * std_error)
        assert (row.low, row.high) == pytest.approx(
            expected_bounds, abs=0.6 * std_error
        )


def test_bootstrap_is_independent_of_partitioning(spark, awkward_dir):
    predictions_df = load_prediction_rows(spark, awkward_dir)
    assert_rows_equal(
        bootstrap_rate_gaps(predictions_df.repartition(5)),
        bootstrap_rate_gaps(predictions_df),
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_permutation_p_values_agree_with_the_exact_distribution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    deaths_by_model = view("deaths", data_dir).groupby("model")
    results = significance.permutation_gap_test(spark, data_dir).collect()
    assert len(results) == len(deaths_by_model)
    for row in results:
        deaths = deaths_by_model.get_group(row.model)
        pmf = np.ones(1)
        for _, stratum in deaths.groupby(deaths.age // 10, dropna=False):
            size, tp_count, female_count = (
                len(stratum),
                int(stratum.prediction.sum()),
                int((stratum.gender == "F").sum()),
            )
            combination_counts = [
                math.comb(tp_count, k) * math.comb(size - tp_count, female_count - k)
                for k in range(female_count + 1)
            ]
            pmf = np.convolve(
                pmf,
                [count / math.comb(size, female_count) for count in combination_counts],
            )
        female_predictions = deaths.prediction[deaths.gender == "F"]
        assert (row.deaths_f, row.caught_f) == (
            len(female_predictions),
            female_predictions.sum(),
        )
        assert row.expected_f == pytest.approx(pmf @ np.arange(len(pmf)))
        p = min(pmf[: row.caught_f + 1].sum(), 1)
        assert row.p_value == pytest.approx(
            p, abs=5 * math.sqrt(p * (1 - p) / 2_000) + 0.002
        )
