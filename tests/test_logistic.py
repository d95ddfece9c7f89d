"""Tests that compare per-group logistic regression, and the jobs that use it, with row-level NumPy fits and MLlib."""

import numpy as np
import pytest
from cohort_audit.operators import logistic
from cohort_audit.operators.cohort import NUMERIC_FEATURES
from cohort_audit.plans import sql
from cohort_audit.runtime import create_literal_df
from tests.support import (
    auc,
    build_design_matrix,
    fit_reference_logistic_regression,
    probabilities,
    view,
)


def fit(pdf, features=NUMERIC_FEATURES):
    return fit_reference_logistic_regression(
        build_design_matrix(pdf, features), pdf.label
    )


def scores(pdf, coefficients):
    return probabilities(build_design_matrix(pdf, NUMERIC_FEATURES), coefficients)


def test_degenerate_groups_do_not_fail_or_affect_other_groups(spark):
    groups = {
        None: [(0.0, 1, 3), (1.0, 3, 1)],
        "steep": [(0.0, 1, 10**9), (1.0, 10**6, 1)],
        "separable": [(0.0, 0, 5), (1.0, 5, 0)],
        "one_label": [(0.0, 0, 5), (1.0, 0, 5)],
        "constant": [(2.0, 1, 3)],
    }
    rows = [
        (name, *count_row)
        for name, count_rows in groups.items()
        for count_row in count_rows
    ]
    counts_df = create_literal_df(
        spark, rows, "name string, x double, positives bigint, negatives bigint"
    )
    fits = {
        row.name: row
        for row in logistic.fit_logistic_by_group(counts_df, ["name"], ["x"]).collect()
    }
    assert fits[None].coefficients == pytest.approx([-np.log(3), np.log(9)])
    assert fits[None].std_errors == pytest.approx([(4 / 3) ** 0.5, (8 / 3) ** 0.5])
    assert fits["steep"].coefficients == pytest.approx([-np.log(1e9), np.log(1e15)])
    assert fits["constant"].coefficients == pytest.approx([-np.log(3), 0])
    assert [
        fits[name].std_errors for name in ("separable", "one_label", "constant")
    ] == [None] * 3
