"""Closed-form significance tests for metric gaps between two groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from cohort_audit.frames import explode_structs, named_struct
from cohort_audit.functions.rates import (
    RATES,
    confusion_conditions,
    has_prediction,
    has_label,
    safe_ratio,
    rate_fractions,
)
from cohort_audit.functions.statistics import Z_95, is_significant, two_proportion_z
from cohort_audit.operators.fairness import (
    BY_MODEL,
    filter_positives_with_prediction,
    recall_counts,
    recall_for_side,
)
from cohort_audit.operators.groups import GENDER, SIDES, Contrast, get_side_columns
from cohort_audit.operators.joins import skew_aware_join
from cohort_audit.operators.ranking import (
    compute_cumulative_counts_by_side,
    concordance_probability,
    count_higher_scores,
)
from cohort_audit.operators.running import with_running_aggregates
from cohort_audit.runtime import materialize


def compute_paired_confusion_counts(
    predictions: DataFrame,
    contrast: Contrast = GENDER,
    by: Sequence[str] = BY_MODEL,
    copies: str | None = None,
) -> DataFrame:
    """Return one row per ``by`` key with both groups' confusion counts, ``tp_a`` through ``tn_b``."""
    valid_df = predictions.filter(contrast.covers() & has_label() & has_prediction())
    return valid_df.groupBy(*by).agg(*contrast.counts(copies, **confusion_conditions()))


def unpivot_rates() -> Column:
    """Return a generator column that unpivots the output of :func:`compute_paired_confusion_counts`.

    It emits one row per ``metric`` with each side's numerator ``hits`` and denominator ``n``.
    """
    a, b = rate_fractions("_a"), rate_fractions("_b")
    return explode_structs(
        named_struct(
            metric=name,
            hits_a=a[name][0],
            n_a=a[name][1],
            hits_b=b[name][0],
            n_b=b[name][1],
        )
        for name in RATES
    )


def recall_z_statistic() -> Column:
    """Return the z-statistic for the recall gap, using the columns from ``fairness.recall_counts``."""
    return two_proportion_z(*map(col, ("caught_a", "deaths_a", "caught_b", "deaths_b")))


def run_rate_gap_tests(
    predictions: DataFrame, contrast: Contrast = GENDER, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Run a two-proportion z-test for each of the four rates.

    Assumes independent rows, which does not hold for a patient's repeated stays; see
    :func:`compute_clustered_recall_gap`.
    """
    fractions_df = compute_paired_confusion_counts(predictions, contrast, by).select(
        *by, unpivot_rates()
    )
    tests_df = fractions_df.select(
        *by,
        "metric",
        *get_side_columns("n"),
        *(
            safe_ratio(f"hits_{side}", f"n_{side}").alias(f"rate_{side}")
            for side in SIDES
        ),
        two_proportion_z(*map(col, ("hits_a", "n_a", "hits_b", "n_b"))).alias("z"),
    )
    return contrast.named(
        tests_df.withColumn("significant", is_significant("z")), "n", "rate"
    )


def auc_gap_test(
    scored_df: DataFrame, contrast: Contrast = GENDER, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compare the groups' AUCs using the variance estimator of DeLong, DeLong and Clarke-Pearson (1988).

    Placement values relative to the opposite class come from cumulative counts, avoiding pairwise comparisons.
    ``by`` keys with fewer than two rows of either class in either group are omitted.
    """

    def variance_of_mean_placement(count_col: str, other_class_col: str) -> Column:
        weight, n = col(count_col), F.sum(count_col)
        placement = when(
            weight > 0,
            try_divide(
                count_higher_scores(other_class_col), f"{other_class_col}_total"
            ),
        )
        mean, mean_square = (
            try_divide(F.sum(weight * F.pow(placement, power)), n) for power in (1, 2)
        )
        variance = try_divide(greatest(mean_square - mean * mean, lit(0.0)), n - 1)
        return when(F.min(placement) == F.max(placement), 0.0).otherwise(variance)

    def auc_variance(positives_col: str, negatives_col: str) -> Column:
        return variance_of_mean_placement(
            positives_col, negatives_col
        ) + variance_of_mean_placement(negatives_col, positives_col)

    class_cols = {side: (f"positives_{side}", f"negatives_{side}") for side in SIDES}
    auc_df = (
        compute_cumulative_counts_by_side(scored_df, contrast, by)
        .filter(
            least(*(f"{name}_total" for pair in class_cols.values() for name in pair))
            >= 2
        )
        .groupBy(*by)
        .agg(
            *(
                concordance_probability(*class_cols[side]).alias(f"auc_{side}")
                for side in SIDES
            ),
            *(auc_variance(*class_cols[side]).alias(f"var_{side}") for side in SIDES),
        )
    )
    z = try_divide(col("auc_a") - col("auc_b"), sqrt(col("var_a") + col("var_b")))
    return contrast.named(
        auc_df.withColumn("z", z).withColumn("significant", is_significant("z")),
        "auc",
        "var",
    )


def compute_clustered_recall_gap(
    predictions: DataFrame,
    contrast: Contrast = GENDER,
    by: Sequence[str] = BY_MODEL,
    cluster_col: str = "subject_id",
) -> DataFrame:
    """Compute the recall gap with a cluster-robust 95% confidence interval, clustered by ``cluster_col``."""
    clusters_df = materialize(
        filter_positives_with_prediction(predictions, contrast)
        .groupBy(*by, cluster_col)
        .agg(*recall_counts(contrast))
    )
    count_cols = [
        f"{prefix}_{side}" for prefix in ("deaths", "caught") for side in SIDES
    ]
    overall_df = (
        clusters_df.groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter(least(*get_side_columns("deaths")) > 0)
        .select(
            *by,
            *(recall_for_side(side).alias(f"recall_{side}") for side in SIDES),
            *(col(f"deaths_{side}").alias(f"all_deaths_{side}") for side in SIDES),
        )
    )

    def compute_influence(side: str) -> Column:
        expected_tp = col(f"deaths_{side}") * col(f"recall_{side}")
        return (col(f"caught_{side}") - expected_tp) / col(f"all_deaths_{side}")

    difference = col("difference")
    margin = Z_95 * col("std_error")
    return (
        skew_aware_join(clusters_df, materialize(overall_df), by)
        .groupBy(*by)
        .agg(
            count("*").alias("patients"),
            first(col("recall_a") - col("recall_b")).alias("difference"),
            sqrt(
                F.sum(F.pow(compute_influence("a") - compute_influence("b"), 2))
            ).alias("std_error"),
        )
        .withColumns({"low": difference - margin, "high": difference + margin})
    )


def with_q_values(
    tests_df: DataFrame, test_id_col: str, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` for each ``p_value`` within its family of tests.

    ``test_id_col`` uniquely identifies each test within a family. Families can be of any size.
    """
    ranked_df = with_running_aggregates(
        tests_df.withColumn("tests", lit(1)),
        by,
        [col("p_value"), col(test_id_col)],
        sums=["tests"],
    )
    rank = col("tests_so_far")
    scaled_df = ranked_df.withColumn(
        "scaled", col("p_value") * col("tests_total") / rank
    )
    adjusted_df = with_running_aggregates(scaled_df, by, [-rank], minima=["scaled"])
    return adjusted_df.select(*tests_df.columns, col("scaled_so_far").alias("q_value"))
