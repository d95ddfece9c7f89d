"""Track recall gaps and score distribution drift over time.

Predictions are pre-aggregated by calendar period, so each window partition has one row per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    log,
    months_between,
    sequence,
    try_divide,
    when,
    year,
)

from cohort_audit.functions.rates import has_valid_score
from cohort_audit.functions.statistics import SCORE_BINS, score_bin
from cohort_audit.functions.times import utc_period_start
from cohort_audit.operators.fairness import (
    BY_MODEL,
    filter_positives_with_prediction,
    recall_counts,
    recall_for_side,
)
from cohort_audit.operators.groups import GENDER, SIDES, Contrast

# Pseudocount added to every bin so that an empty bin does not make the population stability index infinite.
BIN_PRIOR = 0.5


def compute_monthly_recall_gaps(
    predictions: DataFrame,
    contrast: Contrast = GENDER,
    by: Sequence[str] = BY_MODEL,
    smoothing_months: int = 6,
) -> DataFrame:
    """Compute the recall gap per UTC month, along with rolling and cumulative gaps from pooled counts.

    Months with no deaths between the first and last month are filled in with zero counts.
    """
    month = col("month")
    month_window = Window.partitionBy(*by).orderBy("month")
    count_cols = [
        f"{prefix}_{side}" for prefix in ("deaths", "caught") for side in SIDES
    ]
    monthly_df = (
        filter_positives_with_prediction(predictions, contrast)
        .groupBy(*by, utc_period_start("scored_at", "month").alias("month"))
        .agg(*recall_counts(contrast))
        .withColumn(
            "span",
            coalesce(
                months_between(lead(month).over(month_window), month).cast("int"),
                lit(1),
            ),
        )
        .withColumn("later", explode(sequence(lit(0), col("span") - 1)))
        .select(
            *by,
            add_months(month, "later").alias("month"),
            *(
                when(col("later") == 0, col(name)).otherwise(0).alias(name)
                for name in count_cols
            ),
        )
    )

    def compute_pooled_gap(window: WindowSpec) -> Column:
        recall_a, recall_b = (
            try_divide(
                F.sum(f"caught_{s}").over(window), F.sum(f"deaths_{s}").over(window)
            )
            for s in SIDES
        )
        return recall_a - recall_b

    trend_df = monthly_df.select(
        *by,
        "month",
        "deaths_a",
        "deaths_b",
        (recall_for_side("a") - recall_for_side("b")).alias("difference"),
        compute_pooled_gap(month_window.rowsBetween(1 - smoothing_months, 0)).alias(
            f"difference_{smoothing_months}m"
        ),
        compute_pooled_gap(
            month_window.rowsBetween(Window.unboundedPreceding, 0)
        ).alias("difference_to_date"),
    )
    return contrast.named(trend_df, "deaths")


def compute_quarterly_drift(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the quarterly population stability index (``psi``) of scores.

    Each group's first calendar year is the baseline, and only later quarters are returned.
    """
    bin_cols = [f"bin_{index}" for index in range(SCORE_BINS)]
    quarterly_df = (
        predictions.filter(has_valid_score())
        .withColumn("bin", score_bin())
        .groupBy(*by, utc_period_start("scored_at", "quarter").alias("quarter"))
        .agg(
            count("*").alias("n"),
            avg("score").alias("mean_score"),
            *(
                count_if(col("bin") == index).alias(name)
                for index, name in enumerate(bin_cols)
            ),
        )
    )
    group_window = Window.partitionBy(*by)
    flagged_df = quarterly_df.withColumn(
        "in_baseline", year("quarter") == year(F.min("quarter").over(group_window))
    )
    baseline_cols = {
        f"baseline_{name}": F.sum(when(col("in_baseline"), col(name))).over(
            group_window
        )
        for name in ("n", *bin_cols)
    }

    def smoothed_proportion(count_col: str, total_col: str) -> Column:
        return (col(count_col) + BIN_PRIOR) / (col(total_col) + BIN_PRIOR * SCORE_BINS)

    def compute_psi_term(bin_col: str) -> Column:
        actual = smoothed_proportion(bin_col, "n")
        expected = smoothed_proportion(f"baseline_{bin_col}", "baseline_n")
        return (actual - expected) * log(actual / expected)

    psi = sum(map(compute_psi_term, bin_cols), lit(0.0))
    post_baseline_df = flagged_df.withColumns(baseline_cols).filter(~col("in_baseline"))
    return post_baseline_df.select(
        *by, "quarter", "n", "baseline_n", "mean_score", psi.alias("psi")
    )
