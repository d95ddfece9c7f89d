"""Ranking metrics for mortality scores: ROC and precision-recall curves, AUC and top-percent selection.

Scores are first aggregated to one row per distinct value. ``operators.running`` then computes cumulative
counts in descending score order, so a model's scores never have to fit in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    coalesce,
    col,
    count_if,
    desc,
    get,
    inline,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from cohort_audit.frames import named_struct, with_count_below
from cohort_audit.functions.arrays import array_literal
from cohort_audit.functions.rates import (
    count_where,
    has_label,
    has_valid_score,
    safe_ratio,
)
from cohort_audit.operators.fairness import BY_MODEL
from cohort_audit.operators.groups import GENDER, SIDES, Contrast, get_side_columns
from cohort_audit.operators.joins import skew_aware_join
from cohort_audit.operators.running import with_running_aggregates
from cohort_audit.runtime import materialize

CLASSES = ("positives", "negatives")
# Share of a binned curve's points placed at the score quantiles of labels 1 and 0. The
# remaining half are the bins between those edges.
BIN_EDGE_SHARE_BY_LABEL = {1: 0.3, 0: 0.2}


def filter_valid_scored_rows(scored_df: DataFrame) -> DataFrame:
    """Return the rows that have both a known label and a valid score."""
    return scored_df.filter(has_label() & has_valid_score())


def _class_conditions() -> dict[str, Column]:
    return {"positives": col("label") == 1, "negatives": col("label") == 0}


def class_counts(copies: str | None = None) -> list[Column]:
    """Return aggregates counting ``positives`` (label 1) and ``negatives`` (label 0)."""
    return [
        count_where(condition, copies).alias(name)
        for name, condition in _class_conditions().items()
    ]


def count_labels_by_score(
    scored_df: DataFrame, by: Sequence[str] = BY_MODEL, copies: str | None = None
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``."""
    return (
        filter_valid_scored_rows(scored_df)
        .groupBy(*by, "score")
        .agg(*class_counts(copies))
    )


def sum_counts_by_score(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum pre-aggregated ``positives`` and ``negatives`` into the :func:`count_labels_by_score` schema."""
    return counts_df.groupBy(*by, "score").agg(
        *(F.sum(name).alias(name) for name in CLASSES)
    )


def with_cumulative_counts(
    counts_df: DataFrame, by: Sequence[str], count_cols: Sequence[str] = CLASSES
) -> DataFrame:
    """Add ``<count>_so_far``, the cumulative sum at or above each score, and the group total ``<count>_total``."""
    return with_running_aggregates(counts_df, by, [-col("score")], sums=count_cols)


def compute_cumulative_counts_by_side(
    scored_df: DataFrame, contrast: Contrast, by: Sequence[str]
) -> DataFrame:
    """Compute cumulative counts of ``positives_a``, ``negatives_a`` and so on over both sides' combined scores."""
    valid_df = filter_valid_scored_rows(scored_df).filter(contrast.covers())
    counts_df = valid_df.groupBy(*by, "score").agg(
        *contrast.counts(**_class_conditions())
    )
    return with_cumulative_counts(
        counts_df, by, [f"{name}_{side}" for name in CLASSES for side in SIDES]
    )


def count_higher_scores(count_col: str) -> Column:
    """Return the sum of ``count_col`` over scores above the current curve point, counting ties as half."""
    return col(f"{count_col}_so_far") - col(count_col) / 2


def concordance_probability(positives: str, negatives: str) -> Column:
    """Aggregate a curve to the probability that a random positive outscores a random negative; null if undefined."""
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return try_divide(F.sum(col(negatives) * count_higher_scores(positives)), num_pairs)


def _auc_aggregates(
    positives: str = "positives", negatives: str = "negatives"
) -> dict[str, Column]:
    """Return ``auc`` and ``aupr`` aggregates over a curve. Both are 0 without positives and 1 without negatives."""
    tp_delta = col(positives)
    tp = col(f"{positives}_so_far")
    predicted_pos = tp + col(f"{negatives}_so_far")
    precision = try_divide(tp, predicted_pos)
    # Derive the previous point by subtraction to avoid a lag window. The first point uses its own precision.
    prev_precision = coalesce(
        try_divide(tp - tp_delta, predicted_pos - tp_delta - col(negatives)), precision
    )
    aupr = try_divide(
        F.sum(tp_delta * (precision + prev_precision) / 2), F.sum(tp_delta)
    )

    def handle_single_class(area: Column) -> Column:
        return (
            when(F.sum(positives) == 0, 0.0)
            .when(F.sum(negatives) == 0, 1.0)
            .otherwise(area)
        )

    return {
        "auc": handle_single_class(concordance_probability(positives, negatives)),
        "aupr": handle_single_class(aupr),
    }


def _summarize_curve(
    curve_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    class_totals = (F.sum(name).alias(name) for name in CLASSES)
    return curve_df.groupBy(*by).agg(
        *class_totals,
        *(area.alias(name) for name, area in _auc_aggregates().items()),
        *extra_aggs,
    )


def compute_auc_from_counts(
    counts_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the :func:`compute_exact_auc` metrics and ``extra_aggs`` from :func:`count_labels_by_score` rows."""
    return _summarize_curve(with_cumulative_counts(counts_df, by), by, *extra_aggs)


def compute_exact_auc(
    scored_df: DataFrame, by: Sequence[str] = BY_MODEL, copies: str | None = None
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` and ``aupr`` per group.

    ``aupr`` is the trapezoidal area under the precision-recall curve, as in MLlib's evaluator without binning.
    It is not average precision. ``copies`` names an optional frequency weight column.
    """
    return compute_auc_from_counts(count_labels_by_score(scored_df, by, copies), by)


def compute_curve_points(
    scored_df: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return every ROC and precision-recall curve point, predicting positive at or above each ``cutoff``."""
    tp = col("positives_so_far")
    fp = col("negatives_so_far")
    return with_cumulative_counts(count_labels_by_score(scored_df, by), by).select(
        *by,
        col("score").alias("cutoff"),
        tp.alias("tp"),
        fp.alias("fp"),
        safe_ratio(tp, "positives_total").alias("tpr"),
        safe_ratio(fp, "negatives_total").alias("fpr"),
        safe_ratio(tp, tp + fp).alias("precision"),
    )


def compute_within_and_cross_group_auc(
    scored_df: DataFrame, contrast: Contrast = GENDER, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute each group's exact ``auc``, ``aupr`` and ``cross_auc`` (its positives vs. the other's negatives)."""

    def summarize_side(side: str, other_side: str) -> Column:
        positives = f"positives_{side}"
        negatives = f"negatives_{side}"
        return named_struct(
            **{contrast.column: contrast.values[side]},
            positives=F.sum(positives),
            negatives=F.sum(negatives),
            **_auc_aggregates(positives, negatives),
            cross_auc=concordance_probability(positives, f"negatives_{other_side}"),
        )

    curves_df = compute_cumulative_counts_by_side(scored_df, contrast, by)
    summary_df = curves_df.groupBy(*by).agg(
        array(summarize_side("a", "b"), summarize_side("b", "a")).alias("sides")
    )
    return summary_df.select(*by, inline("sides")).filter(
        col("positives") + col("negatives") > 0
    )


def compute_binned_auc(
    scored_df: DataFrame, by: Sequence[str] = BY_MODEL, num_points: int = 1_000
) -> DataFrame:
    """Approximate :func:`compute_exact_auc` with about ``num_points`` curve points, without shuffling the scores.

    Bin edges are per-label score quantiles, so no bin holds a large share of a rare label. Each edge gets its
    own bin, which separates heavily tied scores from adjacent ones. With 1,000 points, no other
    bin has more than about 1/300 of the positives, so the ``auc`` error is below 0.002.
    """
    valid_df = filter_valid_scored_rows(scored_df).select(*by, "label", "score")
    score = col("score")

    def label_quantiles(label: int, count: int) -> Column:
        fractions = array_literal([step / count for step in range(count + 1)])
        quantiles = percentile_approx(
            when(col("label") == label, score), fractions, 10 * num_points
        )
        return coalesce(quantiles, array_literal([]))

    edge_counts = {
        label: max(int(num_points * share), 1)
        for label, share in BIN_EDGE_SHARE_BY_LABEL.items()
    }
    all_edges = array_sort(
        array_union(
            *(label_quantiles(label, count) for label, count in edge_counts.items())
        )
    )
    edges_df = materialize(valid_df.groupBy(*by).agg(all_edges.alias("edges")))

    indexed_df = with_count_below(
        skew_aware_join(valid_df, edges_df, by),
        "passed",
        col("edges"),
        score,
        sum(edge_counts.values()) + 2,
    )
    on_edge = get("edges", "passed").eqNullSafe(score).cast("int")
    bins_df = indexed_df.groupBy(*by, (2 * col("passed") + on_edge).alias("bin")).agg(
        *class_counts()
    )

    # Each window partition holds only about ``num_points`` rows.
    window = Window.partitionBy(*by).orderBy(desc("bin"))
    return _summarize_curve(
        bins_df.withColumns(
            {f"{name}_so_far": F.sum(name).over(window) for name in CLASSES}
        ),
        by,
    )


def compute_distribution_gaps(
    scored_df: DataFrame, contrast: Contrast = GENDER, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute distances between the two groups' score distributions for each label.

    ``max_gap`` is the largest difference in positive prediction rate at any threshold (the Kolmogorov-Smirnov
    statistic), and ``mean_gap`` is the difference averaged over all thresholds (the Wasserstein distance).
    """
    keys = [*by, "label"]
    counts_df = (
        filter_valid_scored_rows(scored_df)
        .filter(contrast.covers())
        .groupBy(*keys, "score")
        .agg(*contrast.counts(n=lit(True)))
    )
    score, (n_a, n_b) = col("score"), get_side_columns("n")

    def cdf_gap(cumulative_a: Column, cumulative_b: Column) -> Column:
        return F.abs(
            try_divide(cumulative_a, "n_a_total")
            - try_divide(cumulative_b, "n_b_total")
        )

    gap = cdf_gap(col("n_a_so_far"), col("n_b_so_far"))
    prev_gap = cdf_gap(col("n_a_so_far") - n_a, col("n_b_so_far") - n_b)
    gaps_df = (
        with_running_aggregates(counts_df, keys, [score], sums=["n_a", "n_b"])
        .groupBy(*keys)
        .agg(
            F.sum(n_a).alias("n_a"),
            F.sum(n_b).alias("n_b"),
            try_divide(F.sum(score * n_a), F.sum(n_a)).alias("mean_a"),
            try_divide(F.sum(score * n_b), F.sum(n_b)).alias("mean_b"),
            F.max(gap).alias("max_gap"),
            # Summation by parts turns the integral of the step function into a sum over its jumps.
            F.sum(score * (prev_gap - gap)).alias("mean_gap"),
        )
    )
    return contrast.named(gaps_df.filter((n_a > 0) & (n_b > 0)), "n", "mean")


def compute_top_percent_metrics(
    predictions: DataFrame,
    capacities: Sequence[int],
    contrast: Contrast = GENDER,
    by: Sequence[str] = BY_MODEL,
) -> DataFrame:
    """Count each group's rows and deaths among the top scores, for each percentage in ``capacities``.

    Each ``prediction_id`` is counted once, and ties are broken in favour of the lower ID.
    """
    valid_df = filter_valid_scored_rows(predictions).filter(contrast.covers())
    deduplicated_df = valid_df.select(
        *by, "prediction_id", contrast.column, "label", "score"
    ).distinct()
    sort_keys = [-col("score"), col("prediction_id")]
    ranked_df = with_running_aggregates(
        deduplicated_df.withColumn("rows", lit(1)), by, sort_keys, sums=["rows"]
    )
    is_positive = col("label") == 1

    def selection_metrics(percent: int) -> Column:
        # Equivalent to rank <= ceil(total * percent / 100), using integer arithmetic.
        is_selected = (col("rows_so_far") - 1) * 100 < col("rows_total") * percent
        return named_struct(
            capacity_pct=percent,
            selected=count_if(is_selected),
            deaths_selected=count_if(is_selected & is_positive),
            lowest=F.min(when(is_selected, col("score"))),
        )

    metrics_df = ranked_df.groupBy(*by, contrast.column).agg(
        F.count("*").alias("n"),
        count_if(is_positive).alias("deaths"),
        array(*map(selection_metrics, capacities)).alias("each"),
    )
    cutoff = F.min("lowest").over(Window.partitionBy(*by, "capacity_pct"))
    return metrics_df.select("*", inline("each")).select(
        *by,
        "capacity_pct",
        contrast.column,
        "n",
        "selected",
        "deaths",
        "deaths_selected",
        cutoff.alias("cutoff"),
    )
