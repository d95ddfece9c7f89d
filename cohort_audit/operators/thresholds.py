"""Evaluate and tune decision thresholds, either shared or per group."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from cohort_audit.frames import explode_structs, named_struct
from cohort_audit.functions.rates import (
    CONFUSION_CELLS,
    DEFAULT_THRESHOLD,
    GAP_BY_RATE,
    binarize_score,
    safe_ratio,
    rate_fractions,
)
from cohort_audit.operators.fairness import BY_MODEL
from cohort_audit.operators.groups import GENDER, SIDES, Contrast, get_side_columns
from cohort_audit.operators.joins import skew_aware_join
from cohort_audit.operators.ranking import (
    with_cumulative_counts,
    filter_valid_scored_rows,
)
from cohort_audit.operators.significance import compute_paired_confusion_counts


def _exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to compare fractions exactly. A 64-bit integer product could overflow."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def _confusion_counts_by_threshold(
    scored_df: DataFrame, contrast: Contrast, by: Sequence[str]
) -> DataFrame:
    """Compute both groups' confusion counts at each ``threshold_pct`` from 0 to 100.

    Rows are pre-aggregated by the number of thresholds they exceed, so only the counts are exploded over the grid.
    """
    score = col("score")
    nearest_pct = floor(score * 100 + 0.5)
    num_exceeded = nearest_pct + (score > nearest_pct / 100.0).cast("int")
    histogram_df = (
        filter_valid_scored_rows(scored_df)
        .filter(contrast.covers())
        .groupBy(*by, contrast.column, "label", num_exceeded.alias("exceeded"))
        .agg(count("*").alias("rows"))
    )
    predictions = histogram_df.withColumn(
        "threshold_pct", explode(sequence(lit(0), lit(100)))
    ).withColumn("prediction", (col("threshold_pct") < col("exceeded")).cast("int"))
    return compute_paired_confusion_counts(
        predictions, contrast, [*by, "threshold_pct"], copies="rows"
    )


def sweep_shared_threshold(
    scored_df: DataFrame, contrast: Contrast = GENDER, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute accuracy, per-group recall and the four rate gaps when flagging scores above each whole percent."""
    a, b = rate_fractions("_a"), rate_fractions("_b")
    (flagged_a, n_a), (flagged_b, n_b) = a["positive_rate"], b["positive_rate"]
    num_correct = col("tp_a") + col("tn_a") + col("tp_b") + col("tn_b")
    sweep_df = (
        _confusion_counts_by_threshold(scored_df, contrast, by)
        .filter((n_a > 0) & (n_b > 0))
        .select(
            *by,
            "threshold_pct",
            (flagged_a + flagged_b).alias("flagged"),
            safe_ratio(num_correct, n_a + n_b).alias("accuracy"),
            safe_ratio(*a["tpr"]).alias("tpr_a"),
            safe_ratio(*b["tpr"]).alias("tpr_b"),
            *(
                F.abs(safe_ratio(*a[name]) - safe_ratio(*b[name])).alias(gap)
                for name, gap in GAP_BY_RATE.items()
            ),
        )
    )
    return contrast.named(sweep_df, "tpr")


def compute_decision_curves(
    scored_df: DataFrame, contrast: Contrast = GENDER, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute each group's ``net_benefit`` (Vickers and Elkin, 2006) at thresholds from 1% to 99%.

    Scores above the threshold are flagged, and false positives are weighted by the threshold odds. ``helps`` is
    true when the model outperforms both the treat-all and treat-none baselines.
    """

    def build_group_counts(side: str) -> Column:
        tp, fp, fn, tn = (col(f"{cell}_{side}") for cell in CONFUSION_CELLS)
        return named_struct(
            **{contrast.column: contrast.values[side]},
            n=tp + fp + fn + tn,
            deaths=tp + fn,
            tp=tp,
            fp=fp,
        )

    def scaled_benefit(tp: Column, fp: Column) -> Column:
        return tp * (100 - col("threshold_pct")) - fp * col("threshold_pct")

    n, deaths = col("n"), col("deaths")
    model_benefit = scaled_benefit(col("tp"), col("fp"))
    treat_all_benefit = scaled_benefit(deaths, n - deaths)
    scale = scaled_benefit(n, lit(0))
    return (
        _confusion_counts_by_threshold(scored_df, contrast, by)
        .select(*by, "threshold_pct", explode_structs(map(build_group_counts, SIDES)))
        .filter(col("threshold_pct").between(1, 99) & (n > 0))
        .select(
            *(*by, contrast.column, "threshold_pct", "n", "deaths", "tp", "fp"),
            (model_benefit / scale).alias("net_benefit"),
            (treat_all_benefit / scale).alias("net_benefit_all"),
            (model_benefit > greatest(treat_all_benefit, lit(0))).alias("helps"),
        )
    )


def compute_threshold_pareto_frontier(
    scored_df: DataFrame, contrast: Contrast = GENDER, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return the whole-percent threshold pairs that are Pareto-optimal in ``errors`` and recall ``gap``.

    The search runs over 101 aggregated rows per group, regardless of input size.
    """

    def collect_candidates(side: str) -> Column:
        fields = {
            f"pct_{side}": col("threshold_pct"),
            f"tp_{side}": col(f"tp_{side}"),
            f"errors_{side}": col(f"fp_{side}") + col(f"fn_{side}"),
        }
        return collect_list(named_struct(**fields)).alias(f"options_{side}")

    deaths_a, deaths_b = get_side_columns("deaths")
    death_counts = (
        F.max(col(f"tp_{side}") + col(f"fn_{side}")).alias(f"deaths_{side}")
        for side in SIDES
    )
    pairs_df = (
        _confusion_counts_by_threshold(scored_df, contrast, by)
        .groupBy(*by)
        .agg(*death_counts, *map(collect_candidates, SIDES))
        .filter((deaths_a > 0) & (deaths_b > 0))
        .select("*", inline("options_a"))
        .select("*", inline("options_b"))
        .withColumn("errors", col("errors_a") + col("errors_b"))
        .withColumn(
            "apart",
            F.abs(
                _exact_product(col("tp_a"), deaths_b)
                - _exact_product(col("tp_b"), deaths_a)
            ),
        )
    )
    rank_window = Window.partitionBy(*by).orderBy("errors", "apart", "pct_a", "pct_b")
    min_preceding_gap = F.min("apart").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = col("apart").cast("double") / _exact_product(deaths_a, deaths_b).cast(
        "double"
    )
    frontier_df = (
        pairs_df.withColumn("to_beat", min_preceding_gap)
        .filter(col("to_beat").isNull() | (col("apart") < col("to_beat")))
        .select(*by, "pct_a", "pct_b", "errors", gap.alias("gap"))
    )
    return contrast.named(frontier_df, "pct")


def tune_cutoffs(
    scored_df: DataFrame,
    contrast: Contrast = GENDER,
    by: Sequence[str] = BY_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
    target: float | None = None,
) -> DataFrame:
    """Find the ``cutoff`` that brings each group's recall closest to ``target``.

    The target defaults to the higher of the two recalls at ``threshold``. Candidate cutoffs are the scores of the
    group's deaths, and scores at or above the cutoff are flagged. Recalls are compared as exact fractions, with
    ties broken by the higher cutoff. ``by`` keys are omitted unless both groups have deaths. Tune and evaluate
    on disjoint sets of patients.
    """
    positives_df = filter_valid_scored_rows(scored_df).filter(
        contrast.covers() & (col("label") == 1)
    )
    counts_df = positives_df.groupBy(*by, "score").agg(
        *contrast.counts(deaths=lit(True), caught=col("score") > threshold)
    )
    cumulative_df = with_cumulative_counts(
        counts_df, by, ["deaths_a", "deaths_b", "caught_a", "caught_b"]
    )

    deaths = {side: col(f"deaths_{side}_total") for side in SIDES}
    baseline_tp = {side: col(f"caught_{side}_total") for side in SIDES}
    if target is None:
        a_has_max_recall = _exact_product(
            baseline_tp["a"], deaths["b"]
        ) >= _exact_product(baseline_tp["b"], deaths["a"])
        target_numerator, target_denominator = (
            when(a_has_max_recall, counts["a"]).otherwise(counts["b"])
            for counts in (baseline_tp, deaths)
        )
    else:
        target_numerator, target_denominator = map(
            lit, Fraction(target).limit_denominator().as_integer_ratio()
        )

    def select_best_cutoff(side: str) -> Column:
        tp_at_cutoff = col(f"deaths_{side}_so_far")
        distance = F.abs(
            _exact_product(tp_at_cutoff, target_denominator)
            - _exact_product(target_numerator, deaths[side])
        )
        candidate = named_struct(
            **{contrast.column: contrast.values[side]},
            deaths=deaths[side],
            tpr_before=safe_ratio(baseline_tp[side], deaths[side]),
            target=safe_ratio(target_numerator, target_denominator),
            cutoff=col("score"),
            tpr_after=safe_ratio(tp_at_cutoff, deaths[side]),
        )
        return min_by(
            candidate, when(col(f"deaths_{side}") > 0, struct(distance, -col("score")))
        )

    eligible_df = cumulative_df.filter((deaths["a"] > 0) & (deaths["b"] > 0))
    return (
        eligible_df.groupBy(*by)
        .agg(array(*map(select_best_cutoff, SIDES)).alias("sides"))
        .select(*by, inline("sides"))
    )


def find_cutoffs_for_recall(
    positives_df: DataFrame,
    group_col: str,
    target: Fraction,
    positive_label: int = 1,
    copies: str | None = None,
) -> DataFrame:
    """Find the ``cutoff`` that brings each group's recall closest to ``target``, for any number of groups.

    ``positives_df`` holds the scored rows of the positive class, whose scores are the candidate cutoffs. Scores at
    or above the cutoff predict 1, so when survival is the positive class, the true positives are the rows below it.
    Ties are broken by the higher cutoff. ``copies`` names an optional frequency weight column.
    """
    row_count = count("*") if copies is None else F.sum(copies)
    cumulative_df = with_cumulative_counts(
        positives_df.groupBy(group_col, "score").agg(row_count.alias("n")),
        [group_col],
        ["n"],
    )
    total = col("n_total")
    flagged = col("n_so_far")
    tp = flagged if positive_label == 1 else total - flagged
    distance = F.abs(
        _exact_product(tp, lit(target.denominator))
        - _exact_product(lit(target.numerator), total)
    )
    return cumulative_df.groupBy(group_col).agg(
        min_by("score", struct(distance, -col("score"))).alias("cutoff")
    )


def apply_shared_and_group_cutoffs(
    scored_df: DataFrame,
    cutoffs_df: DataFrame,
    group_col: str = GENDER.column,
    by: Sequence[str] = BY_MODEL,
) -> DataFrame:
    """Emit two predictions for each row with a cutoff, one per ``strategy``: ``shared`` and ``per_<group_col>``."""
    joined_df = skew_aware_join(
        scored_df.drop("prediction"),
        cutoffs_df.select(*by, group_col, "cutoff"),
        [*by, group_col],
    )
    group_prediction = (col("score") >= col("cutoff")).cast("double")
    strategies = [
        named_struct(strategy="shared", prediction=binarize_score()),
        named_struct(strategy=f"per_{group_col}", prediction=group_prediction),
    ]
    return joined_df.select("*", explode_structs(strategies))
