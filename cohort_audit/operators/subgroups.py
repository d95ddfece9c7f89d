"""Find subgroups where a model performs worse for one group than for the other."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, row_number, try_divide

from cohort_audit.frames import explode_structs, named_struct
from cohort_audit.functions.rates import (
    CONFUSION_CELLS,
    confusion_counts,
    has_prediction,
    has_label,
    safe_ratio,
    rates_from_counts,
)
from cohort_audit.functions.statistics import two_sided_p_value
from cohort_audit.operators.fairness import (
    BY_MODEL,
    filter_positives_with_prediction,
    recall_counts,
    recall_for_side,
)
from cohort_audit.operators.groups import GENDER, SIDES, Contrast, get_side_columns
from cohort_audit.operators.joins import skew_aware_join
from cohort_audit.operators.significance import recall_z_statistic, with_q_values
from cohort_audit.runtime import materialize

MIN_DEATHS = 5
# Round differences to this many decimal places so that floating-point error does not break ties.
TIE_DECIMALS = 9


def compute_intersectional_metrics(
    predictions: DataFrame, attributes: Sequence[str], by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute counts, rates and the shortfall from overall recall for each combination of ``attributes``."""
    valid_df = predictions.filter(has_label() & has_prediction())
    counts_df = materialize(valid_df.groupBy(*by, *attributes).agg(*confusion_counts()))
    deaths = col("tp") + col("fn")
    overall_df = counts_df.groupBy(*by).agg(
        safe_ratio(F.sum("tp"), F.sum(deaths)).alias("overall_tpr")
    )
    shortfall = col("overall_tpr") - try_divide("tp", deaths)
    return (
        skew_aware_join(counts_df, overall_df, by)
        .withColumns(rates_from_counts("tpr", "fpr"))
        .select(
            *by,
            *attributes,
            *CONFUSION_CELLS,
            "tpr",
            "fpr",
            shortfall.alias("tpr_shortfall"),
        )
    )


def find_largest_recall_gaps(
    predictions: DataFrame,
    attributes: Sequence[str],
    contrast: Contrast = GENDER,
    by: Sequence[str] = BY_MODEL,
    top_n: int = 20,
    min_deaths: int = MIN_DEATHS,
) -> DataFrame:
    """Return the ``top_n`` slices by absolute recall gap, among those defined by one or two ``attributes``.

    Deaths are pre-aggregated once per full combination of attribute values, then rolled up into slices.
    """

    def build_slice(first_attr: str, second_attr: str | None = None) -> Column:
        second_value = lit(None) if second_attr is None else col(second_attr)
        has_values = col(first_attr).isNotNull() & (
            lit(second_attr is None) | second_value.isNotNull()
        )
        return named_struct(
            attribute_a=first_attr,
            value_a=col(first_attr),
            attribute_b=second_attr,
            value_b=second_value,
            known=has_values,
        )

    attribute_cols = sorted(attributes)
    slices = explode_structs(
        [
            *map(build_slice, attribute_cols),
            *(build_slice(*pair) for pair in combinations(attribute_cols, 2)),
        ]
    )
    slice_keys = ("attribute_a", "value_a", "attribute_b", "value_b")
    count_cols = [
        f"{prefix}_{side}" for prefix in ("deaths", "caught") for side in SIDES
    ]
    rank_window = Window.partitionBy(*by).orderBy(
        F.round(F.abs("difference"), TIE_DECIMALS).desc(), *slice_keys
    )
    ranked_df = (
        filter_positives_with_prediction(predictions, contrast)
        .groupBy(*by, *attribute_cols)
        .agg(*recall_counts(contrast))
        .select(*by, *count_cols, slices)
        .filter("known")
        .groupBy(*by, *slice_keys)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter(least(*get_side_columns("deaths")) >= min_deaths)
        .withColumn("difference", recall_for_side("a") - recall_for_side("b"))
        # Spark pushes the rank limit below the shuffle, so each task shuffles only its local top N rows.
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
    )
    return contrast.named(
        ranked_df.select(
            *by, "rank", *slice_keys, "deaths_a", "deaths_b", "difference"
        ),
        "deaths",
    )


def screen_recall_gaps(
    predictions: DataFrame,
    subgroup_col: str,
    contrast: Contrast = GENDER,
    by: Sequence[str] = BY_MODEL,
    false_discovery_rate: float = 0.05,
    min_deaths: int = MIN_DEATHS,
) -> DataFrame:
    """Test each value of ``subgroup_col`` for a recall gap, and flag results at the given false discovery rate."""
    tests_df = (
        filter_positives_with_prediction(predictions, contrast)
        .filter(col(subgroup_col).isNotNull())
        .groupBy(*by, subgroup_col)
        .agg(*recall_counts(contrast))
        .filter(least(*get_side_columns("deaths")) >= min_deaths)
        .select(
            *by, subgroup_col, "deaths_a", "deaths_b", recall_z_statistic().alias("z")
        )
        .filter(col("z").isNotNull())
        .withColumn("p_value", two_sided_p_value("z"))
    )
    flagged_df = with_q_values(tests_df, subgroup_col, by).withColumn(
        "flagged", col("q_value") <= false_discovery_rate
    )
    return contrast.named(flagged_df, "deaths")


def decompose_recall_gap(
    predictions: DataFrame,
    bucket_col: str,
    contrast: Contrast = GENDER,
    by: Sequence[str] = BY_MODEL,
) -> DataFrame:
    """Compute the Kitagawa decomposition of the recall gap over a low-cardinality column, such as age bucket.

    ``mix_effect`` comes from differences in how the groups' deaths are distributed across buckets, and
    ``rate_effect`` from recall differences within a bucket. Only non-null buckets with deaths in both groups
    are included.
    """
    audit_window = Window.partitionBy(*by)
    buckets_df = (
        filter_positives_with_prediction(predictions, contrast)
        .filter(col(bucket_col).isNotNull())
        .groupBy(*by, bucket_col)
        .agg(*recall_counts(contrast))
        .filter(least(*get_side_columns("deaths")) > 0)
        .select(
            *by,
            bucket_col,
            *(
                safe_ratio(
                    f"deaths_{side}", F.sum(f"deaths_{side}").over(audit_window)
                ).alias(f"share_{side}")
                for side in SIDES
            ),
            *(recall_for_side(side).alias(f"recall_{side}") for side in SIDES),
        )
    )
    (share_a, share_b), (recall_a, recall_b) = get_side_columns(
        "share"
    ), get_side_columns("recall")
    effects = {
        "mix_effect": (share_a - share_b) * (recall_a + recall_b) / 2,
        "rate_effect": (recall_a - recall_b) * (share_a + share_b) / 2,
    }
    return contrast.named(buckets_df.withColumns(effects), "share", "recall")
