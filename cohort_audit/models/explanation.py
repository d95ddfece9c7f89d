"""Feature attribution for model scores, compared across groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    get,
    least,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from cohort_audit.frames import explode_structs, named_struct, union_all
from cohort_audit.functions.ages import AGE_BUCKETS
from cohort_audit.functions.arrays import array_literal
from cohort_audit.functions.rates import count_where, has_label
from cohort_audit.functions.statistics import Z_95
from cohort_audit.models.scoring import predict, repartition_for_scoring
from cohort_audit.operators.cohort import NUMERIC_FEATURES
from cohort_audit.operators.fairness import get_side_value
from cohort_audit.operators.groups import GENDER, SIDES, Contrast
from cohort_audit.operators.logistic import (
    fit_logistic_by_group,
    aggregate_label_counts,
)
from cohort_audit.operators.outcomes import EVERYONE, also_as_everyone
from cohort_audit.operators.ranking import CLASSES
from cohort_audit.runtime import materialize, create_literal_df

MIN_ROWS_PER_GROUP_AND_LABEL = 10


def coefficient_table(df: DataFrame, contrast: Contrast = GENDER) -> DataFrame:
    """Return logistic regression coefficients, odds ratios and standard errors, fitted for ``ALL`` and per group."""
    label_counts = aggregate_label_counts(
        df.withColumn("population", col(contrast.column)),
        ["population", *NUMERIC_FEATURES],
    )
    fits = fit_logistic_by_group(
        also_as_everyone(label_counts, "population"), ["population"], NUMERIC_FEATURES
    )
    terms = create_literal_df(
        df.sparkSession,
        [
            (population, term, position)
            for population in (EVERYONE, contrast.first, contrast.second)
            for position, term in enumerate(("intercept", *NUMERIC_FEATURES))
        ],
        "population string, term string, position int",
    )
    coefficient = get("coefficients", "position")
    return terms.join(fits, "population", "left").select(
        "population",
        "term",
        zeroifnull("n").alias("n"),
        coefficient.alias("coefficient"),
        exp(coefficient).alias("odds_ratio"),
        get("std_errors", "position").alias("std_error"),
    )


def adjusted_odds_ratios(
    df: DataFrame,
    by: Sequence[str],
    controls: Sequence[str],
    contrast: Contrast = GENDER,
) -> DataFrame:
    """Return each stratum's mortality odds ratio (second group vs. first), adjusted for ``controls``, with a 95% CI.

    Strata with too few rows of either label in either group are skipped.
    """
    features = ["is_second", *controls]
    flagged = df.filter(contrast.covers()).withColumn(
        "is_second", contrast.member("b").cast("int")
    )
    counts = (
        count_where(col("is_second") == side, label)
        for side in range(len(SIDES))
        for label in CLASSES
    )
    has_min_rows = least(*counts) >= MIN_ROWS_PER_GROUP_AND_LABEL
    log_odds_ratio = col("coefficients")[1]
    std_error = col("std_errors")[1]
    return fit_logistic_by_group(
        aggregate_label_counts(flagged, [*by, *features]),
        by,
        features,
        having=has_min_rows,
    ).select(
        *by,
        "n",
        exp(log_odds_ratio).alias("odds_ratio"),
        std_error.alias("std_error"),
        exp(log_odds_ratio - Z_95 * std_error).alias("low"),
        exp(log_odds_ratio + Z_95 * std_error).alias("high"),
    )


def shapley_by_group(
    models: Mapping[str, PipelineModel], df: DataFrame, contrast: Contrast = GENDER
) -> DataFrame:
    """Compute exact Shapley values for the two numeric features, averaged per model, group and ``feature``.

    ``importance``         mean absolute effect on the score; ``importance_share`` normalizes it over both features
    ``score_effect``       mean signed effect on the score
    ``recall_effect``      mean effect on the prediction among the group's deaths
    ``recall_gap_effect``  the first group's ``recall_effect`` minus the second's; summed over both features,
                           this equals the difference in recall

    The background distribution is drawn from all of ``df``, which requires scoring every distinct length of stay
    in each of the five age buckets.
    """
    group_col = contrast.column
    outputs = ("score", "prediction")
    grouped = df.filter(contrast.covers() & has_label()).groupBy(
        group_col, *NUMERIC_FEATURES
    )
    counts = materialize(
        grouped.agg(count("*").alias("n"), F.sum("label").alias("deaths"))
    )
    age_counts = dict(counts.groupBy("age_bucket").agg(F.sum("n")).collect())
    buckets = posexplode(
        array_literal([age_counts.get(bucket, 0) for bucket in range(AGE_BUCKETS)])
    )
    los_counts = repartition_for_scoring(
        counts.groupBy("los_hours").agg(F.sum("n").alias("of_stay")), ["los_hours"]
    )
    grid = los_counts.select("*", buckets.alias("age_bucket", "of_age"))
    scored = union_all(
        predict(model, grid).withColumn("model", lit(name))
        for name, model in models.items()
    )

    def weighted_mean(value: Column, weight_col: str) -> Column:
        return try_divide(F.sum(value * col(weight_col)), F.sum(weight_col))

    def average_over_ages(value_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy("model", *partition_cols)
        return F.sum(col(value_col) * col("of_age")).over(window) / F.sum(
            "of_age"
        ).over(window)

    def compute_shapley(output: str, feature: str) -> Column:
        (other_feature,) = set(NUMERIC_FEATURES) - {feature}
        contribution_if_first = col(f"{output}_given_{feature}") - col(
            f"{output}_overall"
        )
        contribution_if_last = col(output) - col(f"{output}_given_{other_feature}")
        return (contribution_if_first + contribution_if_last) / 2

    means_given_los = {
        f"{output}_given_los_hours": average_over_ages(output, "los_hours")
        for output in outputs
    }
    by_los = materialize(scored.withColumns(means_given_los))
    by_age = (
        by_los.groupBy("model", "age_bucket", "of_age")
        .agg(
            *(
                weighted_mean(col(output), "of_stay").alias(
                    f"{output}_given_age_bucket"
                )
                for output in outputs
            )
        )
        .withColumns(
            {
                f"{output}_overall": average_over_ages(f"{output}_given_age_bucket")
                for output in outputs
            }
        )
    )
    effects = explode_structs(
        named_struct(
            feature=name,
            on_score=compute_shapley("score", name),
            on_decision=compute_shapley("prediction", name),
        )
        for name in NUMERIC_FEATURES
    )
    mean_effects = (
        counts.join(by_los, list(NUMERIC_FEATURES))
        .join(broadcast(by_age), ["model", "age_bucket"])
        .select("model", group_col, "n", "deaths", effects)
        .groupBy("model", group_col, "feature")
        .agg(
            F.sum("n").alias("n"),
            F.sum("deaths").alias("deaths"),
            weighted_mean(F.abs("on_score"), "n").alias("importance"),
            weighted_mean(col("on_score"), "n").alias("score_effect"),
            weighted_mean(col("on_decision"), "deaths").alias("recall_effect"),
        )
    )
    first, second = (
        get_side_value("recall_effect", side, contrast, ["model", "feature"])
        for side in SIDES
    )
    total_importance = F.sum("importance").over(Window.partitionBy("model", group_col))
    derived_cols = {
        "importance_share": try_divide("importance", total_importance),
        "recall_gap_effect": first - second,
    }
    return mean_effects.withColumns(derived_cols)
