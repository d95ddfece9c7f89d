"""Compare the predictions of different models on the same stays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    isnan,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from cohort_audit.functions.rates import (
    confusion_conditions,
    count_where,
    has_prediction,
    has_label,
)
from cohort_audit.operators.changes import get_latest_predictions
from cohort_audit.operators.groups import GENDER, Contrast


def compute_pairwise_agreement(
    predictions: DataFrame, contrast: Contrast = GENDER
) -> DataFrame:
    """Compute McNemar's contingency table and statistic per model pair and group, over the stays both models scored.

    Stays are pre-aggregated by correctness pattern, an array with one entry per model. Model pairs are then
    generated for the few distinct patterns rather than for every stay.
    """
    group = contrast.column
    correctness = struct("model", (col("prediction") == col("label")).alias("right"))
    pattern_counts = (
        get_latest_predictions(predictions, [group, "label", "prediction"])
        .filter(contrast.covers() & has_label() & has_prediction())
        .groupBy("hadm_id", group, "label")
        .agg(sort_array(collect_list(correctness)).alias("verdicts"))
        .groupBy(group, "verdicts")
        .agg(count("*").alias("stays"))
    )
    a_correct = col("a.right")
    b_correct = col("b.right")
    only_a = col("only_a_right")
    only_b = col("only_b_right")
    return (
        pattern_counts.select("*", posexplode("verdicts").alias("position", "a"))
        .withColumn(
            "b", explode(F.slice("verdicts", col("position") + 2, size("verdicts")))
        )
        .groupBy(
            col("a.model").alias("model_a"), col("b.model").alias("model_b"), group
        )
        .agg(
            count_where(a_correct & b_correct, "stays").alias("both_right"),
            count_where(a_correct & ~b_correct, "stays").alias("only_a_right"),
            count_where(~a_correct & b_correct, "stays").alias("only_b_right"),
            count_where(~a_correct & ~b_correct, "stays").alias("both_wrong"),
        )
        .withColumn("mcnemar", try_divide(F.pow(only_a - only_b, 2), only_a + only_b))
    )


def find_common_false_negatives(
    predictions: DataFrame, models: Sequence[str], described_by: str
) -> DataFrame:
    """Return the stays for which the latest prediction of every model in ``models`` is a false negative.

    Patient attributes are taken from the prediction of the ``described_by`` model.
    """
    patient_cols = ("subject_id", "gender", "age")
    # Most predictions are not false negatives. They are only needed because they may supersede one, so their payload is null.
    false_negative_details = when(
        confusion_conditions()["fn"], struct(*patient_cols, "score")
    )
    model_predictions = predictions.filter(col("model").isin(*models)).withColumn(
        "miss", false_negative_details
    )
    return (
        get_latest_predictions(model_predictions, ["miss"])
        .filter(col("miss").isNotNull())
        .select("hadm_id", "model", "miss.*")
        .groupBy("hadm_id")
        .agg(
            count("*").alias("misses"),
            *(
                F.max(when(col("model") == described_by, col(name))).alias(name)
                for name in patient_cols
            ),
            F.max(when(~isnan("score"), col("score"))).alias("top_score"),
        )
        .filter(col("misses") == len(set(models)))
        .drop("misses")
    )
