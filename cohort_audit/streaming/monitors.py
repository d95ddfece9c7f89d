"""Streaming prediction monitors. Predictions are deduplicated, and late arrivals update their time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    unix_micros,
    window,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from cohort_audit.functions.statistics import is_significant
from cohort_audit.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    utc_date,
    utc_period_start,
)
from cohort_audit.operators.changes import is_upsert, parse_reported_outcome
from cohort_audit.operators.fairness import (
    filter_positives_with_prediction,
    compute_group_metrics,
    recall_counts,
)
from cohort_audit.operators.groups import GENDER, Contrast
from cohort_audit.operators.significance import recall_z_statistic
from cohort_audit.sources.merged import MergedTable
from cohort_audit.streaming.feeds import deduplicate_stream
from cohort_audit.streaming.targets import StreamTarget

# Spark aligns windows to the Unix epoch (1970-01-01), which is a Thursday.
OFFSET_TO_MONDAY = "4 days"


def monitor_fairness(
    predictions: DataFrame, target: StreamTarget, group_col: str = GENDER.column
) -> StreamingQuery:
    """Maintain a dashboard table of confusion counts and rates per model, UTC week and group."""
    week_start = utc_period_start("scored_at", "week").alias("week_start")
    weekly_predictions = predictions.select(
        "prediction_id", "model", week_start, group_col, "label", "prediction"
    )
    weekly_metrics = compute_group_metrics(
        deduplicate_stream(weekly_predictions, "prediction_id"),
        group_col,
        ["model", "week_start"],
    )
    table = _dashboard_table(predictions.sparkSession, target, group_col)
    return target.upsert(weekly_metrics.withColumn("year", year("week_start")), table)


def read_weekly_dashboard(
    spark: SparkSession, target: StreamTarget, group_col: str = GENDER.column
) -> DataFrame:
    """Read the dashboard table maintained by :func:`monitor_fairness`."""
    return _dashboard_table(spark, target, group_col).read().drop("year")


def _dashboard_table(
    spark: SparkSession, target: StreamTarget, group_col: str
) -> MergedTable:
    return MergedTable(
        spark,
        target.table,
        key=("model", "week_start", group_col),
        version=("n",),
        partitions=("year",),
    )


def alert_on_recall_gaps(
    predictions: DataFrame,
    target: StreamTarget,
    contrast: Contrast = GENDER,
    weeks: int = 13,
) -> StreamingQuery:
    """Test each model's recall gap for significance over sliding windows of ``weeks`` weeks, starting every Monday.

    A late prediction can set or clear a window's ``alert``.
    """
    positives = filter_positives_with_prediction(predictions, contrast).select(
        "prediction_id", "model", "scored_at", contrast.column, "prediction"
    )
    window_stats = (
        deduplicate_stream(positives, "prediction_id")
        .groupBy(
            "model",
            window("scored_at", f"{7 * weeks} days", "7 days", OFFSET_TO_MONDAY),
        )
        .agg(*recall_counts(contrast), count("*").alias("version"))
        .withColumns(
            {"period_start": utc_date("window.start"), "z": recall_z_statistic()}
        )
        .select(
            *(
                "model",
                "period_start",
                "deaths_a",
                "deaths_b",
                "caught_a",
                "caught_b",
                "z",
            ),
            is_significant("z").eqNullSafe(True).alias("alert"),
            "version",
            year("period_start").alias("year"),
        )
    )
    return target.upsert(
        contrast.named(window_stats, "deaths", "caught"),
        _alert_table(predictions.sparkSession, target),
    )


def read_recall_gap_alerts(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the alert table maintained by :func:`alert_on_recall_gaps`."""
    return _alert_table(spark, target).read().drop("version", "year")


def _alert_table(spark: SparkSession, target: StreamTarget) -> MergedTable:
    return MergedTable(
        spark,
        target.table,
        key=("model", "period_start"),
        version=("version",),
        partitions=("year",),
    )


def match_outcomes(
    predictions: DataFrame,
    changes: DataFrame,
    target: StreamTarget,
    within_days: int = 60,
    num_salts: int = 4,
) -> StreamingQuery:
    """Join each unlabelled prediction to every outcome reported for its stay in the next ``within_days`` days.

    Either side may arrive first. Event time is bucketed by the maximum wait and the bucket is part of the join
    key, so only events in the same or adjacent buckets are compared.

    Hot keys are not known in advance in a stream, so every stay is salted into ``num_salts`` by ``num_salts``
    join keys. Each side is hashed on one salt column and replicated across the other, so each pair matches once.
    This multiplies the state size by ``num_salts``, which cannot change after the query first starts.
    """
    max_wait_micros = within_days * MICROS_PER_DAY
    scored_micros = unix_micros("scored_at")
    reported_micros = unix_micros("changed_at")
    prediction_columns = ("hadm_id", "model", "gender", "prediction")
    unlabelled = predictions.filter(col("label").isNull()).select(
        "prediction_id", *prediction_columns, "scored_at"
    )
    pending = deduplicate_stream(unlabelled, "prediction_id").withColumn(
        "block", scored_micros - pmod(scored_micros, max_wait_micros)
    )

    upserts = changes.filter(is_upsert()).withColumn(
        "outcome", parse_reported_outcome()
    )
    outcome_events = upserts.select(
        "change_id", "hadm_id", "changed_at", "outcome"
    ).dropna(subset=["outcome"])
    bucket = reported_micros - pmod(reported_micros, max_wait_micros)
    outcomes = deduplicate_stream(outcome_events, "change_id").withColumn(
        "block", explode(array(bucket, bucket - max_wait_micros))
    )

    def add_salts(
        events: DataFrame, id_col: str, hashed_salt_col: str, exploded_salt_col: str
    ) -> DataFrame:
        salted = events.withColumn(
            hashed_salt_col, pmod(F.hash(id_col), lit(num_salts))
        )
        return salted.withColumn(
            exploded_salt_col, explode(sequence(lit(0), lit(num_salts - 1)))
        )

    wait_micros = reported_micros - scored_micros
    salted_predictions = add_salts(pending, "prediction_id", "row", "column")
    salted_outcomes = add_salts(outcomes, "change_id", "column", "row")
    matches = salted_predictions.join(
        salted_outcomes, ["hadm_id", "block", "row", "column"]
    ).filter(wait_micros.between(0, max_wait_micros))
    wait_hours = (wait_micros / MICROS_PER_HOUR).alias("wait_hours")
    return target.append(
        matches.select(
            "prediction_id", "change_id", *prediction_columns, "outcome", wait_hours
        )
    )
