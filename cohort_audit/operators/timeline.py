"""Compute admission history and readmission rates from patient timelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when

from cohort_audit.frames import (
    with_columns_evaluated_once,
    explode_structs,
    named_struct,
)
from cohort_audit.functions.ages import age_bucket
from cohort_audit.functions.rates import count_where
from cohort_audit.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR
from cohort_audit.operators.cohort import get_eligible_patients, typed_stays
from cohort_audit.operators.joins import skew_aware_join
from cohort_audit.operators.running import with_running_aggregates

# Timeline event types. At equal timestamps, both period boundaries sort before an admission.
PERIOD_START, PERIOD_END, ADMISSION = range(3)


def count_admissions_between(stays: DataFrame, start: Column, end: Column) -> DataFrame:
    """For each stay, count the same patient's admissions from ``start`` (inclusive) to ``end`` (exclusive).

    ``stays`` has distinct rows with ``subject_id``, ``hadm_id`` and ``admitted``; times are epoch
    microseconds. Adds ``in_period``, ``before_end`` and ``last_before_end``. A stay with a null period still
    counts toward other stays but is omitted from the output.

    A sweep-line algorithm avoids a self-join: admissions and period boundaries are events on one timeline,
    and a period's count is the difference between the running admission counts at its boundaries.
    """
    admitted = col("admitted")
    events_df = stays.select(
        "*",
        explode_structs(
            [
                named_struct(
                    at=start, kind=PERIOD_START, admissions=0, admission_at=None
                ),
                named_struct(at=end, kind=PERIOD_END, admissions=0, admission_at=None),
                named_struct(
                    at=admitted, kind=ADMISSION, admissions=1, admission_at=admitted
                ),
            ]
        ),
    ).filter(col("at").isNotNull())
    order = [col("at"), col("kind"), col("hadm_id")]
    cumulative_df = with_running_aggregates(
        events_df, ["subject_id"], order, sums=["admissions"], maxima=["admission_at"]
    )
    return (
        cumulative_df.filter(col("kind") != ADMISSION)
        .groupBy(*stays.columns)
        .agg(
            (F.max("admissions_so_far") - F.min("admissions_so_far")).alias(
                "in_period"
            ),
            F.max("admissions_so_far").alias("before_end"),
            F.max("admission_at_so_far").alias("last_before_end"),
        )
    )


def _get_timestamped_stays(admissions: DataFrame) -> DataFrame:
    """Return typed stays with a non-null patient ID and admission time, adding ``admitted`` in epoch microseconds."""
    timestamped_df = with_columns_evaluated_once(
        typed_stays(admissions), admitted=unix_micros("admittime")
    )
    return timestamped_df.dropna(subset=["subject_id", "admitted"])


def compute_admission_history(
    admissions: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Compute the count and recency of the patient's strictly earlier stays, for each stay.

    Stays with a null patient ID or admission time are excluded.
    """
    admitted = col("admitted")
    stays = (
        _get_timestamped_stays(admissions)
        .select("hadm_id", "subject_id", "admitted")
        .distinct()
    )
    return count_admissions_between(
        stays, admitted - lookback_days * MICROS_PER_DAY, admitted
    ).select(
        "hadm_id",
        "subject_id",
        col("before_end").alias("prior_stays"),
        col("in_period").alias(f"prior_stays_{lookback_days}d"),
        ((admitted - col("last_before_end")) / MICROS_PER_DAY).alias(
            "days_since_previous"
        ),
    )


def compute_readmission_rates(
    patients: DataFrame, admissions: DataFrame, window_hours: int = 720
) -> DataFrame:
    """Compute the rate of readmission within ``window_hours`` of a live discharge, by gender and age bucket."""
    survived = (col("label") == 0) & col("los_hours").isNotNull()
    stays = (
        _get_timestamped_stays(admissions)
        .groupBy(
            "subject_id",
            "hadm_id",
            "admitted",
            when(survived, unix_micros("dischtime")).alias("discharged"),
        )
        .agg(count("*").alias("copies"))
    )
    start = col("discharged") + 1
    end = start + window_hours * MICROS_PER_HOUR
    # A stay with negative length starts after its own discharge and must not count as its own readmission.
    self_match_count = ((col("admitted") >= start) & (col("admitted") < end)).cast(
        "int"
    )
    is_readmitted = col("in_period") > self_match_count
    patient_counts_df = (
        count_admissions_between(stays, start, end)
        .groupBy("subject_id")
        .agg(
            F.sum("copies").alias("discharges"),
            count_where(is_readmitted, "copies").alias("readmitted"),
        )
    )
    return (
        skew_aware_join(
            get_eligible_patients(patients),
            patient_counts_df,
            ["subject_id"],
            keys_from=patients,
        )
        .groupBy("gender", age_bucket().alias("age_bucket"))
        .agg(
            F.sum("discharges").alias("discharges"),
            F.sum("readmitted").alias("readmitted"),
        )
        .withColumn("rate", col("readmitted") / col("discharges"))
    )
