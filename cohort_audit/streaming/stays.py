"""Streaming jobs for admissions and their change data capture (CDC) feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from cohort_audit import files
from cohort_audit.functions.rates import DEFAULT_THRESHOLD
from cohort_audit.models.scoring import PREDICTION_COLUMNS, predict
from cohort_audit.operators.changes import (
    CHANGE_VERSION_COLUMNS,
    normalize_changes,
    is_upsert,
)
from cohort_audit.operators.cohort import make_cohort_builder, typed_stays
from cohort_audit.schema import REQUIRED_COLUMNS
from cohort_audit.sources.merged import MergedTable, id_shard
from cohort_audit.sources.tables import store_table
from cohort_audit.streaming.feeds import deduplicate_stream
from cohort_audit.streaming.targets import StreamTarget


def ingest_cohort(
    admissions: DataFrame, patients: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Deduplicate incoming admissions by ``hadm_id`` and append their cohort rows to the target table.

    ``patients`` is read once per query start. Each micro-batch is joined to eligible patients, with hot keys salted.
    """
    build_cohort = _make_stream_cohort_builder(patients, admissions, target)
    return target.append(
        deduplicate_stream(
            admissions.select(*REQUIRED_COLUMNS["admissions"]), "hadm_id"
        ),
        build_cohort,
    )


def score_admissions(
    admissions: DataFrame,
    patients: DataFrame,
    model_path: str,
    target: StreamTarget,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Score incoming admissions with a saved feature and model pipeline, and append the predictions."""
    extra_columns = [
        name
        for name in admissions.columns
        if name not in REQUIRED_COLUMNS["admissions"]
    ]
    build_cohort = _make_stream_cohort_builder(
        patients, admissions, target, extra_columns
    )
    model = PipelineModel.load(model_path)
    return target.append(
        admissions,
        lambda batch_df: predict(model, build_cohort(batch_df), threshold).select(
            *PREDICTION_COLUMNS
        ),
    )


def track_stays(changes: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert each stay's latest ``status`` (open, closed or deleted) from an out-of-order change feed."""
    events = typed_stays(
        deduplicate_stream(normalize_changes(changes), "change_id"),
        [*CHANGE_VERSION_COLUMNS, "op"],
    )
    status = (
        when(~is_upsert(), "deleted")
        .when(col("dischtime").isNull(), "open")
        .otherwise("closed")
    )
    state = struct(
        "change_id",
        "changed_at",
        status.alias("status"),
        "subject_id",
        "label",
        "los_hours",
    )
    latest_states = events.groupBy("hadm_id").agg(
        count("*").alias("changes"),
        max_by(state, struct(*CHANGE_VERSION_COLUMNS)).alias("state"),
    )
    updates = latest_states.select(
        "hadm_id", "changes", "state.*", id_shard("hadm_id").alias("shard")
    )
    return target.upsert(updates, _state_table(changes.sparkSession, target))


def read_stay_states(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the state table maintained by :func:`track_stays`."""
    return _state_table(spark, target).read().drop("shard")


def _make_stream_cohort_builder(
    patients: DataFrame,
    admissions: DataFrame,
    target: StreamTarget,
    extra_columns: Sequence[str] = (),
) -> Callable[[DataFrame], DataFrame]:
    return make_cohort_builder(
        patients,
        admissions,
        extra_columns,
        partial(store_table, path=files.join_path(target.folder, "patients")),
    )


def _state_table(spark: SparkSession, target: StreamTarget) -> MergedTable:
    # A stay's change count increases monotonically, so it serves as the row version.
    return MergedTable(
        spark,
        target.table,
        key=("hadm_id",),
        version=("changes",),
        partitions=("shard",),
    )
