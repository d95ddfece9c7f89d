"""Incremental jobs that upsert change records and new predictions into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohort_audit import files
from cohort_audit.frames import time_slices
from cohort_audit.operators.changes import (
    CHANGE_VERSION_COLUMNS,
    PREDICTION_VERSION_COLUMNS,
    build_cohort_updates,
    get_latest_predictions,
)
from cohort_audit.operators.cohort import COHORT_COLUMNS, build_cohort
from cohort_audit.plans.inputs import load_prediction_rows, load_source_tables
from cohort_audit.runtime import new_scratch_path
from cohort_audit.sources.merged import MergedTable, safe_partition_value, id_shard
from cohort_audit.sources.tables import load_table

BATCHES = 3


class CurrentCohort:
    """Cohort table maintained from a change feed. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergedTable(
            spark,
            path,
            key=("hadm_id",),
            version=CHANGE_VERSION_COLUMNS,
            partitions=("shard",),
            starts_unversioned=True,
        )

    def create(self, cohort: DataFrame) -> None:
        """Write the initial cohort snapshot. Its rows have a null version, so any change supersedes them."""
        metadata_cols = {
            "changed_at": lit(None).cast("timestamp"),
            "change_id": lit(None).cast("bigint"),
            "in_cohort": lit(True),
            "shard": id_shard("hadm_id"),
        }
        self.table.create(cohort.withColumns(metadata_cols))

    def merge(self, changes: DataFrame, patients: DataFrame) -> None:
        """Apply a batch of inserts, updates and deletes, ignoring changes older than a stay's stored version."""
        self.table.merge(
            build_cohort_updates(changes, patients).withColumn(
                "shard", id_shard("hadm_id")
            )
        )

    def rows(self) -> DataFrame:
        """Return the current cohort."""
        return self.table.read().filter("in_cohort").select(*COHORT_COLUMNS)


class CurrentPredictions:
    """Table of the latest prediction per model and stay, partitioned by model and shard."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergedTable(
            spark,
            path,
            key=("model", "hadm_id"),
            version=PREDICTION_VERSION_COLUMNS,
            partitions=("model_folder", "shard"),
        )

    def merge(self, predictions: DataFrame) -> None:
        """Upsert predictions, keeping the latest for each model and stay."""
        partition_cols = {
            "model_folder": safe_partition_value("model"),
            "shard": id_shard("hadm_id"),
        }
        self.table.merge(
            get_latest_predictions(predictions).withColumns(partition_cols)
        )

    def rows(self) -> DataFrame:
        """Return the current predictions."""
        return self.table.read().drop(*self.table.partitions)


def cohort_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Create the cohort table if it does not exist, then merge the change feed in batches by ``received_at``."""
    patients, admissions = load_source_tables(spark, data_dir)
    cohort_table = CurrentCohort(
        spark,
        files.join_path(
            output_dir or new_scratch_path(spark, "upkeep"), "current_cohort"
        ),
    )
    if not cohort_table.table.exists():
        cohort_table.create(build_cohort(patients, admissions))
    for batch_df in time_slices(
        load_table(spark, data_dir, "admission_changes"), "received_at", batches
    ):
        cohort_table.merge(batch_df, patients)
    return cohort_table.rows()


def prediction_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert predictions in batches by ``scored_at``, keeping the latest for each model and stay."""
    predictions_table = CurrentPredictions(
        spark,
        files.join_path(
            output_dir or new_scratch_path(spark, "upkeep"), "current_predictions"
        ),
    )
    for batch_df in time_slices(
        load_prediction_rows(spark, data_dir), "scored_at", batches
    ):
        predictions_table.merge(batch_df)
    return predictions_table.rows()
