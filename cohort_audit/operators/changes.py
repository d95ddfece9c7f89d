"""Resolve duplicate and out-of-order change events and predictions to the latest state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from cohort_audit.frames import split_by_time, explode_structs, named_struct
from cohort_audit.functions.parsing import parse_int
from cohort_audit.functions.rates import has_label
from cohort_audit.operators.cohort import build_cohort
from cohort_audit.operators.joins import skew_aware_join
from cohort_audit.schema import REQUIRED_COLUMNS

CHANGE_VERSION_COLUMNS = ("changed_at", "change_id")
PREDICTION_VERSION_COLUMNS = ("scored_at", "prediction_id")
STAY_VALUE_COLUMNS = tuple(
    name for name in REQUIRED_COLUMNS["admissions"] if name != "hadm_id"
)


def is_upsert() -> Column:
    """Return whether a change event is an upsert."""
    return col("op") == "upsert"


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Filter a change feed to upserts and deletes, setting the value columns of deletes to null."""
    return changes.filter(col("op").isin("upsert", "delete")).select(
        "hadm_id",
        *CHANGE_VERSION_COLUMNS,
        "op",
        *(when(is_upsert(), col(name)).alias(name) for name in STAY_VALUE_COLUMNS),
    )


def parse_reported_outcome() -> Column:
    """Parse a change event's outcome as 0 or 1, returning null for any other value."""
    flag = parse_int("hospital_expire_flag")
    return when(flag.isin(0, 1), flag)


def get_latest_predictions(
    predictions: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest prediction per model and stay, optionally limiting the value columns to ``columns``."""
    key_cols = ("model", "hadm_id")
    projected_df = (
        predictions
        if columns is None
        else predictions.select(*key_cols, *PREDICTION_VERSION_COLUMNS, *columns)
    )
    return split_by_time(projected_df, key_cols, PREDICTION_VERSION_COLUMNS)


def build_cohort_updates(changes: DataFrame, patients: DataFrame) -> DataFrame:
    """Build the current cohort rows for each changed stay, versioned by its latest change.

    Each stay also gets one row with ``in_cohort`` false. It acts as a tombstone, recording the version even if
    the stay was deleted or left the cohort, so that a stale change cannot reinsert it.
    """
    latest_changes = split_by_time(
        normalize_changes(changes), ["hadm_id"], CHANGE_VERSION_COLUMNS
    )
    cohort_rows = build_cohort(
        patients, latest_changes, CHANGE_VERSION_COLUMNS
    ).withColumn("in_cohort", lit(True))
    version_markers = latest_changes.select(
        "hadm_id", *CHANGE_VERSION_COLUMNS, lit(False).alias("in_cohort")
    )
    return cohort_rows.unionByName(version_markers, allowMissingColumns=True)


def stack_stored_and_corrected_labels(
    predictions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Emit each prediction twice, with its ``stored`` and its ``corrected`` label, identified by ``basis``.

    The stay's latest change overrides the label if it reports an outcome, and drops the corrected row if
    it is a delete. Only rows with label 0 or 1 are returned.
    """
    change_events = normalize_changes(changes).select(
        "hadm_id",
        *CHANGE_VERSION_COLUMNS,
        "op",
        parse_reported_outcome().alias("outcome"),
    )
    latest_changes = split_by_time(
        change_events, ["hadm_id"], CHANGE_VERSION_COLUMNS
    ).drop(*CHANGE_VERSION_COLUMNS)
    corrected_label = when(
        ~col("op").eqNullSafe("delete"), coalesce("outcome", "label")
    )
    stacked_labels = explode_structs(
        [
            named_struct(basis="stored", label=col("label")),
            named_struct(basis="corrected", label=corrected_label),
        ]
    )
    passthrough_cols = [name for name in predictions.columns if name != "label"]
    return (
        skew_aware_join(predictions, latest_changes, ["hadm_id"], "left")
        .select(*passthrough_cols, stacked_labels)
        .filter(has_label())
    )
