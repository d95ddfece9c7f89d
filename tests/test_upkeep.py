"""Tests for table upserts: out-of-order batches, replays and recovery from interrupted writes."""

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import pmod

from cohort_audit.plans import sql
from cohort_audit.plans.inputs import load_prediction_rows
from cohort_audit.plans.upkeep import (
    CurrentPredictions,
    cohort_upsert,
    prediction_upsert,
)
from cohort_audit.runtime import create_literal_df
from cohort_audit.sources.merged import MergedTable
from tests.support import assert_rows_equal, run_sql, write_tables

# Three batches of a feed, delivered out of order with one replayed.
DELIVERY_ORDER = (2, 0, 1, 2)


@pytest.fixture
def table(spark, tmp_path):
    return MergedTable(
        spark,
        str(tmp_path / "table"),
        key=("key",),
        version=("version",),
        partitions=("part",),
    )


def make_batch_df(spark, *rows):
    return create_literal_df(
        spark, rows, "key string, version int, value string, part int"
    )


def test_merge_keeps_latest_version_and_leaves_other_partitions_untouched(spark, table):
    table.merge(
        make_batch_df(
            spark, ("a", 2, "kept", 0), (None, 1, "old", 0), ("z", 1, "far", 1)
        )
    )
    original_files = set(Path(table.path, "part=1").iterdir())
    table.merge(
        make_batch_df(
            spark, ("a", 1, "late", 0), (None, 2, "new", 0), ("b", 1, "added", 0)
        )
    )
    table.merge(make_batch_df(spark))
    assert_rows_equal(
        table.read().select("key", "value"),
        [("a", "kept"), (None, "new"), ("b", "added"), ("z", "far")],
    )
    assert set(Path(table.path, "part=1").iterdir()) == original_files
    with pytest.raises(FileExistsError):
        table.create(make_batch_df(spark))


def test_small_batches_are_visible_immediately_without_table_rewrite(spark, table):
    table = replace(table, rewrite_at=100)
    table.merge(make_batch_df(spark, ("a", 2, "kept", 0), ("b", 1, "old", 0)))
    original_files = set(Path(table.path, "part=0").iterdir())
    duplicates_df = make_batch_df(spark, ("b", 3, "twin", 0), ("b", 3, "twin", 0))
    for batch_df in (
        duplicates_df,
        make_batch_df(spark, ("a", 1, "late", 0), ("b", 2, "late", 0)),
        duplicates_df,
    ):
        table.merge(batch_df)
    expected = [("a", "kept"), ("b", "twin"), ("b", "twin")]
    assert_rows_equal(table.read().select("key", "value"), expected)
    assert set(Path(table.path, "part=0").iterdir()) == original_files

    table.rewrite()
    assert_rows_equal(spark.read.parquet(table.path).select("key", "value"), expected)


def test_merge_recovers_from_interrupted_partition_overwrite(spark, table, monkeypatch):
    table.merge(make_batch_df(spark, ("a", 1, "first", 0), ("b", 1, "first", 0)))
    original_write = MergedTable._write

    def corrupt_partition_then_fail(self, rows, path, overwrite):
        if path != self.path:
            return original_write(self, rows, path, overwrite)
        for file in Path(path, "part=0").glob("*.parquet"):
            file.write_bytes(b"")
        raise InterruptedError

    update_df = make_batch_df(spark, ("b", 2, "second", 0))
    with monkeypatch.context() as mp, pytest.raises(InterruptedError):
        mp.setattr(MergedTable, "_write", corrupt_partition_then_fail)
        table.merge(update_df)
    table.merge(update_df)
    assert_rows_equal(
        table.read().select("key", "value"), [("a", "first"), ("b", "second")]
    )


def test_prediction_upsert_is_order_independent_and_partitioned_by_model(
    spark, awkward_dir, tmp_path
):
    current_predictions = CurrentPredictions(spark, str(tmp_path))
    predictions_df = load_prediction_rows(spark, awkward_dir)
    for batch_id in DELIVERY_ORDER:
        current_predictions.merge(
            predictions_df.filter(pmod("prediction_id", 3) == batch_id)
        )
    assert_rows_equal(
        current_predictions.rows(),
        run_sql(sql.render_job_sql("prediction_upsert"), awkward_dir),
    )
    assert (
        len(list(tmp_path.glob("model_folder=*")))
        == predictions_df.select("model").distinct().count()
    )


@pytest.mark.parametrize("job", [cohort_upsert, prediction_upsert])
def test_upsert_job_with_small_feed_does_not_rewrite_existing_files(
    spark, medium_dir, tmp_path, job
):
    ids = {"hadm_id": -1, "subject_id": 1}
    now = datetime(2160, 1, 1, tzinfo=UTC)
    feed_dir = write_tables(
        tmp_path / "feed",
        patients=[{"subject_id": 1, "gender": "F", "anchor_age": "50"}],
        admission_changes=[
            {
                "change_id": -1,
                "op": "upsert",
                "changed_at": now,
                "received_at": now,
                **ids,
            }
        ],
        predictions=[{"prediction_id": -1, "model": "gbt", "scored_at": now, **ids}],
    )
    initial_count = job(spark, medium_dir, str(tmp_path), batches=1).count()
    original_files = set(tmp_path.rglob("shard=*/*.parquet"))
    assert job(spark, feed_dir, str(tmp_path), batches=1).count() == initial_count + 1
    assert original_files and set(tmp_path.rglob("shard=*/*.parquet")) == original_files
