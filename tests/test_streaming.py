"""Tests for the streaming jobs on synthetic events. Each job is stopped and resumed between input batches."""

import uuid
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohort_audit.models.classifiers import LOGISTIC
from cohort_audit.models.scoring import PREDICTION_COLUMNS, predict
from cohort_audit.models.training import TrainingSet
from cohort_audit.operators import cohort, joins
from cohort_audit.plans.inputs import load_cohort, load_labelled_rows
from cohort_audit.schema import MissingColumnsError
from cohort_audit.sources.merged import MergedTable
from cohort_audit.sources.tables import load_table
from cohort_audit.streaming import monitors, stays
from cohort_audit.streaming.feeds import read_feed_stream
from cohort_audit.streaming.targets import StreamTarget
from tests.support import make_arrow_table, assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

MONDAY = datetime(2150, 1, 5, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def target(tmp_path):
    return StreamTarget(str(tmp_path / "job"), state_partitions=2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new file in a feed's directory and returns a stream over that directory."""

    def write_feed_file(feed, rows):
        feed_dir = tmp_path / feed
        feed_dir.mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(feed, rows), feed_dir / "_incomplete")
        (feed_dir / "_incomplete").rename(feed_dir / f"{uuid.uuid4().hex}.parquet")
        return read_feed_stream(spark, str(feed_dir), feed)

    return write_feed_file


def make_prediction_event(
    prediction_id, gender="F", label=1, prediction=1.0, at=MONDAY
):
    fields = {
        "gender": gender,
        "label": label,
        "prediction": prediction,
        "scored_at": at,
    }
    return {"prediction_id": prediction_id, "model": "risk", "hadm_id": 1, **fields}


def make_change_event(change_id, stay=1, op="upsert", at=MONDAY, **fields):
    return {
        "change_id": change_id,
        "hadm_id": stay,
        "op": op,
        "changed_at": at,
        "subject_id": 7,
        **fields,
    }


def test_ingest_deduplicates_stays_and_recovers_from_failed_batch(
    spark, deliver, target, monkeypatch
):
    patient_rows = [
        {"subject_id": 1, "gender": gender, "anchor_age": "50"} for gender in "MF"
    ]
    patients_df = spark.createDataFrame(make_arrow_table("patients", patient_rows))

    def ingest(*hadm_ids):
        stream = deliver(
            "admissions",
            [{"hadm_id": hadm_id, "subject_id": 1} for hadm_id in hadm_ids],
        )
        stays.ingest_cohort(stream, patients_df, target).awaitTermination()

    ingest(1, 1, 2)
    with monkeypatch.context() as mp, pytest.raises(StreamingQueryException):
        mp.setattr(cohort, "typed_stays", None)
        ingest(2, 3)
    ingest(1, 3, 4)
    assert_rows_equal(
        target.appended_rows(spark).select("hadm_id", "gender"),
        [(n, g) for n in (1, 2, 3, 4) for g in "MF"],
    )


def test_patients_are_cast_and_sampled_once_across_batches(
    spark, awkward_dir, target, tmp_path
):
    load_table(spark, awkward_dir, "admissions").repartition(3).write.parquet(
        f"{tmp_path}/inbox"
    )
    stream = read_feed_stream(
        spark, f"{tmp_path}/inbox", "admissions", files_per_batch=1
    )
    with patch.object(joins, "_hot_keys", wraps=joins._hot_keys) as hot_keys_spy:
        stays.ingest_cohort(
            stream, load_table(spark, awkward_dir, "patients"), target
        ).awaitTermination()
    (patients_df,) = (
        call.args[0]
        for call in hot_keys_spy.call_args_list
        if "gender" in call.args[0].columns
    )
    assert hot_keys_spy.call_count == 4 and all(
        f"{target.folder}/patients/" in file for file in patients_df.inputFiles()
    )


def test_missing_required_columns_fail_fast(spark, tmp_path):
    assert read_feed_stream(spark, str(tmp_path), "admissions").isStreaming
    pq.write_table(
        make_arrow_table("admissions", []).drop_columns(["hadm_id", "dischtime"]),
        tmp_path / "short.parquet",
    )
    with pytest.raises(MissingColumnsError, match="hadm_id, dischtime"):
        read_feed_stream(spark, str(tmp_path), "admissions")


def test_out_of_order_change_is_counted_without_overwriting_newer_state(
    spark, deliver, target
):
    later = MONDAY + timedelta(days=400)
    original_conf = dict(spark.conf.getAll)
    discharge = make_change_event(
        2,
        at=later,
        admittime="2150-01-01",
        dischtime="2150-01-02",
        hospital_expire_flag="1",
    )
    for rows in (
        [
            discharge,
            make_change_event(4, 2, "delete", at=later),
            make_change_event(5, 3, "delete"),
            make_change_event(9, 4, "ping"),
        ],
        [
            make_change_event(1),
            discharge,
            make_change_event(3, stay=2),
            make_change_event(6, stay=3),
        ],
    ):
        stays.track_stays(deliver("admission_changes", rows), target).awaitTermination()
    assert_rows_equal(
        stays.read_stay_states(spark, target).drop("changed_at"),
        [
            (1, 2, 2, "closed", 7, 1, 24.0),
            (2, 2, 4, "deleted", None, None, None),
            (3, 2, 6, "open", 7, None, None),
        ],
    )
    assert dict(spark.conf.getAll) == original_conf


def test_streaming_scores_match_batch_scores(spark, awkward_dir, target, tmp_path):
    model = TrainingSet(load_labelled_rows(spark, awkward_dir)).fit(LOGISTIC)
    model.save(f"{tmp_path}/model")
    load_table(spark, awkward_dir, "admissions").repartition(3).write.parquet(
        f"{tmp_path}/inbox"
    )
    stream = read_feed_stream(
        spark, f"{tmp_path}/inbox", "admissions", files_per_batch=1
    )
    patients_df = load_table(spark, awkward_dir, "patients")
    stays.score_admissions(
        stream, patients_df, f"{tmp_path}/model", target
    ).awaitTermination()
    batch_predictions_df = predict(model, load_cohort(spark, awkward_dir))
    assert_rows_equal(
        target.appended_rows(spark), batch_predictions_df.select(*PREDICTION_COLUMNS)
    )


def test_late_rows_update_weekly_metrics_idempotently_on_batch_retry(
    spark, deliver, target, monkeypatch
):
    original_merge = MergedTable.merge

    def merge_then_fail(self, rows):
        original_merge(self, rows)
        raise InterruptedError

    def run_monitor(*rows):
        monitors.monitor_fairness(
            deliver("predictions", rows), target
        ).awaitTermination()

    run_monitor(
        make_prediction_event(1, gender=None),
        make_prediction_event(2, at=MONDAY + timedelta(weeks=104)),
    )
    with monkeypatch.context() as mp, pytest.raises(StreamingQueryException):
        mp.setattr(MergedTable, "merge", merge_then_fail)
        run_monitor(
            make_prediction_event(1, gender=None),
            make_prediction_event(3, gender=None, prediction=0.0),
        )
    run_monitor(make_prediction_event(4, at=MONDAY - ONE_MICROSECOND))
    assert_rows_equal(
        monitors.read_weekly_dashboard(spark, target).select(
            "week_start", "gender", "n", "tpr"
        ),
        [
            (date(2149, 12, 29), "F", 1, 1.0),
            (date(2150, 1, 5), None, 2, 0.5),
            (date(2152, 1, 3), "F", 1, 1.0),
        ],
    )


def test_late_rows_clear_recall_gap_alert(spark, deliver, target):
    period_starts = [
        (MONDAY - timedelta(weeks=weeks_ago)).date() for weeks_ago in range(13)
    ]
    for id_offset, flagged_gender, expected_alert in ((0, "M", True), (20, "F", False)):
        deaths = enumerate("MF" * 10, id_offset)
        rows = [
            make_prediction_event(i, gender, prediction=float(gender == flagged_gender))
            for i, gender in deaths
        ]
        monitors.alert_on_recall_gaps(
            deliver("predictions", rows), target
        ).awaitTermination()
        alerts_df = monitors.read_recall_gap_alerts(spark, target).select(
            "period_start", "alert"
        )
        assert_rows_equal(
            alerts_df, [(start, expected_alert) for start in period_starts]
        )


def test_outcomes_join_predictions_regardless_of_arrival_order(spark, deliver, target):
    window_end = MONDAY + timedelta(days=60)
    before_start, at_start, at_end, after_end = (
        make_change_event(change_id, at=changed_at, hospital_expire_flag="1")
        for change_id, changed_at in enumerate(
            [MONDAY - ONE_MICROSECOND, MONDAY, window_end, window_end + ONE_MICROSECOND]
        )
    )
    for predictions, changes in (
        (
            [make_prediction_event(10, label=None), make_prediction_event(12)],
            [before_start, at_start],
        ),
        (
            [
                make_prediction_event(10, label=None),
                make_prediction_event(11, label=None),
            ],
            [
                at_start,
                at_end,
                after_end,
                make_change_event(8),
                make_change_event(9, op="delete"),
            ],
        ),
    ):
        streams = deliver("predictions", predictions), deliver(
            "admission_changes", changes
        )
        monitors.match_outcomes(*streams, target).awaitTermination()
    result_df = target.appended_rows(spark).select(
        "prediction_id", "change_id", "wait_hours"
    )
    assert_rows_equal(
        result_df, [(10, 1, 0.0), (10, 2, 1440.0), (11, 1, 0.0), (11, 2, 1440.0)]
    )


def test_skewed_join_key_is_distributed_across_state_partitions(spark, deliver, target):
    predictions = deliver(
        "predictions", [make_prediction_event(i, label=None) for i in range(60)]
    )
    changes = deliver(
        "admission_changes",
        [make_change_event(i, hospital_expire_flag="0") for i in range(40)],
    )
    monitors.match_outcomes(
        predictions, changes, replace(target, state_partitions=6)
    ).awaitTermination()
    joined_df = target.appended_rows(spark).select(
        "prediction_id", "change_id", "_metadata.file_name"
    )
    assert_rows_equal(
        joined_df.drop("file_name"),
        [
            (prediction_id, change_id)
            for prediction_id in range(60)
            for change_id in range(40)
        ],
    )
    assert (
        max(
            row_count
            for _, row_count in joined_df.groupBy("file_name").count().collect()
        )
        < 1_200
    )


def test_running_query_processes_new_files(spark, deliver, target):
    query = monitors.monitor_fairness(
        deliver("predictions", [make_prediction_event(1)]),
        replace(target, every="1 second"),
    )
    try:
        query.processAllAvailable()
        deliver("predictions", [make_prediction_event(1), make_prediction_event(2)])
        # Wait twice: the first call may return based on a directory listing that started before the file was written.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(monitors.read_weekly_dashboard(spark, target).select("n"), [(2,)])
