"""Read Parquet directories as streaming sources and deduplicate their events."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohort_audit.schema import REQUIRED_COLUMNS, require_columns

_STAY_SCHEMA = "hadm_id bigint, subject_id bigint, admittime string, dischtime string, hospital_expire_flag string"

# Read schema for each feed. Source files may contain additional columns.
SCHEMAS = {
    "admissions": _STAY_SCHEMA,
    "admission_changes": f"change_id bigint, op string, {_STAY_SCHEMA}, changed_at timestamp, received_at timestamp",
    "predictions": (
        "prediction_id bigint, model string, hadm_id bigint, subject_id bigint, gender string, age int, "
        "label int, score double, prediction double, scored_at timestamp"
    ),
}
FILES_PER_BATCH = 1_000


def read_feed_stream(
    spark: SparkSession,
    source_dir: str,
    feed: str,
    files_per_batch: int = FILES_PER_BATCH,
    schema: str | None = None,
) -> DataFrame:
    """Stream existing and new files from ``source_dir`` for a ``feed`` listed in ``SCHEMAS``.

    An explicit schema would silently read a missing column as nulls, so existing files are checked for
    required columns first.
    """
    if (
        feed in REQUIRED_COLUMNS
        and (columns := _infer_source_columns(spark, source_dir)) is not None
    ):
        require_columns(**{feed: columns})
    reader = spark.readStream.schema(schema or SCHEMAS[feed]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_dir)


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Keep the first row for each ``id_col`` value, no matter how late its duplicates arrive.

    Unlike an aggregation, Spark's streaming deduplication has no map-side combine, so all duplicates of a
    hot key would be shuffled to one task. Each task deduplicates its Arrow batches first to limit this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_col]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_col]
    )


def _infer_source_columns(spark: SparkSession, source_dir: str) -> list[str] | None:
    try:
        return spark.read.parquet(source_dir).columns
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
