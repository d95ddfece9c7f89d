"""Streaming sinks: output and checkpoint locations, and idempotent batch writes for exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohort_audit import files
from cohort_audit.sources.merged import MergedTable

STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamTarget:
    """A streaming sink with a dedicated ``folder`` in shared storage. Reusing the folder resumes from its checkpoint.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is omitted, the query processes all
    available input and stops. ``state_partitions`` defaults to the session's shuffle partitions
    and cannot change after the query first starts.
    """

    folder: str
    every: str | None = None
    state_partitions: int | None = None

    @property
    def table(self) -> str:
        """The path of the job's Parquet table."""
        return files.join_path(self.folder, "table")

    def append(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Append each micro-batch to the table, applying ``transform`` first if given.

        Each batch has its own partition directory, so a replayed batch overwrites its earlier attempt.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if transform is not None:
                # Stage the batch so its size is known and it can be reread without accessing the state store.
                staging_path = files.join_path(self.folder, "incoming")
                batch_df.write.parquet(staging_path, mode="overwrite")
                batch_df = transform(
                    stream.sparkSession.read.schema(batch_df.schema).parquet(
                        staging_path
                    )
                )
            batch_df.write.parquet(
                files.join_path(self.table, f"batch={batch_id}"), mode="overwrite"
            )

        return self._start(stream, "append", write_batch)

    def appended_rows(self, spark: SparkSession) -> DataFrame:
        """Read all rows written by :meth:`append`."""
        return spark.read.parquet(self.table).drop("batch")

    def upsert(self, stream: DataFrame, table: MergedTable) -> StreamingQuery:
        """Merge the updated rows of a streaming aggregation into ``table``. Replaying a batch is idempotent."""
        return self._start(stream, "update", lambda batch_df, _: table.merge(batch_df))

    def _start(
        self,
        stream: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        spark = stream.sparkSession
        defaults = {
            f"{STATE_STORE_CONF_PREFIX}.providerClass": ROCKSDB_PROVIDER,
            f"{STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
            # Changelog checkpointing reduces batch latency, but the changelog must be replayed on every restart.
            f"{STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": (
                "false" if self.every is None else "true"
            ),
        }
        settings = {
            name: spark.conf.get(name, value) for name, value in defaults.items()
        }
        if self.state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": self.every}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        with _temporary_spark_conf(spark, settings):
            return writer.option(
                "checkpointLocation", files.join_path(self.folder, "checkpoint")
            ).start()


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. A query copies it on start, so it can be restored right afterwards."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
