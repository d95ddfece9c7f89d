"""Upserts into a partitioned Parquet table."""

from __future__ import annotations

import itertools
import json
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    element_at,
    floor,
    lit,
    md5,
    pmod,
    rank,
    split,
    when,
)
from pyspark.sql.types import StructType

from cohort_audit import files
from cohort_audit.frames import union_all
from cohort_audit.operators.joins import skew_aware_join

IDS_PER_BLOCK = 1 << 20
SHARDS = 1024
SAFE_PARTITION_VALUE_PATTERN = r"^[a-z][a-z0-9_]{0,63}\z"
MAX_PENDING_BATCHES = 256


def id_shard(column: str) -> Column:
    """Map a numeric ID to a shard number for partitioning.

    Blocks of consecutive IDs share a shard, so a batch of recently issued IDs touches few partitions.
    The number of shards never exceeds ``SHARDS``, regardless of the ID distribution.
    """
    return pmod(floor(col(column) / IDS_PER_BLOCK), lit(SHARDS)).cast("int")


def safe_partition_value(column: str) -> Column:
    """Map free text to a partition value: the text itself if it is safe on any file system, otherwise its MD5 hash."""
    text = col(column)
    return when(text.rlike(SAFE_PARTITION_VALUE_PATTERN), text).otherwise(
        concat(lit("md5-"), md5(text))
    )


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table that keeps the rows with the highest ``version`` for each ``key``.

    The result is therefore independent of batch boundaries, ordering and replays. With
    ``starts_unversioned``, the initial rows may have a null version, which any other version supersedes, and may
    contain any number of duplicates per key.

    To avoid the write amplification of rewriting a large table for every small batch, batches are staged
    alongside the table and applied by :meth:`read`. Once the pending batches reach ``rewrite_at`` times the
    table's size, the affected partitions are compacted. ``partitions`` must be derived from the key.

    An interruption at any point causes no data loss. Concurrent access by multiple processes is not supported.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    version: tuple[str, ...]
    partitions: tuple[str, ...]
    starts_unversioned: bool = False
    rewrite_at: float = 0.25

    def exists(self) -> bool:
        """Return whether the table has been fully created."""
        return bool(files.read_text(self.spark, self._own("schema.json")))

    def create(self, df: DataFrame) -> None:
        """Create the table with ``df`` as its initial data."""
        if self.exists():
            raise FileExistsError(f"There is a table at {self.path} already")
        self._write(df.hint("rebalance", *self.partitions), self.path, "dynamic")
        files.write_text(self.spark, self._own("schema.json"), df.schema.json())

    def read(self) -> DataFrame:
        """Return the current rows, including version and partition columns."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been created at {self.path}")
        self._finish_swap()
        base_df = self._scan(self.path)
        pending_paths = self._waiting()
        return self._apply(pending_paths, base_df) if pending_paths else base_df

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert ``batch_df``, replacing older versions. It must hold one version per key and is evaluated only once."""
        if not self.exists():
            self.create(batch_df)
            return
        pending_paths = self._waiting()
        batch_path = self._own(f"batch-{len(pending_paths)}")
        batch_df.write.parquet(batch_path, mode="overwrite")
        self._mark(batch_path, pending=True)

        pending_size = sum(
            files.size(self.spark, path) for path in (*pending_paths, batch_path)
        )
        table_size = files.size(self.spark, self.path) - files.size(
            self.spark, self._own()
        )
        if (
            pending_size >= self.rewrite_at * table_size
            or len(pending_paths) + 1 >= MAX_PENDING_BATCHES
        ):
            self.rewrite()

    def rewrite(self) -> None:
        """Compact pending batches into the base files, making them visible to any Parquet reader.

        Spark cannot overwrite multiple partitions atomically, so they are written to a staging directory first.
        An interrupted swap is retried from the staged copy before the table is used again.
        """
        self._finish_swap()
        pending_paths = self._waiting()
        if not pending_paths:
            return
        partition_key = concat_ws("/", *self.partitions)
        if affected_partitions := [
            row[0]
            for row in self._scan(*pending_paths)
            .select(partition_key)
            .distinct()
            .collect()
        ]:
            merged_df = self._apply(
                pending_paths,
                self._scan(self.path).filter(partition_key.isin(affected_partitions)),
            )
            self._write(
                merged_df.hint("rebalance", *self.partitions),
                self._own("rewritten"),
                "static",
            )
            self._mark(self._own("rewritten"), pending=True)
            self._finish_swap()
        for batch_path in reversed(pending_paths):
            self._mark(batch_path, pending=False)

    def _apply(self, batch_paths: list[str], base_df: DataFrame) -> DataFrame:
        """Merge the batches at ``batch_paths`` into ``base_df``, keeping the latest version of each key."""
        has_version = col(self.version[0]).isNotNull()
        updates_df = self._scan(*batch_paths).withColumn(
            "origin", element_at(split("_metadata.file_path", "/"), -2)
        )
        candidates_df = base_df.filter(has_version).unionByName(
            updates_df, allowMissingColumns=True
        )
        # Each origin has one version per key, which bounds the window size. Origin breaks ties caused by replays.
        latest_first_window = Window.partitionBy(*self.key).orderBy(
            *map(desc, self.version), "origin"
        )
        latest_df = candidates_df.withColumn(
            "recency", rank().over(latest_first_window)
        ).filter(col("recency") == 1)
        result_dfs = [latest_df]
        if self.starts_unversioned:
            changed_keys_df = updates_df.select(
                *self.key, lit(True).alias("changed")
            ).distinct()
            result_dfs.append(
                skew_aware_join(
                    base_df.filter(~has_version), changed_keys_df, self.key, "left"
                ).filter(col("changed").isNull())
            )
        return union_all(df.select(*base_df.columns) for df in result_dfs)

    def _finish_swap(self) -> None:
        staging_path = self._own("rewritten")
        if self._is_pending(staging_path):
            self._write(self._scan(staging_path), self.path, "dynamic")
            self._mark(staging_path, pending=False)

    def _waiting(self) -> list[str]:
        """Return the paths of the pending batches. Directory names are reused after each compaction."""
        return list(
            itertools.takewhile(
                self._is_pending,
                (self._own(f"batch-{index}") for index in itertools.count()),
            )
        )

    def _is_pending(self, path: str) -> bool:
        return files.read_text(self.spark, f"{path}.state") == "pending"

    def _mark(self, path: str, *, pending: bool) -> None:
        files.write_text(self.spark, f"{path}.state", "pending" if pending else "done")

    def _write(
        self, df: DataFrame, path: str, overwrite_mode: Literal["dynamic", "static"]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic) or all partitions (static)."""
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(path, mode="overwrite", partitionBy=list(self.partitions))

    def _scan(self, *paths: str) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(files.read_text(self.spark, self._own("schema.json")))
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _own(self, *parts: str) -> str:
        """Return a path under the table's internal ``_merge`` directory, which Parquet readers ignore."""
        return files.join_path(self.path, "_merge", *parts)
