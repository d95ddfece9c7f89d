"""Shared helpers for operators on document DataFrames, which have an integer ``doc_id`` and a ``text`` column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    length,
    lit,
    struct,
    substring,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohort_audit.frames import quote_column_names
from cohort_audit.llm.ragged import batch_slices
from cohort_audit.runtime import materialize_result

# Ids may be null or duplicated, so results are joined back on the id and a hash of the text.
DOC_KEY = ["id", "fingerprint"]
# Approximate bytes of text per batch; a single longer text is processed whole. Each row adds a fixed overhead.
BATCH_BYTES = 1 << 19
ROW_OVERHEAD_BYTES = 256
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[np.ndarray | pa.Array | list]


def text_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def key_columns() -> list[Column]:
    """Return the two ``DOC_KEY`` columns. They are never null, and rows with a null id sort last."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(2**63 - 1)).alias("id"),
        xxhash64(text_bytes()).alias("fingerprint"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text`` as bytes."""
    return docs.select(*key_columns(), text_bytes().alias("text"))


def pack_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``doc`` struct to avoid name collisions with intermediate columns."""
    return docs.select(
        struct(*quote_column_names(docs.columns)).alias("doc"), *extra_cols
    )


def unpack_documents(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``doc`` struct and append ``result_cols``, replacing any columns of the same name in place."""
    names = df.schema["doc"].dataType.names
    doc_cols = {
        name.lower() if name.lower() in result_cols else name: col("doc")[name]
        for name in names
    }
    merged = doc_cols | result_cols
    # Rename last, or Spark could resolve an intermediate column in a result to the unpacked column of the same name.
    return df.select(
        *(column.alias(f"column_{i}") for i, column in enumerate(merged.values()))
    ).toDF(*merged)


def hint_no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a DataFrame that grows with the corpus is never broadcast, even when small."""
    return df.hint("merge")


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Pack ``docs`` with :func:`pack_documents` and join to ``results``, which has at most one row per ``DOC_KEY``."""
    return pack_documents(docs, *key_columns()).join(
        hint_no_broadcast(results), DOC_KEY, how
    )


def materialize_results(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and clean up its intermediate data on disk.

    Shuffle files are deleted as soon as their step is materialized, and intermediate steps once the result is.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_result(spark, compute)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``batch_bytes`` to bound a task's memory usage."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES,
        batch_bytes,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(list(cols), arrow_schema) for cols in func(batches)
        ),
        spark_schema,
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` via :func:`map_batches` to one batch at a time, with batches bounded by ``text`` size."""
    return map_batches(
        df,
        lambda batches: (
            func(batch[chunk])
            for batch in batches
            for chunk in iter_text_batches(batch["text"])
        ),
        schema,
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded batches of texts."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_batches(texts, batch_bytes)]
        )

    return arrow_udf(apply_in_batches, return_type)


def merge_document_spans(spans: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge overlapping or adjacent half-open spans (``start``, ``end``) per document and ``group_cols``."""
    keys = [*DOC_KEY, *group_cols]
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def slice_bytes(data: Column, start: Column, end: Column) -> Column:
    """Return the bytes in the zero-based range from ``start`` (inclusive) to ``end`` (exclusive)."""
    return substring(data, start + 1, end - start)


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by ``spans``, which must be sorted and disjoint."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(data)))
    gaps = zip_with(
        starts, ends, lambda start, end: slice_bytes(data, start, end).cast("string")
    )
    return array_join(gaps, "").cast("binary")
