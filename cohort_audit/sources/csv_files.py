"""Read CSV files with differing headers, splitting large files across tasks where it is safe to do so."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    trim,
    when,
    xxhash64,
)


def read_csv_by_layout(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read a CSV file or directory as untrimmed strings, returning one DataFrame per file layout.

    A parallel scan of the raw lines finds each file's header and checks for lines with unbalanced quotes.
    Only files with such lines contain multiline values, and each of those must be read by a single task.
    """
    line = col("value")
    metadata = col("_metadata")
    line_order = when(
        (metadata.file_block_start == 0) & (trim(line) != ""),
        monotonically_increasing_id(),
    )
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    lines_df = spark.read.text(path).select(
        metadata.file_path.alias("path"), line_order.alias("turn"), line
    )
    files_df = lines_df.groupBy("path").agg(
        min_by(xxhash64(line), "turn").alias("header"),
        bool_or(quote_count % 2 == 1).alias("multiline"),
    )
    layouts_df = (
        files_df.dropna()
        .groupBy("header", "multiline")
        .agg(sort_array(collect_list("path")))
    )
    return [
        spark.read.csv(
            list(map(_escape_glob_path, paths)),
            header=True,
            escape='"',
            multiLine=multiline,
            enforceSchema=False,
        )
        for _, multiline, paths in sorted(layouts_df.collect())
    ]


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
