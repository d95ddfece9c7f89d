"""Load tables by name and write results as Parquet or CSV."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cohort_audit import files
from cohort_audit.frames import quote_column_names
from cohort_audit.runtime import map_concurrently, materialize
from cohort_audit.schema import REQUIRED_COLUMNS, require_columns
from cohort_audit.sources.csv_files import read_csv_by_layout

SUFFIXES = (".parquet", ".csv", ".csv.gz")


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table name to its path. If the name has no suffix, try ``SUFFIXES`` in order."""
    path = files.join_path(data_dir, name)
    for candidate in (
        [path] if name.endswith(SUFFIXES) else [path + suffix for suffix in SUFFIXES]
    ):
        if files.exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"No Parquet or CSV table named {name} in {data_dir}")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; see :func:`load_tables`."""
    (df,) = load_tables(spark, data_dir, [name])
    return df


def load_tables(
    spark: SparkSession,
    data_dir: str,
    names: Collection[str],
    keep: Collection[str] | None = None,
) -> list[DataFrame]:
    """Read tables stored as Parquet or as CSV with a header. Each may be a single file or a directory.

    Fails fast, listing every required column missing from any file. CSV files are unioned by column name and
    read as untrimmed strings, then materialized so they are parsed only once. If ``keep`` is given, CSV tables
    are pruned to the required columns plus ``keep``.
    """
    paths = [find_table(spark, data_dir, name) for name in names]
    table_names = [name.partition(".")[0] for name in names]

    def read_layouts(path: str) -> list[DataFrame]:
        return (
            [spark.read.parquet(path)]
            if path.endswith(".parquet")
            else read_csv_by_layout(spark, path)
        )

    layout_dfs = [
        dfs or [spark.range(0).select()]
        for dfs in map_concurrently(spark, read_layouts, paths)
    ]
    common_columns = (
        set.intersection(*(set(df.columns) for df in dfs)) for dfs in layout_dfs
    )
    require_columns(
        **{
            table: columns
            for table, columns in zip(table_names, common_columns)
            if table in REQUIRED_COLUMNS
        }
    )

    def read_table(index: int) -> DataFrame:
        df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), layout_dfs[index]
        )
        if paths[index].endswith(".parquet"):
            return df
        selected_columns = (
            df.columns
            if keep is None
            else {*REQUIRED_COLUMNS.get(table_names[index], ()), *keep}
        )
        return materialize(
            df.select(
                *quote_column_names(
                    name for name in df.columns if name in selected_columns
                )
            )
        )

    return map_concurrently(spark, read_table, range(len(paths)))


def store_table(
    rows: DataFrame, path: str, partitions: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return a DataFrame backed by the written files."""
    rows.write.option("partitionOverwriteMode", "static").partitionBy(
        *partitions
    ).parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def export_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files, preserving whitespace, quotes and line breaks for :func:`load_table`."""
    rows.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
