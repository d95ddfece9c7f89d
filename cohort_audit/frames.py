"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def quote_column_names(names: Iterable[str]) -> list[str]:
    """Backtick-quote column names so that ``select`` does not treat dots as struct field access."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def named_struct(**fields: Column | str | float | bool | None) -> Column:
    """Build a struct from named fields, treating non-``Column`` values as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that emits one row per struct, with its fields as columns."""
    return inline(array(*structs))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in downstream filters.

    Spark inlines a projected expression into every downstream filter that references it. Generator output is
    not inlined, so the values are passed through a generator that emits exactly one row.
    """
    passthrough_cols = quote_column_names(
        name for name in df.columns if name not in columns
    )
    output_cols = quote_column_names(dict.fromkeys([*df.columns, *columns]))
    return df.select(
        *passthrough_cols, explode_structs([named_struct(**columns)])
    ).select(*output_cols)


def with_count_below(
    df: DataFrame, output_col: str, sorted_array: Column, value: Column, max_length: int
) -> DataFrame:
    """Add a column counting the elements of an ascending array that are less than ``value``, using binary search.

    Each search step is a separate projection so that it benefits from codegen. A loop in a higher-order function
    would be interpreted and take over ten times as long.
    """
    count = col(output_col)
    search_value = col("sought")
    search_df = df.withColumns({output_col: lit(0), "sought": value})
    for bit in reversed(range(max_length.bit_length())):
        stride = 1 << bit
        next_count = when(
            get(sorted_array, count + (stride - 1)) < search_value, count + stride
        ).otherwise(count)
        search_df = search_df.withColumn(output_col, next_count)
    return with_columns_evaluated_once(search_df.drop("sought"), **{output_col: count})


def split_by_time(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row that sorts last by ``order_cols``.

    Partial aggregation limits the shuffle to one row per key per task, regardless of the number of duplicates.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("winner")
    )
    return latest_df.select(*key_cols, "winner.*")


def time_slices(df: DataFrame, timestamp_col: str, num_slices: int) -> list[DataFrame]:
    """Split ``df`` into ``num_slices`` consecutive, equal-length time ranges. ``timestamp_col`` must have no nulls."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(timestamp_col)), unix_micros(F.max(timestamp_col))
    ).first()
    if min_micros is None:
        return [df]
    bounds = [
        timestamp_micros(
            lit(min_micros + (max_micros + 1 - min_micros) * i // num_slices)
        )
        for i in range(num_slices + 1)
    ]
    return [
        df.filter((col(timestamp_col) >= start) & (col(timestamp_col) < end))
        for start, end in pairwise(bounds)
    ]
