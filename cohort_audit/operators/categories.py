"""Vocabulary indexing and one-hot encoding for categorical columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, sqrt, try_divide, zeroifnull

from cohort_audit.frames import explode_structs, named_struct
from cohort_audit.operators.cohort import NUMERIC_FEATURES
from cohort_audit.operators.groups import GENDER, Contrast, get_side_columns
from cohort_audit.operators.joins import skew_aware_join
from cohort_audit.operators.running import with_running_aggregates
from cohort_audit.runtime import materialize, create_literal_df


def validate_no_protected_feature(features: Sequence[str], protected: str) -> None:
    """Raise ``ValueError`` if the features include the protected column (case-insensitive)."""
    if protected.lower() in {name.lower() for name in features}:
        raise ValueError(f"The protected column {protected} cannot be a feature")


def unpivot_columns(columns: Sequence[str]) -> Column:
    """Return a generator column that emits ``(column_name, value)`` per input column, with values cast to string."""
    return explode_structs(
        named_struct(column_name=name, value=col(name).cast("string"))
        for name in columns
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values of all columns in one pass, as ``(column_name, value, n)``.

    Every column gets a row for null, even if its count is 0.
    """
    null_placeholders = create_literal_df(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name string, value string, n int",
    )
    unpivoted_df = df.select(unpivot_columns(columns), lit(1).alias("n")).unionByName(
        null_placeholders
    )
    return unpivoted_df.groupBy("column_name", "value").agg(F.sum("n").alias("n"))


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each column's values a 0-based ``idx`` by descending frequency, breaking ties in code point order.

    Null gets the last index, which is also used for unseen values.
    """
    counts = count_values(df, columns).withColumn("slots", lit(1))
    sort_keys = [col("value").isNull(), -col("n"), col("value")]
    indexed_df = with_running_aggregates(
        counts, ["column_name"], sort_keys, sums=["slots"]
    )
    return indexed_df.select(
        "column_name", "value", "n", (col("slots_so_far") - 1).cast("int").alias("idx")
    )


def with_one_hot_vectors(
    df: DataFrame,
    train_df: DataFrame,
    categorical_cols: Sequence[str],
    protected: str = GENDER.column,
) -> DataFrame:
    """Add a sparse feature vector as ``size``, ``slots`` (non-zero indices) and ``entries`` (their values).

    The vector has one block per categorical column, with an index for each value in ``train_df``,
    followed by the numeric features. Null and unseen values are encoded as all zeros. Vocabularies are
    joined rather than held in memory, so they can be of any size.
    """
    validate_no_protected_feature(categorical_cols, protected)
    encoded_df, elements, size = df, [], 0
    if categorical_cols:
        category_index = materialize(index_categories(train_df, categorical_cols))
        cardinalities = dict(
            category_index.filter(col("value").isNull())
            .select("column_name", "idx")
            .collect()
        )
        for name in categorical_cols:
            vocabulary = (
                category_index.filter(col("column_name") == name)
                .select("value", "idx")
                .toDF(name, f"{name}_idx")
            )
            encoded_df = skew_aware_join(
                encoded_df, vocabulary, [name], "left", keys_from=df
            )
            elements.append(named_struct(slot=col(f"{name}_idx") + size, entry=1.0))
            size += cardinalities[name]
    for name in NUMERIC_FEATURES:
        elements.append(named_struct(slot=size, entry=col(name)))
        size += 1
    nonzero_elements = F.filter(
        array(*elements), lambda item: item["slot"].isNotNull() & (item["entry"] != 0)
    )
    return encoded_df.withColumn("filled", nonzero_elements).select(
        *df.columns,
        lit(size).alias("size"),
        col("filled.slot").alias("slots"),
        col("filled.entry").alias("entries"),
    )


def compute_group_association(
    df: DataFrame, columns: Sequence[str], contrast: Contrast = GENDER
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V between each column and the group. Null counts as a category."""
    unpivoted_df = df.filter(contrast.covers()).select(
        contrast.column, unpivot_columns(columns)
    )
    contingency_table = materialize(
        unpivoted_df.groupBy("column_name", "value").agg(*contrast.counts(n=lit(True)))
    )
    n_a, n_b = get_side_columns("n")
    marginal_totals = (
        contingency_table.filter(col("column_name") == columns[0])
        .agg(F.sum(n_a), F.sum(n_b))
        .first()
    )
    total_a, total_b = (float(total or 0) for total in marginal_totals)

    # Sum of (observed - expected)^2 / expected over a category's two cells, simplified to one term.
    term = try_divide(
        F.pow(n_a * total_b - n_b * total_a, 2), (n_a + n_b) * (total_a * total_b)
    )
    return (
        contingency_table.groupBy(col("column_name").alias("attribute"))
        .agg(
            F.sum(n_a + n_b).alias("n"),
            count("*").alias("levels"),
            zeroifnull(F.sum(term)).alias("chi_square"),
        )
        .withColumn("cramers_v", sqrt(col("chi_square") / col("n")))
    )
