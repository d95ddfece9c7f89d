"""Read and write nested JSON audit reports, and log summary tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    first,
    flatten,
    inline,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    transform,
)

from cohort_audit.functions.rates import GAPS, RATES

log = logging.getLogger(__name__)

GROUP_METRIC_COLUMNS = ("n", *RATES)
REPORT_SCHEMA = f"""
    model string, auc double, aupr double,
    per_group map<string, struct<group string, n bigint, {", ".join(f"{name} double" for name in RATES)}>>,
    fairness_gaps struct<{", ".join(f"{name} double" for name in GAPS)}>
"""
NULL_GROUP_KEY = "<null>"


def store_audit_report(audit_df: DataFrame, group_col: str, path: str) -> None:
    """Overwrite ``path`` with the audit report as JSON Lines, one nested object per model.

    ``audit_df`` has one row per model and ``group_col`` value. Each row repeats the model's AUC, AUPR and gaps.
    """
    group_name = col(group_col).cast("string")
    entry = struct(
        coalesce(group_name, lit(NULL_GROUP_KEY)),
        struct(group_name.alias("group"), *GROUP_METRIC_COLUMNS),
    )
    report_df = audit_df.groupBy("model").agg(
        first("auc").alias("auc"),
        first("aupr").alias("aupr"),
        map_from_entries(sort_array(collect_list(entry))).alias("per_group"),
        first(struct(*GAPS)).alias("fairness_gaps"),
    )
    report_df.write.json(path, mode="overwrite", ignoreNullFields=False)


def load_audit_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`store_audit_report`, with one row per model."""
    return spark.read.json(path, schema=REPORT_SCHEMA, mode="FAILFAST")


def flatten_report_metrics(report_df: DataFrame) -> DataFrame:
    """Flatten a report's metrics into ``(model, path, value)`` rows, with paths such as ``per_group.F.tpr``."""

    def build_metric(value: Column, *keys: Column | str) -> Column:
        return struct(
            concat_ws(".", *map(lit, keys)).alias("path"),
            value.cast("double").alias("value"),
        )

    def build_group_metrics(entry: Column) -> Column:
        return array(
            *(
                build_metric(entry["value"][name], "per_group", entry["key"], name)
                for name in GROUP_METRIC_COLUMNS
            )
        )

    auc_metrics = array(*(build_metric(col(name), name) for name in ("auc", "aupr")))
    group_metrics = flatten(transform(map_entries("per_group"), build_group_metrics))
    gap_metrics = array(
        *(
            build_metric(col("fairness_gaps")[name], "fairness_gaps", name)
            for name in GAPS
        )
    )
    return report_df.select(
        "model", inline(concat(auc_metrics, group_metrics, gap_metrics))
    )


def log_rows(title: str, df: DataFrame, level: int = logging.INFO) -> None:
    """Log each row of a DataFrame on its own line."""
    for row in df.toLocalIterator(prefetchPartitions=True):
        log.log(level, "%s: %s", title, row.asDict())
