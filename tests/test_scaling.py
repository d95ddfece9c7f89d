"""Tests for data skew handling: correct results, balanced partitions and efficient query plans."""

import random
import re
from collections import Counter
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from cohort_audit.operators.cohort import build_cohort
from cohort_audit.operators.joins import (
    fits_broadcast,
    skew_aware_join,
    make_many_to_many_join,
)
from cohort_audit.operators.running import (
    compute_exact_quantiles,
    assign_range_ids,
    with_running_aggregates,
)
from cohort_audit.plans import audits, scores, training
from cohort_audit.plans.inputs import load_labelled_rows
from cohort_audit.runtime import (
    checkpoint,
    map_concurrently,
    materialize,
    new_scratch_path,
    scratch,
    get_shared_folder,
    create_literal_df,
)
from tests.support import assert_rows_equal, session_settings

FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_fraction(df):
    partition_sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key).cast("bigint")).otherwise(
        col("id") % 5_000
    )
    return spark.range(30_000, numPartitions=50).select(key.alias("key"), "id")


@pytest.mark.parametrize(
    "how, hot_key, columns",
    [("inner", 1, ["key", "id"]), ("left", None, ["key", "id"]), ("left", 1, ["key"])],
)
def test_skew_aware_join_distributes_hot_key_and_matches_plain_join(
    spark, as_on_a_cluster, how, hot_key, columns
):
    skewed_df = make_skewed_df(spark, hot_key).select(columns)
    lookup_df = spark.range(6_000).select(
        (col("id") % 4_000).alias("key"), col("id").alias("partner")
    )
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        joined_df = skew_aware_join(skewed_df, lookup_df, ["key"], how)
        assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how))
        assert get_max_partition_fraction(joined_df) < 0.2


def test_skew_aware_join_distributes_hot_key_with_mismatched_key_types(
    spark, as_on_a_cluster
):
    skewed_df = make_skewed_df(spark, 1)
    lookup_df = spark.range(5_000).select(col("id").cast("int").alias("key"))
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        joined_df = skew_aware_join(skewed_df, lookup_df, ["key"])
        assert_rows_equal(joined_df, skewed_df)
        assert get_max_partition_fraction(joined_df) < 0.2


def test_many_to_many_join_distributes_hot_keys_on_both_sides(spark, as_on_a_cluster):
    left_df = make_skewed_df(spark, 1)
    right_df = make_skewed_df(spark, 2).select("key")
    with session_settings(spark, FIXED_PARTITIONS_CONF):
        joined_df = make_many_to_many_join(right_df, ["key"], keys_from=right_df)(
            left_df
        )
        assert_rows_equal(
            joined_df.groupBy("key", "id").count(),
            left_df.join(right_df, "key").groupBy("key", "id").count(),
        )
        assert get_max_partition_fraction(joined_df) < 0.15


def test_small_lookup_table_is_broadcast_without_shuffle(spark, capsys):
    plan = get_query_plan(
        skew_aware_join(make_skewed_df(spark, 1), spark.range(10).toDF("key"), ["key"]),
        capsys,
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "people, method", [(1_000, "BroadcastHashJoin"), (600_000, "SortMergeJoin")]
)
def test_patient_broadcast_respects_row_limit_despite_small_files(
    spark, capsys, people, method
):
    # The synthetic patients differ only by ID, so their files are very small.
    patients_df = materialize(
        spark.range(people).selectExpr(
            "id AS subject_id", "'F' AS gender", "'40' AS anchor_age"
        )
    )
    stay_exprs = (
        "'2150-01-01' AS admittime",
        "'2150-01-02' AS dischtime",
        "'0' AS hospital_expire_flag",
    )
    admissions_df = spark.range(3_000_000).selectExpr(
        f"id % {people} AS subject_id", "id AS hadm_id", *stay_exprs
    )
    cohort_df = build_cohort(patients_df, admissions_df)
    assert fits_broadcast(patients_df) and method in get_query_plan(cohort_df, capsys)
    assert cohort_df.count() == 3_000_000


def test_large_table_is_not_broadcast_after_column_pruning(spark, capsys):
    right_df = spark.range(600_000).selectExpr("id AS key", "string(id) AS remark")
    joined_df = make_many_to_many_join(right_df, ["key"], keys_from=right_df)(
        spark.range(3_000_000).toDF("key")
    ).select("key")
    assert not fits_broadcast(right_df) and "Broadcast" not in get_query_plan(
        joined_df, capsys
    )


@pytest.mark.parametrize("size, key_type", [(3_000_000, "bigint"), (9_000_000, "int")])
def test_join_partition_count_scales_with_input_size(spark, capsys, size, key_type):
    left_df = spark.range(size).selectExpr(
        "if(id % 3 = 0, 1, id % 600000) AS key", "id"
    )
    right_df = spark.range(600_000).select(col("id").cast(key_type).alias("key"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        joined_df = make_many_to_many_join(right_df, ["key"], keys_from=right_df)(
            left_df
        )
        assert len(re.findall(r"\) Exchange", get_query_plan(joined_df, capsys))) == 2
        _, partition_sizes, id_sums = zip(
            *joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.sum("id"))
            .collect()
        )
    assert sum(partition_sizes) == size and sum(id_sums) == size * (size - 1) // 2
    assert max(partition_sizes) < 2_750_000


def test_sort_merge_and_broadcast_patient_joins_produce_same_folds(
    spark, medium_dir, capsys, monkeypatch
):
    expected = load_labelled_rows(spark, medium_dir).toArrow()
    monkeypatch.setattr("cohort_audit.operators.joins.MAX_BROADCAST_ROWS", 100)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "40k"}):
        sort_merge_df = load_labelled_rows(spark, medium_dir)
        assert "Broadcast" not in get_query_plan(sort_merge_df, capsys)
        assert_rows_equal(sort_merge_df, expected)


def test_ranges_are_balanced_for_hot_key_with_narrow_value_range(
    spark, as_on_a_cluster
):
    skewed_df = make_skewed_df(spark, 1).withColumn("value", 0.5 + col("id") * 1e-13)
    ranged_df, num_ranges = assign_range_ids(skewed_df, ["key"], [col("value")])
    range_sizes = [size for _, size in ranged_df.groupBy("range_id").count().collect()]
    assert num_ranges > 16 and max(range_sizes) < 0.1 * sum(range_sizes)


def test_running_aggregates_match_python_reference(spark, as_on_a_cluster):
    rng = random.Random(1)
    group_sizes = {None: 900, "a": 1, "b": 3, "c": 500}
    groups = {
        name: [rng.randrange(-9, 10) for _ in range(size)]
        for name, size in group_sizes.items()
    }
    rows = [
        (name, i, x, x * i, x * i)
        for name, values in groups.items()
        for i, x in enumerate(values)
    ]
    unordered_df = create_literal_df(
        spark,
        rng.sample(rows, len(rows)),
        "name string, at int, x int, low int, high int",
    )
    actual = with_running_aggregates(
        unordered_df, ["name"], [col("at")], sums=["x"], minima=["low"], maxima=["high"]
    )

    expected = []
    for name, values in groups.items():
        products = [x * i for i, x in enumerate(values)]
        running_aggregates = zip(
            accumulate(values), accumulate(products, min), accumulate(products, max)
        )
        expected += [
            (name, i, *aggregates, sum(values))
            for i, aggregates in enumerate(running_aggregates)
        ]
    assert_rows_equal(
        actual.select("name", "at", "x_so_far", "low_so_far", "high_so_far", "x_total"),
        expected,
    )


def test_exact_quantiles_interpolate_like_numpy(spark, as_on_a_cluster):
    rng = random.Random(2)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "many": [float(rng.randrange(-50, 400)) for _ in range(1_002)],
    }
    value_counts = [
        (name, value, n)
        for name, values in groups.items()
        for value, n in Counter(values).items()
    ]
    quantiles = {"lowest": 0.0, "quarter": 0.25, "median": 0.5, "highest": 1.0}
    df = create_literal_df(spark, value_counts, "name string, value double, n int")
    expected = [
        (name, *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_rows_equal(
        compute_exact_quantiles(df, ["name"], "value", quantiles), expected
    )


def test_materialize_writes_to_configured_shared_folder(spark):
    path, *_ = materialize(spark.range(3)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in path


def list_storage_dirs(spark):
    """Return only this application's table and checkpoint directories, as others may use the same shared folder."""
    app_dirs = (
        new_scratch_path(spark, "unused").rpartition("/")[0],
        spark.sparkContext.getCheckpointDir(),
    )
    return {
        path.parent
        for app_dir in app_dirs
        for path in Path(app_dir.removeprefix("file:")).rglob("part-*")
    }


def test_scratch_block_cleans_up_only_its_own_data(spark):
    outer_df = materialize(spark.range(3))
    dirs_before = list_storage_dirs(spark)
    with scratch(spark):
        map_concurrently(
            spark, lambda persist_fn: persist_fn(outer_df), [materialize, checkpoint]
        )
        assert len(list_storage_dirs(spark) - dirs_before) == 2
    assert list_storage_dirs(spark) == dirs_before and outer_df.count() == 3


def test_training_job_cleans_up_intermediate_data(spark, small_dir):
    dirs_before = list_storage_dirs(spark)
    assert training.train_forest(spark, small_dir).count() > 0
    assert len(list_storage_dirs(spark) - dirs_before) == 1


def test_audit_uses_column_pruning_and_predicate_pushdown(spark, small_dir, capsys):
    plan = get_query_plan(audits.recall_gap_decomposition(spark, small_dir), capsys)
    assert (
        "ReadSchema: struct<model:string,gender:string,age:int,label:int,prediction:double>"
        in plan
    )
    assert "EqualTo(label,1)" in plan and "In(gender, [F,M])" in plan


def test_filters_do_not_reevaluate_parsing_expressions(spark, small_dir, capsys):
    conditions = re.findall(
        r"Condition : .*", get_query_plan(load_labelled_rows(spark, small_dir), capsys)
    )
    assert conditions and not any(
        "RLIKE" in condition or "regexp" in condition for condition in conditions
    )


def test_cluster_without_shared_folder_raises_error():
    # Mock a SparkSession running on a cluster.
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
