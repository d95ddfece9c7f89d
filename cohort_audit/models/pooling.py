"""Fit MLlib tree ensembles on large tables without a full scan for each level of each tree.

MLlib first discretizes a continuous feature into about ``maxBins`` quantile intervals, and trees can only split
between them. Rows with the same interval, label and other features therefore reach the same node of every tree, where
only their total weight matters. Such rows are pre-aggregated into a *pool*, and MLlib trains on the pools. With the
two numeric features there are a few hundred pools, regardless of the row count or the cardinality of length of stay.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asinh,
    broadcast,
    col,
    count_distinct,
    explode,
    flatten,
    isnan,
    least,
    lit,
    pandas_udf,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from cohort_audit.models.encoding import apply_steps
from cohort_audit.runtime import (
    checkpoint,
    map_concurrently,
    materialize,
    materialize_result,
    scratch,
)

# Duplicate rows are shuffled as counts capped at this size, so a very frequent row does not skew one partition.
COPIES_PER_CHUNK = 256
# Use one partition up to this many rows. Above it, partition count and size grow at the same rate.
MAX_SINGLE_PARTITION_ROWS = 10_000
# High-cardinality categoricals can push the mean pool size below this, making unpooled training faster.
MIN_ROWS_PER_POOL = 8
# MLlib trees need at least as many examples as a feature has categories, so split the pools into at least this
# many parts in total.
MIN_PARTITIONS = 32


def split_counts_into_chunks(cells: DataFrame) -> DataFrame:
    """Split each count ``n`` into chunks, each with its own ``n`` and identified by its row offset ``skipped``."""
    chunks = cells.withColumn(
        "skipped", explode(sequence(lit(0), col("n") - 1, lit(COPIES_PER_CHUNK)))
    )
    return chunks.withColumn(
        "n", least(col("n") - col("skipped"), lit(COPIES_PER_CHUNK))
    )


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Repartition and sort ``size`` examples by ``keys``, so that a seed gives the same model on any cluster."""
    num_partitions = max(math.ceil(math.sqrt(size / MAX_SINGLE_PARTITION_ROWS)), 1)
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


@dataclass(frozen=True)
class Pools:
    """Materialized ``totals`` grouped by ``keys``, with the pool ``count`` and the number of ``intervals``."""

    totals: DataFrame
    keys: list[str]
    count: int
    intervals: int


def pool(cells: DataFrame, bins: int, seed: int) -> Pools | None:
    """Build pools for any ensemble with this ``maxBins`` and seed, or return None if they are too small to save work.

    Each row of ``cells`` holds the features and a ``label``, and represents ``n`` rows of the given ``weight`` each.
    """
    keys = [
        *(name for name in cells.columns if name not in ("los_hours", "n")),
        "interval",
    ]
    aggregations = (
        F.sum("n").alias("n"),
        F.min("los_hours").alias("shortest"),
        F.max("los_hours").alias("longest"),
    )
    totals = materialize_result(
        cells.sparkSession,
        lambda: _with_intervals(cells, bins, seed).groupBy(*keys).agg(*aggregations),
    )
    pool_count, row_count, interval_count = totals.agg(
        F.count("*"), F.sum("n"), count_distinct("interval")
    ).first()
    return (
        None
        if row_count < MIN_ROWS_PER_POOL * pool_count
        else Pools(totals, keys, pool_count, interval_count)
    )


def fit_pooled(estimator: Estimator, steps: PipelineModel, pools: Pools) -> Model:
    """Fit one of the built-in tree ensembles on pooled rows."""
    totals = pools.totals
    is_forest = isinstance(estimator, RandomForestRegressor)
    if is_forest:
        totals = totals.withColumn(
            "n",
            _bootstrap_counts(pools.keys, estimator.getNumTrees(), estimator.getSeed()),
        )
    endpoints = repartition_deterministically(
        _expand_to_interval_endpoints(totals, pools.count),
        [*pools.keys, "los_hours"],
        2 * pools.count,
    )
    with scratch(totals.sparkSession):
        examples = checkpoint(
            apply_steps(steps, endpoints).select("features", "label", "weight", "n")
        )
        # With enough bins for both endpoints of every interval, MLlib keeps each gap between intervals as a
        # split candidate.
        pooled_estimator = (
            estimator.copy()
            .setMaxBins(max(2 * pools.intervals + 1, estimator.getMaxBins()))
            .setWeightCol("weight")
        )
        return (
            _fit_forest(pooled_estimator, examples)
            if is_forest
            else pooled_estimator.fit(_weight_by_counts(examples, col("n")))
        )


def _with_intervals(cells: DataFrame, bins: int, seed: int) -> DataFrame:
    """Add an ``interval`` column that matches MLlib's binning of ``los_hours``.

    A tree that regresses length of stay on itself uses every split candidate, so its leaves are the intervals.
    The asinh transform on the label compresses very long stays, which keeps the tree shallow.
    """
    valid_cells = cells.where(col("los_hours").isNotNull() & ~isnan("los_hours"))
    vector = array_to_vector(array("los_hours")).alias("features")
    los_counts = materialize(
        split_counts_into_chunks(
            valid_cells.groupBy("los_hours", "weight").agg(F.sum("n").alias("n"))
        )
    )
    examples = repartition_deterministically(
        los_counts, ["los_hours", "weight", "skipped"], los_counts.count()
    ).select(
        vector,
        asinh("los_hours").alias("label"),
        (col("weight") * col("n")).alias("weight"),
    )
    discretizer = DecisionTreeRegressor(
        maxDepth=30,
        maxBins=bins,
        seed=seed,
        weightCol="weight",
        leafCol="interval",
        predictionCol="",
    )
    return (
        discretizer.fit(examples)
        .transform(valid_cells.select("*", vector))
        .drop("features")
    )


def _expand_to_interval_endpoints(pools: DataFrame, pool_count: int) -> DataFrame:
    """Split each pool's weight evenly between the minimum and maximum ``los_hours`` of its interval.

    Thresholds then fall midway between two intervals, as they do for unpooled rows. The halves are otherwise
    identical, so a split within an interval never has a higher gain than one at its boundary.
    """
    repeats = math.ceil(MIN_PARTITIONS / pool_count)
    bounds = pools.groupBy("interval").agg(
        array(F.min("shortest"), F.max("longest")).alias("ends")
    )
    endpoints = bounds.select(
        "interval", explode(flatten(array_repeat("ends", repeats))).alias("los_hours")
    )
    return pools.join(broadcast(endpoints), "interval").withColumn(
        "weight", col("weight") / (2 * repeats)
    )


def _weight_by_counts(examples: DataFrame, count: Column) -> DataFrame:
    return examples.where(count > 0).select(
        "features", "label", (col("weight") * count).alias("weight")
    )


def _bootstrap_counts(keys: Sequence[str], num_trees: int, seed: int) -> Column:
    """Return an array of bootstrap sample counts, one per tree, for a pool of ``n`` rows.

    MLlib samples each row a Poisson(1) number of times, which sums to Poisson(n) over the pool.
    """

    @pandas_udf("array<bigint>")
    def sample_counts(sizes: pd.Series, hashes: pd.Series) -> pd.Series:
        rngs = (np.random.default_rng(key_hash % 2**64) for key_hash in hashes.tolist())
        return pd.Series(
            [rng.poisson(size, num_trees) for rng, size in zip(rngs, sizes)]
        )

    return sample_counts("n", xxhash64(lit(seed), to_json(struct(*keys))))


def _fit_forest(
    estimator: RandomForestRegressor, examples: DataFrame
) -> RandomForestRegressionModel:
    """Fit each tree on its own bootstrap count in ``n``, and combine the trees into a standard MLlib forest."""
    spark = examples.sparkSession
    num_trees = estimator.getNumTrees()
    seeds = (
        np.random.default_rng(estimator.getSeed() % 2**64)
        .integers(2**31, size=num_trees)
        .tolist()
    )

    def fit_tree(index: int) -> RandomForestRegressionModel:
        params = {
            estimator.numTrees: 1,
            estimator.bootstrap: False,
            estimator.seed: seeds[index],
        }
        return estimator.fit(_weight_by_counts(examples, col("n")[index]), params)

    tree_models = map_concurrently(spark, fit_tree, range(num_trees))
    # Only MLlib's JVM class can be constructed from fitted trees.
    regression = spark._jvm.org.apache.spark.ml.regression
    java_trees = spark.sparkContext._gateway.new_array(
        regression.DecisionTreeRegressionModel, num_trees
    )
    for index, tree_model in enumerate(tree_models):
        java_trees[index] = tree_model._java_obj.trees()[0]
    java_forest = regression.RandomForestRegressionModel(
        estimator.uid, java_trees, tree_models[0].numFeatures
    )
    forest = RandomForestRegressionModel(java_forest)
    for parameter, value in estimator.extractParamMap().items():
        forest.set(forest.getParam(parameter.name), value)
    return forest
