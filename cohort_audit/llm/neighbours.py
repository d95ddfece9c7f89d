"""Approximate nearest neighbour search using low-dimensional stable projections, based on SRS (Sun et al., 2014).

Under ``m`` Gaussian projections, a squared distance is scaled by a chi-square variable with ``m`` degrees of
freedom. A query scans candidates in order of projected distance and computes their exact distances. It terminates
early once any point closer than its k-th best would, with the configured confidence, already have been scanned.
The number of candidates scanned depends on the data; the probability of finding each true neighbour does not.

The top levels of the kd-tree are fitted on a sample and partition the projected space into *cells*. Each vector is
indexed in its cell by a task that builds the remaining levels; oversized cells are split into shards. A query searches
its home cell first, then probes only the cells that the early-termination test does not prune. Projections are cheaper
to compute than to store or shuffle, so each task recomputes them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import FloatType

from cohort_audit.llm.documents import map_batches, materialize_results
from cohort_audit.llm.grouping import group_size, skew_join_groups
from cohort_audit.llm.kd_tree import KdTree, distances_to
from cohort_audit.runtime import materialize

LEAF_POINTS = 128
# A shard is shuffled once per block of this many queries that probe it.
QUERIES_PER_TASK = 2048
SAMPLED_POINTS_PER_CELL = 32
# The partition tree is fitted on the driver, on at most ``SAMPLED_POINTS_PER_CELL << MAX_CELL_DEPTH`` points.
MAX_CELL_DEPTH = 15
# Floating-point error allowed in a projected point, relative to its magnitude.
ROUNDING_TOLERANCE = 1e-9
CELL_KEY = ["dimensions", "cell"]


@dataclass(frozen=True)
class KnnConfig:
    """Settings to find each of ``k`` neighbours with probability >= ``confidence``, at about ``shard_rows`` per task."""

    k: int = 10
    confidence: float = 0.99
    projections: int = 12
    shard_rows: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.k < 1
            or not 0 < self.confidence < 1
            or self.projections < 2
            or self.projections % 2
        ):
            raise ValueError(
                "k must be positive, the confidence between 0 and 1, and the number of projections even"
            )

    def stretch(self) -> float:
        """Return the ratio of projected to true distance that is exceeded with probability ``1 - confidence``."""
        low, high = 0.0, 10.0 * self.projections + 100
        while high - low > 1e-9:
            mid = (low + high) / 2
            terms = (
                (mid / 2) ** i / math.factorial(i) for i in range(self.projections // 2)
            )
            low, high = (
                (mid, high)
                if 1 - math.exp(-mid / 2) * sum(terms) < self.confidence
                else (low, mid)
            )
        return math.sqrt(high)

    def project(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return one row of projections per vector. Vectors of the same dimension share a projection matrix."""
        dims = pc.list_value_length(vectors).to_numpy()
        points = np.zeros((len(vectors), self.projections))
        for dim in np.unique(dims):
            projection_matrix = np.random.default_rng([self.seed, dim]).standard_normal(
                (dim, self.projections)
            )
            points[dims == dim] = (
                _to_matrix(vectors.filter(dims == dim)) @ projection_matrix
            )
        return points


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: KnnConfig = KnnConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, the neighbour's ``vec_id`` and its Euclidean distance as ``score``.

    Both inputs need an integer ``key`` column and an array ``vector`` column; other columns are ignored. Distances are
    exact, in double precision, and ties are broken by the smaller id. A query never matches its own id.

    Rows are skipped if their id is null, or their vector is null, all zero or has a null or non-finite component.
    Only vectors of the same dimension are compared. Duplicate ids are returned once, with their minimum distance.
    """

    def run_search() -> DataFrame:
        valid_vectors = _select_valid_vectors(vectors, key, vector)
        partition_tree = _fit_partition_tree(valid_vectors, config)
        indexed = materialize(_assign_cells(valid_vectors, partition_tree, config))
        counts = indexed.groupBy(*CELL_KEY).agg(
            ceil(F.count("*") / config.shard_rows).alias("shards"), group_size()
        )
        cell_stats = materialize(counts)

        query_cells = materialize(
            _assign_cells(
                _select_valid_vectors(queries, key, vector), partition_tree, config
            )
        )
        home_probes = query_cells.withColumn("bound", lit(math.inf))
        home_results = materialize(
            _top_k(_search_cells(indexed, cell_stats, home_probes, config), config.k)
        )
        bounds = (
            home_results.filter(col("rank") == config.k)
            .select("query_id", "score")
            .toDF("id", "bound")
        )
        probes = _assign_probe_cells(
            query_cells.join(bounds, "id", "left").fillna({"bound": math.inf}),
            partition_tree,
            config,
        )
        return _top_k(
            home_results.drop("rank").union(
                _search_cells(indexed, cell_stats, probes, config)
            ),
            config.k,
        )

    return materialize_results(vectors.sparkSession, run_search)


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Select ``id``, ``vector`` and ``dimensions`` of valid rows. Float vectors are upcast only inside the tasks."""
    selected = df.select(col(key).cast("long").alias("id"), col(vector).alias("vector"))
    element_type = (
        "float"
        if selected.schema["vector"].dataType.elementType == FloatType()
        else "double"
    )
    typed = selected.withColumn("vector", col("vector").cast(f"array<{element_type}>"))
    # Spark orders NaN above infinity.
    min_value = array_min("vector")
    max_value = array_max("vector")
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & (size(array_compact("vector")) == size("vector"))
    )
    valid_vectors = typed.filter(
        col("id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    return valid_vectors.withColumn("dimensions", size("vector"))


def _fit_partition_tree(vectors: DataFrame, config: KnnConfig) -> KdTree:
    """Fit the top levels of the kd-tree, deep enough for the average cell to fit in one shard."""
    count = vectors.count()
    depth = min(
        max(math.ceil(count / max(config.shard_rows, 2)) - 1, 0).bit_length(),
        MAX_CELL_DEPTH,
    )
    if not depth:
        return KdTree(np.zeros((0, config.projections)), 0)

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [batch["draw"], list(config.project(batch["vector"]))] for batch in batches
        )

    sample_size = SAMPLED_POINTS_PER_CELL << depth
    sample_hash = xxhash64("id", "vector", lit(config.seed))
    sampled = vectors.filter(
        (sample_hash / 2.0**64 + 0.5) * count <= 2 * sample_size
    ).select(sample_hash.alias("draw"), "vector")
    points = (
        map_batches(sampled, project_batches, "draw long, point array<double>")
        .orderBy("draw")
        .limit(sample_size)
        .toArrow()
    )
    sample = pc.list_flatten(points["point"]).to_numpy().reshape(-1, config.projections)
    return KdTree(sample, min(depth, max(len(sample).bit_length() - 1, 0)))


def _assign_cells(
    vectors: DataFrame, partition_tree: KdTree, config: KnnConfig
) -> DataFrame:
    def add_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [*batch.columns, partition_tree.leaf_of(config.project(batch["vector"]))]
            for batch in batches
        )

    return map_batches(vectors, add_cell_ids, f"{_schema_ddl(vectors)}, cell int")


def _assign_probe_cells(
    queries: DataFrame, partition_tree: KdTree, config: KnnConfig
) -> DataFrame:
    """Return one row per query and additional ``cell`` to probe, given the ``bound`` from its home cell."""
    stretch = config.stretch()

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            points = config.project(batch["vector"])
            bounds = batch["bound"].to_numpy()
            query_rows = batch.drop_columns("cell")
            for row, home_cell in enumerate(batch["cell"].to_numpy()):
                cells = partition_tree.leaves_within(
                    points[row], _search_radius(points[row], bounds[row], stretch)
                )[0]
                probe_cells = cells[cells != home_cell]
                yield [
                    *query_rows.take(np.full(len(probe_cells), row)).columns,
                    probe_cells,
                ]

    reordered = queries.select(*queries.drop("cell").columns, "cell")
    return map_batches(reordered, route_queries, _schema_ddl(reordered))


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _search_radius(point: np.ndarray, bound: float, stretch: float) -> float:
    """Return the projected distance beyond which the search can stop, given the k-th best exact distance ``bound``."""
    return stretch * bound + ROUNDING_TOLERANCE * np.abs(point).max()


def _search_cells(
    indexed: DataFrame, cell_stats: DataFrame, probes: DataFrame, config: KnnConfig
) -> DataFrame:
    """Cogroup each block of a cell's queries with each of its shards, and search every pair."""
    probes = materialize(probes)
    probe_counts = (
        probes.groupBy(*CELL_KEY)
        .agg(F.count("*").alias("visitors"))
        .join(cell_stats, CELL_KEY)
    )
    n_blocks = ceil(col("visitors") / QUERIES_PER_TASK).alias("blocks")
    grid = materialize(
        probe_counts.select(
            *CELL_KEY,
            "shards",
            n_blocks,
            greatest("visitors", "group_size").alias("group_size"),
        )
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        joined = skew_join_groups(df, grid, CELL_KEY, strategy=None)
        joined = joined.withColumn(
            salt_col, pmod(xxhash64("id", "vector"), f"{salt_col}s")
        )
        replicated = joined.withColumn(
            replica_col,
            explode(sequence(lit(0).cast("long"), col(f"{replica_col}s") - 1)),
        )
        return replicated.select(*df.columns, "shard", "block")

    def search_group(shard: pa.Table, queries: pa.Table) -> pa.Table:
        results = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)),
            *search_shard(shard, queries, config),
        ]
        return pa.table(
            dict(
                zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
            )
        )

    keys = [*CELL_KEY, "shard", "block"]
    cogrouped = (
        salt_and_replicate(indexed, "shard", "block")
        .groupBy(*keys)
        .cogroup(salt_and_replicate(probes, "block", "shard").groupBy(*keys))
    )
    return cogrouped.applyInArrow(
        search_group, "query_id long, vec_id long, score double"
    )


def search_shard(
    shard: pa.Table, queries: pa.Table, config: KnnConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each query, yield its id with the ids and exact distances of its nearest neighbours in one shard."""
    if not len(shard) or not len(queries):
        return
    ids = shard["id"].to_numpy()
    vectors = _to_matrix(shard["vector"])
    points = config.project(shard["vector"])
    tree = KdTree(points, (len(ids) // LEAF_POINTS).bit_length())
    stretch = config.stretch()
    query_arrays = (
        queries["id"].to_numpy(),
        _to_matrix(queries["vector"]),
        config.project(queries["vector"]),
    )
    for query_id, vector, point, bound in zip(
        *query_arrays, queries["bound"].to_numpy()
    ):
        top_ids, scores = ids[:0], np.zeros(0)
        for indices, projected_dists in tree.nearest_first(points, point, 4 * config.k):
            candidates = indices[
                (projected_dists <= _search_radius(point, bound, stretch))
                & (ids[indices] != query_id)
            ]
            dists = distances_to(vectors[candidates], vector)
            top_ids = np.append(top_ids, ids[candidates[dists <= bound]])
            scores = np.append(scores, dists[dists <= bound])
            order = np.lexsort((top_ids, scores))
            order = order[
                np.sort(np.unique(top_ids[order], return_index=True)[1])[: config.k]
            ]
            top_ids, scores = top_ids[order], scores[order]
            bound = scores[-1] if len(top_ids) == config.k else bound
            if projected_dists.max() > _search_radius(point, bound, stretch):
                break
        yield np.full(len(top_ids), query_id), top_ids, scores


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return deduplicated.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a double-precision matrix with one row per list."""
    return (
        pc.list_flatten(lists)
        .to_numpy()
        .astype(float, copy=False)
        .reshape(len(lists), -1)
    )
