"""Test nearest-neighbour search against brute-force k-NN."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohort_audit.llm import jobs, neighbours
from cohort_audit.llm.kd_tree import KdTree, distances_to
from cohort_audit.llm.neighbours import KnnConfig, find_nearest_neighbours, search_shard
from cohort_audit.runtime import create_literal_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows_equal, get_sample_dir

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_ids, k=10):
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return rows


def assert_high_recall(actual, vectors, query_ids):
    expected = brute_force_knn(vectors, query_ids)
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    assert all(
        row.score
        == pytest.approx(math.dist(vectors[row[0]], vectors[row[2]]), rel=1e-14)
        for row in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.98 * len(expected)


def test_kd_tree_yields_all_points_nearest_first():
    points = np.random.default_rng(0).integers(0, 9, (1_000, 3)).astype(float)
    tree = KdTree(points, 6)
    query = np.array([2.5, 8.0, -1.0])
    batches = list(tree.nearest_first(points, query, 5))
    assert sorted(np.concatenate([indices for indices, _ in batches])) == list(
        range(1_000)
    )
    assert np.concatenate(
        [np.sort(distances) for _, distances in batches]
    ).tolist() == sorted(distances_to(points, query))
    leaves_in_radius = set(tree.leaves_within(query, 3.0)[0])
    assert (
        set(tree.leaf_of(points[distances_to(points, query) <= 3.0]))
        <= leaves_in_radius
        and len(leaves_in_radius) < 20
    )


def test_squared_stretch_matches_chi_square_quantile():
    # Tabulated 95th percentile of the chi-square distribution with six degrees of freedom.
    assert KnnConfig(confidence=0.95, projections=6).stretch() ** 2 == pytest.approx(
        12.5916, abs=1e-4
    )


def test_early_termination_skips_most_distance_computations_on_clustered_data(
    monkeypatch,
):
    np_rng = np.random.default_rng(1)
    candidate_counts = []
    vectors = np.repeat(
        10 * np_rng.standard_normal((100, 32)), 40, axis=0
    ) + np_rng.standard_normal((4_000, 32))
    table = pa.table(
        {"id": range(4_000), "vector": list(vectors), "bound": [math.inf] * 4_000}
    )

    def distances_to_spy(candidates, query):
        candidate_counts.append(len(candidates))
        return distances_to(candidates, query)

    monkeypatch.setattr(neighbours, "distances_to", distances_to_spy)
    ((_, neighbour_ids, _),) = search_shard(table, table[:1], KnnConfig())
    assert (
        neighbour_ids.tolist()
        == [row[2] for row in brute_force_knn(dict(enumerate(vectors)), [0])]
        and sum(candidate_counts) < 100
    )


def test_high_recall_across_shards_with_many_duplicate_vectors(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 25)
    vectors = dict(
        enumerate(np.random.default_rng(2).standard_normal((1_500, 24)).tolist())
    )
    vectors |= dict.fromkeys(range(0, 1_500, 3), vectors[0])
    vectors_df = create_literal_df(spark, vectors.items(), VECTORS_SCHEMA)
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), KnnConfig(shard_rows=100)
    ).collect()
    assert_high_recall(actual, vectors, range(0, 1_500, 20))
    assert sorted(row for row in actual if row.query_id == 60) == brute_force_knn(
        vectors, [60]
    )


def test_handles_invalid_vectors_duplicate_ids_and_ties(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [9.0, 9.0]),
        (4, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [math.inf, 1.0],
    ]
    vectors_df = with_clashing_columns(
        create_literal_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
            VECTORS_SCHEMA,
        )
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)")
    )
    assert_rows_equal(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0)])
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []


def test_float32_vector_distances_use_double_precision(spark):
    # The squares of these components overflow single precision.
    vectors = dict(
        enumerate(
            (1e30 * np.random.default_rng(3).standard_normal((200, 6)))
            .astype(np.float32)
            .tolist()
        )
    )
    vectors_df = create_literal_df(
        spark, vectors.items(), "vec_id bigint, embedding array<float>"
    )
    result_df = find_nearest_neighbours(
        vectors_df,
        create_literal_df(spark, vectors.items(), VECTORS_SCHEMA),
        KnnConfig(shard_rows=30),
    )
    assert_high_recall(result_df.collect(), vectors, range(200))


def test_job_has_high_recall_on_sample_data(spark):
    embeddings = pq.read_table(
        f"{get_sample_dir('sf0.1')}/embeddings.parquet"
    ).to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    result_df = jobs.embedding_neighbours(spark, get_sample_dir("sf0.1"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_high_recall(
        result_df.collect(),
        vectors,
        sorted(vec_id for vec_id in vectors if vec_id % 100 == 0),
    )
