"""Test near-duplicate groups against a brute-force comparison, and test HyperMinHash sketch statistics."""

from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from cohort_audit.llm import hyperminhash, jobs, near_duplicates
from cohort_audit.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cohort_audit.llm.ragged import RaggedArray
from cohort_audit.llm.statements import NEAR_DUPLICATE_DOCUMENTS_SQL
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    replace_random_words,
    generate_random_text,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.llm.test_shingles import get_shingle_set
from tests.support import assert_rows_equal


def brute_force_near_duplicates(rows, width):
    shingle_sets = {doc_id: get_shingle_set(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in combinations(shingle_sets, 2):
        if shingle_sets[left_id] and 100 * len(
            shingle_sets[left_id] & shingle_sets[right_id]
        ) >= 80 * len(shingle_sets[left_id] | shingle_sets[right_id]):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def sketches(hashes):
    return hyperminhash.build_sketches(
        RaggedArray.of_lengths(
            np.sort(hashes).ravel(), np.full(len(hashes), hashes.shape[1])
        )
    )


def random_hashes(*shape):
    return np.random.default_rng(0).integers(0, 2**64, shape, np.uint64)


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = 5 << 56 | 0b0001_1010101010 << 42
    registers = sketches(np.array([[min_hash, 5 << 56 | 1 << 55]], np.uint64))[0]
    assert (
        np.flatnonzero(registers).tolist() == [5]
        and registers[5] == (3 + 1) << 10 | 0b1010101010
    )


@pytest.mark.parametrize("size", [200, 5_000])
def test_collision_correction_matches_observed_collisions_for_disjoint_sets(size):
    registers = sketches(random_hashes(400, size))
    sizes = np.full(200, size)
    collisions = [
        ((sketch == registers[200:]) & (sketch != 0)).sum(axis=1).mean()
        for sketch in registers[:200]
    ]
    estimates = [
        hyperminhash.estimate_jaccard(sketch, size, registers[200:], sizes)[0]
        for sketch in registers[:200]
    ]
    assert np.mean(collisions) == pytest.approx(
        hyperminhash.expected_collisions(size, sizes)[0], rel=0.15
    )
    assert abs(np.mean(estimates)) < 0.15 * np.mean(collisions) / hyperminhash.BUCKETS


@pytest.mark.parametrize("union", [5, 10, 50, 300, 2_000])
def test_pairs_at_threshold_pass_lsh_and_jaccard_estimate_filters(union):
    hashes = random_hashes(1_000, union)
    intersection_size = union * 4 // 5
    full_sketches = sketches(hashes)
    subset_sketches = sketches(hashes[:, :intersection_size])
    hasher = hyperminhash.LshBandHasher(0.8)
    assert (
        (hasher.keys(full_sketches) == hasher.keys(subset_sketches)).any(axis=1).all()
    )
    assert not (
        hasher.keys(full_sketches)[1:] == hasher.keys(subset_sketches)[:-1]
    ).any()
    for full_sketch, subset_sketch in zip(full_sketches, subset_sketches):
        assert hyperminhash.may_meet_threshold(
            0.8,
            *hyperminhash.estimate_jaccard(
                full_sketch, union, subset_sketch[None], np.array([intersection_size])
            ),
        )


@pytest.mark.parametrize("width", [2, 5])
def test_chains_dense_clusters_and_borderline_pairs_match_brute_force(
    spark, as_on_a_cluster, rng, monkeypatch, width
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    base_text = generate_random_text(rng, 150)
    chain = [generate_random_text(rng, 120)]
    borderline_words = generate_random_text(rng, width + 9).split()
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 10 // width))
    variants = [
        replace_random_words(rng, base_text, rng.randrange(30 // width))
        for _ in range(150)
    ]
    texts = [
        *chain,
        *variants,
        *(replace_random_words(rng, text, 2) for text in variants[:40]),
        *[generate_random_text(rng, 30)] * 250,
    ]
    texts += [
        " ".join(borderline_words),
        " ".join(borderline_words[:-2]),
        " ".join(borderline_words[3:]),
        "One",
        " oNE\n",
        "É",
        "é",
        "",
        " ",
        None,
    ]
    texts += [
        long_text := generate_random_text(rng, 100_000),
        replace_random_words(rng, long_text, 900),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = brute_force_near_duplicates(
        rows[:-2], width
    ) + brute_force_near_duplicates(rows[-2:], width)
    assert_rows_equal(
        find_near_duplicate_groups(create_documents_df(spark, rows), width), expected
    )


def test_skips_pairs_sharing_only_a_template_but_finds_near_duplicates(spark, rng):
    template = generate_random_text(rng, 120)
    assignment_counts = []
    original_compare_blocks = near_duplicates._compare_blocks
    pages = [f"{template} {generate_random_text(rng, 20)}" for _ in range(700)]
    rows = list(
        enumerate([*pages, *(replace_random_words(rng, page, 1) for page in pages[:5])])
    )

    def compare_blocks_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_compare_blocks(assignments_df, *args)

    with patch.object(near_duplicates, "_compare_blocks", compare_blocks_spy):
        assert_rows_equal(
            find_near_duplicate_groups(create_documents_df(spark, rows)),
            brute_force_near_duplicates(rows, 5),
        )
    assert assignment_counts[0] > 700 and assignment_counts[1] < 50


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, rng):
    text, second_text, third_text = (generate_random_text(rng, 100) for _ in range(3))
    rows = [
        (3, text),
        (3, text),
        (4, replace_random_words(rng, text, 1)),
        (None, text),
        (5, second_text),
        (5, third_text),
        (6, None),
        (7, None),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows), "component_id")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_clashing_columns_preserved(deduplicated_df.collect())
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [(3, text), *rows[3:]])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(NEAR_DUPLICATE_DOCUMENTS_SQL, medium_dir)
    assert_rows_equal(jobs.near_duplicate_documents(spark, medium_dir), expected)
