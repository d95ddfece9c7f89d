"""Test exact substring deduplication against brute-force substring counts."""

import hashlib
import os
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohort_audit.llm import jobs
from cohort_audit.llm.burrows_wheeler import (
    build_lcp_array,
    find_repeated_starts,
    build_suffix_array,
)
from cohort_audit.llm.exact_repeats import (
    MAX_SHARD_BYTES,
    anchor_runs,
    remove_repeated_substrings,
)
from cohort_audit.llm.ragged import RaggedArray
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    replace_random_words,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

BYTES_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, max_examples=200)


def get_substrings(data, length):
    return [data[i : i + length] for i in range(len(data) - length + 1)]


def brute_force_substring_dedup(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        substring for data in encoded for substring in get_substrings(data, length)
    )
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for i, substring in enumerate(get_substrings(data, length)):
            if counts[substring] > 1:
                removed_mask[i : i + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


@HYPOTHESIS_SETTINGS
@given(BYTES_STRATEGY, st.integers(1, 20))
def test_lcp_array_matches_brute_force_up_to_limit(data, limit):
    symbols = np.array([*(byte + 1 for byte in data), 0], np.uint16)
    sorted_suffixes = sorted(symbols[i:].tolist() for i in range(len(symbols)))
    expected = [
        0,
        *(
            min(len(os.path.commonprefix(pair)), limit)
            for pair in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    ]
    assert (
        build_lcp_array(symbols[build_suffix_array(symbols, limit) - 1], limit).tolist()
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(BYTES_STRATEGY, st.integers(1, 2)), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_find_repeated_starts_counts_duplicates_and_respects_segment_boundaries(
    segments, length
):
    counts = Counter(
        substring
        for data, copies in segments
        for substring in get_substrings(data, length) * copies
    )
    expected = [
        counts[data[i : i + length]] > 1
        for data, _ in segments
        for i in range(len(data))
    ]
    texts, copies = zip(*segments)
    assert (
        find_repeated_starts(
            RaggedArray.of_bytes(pa.array(texts)), np.array(copies), length
        ).tolist()
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(BYTES_STRATEGY, min_size=1, max_size=4),
    st.integers(1, 6),
    st.integers(0, 6),
)
def test_each_substring_has_one_anchor_that_is_at_least_as_frequent(
    texts, ngram_size, extra_length
):
    length = ngram_size + extra_length
    anchors_by_substring = {}
    anchor_counts = Counter()
    for columns in anchor_runs(
        RaggedArray.of_bytes(pa.array(texts)), length, ngram_size
    ):
        for row, start, end, anchor, count in zip(*columns):
            anchor_counts[anchor] += count
            for i in range(start, end):
                anchors_by_substring.setdefault(texts[row][i : i + length], []).append(
                    anchor
                )
    expected = Counter(
        substring for text in texts for substring in get_substrings(text, length)
    )
    assert {
        substring: len(anchors) for substring, anchors in anchors_by_substring.items()
    } == expected
    assert all(
        len(set(anchors)) == 1 and anchor_counts[anchors[0]] >= len(anchors)
        for anchors in anchors_by_substring.values()
    )


@pytest.mark.parametrize("shard_bytes", [MAX_SHARD_BYTES, 600])
def test_edge_cases_match_brute_force_regardless_of_shard_size(
    spark, as_on_a_cluster, rng, shard_bytes
):
    passage = generate_random_text(rng, 80, "abcdéñ€")
    line = generate_random_text(rng, 40)[:190]
    repeated_text = generate_random_text(rng, 60)
    long_text = generate_random_text(rng, 20_000)
    at_threshold = generate_random_text(rng, 60)[:200]
    below_threshold = generate_random_text(rng, 60)[:199]
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "ab " * 900,
        long_text,
        long_text[60_000:75_000],
    ]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"{repeated_text}|{repeated_text}",
    ]
    texts += [
        f"é{below_threshold}",
        f"ũ{below_threshold}",
        long_text[100:250],
        long_text[250:400],
    ]
    texts += [
        f"{generate_random_text(rng, 9)} {replace_random_words(rng, passage, i % 3)}\n{line}{i}"
        for i in range(30)
    ]
    invalid_id_rows = [
        (None, generate_random_text(rng, 50)),
        (None, passage),
        (2, generate_random_text(rng, 50)),
        *[(99, generate_random_text(rng, 50))] * 2,
    ]
    rows = [*enumerate(texts), *invalid_id_rows]

    docs = with_clashing_columns(create_documents_df(spark, rows), "kept_bytes")
    actual = remove_repeated_substrings(docs, shard_bytes=shard_bytes).collect()
    expected = dict(
        zip(rows, brute_force_substring_dedup([text for _, text in rows], 200))
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert {row[:2]: (row.removed_spans, row.kept_bytes) for row in actual} == expected
    assert_clashing_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            table["doc_id"],
            table["text"],
            brute_force_substring_dedup(table["text"], 200),
        )
    ]
    assert any(row[2] for row in expected)
    assert_rows_equal(jobs.repeated_strings(spark, small_dir), expected)
