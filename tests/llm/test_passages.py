"""Test compact windows against their definition and near-duplicate passage removal against brute force."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cohort_audit.llm import jobs
from cohort_audit.llm.compact_windows import compact_windows, signature_runs
from cohort_audit.llm.passages import find_repeated_passages, remove_repeated_passages
from cohort_audit.llm.ragged import RaggedArray
from cohort_audit.llm.rare_shingles import (
    find_earlier_matches,
    prefix_tokens,
    min_set_sizes,
)
from cohort_audit.llm.shingles import odd_multipliers, mix64
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    replace_random_words,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

TOKENS_STRATEGY = st.lists(
    st.lists(st.integers(1, 12), max_size=25), min_size=1, max_size=4
).map(
    lambda rows: RaggedArray.of_lengths(
        mix64(np.array(sum(rows, []), np.uint64)), np.array(list(map(len, rows)))
    )
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, max_examples=150)


def get_passage_starts(tokens, span):
    return [
        start
        for row in range(len(tokens))
        for start in range(tokens.offsets[row], tokens.offsets[row + 1] - span + 1)
    ]


def count_duplicate_bytes_brute_force(rows):
    """Return per-document byte offsets of exact duplicates and of near duplicates of earlier passages."""
    passages = []
    inverted_index = defaultdict(list)
    exact_spans = defaultdict(set)
    similar_spans = defaultdict(set)
    for doc_id, text in sorted(rows):
        words = list(re.finditer(rb"\S+", text.encode().lower()))
        shingles = [
            hash(tuple(word[0] for word in words[i : i + 5]))
            for i in range(len(words) - 4)
        ]
        for start in range(len(words) - 49):
            shingle_set = frozenset(shingles[start : start + 46])
            byte_range = range(words[start].start(), words[start + 49].end())
            # Prefix filter: sets that differ in at most nine shingles each must share one of their ten smallest.
            prefix = sorted(shingle_set)[:10]
            for other_id, other_start, other_set in (
                passages[candidate]
                for candidate in {i for s in prefix for i in inverted_index[s]}
            ):
                if (other_id != doc_id or other_start + 50 <= start) and 5 * len(
                    shingle_set & other_set
                ) >= 4 * len(shingle_set | other_set):
                    similar_spans[doc_id].add(byte_range)
                    exact_spans[doc_id].update(
                        [byte_range]
                        * (shingle_set == other_set and len(shingle_set) == 46)
                    )
            for shingle in prefix:
                inverted_index[shingle].append(len(passages))
            passages.append((doc_id, start, shingle_set))
    return (
        {doc_id: set().union(*spans[doc_id]) for doc_id, _ in rows}
        for spans in (exact_spans, similar_spans)
    )


@HYPOTHESIS_SETTINGS
@given(TOKENS_STRATEGY, st.integers(1, 6))
def test_compact_windows_cover_each_passage_once_and_centre_on_its_min_hash(
    tokens, span
):
    (multiplier,) = odd_multipliers(1)
    hashes = tokens.values * multiplier
    coverage = Counter()
    for left, centre, right in zip(*compact_windows(tokens, multiplier, span)):
        assert hashes[centre] == hashes[left:right].min()
        coverage.update(
            (i, j)
            for i in range(left, centre + 1)
            for j in range(max(centre + 1, i + span), right + 1)
        )
    ends = np.repeat(tokens.offsets[1:], tokens.lengths)
    assert coverage == {
        (i, j): 1
        for i in get_passage_starts(tokens, span)
        for j in range(i + span, ends[i] + 1)
    }


@HYPOTHESIS_SETTINGS
@given(TOKENS_STRATEGY, st.integers(1, 6))
def test_passages_share_a_signature_iff_all_min_hashes_match(tokens, span):
    multipliers = odd_multipliers(3)
    runs = zip(*signature_runs(tokens, multipliers, span))
    passage_signatures = [
        (start, signature)
        for signature, first, last in runs
        for start in range(first, last + 1)
    ]
    assert [start for start, _ in passage_signatures] == get_passage_starts(
        tokens, span
    )
    pairs = {
        (
            signature,
            tuple(
                (tokens.values[start : start + span, None] * multipliers).min(axis=0)
            ),
        )
        for start, signature in passage_signatures
    }
    assert (
        len(pairs)
        == len({signature for signature, _ in pairs})
        == len({min_hashes for _, min_hashes in pairs})
    )


def test_keeps_first_occurrence_and_removes_only_duplicates(
    spark, as_on_a_cluster, rng
):
    boilerplate = generate_random_text(rng, 51, "abcdéñ")
    short_passage = generate_random_text(rng, 35)
    repeated_passage = generate_random_text(rng, 70)
    long_text = generate_random_text(rng, 90_000)
    contexts = [
        (
            generate_random_text(rng, rng.randint(1, 80)),
            generate_random_text(rng, rng.randint(1, 80)),
        )
        for _ in range(300)
    ]
    cases = [
        (f"{prefix} {boilerplate} {suffix}", f"{prefix}  {suffix}")
        for prefix, suffix in contexts
    ]
    cases[0] = (cases[0][0],) * 2
    cases += [
        (text, text)
        for text in (
            long_text,
            None,
            "",
            "tiny",
            "tiny",
            f"{generate_random_text(rng, 40)} {short_passage}",
            f"{short_passage} end",
        )
    ]
    cases += [
        (f"{repeated_passage} | {repeated_passage}", f"{repeated_passage} | "),
        ("x\n" + "\n".join(long_text.upper().split()[500:2_500]), "x\n"),
    ]
    cases += [("la " * 100_000, "la " * 50 + " "), ("la " * 100_000, " ")]

    docs_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    actual = find_repeated_passages(
        with_clashing_columns(docs_df, "kept_text")
    ).collect()
    assert {row.doc_id: row.kept_text for row in actual} == {
        doc_id: expected for doc_id, (_, expected) in enumerate(cases)
    }
    assert_clashing_columns_preserved(actual)


def test_removes_lightly_edited_passages_and_keeps_heavily_edited_ones(spark, rng):
    originals = [generate_random_text(rng, 80) for _ in range(60)]
    lightly_edited = []
    heavily_edited = []
    for i, original in enumerate(originals):
        words = original.split()
        words[40:41] = [[], ["swapped"], [words[40], "inserted"]][i % 3]
        lightly_edited.append(
            f"{generate_random_text(rng, 30)} {' '.join(words)} {generate_random_text(rng, 30)}"
        )
        heavily_edited.append(replace_random_words(rng, original, 25))
    actual = (
        find_repeated_passages(
            create_documents_df(
                spark, enumerate(originals + lightly_edited + heavily_edited)
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert not any(row.removed_spans for row in actual[:60] + actual[120:])
    remaining_word_counts = [len(row.kept_text.split()) for row in actual[60:120]]
    assert min(remaining_word_counts) == 60 and remaining_word_counts.count(60) >= 58


def test_earlier_fragment_does_not_mask_exact_duplicates(spark, rng):
    # Each fragment is just too short to meet the similarity threshold, so it shares most of its passage's min-hashes.
    passages = [generate_random_text(rng, 50) for _ in range(80)]
    fragments = [
        f"{' '.join(passage.split()[:43])} {generate_random_text(rng, 7)}"
        for passage in passages
    ]
    cases = [(text, text) for text in fragments + passages[:40]]
    cases += [(f"x {passage} y", "x  y") for passage in passages[:40]]
    cases += [(f"{passage} | {passage}", f"{passage} | ") for passage in passages[40:]]
    actual = (
        find_repeated_passages(
            create_documents_df(spark, enumerate(text for text, _ in cases))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in actual] == [expected for _, expected in cases]


@pytest.mark.parametrize("runs_per_block", [1024, 2])
def test_earlier_fragments_do_not_mask_near_duplicates(
    spark, rng, monkeypatch, runs_per_block
):
    monkeypatch.setattr(
        "cohort_audit.llm.passages.RUNS_PER_BLOCK", runs_per_block, raising=False
    )
    # Synthetic copies with the last word replaced. Fragments share most of their min-hashes but miss the threshold.
    passages = [generate_random_text(rng, 50).split() for _ in range(40)]
    fragments = [
        f"{' '.join(words[:size])} {generate_random_text(rng, 50 - size)}"
        for size in (43, 42, 44)
        for words in passages
    ]
    cases = [(text, text) for text in (*fragments, *map(" ".join, passages[:20]))]
    cases += [
        (f"{' '.join(words[:49])} {last_word}", f" {last_word}")
        for last_word in "123"
        for words in passages[:20]
    ]
    cases += [
        (f"{' '.join(words)} | {' '.join(words[:49])} 1", f"{' '.join(words)} |  1")
        for words in passages[20:]
    ]
    actual = (
        find_repeated_passages(
            create_documents_df(spark, enumerate(text for text, _ in cases))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        sum(
            row.kept_text != expected
            for row, (_, expected) in zip(actual, cases, strict=True)
        )
        == 0
    )


@HYPOTHESIS_SETTINGS
@given(
    TOKENS_STRATEGY,
    st.integers(1, 8),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_filter_finds_all_similar_passages(tokens, span, threshold):
    values = tokens.values
    starts = np.array(get_passage_starts(tokens, span), int)
    shingle_sets = [set(values[start : start + span]) for start in starts]
    sizes = min_set_sizes(values, starts, span)
    sizes_by_token = [sizes[(values == value) & (sizes > 0)] for value in values]
    counts = np.array(list(map(len, sizes_by_token)), int)
    min_sizes = np.array(
        [min(token_sizes, default=0) for token_sizes in sizes_by_token], int
    )
    keys, key_passage_ids = prefix_tokens(
        values, counts, min_sizes, starts, span, threshold
    )
    passage_ids = np.arange(len(starts))
    earlier_counts = np.searchsorted(starts + span, starts, "right")
    pairs = [(i, j) for i in passage_ids for j in range(earlier_counts[i])]
    similar_pairs = [
        (i, j)
        for i, j in pairs
        if len(shingle_sets[i] & shingle_sets[j])
        >= threshold * len(shingle_sets[i] | shingle_sets[j])
    ]
    assert all(
        set(keys[key_passage_ids == i]) & set(keys[key_passage_ids == j])
        for i, j in similar_pairs
    )
    assert set(
        find_earlier_matches(
            values, starts, passage_ids, earlier_counts, span, threshold
        )[0]
    ) == {i for i, _ in similar_pairs}


def test_removal_drops_emptied_rows_and_recomputes_n_chars(spark, rng):
    text = generate_random_text(rng, 60)
    rows = [
        (1, text),
        (1, text),
        (2, f" {text} "),
        (None, f"é {text}"),
        (3, None),
        (4, " "),
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", lit(-1).cast("long")
    )
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        cleaned_df,
        [(1, text, -1), (1, text, -1), (None, "é ", 2), (3, None, -1), (4, " ", -1)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_job_removes_all_exact_duplicates_and_no_dissimilar_passages(spark, small_dir):
    documents = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    exact_offsets, similar_offsets = count_duplicate_bytes_brute_force(
        list(zip(documents["doc_id"], documents["text"]))
    )
    actual = jobs.repeated_passages(spark, small_dir).collect()
    assert len(actual) == len(exact_offsets) and any(exact_offsets.values())
    for row in actual:
        removed_offsets = {
            offset for start, end in row.removed_spans for offset in range(start, end)
        }
        assert (
            exact_offsets[row.doc_id] <= removed_offsets <= similar_offsets[row.doc_id]
        )
        assert (
            len(removed_offsets)
            == row.n_removed
            == row.n_bytes - len(row.kept_text.encode())
        )
