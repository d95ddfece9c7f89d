"""Test benchmark contamination detection against brute-force containment of every item in every document."""

import re
from collections import Counter

import pytest

from cohort_audit.llm import jobs
from cohort_audit.llm.contamination import drop_contaminated, find_contamination
from cohort_audit.llm.statements import BENCHMARK_CONTAMINATION_SQL
from cohort_audit.runtime import create_literal_df
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    replace_random_words,
    generate_random_text,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(text, width):
    words = re.findall("[a-z]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force_contamination(text, items):
    doc_shingles = {width: shingles(text, width) for width in (3, 4, 5)}
    containment = {
        item_id: len(item_shingles & doc_shingles[width]) / len(item_shingles)
        for item_id, width, item_shingles in items
    }
    matches = {item_id: score for item_id, score in containment.items() if score >= 0.8}
    return bool(matches), sorted(matches), max(matches.values(), default=0.0)


@pytest.mark.parametrize("block_bytes", [1 << 20, 4_000])
def test_detects_items_of_any_length_at_any_position(
    spark, as_on_a_cluster, rng, block_bytes
):
    items = list(
        enumerate(
            generate_random_text(rng, size)
            for size in (3, 4, 5, 6, 9, 14, 20, 21, 36, 37, 54, 69, 300)
        )
    )
    texts = [
        None,
        "",
        generate_random_text(rng, 500),
        f"{generate_random_text(rng, 120_000)} {items[5][1]}",
        f"{items[0][1]}. {items[9][1]}",
    ]
    for _, item in items:
        tokens = item.split()
        truncated = (
            " ".join(tokens[: len(tokens) * percent // 100])
            for percent in (90, 82, 78, 50)
        )
        split_item = " ".join(
            [
                *tokens[: len(tokens) // 2],
                generate_random_text(rng, 400),
                *tokens[len(tokens) // 2 :],
            ]
        )
        for variant in (
            item,
            f'"{item.upper()}!"',
            item.replace(" ", ",\n"),
            replace_random_words(rng, item, 1),
            split_item,
            *truncated,
        ):
            texts.append(
                f"{generate_random_text(rng, rng.randrange(200))} {variant} {generate_random_text(rng, rng.randrange(3))}"
            )
    rows = [
        *enumerate(texts),
        (4, texts[4]),
        (2, texts[4]),
        (None, texts[4]),
        (None, texts[2]),
    ]

    docs = with_clashing_columns(create_documents_df(spark, rows), "containment")
    benchmark = create_literal_df(
        spark,
        [*items, items[0], (50, None), (51, ""), (52, texts[2].split()[0])],
        ITEMS_SCHEMA,
    )
    actual = find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
    shingled_items = [
        (item_id, width := min(len(item.split()), 5), shingles(item, width))
        for item_id, item in items
    ]
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert all(
        (row.contaminated, row.item_ids, row.containment)
        == brute_force_contamination(row.text, shingled_items)
        for row in actual
    )
    assert_clashing_columns_preserved(actual)


def test_document_scans_do_not_grow_with_benchmark_block_count(spark, rng):
    items = list(enumerate(generate_random_text(rng, 20) for _ in range(60)))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = create_documents_df(
        spark,
        [
            (i, f"{generate_random_text(rng, 30)} {item} {items[i + 30][1]}")
            for i, item in items[:30]
        ],
    )
    benchmark = create_literal_df(spark, items, ITEMS_SCHEMA)
    actual = find_contamination(
        docs.mapInArrow(count_rows, docs.schema), benchmark, block_bytes=3_000
    ).collect()
    assert {row.doc_id: row.item_ids for row in actual} == {
        i: [i, i + 30] for i in range(30)
    }
    # Two scans for the search and one to join the matches back to the documents.
    assert rows_read.value / 30 <= 3


def test_drop_contaminated_preserves_clean_rows(spark, rng):
    item = generate_random_text(rng, 20)
    clean_rows = [(1, "clean"), (1, "clean"), (None, None)]
    docs = create_documents_df(spark, [*clean_rows, (1, item), (None, f"see {item}")])
    assert_rows_equal(
        drop_contaminated(docs, create_literal_df(spark, [(None, item)], ITEMS_SCHEMA)),
        clean_rows,
    )
    assert (
        drop_contaminated(docs, create_literal_df(spark, [], ITEMS_SCHEMA)).count() == 5
    )
    assert (
        drop_contaminated(
            docs.limit(0), create_literal_df(spark, [(1, item)], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(BENCHMARK_CONTAMINATION_SQL, medium_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_rows_equal(jobs.benchmark_contamination(spark, medium_dir), expected)
