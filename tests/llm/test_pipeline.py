"""Test the five-stage pipeline end to end on synthetic documents that exercise every stage."""

from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from cohort_audit.runtime import materialize, new_scratch_path, create_literal_df
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    replace_random_words,
    generate_random_text,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def item(rng, tmp_path):
    text = generate_random_text(rng, 20)
    pd.DataFrame({"item_id": [1], "text": [text]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    return text


def test_each_stage_changes_only_its_target_rows(spark, rng, item, tmp_path):
    shared_passage = generate_random_text(rng, 60)
    unique_text = generate_random_text(rng, 100)
    texts = {doc_id: generate_random_text(rng, 100) for doc_id in range(20)}
    texts |= {
        20: None,
        21: "",
        22: "1234 !!",
        23: texts[0],
        24: replace_random_words(rng, texts[1], 1),
        None: generate_random_text(rng, 30),
    }
    texts |= {
        25: f"{shared_passage} {generate_random_text(rng, 100)}",
        26: f"{unique_text} {shared_passage}",
        27: f"{generate_random_text(rng, 50_000)} {item}",
    }
    rows = [
        (*row, rng.choice(["en", None]), rng.choice(["src1", None]), None)
        for row in texts.items()
    ]
    docs_df = with_clashing_columns(
        create_literal_df(spark, [*rows, rows[5]], DOCUMENTS_SCHEMA)
    )

    *filter_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    expected = [*texts.items(), (5, texts[5])]
    expected_changes = [
        ([20, 21, 22], []),
        ([5, 23, 24], []),
        ([26], [(26, f"{unique_text} ")]),
        ([27], []),
    ]
    for (_, stage), (removed_ids, added_rows) in zip(
        filter_stages, expected_changes, strict=True
    ):
        result_df = materialize(stage(spark, docs_df, str(tmp_path)))
        for doc_id in removed_ids:
            expected.remove((doc_id, texts[doc_id]))
        expected += added_rows
        assert result_df.dtypes == docs_df.dtypes
        assert sorted((row[:2] for row in result_df.collect()), key=str) == sorted(
            expected, key=str
        )
        docs_df = result_df

    mixture_rows = mixing_stage(spark, docs_df, str(tmp_path)).collect()
    assert {row[:2] for row in mixture_rows} < set(expected) and max(
        row.epoch for row in mixture_rows
    ) > 0
    assert_clashing_columns_preserved(mixture_rows)


def test_empty_input_returns_empty_mixture_and_cleans_up_intermediate_outputs(
    spark, item, tmp_path
):
    create_literal_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scratch_dir = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent
    existing_paths = set(scratch_dir.glob("*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1
