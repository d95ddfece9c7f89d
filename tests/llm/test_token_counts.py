"""Test token counts against a reference Viterbi search over full texts and the Hugging Face unigram tokenizer."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from cohort_audit.llm import jobs
from cohort_audit.llm.ragged import RaggedArray
from cohort_audit.llm.token_counts import FALLBACK_PENALTY, UnigramModel, count_tokens
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    with_clashing_columns,
)


def count_tokens_reference(text, pieces):
    scores = {
        bytes([byte]): min(pieces.values()) - FALLBACK_PENALTY for byte in range(256)
    }
    scores |= {piece.encode(): score for piece, score in pieces.items()}
    data, best = text.encode(), [(0, 0)]
    for end in range(1, len(data) + 1):
        piece_starts = [start for start in range(end) if data[start:end] in scores]
        best.append(
            min(
                (best[start][0] - scores[data[start:end]], best[start][1] + 1)
                for start in piece_starts
            )
        )
    return best[-1][1]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=4),
        st.integers(-6, -1),
        min_size=1,
        max_size=15,
    ),
    st.lists(st.text("ab é€\n", max_size=25), min_size=1, max_size=6),
)
def test_trie_finds_optimal_segmentation_of_full_text(pieces, texts):
    actual = UnigramModel.of(pieces).count(RaggedArray.of_bytes(pa.array(texts)))
    assert actual.tolist() == [count_tokens_reference(text, pieces) for text in texts]


def test_counts_long_pre_tokens_with_shared_prefix(rng):
    pieces = {
        "".join(rng.choices("ab", k=rng.randint(1, 5))): -rng.randint(1, 9)
        for _ in range(30)
    }
    prefix = "".join(rng.choices("ab", k=120))
    texts = [prefix + "".join(rng.choices("ab", k=size)) for size in range(0, 150, 3)]
    actual = UnigramModel.of(pieces).count(RaggedArray.of_bytes(pa.array(texts)))
    assert actual.tolist() == [count_tokens_reference(text, pieces) for text in texts]
    assert UnigramModel.of({"aaaa": -1}).count(
        RaggedArray.of_bytes(pa.array(["a" * 200_001]))
    ) == [50_001]


def test_count_tokens_handles_edge_cases(spark):
    model = UnigramModel.of({"▁": -3, "▁a": -2, "a": -2, "b": -2, "ab": -1, "▁ab": -4})
    cases = [
        (1, None, 0),
        (2, "", 0),
        (3, "ab", 1),
        (3, "ab", 1),
        (None, "ab▁ab", 2),
        (4, "€", 4),
        (5, "  ", 3),
    ]
    cases += [(6, "ab " * 2_000_000, 2_000_001), (7, "ab" * 300_000, 300_000)]
    docs_df = with_clashing_columns(
        create_documents_df(spark, [case[:2] for case in cases]), "n_tokens"
    )
    actual = count_tokens(docs_df, model).collect()
    assert Counter((row.doc_id, row.text, row.n_tokens) for row in actual) == Counter(
        cases
    )
    assert_clashing_columns_preserved(actual)
    assert count_tokens(docs_df.limit(0), model).collect() == []


def test_job_matches_hugging_face_unigram_and_approximates_sentencepiece(
    spark, small_dir
):
    sp_processor = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )
    pieces = sp_processor.id_to_piece(list(range(len(sp_processor))))
    num_reserved = 1 + max(filter(sp_processor.is_byte, range(len(sp_processor))))
    zipf_weights = 1 / np.arange(1, len(pieces) - num_reserved + 1)
    scores = [-20.0] * num_reserved + np.log(zipf_weights / zipf_weights.sum()).tolist()
    reference_tokenizer = Tokenizer(
        models.Unigram(list(zip(pieces, scores)), unk_id=0, byte_fallback=True)
    )

    documents = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = [
        len(reference_tokenizer.encode(f" {text}".replace(" ", "▁")))
        for text in documents["text"]
    ]
    assert dict(jobs.document_token_counts(spark, small_dir).collect()) == dict(
        zip(documents["doc_id"], expected)
    )
    assert sum(expected) == pytest.approx(
        sum(map(len, sp_processor.encode(documents["text"]))), rel=0.05
    )
