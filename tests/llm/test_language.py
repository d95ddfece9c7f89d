"""Test the string kernel against its definition and language identification on held-out texts."""

import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohort_audit.llm import jobs, language
from cohort_audit.llm.language import (
    Landmarks,
    fit_language_model,
    extract_ngram_sets,
    identify_languages,
    filter_by_language_score,
)
from cohort_audit.runtime import create_literal_df
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import to_pandas

# Synthetic languages, two of which share most of their letters.
ALPHABETS = {"one": "aeioukst", "two": "aeiouksr", "three": "абвгде"}


@pytest.fixture
def labelled(spark, rng):
    rows = [
        (lang, generate_random_text(rng, 40, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for _ in range(30)
    ]
    rows += [rows[0]] * 100 + [
        (None, "unlabelled"),
        ("digits", "12 34"),
        ("nothing", None),
    ]
    return create_literal_df(spark, rows, "lang string, text string")


def get_char_ngrams(text):
    padded = "   " + re.sub(r"[\0-`{-\x7f]+", " ", text.lower()).strip(" ") + "    "
    return {
        padded[i : i + size]
        for size in range(1, 5)
        for i in range(len(padded) - size + 1)
    }


def test_kernel_counts_shared_ngrams_of_all_lengths(monkeypatch):
    monkeypatch.setattr(language, "STRIP_CELLS", 200)
    texts = ["The cat, the hat.", "  THE   bat", "Éa ñu 12 ñu", "a"]
    ngram_sets = extract_ngram_sets(pa.array([text.encode() for text in texts]))
    expected = [
        [
            len(get_char_ngrams(a) & get_char_ngrams(b))
            / math.sqrt(len(get_char_ngrams(a)) * len(get_char_ngrams(b)))
            for b in texts
        ]
        for a in texts
    ]
    np.testing.assert_allclose(Landmarks.of(ngram_sets).kernels(ngram_sets), expected)


def test_classifies_full_text_and_marks_texts_without_letters_undetermined(
    spark, labelled, rng
):
    model = fit_language_model(labelled, texts_per_language=20, landmarks=30)
    cases = [
        (lang, generate_random_text(rng, 25, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for _ in range(20)
    ]
    cases += [
        ("one", generate_random_text(rng, 20, ALPHABETS["one"]).upper()),
        cases[0],
    ]
    cases += [("und", None), ("und", ""), ("und", "1 + €2")]
    cases.append(
        ("three", "kas " * 300_000 + generate_random_text(rng, 200, ALPHABETS["three"]))
    )
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
        ),
        "Score",
    )

    actual = identify_languages(docs_df, model).orderBy("doc_id").collect()
    assert model.languages == sorted(ALPHABETS)
    assert [row.lang_pred for row in actual] == [lang for lang, _ in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in actual
    )
    assert_clashing_columns_preserved(actual)
    filtered_df = filter_by_language_score(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns and filtered_df.count() == len(cases) - 3
    )


def test_model_is_independent_of_partitioning(labelled):
    model, repartitioned_model = (
        fit_language_model(df, texts_per_language=20)
        for df in (labelled, labelled.repartition(5))
    )
    np.testing.assert_allclose(model.weights, repartitioned_model.weights, atol=1e-9)


def test_model_without_labels_only_rejects_texts_without_letters(spark, labelled):
    model = fit_language_model(labelled.limit(0))
    docs_df = create_documents_df(spark, [(1, "word"), (2, "42"), (None, None)])
    assert {row[2:] for row in identify_languages(docs_df, model).collect()} == {
        ("und", 0.0)
    }
    assert filter_by_language_score(docs_df, model).collect() == [(1, "word")]
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs_pdf = pq.read_table(f"{medium_dir}/documents.parquet").to_pandas()
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs_pdf.doc_id]
    )
    docs_pdf.assign(lang=docs_pdf.lang.mask(held_out, "leaked")).to_parquet(
        tmp_path / "documents.parquet"
    )
    result_pdf = docs_pdf.merge(
        to_pandas(jobs.document_languages(spark, str(tmp_path)))
    )
    assert list(result_pdf.held_out) == list(held_out) and "leaked" not in set(
        result_pdf.lang_pred
    )
    assert (result_pdf.lang_pred == result_pdf.lang)[
        held_out
    ].mean() >= 0.99 and result_pdf.score.between(0, 1).all()
