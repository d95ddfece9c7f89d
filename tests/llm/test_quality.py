"""Test the quality model's gradients against finite differences and its scores on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohort_audit.llm import jobs
from cohort_audit.llm.byte_network import (
    FILTER_WIDTH,
    PADDING_TOKEN,
    ByteNetwork,
    chunk_counts,
    split_into_chunks,
)
from cohort_audit.llm.quality import fit_quality_model, score_quality
from cohort_audit.llm.ragged import RaggedArray
from cohort_audit.runtime import create_literal_df
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import auc, to_pandas

LABELS_SCHEMA = "doc_id bigint, quality int"


def get_all_chunks(texts):
    return split_into_chunks(texts, chunk_counts(texts.lengths))


def get_ngrams(values):
    return {
        tuple(values[i : i + FILTER_WIDTH])
        for i in range(len(values) - FILTER_WIDTH + 1)
    }


@pytest.mark.parametrize("size", [0, 7, 256, 257, 496, 497, 10_001])
def test_chunks_cover_all_byte_ngrams(rng, size):
    data = rng.randbytes(size)
    chunks = get_all_chunks(
        RaggedArray.of_bytes(pa.array([b"before", data, b"after"]))
    )[1]
    assert set().union(
        *(get_ngrams(chunk[chunk != PADDING_TOKEN].tolist()) for chunk in chunks)
    ) == get_ngrams(list(data))


def test_gradient_matches_finite_differences(rng):
    np_rng = np.random.default_rng(1)
    network = ByteNetwork(
        *(
            0.3 * np_rng.standard_normal(param.shape)
            for param in ByteNetwork.untrained(np_rng)
        )
    )
    texts = RaggedArray.of_bytes(
        pa.array([rng.randbytes(size) for size in (700, 300, 40)])
    )
    labels = np.array([1, 0, 1])
    weights = np.array([1.0, 2.0, 0.5])

    def compute_loss(param_name, delta):
        probs = network._replace(
            **{param_name: getattr(network, param_name) + delta}
        ).probabilities(texts)
        return -(weights * np.log(np.where(labels, probs, 1 - probs))).sum()

    for param_name, gradient in (
        network.gradient(get_all_chunks(texts), labels, weights)._asdict().items()
    ):
        step = 1e-7 * np_rng.standard_normal(gradient.shape)
        assert (gradient * step).sum() == pytest.approx(
            (compute_loss(param_name, step) - compute_loss(param_name, -step)) / 2,
            rel=1e-4,
        )


def test_trained_model_detects_noise_at_end_of_long_text(spark, rng):
    # Synthetic noise: symbols after every word.
    texts = [
        generate_random_text(rng, 60).replace(" ", "### " if doc_id % 3 == 0 else " ")
        for doc_id in range(120)
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (1, texts[1]), (None, "no id"), (200, None)]
    )
    labels = [
        *((doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)),
        (1, 1),
        (91, None),
        (92, 7),
        (None, 0),
        (999, 0),
    ]
    model = fit_quality_model(
        docs_df,
        create_literal_df(spark, labels, LABELS_SCHEMA),
        max_documents=80,
        steps=80,
    )

    clean_text = generate_random_text(rng, 40_000)
    cases = [
        *enumerate(texts[90:]),
        (31, clean_text),
        (33, clean_text + texts[0] * 2_000),
        (None, None),
        (None, ""),
    ]
    actual = score_quality(
        with_clashing_columns(create_documents_df(spark, cases), "predicted"), model
    ).collect()
    assert all(
        row.predicted == (row.doc_id % 3 > 0)
        for row in actual
        if row.doc_id is not None
    )
    empty_text_scores = [row.score for row in actual if row.doc_id is None]
    assert (
        empty_text_scores[0] == pytest.approx(empty_text_scores[1])
        and 0 <= empty_text_scores[0] <= 1
    )
    assert_clashing_columns_preserved(actual)


def test_model_learns_noise_from_any_part_of_long_text(spark, rng):
    # Synthetic noise that leaves twelve evenly spaced spans of each low-quality text clean.
    def generate_text(is_clean):
        clean_text = generate_random_text(rng, 4_000)[: 11 * 2_000 + 256]
        return "".join(
            char if is_clean or i % 2_000 < 256 or i % 4 else "#"
            for i, char in enumerate(clean_text)
        )

    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id % 2)) for doc_id in range(60)]
    )
    model = fit_quality_model(
        docs_df,
        create_literal_df(
            spark, [(doc_id, doc_id % 2) for doc_id in range(40)], LABELS_SCHEMA
        ),
        steps=80,
    )
    actual = score_quality(docs_df.where("doc_id >= 40"), model).collect()
    assert (
        len(actual) == 20
        and sum(abs(row.score - row.doc_id % 2) > 0.2 for row in actual) == 0
    )


def test_model_without_training_data_scores_one_half(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(
        create_documents_df(spark, [(1, "text")]), model
    ).collect() == [(1, "text", 0.5, 1)]
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_pdf = pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels_pdf.doc_id]
    )
    labels_pdf.assign(
        quality=labels_pdf.quality.mask(held_out, 1 - labels_pdf.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    scored_pdf = to_pandas(jobs.document_quality(spark, str(tmp_path)))
    result_pdf = labels_pdf.merge(scored_pdf)
    assert (
        len(scored_pdf) == pq.read_metadata(f"{medium_dir}/documents.parquet").num_rows
    )
    assert (
        list(result_pdf.held_out) == list(held_out)
        and (scored_pdf.predicted == (scored_pdf.score >= 0.5)).all()
    )
    assert (result_pdf.predicted == result_pdf.quality)[held_out].mean() >= 0.95
    assert auc(result_pdf.score[held_out], result_pdf.quality[held_out]) >= 0.98
