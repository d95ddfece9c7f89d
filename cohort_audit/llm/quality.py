"""Score document quality with a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from cohort_audit.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    chunk_counts,
    split_into_chunks,
    train,
)
from cohort_audit.llm.documents import (
    map_texts,
    pack_documents,
    text_bytes,
    make_text_udf,
    unpack_documents,
)
from cohort_audit.llm.ragged import RaggedArray, find_sorted, concat_ranges
from cohort_audit.runtime import materialize, scratch


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_documents: int = 8000,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier to predict the 0/1 column ``label`` of ``labels`` from document text, joined on ``doc_id``.

    Training runs on the driver, on a seeded sample of at most ``max_documents``. Each step samples from all chunks of
    their texts, and only the sampled chunks are collected: under 60 MB with the defaults, regardless of text length.

    Other label values, null ids and duplicate rows are ignored; a document with both labels is an example of each
    class. With no training examples, the network scores every text 0.5.
    """
    valid_labels = (
        labels.filter(col(label).isin(0, 1))
        .select("doc_id", col(label).cast("int").alias("label"))
        .distinct()
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "semi"
    ).withColumn("draw", xxhash64("doc_id", lit(seed)))
    sampled_labels = matched_labels.orderBy("draw", "label").limit(max_documents)
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = texts.select(
        "draw", "label", xxhash64("text").alias("fingerprint"), "text"
    ).distinct()
    with scratch(docs.sparkSession):
        training_data = materialize(
            examples.withColumn("example", xxhash64("draw", "label", "fingerprint"))
        )
        metadata = training_data.withColumn("length", length("text")).drop("text")
        sample = (
            metadata.orderBy("draw", "label", "fingerprint")
            .limit(max_documents)
            .toArrow()
        )
        sizes = chunk_counts(sample["length"].to_numpy().astype(np.int64))
        fetch = partial(
            _fetch_chunks, training_data, sample["example"].to_numpy(), sizes
        )
        return train(sizes, sample["label"].to_numpy(), fetch, steps, seed)


def _fetch_chunks(
    texts: DataFrame, examples: np.ndarray, sizes: np.ndarray, needed: np.ndarray
) -> np.ndarray:
    """Collect the chunks at the ``needed`` indices, numbered across ``examples`` with ``sizes`` chunks each."""
    order = np.argsort(examples)
    offsets = np.cumsum(sizes) - sizes

    def extract_chunks(batch: pa.RecordBatch) -> list:
        lookup_indices = find_sorted(examples[order], batch["example"].to_numpy())
        example_indices = order[lookup_indices[lookup_indices >= 0]]
        chunks = split_into_chunks(
            RaggedArray.of_bytes(batch["text"].filter(lookup_indices >= 0)),
            sizes[example_indices],
        )
        chunk_indices = concat_ranges(offsets[example_indices], sizes[example_indices])
        is_needed = find_sorted(needed, chunk_indices) >= 0
        return [
            chunk_indices[is_needed],
            [chunk.tobytes() for chunk in chunks.values[is_needed]],
        ]

    chunk_table = (
        map_texts(texts, extract_chunks, "number long, chunk binary")
        .toArrow()
        .sort_by("number")
    )
    return (
        RaggedArray.of_bytes(chunk_table["chunk"].combine_chunks())
        .values.view(np.uint16)
        .reshape(-1, CHUNK_BYTES)
    )


def score_quality(
    docs: DataFrame, model: ByteNetwork, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when ``score >= threshold``.

    Existing columns with those names are replaced. The model's only input is the full, untruncated ``text``. Null
    text is scored as an empty string.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(model.probabilities(RaggedArray.of_bytes(texts))),
        "double",
    )
    scored = pack_documents(docs, score_udf(text_bytes()).alias("score"))
    return unpack_documents(
        scored, score=col("score"), predicted=(col("score") >= threshold).cast("int")
    )
