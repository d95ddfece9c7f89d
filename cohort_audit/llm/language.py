"""Identify languages with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts share,
normalised to 1 for identical texts. The Nyström method approximates the full kernel matrix using kernel values against
a few *landmark* texts. A one-vs-rest ridge regression is then fitted for each language with 0/1 targets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, xxhash64

from cohort_audit.llm.documents import (
    map_batches,
    map_texts,
    pack_documents,
    text_bytes,
    make_text_udf,
    iter_text_batches,
    unpack_documents,
)
from cohort_audit.llm.ragged import RaggedArray, distinct
from cohort_audit.llm.shingles import odd_multipliers
from cohort_audit.runtime import materialize, scratch

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# N-grams are hashed to this many bits, which bounds the model size.
NGRAM_HASH_BITS = 20
MAX_LANGUAGES = 1024
MIN_LANDMARKS_PER_LANGUAGE = 2
TRAINING_TASKS = 16
# Presence matrices are built and multiplied in row chunks of at most this many cells.
STRIP_CELLS = 1 << 22


def extract_ngram_sets(texts: pa.Array) -> RaggedArray:
    """Return the sorted, distinct n-gram hashes of each text. Texts with no letters get an empty set.

    Texts are lower-cased, and each run of non-letter ASCII characters is collapsed to one space.
    """
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    lowercased = [
        (text or b"").decode(errors="replace").lower() for text in texts.to_pylist()
    ]
    padded = [
        f"{padding}{text} {padding}" if any(map(str.isalpha, text)) else ""
        for text in lowercased
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    characters = RaggedArray.of_lengths(
        code_points, np.fromiter(map(len, padded), np.int64)
    )

    is_separator = (code_points < 128) & (
        (code_points < ord("a")) | (code_points > ord("z"))
    )
    keep_mask = ~(is_separator & np.roll(is_separator, 1))
    # Preserve the padding so that no n-gram includes letters from the next text.
    boundaries = np.unique(characters.offsets)
    for offset in range(len(padding)):
        keep_mask[boundaries[:-1] + offset] = keep_mask[boundaries[1:] - 1 - offset] = (
            True
        )
    symbols = (
        np.append(
            (code_points * ~is_separator)[keep_mask], np.zeros(len(padding), np.uint32)
        )
        + 1
    )

    row_bounds = (np.arange(len(texts) + 1) << NGRAM_HASH_BITS).astype(
        np.min_scalar_type((len(texts) + 1) << NGRAM_HASH_BITS)
    )
    row_prefixes = np.repeat(row_bounds[:-1], characters.lengths)[keep_mask]
    hashes = np.zeros(len(row_prefixes), np.uint32)
    keys = []
    for offset, multiplier in enumerate(
        odd_multipliers(MAX_NGRAM_LENGTH).astype(np.uint32)
    ):
        hashes += symbols[offset : offset + len(row_prefixes)] * multiplier
        keys.append(row_prefixes | hashes >> (32 - NGRAM_HASH_BITS))
    unique_keys = distinct(np.concatenate(keys))
    return RaggedArray(
        (unique_keys & (1 << NGRAM_HASH_BITS) - 1).astype(np.int32),
        np.searchsorted(unique_keys, row_bounds),
    )


def project_ngram_sets(
    ngram_sets: RaggedArray, vocabulary: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the sets' L2-normalised presence vectors by ``matrix``, which has one row per ``vocabulary`` n-gram."""
    is_used = np.zeros(1 << NGRAM_HASH_BITS, bool)
    is_used[ngram_sets.values] = True
    active_indices = np.flatnonzero(is_used[vocabulary])
    # Out-of-vocabulary n-grams map to an extra last column, which is excluded from the product.
    hash_to_column = np.full(1 << NGRAM_HASH_BITS, len(active_indices), np.int32)
    hash_to_column[vocabulary[active_indices]] = np.arange(len(active_indices))
    active_matrix = matrix[active_indices].astype(np.float64)
    num_columns = len(active_indices) + 1
    flat_indices = ngram_sets.rows * num_columns + hash_to_column[ngram_sets.values]

    product = np.empty((len(ngram_sets), matrix.shape[1]))
    chunk_rows = max(STRIP_CELLS // num_columns, 1)
    for start in range(0, len(ngram_sets), chunk_rows):
        end = min(start + chunk_rows, len(ngram_sets))
        chunk = np.zeros((end - start, num_columns))
        chunk.ravel()[
            flat_indices[ngram_sets.offsets[start] : ngram_sets.offsets[end]]
            - start * num_columns
        ] = 1
        product[start:end] = chunk[:, :-1] @ active_matrix
    return product / np.sqrt(np.maximum(ngram_sets.lengths, 1))[:, None]


@dataclass(frozen=True)
class Landmarks:
    """Landmark texts, stored as an n-gram ``vocabulary``, a presence matrix (``present``) and their L2 ``norms``."""

    vocabulary: np.ndarray
    present: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ngram_sets: RaggedArray) -> Landmarks:
        """Build landmarks from non-empty n-gram sets."""
        vocabulary = distinct(ngram_sets.values)
        present = np.zeros((len(vocabulary), len(ngram_sets)), bool)
        present[np.searchsorted(vocabulary, ngram_sets.values), ngram_sets.rows] = True
        return cls(vocabulary, present, np.sqrt(ngram_sets.lengths))

    def kernels(self, ngram_sets: RaggedArray) -> np.ndarray:
        """Compute the kernel matrix between ``ngram_sets`` and the landmarks."""
        return (
            project_ngram_sets(ngram_sets, self.vocabulary, self.present) / self.norms
        )


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest ridge regressions for all ``languages``.

    ``weights`` is the landmarks' presence matrix times their coefficients. Precomputing it means that scoring a
    batch of texts takes one matrix multiplication, regardless of the number of landmarks.
    """

    languages: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text, given as bytes."""
        ngram_sets = extract_ngram_sets(texts)
        labels = np.full(len(ngram_sets), UNDETERMINED, object)
        scores = np.zeros(len(ngram_sets))
        if self.languages:
            has_letters = ngram_sets.lengths > 0
            raw_scores = project_ngram_sets(ngram_sets, self.vocabulary, self.weights)[
                has_letters
            ]
            clipped_scores = np.maximum(raw_scores, 1e-9)
            labels[has_letters] = np.array(self.languages, object)[
                raw_scores.argmax(axis=1)
            ]
            scores[has_letters] = clipped_scores.max(axis=1) / clipped_scores.sum(
                axis=1
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 2000,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring duplicates and rows with a null ``lang`` or no letters.

    About ``texts_per_language`` full texts are sampled per language by text hash. The normal equations are aggregated
    on the executors, so only those and the ``landmarks`` are collected. If no rows are usable, the model has no
    languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    with scratch(labelled_df.sparkSession):
        sample_df = materialize(_sample_per_language(labelled_df, texts_per_language))
        languages = sorted(
            row.lang for row in sample_df.select("lang").distinct().collect()
        )
        if not languages:
            return LanguageModel([], np.zeros(0, np.int32), np.zeros((0, 0)))
        landmark_sets = _landmark_sets(
            sample_df,
            max(math.ceil(landmarks / len(languages)), MIN_LANDMARKS_PER_LANGUAGE),
        )
        basis = Landmarks.of(landmark_sets)
        gram_matrix, rhs = np.hsplit(
            _normal_equations(sample_df, basis, languages), [len(landmark_sets)]
        )

    # Whitening by the landmark kernel matrix gives the Nyström features, where the standard ridge penalty applies.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.kernels(landmark_sets))
    is_nonzero = eigenvalues > 1e-8
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    solution = np.linalg.solve(
        whitening.T @ gram_matrix @ whitening + ridge * np.eye(whitening.shape[1]),
        whitening.T @ rhs,
    )
    weights = np.zeros((len(basis.vocabulary), len(languages)))
    for present, coefficients in zip(
        basis.present.T, whitening @ solution / basis.norms[:, None]
    ):
        weights[present] += coefficients
    return LanguageModel(languages, basis.vocabulary, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns. Predictions use the full ``text`` and no other column.

    The score is the top language's share of all positive regression outputs, with ties broken by sort order. Null
    texts and texts with no letters get ``und`` with a score of 0, as do all texts if the model has no languages.
    """
    return unpack_documents(
        _predict_languages(docs, model),
        lang_pred=col("found.lang_pred"),
        score=col("found.score"),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows classified as one of the model's languages with a score of at least ``min_score``.

    If the model has no languages, only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = col("found")
    return unpack_documents(
        _predict_languages(docs, model).filter(
            (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
        )
    )


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    predict_udf = make_text_udf(model.predict, "lang_pred string, score double")
    return pack_documents(docs, predict_udf(text_bytes()).alias("found"))


def _sample_per_language(labelled_df: DataFrame, texts_per_language: int) -> DataFrame:
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_hash = xxhash64("text").alias("draw")
    hashed_df = valid_df.select(
        col("lang").cast("string").alias("lang"), text_bytes().alias("text"), text_hash
    )
    counts_df = materialize(
        hashed_df.groupBy("lang").agg(count_distinct("draw").alias("texts"))
    )
    if counts_df.count() > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )
    uniform = col("draw") / 2.0**64 + 0.5
    return (
        hashed_df.join(broadcast(counts_df), "lang")
        .filter(uniform * col("texts") <= texts_per_language)
        .distinct()
    )


def _landmark_sets(sample_df: DataFrame, landmarks_per_language: int) -> RaggedArray:
    def extract_ngrams(batch: pa.RecordBatch) -> list:
        ngram_sets = extract_ngram_sets(batch["text"])
        return [
            batch["draw"],
            pa.ListArray.from_arrays(ngram_sets.offsets, ngram_sets.values),
        ]

    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    landmarks_df = sample_df.withColumn("turn", row_number).filter(
        col("turn") <= landmarks_per_language
    )
    ngrams = (
        map_texts(landmarks_df, extract_ngrams, "draw long, grams array<int>")
        .toArrow()
        .sort_by("draw")["grams"]
        .combine_chunks()
    )
    lengths = ngrams.value_lengths().to_numpy()
    return RaggedArray.of_lengths(ngrams.flatten().to_numpy(), lengths[lengths > 0])


def _normal_equations(
    sample_df: DataFrame, basis: Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute ``[K'K | K'Y]``, where ``K`` is the text-to-landmark kernel matrix and ``Y`` holds the one-hot targets."""
    shape = (len(basis.norms), len(basis.norms) + len(languages))

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sums = np.zeros(shape)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_batches(batch["text"])
        ):
            kernels = basis.kernels(extract_ngram_sets(chunk["text"]))
            targets = np.array(chunk["lang"].to_pylist(), object)[:, None] == np.array(
                languages, object
            )
            sums += kernels.T @ np.hstack([kernels, targets])
        yield [np.arange(sums.size), sums.ravel()]

    repartitioned_df = sample_df.repartition(TRAINING_TASKS)
    cells_df = (
        map_batches(repartitioned_df, accumulate, "cell int, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return cells_df.toArrow().sort_by("cell")["value"].to_numpy().reshape(shape)
