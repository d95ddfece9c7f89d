"""Jobs that run each operator with its production settings on a full input table from a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, transform

from cohort_audit.llm.contamination import find_contamination
from cohort_audit.llm.documents import text_bytes
from cohort_audit.llm.exact_repeats import remove_repeated_substrings
from cohort_audit.llm.language import fit_language_model, identify_languages
from cohort_audit.llm.mixing import MixtureConfig, sample_mixture
from cohort_audit.llm.near_duplicates import find_near_duplicate_groups
from cohort_audit.llm.neighbours import find_nearest_neighbours
from cohort_audit.llm.passages import find_repeated_passages
from cohort_audit.llm.quality import fit_quality_model, score_quality
from cohort_audit.llm.token_counts import UnigramModel, count_tokens
from cohort_audit.sources.tables import load_table

VOCABULARY_FILE = "piece_bpe_32k.model"
# Source numbers that belong to each domain.
SOURCES_BY_DOMAIN = {
    "web": range(0, 8),
    "news": range(8, 13),
    "books": range(13, 17),
    "science": range(17, 20),
}
# The token budget equals the corpus size, with small domains and languages upweighted relative to the corpus.
TRAINING_MIXTURE = MixtureConfig(
    domains={
        f"src{number}": domain
        for domain, numbers in SOURCES_BY_DOMAIN.items()
        for number in numbers
    },
    weights={
        "domain": {"web": 4, "news": 2, "books": 2, "science": 2},
        "lang": {"en": 4, "de": 2, "fr": 2, "es": 2},
        "source": {"src0": 3},
    },
    max_epochs=3,
)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, searching all embeddings."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the documents are ``held_out`` from training for evaluation."""
    docs = _load_texts(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_quality_model(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal stats and a digest of the remaining bytes."""
    deduplicated = remove_repeated_substrings(_load_texts(spark, data_dir), length=200)
    return deduplicated.select(
        "doc_id", *_removal_stats(), sha2("kept_bytes", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier passages (50+ words) and return the removed spans and remaining text."""
    deduplicated = find_repeated_passages(_load_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", *_removal_stats(), "removed_spans", "kept_text"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        _load_texts(spark, data_dir), shingle_words=2, threshold=0.8
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents according to ``TRAINING_MIXTURE``, with one row per document and sampled epoch."""
    return sample_mixture(load_table(spark, data_dir, "documents"), TRAINING_MIXTURE)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    flagged = find_contamination(
        _load_texts(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return flagged.drop("text")


def document_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the tokens in each document. The vocabulary defaults to ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``."""
    model = UnigramModel.load(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return count_tokens(_load_texts(spark, data_dir), model).drop("text")


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Rows with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _removal_stats() -> list[Column]:
    span_sizes = transform("removed_spans", lambda span: span["end"] - span["start"])
    removed_bytes = aggregate(
        span_sizes, lit(0).cast("long"), lambda total, size: total + size
    )
    return [
        length(text_bytes()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
    ]
