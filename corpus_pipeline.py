"""Build a training mixture from raw documents in five stages, materializing each stage's output for the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_audit.llm.contamination import drop_contaminated
from cohort_audit.llm.jobs import TRAINING_MIXTURE
from cohort_audit.llm.language import fit_language_model, filter_by_language_score
from cohort_audit.llm.mixing import sample_mixture
from cohort_audit.llm.near_duplicates import drop_near_duplicates
from cohort_audit.llm.passages import remove_repeated_passages
from cohort_audit.runtime import materialize_result
from cohort_audit.sources.tables import load_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents. Drop texts with no letters or a low language score."""
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, linked by five-word shingle similarity of at least 0.8."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate passages of at least 50 words, keeping the first occurrence."""
    return remove_repeated_passages(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the training mixture: one row per document and ``epoch``, with its ``domain`` and ``n_tokens``."""
    return sample_mixture(docs, TRAINING_MIXTURE)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each output is written to shared storage as Parquet and deleted once the next is written. See each operator for
    its handling of nulls, duplicates and column name collisions. Empty input produces an empty mixture.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return load_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
