"""Synthetic document generators and helpers for the corpus tests."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohort_audit.runtime import create_literal_df

# Column names the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "id",
    "fingerprint",
    "doc",
    "spans",
    "data",
    "kept",
    "found",
    "salt",
    "node",
    "tokens",
    "a.b`c",
)


def words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words with a negligible chance of forming duplicate shingles."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate a string of ``num_words`` space-separated random words."""
    return " ".join(words(rng, num_words, alphabet))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(rng, num_edits)
    ):
        tokens[index] = word
    return " ".join(tokens)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with multiple partitions."""
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column for each of ``INTERNAL_COLUMN_NAMES`` and ``extra_names``, with its name as its value."""
    return df.withColumns(
        {name: lit(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def assert_clashing_columns_preserved(rows: Iterable) -> None:
    """Assert that the ``INTERNAL_COLUMN_NAMES`` columns added by :func:`with_clashing_columns` are unchanged."""
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the ``documents`` and ``benchmark`` tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(query).arrow())
