"""Test word hashing and the grouping helpers against plain Python references."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from cohort_audit.llm.grouping import connected_components, with_group_aggregate
from cohort_audit.llm.ragged import RaggedArray
from cohort_audit.llm.shingles import HashedWords
from cohort_audit.runtime import materialize, create_literal_df
from tests.support import session_settings

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé\0 \x1c \t\n\x0b\x0c\r", max_size=40), max_size=6
)


def get_shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_hashed_shingle_overlaps_match_reference(texts, width):
    hashed_sets = HashedWords.of(
        RaggedArray.of_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    ).shingle_sets(width)
    reference_sets = [get_shingle_set(text, width) for text in texts]
    assert hashed_sets.lengths.tolist() == list(map(len, reference_sets))
    for i in range(len(texts)):
        for j in range(i):
            assert len(set(hashed_sets[i]) & set(hashed_sets[j])) == len(
                reference_sets[i] & reference_sets[j]
            )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)] + [
        "a" * size for size in range(1, 101)
    ]
    assert len(
        set(HashedWords.of(RaggedArray.of_bytes(pa.array(variants))).hashes.values)
    ) == len(variants)


def test_group_aggregate_is_joined_to_every_row_without_partition_skew(
    spark, as_on_a_cluster
):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    skewed_df = materialize(spark.range(30_000).select(skewed_key.alias("key"), "id"))
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        joined_df = with_group_aggregate(
            skewed_df, "key", F.max("id").alias("last")
        ).withColumn("task", spark_partition_id())
        result_pdf = joined_df.toArrow().to_pandas()
    assert sorted(result_pdf.id) == list(range(30_000))
    assert (result_pdf["last"] == result_pdf.groupby("key").id.transform("max")).all()
    assert result_pdf.task.value_counts(normalize=True).max() < 0.15


def test_connected_components_on_shuffled_chain_star_and_cycle(spark, rng):
    chain = rng.sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 900)),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (7, 7),
    ]
    actual = dict(
        connected_components(
            create_literal_df(spark, edges, "a long, b long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        range(501, 901), 500
    ) | {2: 1, 3: 1}
