"""Test token budgets against hand-computed values and a recursive reference, and test mixture sampling."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import create_map, length

from cohort_audit.llm import jobs
from cohort_audit.llm.mixing import (
    LEVELS,
    MixtureConfig,
    allocate_leaf_budgets,
    sample_mixture,
    word_count,
)
from cohort_audit.runtime import create_literal_df
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    generate_random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, to_pandas

LEAVES_SCHEMA = "domain string, lang string, source string, tokens bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def collect_budgets(spark, leaves, config):
    rows = allocate_leaf_budgets(
        create_literal_df(spark, leaves, LEAVES_SCHEMA), config
    ).collect()
    return {(row.domain, row.lang, row.source): row.budget for row in rows}


def compute_reference_budgets(capacities, total_budget, config, depth=0):
    if depth == len(LEVELS):
        return dict.fromkeys(capacities, total_budget)
    children = {
        path[depth]: {
            p: capacity for p, capacity in capacities.items() if p[depth] == path[depth]
        }
        for path in capacities
    }
    weights = {name: config.weights[LEVELS[depth]].get(name, 1) for name in children}
    allocations = {}
    for name in sorted(
        children, key=lambda name: sum(children[name].values()) / weights[name]
    ):
        fair_share = (
            (total_budget - sum(allocations.values()))
            * weights[name]
            / sum(weights[n] for n in children if n not in allocations)
        )
        allocations[name] = min(fair_share, sum(children[name].values()))
    subtree_budgets = (
        compute_reference_budgets(
            child_capacities, allocations[name], config, depth + 1
        )
        for name, child_capacities in children.items()
    )
    return {
        path: budget for subtree in subtree_budgets for path, budget in subtree.items()
    }


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    leaves = [
        ("web", "en", "small", 50),
        ("web", "en", "large", 9_000),
        ("web", "de", "large", 9_000),
        ("books", "en", "shelf", 9_000),
        ("books", "de", "shelf", 25),
        ("books", "en", "banned", 9_000),
        ("law", None, None, 100),
    ]
    weights = {"domain": {"web": 2}, "lang": {"en": 3}, "source": {"banned": 0}}
    # Law can fill only 200 of its 800 tokens. Web and books split the other 3,000 at 2:1, then by language at 3:1.
    assert collect_budgets(
        spark, leaves, MixtureConfig(weights=weights, tokens=3_200, max_epochs=2)
    ) == {
        ("web", "en", "small"): 100,
        ("web", "en", "large"): 1_400,
        ("web", "de", "large"): 500,
        ("books", "en", "shelf"): 950,
        ("books", "de", "shelf"): 50,
        ("law", None, None): 200,
    }


def test_random_tree_budgets_sum_to_total_and_match_reference(
    spark, as_on_a_cluster, rng
):
    paths = {
        (f"d{source % 4}", rng.choice(["a", "b", "c", None]), f"s{source}")
        for source in list(range(60)) * 3
    }
    leaves = [(*path, int(10 ** rng.uniform(1, 6))) for path in sorted(paths, key=str)]
    weights = {
        level: {row[depth]: rng.uniform(0.1, 5) for row in leaves if row[depth]}
        for depth, level in enumerate(LEVELS)
    }
    config = MixtureConfig(weights=weights, max_epochs=2)
    total_tokens = sum(row[3] for row in leaves)
    actual = collect_budgets(spark, leaves, config)
    assert sum(actual.values()) == total_tokens
    assert actual == pytest.approx(
        compute_reference_budgets(
            {row[:3]: 2 * row[3] for row in leaves}, total_tokens, config
        ),
        abs=3,
    )


def test_each_leaf_samples_full_epochs_then_a_seeded_prefix(spark, rng):
    rows = [
        (doc_id, generate_random_text(rng, 10), "en", "hot" if doc_id < 600 else None)
        for doc_id in range(640)
    ]
    docs_df = with_clashing_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA), "epoch", "domain"
    )

    def count_samples(df, config):
        sampled_rows = sample_mixture(df, config).collect()
        assert_clashing_columns_preserved(sampled_rows)
        return Counter((row.source, row.epoch, row.doc_id) for row in sampled_rows)

    config = MixtureConfig(tokens=1_990)
    baseline = count_samples(docs_df, config)
    assert Counter(key[:2] for key in baseline) == {
        ("hot", 0): 100,
        (None, 0): 40,
        (None, 1): 40,
        (None, 2): 20,
    }
    assert max(baseline.values()) == 1
    assert baseline < count_samples(
        docs_df.repartition(7), replace(config, tokens=2_100)
    )
    assert baseline != count_samples(docs_df, replace(config, seed=1))


def test_large_leaf_sampling_stops_at_first_document_reaching_budget(
    spark, as_on_a_cluster
):
    docs_df = spark.range(50_000).selectExpr(
        "id AS doc_id", "'a b c' AS text", "'en' AS lang", "'hot' AS source"
    )
    mixture_df = sample_mixture(
        docs_df.withColumn("tags", create_map("lang", "source")),
        MixtureConfig(tokens=30_001),
    )
    assert (
        mixture_df.select("doc_id").distinct().count() == mixture_df.count() == 10_001
    )


def test_budget_above_capacity_selects_all_rows_with_tokens(spark):
    valid_rows = [
        (1, "a b", "en", "s"),
        (1, "a b", "en", "s"),
        (None, "c", None, None),
        (2, "w " * 200_000, "null", ""),
    ]
    docs_df = create_literal_df(
        spark,
        [*valid_rows, (3, None, "en", "s"), (4, " \n", "fr", "s")],
        DOCUMENTS_SCHEMA,
    )
    expected = [
        (*row, "other", len(row[1].split()), epoch)
        for row in valid_rows
        for epoch in (0, 1)
    ]
    assert_rows_equal(
        sample_mixture(docs_df, MixtureConfig(corpus_share=9, max_epochs=2)), expected
    )
    assert (
        sample_mixture(
            docs_df.limit(0), MixtureConfig(), tokens=length("text")
        ).collect()
        == []
    )


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = ["", " ", "one", " a\tb\n\nc\r\x0b\x0cd  ", "é ñ €", "a  b   c    d"]
    counts_df = create_literal_df(
        spark, [(text,) for text in texts], "text string"
    ).select("text", word_count())
    assert dict(counts_df.collect()) == {
        text: len(text.encode().split()) for text in texts
    }


def test_rejects_invalid_weights():
    for weights in (
        {"lang": {"en": -1}},
        {"lang": {"en": float("nan")}},
        {"language": {"en": 1}},
    ):
        with pytest.raises(ValueError):
            MixtureConfig(weights=weights)


def test_job_matches_domain_weights_without_python_udfs(spark, medium_dir, capsys):
    mixture_df = jobs.training_mixture(spark, medium_dir)
    tokens_by_domain = to_pandas(mixture_df).groupby("domain").n_tokens.sum()
    target_shares = {"web": 0.4, "news": 0.2, "books": 0.2, "science": 0.2}
    assert dict(tokens_by_domain / tokens_by_domain.sum()) == pytest.approx(
        target_shares, abs=0.02
    )
    mixture_df.explain()
    assert "Python" not in capsys.readouterr().out
