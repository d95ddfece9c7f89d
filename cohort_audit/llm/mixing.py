"""Sample a training mixture that matches target weights over a hierarchy of domains, languages and sources.

The token budget is allocated top-down. Each node splits its budget among its children by weight, capping each at its
subtree's capacity and redistributing the excess to its siblings. A shortfall moves to other branches only when all
siblings are at capacity. Each leaf then samples full epochs of its documents, plus a prefix of a seeded ordering.

The implementation is pure Spark SQL and never sorts the documents: each leaf's cutoff is found with progressively finer
histograms of its sampling keys, and the texts are only joined to that cutoff. Neither a very large source nor a very
large number of sources ends up in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    create_map,
    expr,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from cohort_audit.frames import with_columns_evaluated_once
from cohort_audit.llm.documents import (
    pack_documents,
    materialize_results,
    unpack_documents,
)
from cohort_audit.llm.grouping import group_size, skew_join_groups
from cohort_audit.operators.running import with_running_aggregates
from cohort_audit.runtime import materialize

LEVELS = ("domain", "lang", "source")
DEFAULT_DOMAIN = "other"
# Low bits of the 64-bit sampling key dropped in each histogram pass. The last pass covers about a millionth of a leaf.
HISTOGRAM_SHIFTS = (56, 44, 0)


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for sampling a training mixture.

    ``domains`` maps sources to domains; unmapped sources belong to the domain ``other``. ``weights`` gives, for each of
    ``LEVELS``, each value's weight relative to its siblings; unlisted or null values get ``default_weight``.
    The budget is ``tokens`` if set, otherwise ``corpus_share`` times the input token count. Each document is sampled
    at most ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    default_weight: float = 1.0
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        explicit_weights = [
            weight
            for level_weights in self.weights.values()
            for weight in level_weights.values()
        ]
        values = [
            *explicit_weights,
            self.default_weight,
            self.tokens or 0,
            self.corpus_share,
            self.max_epochs,
        ]
        if not all(0 <= value < math.inf for value in values) or set(
            self.weights
        ) - set(LEVELS):
            raise ValueError(
                f"Weights belong to {', '.join(LEVELS)}, and no amount may be negative or infinite"
            )


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-separated words as a proxy for the token count."""
    return regexp_count(text_col, lit(r"\S+"))


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each sampled row once per zero-based ``epoch``, with its ``domain`` and ``n_tokens``.

    Existing columns with those names are replaced. ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; ``tokens``
    gives a row's length and defaults to :func:`word_count`. A leaf stops at the document that reaches its budget, so it
    overshoots by less than one document. An input too small for the budget is repeated ``max_epochs`` times.

    A null language or source forms its own branch. Rows with no tokens (including null texts) and zero-weight branches
    are never sampled. Rows in a leaf with the same id and text all count towards the budget and are sampled together.
    """
    counted_df = _with_token_counts(
        docs, config, word_count() if tokens is None else tokens
    )
    cutoffs_df = materialize_results(
        docs.sparkSession,
        lambda: _compute_epoch_cutoffs(materialize(counted_df.drop("doc")), config),
    )
    in_partial_epoch = coalesce(_sampling_key(config) <= col("cutoff"), lit(False))
    joined_df = skew_join_groups(counted_df, cutoffs_df, ["node"], strategy=None)
    repeats = array_repeat(lit(0), col("epochs") + in_partial_epoch.cast("int"))
    sampled_df = joined_df.select("*", posexplode(repeats).alias("epoch", "repeat"))
    return unpack_documents(
        sampled_df, domain=col("domain"), n_tokens=col("tokens"), epoch=col("epoch")
    )


def allocate_leaf_budgets(leaves_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate an integer ``budget`` to each row of a materialized ``leaves_df`` (``LEVELS`` and positive ``tokens``)."""
    total_tokens = leaves_df.agg(F.sum("tokens")).first()[0] or 0
    target_tokens = (
        round(total_tokens * config.corpus_share)
        if config.tokens is None
        else config.tokens
    )
    eligible_df = leaves_df.filter(
        least(*(_weight(config, level) for level in LEVELS)) > 0
    )
    nodes_df = None
    for depth, level in enumerate(LEVELS, start=1):
        weight = _weight(config, level)
        capacity = col("tokens") * config.max_epochs
        children_df = eligible_df.groupBy(*LEVELS[:depth]).agg(
            F.sum("tokens").alias("tokens"), count("*").alias("leaves")
        )
        children_df = children_df.withColumns(
            {"parent": _node_key(depth - 1), "weight": weight, "supply": capacity}
        )
        if nodes_df is None:
            with_parent_budget_df = children_df.withColumn(
                "funds", lit(target_tokens).cast("long")
            )
        else:
            parents_df = nodes_df.select(_node_key(depth - 1), "budget", "leaves").toDF(
                "parent", "funds", "group_size"
            )
            with_parent_budget_df = skew_join_groups(
                children_df, parents_df, ["parent"], strategy=None
            )
        nodes_df = materialize(
            _allocate_child_budgets(with_parent_budget_df, level).select(
                *LEVELS[:depth], "tokens", "leaves", "budget"
            )
        )
    return nodes_df.drop("leaves")


def _allocate_child_budgets(children_df: DataFrame, level: str) -> DataFrame:
    """Add each child's ``budget``: its share by ``weight`` of the parent budget (``funds``), capped at its ``supply``.

    Ordering by capacity per unit weight puts the capped children first, and they get their full capacity. The others
    split the remaining budget, with cumulative rounding so that no tokens are lost.
    """
    capacity = col("supply")
    weight = col("weight")
    parent_budget = col("funds")
    cumulative_df = with_running_aggregates(
        children_df,
        ["parent"],
        [capacity / weight, col(level)],
        sums=["supply", "weight"],
    )
    remaining_weight = col("weight_total") - col("weight_so_far")
    flagged_df = materialize(
        cumulative_df.withColumn(
            "short",
            col("supply_so_far") + capacity / weight * remaining_weight
            <= parent_budget,
        )
    )
    is_capped = col("short").cast("int")
    parent_totals_df = flagged_df.groupBy("parent").agg(
        F.sum(capacity * is_capped).alias("exhausted"),
        F.sum(weight * (1 - is_capped)).alias("open_weight"),
        group_size(),
    )
    remaining_budget = parent_budget - col("exhausted")

    def prorate_budget(cumulative_weight: Column) -> Column:
        return F.round(remaining_budget * cumulative_weight / col("open_weight")).cast(
            "long"
        )

    share = least(
        prorate_budget(remaining_weight + weight) - prorate_budget(remaining_weight),
        capacity,
    )
    budget = when(col("short"), capacity).otherwise(share)
    return skew_join_groups(
        flagged_df, materialize(parent_totals_df), ["parent"], strategy=None
    ).withColumn("budget", budget)


def _compute_epoch_cutoffs(df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each leaf ``node``'s number of full ``epochs`` and the ``cutoff`` key for its partial epoch, if any."""
    sizes_df = materialize(
        df.groupBy(*LEVELS, "node").agg(F.sum("tokens").alias("tokens"), group_size())
    )
    budgets_df = allocate_leaf_budgets(sizes_df, config).select(
        _node_key(len(LEVELS)).alias("node"),
        expr("budget div tokens").cast("int").alias("epochs"),
        (col("budget") % col("tokens")).alias("remainder"),
    )
    leaves_df = materialize(
        budgets_df.join(sizes_df.select("node", "group_size"), "node")
    )
    partial_epoch_df = skew_join_groups(
        df.drop(*LEVELS), leaves_df.filter("remainder > 0"), ["node"], strategy=None
    )
    keys_df = partial_epoch_df.select(
        "node", "remainder", "tokens", _sampling_key(config).alias("turn")
    )
    return leaves_df.drop("remainder").join(_find_cutoff_keys(keys_df), "node", "left")


def _find_cutoff_keys(keys_df: DataFrame) -> DataFrame:
    """Find each ``node``'s ``cutoff``: the sampling key at which the cumulative token count reaches ``remainder``."""
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("node").orderBy("bin")
    ) - col("tokens")
    for shift in HISTOGRAM_SHIFTS:
        binned_df = keys_df.withColumn("bin", shiftright("turn", shift))
        histogram_df = binned_df.groupBy("node", "bin", "remainder").agg(
            F.sum("tokens").alias("tokens"), group_size()
        )
        boundary_df = histogram_df.withColumn(
            "remainder", col("remainder") - preceding_tokens
        ).filter("remainder BETWEEN 1 AND tokens")
        cutoff_bins_df = materialize(boundary_df.drop("tokens"))
        if shift:
            in_bin_df = skew_join_groups(
                binned_df.drop("remainder"),
                cutoff_bins_df,
                ["node", "bin"],
                strategy=None,
            )
            keys_df = materialize(in_bin_df.select(*keys_df.columns))
    return cutoff_bins_df.select("node", col("bin").alias("cutoff"))


def _with_token_counts(
    docs: DataFrame, config: MixtureConfig, tokens: Column
) -> DataFrame:
    lang = col("lang").cast("string")
    source = col("source").cast("string")
    counted_df = with_columns_evaluated_once(
        pack_documents(
            docs,
            _lookup_or_default(config.domains, source, DEFAULT_DOMAIN).alias("domain"),
            lang.alias("lang"),
            source.alias("source"),
            xxhash64("doc_id", "text").alias("identity"),
            tokens.cast("long").alias("tokens"),
        ),
        tokens=col("tokens"),
    )
    return counted_df.filter("tokens > 0").withColumn("node", _node_key(len(LEVELS)))


def _node_key(depth: int) -> Column:
    """Build a non-null join key for a row's tree node at ``depth``. Null values stay distinct from any string."""
    return to_json(array(*LEVELS[:depth])) if depth else lit("")


def _sampling_key(config: MixtureConfig) -> Column:
    """Return the seeded hash that orders documents within a leaf's final, partial epoch."""
    return xxhash64(lit(config.seed), "epochs", "identity")


def _weight(config: MixtureConfig, level: str) -> Column:
    weights = {
        value: float(weight) for value, weight in config.weights.get(level, {}).items()
    }
    return _lookup_or_default(weights, col(level), float(config.default_weight))


def _lookup_or_default(
    mapping: Mapping[str, str | float], key: Column, default: str | float
) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(try_element_at(lookup_map, key), lit(default))
