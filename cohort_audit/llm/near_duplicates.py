"""Group near-duplicate documents using LSH over HyperMinHash sketches, verifying every match on full shingle sets.

Documents that share a band are candidates. Pairs are never enumerated, because one group may be a third of a corpus:

1. Documents with identical shingle sets are linked to the smallest id among them, which represents them from then on.
2. Each candidate is compared with its *leader*, the best-connected document in any of its bands. Among edited copies
   this is the most representative one, so nearly the whole group is linked with one comparison per member.
3. A leader's matched followers form one *cluster* (the ``family`` column), and its unmatched followers another.
   Clusters that share a band are compared in bounded blocks, so no match is lost. Only matched clusters skip self-comparison.

The cost of step 3 is the product of the two cluster sizes, distributed over many tasks. Large clusters are therefore
first pruned of members that provably have no match, such as pages that share only a template. Each task emits only
edges that merge two of its components, so it emits fewer edges than it has documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cohort_audit.frames import explode_structs, named_struct
from cohort_audit.llm import hyperminhash
from cohort_audit.llm.documents import (
    DOC_KEY,
    key_columns,
    map_batches,
    map_texts,
    pack_documents,
    hint_no_broadcast,
    materialize_results,
    text_bytes,
    iter_text_batches,
    unpack_documents,
)
from cohort_audit.llm.grouping import (
    connected_components,
    group_size,
    skew_join_groups,
    find_duplicate_key_rows,
    with_group_aggregate,
)
from cohort_audit.llm.ragged import RaggedArray, find_sorted, concat_ranges
from cohort_audit.llm.shingles import HashedWords
from cohort_audit.runtime import materialize

# Approximate limits on the number of documents and shingles on each side of a comparison block.
BLOCK_DOCUMENTS = 256
MAX_BLOCK_SHINGLES = 1_000_000
# The same id may appear with different texts, so candidates are keyed by id and a hash of the shingle set.
SET_KEY = ["id", "variant"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in its connected component) and ``kept``.

    Texts are split on ASCII whitespace, and A to Z are lower-cased. A document's shingle set holds its distinct runs of
    ``shingle_words`` words as 64-bit hashes; a shorter text is one shingle. Documents match if the Jaccard
    similarity of their sets is at least ``threshold``. The false negative rate is about 1 in 100,000 for pairs exactly
    at the threshold, and far lower for more similar pairs.

    A null or blank text has an empty set and no matches. Rows that share an id count as one document. A row
    with a null id has no matches and a null ``component_id``, and is kept.
    """
    return _cluster_documents(docs, shingle_words, threshold).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, deduplicated by id and text."""
    duplicates_df = _cluster_documents(docs, shingle_words, threshold).filter(
        ~col("kept")
    )
    drop_keys_df = (
        duplicates_df.select("doc_id", "fingerprint").toDF(*DOC_KEY).distinct()
    )
    return unpack_documents(
        pack_documents(docs, *key_columns())
        .dropDuplicates(DOC_KEY)
        .join(hint_no_broadcast(drop_keys_df), DOC_KEY, "anti")
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and the threshold lies above 0 and at most at 1"
        )
    texts_df = docs.select(
        col("doc_id").cast("long").alias("id"),
        key_columns()[1],
        text_bytes().alias("text"),
    )

    def assign_components() -> DataFrame:
        sketches_df = materialize(_sketch_texts(texts_df, shingle_words, threshold))
        valid_df = sketches_df.filter("id IS NOT NULL AND n_shingles > 0")
        first_aggs = (first(name).alias(name) for name in ("n_shingles", "bands"))
        sets_df = materialize(
            valid_df.groupBy("digest").agg(
                F.min("id").alias("id"), *first_aggs, group_size()
            )
        )
        duplicate_sets_df = sets_df.filter("group_size > 1").select(
            "digest", col("id").alias("b"), "group_size"
        )
        exact_edges_df = skew_join_groups(
            valid_df.select("digest", col("id").alias("a")),
            duplicate_sets_df,
            ["digest"],
        ).select("a", "b")
        components_df = connected_components(
            exact_edges_df.union(
                _find_similarity_edges(sets_df, texts_df, shingle_words, threshold)
            )
        )
        return sketches_df.join(hint_no_broadcast(components_df), "id", "left").select(
            col("id").alias("doc_id"),
            "fingerprint",
            "n_shingles",
            coalesce("component", "id").alias("component_id"),
            col("component").isNull().alias("kept"),
        )

    return materialize_results(docs.sparkSession, assign_components)


def _sketch_texts(
    texts_df: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Compute each row's shingle count, a digest of its full shingle set and its LSH band keys."""
    band_hasher = hyperminhash.LshBandHasher(threshold)

    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = HashedWords.of(RaggedArray.of_bytes(batch["text"])).shingle_sets(
            shingle_words
        )
        digests = [
            hashlib.sha256(shingle_sets[row]).digest()[:16]
            for row in range(len(shingle_sets))
        ]
        band_keys = band_hasher.keys(hyperminhash.build_sketches(shingle_sets)).ravel()
        bands = pa.ListArray.from_arrays(
            np.arange(0, len(band_keys) + 1, band_hasher.bands), band_keys
        )
        return [batch["id"], batch["fingerprint"], shingle_sets.lengths, digests, bands]

    return map_texts(
        texts_df,
        sketch_batch,
        "id long, fingerprint long, n_shingles long, digest binary, bands array<long>",
    )


def _find_similarity_edges(
    sets_df: DataFrame, texts_df: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Find enough verified edges (``a``, ``b``) between distinct shingle sets to recover the connected components."""
    band_members_df = find_duplicate_key_rows(
        sets_df.select("id", explode("bands").alias("band")), "band"
    )
    connectivity = F.sum("group_size").over(Window.partitionBy("id"))
    ranked_df = materialize(
        band_members_df.select(
            "id", "band", struct(-connectivity, "id").alias("standing")
        )
    )
    band_leaders_df = with_group_aggregate(
        ranked_df, "band", F.min("standing").alias("best")
    )
    leaders_df = materialize(
        band_leaders_df.groupBy("id").agg(F.min("best")["id"].alias("leader"))
    )
    candidates = materialize(
        _with_shingle_sets(
            texts_df.join(hint_no_broadcast(leaders_df), "id"), shingle_words
        )
    )
    metadata_df = candidates.drop("shingles")

    leader_edges_df = materialize(
        _compare_blocks(_build_leader_blocks(metadata_df), candidates, threshold)
    )
    matched_df = leader_edges_df.select(
        col("b").alias("id"), lit(True).alias("follows")
    ).distinct()
    matches_leader = col("follows").isNotNull() | (col("id") == col("leader"))
    cluster_key = struct("leader", matches_leader.alias("linked")).alias("family")
    clusters_df = materialize(
        metadata_df.join(hint_no_broadcast(matched_df), "id", "left").select(
            *SET_KEY, "size", cluster_key
        )
    )
    pairs_df = materialize(_find_candidate_cluster_pairs(clusters_df, band_members_df))
    assignments_df = _build_cluster_pair_blocks(
        _prune_unmatchable_members(clusters_df, pairs_df, candidates, threshold),
        pairs_df,
    )
    return leader_edges_df.union(_compare_blocks(assignments_df, candidates, threshold))


def _with_shingle_sets(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return distinct rows of ``SET_KEY``, ``leader``, the set's ``size`` and its sorted ``shingles`` as bytes."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = HashedWords.of(RaggedArray.of_bytes(batch["text"])).shingle_sets(
            shingle_words
        )
        return [
            batch["id"],
            batch["leader"],
            shingle_sets.lengths,
            [shingle_sets[row].tobytes() for row in range(len(shingle_sets))],
        ]

    sets_df = map_texts(
        texts_df, shingle_batch, "id long, leader long, size long, shingles binary"
    )
    return sets_df.distinct().withColumn("variant", xxhash64("shingles"))


def _unpack_shingle_sets(shingles: pa.Array) -> RaggedArray:
    raw_bytes = RaggedArray.of_bytes(shingles)
    return RaggedArray(raw_bytes.values.view(np.uint64), raw_bytes.offsets // 8)


def _assign_slices(candidates: DataFrame, by: str) -> tuple[DataFrame, DataFrame]:
    """Assign each candidate to a block-sized ``slice`` of its group. Also return each group's number of ``slices``."""
    groups_df = materialize(candidates.groupBy(by).agg(_slice_count(), group_size()))
    return (
        skew_join_groups(candidates, groups_df, [by]).withColumn(
            "slice", pmod(xxhash64("id"), "slices")
        ),
        groups_df,
    )


def _slice_count() -> Column:
    return ceil(
        greatest(count("*") / BLOCK_DOCUMENTS, F.sum("size") / MAX_BLOCK_SHINGLES)
    ).alias("slices")


def _explode_slices() -> Column:
    return explode(sequence(lit(0).cast("long"), col("slices") - 1))


def _build_leader_blocks(candidates: DataFrame) -> DataFrame:
    """Build comparison blocks with a leader on the left and one slice of its followers on the right."""
    followers_df, groups_df = _assign_slices(
        candidates.filter("id != leader"), "leader"
    )
    leaders_df = groups_df.select(
        "leader", _explode_slices().alias("slice"), col("leader").alias("id")
    )
    assignments_df = leaders_df.union(followers_df.select(*leaders_df.columns))
    return assignments_df.select(
        struct("leader", "slice").alias("block"),
        "id",
        expr("id = leader").alias("is_left"),
    )


def _find_candidate_cluster_pairs(
    clusters_df: DataFrame, band_members_df: DataFrame
) -> DataFrame:
    """Find cluster pairs (``one``, ``other``) that share a band. Unmatched clusters are also paired with themselves."""
    cluster_bands_df = (
        band_members_df.join(hint_no_broadcast(clusters_df), "id")
        .select("band", "family")
        .distinct()
    )
    pairs_df = cluster_bands_df.toDF("band", "one").join(
        hint_no_broadcast(cluster_bands_df.toDF("band", "other")), "band"
    )
    return (
        pairs_df.filter("one < other OR one = other AND NOT one.linked")
        .select("one", "other")
        .distinct()
    )


def _prune_unmatchable_members(
    clusters_df: DataFrame, pairs_df: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Drop members of large clusters that cannot reach the threshold with any document they would be compared with.

    Shingles found in none of those documents add to every union but no intersection, which bounds the Jaccard similarity.
    """
    sizes_df = materialize(
        clusters_df.groupBy("family").agg(
            _slice_count(), F.min("size").alias("smallest"), group_size()
        )
    )
    large_clusters_df = sizes_df.filter("slices > 1").select("family", "group_size")
    if large_clusters_df.isEmpty():
        return clusters_df
    symmetric_pairs_df = pairs_df.union(pairs_df.select("other", "one")).union(
        large_clusters_df.select("family", "family")
    )
    neighbours_df = materialize(
        symmetric_pairs_df.toDF("family", "met").join(large_clusters_df, "family")
    )
    neighbour_keys_df = clusters_df.join(
        neighbours_df.select(col("met").alias("family")).distinct(), "family"
    ).select(*SET_KEY)

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_batches(batch["shingles"])
        ):
            shingle_sets = _unpack_shingle_sets(chunk["shingles"])
            yield [
                *chunk.select(SET_KEY).take(shingle_sets.rows).columns,
                shingle_sets.values.view(np.int64),
            ]

    sets_df = candidates.join(hint_no_broadcast(neighbour_keys_df), SET_KEY)
    by_shingle = map_batches(
        sets_df, explode_shingles, "id long, variant long, shingle long"
    ).groupBy("shingle")
    singletons_df = by_shingle.agg(
        group_size(), *(F.min(name).alias(name) for name in SET_KEY)
    ).filter("group_size = 1")
    singleton_counts_df = singletons_df.groupBy(*SET_KEY).agg(
        count("*").alias("private")
    )
    by_cluster = neighbours_df.join(
        sizes_df.select(col("family").alias("met"), "smallest"), "met"
    ).groupBy(*large_clusters_df.columns)
    with_min_size_df = skew_join_groups(
        clusters_df,
        materialize(by_cluster.agg(F.min("smallest").alias("smallest"))),
        ["family"],
        "left",
    )

    max_intersection = col("size") - col("private")
    max_jaccard = max_intersection / (
        col("private") + greatest(max_intersection, "smallest")
    )
    may_match = (
        col("smallest").isNull() | col("private").isNull() | (max_jaccard >= threshold)
    )
    return materialize(
        with_min_size_df.join(hint_no_broadcast(singleton_counts_df), SET_KEY, "left")
        .filter(may_match)
        .select(*clusters_df.columns)
    )


def _build_cluster_pair_blocks(
    clusters_df: DataFrame, pairs_df: DataFrame
) -> DataFrame:
    """Build a comparison block for each pair of slices in each candidate cluster pair."""
    sliced_df, groups_df = _assign_slices(clusters_df, "family")
    for side in ("one", "other"):
        pairs_df = pairs_df.join(
            hint_no_broadcast(groups_df.select(col("family").alias(side), "slices")),
            side,
        )
        pairs_df = pairs_df.withColumn(f"{side}_slice", _explode_slices()).drop(
            "slices"
        )
    side_structs = [
        named_struct(
            family=col(side), slice=col(f"{side}_slice"), is_left=side == "one"
        )
        for side in ("one", "other")
    ]
    blocks_df = pairs_df.filter("one != other OR one_slice <= other_slice")
    assignments_df = blocks_df.select(
        struct(*blocks_df.columns).alias("block"), explode_structs(side_structs)
    )
    return sliced_df.join(
        hint_no_broadcast(assignments_df), ["family", "slice"]
    ).select("block", "id", "is_left")


def _compare_blocks(
    seats: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Find edges from left (``a``) to right (``b``) documents in each block, using the block assignments in ``seats``."""

    def compare_block(block: pa.Table) -> pa.Table:
        shingle_sets = _unpack_shingle_sets(block["shingles"].combine_chunks())
        edges = np.array(
            list(
                find_spanning_edges(
                    shingle_sets, block["is_left"].to_numpy(), threshold
                )
            ),
            int,
        ).reshape(-1, 2)
        return pa.table(dict(zip("ab", block["id"].to_numpy()[edges.T])))

    block_members_df = candidates.select("id", "shingles").join(
        hint_no_broadcast(seats), "id"
    )
    return block_members_df.groupBy("block").applyInArrow(
        compare_block, "a long, b long"
    )


def find_spanning_edges(
    shingle_sets: RaggedArray, is_left: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of left-right matches, prefiltered by estimated Jaccard similarity and verified exactly."""
    registers = hyperminhash.build_sketches(shingle_sets)
    sizes = shingle_sets.lengths
    ratio = Fraction(threshold).limit_denominator()
    component_ids = np.arange(len(shingle_sets))
    right_indices = np.flatnonzero(~is_left & (sizes > 0))
    for left in np.flatnonzero(is_left & (sizes > 0)):
        candidates = right_indices[component_ids[right_indices] != component_ids[left]]
        estimate = hyperminhash.estimate_jaccard(
            registers[left], sizes[left], registers[candidates], sizes[candidates]
        )
        candidates = candidates[hyperminhash.may_meet_threshold(threshold, *estimate)]
        if not len(candidates):
            continue
        candidate_sets = RaggedArray.of_lengths(
            shingle_sets.values[
                concat_ranges(shingle_sets.offsets[candidates], sizes[candidates])
            ],
            sizes[candidates],
        )
        overlaps = np.add.reduceat(
            find_sorted(shingle_sets[left], candidate_sets.values) >= 0,
            candidate_sets.offsets[:-1],
        )
        for right in candidates[
            overlaps * ratio.denominator
            >= (sizes[left] + sizes[candidates] - overlaps) * ratio.numerator
        ]:
            if component_ids[right] != component_ids[left]:
                component_ids[component_ids == component_ids[right]] = component_ids[
                    left
                ]
                yield left, right
