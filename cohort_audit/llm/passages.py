"""Remove passages that are near-duplicates of an earlier passage in the corpus.

``compact_windows`` assigns each passage a few signatures, each combining several MinHash values. A run of passages is
paired only with the earliest run that has the same signature, so a passage in a million documents produces a million
pairs. Pairs that are close together in both documents are verified together, on excerpts of the two texts.

The earliest run may share only a phrase with later runs that still duplicate each other. So when a signature has three
or more runs, passages without an exact match in the earliest run are also grouped by a digest of all their shingles.
Exact duplicates are therefore always found, regardless of which other passages share their MinHash values.

The remaining distinct passages of those runs then go through an exact similarity join: prefix filtering in
``rare_shingles`` gives any two similar passages a common shingle, and each passage is compared with all earlier ones
indexed under that shingle, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    floor,
    inline,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cohort_audit.llm.compact_windows import (
    passage_digests,
    signature_runs,
    find_similar_passages,
)
from cohort_audit.llm.documents import (
    DOC_KEY,
    slice_bytes,
    merge_document_spans,
    select_keyed_texts,
    map_batches,
    map_texts,
    hint_no_broadcast,
    materialize_results,
    text_bytes,
    iter_text_batches,
    unpack_documents,
    join_results,
    remove_spans,
)
from cohort_audit.llm.grouping import (
    group_size,
    skew_join_groups,
    find_duplicate_key_rows,
    with_group_aggregate,
)
from cohort_audit.llm.ragged import (
    RaggedArray,
    distinct,
    find_sorted,
    is_run_start,
    merge_spans,
)
from cohort_audit.llm.rare_shingles import (
    split_long_runs,
    find_earlier_matches,
    prefix_tokens,
    min_set_sizes,
)
from cohort_audit.llm.shingles import HashedWords, odd_multipliers
from cohort_audit.runtime import materialize, materialize_result, get_shuffle_partitions

# Runs are verified together if they start in the same segment of a document and in the same segment of its source.
SEGMENT_BYTES = 4096
# Approximate block size for comparing the runs of one shingle. Every pair of blocks is compared.
RUNS_PER_BLOCK = 1024
# Span kinds: bytes to remove (CUT); unresolved bytes to search further (OPEN); one passage with its digest (SINGLE);
# and bytes in which only exact duplicates (EQUAL) or near-duplicates (ALIKE) of earlier passages start.
CUT, OPEN, SINGLE, EQUAL, ALIKE = range(5)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Passages of ``words`` words are near-duplicates if their shingle sets have Jaccard similarity >= ``threshold``.

    They become candidates when all ``hashes_per_band`` MinHash values match in any of the ``bands``. The defaults catch
    all exact duplicates and 95% of pairs exactly at the threshold. Longer duplicates have many chances to match.
    """

    words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if not (1 <= self.shingle_words <= self.words and 0 < self.threshold <= 1):
            raise ValueError(
                "A shingle must fit in a passage, and the threshold lie above 0 and at most at 1"
            )

    @property
    def span(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    @property
    def multipliers(self) -> np.ndarray:
        """The hash function multipliers, one row per band."""
        return odd_multipliers(self.bands * self.hashes_per_band).reshape(
            self.bands, -1
        )

    @cached_property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that floating-point rounding cannot affect comparisons."""
        return Fraction(self.threshold).limit_denominator()


@dataclass(frozen=True)
class _TokenizedTexts:
    """A batch of texts as bytes, hashed words and ``tokens`` (one per shingle), which make up the passages."""

    data: RaggedArray
    words: HashedWords
    tokens: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array, config: PassageDedupConfig) -> _TokenizedTexts:
        data = RaggedArray.of_bytes(texts)
        words = HashedWords.of(data)
        return cls(data, words, words.shingles(config.shingle_words))

    def locate(
        self, positions: np.ndarray, n_words: np.ndarray | int, margin: int = 0
    ) -> tuple[np.ndarray, ...]:
        """Return the row and byte span of ``n_words`` from each flat token position, padded by up to ``margin`` words."""
        rows = self.tokens.row_at(positions)
        offsets = self.words.hashes.offsets
        first_words = positions - self.tokens.offsets[rows] + offsets[rows]
        byte_offsets = self.data.offsets[rows]
        starts = self.words.starts[np.maximum(first_words - margin, offsets[rows])]
        ends = self.words.ends[
            np.minimum(first_words + n_words + margin, offsets[rows + 1]) - 1
        ]
        return rows, starts - byte_offsets, ends - byte_offsets


def find_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_text``, replacing any existing columns with those names.

    A passage is removed if it is similar to one in a document with a smaller id, or to one that ends before it in the
    same document, so the first occurrence is kept. Words are split on ASCII whitespace, and A to Z are lowercased.
    ``removed_spans`` lists half-open byte ranges, from a passage's first shared word to its last; ``kept_text`` is the
    remaining text.

    Null, empty and short texts are unchanged. Rows with a null id are ordered last. Rows with the same id and text
    count as one document and get the same result.
    """
    return unpack_documents(
        _strip_repeated_spans(docs, config),
        removed_spans=col("spans"),
        kept_text=col("kept"),
    )


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, dropping rows that lose all their words.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changes.
    """
    is_changed = size("spans") > 0
    updates = {"text": col("kept")}
    if "n_chars" in docs.columns:
        new_length = length("kept").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(is_changed, new_length).otherwise(col("doc.n_chars"))
    return unpack_documents(
        _strip_repeated_spans(docs, config).filter(
            ~is_changed | col("kept").rlike(r"\S")
        ),
        **updates,
    )


def _strip_repeated_spans(docs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return the packed rows with their duplicate ``spans`` and the remaining text as ``kept``."""

    def find_duplicate_spans() -> DataFrame:
        texts = select_keyed_texts(docs)
        verified = materialize(
            _verify_candidates(
                _with_excerpts(_find_candidate_pairs(texts, config), texts), config
            )
        )
        is_single = col("kind") == SINGLE
        tagged_spans = verified.filter(~is_single).select(
            *DOC_KEY, "kind", "start", "end"
        )
        tagged_spans = materialize(
            merge_document_spans(
                tagged_spans.union(
                    _find_exact_duplicate_spans(verified.filter(is_single))
                ),
                ["kind"],
            )
        )
        runs = materialize_result(
            docs.sparkSession,
            lambda: _prefix_runs(
                _extract_unresolved_regions(tagged_spans, texts), config
            ),
        )
        spans = merge_document_spans(
            tagged_spans.filter(col("kind") == CUT)
            .drop("kind")
            .union(_find_near_duplicate_spans(runs, config))
        )
        return spans.groupBy(*DOC_KEY).agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans")
        )

    with_spans = join_results(
        docs, materialize_results(docs.sparkSession, find_duplicate_spans)
    )
    stripped_text = remove_spans(col("data"), col("spans")).cast("string")
    kept_text = when(col("spans").isNull(), col("doc.text")).otherwise(stripped_text)
    with_bytes = with_spans.withColumn("data", text_bytes("doc.text"))
    return with_bytes.select(
        "doc", kept_text.alias("kept"), coalesce("spans", array()).alias("spans")
    )


def _find_candidate_pairs(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Materialize pairs of a ``place`` and an earlier ``source``, each a struct of ``DOC_KEY``, ``start`` and ``end``.

    A pair is flagged ``crowded`` if any signature it matched on is shared by three or more runs.
    """

    def compute_signatures(batch: pa.RecordBatch) -> list:
        tokenized = _TokenizedTexts.of(batch["text"], config)
        runs = zip(
            *(
                signature_runs(tokenized.tokens, band, config.span)
                for band in config.multipliers
            )
        )
        signatures, first_pos, last_pos = map(np.concatenate, runs)
        # Also verify half a passage on each side, to capture the full extent of a duplicate.
        rows, starts, ends = tokenized.locate(
            first_pos, last_pos - first_pos + config.words, margin=config.words // 2
        )
        return [
            signatures,
            batch["id"].take(rows),
            batch["fingerprint"].take(rows),
            starts,
            ends,
        ]

    runs = map_texts(
        texts,
        compute_signatures,
        "signature long, id long, fingerprint long, start int, end int",
    )
    collisions = find_duplicate_key_rows(runs, "signature").select(
        "signature", struct(*DOC_KEY, "start", "end").alias("place")
    )
    pairs = with_group_aggregate(
        collisions, "signature", F.min("place").alias("source")
    ).filter("place > source")

    keys, bounds, locations = [], [], []
    for side in ("place", "source"):
        keys += [col(side)[name].alias(f"{side}_{name}") for name in DOC_KEY]
        keys.append(floor(col(side)["start"] / SEGMENT_BYTES))
        bounds += [
            F.min(col(side)["start"]).alias(f"{side}_start"),
            F.max(col(side)["end"]).alias(f"{side}_end"),
        ]
        locations.append(
            struct(
                *(
                    col(f"{side}_{name}").alias(name)
                    for name in (*DOC_KEY, "start", "end")
                )
            ).alias(side)
        )
    in_large_group = (F.max("group_size") > 2).alias("crowded")
    return materialize(
        pairs.groupBy(*keys).agg(*bounds, in_large_group).select(*locations, "crowded")
    )


def _with_excerpts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``text`` and ``source_text`` excerpts. Each is extracted once, however many pairs reference it."""
    locations = pairs.select(explode(array("place", "source")).alias("place"))
    location_counts = (
        locations.groupBy("place")
        .agg(group_size())
        .select("place.*", "place", "group_size")
    )
    excerpt = slice_bytes(col("text"), col("start"), col("end")).alias("text")
    excerpts = materialize(
        texts.join(hint_no_broadcast(location_counts), DOC_KEY)
        .select("place", excerpt, "group_size")
        .distinct()
    )
    with_text = skew_join_groups(pairs, excerpts, ["place"]).drop("group_size")
    return skew_join_groups(
        with_text, excerpts.toDF("source", "source_text", "group_size"), ["source"]
    )


def _verify_candidates(pairs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Verify candidate pairs, returning ``DOC_KEY`` and byte spans (``start``, ``end``) tagged by ``kind``.

    A ``SINGLE`` passage has no exact match in the source, but may have one in another later run. It carries a
    ``digest``, and the next passage starts ``step`` bytes after it.
    """

    def verify_batch(batch: pa.RecordBatch) -> list:
        target = _TokenizedTexts.of(batch["text"], config)
        source = _TokenizedTexts.of(batch["source_text"], config)
        lead_bytes = batch["lead"].to_numpy()
        offsets = batch["start"].to_numpy()
        digests, positions = passage_digests(target.tokens, config.span)
        rows, starts, ends = passages = np.stack(target.locate(positions, config.words))
        is_exact = (
            _first_exact_match_end(digests, rows, source, config)
            <= starts + lead_bytes[rows]
        )
        row_matches = (
            _similar_spans(target, source, row, lead_bytes[row], config)
            for row in distinct(rows[~is_exact])
        )
        near_matches = np.hstack([np.empty((4, 0), np.int64), *row_matches])

        in_large_group = batch["crowded"].to_numpy(zero_copy_only=False)[rows]
        needs_digest_check = (
            in_large_group & ~is_exact & _shares_first_signature(target, source, config)
        )
        steps = np.where(np.diff(rows, append=-1) == 0, np.diff(starts, append=0), 1)
        start_spans = np.stack([rows, starts, starts + steps])
        spans_by_kind = {
            CUT: _merge_row_spans(np.hstack([passages[:, is_exact], near_matches[:3]])),
            OPEN: _merge_row_spans(passages[:, in_large_group & ~is_exact]),
            EQUAL: _merge_row_spans(start_spans[:, is_exact]),
            ALIKE: _merge_row_spans(
                start_spans[:, np.searchsorted(positions, near_matches[3])]
            ),
            SINGLE: passages[:, needs_digest_check],
        }
        kinds = np.repeat(
            list(spans_by_kind), [spans.shape[1] for spans in spans_by_kind.values()]
        )
        rows, starts, ends = np.hstack(list(spans_by_kind.values()))
        null_padding = pa.nulls(np.count_nonzero(kinds != SINGLE), pa.int64())
        extra_cols = (
            pa.concat_arrays([null_padding, pa.array(values[needs_digest_check])])
            for values in (digests, steps)
        )
        return [
            *batch.select(DOC_KEY).take(rows).columns,
            kinds,
            starts + offsets[rows],
            ends + offsets[rows],
            *extra_cols,
        ]

    # Bytes by which the source excerpt starts before the target. A source in another document precedes it entirely.
    is_same_doc = (col("place.id") == col("source.id")) & (
        col("place.fingerprint") == col("source.fingerprint")
    )
    lead = when(is_same_doc, col("place.start") - col("source.start")).otherwise(
        length("source_text")
    )
    candidates = pairs.select(
        "place.*", lead.alias("lead"), "crowded", "text", "source_text"
    )
    return map_texts(
        candidates,
        verify_batch,
        "id long, fingerprint long, kind int, start int, end int, digest long, step int",
    )


def _first_exact_match_end(
    digests: np.ndarray,
    rows: np.ndarray,
    source: _TokenizedTexts,
    config: PassageDedupConfig,
) -> np.ndarray:
    """Return the end byte offset of each digest's first match in the same row of ``source``, or infinity if none."""
    source_digests, positions = passage_digests(source.tokens, config.span)
    source_rows, _, ends = source.locate(positions, config.words)
    # Add the row index to each hash so that lookups only match within a row.
    source_keys, first_indices = np.unique(
        source_digests + source_rows, return_index=True
    )
    return np.append(ends[first_indices], np.inf)[
        find_sorted(source_keys, digests + rows)
    ]


def _shares_first_signature(
    target: _TokenizedTexts, source: _TokenizedTexts, config: PassageDedupConfig
) -> np.ndarray:
    """Return whether each passage's first-band signature also occurs in the same row of ``source``.

    Exact duplicates match in every band, so one band is enough to group them.
    """
    signatures, first_pos, last_pos = signature_runs(
        target.tokens, config.multipliers[0], config.span
    )
    source_signatures, source_first_pos, _ = signature_runs(
        source.tokens, config.multipliers[0], config.span
    )
    source_keys = np.sort(source_signatures + source.tokens.row_at(source_first_pos))
    return np.repeat(
        find_sorted(source_keys, signatures + target.tokens.row_at(first_pos)) >= 0,
        last_pos - first_pos + 1,
    )


def _similar_spans(
    target: _TokenizedTexts,
    source: _TokenizedTexts,
    row: int,
    lead_bytes: int,
    config: PassageDedupConfig,
) -> np.ndarray:
    """Return a (row, start, end, flat position) column for each passage in ``row`` similar to one in its source."""
    starts, ends = target.words.bounds(row, target.data)
    source_ends = source.words.bounds(row, source.data)[1][config.shingle_words - 1 :]
    limits = np.searchsorted(
        source_ends, starts[: len(target.tokens[row])] + lead_bytes, "right"
    )
    positions, first_shared, last_shared = find_similar_passages(
        target.tokens[row],
        source.tokens[row],
        config.span,
        config.exact_threshold,
        limits,
    )
    bounds = starts[first_shared], ends[last_shared + config.shingle_words - 1]
    return np.array(
        [np.full(len(positions), row), *bounds, positions + target.tokens.offsets[row]]
    )


def _merge_row_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each row. Each span is a (row, start, end) column."""
    starts, ends = merge_spans(*(spans[0] << 32 | spans[1:]))
    return np.array([starts >> 32, starts % 2**32, ends % 2**32])


def _find_exact_duplicate_spans(passages: DataFrame) -> DataFrame:
    """Return ``CUT`` and ``EQUAL`` spans for the exact duplicates among the materialized ``passages``.

    A passage is a duplicate if it starts at or after the end of the first passage with the same ``digest``.
    """
    start_key, end_key = (
        struct(*DOC_KEY, col(bound).alias("at")) for bound in ("start", "end")
    )
    groups = passages.groupBy("digest").agg(
        F.min(end_key).alias("first"), F.max(start_key).alias("last"), group_size()
    )
    duplicate_groups = materialize(groups.filter("last >= first").drop("last"))
    duplicates = skew_join_groups(passages, duplicate_groups, ["digest"]).filter(
        start_key >= col("first")
    )
    end_by_kind = create_map(
        lit(CUT), col("end"), lit(EQUAL), col("start") + col("step")
    )
    return duplicates.select(
        *DOC_KEY, "start", explode(end_by_kind).alias("kind", "end")
    ).select(*DOC_KEY, "kind", "start", "end")


def _extract_unresolved_regions(tagged_spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize the ``text`` of each ``OPEN`` span, with the ``equal`` and ``alike`` spans that overlap it."""
    kinds = {"open": OPEN, "equal": EQUAL, "alike": ALIKE}
    span_struct = struct("start", "end")
    span_lists = (
        collect_list(when(col("kind") == kind, span_struct)).alias(name)
        for name, kind in kinds.items()
    )
    unresolved_docs = (
        tagged_spans.groupBy(*DOC_KEY).agg(*span_lists).filter(size("open") > 0)
    )
    start, end = col("start"), col("end")
    regions = texts.join(hint_no_broadcast(unresolved_docs), DOC_KEY).select(
        *DOC_KEY, "text", "equal", "alike", inline("open")
    )

    def filter_overlapping(name: str) -> Column:
        return F.filter(
            name, lambda span: (span["start"] < end) & (span["end"] > start)
        ).alias(name)

    region_id = xxhash64(*DOC_KEY, start).alias("region")
    excerpt = slice_bytes(col("text"), start, end).alias("text")
    return materialize(
        regions.select(
            region_id,
            *DOC_KEY,
            start,
            excerpt,
            filter_overlapping("equal"),
            filter_overlapping("alike"),
        )
    )


def _find_distinct_passages(
    regions: pa.RecordBatch, config: PassageDedupConfig
) -> tuple[_TokenizedTexts, np.ndarray, np.ndarray]:
    """Find the passages that are not exact duplicates of an earlier one.

    Return the tokenized texts, the flat positions of those passages, and a mask of the ones that are still unmatched.
    """
    tokenized = _TokenizedTexts.of(regions["text"], config)
    _, positions = passage_digests(tokenized.tokens, config.span)
    rows, starts, _ = tokenized.locate(positions, config.words)
    start_keys = rows << 32 | starts + regions["start"].to_numpy()[rows]

    def is_outside_spans(name: str) -> np.ndarray:
        span_rows = np.repeat(
            np.arange(len(regions)), regions[name].value_lengths().to_numpy()
        )
        span_starts, span_ends = (
            np.sort(span_rows << 32 | bound.to_numpy())
            for bound in regions[name].flatten().flatten()
        )
        return np.searchsorted(span_starts, start_keys, "right") == np.searchsorted(
            span_ends, start_keys, "right"
        )

    is_distinct = is_outside_spans("equal")
    return tokenized, positions[is_distinct], is_outside_spans("alike")[is_distinct]


def _prefix_runs(regions: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return the ``text`` of each run of passages sharing a rare ``shingle``; ``waiting`` flags unmatched runs."""

    def list_shingles(batch: pa.RecordBatch) -> list:
        tokenized, positions, _ = _find_distinct_passages(batch, config)
        min_sizes = min_set_sizes(tokenized.tokens.values, positions, config.span)
        in_passage = min_sizes > 0
        return [
            tokenized.tokens.values[in_passage].view(np.int64),
            batch["region"].take(tokenized.tokens.rows[in_passage]),
            min_sizes[in_passage],
        ]

    def extract_runs(batch: pa.RecordBatch) -> list:
        tokenized, positions, is_unmatched = _find_distinct_passages(batch, config)
        recurring, counts, min_sizes = (
            column.to_numpy() for column in batch["recurring"].flatten().flatten()
        )
        order = np.argsort(recurring)
        tokens = tokenized.tokens.values.view(np.int64)
        lookup_indices = find_sorted(recurring[order], tokens)
        counts = np.append(counts[order], 1)[lookup_indices]
        min_sizes = np.append(min_sizes[order], config.span)[lookup_indices]
        shingles, indices = prefix_tokens(
            tokens, counts, min_sizes, positions, config.span, config.exact_threshold
        )
        positions = positions[indices]
        is_unmatched = is_unmatched[indices]
        is_start = is_run_start(
            shingles,
            tokenized.tokens.row_at(positions),
            positions - np.arange(len(indices)),
            is_unmatched,
        )
        run_starts, lengths = split_long_runs(is_start, config.span)
        rows, starts, ends = tokenized.locate(
            positions[run_starts], lengths - 1 + config.words
        )
        excerpts = [
            tokenized.data[row][start:end].tobytes()
            for row, start, end in zip(rows, starts, ends)
        ]
        locations = (
            *batch.select(DOC_KEY).take(rows).columns,
            starts + batch["start"].to_numpy()[rows],
        )
        return [shingles[run_starts], *locations, is_unmatched[run_starts], excerpts]

    occurrences = map_texts(
        regions, list_shingles, "shingle long, region long, smallest int"
    )
    shingle_stats = occurrences.groupBy("shingle").agg(
        group_size(), F.min("smallest").alias("smallest")
    )
    shared_shingles = skew_join_groups(
        occurrences.drop("smallest"),
        materialize(shingle_stats.filter("group_size > 1")),
        ["shingle"],
    )
    stats_list = collect_list(struct("shingle", "group_size", "smallest")).alias(
        "recurring"
    )
    with_stats = regions.join(
        hint_no_broadcast(shared_shingles.groupBy("region").agg(stats_list)), "region"
    )
    return map_texts(
        with_stats,
        extract_runs,
        "shingle long, id long, fingerprint long, start int, waiting boolean, text binary",
    )


def _find_near_duplicate_spans(
    runs: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Return the spans of unmatched passages that are similar to an earlier passage with the same ``shingle``.

    ``runs`` must be materialized. A ``cell`` pairs one block of a shingle's unmatched runs (the probe side) with one
    block of all its runs (the index side).
    """
    run_counts = runs.groupBy("shingle").agg(
        group_size(), count_if("waiting").alias("n_waiting")
    )
    candidates = skew_join_groups(
        runs,
        materialize(run_counts.filter("group_size > 1 AND n_waiting > 0")),
        ["shingle"],
    )
    n_probe_blocks, n_index_blocks = (
        ceil(col(count) / RUNS_PER_BLOCK) for count in ("n_waiting", "group_size")
    )
    probe_block, index_block = (
        pmod(xxhash64(*DOC_KEY, "start"), count)
        for count in (n_probe_blocks, n_index_blocks)
    )

    def pair_blocks(probe_block: Column, index_block: Column) -> Column:
        return struct(probe_block.alias("lot"), index_block.alias("block"))

    index_pairs = transform(
        sequence(lit(0), n_probe_blocks - 1),
        lambda block: pair_blocks(block, index_block),
    )
    probe_pairs = transform(
        sequence(lit(0), n_index_blocks - 1),
        lambda block: pair_blocks(probe_block, block),
    )
    replicated = candidates.select(
        "*",
        inline(
            when(col("waiting"), array_union(index_pairs, probe_pairs)).otherwise(
                index_pairs
            )
        ),
    )
    cell = xxhash64("shingle", "lot", "block")
    is_probe = col("waiting") & (col("lot") == probe_block)
    cells = replicated.select(
        cell.alias("cell"), *DOC_KEY, "start", is_probe.alias("waiting"), "text"
    )
    sorted_cells = cells.repartition(
        get_shuffle_partitions(runs.sparkSession), "cell"
    ).sortWithinPartitions("cell", *DOC_KEY, "start")
    return map_batches(
        sorted_cells,
        lambda batches: (
            _compare_within_cells(batch, config) for batch in _rebatch_by_cell(batches)
        ),
        "id long, fingerprint long, start int, end int",
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by ``cell`` so that no cell is split across batches."""
    buffered = []
    for sub_batch in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_text_batches(batch["text"])
    ):
        cells = sub_batch["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        if last_cell_start or (
            buffered and buffered[-1]["cell"][0].as_py() != cells[0]
        ):
            yield pa.concat_batches([*buffered, sub_batch[:last_cell_start]])
            buffered = []
        buffered.append(sub_batch[last_cell_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _compare_within_cells(runs: pa.RecordBatch, config: PassageDedupConfig) -> list:
    """Return ``DOC_KEY``, start and end of the probe passages that are similar to an earlier one in the same cell."""
    tokenized = _TokenizedTexts.of(runs["text"], config)
    offsets = runs["start"].to_numpy()
    cells, *keys = (runs[name].to_numpy() for name in ("cell", *DOC_KEY))
    _, positions = passage_digests(tokenized.tokens, config.span)
    rows, starts, ends = tokenized.locate(positions, config.words)
    # Pack the document index into the high bits so that byte offsets sort passages in corpus order.
    base_offsets = (np.cumsum(is_run_start(cells, *keys)) << 32 | offsets)[rows]
    order = np.argsort(base_offsets + starts, kind="stable")
    positions, rows, starts, ends = (
        values[order]
        for values in (positions, rows, base_offsets + starts, base_offsets + ends)
    )
    n_earlier = np.searchsorted(ends, starts, "right")
    is_probe = runs["waiting"].to_numpy(zero_copy_only=False)[rows]
    matches = [np.empty((2, 0), np.int64)]
    for low, high in pairwise([*np.flatnonzero(is_run_start(cells[rows])), len(rows)]):
        if len(
            probes := np.flatnonzero(is_probe[low:high] & (n_earlier[low:high] > low))
        ):
            cell_positions = positions[low:high]
            limits = n_earlier[low + probes] - low
            tokens = tokenized.tokens.values[
                cell_positions.min() : cell_positions.max() + config.span
            ]
            matched, first, last = find_earlier_matches(
                tokens,
                cell_positions - cell_positions.min(),
                probes,
                limits,
                config.span,
                config.exact_threshold,
            )
            matches.append(
                [cell_positions[matched] + first, last - first + config.shingle_words]
            )
    rows, starts, ends = _merge_row_spans(
        np.stack(tokenized.locate(*np.hstack(matches)))
    )
    return [
        *runs.select(DOC_KEY).take(rows).columns,
        starts + offsets[rows],
        ends + offsets[rows],
    ]
