"""Exact substring deduplication: remove every byte of any long substring that occurs more than once in a corpus.

A single suffix array over the whole corpus cannot be searched in parallel. Substrings are therefore sharded so that
identical ones always land in the same shard, and each task searches its shards with ``burrows_wheeler``:

1. A substring's *anchor* is its minimizer: the fixed-length n-gram with the smallest hash. Identical substrings share
   an anchor, as do long runs of adjacent ones. A substring whose anchor occurs once in the corpus is unique.
2. The remaining substrings are sharded by the location of their anchor's first occurrence. A duplicated passage is
   thus shuffled as one piece, and identical pieces are collapsed into a single row with a count.
3. Oversized shards are resharded by progressively longer anchors, and finally by the full substrings.

Hashes are only used for partitioning. Duplicates are identified from the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from cohort_audit.llm.burrows_wheeler import find_repeated_starts
from cohort_audit.llm.documents import (
    DOC_KEY,
    slice_bytes,
    merge_document_spans,
    select_keyed_texts,
    map_batches,
    hint_no_broadcast,
    materialize_results,
    text_bytes,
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
from cohort_audit.llm.ragged import RaggedArray, is_run_start
from cohort_audit.llm.shingles import odd_multipliers, mix64
from cohort_audit.runtime import materialize

MAX_LENGTH = 2048
MAX_SHARD_BYTES = 1 << 20
# Small shards are searched together, in blocks of at least this size.
BLOCK_BYTES = 1 << 17
# Anchors are computed for this many substrings at a time, regardless of text length.
SCAN_STRINGS = 1 << 16
# A piece's substrings start within one segment of their document, and each shard corresponds to a segment of another.
SEGMENT_BYTES = 8192
# In periodic text an anchor recurs every few bytes, so its runs are merged within windows of this size.
PERIODIC_RUN_BYTES = 256


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, replacing any existing columns with those names.

    A byte of UTF-8 text is removed if it is part of a ``length``-byte substring that also occurs elsewhere in the same
    or another document. All occurrences are removed, including overlapping ones, and matches never span documents.
    ``removed_spans`` lists the maximal runs as half-open byte offsets. ``kept_bytes`` is the remainder, and is binary
    because a span may split a multi-byte character. ``shard_bytes`` bounds task memory and does not affect the result.

    Null text is treated as empty. Each row is a separate document regardless of id, so duplicate rows match each other.
    """
    if not 1 <= length <= MAX_LENGTH or shard_bytes > MAX_SHARD_BYTES:
        raise ValueError(
            f"The length is 1 to {MAX_LENGTH} bytes, and a shard at most {MAX_SHARD_BYTES}"
        )
    anchor_sizes = sorted(
        {max(length // 3, 1), max(2 * length // 3, 1), max(9 * length // 10, 1), length}
    )

    def search() -> DataFrame:
        pieces = _shard_by_anchor(select_keyed_texts(docs), length, anchor_sizes[0])
        spans = merge_document_spans(
            _find_repeated_spans(pieces, DOC_KEY, length, anchor_sizes[1:], shard_bytes)
        )
        return spans.groupBy(*DOC_KEY).agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans")
        )

    joined = join_results(docs, materialize_results(docs.sparkSession, search))
    df = joined.withColumns(
        {"spans": coalesce("spans", array()), "data": text_bytes("doc.text")}
    )
    return unpack_documents(
        df,
        removed_spans=col("spans"),
        kept_bytes=remove_spans(col("data"), col("spans")),
    )


def anchor_runs(
    texts: RaggedArray, length: int, anchor_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Group the start offsets of all ``length``-byte substrings into runs that share an ``anchor_size``-byte anchor.

    Yields columns: text row index, run start, run end (exclusive), anchor hash and anchor occurrence count.
    """
    start_limits = texts.offsets[1:] - length + 1
    for offset in range(0, len(texts.values) - length + 1, SCAN_STRINGS):
        hashes = _ngram_hashes(
            texts.values[offset : offset + SCAN_STRINGS + length - 1], anchor_size
        )
        positions = _sliding_argmin(hashes, length - anchor_size + 1)
        first_row, last_row = texts.row_at(
            np.array([offset, offset + len(positions) - 1])
        )
        is_start = is_run_start(positions)
        is_start[texts.offsets[first_row + 1 : last_row + 1] - offset] = True

        starts = np.flatnonzero(is_start) + offset
        rows = texts.row_at(starts)
        ends = np.minimum(
            np.append(starts[1:], offset + len(positions)), start_limits[rows]
        )
        rows, starts, ends = (column[starts < ends] for column in (rows, starts, ends))
        anchors = hashes[positions[starts - offset]].view(np.int64)
        starts, ends = starts - texts.offsets[rows], ends - texts.offsets[rows]
        run_starts = np.flatnonzero(
            is_run_start(rows, anchors, starts // PERIODIC_RUN_BYTES)
        )
        counts = np.diff(np.append(run_starts, len(rows)))
        yield rows[run_starts], starts[run_starts], ends[
            run_starts + counts - 1
        ], anchors[run_starts], counts


def _ngram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """Hash every byte n-gram by repeatedly doubling the covered length."""
    hashes, covered = data.astype(np.uint64), 1
    for multiplier in odd_multipliers((n - 1).bit_length()):
        step = min(covered, n - covered)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        covered = covered + step
    return mix64(hashes)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _shard_by_anchor(texts: DataFrame, length: int, anchor_size: int) -> DataFrame:
    """Extract (``start``, ``shard``, ``piece``) rows so each substring with a repeated anchor is in exactly one piece."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows, *run in anchor_runs(
                RaggedArray.of_bytes(batch["text"]), length, anchor_size
            ):
                yield [batch["id"].take(rows), batch["fingerprint"].take(rows), *run]

    runs = map_batches(
        texts,
        scan,
        "id long, fingerprint long, start int, end int, anchor long, times int",
    )
    repeated = find_duplicate_key_rows(runs, "anchor", col("times")).withColumn(
        "stretch", floor(col("start") / SEGMENT_BYTES)
    )
    sharded = with_group_aggregate(
        repeated, "anchor", xxhash64(F.min(struct(*DOC_KEY, "stretch"))).alias("shard")
    )
    piece = slice_bytes(col("text"), col("start"), col("end") + (length - 1)).alias(
        "piece"
    )
    spans = materialize(merge_document_spans(sharded, ["stretch", "shard"]))
    return texts.join(hint_no_broadcast(spans), DOC_KEY).select(
        *DOC_KEY, "start", "shard", piece, lit(1).alias("copies")
    )


def _find_repeated_spans(
    pieces: DataFrame,
    key_cols: Sequence[str],
    length: int,
    next_anchor_sizes: Sequence[int],
    shard_bytes: int,
) -> DataFrame:
    """Find the spans (``start``, ``end``) of repeated substrings in each source text, identified by ``key_cols``."""
    hashed = materialize(pieces.withColumn("digest", unhex(sha2("piece", 256))))
    unique_pieces = materialize(
        hashed.groupBy("shard", "digest", "piece").agg(F.sum("copies").alias("copies"))
    )
    shard_sizes = unique_pieces.groupBy("shard").agg(
        F.sum(F.length("piece")).alias("bytes"), group_size()
    )
    oversized = materialize(shard_sizes.filter(col("bytes") > shard_bytes))
    if not next_anchor_sizes or oversized.isEmpty():
        matches = _search_shards(unique_pieces, length)
    else:
        flagged = skew_join_groups(unique_pieces, oversized, ["shard"], "left")
        resharded = _reshard_pieces(
            flagged.filter("bytes IS NOT NULL"), length, next_anchor_sizes[0]
        )
        resharded_matches = _find_repeated_spans(
            resharded, ["parent", "copies"], length, next_anchor_sizes[1:], shard_bytes
        )
        matches = _search_shards(flagged.filter("bytes IS NULL"), length).union(
            resharded_matches
        )

    spans = collect_list(
        struct(col("start").alias("skipped"), col("end").alias("reached"))
    ).alias("spans")
    piece_spans = materialize(
        matches.groupBy("digest").agg(spans, F.max("copies").alias("group_size"))
    )
    joined = skew_join_groups(
        hashed.select(*key_cols, "start", "digest"), piece_spans, ["digest"]
    )
    start = col("start") + col("skipped")
    end = col("start") + col("reached")
    return joined.select(*key_cols, "start", inline("spans")).select(
        *key_cols, start.alias("start"), end.alias("end")
    )


def _reshard_pieces(pieces: DataFrame, length: int, anchor_size: int) -> DataFrame:
    """Split each ``parent`` piece into smaller pieces, with one shard per anchor."""

    def split_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            parents = RaggedArray.of_bytes(batch["piece"])
            for rows, starts, ends, anchors, _ in anchor_runs(
                parents, length, anchor_size
            ):
                spans = zip(rows, starts, ends + length - 1)
                children = [
                    parents[row][start:end].tobytes() for row, start, end in spans
                ]
                yield [
                    batch["digest"].take(rows),
                    starts,
                    anchors,
                    children,
                    batch["copies"].take(rows),
                ]

    schema = "parent binary, start int, shard long, piece binary, copies long"
    return map_batches(pieces.select("digest", "piece", "copies"), split_pieces, schema)


def _search_shards(pieces: DataFrame, length: int) -> DataFrame:
    """Return ``digest``, ``copies`` and the spans (``start``, ``end``) of repeated substrings within each piece."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in _rebatch_by_shard(batches):
            texts = RaggedArray.of_bytes(block["piece"])
            starts = np.flatnonzero(
                find_repeated_starts(texts, block["copies"].to_numpy(), length)
            )
            rows = texts.rows[starts]
            run_starts = np.flatnonzero(
                is_run_start(starts - np.arange(len(starts)), rows)
            )
            rows = rows[run_starts]
            run_lengths = np.diff(np.append(run_starts, len(starts)))
            starts = starts[run_starts] - texts.offsets[rows]
            yield [
                block["digest"].take(rows),
                block["copies"].take(rows),
                starts,
                starts + run_lengths + length - 1,
            ]

    by_shard = (
        pieces.select("shard", "digest", "piece", "copies")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return map_batches(
        by_shard, search, "digest binary, copies long, start int, end int"
    )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by shard so that no shard is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        byte_offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(rows["piece"]).to_numpy())]
        )
        start = 0
        for boundary in np.flatnonzero(is_run_start(rows["shard"].to_numpy())):
            if byte_offsets[boundary] - byte_offsets[start] >= BLOCK_BYTES:
                yield rows[start:boundary]
                start = boundary
        pending = [rows[start:]]
    yield from pending
