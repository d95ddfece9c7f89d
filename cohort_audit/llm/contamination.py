"""Detect short benchmark items in long documents using a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between an item and a long document even when the document contains
the whole item. As in LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, so that containment
implies a known similarity. A partition with sets of up to ``u`` shingles is probed with sliding windows of ``2u``
shingles at stride ``u``. A contained item falls within one of these windows and covers over a quarter of it.

Items that share a MinHash value with any window are then verified against all shingles of the document. Item shingles
and signatures are computed on the executors. If the items fit in one block, an in-memory index is shipped to each task.
Otherwise items and windows are joined on MinHash values, so the documents are read twice regardless of the item count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    length,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from cohort_audit.llm.documents import (
    DOC_KEY,
    ROW_OVERHEAD_BYTES,
    select_keyed_texts,
    map_batches,
    map_texts,
    hint_no_broadcast,
    materialize_results,
    text_bytes,
    iter_text_batches,
    unpack_documents,
    join_results,
)
from cohort_audit.llm.ragged import (
    RaggedArray,
    distinct,
    find_sorted,
    is_run_start,
    concat_ranges,
)
from cohort_audit.llm.shingles import (
    WHITESPACE_PUNCTUATION_TRANSLATION,
    HashedWords,
    odd_multipliers,
    mix64,
)
from cohort_audit.runtime import materialize

# With this many hash functions, the false negative rate for a passage containing 80% of an item is about 1e-6.
NUM_HASHES = 64
FILTER_BITS = 22
# A fixed-size bitmap filters out most MinHash values that match no item before the join. It has no false negatives.
JOIN_FILTER_BITS = 26
HITS_SCHEMA = "id long, fingerprint long, item_id long, containment double"


@dataclass(frozen=True)
class ContaminationConfig:
    """A document is contaminated if it contains at least a ``threshold`` fraction of an item's distinct shingles.

    Text is split on ASCII whitespace and punctuation, and A-Z are lowercased. Items shorter than ``shingle_words`` are
    matched as a single phrase. Items shorter than ``min_words`` are too short to indicate contamination and never match.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    min_words: int = 3


@dataclass(frozen=True)
class SizePartition:
    """Inverted MinHash index over items of similar size. Row ``i`` of ``holders`` is the posting list of ``keys[i]``."""

    keys: np.ndarray
    holders: RaggedArray
    may_hold: np.ndarray

    @classmethod
    def of(cls, items: np.ndarray, signatures: np.ndarray) -> SizePartition:
        """Build the index from the item indices in ``items`` and one MinHash signature per item."""
        keys = (
            signatures.astype(np.int64) * NUM_HASHES + np.arange(NUM_HASHES)
        ).ravel()
        order = np.argsort(keys)
        run_starts = np.flatnonzero(is_run_start(keys[order]))
        bitmap = np.zeros(min(1 << FILTER_BITS, 256 << len(keys).bit_length()), bool)
        bitmap[signatures & len(bitmap) - 1] = True
        return cls(
            keys[order[run_starts]],
            RaggedArray(items[order // NUM_HASHES], np.append(run_starts, len(keys))),
            bitmap,
        )

    def probe(self, windows: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each document's row index and the items that share a MinHash value with any of its windows."""
        values = windows.values.ravel()
        positions = np.flatnonzero(self.may_hold.take(values & len(self.may_hold) - 1))
        entries = find_sorted(
            self.keys,
            values[positions].astype(np.int64) * NUM_HASHES + positions % NUM_HASHES,
        )
        rows = windows.row_at(positions[entries >= 0] // NUM_HASHES)
        entries = entries[entries >= 0]
        run_starts = np.flatnonzero(is_run_start(rows))
        offsets = self.holders.offsets
        for row, hits in zip(
            rows[run_starts], map(distinct, np.split(entries, run_starts[1:]))
        ):
            yield row, distinct(
                self.holders.values[
                    concat_ranges(offsets[hits], offsets[hits + 1] - offsets[hits])
                ]
            )


@dataclass(frozen=True)
class ItemIndex:
    """Index of items with ``width``-word shingles, partitioned by set size rounded up to a power of two."""

    width: int
    item_ids: pa.Array
    sets: RaggedArray
    partitions: dict[int, SizePartition]

    @classmethod
    def of(cls, items: pa.Table, width: int) -> ItemIndex:
        """Build the index from :func:`_with_minhash_signatures` rows that all have the given ``width``."""
        sets = _unpack(items["shingles"].combine_chunks(), np.uint64)
        bounds = items["bound"].to_numpy()
        signatures = _unpack(
            items["signature"].combine_chunks(), np.uint32
        ).values.reshape(-1, NUM_HASHES)
        rows_by_bound = {
            int(bound): np.flatnonzero(bounds == bound) for bound in distinct(bounds)
        }
        partitions = {
            bound: SizePartition.of(rows, signatures[rows])
            for bound, rows in rows_by_bound.items()
        }
        return cls(width, items["item_id"].combine_chunks(), sets, partitions)

    def search(
        self, words: HashedWords, threshold: float
    ) -> Iterator[tuple[int, int | None, float]]:
        """Yield (text row index, item id, exact containment) for each match that meets ``threshold``."""
        shingles = words.shingles(self.width)
        candidates = {}
        for stride, windows in _window_signatures(
            shingles, min(self.partitions), max(self.partitions)
        ):
            for row, items in (
                self.partitions[stride].probe(windows)
                if stride in self.partitions
                else ()
            ):
                candidates.setdefault(row, []).append(items)
        sizes = self.sets.lengths
        for row, item_arrays in candidates.items():
            items = np.concatenate(item_arrays)
            item_sets = RaggedArray.of_lengths(
                self.sets.values[concat_ranges(self.sets.offsets[items], sizes[items])],
                sizes[items],
            )
            scores = _containment(item_sets, shingles[row])
            for item, score in zip(
                items[scores >= threshold], scores[scores >= threshold]
            ):
                yield row, self.item_ids[item].as_py(), score


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids`` and their maximum ``containment`` (0 if none match).

    Existing columns with those names are replaced. ``items`` has an integer ``item_id`` and a ``text``. It is indexed
    in memory up to about ``block_bytes`` and joined if larger; both strategies give the same result.

    Null and empty texts never match, on either side. An item with a null id flags documents but is not listed. Items
    are deduplicated, and each row of ``docs`` is evaluated on its own text, regardless of its id.
    """
    joined = join_results(
        docs, _compute_contamination(docs, items, config, block_bytes)
    )
    return unpack_documents(
        joined,
        contaminated=col("containment").isNotNull(),
        item_ids=coalesce("item_ids", array()),
        containment=coalesce("containment", lit(0.0)),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the rows that :func:`find_contamination` does not flag as contaminated."""
    return unpack_documents(
        join_results(
            docs, _compute_contamination(docs, items, config, block_bytes), "anti"
        )
    )


def _compute_contamination(
    docs: DataFrame, items: DataFrame, config: ContaminationConfig, block_bytes: int
) -> DataFrame:
    def search() -> DataFrame:
        unique_items = materialize(
            items.select(
                col("item_id").cast("long"), text_bytes().alias("text")
            ).distinct()
        )
        num_blocks = math.ceil(
            (
                unique_items.agg(F.sum(length("text") + ROW_OVERHEAD_BYTES)).first()[0]
                or 1
            )
            / block_bytes
        )
        texts = select_keyed_texts(docs)
        hashed_items = _with_minhash_signatures(unique_items, config)
        if num_blocks == 1:
            hits = materialize(
                _find_hits_by_index(texts, hashed_items.toArrow(), config)
            )
        else:
            hits = materialize(
                _find_hits_by_join(texts, materialize(hashed_items), num_blocks, config)
            )
        item_ids = sort_array(collect_set("item_id")).alias("item_ids")
        return hits.groupBy(*DOC_KEY).agg(
            item_ids, F.max("containment").alias("containment")
        )

    return materialize_results(docs.sparkSession, search)


def _with_minhash_signatures(
    items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Compute the partition (``width``, ``bound``), ``shingles`` and MinHash ``signature`` of items with enough words."""

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_batches(batch["text"])
        ):
            word_counts = _tokenize(rows["text"]).hashes.lengths
            widths = np.where(
                word_counts >= config.min_words,
                np.minimum(word_counts, config.shingle_words),
                0,
            )
            for width in distinct(widths[widths > 0]):
                group = rows.filter(widths == width)
                sets = _tokenize(group["text"]).shingle_sets(int(width))
                hashes32, bounds = sets.values.astype(np.uint32), 1 << np.ceil(
                    np.log2(sets.lengths)
                ).astype(int)
                signatures = np.column_stack(
                    [
                        np.minimum.reduceat(hashes32 * m, sets.offsets[:-1])
                        for m in multipliers
                    ]
                )
                packed = (
                    [values[row].tobytes() for row in range(len(group))]
                    for values in (sets, signatures)
                )
                yield [
                    group["item"],
                    group["item_id"],
                    np.full(len(group), width),
                    bounds,
                    *packed,
                ]

    multipliers = _minhash_multipliers()
    keyed_items = items.withColumn("item", xxhash64("item_id", "text"))
    return map_batches(
        keyed_items,
        compute_signatures,
        "item long, item_id long, width long, bound long, shingles binary, signature binary",
    )


def _find_hits_by_index(
    texts: DataFrame, items: pa.Table, config: ContaminationConfig
) -> DataFrame:
    widths = items["width"].to_numpy()
    indexes = [
        ItemIndex.of(items.filter(widths == width), int(width))
        for width in distinct(widths)
    ]

    def search(batch: pa.RecordBatch) -> list:
        words = _tokenize(batch["text"])
        hits = [
            hit for index in indexes for hit in index.search(words, config.threshold)
        ]
        rows, item_ids, scores = map(list, zip(*hits)) if hits else ([], [], [])
        return [
            *batch.select(DOC_KEY).take(pa.array(rows, pa.int64())).columns,
            item_ids,
            scores,
        ]

    return map_texts(texts, search, HITS_SCHEMA)


def _find_hits_by_join(
    texts: DataFrame, items: DataFrame, num_blocks: int, config: ContaminationConfig
) -> DataFrame:
    """Verify each document against its candidates in the materialized ``items``, with at most one block per row."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_batches(batch["text"])
        ):
            words, widths = _tokenize(rows["text"]), rows["width"].to_pylist()
            shingles = {width: words.shingles(width) for width in set(widths)}
            item_sets = (
                _unpack(row_items.values.field("shingles"), np.uint64)
                for row_items in rows["items"]
            )
            scores = np.concatenate(
                [
                    _containment(sets, shingles[widths[row]][row])
                    for row, sets in enumerate(item_sets)
                ]
            )
            row_indices = np.repeat(
                np.arange(len(rows)), rows["items"].value_lengths().to_numpy()
            )
            yield [
                *rows.select(DOC_KEY).take(row_indices).columns,
                rows["items"].flatten().field("item_id"),
                scores,
            ]

    pairs = _find_candidates_by_join(texts, items).join(items.hint("merge"), "item")
    item_list = collect_list(struct("item_id", "shingles")).alias("items")
    candidates = pairs.groupBy(
        *DOC_KEY, "width", pmod("item", lit(num_blocks)).alias("block")
    ).agg(item_list)
    return map_batches(
        texts.join(hint_no_broadcast(candidates), DOC_KEY), verify, HITS_SCHEMA
    ).filter(col("containment") >= config.threshold)


def _find_candidates_by_join(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return (``DOC_KEY``, ``item``) pairs where a window and an item match on partition, hash index and MinHash."""

    def compute_item_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            signatures = _unpack(batch["signature"], np.uint32).values.reshape(
                -1, NUM_HASHES
            )
            keys = _join_keys(
                batch["width"].to_numpy(), batch["bound"].to_numpy(), signatures
            )
            yield [keys, np.repeat(batch["item"].to_numpy(), NUM_HASHES)]

    item_keys = map_batches(
        items.drop("shingles"), compute_item_keys, "key long, item long"
    )
    partitions = dict(items.groupBy("width").agg(collect_set("bound")).collect())
    bitmap = np.zeros(1 << JOIN_FILTER_BITS - 6, np.int64)
    slots = item_keys.groupBy(
        shiftright("key", 6).bitwiseAND(len(bitmap) - 1).alias("slot")
    )
    slot_bits = slots.agg(
        expr("bit_or(shiftleft(1L, int(key & 63)))").alias("bits")
    ).toArrow()
    bitmap[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()

    def compute_window_keys(batch: pa.RecordBatch) -> list:
        words = _tokenize(batch["text"])
        candidates = [np.empty((2, 0), np.int64)]
        for width, bounds in partitions.items():
            for stride, windows in _window_signatures(
                words.shingles(width), min(bounds), max(bounds)
            ):
                if stride in bounds:
                    keys = _join_keys(
                        np.array([width]), np.array([stride]), windows.values
                    )
                    positions = np.flatnonzero(
                        bitmap[keys >> 6 & len(bitmap) - 1] >> (keys & 63) & 1
                    )
                    candidates.append(
                        [windows.row_at(positions // NUM_HASHES), keys[positions]]
                    )
        rows, keys = np.hstack(candidates)
        order = np.lexsort((keys, rows))
        unique_indices = order[is_run_start(rows[order], keys[order])]
        return [
            *batch.select(DOC_KEY).take(rows[unique_indices]).columns,
            keys[unique_indices],
        ]

    window_keys = map_texts(
        texts, compute_window_keys, "id long, fingerprint long, key long"
    )
    return (
        window_keys.join(item_keys.hint("merge"), "key")
        .select(*DOC_KEY, "item")
        .distinct()
    )


def _join_keys(
    widths: np.ndarray, bounds: np.ndarray, signatures: np.ndarray
) -> np.ndarray:
    """Hash each (partition, hash index, MinHash value) into a join key, in row-major order."""
    partitions = mix64((widths << 32 | bounds).astype(np.uint64))[:, None]
    return (
        mix64(partitions + (np.arange(NUM_HASHES, dtype=np.uint64) << 32 | signatures))
        .view(np.int64)
        .ravel()
    )


def _containment(sets: RaggedArray, shingles: np.ndarray) -> np.ndarray:
    """Return the fraction of each set that is present in ``shingles``."""
    return (
        np.add.reduceat(
            find_sorted(np.sort(shingles), sets.values) >= 0, sets.offsets[:-1]
        )
        / sets.lengths
    )


def _unpack(packed: pa.Array, dtype: type) -> RaggedArray:
    raw = RaggedArray.of_bytes(packed)
    return RaggedArray(raw.values.view(dtype), raw.offsets // np.dtype(dtype).itemsize)


def _tokenize(texts: pa.Array) -> HashedWords:
    return HashedWords.of(
        RaggedArray.of_bytes(texts), WHITESPACE_PUNCTUATION_TRANSLATION
    )


def _minhash_multipliers() -> np.ndarray:
    return odd_multipliers(NUM_HASHES).astype(np.uint32)


def _window_signatures(
    shingles: RaggedArray, stride: int, max_stride: int
) -> Iterator[tuple[int, RaggedArray]]:
    """Yield each stride, doubling up to ``max_stride``, with the signatures of every text's ``2 * stride`` windows."""
    counts = -(-shingles.lengths // stride)
    starts = np.repeat(shingles.offsets[:-1], counts) + stride * concat_ranges(
        np.zeros_like(counts), counts
    )
    last_indices = np.repeat(shingles.offsets[1:] - 1, counts)
    hashes32 = shingles.values.astype(np.uint32)[
        np.minimum(starts + np.arange(stride)[:, None], last_indices)
    ]
    signatures = np.column_stack(
        [(hashes32 * m).min(axis=0) for m in _minhash_multipliers()]
    )
    while stride <= max_stride:
        positions = concat_ranges(np.zeros_like(counts), counts)
        next_indices = np.arange(len(positions)) + (
            positions + 1 < np.repeat(counts, counts)
        )
        windows = np.minimum(signatures, signatures[next_indices])
        yield stride, RaggedArray.of_lengths(windows, counts)
        # Each even-numbered window covers one stride of the next size, so reuse its signature.
        signatures = windows[positions % 2 == 0]
        counts = -(-counts // 2)
        stride = 2 * stride
