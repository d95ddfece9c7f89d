"""Count tokens under a unigram model, using a trie to share Viterbi computation across common prefixes.

A unigram model scores each vocabulary piece and picks the segmentation with the highest total score. The best
segmentation of a prefix does not depend on what follows, so each task inserts its distinct pre-tokens into a trie,
computes one forward score per node, and reads each pre-token's count from its terminal node.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, nullif, replace

from cohort_audit.llm.documents import pack_documents, make_text_udf, unpack_documents
from cohort_audit.llm.ragged import (
    RaggedArray,
    find_sorted,
    is_run_start,
    concat_ranges,
)

# The character SentencePiece uses to represent a space.
WORD_BOUNDARY_MARKER = "▁"
# Bytes of text per trie. Larger batches rescore fewer repeated pre-tokens.
TRIE_TEXT_BYTES = 4 << 20
# Fixed-point scale for scores, so that sums and tie comparisons are exact.
SCORE_SCALE = 1 << 20
# Penalty for an out-of-vocabulary byte, relative to the score of the rarest piece.
FALLBACK_PENALTY = 10.0
# From this depth on, a trie level with at most this many branches is faster to traverse one branch at a time.
LONE_BRANCH_DEPTH, LONE_BRANCHES = 128, 32


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary stored as a byte-level automaton. State 0 is the start, and ``edges[i]`` leads to state ``i + 1``.

    Each edge is encoded as ``256 * source_state + byte``. ``scores`` is ``-inf`` for states where no piece ends.
    ``joined`` marks the byte pairs that are adjacent in at least one piece.
    """

    edges: np.ndarray
    scores: np.ndarray
    joined: np.ndarray

    @classmethod
    def of(cls, log_probabilities: Mapping[str, float]) -> UnigramModel:
        """Build a model from piece log-probabilities, with byte fallback for out-of-vocabulary input."""
        fallback = min(log_probabilities.values(), default=0.0) - FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback for byte in range(256)}
        pieces |= {
            piece.replace(WORD_BOUNDARY_MARKER, " ").encode(): score
            for piece, score in log_probabilities.items()
            if piece
        }
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        states = {
            prefix: state
            for state, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        joined = np.zeros(1 << 16, bool)
        joined[
            [int.from_bytes(prefix[-2:]) for prefix in states if len(prefix) > 1]
        ] = True
        edges = np.array(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in states if prefix]
        )
        scores = np.array([pieces.get(prefix, -math.inf) for prefix in states])
        return cls(edges, np.round(scores * SCORE_SCALE), joined)

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        """Load the vocabulary from a SentencePiece model file accessible to the application.

        BPE models store merge ranks instead of log-probabilities. Their pieces are assigned probabilities by rank
        using Zipf's law, so token counts only approximate those of the original tokenizer.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([processor.get_score(piece_id) for piece_id in ids])
        if (scores == np.round(scores)).all():
            ranks = np.arange(1, len(ids) + 1)
            scores = -np.log(ranks * (1 / ranks).sum())
        return cls.of(dict(zip(processor.id_to_piece(ids), scores)))

    def count(self, texts: RaggedArray) -> np.ndarray:
        """Count the tokens in each text. Texts are split into pre-tokens at byte pairs that no piece contains."""
        data = texts.values
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        counts = self._terminal_counts(RaggedArray.of_bytes(pre_tokens.dictionary))[
            pre_tokens.indices.to_numpy()
        ]
        return np.diff(
            np.concatenate([[0], np.cumsum(counts)])[
                np.searchsorted(bounds, texts.offsets)
            ]
        )

    def _terminal_counts(self, pre_tokens: RaggedArray) -> np.ndarray:
        """Count the tokens in each pre-token by building the trie breadth-first and scoring each level as a batch.

        Each node has a row of *candidates*: partial piece matches that started at one of its ancestors. A candidate
        consists of an automaton state plus that ancestor's forward score and token count.
        """
        lengths = pre_tokens.lengths
        result = np.zeros(len(pre_tokens), np.int64)
        active_rows = np.arange(len(pre_tokens))
        nodes = np.zeros(len(pre_tokens), np.int64)
        candidates = RaggedArray(np.zeros(1, np.int64), np.arange(2))
        scores = np.zeros(1)
        counts = np.zeros(1, np.int64)
        depth = 0
        while len(active_rows) > (LONE_BRANCHES if depth >= LONE_BRANCH_DEPTH else 0):
            trie_edges = (
                nodes << 8 | pre_tokens.values[pre_tokens.offsets[active_rows] + depth]
            )
            children, nodes = np.unique(trie_edges, return_inverse=True)
            num_inherited = candidates.lengths[children >> 8]
            child_ids = np.repeat(np.arange(len(children)), num_inherited)
            source_indices = concat_ranges(
                candidates.offsets[children >> 8], num_inherited
            )
            states = (
                find_sorted(
                    self.edges,
                    candidates.values[source_indices] << 8
                    | (children & 255)[child_ids],
                )
                + 1
            )
            valid = np.flatnonzero(states)
            child_ids = child_ids[valid]
            states = states[valid]
            source_indices = source_indices[valid]
            scores = scores[source_indices]
            counts = counts[source_indices]

            # Every single byte is a piece, so each node has a complete match. Break ties by fewest tokens.
            starts = np.flatnonzero(is_run_start(child_ids))
            totals = scores + self.scores[states]
            best_scores = np.maximum.reduceat(totals, starts)
            best_counts = (
                np.minimum.reduceat(
                    np.where(totals == best_scores[child_ids], counts, depth), starts
                )
                + 1
            )
            offsets = np.append(starts, len(states)) + np.arange(len(starts) + 1)
            candidates = RaggedArray(np.insert(states, starts, 0), offsets)
            scores = np.insert(scores, starts, best_scores)
            counts = np.insert(counts, starts, best_counts)

            depth += 1
            is_terminal = lengths[active_rows] == depth
            result[active_rows[is_terminal]] = best_counts[nodes[is_terminal]]
            active_rows = active_rows[~is_terminal]
            nodes = nodes[~is_terminal]

        for row, node in zip(active_rows, nodes):
            span = slice(*candidates.offsets[node : node + 2])
            node_candidates = list(
                zip(
                    candidates.values[span].tolist(),
                    scores[span].tolist(),
                    counts[span].tolist(),
                )
            )
            result[row] = self._follow_branch(
                pre_tokens[row][depth:].tobytes(), node_candidates
            )
        return result

    def _follow_branch(
        self, suffix: bytes, candidates: list[tuple[int, float, int]]
    ) -> int:
        """Continue the Viterbi pass along one long branch from a node's ``candidates`` and return the token count."""
        transitions = dict(zip(self.edges.tolist(), itertools.count(1)))
        piece_scores = self.scores.tolist()
        for byte in suffix:
            candidates = [
                (target, *rest)
                for state, *rest in candidates
                if (target := transitions.get(state << 8 | byte))
            ]
            cost, num_tokens = min(
                (-score - piece_scores[state], count + 1)
                for state, score, count in candidates
            )
            candidates.append((0, -cost, num_tokens))
        return num_tokens


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text``. Requires no shuffle.

    As in SentencePiece, a space is prepended to each text. There is no other normalisation and no special tokens.
    Ties between segmentations are broken by fewest tokens. Null or empty text has 0 tokens.
    """
    count_udf = make_text_udf(
        lambda texts: pa.array(model.count(RaggedArray.of_bytes(texts))),
        "long",
        TRIE_TEXT_BYTES,
    )
    prefixed = concat(
        lit(" "),
        replace(nullif(col("text"), lit("")), lit(WORD_BOUNDARY_MARKER), lit(" ")),
    )
    return unpack_documents(
        pack_documents(docs, count_udf(prefixed.cast("binary")).alias("tokens")),
        n_tokens=col("tokens"),
    )
