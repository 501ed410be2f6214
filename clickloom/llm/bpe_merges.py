"""Vectorized byte-pair encoding (BPE) with a greedy fast path and an exact fallback.

A token sequence is the BPE encoding of a word if and only if every adjacent pair is the encoding of
its own concatenated text. A cheap greedy longest-match tokenization can therefore be validated pair
by pair, and only words that fail validation need the full merge algorithm.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

_ID_BITS = 32
_NO_MERGE_RANK = np.iinfo(np.int32).max

SHORT_WORD = 64

# Parallel arrays: token ids, and the index of the word each token belongs to.
Tokens = tuple[np.ndarray, np.ndarray]


class MergeTable:
    """A vocabulary's BPE merges in rank order, stored as (left, right, merged) token ids."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], n_ids: int):
        self._table = np.array(merges, np.int64).reshape(-1, 3)
        left, right, merged = self._table.T
        ranks = np.arange(len(merged))
        self._pairs = pd.Index(left << _ID_BITS | right)
        self._born = np.full(n_ids, -1)
        self._born[merged] = ranks
        if (self._born[merged] != ranks).any() or (
            self._born[[left, right]] >= ranks
        ).any():
            raise ValueError(
                "Every token must come from one merge, of tokens that exist by then"
            )

        # A token is unreachable if an earlier merge spans its two parts, so omit it from the trie.
        is_reachable = self.stay_apart(left, right, ranks)
        self._build_trie(self._table[is_reachable].tolist(), n_ids)

    def encode(self, symbols: np.ndarray, lengths: np.ndarray) -> Tokens:
        """Encode a batch of words, given their concatenated symbols and per-word lengths."""
        tokens, word_indices = self.propose(symbols, lengths)
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_valid_pair = self.stay_apart(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), _NO_MERGE_RANK),
        )
        needs_fallback = np.zeros(len(lengths), bool)
        needs_fallback[word_indices[pair_starts[~is_valid_pair]]] = True

        merged, fallback_indices = self.merge(
            symbols[np.repeat(needs_fallback, lengths)], lengths[needs_fallback]
        )
        validated = (
            tokens[~needs_fallback[word_indices]],
            word_indices[~needs_fallback[word_indices]],
        )
        return _sort_by_word(
            [validated, (merged, np.flatnonzero(needs_fallback)[fallback_indices])]
        )

    def propose(self, symbols: np.ndarray, lengths: np.ndarray) -> Tokens:
        """Return candidate tokens from greedy longest-match tokenization."""
        word_indices = np.repeat(np.arange(len(lengths)), lengths)
        ends = np.cumsum(lengths)
        word_end = ends[word_indices]

        # Traverse the trie from all positions at once, tracking the longest match for each.
        longest_match = symbols.copy()
        match_end = np.arange(1, len(symbols) + 1)
        starts = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        while len(starts):
            in_bounds = starts + depth < word_end[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
            edges = self._edges.get_indexer(nodes << _ID_BITS | symbols[starts + depth])
            starts = starts[edges >= 0]
            nodes = edges[edges >= 0] + self._n_ids
            depth = depth + 1
            is_token = self._token_at[nodes] >= 0
            longest_match[starts[is_token]] = self._token_at[nodes[is_token]]
            match_end[starts[is_token]] = starts[is_token] + depth

        is_token_start = np.zeros(len(symbols), bool)
        positions = ends - lengths
        while len(positions):
            is_token_start[positions] = True
            positions = match_end[positions][match_end[positions] < word_end[positions]]
        return longest_match[is_token_start], word_indices[is_token_start]

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no merge ranked below `rank_limit` spans.

        Undoes the merges that built both tokens in reverse rank order. At each step, the two parts
        at the boundary must not have a merge that precedes the one just undone. The leftmost merge
        wins ties.
        """
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            rank = self._pairs.get_indexer(left << _ID_BITS | right)
            can_merge = (rank >= 0) & (rank < rank_limit)
            is_separate[pending[can_merge]] = False
            last_rank = np.maximum(self._born[left], self._born[right])
            active = ~can_merge & (last_rank >= 0)
            pending = pending[active]
            left = left[active]
            right = right[active]
            last_rank = last_rank[active]
            undo_right = self._born[right] == last_rank
            left = np.where(undo_right, left, self._table[last_rank, 1])
            right = np.where(undo_right, self._table[last_rank, 0], right)
            rank_limit = last_rank + undo_right
        return is_separate

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> Tokens:
        """Apply merges in rank order. Short words are vectorized, one merge per word per step."""
        ends = np.cumsum(lengths)
        finished = [(symbols[:0], lengths[:0])]
        for word_idx in np.flatnonzero(lengths > SHORT_WORD):
            merged = self._merge_long(
                symbols[ends[word_idx] - lengths[word_idx] : ends[word_idx]].tolist()
            )
            finished.append((np.array(merged), np.full(len(merged), word_idx)))

        word_indices = np.repeat(np.arange(len(lengths)), lengths)
        active = lengths[word_indices] <= SHORT_WORD
        tokens = symbols
        while active.any():
            tokens = tokens[active]
            word_indices = word_indices[active]
            ranks = self._pairs.get_indexer(tokens[:-1] << _ID_BITS | tokens[1:])
            positions = np.flatnonzero(
                (ranks >= 0) & (word_indices[:-1] == word_indices[1:])
            )
            best_merge = np.full(len(lengths), _NO_MERGE_RANK << _ID_BITS)
            np.minimum.at(
                best_merge,
                word_indices[positions],
                ranks[positions] << _ID_BITS | positions,
            )

            can_merge = best_merge >> _ID_BITS < _NO_MERGE_RANK
            active = can_merge[word_indices]
            finished.append((tokens[~active], word_indices[~active]))
            rank, pos = np.divmod(best_merge[can_merge], 1 << _ID_BITS)
            tokens[pos], active[pos + 1] = self._table[rank, 2], False
        return _sort_by_word(finished)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one word using a priority queue, in O(n log n) time rather than O(n^2)."""
        rank_by_pair, merges = self._lookups
        tokens = [*symbols, -1]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        queue = [
            (rank_by_pair[pair], pos)
            for pos, pair in enumerate(pairwise(symbols))
            if pair in rank_by_pair
        ]
        heapq.heapify(queue)
        while queue:
            rank, pos = heapq.heappop(queue)
            left, right, merged = merges[rank]
            if tokens[pos] != left or tokens[next_pos[pos]] != right:
                continue
            tokens[pos], tokens[next_pos[pos]] = merged, -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            if (rank := rank_by_pair.get((tokens[prev_pos[pos]], merged))) is not None:
                heapq.heappush(queue, (rank, prev_pos[pos]))
            if (rank := rank_by_pair.get((merged, tokens[next_pos[pos]]))) is not None:
                heapq.heappush(queue, (rank, pos))
        return [token for token in tokens if token >= 0]

    @cached_property
    def _lookups(self) -> tuple[dict[tuple[int, int], int], list[list[int]]]:
        merges = self._table.tolist()
        return {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }, merges

    def _build_trie(self, merges: list[list[int]], n_ids: int) -> None:
        """Build the token trie. A base symbol's node is its id; edge k leads to `n_ids + k`."""
        symbols_by_token = {
            symbol: [symbol] for symbol in np.flatnonzero(self._born < 0).tolist()
        }
        edges: dict[int, int] = {}
        token_by_node: dict[int, int] = {}
        for left, right, merged in merges:
            if left in symbols_by_token and right in symbols_by_token:
                node, *suffix = symbols_by_token[merged] = (
                    symbols_by_token[left] + symbols_by_token[right]
                )
                for symbol in suffix:
                    node = edges.setdefault(
                        node << _ID_BITS | symbol, n_ids + len(edges)
                    )
                token_by_node[node] = merged
        self._n_ids = n_ids
        self._edges = pd.Index(list(edges), np.int64)
        self._token_at = np.full(n_ids + len(edges), -1)
        self._token_at[list(token_by_node)] = list(token_by_node.values())


def _sort_by_word(parts: Sequence[Tokens]) -> Tokens:
    tokens, word_indices = map(np.concatenate, zip(*parts))
    order = np.argsort(word_indices, kind="stable")
    return tokens[order], word_indices[order]
