"""Batch byte-pair encoding (BPE) over a trie, so each shared prefix is encoded only once.

Removing the last token from a word's encoding gives the encoding of the remaining prefix, so
storing one *last token* per prefix is enough to reconstruct every encoding. A prefix's last token
is the unique token that ends there and is compatible with the preceding prefix's last token,
meaning that BPE would encode their concatenation as those same two tokens.

Token matching and pair compatibility checks are vectorized across all nodes. The depth-first
traversal only has to propagate each last token to the node's descendants.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from waxledger.llm.batches import to_code_points, lengths_to_offsets, chunk_slices

_NOT_MERGED = -1
_INFINITE_RANK = 1 << 30
_NO_TOKEN = -1
_ROOT = -1
_ID_BITS = 24
_MAX_PAIRS_PER_BATCH = 1 << 19


class _TokenMatches(NamedTuple):
    """Token matches in the trie, sorted by end node. ``starts`` holds the node before each match."""

    nodes: np.ndarray
    starts: np.ndarray
    tokens: np.ndarray


class Trie(NamedTuple):
    """The nodes of a trie in depth-first order, and the node at which each word ends."""

    symbols: np.ndarray
    parents: np.ndarray
    word_ends: np.ndarray

    @classmethod
    def of_sorted(cls, symbols: np.ndarray, lengths: np.ndarray) -> Trie:
        """Build a trie from distinct sorted words.

        Each word adds nodes starting at its first mismatch with the previous word.
        """
        offsets = lengths_to_offsets(lengths)
        positions = np.arange(len(symbols))
        depths = positions - np.repeat(offsets[:-1], lengths) + 1
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        matches_prev = (depths <= prev_lengths) & (
            symbols == symbols[positions - prev_lengths]
        )
        mismatch_counts = lengths_to_offsets(~matches_prev)
        is_node = mismatch_counts[1:] > np.repeat(
            mismatch_counts[offsets[:-1]], lengths
        )
        word_ends = lengths_to_offsets(is_node)[offsets[1:]] - 1
        return cls(symbols[is_node], _find_parents(depths[is_node]), word_ends)


class _MergeTable:
    """Merge rules as ``(rank, left, right, token)`` rows, sorted by rank and indexed for lookup."""

    def __init__(self, table: np.ndarray, n_tokens: int):
        _, first_indices = np.unique(table[:, 3], return_index=True)
        self.table = table[np.sort(first_indices)]
        ranks, lefts, rights, tokens = self.table.T
        self._pairs = pd.Index(lefts << _ID_BITS | rights)
        self._ranks = np.append(ranks, _INFINITE_RANK)
        self._made_at, self._left, self._right = merge_by_token = np.full(
            (3, n_tokens), _NOT_MERGED
        )
        merge_by_token[:, tokens] = ranks, lefts, rights

    @classmethod
    def that_apply(
        cls, table: np.ndarray, symbols: np.ndarray, n_tokens: int
    ) -> _MergeTable:
        """Build a table of only the reachable merges.

        A merge is unreachable if an operand does not exist yet at its rank, or if an earlier merge
        crosses the boundary between its operands.
        """
        ranks = table[:, 0]
        operands = table[:, 1:3].T
        is_reachable = np.ones(len(table), bool)
        while True:
            was_reachable = is_reachable
            merges = cls(table[is_reachable], n_tokens)
            operand_ranks = merges._made_at[operands]
            is_available = np.isin(operands, symbols) | (
                operand_ranks != _NOT_MERGED
            ) & (operand_ranks < ranks)
            is_reachable = is_available.all(axis=0) & merges.leave_standing(
                *operands, until=ranks
            )
            if (is_reachable == was_reachable).all():
                return merges

    def leave_standing(
        self,
        left: np.ndarray,
        right: np.ndarray,
        until: np.ndarray | int = _INFINITE_RANK,
    ) -> np.ndarray:
        """Return whether merges ranked before ``until`` encode each pair's text as that same pair.

        Undoes the merges of both tokens in reverse rank order. A pair is incompatible if, at any
        step, the two tokens at the boundary have a merge that precedes the one just undone.
        """
        is_compatible, rows = np.ones(len(left), bool), np.arange(len(left))
        while len(rows):
            is_compatible[rows] = (
                self._ranks[self._pairs.get_indexer(left << _ID_BITS | right)] >= until
            )
            last_rank = np.maximum(self._made_at[left], self._made_at[right])
            (active,) = np.nonzero(is_compatible[rows] & (last_rank != _NOT_MERGED))
            rows, left, right, last_rank = (
                arr[active] for arr in (rows, left, right, last_rank)
            )
            # Equal ranks merge left to right, so a cross-boundary merge wins a tie with the right token.
            is_right = self._made_at[right] == last_rank
            left = np.where(is_right, left, self._right[left])
            right, until = (
                np.where(is_right, self._left[right], right),
                last_rank + is_right,
            )
        return is_compatible


class TrieEncoder:
    """BPE encoder for ``merges``, a list of token pairs ranked in the order they were learned.

    A symbol is a single-character token, with ``suffix`` appended at the end of a word. Tokens are
    represented internally as strings whose code points are symbol ids.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str,
    ):
        chars = [token for token in vocabulary if len(token) == 1]
        self._symbols = np.full((2, max(map(ord, chars)) + 2), -1)
        for char in chars:
            self._symbols[:, ord(char)] = vocabulary[char], vocabulary.get(
                char + suffix, -1
            )
        token_to_text = {
            symbol: chr(symbol)
            for symbol in self._symbols.ravel().tolist()
            if symbol >= 0
        }

        merge_ids = [
            vocabulary[text]
            for first, second in merges
            for text in (first, second, first + second)
        ]
        table = np.column_stack(
            [np.arange(len(merges)), np.array(merge_ids, np.int64).reshape(-1, 3)]
        )
        self._merges = _MergeTable.that_apply(
            table, self._symbols, max(vocabulary.values()) + 1
        )
        for left, right, token in zip(*self._merges.table[:, 1:].T.tolist()):
            token_to_text[token] = token_to_text[left] + token_to_text[right]

        # Key each token suffix by (next shorter suffix id, first symbol). Id 0 is the empty suffix.
        text_to_token = {text: token for token, text in token_to_text.items()}
        suffixes = dict.fromkeys(
            text[start:] for text in text_to_token for start in range(len(text))
        )
        suffix_ids = {text: suffix_id for suffix_id, text in enumerate(["", *suffixes])}
        transitions = (
            suffix_ids[text[1:]] << _ID_BITS | ord(text[0]) for text in suffixes
        )
        self._tails = pd.Index(np.array([-1, *transitions]))
        self._tail_tokens = np.array(
            [text_to_token.get(text, _NO_TOKEN) for text in suffix_ids]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be distinct and non-empty."""
        order = pc.array_sort_indices(words).to_numpy()
        trie = Trie.of_sorted(*self._as_symbols(words.take(order)))
        _, starts, last_tokens = self._walk(self._endings(trie))

        nodes = trie.word_ends
        word_indices = order
        reversed_chunks = [np.empty((2, 0), np.int32)]
        while len(nodes):
            reversed_chunks.append(
                np.array([word_indices, last_tokens[nodes]], np.int32)
            )
            has_prefix = starts[nodes] != _ROOT
            nodes = starts[nodes[has_prefix]]
            word_indices = word_indices[has_prefix]
        word_indices, token_ids = np.concatenate(reversed_chunks[::-1], axis=1)
        offsets = lengths_to_offsets(np.bincount(word_indices))
        return pa.ListArray.from_arrays(
            offsets, token_ids[word_indices.argsort(kind="stable")]
        )

    def _as_symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.minimum(to_code_points(words), self._symbols.shape[1] - 1)
        is_last = np.zeros(len(code_points), np.int8)
        is_last[np.cumsum(lengths) - 1] = 1
        symbols = self._symbols[is_last, code_points]
        if (symbols < 0).any():
            raise ValueError(
                "the vocabulary lacks a character, so it is not a byte-level one"
            )
        return symbols, lengths

    def _endings(self, trie: Trie) -> _TokenMatches:
        """Find the tokens ending at each node by walking up while the path is a token suffix."""
        nodes = ancestors = np.arange(len(trie.symbols))
        suffix_ids = np.zeros_like(nodes)
        match_chunks = [np.empty((3, 0), np.int32)]
        while len(nodes):
            suffix_ids = np.maximum(
                self._tails.get_indexer(
                    suffix_ids << _ID_BITS | trie.symbols[ancestors]
                ),
                0,
            )
            ancestors = trie.parents[ancestors]
            tokens = self._tail_tokens[suffix_ids]
            (matched,) = np.nonzero(tokens != _NO_TOKEN)
            match_chunks.append(
                np.array(
                    [nodes[matched], ancestors[matched], tokens[matched]], np.int32
                )
            )
            (active,) = np.nonzero((suffix_ids > 0) & (ancestors != _ROOT))
            nodes = nodes[active]
            ancestors = ancestors[active]
            suffix_ids = suffix_ids[active]
        matches = np.concatenate(match_chunks, axis=1)
        return _TokenMatches(*matches.take(matches[0].argsort(kind="stable"), axis=1))

    def _walk(self, matches: _TokenMatches) -> _TokenMatches:
        """Select each node's last token in depth-first order.

        The selected token either starts a word or is compatible with the preceding last token.
        """
        nodes, starts, tokens = matches
        matches_per_node = np.bincount(nodes)
        prev_offsets = lengths_to_offsets(matches_per_node)[starts]
        prev_counts = np.where(starts == _ROOT, 0, matches_per_node[starts])
        is_last = bytearray(starts == _ROOT)
        for span in chunk_slices(pa.array(prev_counts), _MAX_PAIRS_PER_BATCH):
            counts = prev_counts[span]
            right = np.arange(span.start, span.stop).repeat(counts)
            left = np.arange(len(right)) + (
                prev_offsets[span] - lengths_to_offsets(counts)[:-1]
            ).repeat(counts)
            pair_codes, pairs = pd.factorize(
                tokens[left].astype(np.int64) << _ID_BITS | tokens[right]
            )
            compatible = np.flatnonzero(
                self._merges.leave_standing(*divmod(pairs, 1 << _ID_BITS))[pair_codes]
            )
            for left_idx, right_idx in zip(
                memoryview(left[compatible]), memoryview(right[compatible])
            ):
                if is_last[left_idx]:
                    is_last[right_idx] = True
        selected = np.flatnonzero(is_last)
        return _TokenMatches(nodes[selected], starts[selected], tokens[selected])


def _find_parents(depths: np.ndarray) -> np.ndarray:
    """Return each node's parent: the nearest preceding node one level up, in depth-first order."""
    level_order = depths.argsort(kind="stable")
    keys = depths[level_order] * len(depths) + level_order
    parents = np.empty_like(level_order)
    parents[level_order] = level_order[keys.searchsorted(keys - len(depths)) - 1]
    return np.where(depths > 1, parents, _ROOT)
