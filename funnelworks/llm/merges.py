"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

Greedy longest match proposes the tokens for each word. A token sequence is the correct encoding of a word if and only
if every adjacent pair is the correct encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023), and a pair can be checked by undoing its merges. Standard iterative merging runs only on the
segments around invalid pairs. The affected words are then verified again, doubling the segment size until all pairs
are valid.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from funnelworks.llm.arrays import (
    IntHashTable,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from funnelworks.llm.texts import get_byte_buffers

NO_MERGE = np.iinfo(np.uint32).max
NO_TOKEN = -1
# Initial size in bytes of the first segment of a re-encoded word. The word's other segments are twice as long.
INITIAL_SEGMENT_SIZE = 16


def byte_characters() -> list[str]:
    """Map each byte to its byte-level vocabulary character: itself if printable, otherwise one from U+0100 upward."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


class MergeTable:
    """Array-backed merge table of a BPE model.

    Words are concatenated into `symbols`, with one symbol per byte. An encoding is an array of the same length that
    stores each token at the position of its first byte and NO_TOKEN elsewhere.
    """

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        ).reshape(-1, 3)
        self._lefts, self._rights, self._results = merges.T.copy()
        self._inner = np.array([vocab[character] for character in byte_characters()])
        self._final = np.array(
            [vocab[character + suffix] for character in byte_characters()]
        )

        ranks = np.arange(len(merges))
        self._ranks = IntHashTable(self._lefts << 32 | self._rights, ranks)
        self._made_at = np.full(max(vocab.values()) + 1, -1)
        self._made_at[self._results] = ranks
        if (self._made_at[self._results] != ranks).any() or (
            self._made_at[merges[:, :2]] >= ranks[:, None]
        ).any():
            raise ValueError("each token must come from one merge of earlier tokens")
        self._trie = self._build_trie()

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        data, offsets = get_byte_buffers(words)
        symbols = self._inner[data]
        symbols[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        word_ids = np.repeat(np.arange(len(words)), np.diff(offsets))

        tokens = self._propose(symbols, offsets[:-1], offsets[1:][word_ids])
        segment_size = INITIAL_SEGMENT_SIZE
        positions = np.flatnonzero(tokens != NO_TOKEN)
        while len(
            failures := self._failing_pairs(tokens[positions], word_ids[positions])
        ):
            starts, lengths = _segments_around_failures(
                failures, positions, word_ids[positions], offsets, segment_size
            )
            tokens[concat_ranges(starts, lengths)] = NO_TOKEN
            self._merge(symbols, starts, lengths, tokens)
            failed_words = np.unique(word_ids[starts])
            positions = concat_ranges(
                offsets[failed_words], offsets[failed_words + 1] - offsets[failed_words]
            )
            positions = positions[tokens[positions] != NO_TOKEN]
            segment_size = 2 * segment_size

        positions = np.flatnonzero(tokens != NO_TOKEN)
        return list_array(
            tokens[positions].astype(np.int32), np.searchsorted(positions, offsets)
        )

    def compatible(
        self, lefts: np.ndarray, rights: np.ndarray, before: np.ndarray | int = NO_MERGE
    ) -> np.ndarray:
        """Check, for each token pair, that no merge with a rank below `before` would cross the token boundary.

        Repeatedly splits the token produced by the later merge. A cross-boundary merge takes precedence if its rank
        is lower than that of the merge just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(lefts), bool)
        pending = np.arange(len(lefts))
        while len(pending):
            crosses_boundary = self._rank(lefts, rights) < before
            is_compatible[pending[crosses_boundary]] = False
            left_ranks = self._made_at[lefts]
            right_ranks = self._made_at[rights]
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_ranks, right_ranks) >= 0)
            )
            pending = pending[active]
            left_ranks = left_ranks[active]
            right_ranks = right_ranks[active]
            split_left = left_ranks > right_ranks
            before = np.where(split_left, left_ranks, right_ranks + 1)
            lefts = np.where(split_left, self._rights[left_ranks], lefts[active])
            rights = np.where(split_left, rights[active], self._lefts[right_ranks])
        return is_compatible

    def _rank(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        return (
            self._ranks.get((lefts << 32 | rights).ravel())
            .view(np.uint32)
            .reshape(lefts.shape)
        )

    def _build_trie(self) -> IntHashTable:
        """Build the trie edges for all tokens reachable by merging. A node that completes a token uses its id."""
        token_symbols = {
            symbol: (symbol,)
            for symbol in [*self._inner.tolist(), *self._final.tolist()]
        }
        is_applicable = self.compatible(
            self._lefts, self._rights, before=np.arange(len(self._results))
        )
        for left, right, token in np.stack(
            [self._lefts, self._rights, self._results], 1
        )[is_applicable].tolist():
            if left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]

        nodes = {sequence: token for token, sequence in token_symbols.items()}
        for sequence in token_symbols.values():
            for end in range(2, len(sequence)):
                nodes.setdefault(sequence[:end], len(self._made_at) + len(nodes))
        edges = [
            (nodes[path[:-1]] << 32 | path[-1], node)
            for path, node in nodes.items()
            if len(path) > 1
        ]
        return IntHashTable(*np.array(edges, np.int64).reshape(-1, 2).T.copy())

    def _propose(
        self, symbols: np.ndarray, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> np.ndarray:
        """Tokenize by greedy longest match, using a number of array operations that barely grows with word length.

        Finds the longest match at every byte position at once, then uses pointer jumping to select the consecutive
        matches from the start of each word.
        """
        size = len(symbols)
        longest_match = symbols.copy()
        jumps = np.arange(1, size + 1)
        starts, nodes, depth = np.arange(size), symbols, 1
        while len(
            active := np.flatnonzero(
                (nodes >= 0) & (starts + depth < word_ends[starts])
            )
        ):
            starts, depth = starts[active], depth + 1
            nodes = self._trie.get(
                nodes[active] << 32 | symbols[starts + depth - 1]
            ).astype(np.int64)
            matches = np.flatnonzero((nodes >= 0) & (nodes < len(self._made_at)))
            longest_match[starts[matches]], jumps[starts[matches]] = (
                nodes[matches],
                starts[matches] + depth,
            )

        tokens = np.full(size, NO_TOKEN)
        jumps = np.append(np.where(jumps < word_ends, jumps, size), size)
        selected = word_starts
        while len(selected):
            tokens[selected] = longest_match[selected]
            selected = selected[jumps[selected] < size]
            selected = np.concatenate([selected, jumps[selected]])
            jumps = jumps[jumps]
        return tokens

    def _failing_pairs(self, tokens: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the indices of tokens that are incompatible with the next token in the same word."""
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        return pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]

    def _merge(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Encode each segment independently, writing the result to `tokens` in place.

        Each iteration applies every segment's lowest-rank merge wherever it occurs in that segment.
        """
        positions = concat_ranges(starts, lengths)
        active_tokens = symbols[positions]
        ranks = self._rank(active_tokens, np.roll(active_tokens, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != NO_MERGE
            tokens[positions[~is_active]] = active_tokens[~is_active]

            # When pairs overlap, as in "aaaa", merge every other one.
            pairs = np.flatnonzero(is_active & (ranks == target_ranks))
            run_starts = np.maximum.accumulate(
                np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
            )
            pairs = pairs[(pairs - run_starts) % 2 == 0]
            active_tokens[pairs], is_active[pairs + 1] = (
                self._results[ranks[pairs]],
                False,
            )
            lengths = (lengths - np.diff(np.searchsorted(pairs, offsets)))[
                min_ranks != NO_MERGE
            ]

            keep = np.flatnonzero(is_active)
            positions = positions[keep]
            active_tokens = active_tokens[keep]
            ranks = ranks[keep]
            merged = keep.searchsorted(pairs)
            for left_indices in (merged - 1, merged):
                ranks[left_indices] = self._rank(
                    active_tokens[left_indices],
                    active_tokens.take(left_indices + 1, mode="clip"),
                )


def _segments_around_failures(
    failures: np.ndarray,
    positions: np.ndarray,
    word_ids: np.ndarray,
    offsets: np.ndarray,
    segment_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of the segments that contain a token of an invalid pair.

    Words are split at the first token at or after each odd multiple of `segment_size`, so doubling the size moves
    every split point.
    """
    segment_ids = (positions - offsets[word_ids] + segment_size) // (2 * segment_size)
    boundaries = np.flatnonzero(
        np.diff(word_ids, prepend=-1, append=-1)
        | np.diff(segment_ids, prepend=0, append=0)
    )
    selected = np.unique(
        np.searchsorted(boundaries, np.concatenate([failures, failures + 1]), "right")
    )
    starts = positions[boundaries[selected - 1]]
    next_starts = np.append(positions, offsets[-1])[boundaries[selected]]
    return (
        starts,
        np.minimum(next_starts, offsets[word_ids[boundaries[selected - 1]] + 1])
        - starts,
    )
