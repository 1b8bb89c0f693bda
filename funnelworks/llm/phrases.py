"""Vectorized locally consistent parsing for batches of texts.

See Mehlhorn, Sundar and Uhrig, "Maintaining dynamic sequences under equality tests in polylogarithmic time" (1997).
A text starts as one hash (a "name" in the paper) per character. Each level collapses runs of equal hashes, uses
deterministic coin tossing (Cole and Vishkin, 1986) to split the result into short phrases, and hashes each phrase,
until one hash remains. A boundary depends only on the five hashes before it and the two after it, never on its
offset. A passage shared by two texts is therefore parsed identically, except for a few phrases per level at its ends.
For the same reason, a text of any length can be streamed in chunks, with each level buffering only its last few hashes.
"""

from __future__ import annotations

import codecs
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelworks.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from funnelworks.llm.texts import get_byte_buffers, mark_run_starts

# Successive rounds reduce 64-bit hashes to labels below 128, 14, 8 and finally 6.
COIN_TOSSING_ROUNDS = 4
# With six labels, local maxima are at most ten positions apart; a text's first and last phrase can each be one longer.
POSITION_MULTIPLIERS = mix64(
    np.arange(1, 14, dtype=np.uint64) * GOLDEN_GAMMA
) | np.uint64(1)
# Parsing makes many passes over its arrays, so chunks are sized to keep them in the CPU cache.
CHUNK_BYTES = 1 << 17


class Level(NamedTuple):
    """One parse level: flattened phrase hashes (`names`) and `lengths`, with the index and offset of each text."""

    names: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(self.texts, np.diff(self.offsets))

    def starts(self) -> np.ndarray:
        """Return the character offset of each phrase within its text."""
        char_offsets = lengths_to_offsets(self.lengths)
        return char_offsets[:-1] - np.repeat(
            char_offsets[self.offsets[:-1]], np.diff(self.offsets)
        )

    def with_more_than(self, num_phrases: int) -> Level:
        """Filter to the texts that have more than `num_phrases` phrases."""
        counts = np.diff(self.offsets)
        if (text_mask := counts > num_phrases).all():
            return self
        phrase_mask = np.repeat(text_mask, counts)
        return Level(
            self.names[phrase_mask],
            self.lengths[phrase_mask],
            self.texts[text_mask],
            lengths_to_offsets(counts[text_mask]),
        )


class LevelSegment(NamedTuple):
    """A slice of `phrases` from level `number` (1-based), starting at character offset `before` in their text."""

    number: int
    before: int
    phrases: Level


def parse(texts: pa.Array) -> Iterator[Level]:
    """Yield each level above the characters. A text's last level has one phrase; empty texts appear in no level."""
    hashes = _hash_characters(get_byte_buffers(texts)[0].tobytes().decode())
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    level = Level(
        hashes, np.ones(len(hashes), np.int32), np.arange(len(texts)), offsets
    ).with_more_than(0)
    while len(level.texts):
        level = _collapse_runs(level)
        level = _build_phrase_level(level, _find_phrase_boundaries(level))
        yield level
        level = level.with_more_than(1)


def parse_in_pieces(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[LevelSegment]:
    """Yield the same phrases as `parse` in bounded working memory. A text's last segment spans the entire text."""
    is_long = pc.greater(pc.binary_length(texts), chunk_bytes)
    for depth, level in enumerate(
        parse(pc.if_else(is_long, pa.scalar("", texts.type), texts)), 1
    ):
        yield LevelSegment(depth, 0, level)
    for text_index in pc.indices_nonzero(is_long).to_pylist():
        data, levels = get_byte_buffers(texts[text_index : text_index + 1])[
            0
        ], defaultdict(_StreamingLevel)
        chunks = (
            data[start : start + chunk_bytes].tobytes()
            for start in range(0, len(data), chunk_bytes)
        )
        for chunk in chain(codecs.iterdecode(chunks, "utf-8"), [""]):
            phrases = _single_text_level(
                _hash_characters(chunk), np.ones(len(chunk), np.int32), text_index
            )
            for depth in count(1):
                char_offset = levels[depth].settled_chars
                phrases = levels[depth].extend(phrases, is_end=not chunk)
                if len(phrases.names):
                    yield LevelSegment(depth, char_offset, phrases)
                if not len(phrases.names) or (
                    not chunk and not char_offset and len(phrases.names) == 1
                ):
                    break


class _StreamingLevel:
    """Parser state for one level of a streamed text. Buffers the last run and the last phrase, which may still grow."""

    def __init__(self) -> None:
        self.settled_chars = 0
        self._run = np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int64)
        # The pending phrase, preceded by the `_context` finalized hashes that its boundary depends on.
        self._held, self._context = self._run[:2], 0

    def extend(self, lower_level: Level, is_end: bool) -> Level:
        """Consume the next phrases from `lower_level` and return the phrases finalized at this level."""
        hashes, lengths = map(
            np.append, self._held, self._finished_runs(lower_level, is_end)
        )
        level = _single_text_level(hashes, lengths, lower_level.texts[0])
        if not len(hashes):
            return level
        bounds = _find_phrase_boundaries(level)[: None if is_end else -1]
        bounds = bounds[bounds >= self._context]
        self._context = min(bounds[-1], COIN_TOSSING_ROUNDS + 1)
        self._held = (
            hashes[bounds[-1] - self._context :].copy(),
            lengths[bounds[-1] - self._context :].copy(),
        )

        finalized = _single_text_level(
            hashes[bounds[0] : bounds[-1]],
            lengths[bounds[0] : bounds[-1]],
            lower_level.texts[0],
        )
        self.settled_chars += int(finalized.lengths.sum())
        return _build_phrase_level(finalized, bounds - bounds[0])

    def _finished_runs(
        self, lower_level: Level, is_end: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        incoming = (
            lower_level.names,
            lower_level.lengths,
            np.ones(len(lower_level.names), np.int64),
        )
        hashes, lengths, counts = map(np.append, self._run, incoming)
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        hashes = hashes[starts]
        counts = np.add.reduceat(counts, starts)
        lengths = np.add.reduceat(lengths, starts, dtype=np.int32)
        end = len(starts) - (not is_end)
        self._run = hashes[end:].copy(), lengths[end:].copy(), counts[end:].copy()
        return _hash_runs(hashes[:end], counts[:end]), lengths[:end]


def _single_text_level(
    hashes: np.ndarray, lengths: np.ndarray, text_index: int
) -> Level:
    return Level(hashes, lengths, np.array([text_index]), np.array([0, len(hashes)]))


def _hash_characters(text: str) -> np.ndarray:
    return mix64(np.frombuffer(text.encode("utf-32-le"), np.uint32) + GOLDEN_GAMMA)


def _collapse_runs(level: Level) -> Level:
    bounds = np.flatnonzero(mark_run_starts(level.names, level.offsets))
    return _merge_spans(
        level, bounds, _hash_runs(level.names[bounds[:-1]], np.diff(bounds))
    )


def _hash_runs(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mix the run length into the hash of each run longer than one. Modifies `hashes` in place."""
    runs = np.flatnonzero(counts > 1)
    hashes[runs] = mix64(hashes[runs] + counts[runs].view(np.uint64) * GOLDEN_GAMMA)
    return hashes


def _find_phrase_boundaries(level: Level) -> np.ndarray:
    """Split before each local maximum of the labels, unless that leaves a single hash at either end of the text."""
    text_starts = level.offsets[:-1]
    labels = level.names
    for _ in range(COIN_TOSSING_ROUNDS):
        labels = _deterministic_coin_toss(labels, text_starts)
    is_boundary = np.zeros(len(labels) + 1, bool)
    is_boundary[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_boundary[text_starts + 1] = is_boundary[level.offsets[1:] - 1] = False
    is_boundary[level.offsets] = True
    return np.flatnonzero(is_boundary)


def _build_phrase_level(level: Level, bounds: np.ndarray) -> Level:
    positions = np.arange(len(level.names)) - np.repeat(bounds[:-1], np.diff(bounds))
    prefix_sums = np.cumulative_sum(
        level.names * POSITION_MULTIPLIERS[positions], include_initial=True
    )
    return _merge_spans(level, bounds, mix64(np.diff(prefix_sums[bounds])))


def _deterministic_coin_toss(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel by the index and value of the lowest bit that differs from the previous label.

    Adjacent labels remain distinct.
    """
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)


def _merge_spans(level: Level, bounds: np.ndarray, hashes: np.ndarray) -> Level:
    char_offsets = np.cumulative_sum(
        level.lengths, dtype=np.int32, include_initial=True
    )
    return Level(
        hashes,
        np.diff(char_offsets[bounds]),
        level.texts,
        np.searchsorted(bounds, level.offsets),
    )
