"""Greedy string tiling with running Karp-Rabin matching.

See Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993). A tile pairs identical
word sequences from two texts, and tiles never overlap. Tiles can appear in any order, so a passage is still matched
when its sentences are reordered or other text is inserted.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

HASH_BASE = 0x100000001B3
HASH_MODULUS = (1 << 61) - 1
INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    in_pattern: int
    in_text: int
    length: int


def find_greedy_tiles(
    pattern: Sequence[int | None], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Build tiles by repeatedly marking the longest unmarked match of at least `min_length` words.

    None never matches. Ties are broken by earliest position in the pattern, then in the text.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = max(INITIAL_SEARCH_LENGTH, min_length)
    while True:
        heap = sorted(
            (-match.length, match)
            for match in _find_maximal_matches(pattern, text, search_length)
        )
        while heap:
            _, match = heapq.heappop(heap)
            for submatch in _split_unmarked_matches(pattern, text, match):
                if submatch == match:
                    tiles.append(match)
                    for words, start in (
                        (pattern, match.in_pattern),
                        (text, match.in_text),
                    ):
                        words[start : start + match.length] = [None] * match.length
                elif submatch.length >= search_length:
                    heapq.heappush(heap, (-submatch.length, submatch))
        if search_length == min_length:
            return tiles
        search_length = max(search_length // 2, min_length)


def _find_maximal_matches(
    pattern: list[int | None], text: list[int | None], search_length: int
) -> Iterator[Tile]:
    """Yield all unmarked matches of at least `search_length` words that cannot be extended in either direction."""
    starts_by_hash = defaultdict(list)
    for start, window_hash in _iter_rolling_hashes(pattern, search_length):
        starts_by_hash[window_hash].append(start)
    for text_start, window_hash in (
        _iter_rolling_hashes(text, search_length) if starts_by_hash else ()
    ):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            if (
                pattern_start
                and text_start
                and _words_match(pattern[pattern_start - 1], text[text_start - 1])
            ):
                continue
            length = 0
            max_length = min(len(pattern) - pattern_start, len(text) - text_start)
            while length < max_length and _words_match(
                pattern[pattern_start + length], text[text_start + length]
            ):
                length += 1
            if length >= search_length:
                yield Tile(pattern_start, text_start, length)


def _iter_rolling_hashes(
    words: list[int | None], width: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of each window of `width` unmarked words."""
    base_power = pow(HASH_BASE, width, HASH_MODULUS)
    digest = 0
    run_len = 0
    for i, word in enumerate(words):
        if word is None:
            digest = run_len = 0
            continue
        run_len += 1
        digest = (
            digest * HASH_BASE
            + word
            - (words[i - width] * base_power if run_len > width else 0)
        ) % HASH_MODULUS
        if run_len >= width:
            yield i - width + 1, digest


def _split_unmarked_matches(
    pattern: list[int | None], text: list[int | None], match: Tile
) -> list[Tile]:
    def is_unmarked(offset: int) -> bool:
        return _words_match(
            pattern[match.in_pattern + offset], text[match.in_text + offset]
        )

    runs = (
        list(offsets)
        for unmarked, offsets in groupby(range(match.length), is_unmarked)
        if unmarked
    )
    return [
        Tile(match.in_pattern + offsets[0], match.in_text + offsets[0], len(offsets))
        for offsets in runs
    ]


def _words_match(word: int | None, other: int | None) -> bool:
    return word is not None and word == other
