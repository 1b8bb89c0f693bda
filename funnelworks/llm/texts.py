"""Vectorized word splitting and hashing over UTF-8 byte buffers."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from funnelworks.llm.arrays import (
    GOLDEN_GAMMA,
    list_sums,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

SPACE, LETTER, NUMBER, OTHER, UNSEEN = range(5)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class CharacterClassifier:
    """Map each UTF-8 byte to its character's class, caching the result of `classify_fn` per character."""

    def __init__(self, classify_fn: Callable[[str], int]) -> None:
        self._class_of = classify_fn
        self._ascii = bytes(
            classify_fn(chr(code_point)) for code_point in range(128)
        ) + bytes(128)
        self._others = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)

    def classes(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        for code_point in np.unique(code_points[self._others[code_points] == UNSEEN]):
            self._others[code_point] = self._class_of(chr(code_point))
        classes[non_ascii] = np.repeat(
            self._others[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes


def _classify_unicode(character: str) -> int:
    if character.isspace():
        return SPACE
    return {"L": LETTER, "M": LETTER, "N": NUMBER}.get(
        unicodedata.category(character)[0], OTHER
    )


UNICODE_CLASSIFIER = CharacterClassifier(_classify_unicode)


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. The array must not contain nulls."""
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)[
        texts.offset :
    ][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def cut(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build a zero-copy Arrow array from the slices of `data` between consecutive offsets."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def is_utf8_lead_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def mark_run_starts(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a text or a run of one class, plus the position after the last byte."""
    is_start = np.ones(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_start[1:-1])
    is_start[offsets] = True
    return is_start


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray, mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split the bytes selected by `mask` wherever `is_start` is set. Return the substrings and per-text offsets."""
    strings = cut(data[mask], np.flatnonzero(np.append(is_start[:-1][mask], True)))
    return strings, np.searchsorted(np.flatnonzero(is_start[:-1] & mask), offsets)


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Read the first eight bytes of each span as a little-endian uint64, zero-padding shorter spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return (
        strided_view[np.minimum(starts, ends)]
        & LOW_BYTE_MASKS[np.clip(ends - starts, 0, 8)]
    )


def hash_words(
    data: np.ndarray,
    offsets: np.ndarray,
    in_word: np.ndarray,
    boundaries: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each run of `in_word` bytes, and the offset of each text's words.

    Pass `boundaries`, a mask as returned by `mark_run_starts`, to split the runs further.
    """
    boundaries = mark_run_starts(in_word, offsets) if boundaries is None else boundaries
    starts = np.flatnonzero(boundaries[:-1] & in_word)
    ends = np.flatnonzero(boundaries[1:] & in_word) + 1
    hashes = mix64(read_uint64_prefixes(data, starts, ends)) + (ends - starts).view(
        np.uint64
    )

    long_words = np.flatnonzero(ends - starts > 8)
    extra_chunks = (ends[long_words] - starts[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_chunks)
    chunk_idx = concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    chunks = read_uint64_prefixes(
        data, starts[word_idx] + 8 * chunk_idx, ends[word_idx]
    )
    hashes[long_words] += list_sums(
        mix64(mix64(chunks) + chunk_idx.view(np.uint64)),
        lengths_to_offsets(extra_chunks),
    )
    return mix64(hashes), np.searchsorted(starts, offsets)


def hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each sliding window of `window_size` words."""
    num_windows = max(len(word_hashes) - window_size + 1, 0)
    hashes = word_hashes[:num_windows].copy()
    for offset in range(1, window_size):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + num_windows]
    return hashes
