"""Byte-level BPE preprocessing: special token handling, normalization and pre-tokenization.

Pre-tokenization is vectorized over batches of texts using per-byte character classes. Character classification and
the normalization of uncommon characters are delegated to `tokenizers`, so results follow its Unicode version.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from dataclasses import dataclass
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, normalizers

from funnelworks.llm.arrays import (
    list_array,
    unpack_list_array,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
)
from funnelworks.llm.merges import byte_characters
from funnelworks.llm.texts import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    CharacterClassifier,
    get_byte_buffers,
    cut,
    is_utf8_lead_byte,
    split_bytes,
    mark_run_starts,
)

# Split pattern and normalizers for tokenizers that lowercase text and drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Suffixes that both supported split patterns keep attached to a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Matches anything except Latin, Cyrillic and common punctuation, which are unchanged by NFC and lowercase one-to-one.
FULL_NORMALIZATION_PATTERN = (
    r"[^\x00-\x{12F}\x{131}-\x{24F}\x{400}-\x{45F}\x{2010}-\x{2027}]"
)

# Each worker caches two generations of at most this many pre-tokens, none longer than MAX_CACHED_LENGTH.
CACHE_ENTRIES = 250_000
MAX_CACHED_LENGTH = 40


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. The file only needs to exist on the machine that builds the query."""
    return Path(path).read_text(encoding="utf-8")


@dataclass(frozen=True)
class PretokenBatch:
    """A dictionary-encoded batch of texts: `uses` indexes the `distinct` pre-tokens and `offsets` delimits the texts.

    Indices past the end of `distinct` refer to `special_ids`.
    """

    distinct: pa.Array
    uses: np.ndarray
    offsets: np.ndarray
    special_ids: np.ndarray

    def count(self, lengths: np.ndarray) -> np.ndarray:
        """Return the token count of each text, given the token count of each distinct pre-token."""
        return list_sums(
            np.append(lengths, np.ones(len(self.special_ids), np.int64))[self.uses],
            self.offsets,
        )

    def expand(self, encoded: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given the token ids of each distinct pre-token."""
        encoded_specials = list_array(
            self.special_ids, np.arange(len(self.special_ids) + 1)
        )
        ids, offsets = unpack_list_array(pa.concat_arrays([encoded, encoded_specials]))
        lengths = np.diff(offsets)[self.uses]
        return list_array(
            ids[concat_ranges(offsets[self.uses], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )


class Pretokenizer:
    """Splits texts into pre-tokens. Raises ValueError for a tokenizer whose pipeline it cannot reproduce exactly."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._drops_space = _drops_space(config)
        added_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("only added tokens that match literally are supported")
        self._specials = [token["content"] for token in added_tokens]
        self._special_ids = np.array([token["id"] for token in added_tokens], np.int32)

    def split(self, texts: pa.Array) -> PretokenBatch:
        pattern = "|".join(map(re.escape, self._specials))
        if not pattern or not pc.any(pc.match_substring_regex(texts, pattern)).as_py():
            return self._split_ordinary(texts)

        split_texts = [re.split(f"({pattern})", text) for text in texts.to_pylist()]
        ordinary = self._split_ordinary(
            pa.array(
                [part for parts in split_texts for part in parts[::2]], pa.string()
            )
        )
        special_indices = [
            len(ordinary.distinct) + self._specials.index(part)
            for parts in split_texts
            for part in parts[1::2]
        ]
        special_offsets = lengths_to_offsets([len(parts) // 2 for parts in split_texts])
        part_offsets = special_offsets + np.arange(len(split_texts) + 1)
        indices = np.insert(
            ordinary.uses, np.delete(ordinary.offsets, part_offsets), special_indices
        )
        return PretokenBatch(
            ordinary.distinct,
            indices,
            ordinary.offsets[part_offsets] + special_offsets,
            self._special_ids,
        )

    def _split_ordinary(self, texts: pa.Array) -> PretokenBatch:
        pretokens, offsets = (
            _split_dropping_whitespace(_normalize(texts))
            if self._drops_space
            else _split_keeping_whitespace(texts)
        )
        encoded = pretokens.dictionary_encode()
        return PretokenBatch(
            encoded.dictionary, encoded.indices.to_numpy(), offsets, self._special_ids
        )


def _drops_space(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    *leading_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    model = config["model"]
    is_plain_bpe = model["type"] == "BPE" and not any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    if (
        is_plain_bpe
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
    ):
        pipeline = (
            config["normalizer"],
            leading_steps,
            last_step.get("use_regex", True),
        )
        word_split = {
            "type": "Split",
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        if pipeline == (None, [], True):
            return False
        if pipeline == (
            {"type": "Sequence", "normalizers": WORD_NORMALIZERS},
            [word_split],
            False,
        ):
            return True
    raise ValueError(
        "only byte-level BPE with the standard or the lower-case word split is supported"
    )


@cache
def _build_alphabet() -> CharacterClassifier:
    patterns = {SPACE: r"\s", LETTER: r"\p{L}", NUMBER: r"\p{N}"}
    removers = {
        char_class: normalizers.Replace(Regex(pattern), "")
        for char_class, pattern in patterns.items()
    }
    return CharacterClassifier(
        lambda char: next(
            (
                char_class
                for char_class in removers
                if not removers[char_class].normalize_str(char)
            ),
            OTHER,
        )
    )


def _normalize(texts: pa.Array) -> pa.Array:
    needs_normalizer = pc.match_substring_regex(texts, FULL_NORMALIZATION_PATTERN)
    normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    normalized = [
        normalizer.normalize_str(text)
        for text in texts.filter(needs_normalizer).to_pylist()
    ]
    lowercased = pc.utf8_lower(texts)
    return (
        pc.replace_with_mask(
            lowercased, needs_normalizer, pa.array(normalized, texts.type)
        )
        if normalized
        else lowercased
    )


def _split_dropping_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split into runs of letters, single digits and runs of other non-whitespace characters."""
    data, offsets = get_byte_buffers(texts)
    classes = _build_alphabet().classes(data)
    is_start = mark_run_starts(classes, offsets)
    is_start[:-1] |= (classes == NUMBER) & is_utf8_lead_byte(data)
    _join_contractions(data, offsets, is_start)
    return split_bytes(data, offsets, is_start, classes != SPACE)


def _split_keeping_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split into runs of one character class.

    The last whitespace character before another run is split off, and is prepended to that run if it is a space.
    """
    data, offsets = get_byte_buffers(texts)
    classes = _build_alphabet().classes(data)
    is_start = mark_run_starts(classes, offsets)
    follows_whitespace = np.append(False, is_start[1:] & (classes == SPACE))
    follows_whitespace[offsets] = False
    last_whitespace = np.flatnonzero(follows_whitespace) - 1
    is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while not (is_lead_byte := is_utf8_lead_byte(data[last_whitespace])).all():
        last_whitespace -= ~is_lead_byte
    is_start[last_whitespace] = True
    _join_contractions(data, offsets, is_start)
    bounds = np.flatnonzero(is_start)
    return cut(data, bounds), np.searchsorted(bounds, offsets)


def _join_contractions(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    remaining_bytes = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes - 1
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes[remaining_bytes >= len(suffix)]
        for position, letter in enumerate(suffix, 1):
            matches = matches[data[matches + position] == letter]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True


class CachedBpeModel:
    """Wraps the `tokenizers` BPE model in a bounded, two-generation cache that evicts unused pre-tokens."""

    def __init__(self, definition: str) -> None:
        self._model = Tokenizer.from_str(definition).model
        self._characters = byte_characters()
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        words = pretokens.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._recent.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i in cache_misses:
            packed_ids[i] = self._older.get(words[i]) or self._merge(words[i])

        if len(self._recent) + len(cache_misses) > CACHE_ENTRIES:
            self._recent, self._older = {}, self._recent
        self._recent.update(
            (words[i], packed_ids[i])
            for i in cache_misses[:CACHE_ENTRIES]
            if len(words[i]) <= MAX_CACHED_LENGTH
        )
        data, offsets = get_byte_buffers(pa.array(packed_ids, pa.binary()))
        return list_array(data.view(np.int32), offsets // 4)

    def _merge(self, word: str) -> bytes:
        tokens = self._model.tokenize(
            word.encode().decode("latin-1").translate(self._characters)
        )
        return array("i", [token.id for token in tokens]).tobytes()


@lru_cache(maxsize=1)
def worker_model(definition: str) -> CachedBpeModel:
    """Return the per-process model, so that its cache is reused across tasks."""
    return CachedBpeModel(definition)
