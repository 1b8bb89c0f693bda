"""Test locally consistent parsing against a reference implementation, and fingerprint equality and similarity."""

from __future__ import annotations

import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from funnelworks.llm import fingerprints
from funnelworks.llm.arrays import GOLDEN_GAMMA, mix64
from funnelworks.llm.fingerprints import Fingerprinter, list_phrases
from funnelworks.llm.phrases import POSITION_MULTIPLIERS, parse, parse_in_pieces
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_edge_case_texts,
    documents,
    mutate_text,
    create_edge_case_documents,
    generate_prose,
)


def reference_parse(text: str) -> list[list[tuple[int, str]]]:
    """Return the phrases at each parse level as (hash, substring) pairs."""

    def hash64(value: int) -> int:
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    phrases, levels = [
        (hash64(ord(character) + int(GOLDEN_GAMMA)), character) for character in text
    ], []
    while len(phrases) > bool(levels):
        runs = [(*phrase, len(list(run))) for phrase, run in groupby(phrases)]
        phrases = [
            (
                hash64(phrase_hash + n * int(GOLDEN_GAMMA)) if n > 1 else phrase_hash,
                substring * n,
            )
            for phrase_hash, substring, n in runs
        ]
        labels = [phrase_hash for phrase_hash, _ in phrases]
        for _ in range(4):
            bits = [
                0,
                *(
                    next(bit for bit in range(64) if (a ^ b) >> bit & 1)
                    for a, b in pairwise(labels)
                ),
            ]
            labels = [2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels)]
        assert max(labels) < 6 and all(a != b for a, b in pairwise(labels))
        local_maxima = [
            i
            for i in range(2, len(labels) - 1)
            if labels[i - 1] < labels[i] > labels[i + 1]
        ]
        blocks = [
            list(zip(*phrases[start:end]))
            for start, end in pairwise([0, *local_maxima, len(phrases)])
        ]
        phrases = [
            (
                hash64(
                    sum(
                        phrase_hash * int(factor)
                        for phrase_hash, factor in zip(hashes, POSITION_MULTIPLIERS)
                    )
                ),
                "".join(substrings),
            )
            for hashes, substrings in blocks
        ]
        levels.append(phrases)
    return levels


def test_phrases_match_reference_parse(spark):
    texts = [
        *generate_edge_case_texts(300),
        generate_prose(400, 1),
        "a" * 500,
        "ab" * 300 + "c" + "ab" * 7,
        "",
        "x",
    ]
    expected, substring_by_hash = Counter(), {}
    for doc_id, text in enumerate(texts):
        for level, phrases in enumerate(reference_parse(text), 1):
            start = 0
            for phrase_hash, substring in phrases:
                assert substring_by_hash.setdefault(phrase_hash, substring) == substring
                expected[doc_id, level, start, len(substring), phrase_hash] += 1
                start += len(substring)
    results = list_phrases(
        documents(spark, list(enumerate(texts))), min_chars=1
    ).collect()
    assert Counter((*row[:4], row.name % 2**64) for row in results) == expected


@pytest.mark.parametrize("piece_bytes", [1, 2, 7, 100])
def test_chunked_parse_matches_full_parse(piece_bytes):
    def flatten_phrases(segments) -> list[tuple]:
        return sorted(
            (level_number, *phrase)
            for level_number, offset, level in segments
            for phrase in zip(
                level.owners(), offset + level.starts(), level.lengths, level.names
            )
        )

    texts = pa.array(
        [
            *generate_edge_case_texts(150),
            generate_prose(300, 1),
            "a" * 500,
            "ab" * 300 + "c" + "ab" * 7,
            "😀é" * 99,
            "",
            "x",
        ]
    )
    full_parse = (
        (level_number, 0, level) for level_number, level in enumerate(parse(texts), 1)
    )
    assert flatten_phrases(parse_in_pieces(texts, piece_bytes)) == flatten_phrases(
        full_parse
    )


def test_peak_memory_does_not_grow_with_text_length(monkeypatch):
    def profile_fingerprinting(text: str) -> tuple[pa.Array, int]:
        texts = pa.array(["before", text, "after"])
        tracemalloc.start()
        try:
            return Fingerprinter()._of(texts), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    chunked_result, chunked_peak = profile_fingerprinting(LONG_TEXT)
    assert profile_fingerprinting(LONG_TEXT * 10)[1] < 1.2 * chunked_peak
    monkeypatch.setattr(
        fingerprints,
        "parse_in_pieces",
        lambda texts: parse_in_pieces(texts, 2 * len(LONG_TEXT)),
    )
    unchunked_result, unchunked_peak = profile_fingerprinting(LONG_TEXT)
    assert chunked_result == unchunked_result and chunked_peak < unchunked_peak / 3


def test_embedded_passage_loses_few_phrases_per_level_at_any_offset():
    passage = generate_prose(2000, 1)
    standalone_levels = list(parse(pa.array([passage])))
    for offset in (1, 2, 3, 50, 1234):
        embedded_levels = parse(
            pa.array(
                [
                    generate_prose(400, offset)[:offset]
                    + passage
                    + generate_prose(30, -offset)
                ]
            )
        )
        missing_counts = [
            len(np.setdiff1d(standalone.names, embedded.names))
            for standalone, embedded in zip(standalone_levels, embedded_levels)
        ]
        assert max(missing_counts) <= 8 and len(standalone_levels[3].names) > 100


def test_similarity_tracks_text_overlap_regardless_of_order(spark):
    text = generate_prose(1500, 1)
    unrelated_text = generate_prose(1500, 2)
    fingerprinter = Fingerprinter(tickets=400)
    quarter = len(text) // 4
    cases = [
        (text, 1),
        (unrelated_text[:17] + text, 0.99),
        (text[quarter:] + text[:quarter], 0.99),
        (text[:-quarter] + unrelated_text[:quarter], 0.6),
        (text[:quarter], 0.25),
        (unrelated_text, 0.02),
        ("", 0),
    ]
    pairs_df = documents(
        spark,
        [(text, *case) for case in cases],
        "one string, other string, share double",
    )
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("one"), fingerprinter.fingerprint("other")
    )
    for actual, expected in pairs_df.select(similarity, "share").collect():
        assert actual == pytest.approx(expected, abs=0.1 * (0 < expected < 1))


def test_similarity_estimates_weighted_jaccard_of_phrases(spark):
    def get_phrase_weights(text: str) -> dict[int, int]:
        return {
            phrase_hash: min(len(substring), 16) ** 2
            for phrases in reference_parse(text)
            for phrase_hash, substring in phrases
        }

    def weighted_jaccard(left: dict, right: dict) -> float:
        return sum(
            left[phrase_hash] for phrase_hash in left.keys() & right.keys()
        ) / sum((left | right).values())

    text_pairs = [
        (generate_prose(200, seed), mutate_text(generate_prose(200, seed), seed, seed))
        for seed in range(60)
    ]
    fingerprinter = Fingerprinter()
    rows = [
        (
            left,
            right,
            weighted_jaccard(get_phrase_weights(left), get_phrase_weights(right)),
        )
        for left, right in text_pairs
    ]
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("one"), fingerprinter.fingerprint("other")
    )
    results = (
        documents(spark, rows, "one string, other string, share double")
        .select(similarity, "share")
        .collect()
    )
    errors = [estimate - expected for estimate, expected in results]
    assert (
        abs(np.mean(errors)) < 0.02
        and np.std(errors) < 0.5 / fingerprinter.tickets**0.5
    )


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    texts = [
        *generate_edge_case_texts(1500),
        *("a" * size for size in range(40)),
        *(LONG_TEXT + suffix for suffix in "aba"),
    ]
    rows = (
        Fingerprinter()
        .fingerprint_documents(documents(spark, list(enumerate(texts))))
        .collect()
    )
    assert len({(texts[row.doc_id], row.fingerprint) for row in rows}) == len(
        set(texts)
    )
    assert len({row.fingerprint for row in rows}) == len(set(texts))
    assert max(len(row.fingerprint) for row in rows) < 600


def test_edge_case_rows_and_empty_tables(spark):
    fingerprinter = Fingerprinter()
    fingerprints_df = fingerprinter.fingerprint_documents(
        create_edge_case_documents(spark)
    )
    rows = fingerprints_df.withColumn(
        "likeness", fingerprinter.likeness("fingerprint", "fingerprint")
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (doc_id, len(text or "")) for doc_id, text in EDGE_CASE_ROWS
    )
    assert {row.likeness for row in rows} == {1} and len(
        {row.fingerprint for row in rows if not row.n_chars}
    ) == 1
    assert list_phrases(create_edge_case_documents(spark), len(LONG_TEXT)).select(
        "doc_id"
    ).collect() == [(2**63 - 1,)]
    empty_df = documents(spark, [])
    assert (
        fingerprinter.fingerprint_documents(empty_df).count()
        == list_phrases(empty_df).count()
        == 0
    )
