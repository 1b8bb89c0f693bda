"""Tests for token counts, BPE and token files, using the `tokenizers` library as the reference."""

from __future__ import annotations

import json
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from funnelworks.llm import bpe, pfor, pretokens, token_files
from funnelworks.llm.arrays import IntHashTable
from funnelworks.llm.merges import MergeTable
from funnelworks.llm.pretokens import (
    CachedBpeModel,
    Pretokenizer,
    read_tokenizer,
    get_tokenizer_path,
)
from funnelworks.llm.token_counts import TokenCountTable, count_tokens
from funnelworks.llm.token_files import (
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from funnelworks.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_edge_case_texts,
    collect_multiset,
    documents,
    create_edge_case_documents,
    generate_prose,
    words,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
parametrize_tokenizers = pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in load_reference_tokenizer(name).encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@parametrize_tokenizers
def test_encode_and_decode_match_reference(name):
    codepoint_texts = [
        f"a{chr(codepoint)}b {chr(codepoint)}" for codepoint in range(0x2100)
    ]
    long_words = ["a" * 1001, "!" * 300, "".join(words(3000, seed=1))]
    texts = [
        *generate_edge_case_texts(5000),
        *codepoint_texts,
        *long_words,
        generate_prose(5000, seed=2),
    ]
    tokenizer_json = read_tokenizer(get_tokenizer_path(name))
    expected = reference_token_ids(name, texts)
    encoded = bpe.Encoder(tokenizer_json).encode(pa.array(texts))
    assert encoded.to_pylist() == expected
    decoded = bpe.Decoder(tokenizer_json).decode(encoded)
    assert decoded.to_pylist() == load_reference_tokenizer(name).decode_batch(
        expected, skip_special_tokens=False
    )


@parametrize_tokenizers
def test_encode_matches_reference_across_word_lengths(name):
    rng = random.Random(0)
    alphabets = [
        "ab",
        "aaaab",
        "etaoinshr",
        "=-",
        "0123456789",
        "的一是不了人我在有他这中大来上",
        "абвгдеёж",
    ]
    texts = [
        " " * (length % 2) + "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in range(300)
    ]
    texts += [" " + "a" * 20_001, "b" + "ha" * 5000, "".join(words(20_000, seed=5))]
    encoded = bpe.Encoder(read_tokenizer(get_tokenizer_path(name))).encode(
        pa.array(texts)
    )
    assert encoded.to_pylist() == reference_token_ids(name, texts)


def test_merges_only_spans_that_fail_verification(monkeypatch):
    merge_table = MergeTable(
        json.loads(read_tokenizer(get_tokenizer_path(BYTE_BPE)))["model"]
    )
    merged_lengths = []
    original_merge = merge_table._merge

    def spy_merge(symbols, starts, lengths, tokens):
        merged_lengths.append(lengths.sum())
        original_merge(symbols, starts, lengths, tokens)

    monkeypatch.setattr(merge_table, "_merge", spy_merge)
    passing_word = "a" * 4000
    assert merge_table.encode(
        pa.array([passing_word])
    ).to_pylist() == reference_token_ids(BYTE_BPE, [passing_word])
    assert not merged_lengths
    failing_word = passing_word + "".join(words(10, seed=1))
    assert merge_table.encode(
        pa.array([failing_word])
    ).to_pylist() == reference_token_ids(BYTE_BPE, [failing_word])
    assert 0 < sum(merged_lengths) < 400


def test_token_pair_is_compatible_iff_it_round_trips():
    tokenizer = load_reference_tokenizer(BYTE_BPE)
    pairs = np.random.default_rng(0).integers(0, 1500, size=(5000, 2))
    pair_texts = ("".join(map(tokenizer.id_to_token, pair)) for pair in pairs.tolist())
    encoded = (
        [token.id for token in tokenizer.model.tokenize(word)] for word in pair_texts
    )
    expected = [ids == pair for ids, pair in zip(encoded, pairs.tolist())]
    assert (
        MergeTable(json.loads(tokenizer.to_str())["model"])
        .compatible(*pairs.T)
        .tolist()
        == expected
    )
    assert 100 < sum(expected) < 4900


@parametrize_tokenizers
def test_encode_and_decode_handle_edge_case_rows(spark, name):
    path = get_tokenizer_path(name)
    rows = bpe.decode(
        bpe.encode(create_edge_case_documents(spark), path), path
    ).collect()
    encoded = reference_token_ids(name, [text for _, text in EDGE_CASE_ROWS])
    decoded = load_reference_tokenizer(name).decode_batch(
        encoded, skip_special_tokens=False
    )
    expected = Counter(
        zip((doc_id for doc_id, _ in EDGE_CASE_ROWS), map(tuple, encoded), decoded)
    )
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in rows) == expected
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).count() == 0


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(spark):
    partial_emoji_ids = reference_token_ids(BYTE_BPE, ["😀"])[0][:1]
    rows = [(1, None), (2, [64, None, -5, 10**6, 65]), (3, partial_emoji_ids)]
    decoded_df = bpe.decode(
        documents(spark, rows, "doc_id long, ids array<int>"),
        get_tokenizer_path(BYTE_BPE),
    )
    assert dict(decoded_df.select("doc_id", "text").collect()) == {
        1: "",
        2: "ab",
        3: "�",
    }


def test_pretokenizer_rejects_unsupported_normalizer():
    config = json.loads(read_tokenizer(get_tokenizer_path(BYTE_BPE))) | {
        "normalizer": {"type": "NFKC"}
    }
    with pytest.raises(ValueError, match="supported"):
        Pretokenizer(json.dumps(config))


@parametrize_tokenizers
@pytest.mark.parametrize("table_entries", [0, 50_000])
def test_token_counts_match_reference_regardless_of_table_size(
    spark, name, table_entries
):
    rows = [
        *enumerate(generate_edge_case_texts(500), 10),
        (7, " a" * 512),
        (8, " a" * 513),
    ]
    counts_df = count_tokens(
        documents(spark, rows), get_tokenizer_path(name), table_entries=table_entries
    )
    assert collect_multiset(counts_df) == _reference_token_counts(name, rows)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_count_tokens_handles_edge_case_rows(spark):
    assert collect_multiset(
        count_tokens(create_edge_case_documents(spark), get_tokenizer_path(BYTE_BPE))
    ) == _reference_token_counts(BYTE_BPE, EDGE_CASE_ROWS)
    assert count_tokens(documents(spark, []), get_tokenizer_path(BYTE_BPE)).count() == 0


def _reference_token_counts(name: str, rows: list[tuple]) -> Counter:
    counts = map(len, reference_token_ids(name, [text for _, text in rows]))
    return Counter(
        (doc_id, len((text or "").encode()), n, n > 512)
        for (doc_id, text), n in zip(rows, counts)
    )


def test_token_count_table_requires_exact_key_match():
    table = TokenCountTable(pa.array(["a", "fifteen_letters"]), np.array([1, 4]))
    lookup_keys = [
        "a",
        "a\x00",
        "fifteen_letters",
        "fifteen_letterz",
        "fifteen_letters_and_more",
    ]
    assert table.get(pa.array(lookup_keys)).tolist() == [1, 0, 4, 0, 0]


def test_int_hash_table_finds_exactly_the_inserted_keys():
    keys = np.random.default_rng(0).permutation(40_000)
    values = IntHashTable(keys[:20_000], np.arange(20_000)).get(keys)
    assert values.tolist() == [*range(20_000), *[-1] * 20_000]


def test_cached_model_stays_correct_under_eviction(monkeypatch):
    monkeypatch.setattr(pretokens, "CACHE_ENTRIES", 50)
    model = CachedBpeModel(read_tokenizer(get_tokenizer_path(BYTE_BPE)))
    vocabulary = sorted(set(words(150, seed=3)))
    for seed in range(10):
        batch = random.Random(seed).sample(vocabulary, 10 * seed)
        assert model.encode(
            pa.array(batch, pa.string())
        ).to_pylist() == reference_token_ids(BYTE_BPE, batch)


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 5000])
def test_pfor_round_trip(size, percentile):
    rng = np.random.default_rng(size)
    mixed_width_values = rng.integers(0, 2**32, size) >> rng.integers(0, 32, size)
    for values in (np.full(size, 7), mixed_width_values, rng.integers(9, size=size)):
        data, offsets = pfor.pack(values, percentile)
        assert pfor.unpack(data, offsets[:-1])[:size].tolist() == values.tolist()


def test_pfor_outliers_do_not_increase_block_bit_width():
    values = 1000 + np.arange(pfor.BLOCK_SIZE) % 16
    values[[5, 77]] = 2**32 - 1, 70_000
    data, _ = pfor.pack(values)
    assert data[: pfor.HEADER_DTYPE.itemsize].view(pfor.HEADER_DTYPE).item() == (
        1000,
        4,
        2,
        4,
    )
    assert len(data) == pfor.HEADER_DTYPE.itemsize + 4 * pfor.PLANE_BYTES + 2 * (1 + 4)


def test_token_files_store_contiguous_stream_sorted_by_doc_id(spark, tmp_path):
    rows = [(doc_id, generate_prose(doc_id % 90, doc_id)) for doc_id in range(400)]
    shuffled_df = documents(spark, random.Random(0).sample(rows, len(rows)))
    write_token_files(
        shuffled_df,
        str(tmp_path),
        get_tokenizer_path(WORD_BPE),
        end_id=1,
        file_tokens=5000,
        least_ranges=3,
    )

    expected = [
        [*ids, 1] for ids in reference_token_ids(WORD_BPE, [text for _, text in rows])
    ]
    starts = accumulate(map(len, expected), initial=0)
    stored_rows = sorted(map(tuple, read_token_files(spark, str(tmp_path)).collect()))
    assert stored_rows == [
        (doc_id, start, len(ids), ids)
        for doc_id, (ids, start) in enumerate(zip(expected, starts))
    ]

    manifest = [
        json.loads(line)
        for line in (tmp_path / "manifest.jsonl").read_text().splitlines()
    ]
    assert len(manifest) > 5 and all(entry["tokens"] < 5500 for entry in manifest)
    token_stream = sum(expected, [])
    third_entry = manifest[2]
    with pa.OSFile(str(tmp_path / third_entry["file"])) as file:
        assert (
            TokenFileReader(file).ids(100, 300).tolist()
            == token_stream[third_entry["start"] + 100 : third_entry["start"] + 300]
        )


def test_token_files_are_byte_identical_regardless_of_partitioning(spark, tmp_path):
    docs_df = documents(
        spark, [(doc_id, generate_prose(doc_id % 90, doc_id)) for doc_id in range(400)]
    )

    def write_and_read_bytes(num_partitions: int) -> dict[str, bytes]:
        output_dir = tmp_path / str(num_partitions)
        config_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.execution.arrow.maxRecordsPerBatch",
        )
        with session_settings(spark, dict.fromkeys(config_keys, num_partitions)):
            repartitioned_df = docs_df.repartition(num_partitions)
            write_token_files(
                repartitioned_df,
                str(output_dir),
                get_tokenizer_path(WORD_BPE),
                end_id=1,
                file_tokens=5000,
                least_ranges=3,
            )
        return {path.name: path.read_bytes() for path in output_dir.glob("[!.]*")}

    baseline = write_and_read_bytes(2)
    assert len(baseline) > 5 and baseline == write_and_read_bytes(7)


def test_token_files_store_edge_case_rows_with_null_ids_last(spark, tmp_path):
    write_token_files(
        create_edge_case_documents(spark),
        str(tmp_path / "odd"),
        get_tokenizer_path(WORD_BPE),
        end_id=1,
    )
    stored_rows = (
        read_token_files(spark, str(tmp_path / "odd")).orderBy("start").collect()
    )
    assert [row.doc_id for row in stored_rows] == [
        -(2**63),
        1,
        2,
        3,
        4,
        4,
        4,
        2**63 - 1,
        None,
        None,
        None,
    ]
    encoded = reference_token_ids(WORD_BPE, [text for _, text in EDGE_CASE_ROWS])
    expected = Counter(
        (doc_id, (*ids, 1)) for (doc_id, _), ids in zip(EDGE_CASE_ROWS, encoded)
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored_rows) == expected

    write_token_files(
        documents(spark, []),
        str(tmp_path / "none"),
        get_tokenizer_path(WORD_BPE),
        end_id=1,
    )
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_checksum_detects_bit_flip_in_token_file(spark, tmp_path: Path):
    write_token_files(
        documents(spark, [(1, generate_prose(200, 1))]),
        str(tmp_path),
        get_tokenizer_path(WORD_BPE),
        end_id=1,
    )
    (file,) = tmp_path.glob("*.pfor")
    # Deliberately corrupt the file by flipping one bit in the first block's packed IDs.
    content = bytearray(file.read_bytes())
    content[pfor.HEADER_DTYPE.itemsize] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="do not have the checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_reader_rejects_truncated_token_file(tmp_path: Path):
    # Synthetic file with an incomplete footer.
    (tmp_path / "cut.pfor").write_bytes(bytes(100) + token_files.MAGIC[:4])
    with pa.OSFile(str(tmp_path / "cut.pfor")) as file, pytest.raises(
        ValueError, match="whole"
    ):
        TokenFileReader(file)
