"""Tests for WARC archives: round trips, revisit records, file rollover, determinism and the commit protocol."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import random
from collections import Counter
from pathlib import Path

import pytest

from funnelworks.llm import files
from funnelworks.llm.warc import read_archives, write_archives
from funnelworks.llm.warc_records import Capture, build_page_record, read_pages
from tests.llm.corpus import (
    LONG_TEXT,
    collect_multiset,
    documents,
    generate_prose,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
ROWS = [
    (
        page_id,
        f"https://example.org/{page_id}",
        f"<p>{generate_prose(60, page_id % 200)} é</p>",
    )
    for page_id in range(300)
]


def manifest(archive_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for line in (archive_dir / files.MANIFEST).read_text().splitlines()
    ]


def test_pages_round_trip_in_order_with_size_based_rollover(spark, tmp_path):
    write_archives(
        documents(spark, ROWS[::-1], PAGES_SCHEMA),
        str(tmp_path),
        file_bytes=20_000,
        least_ranges=3,
    )
    rows_by_id = {
        row.page_id: row for row in read_archives(spark, str(tmp_path)).collect()
    }
    for page_id, url, html in ROWS:
        row, payload = rows_by_id[page_id], html.encode()
        assert (row.url, row.payload_bytes) == (url, len(payload))
        assert row.payload_digest == hashlib.sha256(payload).hexdigest()
        expected_revisit = (
            "revisit",
            page_id - 200,
            rows_by_id[page_id % 200].record_id,
            None,
        )
        actual = (row.record_type, row.refers_to, row.refers_to_record, row.payload)
        assert actual == (
            ("response", None, None, payload) if page_id < 200 else expected_revisit
        )

    entries = manifest(tmp_path)
    contents = [(tmp_path / entry["file"]).read_bytes() for entry in entries]
    assert len(entries) > 6 and max(map(len, contents)) < 21_500
    assert [hashlib.sha256(content).hexdigest() for content in contents] == [
        entry["sha256"] for entry in entries
    ]
    pages_in_file_order = read_pages(io.BytesIO(gzip.decompress(b"".join(contents))))
    assert [page["page_id"] for page in pages_in_file_order] == list(range(300))


def test_archives_are_byte_identical_regardless_of_row_order_or_partitioning(
    spark, tmp_path
):
    write_archives(
        documents(spark, ROWS, PAGES_SCHEMA), str(tmp_path / "one"), least_ranges=4
    )
    shuffled_df = documents(
        spark, random.Random(0).sample(ROWS, len(ROWS)), PAGES_SCHEMA
    ).repartition(7)
    write_archives(shuffled_df, str(tmp_path / "other folder"), least_ranges=4)
    assert manifest(tmp_path / "one") == manifest(tmp_path / "other folder")


def test_archives_handle_edge_case_pages(spark, tmp_path):
    # Synthetic header injection attempt: the URL and payload contain WARC delimiters.
    injection_row = (
        9,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\x00",
    )
    below_threshold = "é" * 49 + "x"
    at_threshold = "é" * 50
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "u", below_threshold),
        (4, "u", below_threshold),
        (5, "u", at_threshold),
        (5, "u", at_threshold),
    ]
    rows += [
        (None, "u", at_threshold),
        (5, "u", "other"),
        (8, "u", LONG_TEXT),
        injection_row,
    ]
    write_archives(
        add_conflicting_columns(documents(spark, rows, PAGES_SCHEMA)), str(tmp_path)
    )
    stored_df = read_archives(spark, str(tmp_path)).select(
        "page_id", "url", "payload_bytes", "record_type", "refers_to"
    )
    responses = [
        (1, None, 0),
        (2, None, 0),
        (3, "u", 99),
        (4, "u", 99),
        (5, "u", 100),
        (5, "u", 5),
    ]
    responses += [
        (8, "u", len(LONG_TEXT)),
        (9, "http://example.org/a%20b%0D%0AWARC-Type:%20revisit", 15),
    ]
    revisits = [(5, "u", 100, "revisit", 5), (None, "u", 100, "revisit", 5)]
    assert collect_multiset(stored_df) == Counter(
        [*((*row, "response", None) for row in responses), *revisits]
    )


def test_ignores_uncommitted_files_and_never_overwrites_committed_output(
    spark, tmp_path
):
    (tmp_path / "pages-0000000-00000.warc.gz").write_bytes(b"left by a stopped run")
    write_archives(documents(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(documents(spark, ROWS, PAGES_SCHEMA), str(tmp_path))


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    with pytest.raises(ConnectionError), files.new_file(
        tmp_path.as_uri(), "part"
    ) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with files.new_file(tmp_path.as_uri(), "part") as stream:
            stream.write(b"whole")
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        ("part", b"whole")
    ]


def test_read_pages_rejects_corrupted_records():
    record = build_page_record(
        Capture(1, 0, "http://example.org/"), b"<p>payload</p>", "2023-03-01T00:00:00Z"
    )
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and record.endswith(b"</p>\r\n\r\n")
    # Deliberately corrupt the record by altering the payload or truncating either end.
    for corrupted_record in (
        record.replace(b"payload<", b"pAyload<"),
        record[:-9],
        record[1:],
    ):
        with pytest.raises(ValueError):
            list(read_pages(io.BytesIO(corrupted_record)))
