"""Read and write web pages as sharded WARC archives that are byte-identical regardless of input partitioning."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelworks.llm import files
from funnelworks.llm.groups import with_group_aggregates
from funnelworks.llm.ranges import partition_by_range, compute_range_bounds
from funnelworks.llm.rows import KeyedRows
from funnelworks.llm.warc_records import (
    Capture,
    build_info_record,
    build_page_record,
    read_pages,
)
from funnelworks.llm.workers import (
    SLICE_BYTES,
    Batches,
    map_batches,
    slice_texts,
    valid_text,
)
from funnelworks.scratch import materialize, short_lived_scratch
from funnelworks.sources.folders import Folder

# Approximate header overhead per record.
HEADER_BYTES = 600
RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, refers_to_record string, "
    "payload_bytes long, payload_digest string, payload binary, file string"
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    revisit_bytes: int = 100,
    file_bytes: int = 100_000_000,
    range_bytes: int = 1 << 30,
    least_ranges: int = 24,
) -> None:
    """Write one record per `page_id`, `url` and `html` row, ordered by `page_id`, each as a separate gzip member.

    Identical payloads of at least `revisit_bytes` are deduplicated: the page with the smallest id becomes a response
    record and the others become revisit records that refer to it. Pages are range-partitioned into about `range_bytes`
    per range, with a minimum of roughly `least_ranges` ranges. Each range is written by one task, which rolls over to a
    new file once the compressed size reaches `file_bytes`. Pages are shuffled once.

    Null html becomes an empty payload, long html is not truncated, and a null or empty url reads back as null. Null ids
    sort last, duplicate rows each get a record, other columns are ignored, and empty input produces an empty manifest.
    """
    folder = files.open_output(pages.sparkSession, path)
    target = folder.uri()
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_ranges(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for chunk in slice_texts(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        for range_id, range_rows in groupby(rows, itemgetter("range")):
            for file_index, first_row in enumerate(range_rows):
                name = f"pages-{range_id:07d}-{file_index:05d}.warc.gz"
                entry = _write_file(
                    target, name, chain([first_row], range_rows), date, file_bytes
                )
                yield pa.RecordBatch.from_pylist([entry])

    with short_lived_scratch():
        records_df = _build_sorted_records(
            pages, revisit_bytes, range_bytes, least_ranges
        )
        entries = map_batches(
            records_df,
            write_ranges,
            "file string, records long, bytes long, sha256 string",
        ).collect()
    files.commit(folder, [entry.asDict() for entry in sorted(entries)])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed archives into one row per page record, verifying digests and record counts.

    `payload_bytes` and `payload_digest` describe the full payload, even for revisit records, whose `payload` is null.
    """
    source = Folder(spark, path).uri()
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_files(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in _read_archive_file(source, entry["file"], entry["records"]):
                rows.append(row)
                buffered_bytes += HEADER_BYTES + row["payload_bytes"]
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(
        files.committed_files(spark, path, "file string, records long"),
        read_files,
        RECORD_SCHEMA,
    )


def _build_sorted_records(
    pages: DataFrame, revisit_bytes: int, range_bytes: int, least_ranges: int
) -> DataFrame:
    """Range-partition and sort the pages, adding a reference to the `original` for each duplicate payload.

    Duplicates are detected from digests alone, and the references are matched to their pages in the range sort.
    """
    keyed = KeyedRows(pages, "page_id")
    payload = F.coalesce(keyed.column("html").cast("string"), F.lit("")).cast("binary")
    records_df = keyed.rows.select(
        "key", valid_text(keyed.column("url")).alias("url"), payload.alias("payload")
    )
    digests_df = materialize(
        records_df.selectExpr(
            "key",
            "url",
            "unhex(sha2(payload, 256)) AS digest",
            "length(payload) AS size",
        ),
        "digests",
    )
    duplicates_df = with_group_aggregates(
        digests_df.where(F.col("size") >= revisit_bytes),
        "digest",
        spread_by="key",
        having="copies > 1",
        copies=F.count("*"),
        original=F.min(F.struct("key", "url")),
    )
    revisits_df = duplicates_df.where("key != original.key").select("key", "original")
    bounds = compute_range_bounds(
        digests_df.withColumn("size", F.col("size") + HEADER_BYTES),
        range_bytes,
        least_ranges,
    )
    return (
        partition_by_range(
            records_df.unionByName(revisits_df, allowMissingColumns=True), bounds
        )
        .withColumn(
            "original", F.max("original").over(Window.partitionBy("range", "key"))
        )
        .where("payload IS NOT NULL")
        .sortWithinPartitions("range", "key")
    )


def _write_file(
    target: str, name: str, rows: Iterator[dict], date: str, file_bytes: int
) -> dict:
    """Write rows until the file reaches `file_bytes` or `rows` is exhausted, and return its manifest entry."""
    checksum, record_count = hashlib.sha256(), 0
    with files.new_file(target, name) as stream:

        def write_record(record: bytes) -> None:
            member = gzip.compress(record, compresslevel=6, mtime=0)
            checksum.update(member)
            stream.write(member)

        write_record(build_info_record(name, date))
        for row in rows:
            write_record(
                build_page_record(
                    _row_to_capture(row),
                    row["payload"],
                    date,
                    row["original"] and _row_to_capture(row["original"]),
                )
            )
            record_count += 1
            if stream.tell() >= file_bytes:
                break
        return {
            "file": name,
            "records": record_count,
            "bytes": stream.tell(),
            "sha256": checksum.hexdigest(),
        }


def _row_to_capture(row: dict) -> Capture:
    return Capture(row["key"]["id"], row["key"]["tag"], row["url"])


def _read_archive_file(source: str, name: str, expected_count: int) -> Iterator[dict]:
    record_count = 0
    with files.open_file(source, name) as stream:
        for row in read_pages(
            io.BufferedReader(pa.CompressedInputStream(stream, "gzip"), 1 << 20)
        ):
            record_count += 1
            yield row | {"file": name}
    if record_count != expected_count:
        raise ValueError(
            f"{name} holds {record_count} records, but the manifest lists {expected_count}"
        )
