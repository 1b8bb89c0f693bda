"""Store a corpus as a single stream of token ids, in compressed files that support random access during training.

The stream is split into files at document boundaries. The manifest records each file's `start` offset in the stream
and the CRC-32 of its ids. File layout (little-endian):

    blocks        token ids, encoded as described in `pfor`; a block may span documents
    block index   start offset of each block, plus the end offset of the last, i64
    documents     doc_id i64, null flag u8, token count i64
    footer        block count i64, document count i64, the 8 bytes of MAGIC
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm import files, pfor
from funnelworks.llm.arrays import list_array, unpack_list_array, lengths_to_offsets
from funnelworks.llm.pretokens import Pretokenizer, read_tokenizer, worker_model
from funnelworks.llm.ranges import partition_by_range, compute_range_bounds
from funnelworks.llm.rows import KeyedRows
from funnelworks.llm.texts import cut
from funnelworks.llm.workers import (
    Batches,
    map_batches,
    slice_by_size,
    slice_texts,
    valid_text,
)
from funnelworks.scratch import materialize, short_lived_scratch
from funnelworks.sources.folders import Folder

MAGIC = b"FWPFOR01"
FOOTER = struct.Struct("<qq8s")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<i8")])
MANIFEST_SCHEMA = "file string, documents long, tokens long, bytes long, crc32 long"

WRITE_SLICE_BYTES = 4 << 20
READ_SLICE_IDS = 1 << 18

# (file name, document table rows, token ids) for a subset of one file's documents.
TokenChunk = tuple[str, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90,
    file_tokens: int = 1 << 27,
    range_bytes: int = 256 << 20,
    least_ranges: int = 48,
) -> None:
    """Encode each text with the `tokenizers` library, append `end_id`, and write the token ids in `doc_id` order.

    A single shuffle sorts the texts into range partitions of about `range_bytes`, with a minimum of roughly
    `least_ranges` partitions. Each range is written by one task, which rolls over to a new file at the first document
    boundary after every `file_tokens` ids, so the output depends only on the data. Null and empty texts produce only
    `end_id`, and long texts are not truncated. Rows with duplicate ids are all written in a deterministic order, and
    null ids sort last. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = files.open_output(spark, path)
    tokenizer_def = read_tokenizer(tokenizer_file)
    output_uri = folder.uri()
    pretokenizer = Pretokenizer(tokenizer_def)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_def)

    def encode_batches(batches: Batches) -> Iterator[TokenChunk]:
        token_offset = 0
        for texts in (
            batch[rows]
            for batch in batches
            for rows in slice_texts(batch["text"], WRITE_SLICE_BYTES)
        ):
            pretokens = pretokenizer.split(texts["text"])
            doc_ids = texts["doc_id"]
            ids, offsets = unpack_list_array(
                pretokens.expand(
                    worker_model(tokenizer_bc.value).encode(pretokens.distinct)
                )
            )
            ids = np.insert(ids.view(np.uint32), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            documents = np.rec.fromarrays(
                [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(offsets)],
                DOCUMENT_DTYPE,
            )
            file_indices, start_rows = np.unique(
                (token_offset + offsets[:-1]) // file_tokens, return_index=True
            )
            for file_index, (start, end) in zip(
                file_indices, pairwise([*start_rows, len(texts)])
            ):
                file_name = (
                    f"tokens-{texts['range'][0].as_py():07d}-{file_index:07d}.pfor"
                )
                yield file_name, documents[start:end], ids[
                    offsets[start] : offsets[end]
                ]
            token_offset += len(ids)

    def write_range(batches: Batches) -> Batches:
        for file_name, parts in groupby(encode_batches(batches), itemgetter(0)):
            with files.new_file(output_uri, file_name) as stream:
                file_stats = _write_file(stream, parts, percentile)
            yield pa.RecordBatch.from_pylist([{"file": file_name, **file_stats}])

    with short_lived_scratch():
        sorted_df = _sort_texts(docs, range_bytes, least_ranges)
        manifest_entries = sorted(
            map_batches(sorted_df, write_range, MANIFEST_SCHEMA).collect()
        )
    starts = lengths_to_offsets([entry.tokens for entry in manifest_entries]).tolist()
    files.commit(
        folder,
        [
            {**entry.asDict(), "start": start}
            for entry, start in zip(manifest_entries, starts)
        ],
    )


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per stored document, with `doc_id`, its `start` offset in the stream, `n_tokens` and `ids`.

    If `as_bytes` is set, `ids` is a binary value of little-endian 32-bit integers instead of an array. Checksums are
    verified at the end of each file, and a mismatch fails the read.
    """
    input_uri = Folder(spark, path).uri()

    def read_files(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with files.open_file(input_uri, entry["file"]) as stream:
                yield from _read_documents(TokenFileReader(stream), entry, as_bytes)

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return map_batches(
        files.committed_files(spark, path, "file string, start long, crc32 long"),
        read_files,
        schema,
    )


class TokenFileReader:
    """Random-access reader for the token ids in one file."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        footer_start = stream.size() - FOOTER.size
        num_blocks, num_documents, magic = FOOTER.unpack(
            stream.read_at(FOOTER.size, footer_start)
        )
        if magic != MAGIC:
            raise ValueError("not a whole token file")
        index_size = 8 * (num_blocks + 1)
        table_size = DOCUMENT_DTYPE.itemsize * num_documents
        self._block_starts = np.frombuffer(
            stream.read_at(index_size, footer_start - table_size - index_size), "<i8"
        )
        self.documents = np.frombuffer(
            stream.read_at(table_size, footer_start - table_size), DOCUMENT_DTYPE
        )

    def ids(self, first: int, end: int) -> np.ndarray:
        """Return the token ids at positions `[first, end)`, reading only the blocks that contain them."""
        block_offsets = self._block_starts[
            first // pfor.BLOCK_SIZE : -(-end // pfor.BLOCK_SIZE) + 1
        ]
        data = np.frombuffer(
            self._stream.read_at(
                block_offsets[-1] - block_offsets[0], block_offsets[0]
            ),
            np.uint8,
        )
        return pfor.unpack(data, block_offsets[:-1] - block_offsets[0])[
            first % pfor.BLOCK_SIZE :
        ][: end - first]


def _sort_texts(docs: DataFrame, range_bytes: int, least_ranges: int) -> DataFrame:
    texts = KeyedRows(docs).texts()
    sizes = materialize(
        texts.select(
            "key", (F.octet_length("text") + DOCUMENT_DTYPE.itemsize).alias("size")
        ),
        "sizes",
    )
    sorted_df = partition_by_range(
        texts, compute_range_bounds(sizes, range_bytes, least_ranges)
    ).sortWithinPartitions("key")
    return sorted_df.select(
        "range", F.col("key.id").alias("doc_id"), valid_text("text").alias("text")
    )


def _write_file(
    stream: pa.NativeFile, parts: Iterator[TokenChunk], percentile: float
) -> dict[str, int]:
    block_sizes = []
    doc_tables = []
    pending = np.empty(0, np.uint32)
    num_tokens = 0
    checksum = 0

    def write_blocks(ids: np.ndarray) -> None:
        data, offsets = pfor.pack(ids, percentile)
        stream.write(data)
        block_sizes.append(np.diff(offsets))

    for _, documents, ids in parts:
        doc_tables.append(documents)
        num_tokens = num_tokens + len(ids)
        checksum = zlib.crc32(ids, checksum)
        full_blocks, pending = np.split(
            np.concatenate([pending, ids]),
            [len(pending) + len(ids) - num_tokens % pfor.BLOCK_SIZE],
        )
        write_blocks(full_blocks)
    write_blocks(pending)

    block_index = lengths_to_offsets(np.concatenate(block_sizes)).astype("<i8")
    doc_table = np.concatenate(doc_tables)
    stream.write(
        block_index.tobytes()
        + doc_table.tobytes()
        + FOOTER.pack(len(block_index) - 1, len(doc_table), MAGIC)
    )
    return {
        "documents": len(doc_table),
        "tokens": num_tokens,
        "bytes": stream.tell(),
        "crc32": checksum,
    }


def _read_documents(
    file: TokenFileReader, manifest_entry: dict, as_bytes: bool
) -> Batches:
    doc_offsets = lengths_to_offsets(file.documents["n_tokens"])
    checksum = 0
    for rows in slice_by_size(file.documents["n_tokens"], READ_SLICE_IDS):
        documents = file.documents[rows]
        ids = file.ids(doc_offsets[rows.start], doc_offsets[rows.stop])
        offsets = lengths_to_offsets(documents["n_tokens"])
        checksum = zlib.crc32(ids, checksum)
        binary_ids = cut(ids, (4 * offsets).astype(np.int32), pa.binary())
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["unnamed"].copy()
                ),
                "start": manifest_entry["start"] + doc_offsets[rows],
                "n_tokens": np.diff(offsets),
                "ids": (
                    binary_ids if as_bytes else list_array(ids.view(np.int32), offsets)
                ),
            }
        )
    if checksum != manifest_entry["crc32"]:
        raise ValueError(
            f"the ids of {manifest_entry['file']} do not have the checksum that the manifest lists"
        )
