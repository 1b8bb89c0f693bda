"""Map-side BPE encoding and decoding of a corpus, matching the output of the `tokenizers` library."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelworks.llm.arrays import list_array, lengths_to_offsets
from funnelworks.llm.merges import MergeTable, byte_characters
from funnelworks.llm.pretokens import Pretokenizer, read_tokenizer
from funnelworks.llm.rows import select_and_cast, select_texts
from funnelworks.llm.workers import (
    Batches,
    map_batches,
    slice_by_size,
    slice_texts,
    valid_text,
)

# Each distinct word is encoded once per slice, so larger slices reduce repeated work.
ENCODE_SLICE_BYTES = 4 << 20
DECODE_SLICE_IDS = 1 << 19


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id` and the token `ids` for each input row, without adding BOS or EOS tokens.

    Words are encoded speculatively and then verified (see `merges`). Special token strings in a text are encoded as
    those tokens. Null and empty texts produce no ids, and long texts are not truncated. Rows with null or duplicate
    `doc_id` are encoded independently, other columns are ignored, and empty input produces empty output.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        _cached_encoder(read_tokenizer(tokenizer_file))
    )

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], ENCODE_SLICE_BYTES):
                yield batch[row_slice].set_column(
                    1, "ids", broadcast_encoder.value.encode(batch["text"][row_slice])
                )

    texts = select_texts(docs).withColumn("text", valid_text("text"))
    return map_batches(texts, encode_batches, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `ids` and the decoded `text` for each input row, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, null or empty
    lists decode to an empty string, and long lists are not truncated. Rows with null or duplicate `doc_id` are
    decoded independently, other columns are ignored, and empty input produces empty output.
    """
    broadcast_decoder = encoded_df.sparkSession.sparkContext.broadcast(
        Decoder(read_tokenizer(tokenizer_file))
    )

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), DECODE_SLICE_IDS
            ):
                yield batch[row_slice].append_column(
                    "text", broadcast_decoder.value.decode(batch["ids"][row_slice])
                )

    ids_df = select_and_cast(encoded_df, doc_id="long", ids="array<int>")
    return map_batches(
        ids_df, decode_batches, "doc_id long, ids array<int>, text string"
    )


class Encoder:
    def __init__(self, tokenizer_json: str) -> None:
        self._splitter = Pretokenizer(tokenizer_json)
        self._merges = MergeTable(json.loads(tokenizer_json)["model"])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretokens = self._splitter.split(texts)
        return pretokens.expand(self._merges.encode(pretokens.distinct))


_cached_encoder = lru_cache(maxsize=2)(Encoder)


class Decoder:
    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        vocab = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        if sorted(vocab.values()) != list(range(len(vocab))):
            raise ValueError("token ids must have no gaps")
        tokens = sorted(vocab, key=vocab.get)
        if config["decoder"] is None:
            self._separator = b" "
            token_bytes = [token.encode() for token in tokens]
        elif config["decoder"]["type"] == "ByteLevel":
            char_to_byte = {
                character: byte for byte, character in enumerate(byte_characters())
            }
            self._separator = b""
            token_bytes = [
                (
                    bytes(map(char_to_byte.get, token))
                    if char_to_byte.keys() >= set(token)
                    else token.encode()
                )
                for token in tokens
            ]
        else:
            raise ValueError("only the byte-level decoder is supported")
        self._spellings = pa.array(token_bytes, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        unknown = np.flatnonzero((ids < 0) | (ids >= len(self._spellings)))
        tokens = list_array(
            self._spellings.take(np.delete(ids, unknown)),
            offsets - np.searchsorted(unknown, offsets),
        )
        joined = pc.binary_join(tokens, self._separator)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
