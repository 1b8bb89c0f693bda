"""Exact token counts, computed map-side with a two-tier cache of token counts per pre-token.

The first tier is a compact broadcast hash table of frequent pre-tokens. Misses fall back to a worker-local cache and
then to the tokenizer. Both tiers are only optimizations: their contents never affect the counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.arrays import IntHashTable, mix64
from funnelworks.llm.pretokens import Pretokenizer, read_tokenizer, worker_model
from funnelworks.llm.rows import select_texts
from funnelworks.llm.texts import get_byte_buffers, read_uint64_prefixes
from funnelworks.llm.workers import (
    Batches,
    map_batches,
    map_text,
    slice_texts,
    valid_text,
)

# Maximum pre-token size that can be packed, together with its byte length, into two 64-bit integers.
TABLE_KEY_BYTES = 15
# Approximate number of texts sampled to find frequent pre-tokens, and the number of tasks that process the sample.
SAMPLE_TEXTS = 15_000
NUM_PROBES = 6


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, table_entries: int = 150_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (`n_tokens > limit`) for each input row.

    Counts match the `tokenizers` library without added BOS or EOS tokens; a special token appearing in a text counts
    as one token. `table_entries` caps the broadcast table, at about 60 bytes per entry. Null and empty texts count as
    0, long texts are not truncated, and rows with null or duplicate ids are counted independently. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = select_texts(docs)
    tokenizer_def = read_tokenizer(tokenizer_file)
    pretokenizer = Pretokenizer(tokenizer_def)
    table = _build_token_count_table(texts, tokenizer_def, pretokenizer, table_entries)
    broadcast_state = docs.sparkSession.sparkContext.broadcast((table, tokenizer_def))

    def count_batch(batch: pa.Array) -> pa.Array:
        lookup_table, tokenizer = broadcast_state.value
        pretokens = pretokenizer.split(batch)
        counts = lookup_table.get(pretokens.distinct)
        misses = np.flatnonzero(counts == 0)
        counts[misses] = (
            worker_model(tokenizer)
            .encode(pretokens.distinct.take(misses))
            .value_lengths()
            .to_numpy()
        )
        return pa.array(pretokens.count(counts))

    size_cols = {
        "n_bytes": F.octet_length("text").cast("long"),
        "n_tokens": map_text("text", count_batch, "long"),
    }
    return (
        texts.withColumns(size_cols)
        .withColumn("over_limit", F.col("n_tokens") > limit)
        .drop("text")
    )


class TokenCountTable:
    """Lookup table from short pre-tokens to token counts. Hits are verified against the stored bytes."""

    def __init__(self, pretokens: pa.Array, counts: np.ndarray) -> None:
        low, high = _pack_keys(pretokens)
        self._rows = IntHashTable(mix64(low) ^ high, np.arange(len(counts)))
        # Append a sentinel row for missing keys.
        self._low, self._high, self._lengths = (
            np.pad(array, (0, 1)) for array in (low, high, counts.astype(np.uint8))
        )

    def get(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        low, high = _pack_keys(pretokens)
        rows = self._rows.get(mix64(low) ^ high)
        return np.where(
            (self._low[rows] == low) & (self._high[rows] == high),
            self._lengths[rows],
            np.int64(0),
        )


def _pack_keys(pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_byte_buffers(pretokens)
    starts, ends = offsets[:-1], offsets[1:]
    sizes = np.minimum(ends - starts, TABLE_KEY_BYTES + 1).view(np.uint64)
    return (
        read_uint64_prefixes(data, starts, ends),
        (read_uint64_prefixes(data, starts + 8, ends) << 8) | sizes,
    )


def _build_token_count_table(
    texts: DataFrame, tokenizer_def: str, pretokenizer: Pretokenizer, top_k: int
) -> TokenCountTable:
    """Build the table from a sample. Only sampled texts are shuffled, and each task emits up to `top_k` pre-tokens."""
    columns = ["pretoken", "length", "uses"]

    def find_top_pretokens(batches: Batches) -> Batches:
        freqs = pa.table(
            {"pretoken": pa.array([], pa.string()), "uses": pa.array([], pa.int64())}
        )
        for chunk in (
            batch["text"][rows]
            for batch in batches
            for rows in slice_texts(batch["text"])
        ):
            pretokens = pretokenizer.split(chunk)
            chunk_freqs = pa.table(
                [
                    pretokens.distinct,
                    np.bincount(pretokens.uses)[: len(pretokens.distinct)],
                ],
                schema=freqs.schema,
            )
            short_pretokens = chunk_freqs.filter(
                pc.binary_length(pc.field("pretoken")) <= TABLE_KEY_BYTES
            )
            freqs = _get_most_frequent(
                pa.concat_tables([freqs, short_pretokens]), ["pretoken"], top_k
            )
        for top_batch in freqs.filter(pc.field("uses") > 1).to_batches():
            token_counts = (
                worker_model(tokenizer_def)
                .encode(top_batch["pretoken"])
                .value_lengths()
            )
            yield pa.record_batch(
                [top_batch["pretoken"], token_counts, top_batch["uses"]], names=columns
            )

    sample_df = texts.sample(
        fraction=SAMPLE_TEXTS / max(texts.count(), SAMPLE_TEXTS), seed=0
    )
    repartitioned_df = sample_df.select(valid_text("text").alias("text")).repartition(
        NUM_PROBES
    )
    task_freqs = map_batches(
        repartitioned_df, find_top_pretokens, "pretoken string, length int, uses long"
    ).toArrow()
    top_pretokens = _get_most_frequent(task_freqs, ["pretoken", "length"], top_k)
    return TokenCountTable(
        top_pretokens["pretoken"].combine_chunks(), top_pretokens["length"].to_numpy()
    )


def _get_most_frequent(counts: pa.Table, keys: list[str], top_k: int) -> pa.Table:
    totals = (
        counts.group_by(keys, use_threads=False)
        .aggregate([("uses", "sum")])
        .rename_columns({"uses_sum": "uses"})
    )
    return totals.sort_by([("uses", "descending")]).slice(0, top_k)
