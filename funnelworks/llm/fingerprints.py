"""Document fingerprints for equality checks and similarity estimation.

`phrases` parses a text into a hierarchy of hashed phrases, and a passage gets the same hashes wherever it occurs. A
fingerprint is the hash of the whole text, a colon, and a fixed-size weighted bottom-k sketch of its phrases across
all levels. A phrase has the same sampling priority in every text and each text keeps its smallest priorities, so
sketches are comparable. Longer phrases get smaller priorities, which down-weights the syllables common to all texts
in a language.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm.arrays import list_array
from funnelworks.llm.phrases import CHUNK_BYTES, parse_in_pieces
from funnelworks.llm.rows import select_texts
from funnelworks.llm.workers import Batches, map_batches, slice_texts, valid_text
from funnelworks.shipping import ship_package

# A long text's buffered priorities are pruned to the bottom k after this many segments of phrases.
MAX_BUFFERED_SEGMENTS = 32


@dataclass(frozen=True)
class Fingerprinter:
    """Builds sketches of `tickets` phrases, each weighted by the square of its length, capped at `full_weight_chars`.

    Fingerprints are only comparable if they were computed with the same settings.
    """

    tickets: int = 64
    full_weight_chars: int = 16

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a whole text's fingerprint map-side. Equal texts have equal fingerprints; null counts as empty."""
        return self.fingerprints(text)[0]

    def fingerprints(self, *texts: Column | str) -> Column:
        """Return an array with one fingerprint per column. Duplicate texts within a batch are parsed only once."""
        ship_package(SparkSession.active())
        n_columns = len(texts)

        def fingerprint_batch(rows: pa.Array) -> pa.Array:
            encoded = rows.flatten().dictionary_encode()
            distinct = encoded.dictionary
            results = pa.concat_arrays(
                [
                    self._of(distinct[chunk])
                    for chunk in slice_texts(distinct, CHUNK_BYTES)
                ]
            )
            return list_array(
                results.take(encoded.indices), np.arange(len(rows) + 1) * n_columns
            )

        return F.arrow_udf(fingerprint_batch, "array<string>")(
            F.array(*map(valid_text, texts))
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, of two texts' distinct phrases from their fingerprints.

        The standard error is at most 0.5 / sqrt(`tickets`). An empty text scores 1 against another empty text and 0
        against any other text.
        """
        left_sketch, right_sketch = (
            F.split(F.substring_index(value, ":", -1), " ") for value in (left, right)
        )
        union_sketch = F.slice(
            F.sort_array(F.array_union(left_sketch, right_sketch)), 1, self.tickets
        )
        return F.size(
            F.array_intersect(
                F.array_intersect(union_sketch, left_sketch), right_sketch
            )
        ) / F.size(union_sketch)

    def fingerprint_documents(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_chars` in code points, and `fingerprint` for each input row.

        Null and empty texts share one fingerprint, long texts are not truncated, rows with null or duplicate ids keep
        their own results, other columns are ignored, and empty input returns no rows.
        """
        n_chars = F.length(valid_text("text")).cast("long").alias("n_chars")
        return select_texts(docs).select(
            "doc_id", n_chars, self.fingerprint("text").alias("fingerprint")
        )

    def _of(self, texts: pa.Array) -> pa.Array:
        text_hashes, samples = np.zeros(len(texts), np.uint64), [np.empty(0, np.int64)]
        for _, _, level in parse_in_pieces(texts):
            text_hashes[level.texts] = level.names[level.offsets[:-1]]
            weights = np.minimum(level.lengths, self.full_weight_chars) ** 2
            # A float keeps its relative precision however small the priority, and its bit pattern sorts the same way.
            priorities = (
                ((level.names >> 11).view(np.int64) / weights)
                .astype(np.float32)
                .view(np.int32)
            )
            samples.append(level.owners() << 32 | priorities)
            if len(samples) > MAX_BUFFERED_SEGMENTS:
                samples = [self._smallest(samples)]
        samples = self._smallest(samples)
        bounds = np.searchsorted(samples, np.arange(len(texts) + 1) << 32).tolist()
        sketches = (
            samples[start:end].astype(">u4").tobytes()
            for start, end in pairwise(bounds)
        )
        return pa.array(
            [
                f"{text_hash:016x}:{sketch.hex(' ', 4)}"
                for text_hash, sketch in zip(text_hashes.tolist(), sketches)
            ]
        )

    def _smallest(self, samples: list[np.ndarray]) -> np.ndarray:
        """Return each text's bottom-k distinct priorities, sorted. The upper 32 bits of a value hold the text index."""
        ordered = np.sort(np.concatenate(samples))
        distinct = ordered[np.diff(ordered, prepend=-1) > 0]
        keep_mask = np.ones(len(distinct), bool)
        text_indices = distinct >> 32
        keep_mask[self.tickets :] = (
            text_indices[self.tickets :] != text_indices[: -self.tickets]
        )
        return distinct[keep_mask]


def list_phrases(docs: DataFrame, min_chars: int = 50) -> DataFrame:
    """Return one row per phrase of at least `min_chars` code points.

    The columns are `doc_id`, `level` (one-based), `start` (zero-based), `n_chars` and the phrase hash `name`. Barring
    64-bit collisions, equal hashes mean equal text, so grouping by `name` finds shared passages. Null and empty texts
    have no phrases, and duplicate rows produce duplicate phrases. Other input is handled as in
    `Fingerprinter.fingerprint_documents`.
    """

    def extract_phrases(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_texts(batch["text"], CHUNK_BYTES):
                for level_number, char_offset, level in parse_in_pieces(
                    batch["text"][rows]
                ):
                    long_indices = np.flatnonzero(level.lengths >= min_chars)
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][rows].take(
                                level.owners()[long_indices]
                            ),
                            "level": np.full(len(long_indices), level_number, np.int32),
                            "start": char_offset + level.starts()[long_indices],
                            "n_chars": level.lengths[long_indices].astype(np.int64),
                            "name": level.names[long_indices].view(np.int64),
                        }
                    )

    texts = select_texts(docs).withColumn("text", valid_text("text"))
    return map_batches(
        texts,
        extract_phrases,
        "doc_id long, level int, start long, n_chars long, name long",
    )
