"""Compress embeddings to a few bytes each using product quantization.

Each vector is split into equal-sized subvectors, and each subvector is replaced by the index of the nearest centroid
in its own codebook. The codebooks are fitted on all vectors with k-means: in each iteration, tasks assign their vectors
using `orchard` search and return partial sums per centroid, so the iterations never shuffle or collect vectors. All
arithmetic uses integers, which makes the result independent of partitioning.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm.arrays import list_array, unpack_list_array
from funnelworks.llm.orchard import OrchardIndex
from funnelworks.llm.rows import select_and_cast
from funnelworks.llm.texts import get_byte_buffers, cut
from funnelworks.llm.workers import Batches, map_batches
from funnelworks.shipping import ship_package
from funnelworks.sources.folders import Folder

# Each centroid index must fit in one byte.
MAX_CODEBOOK_ENTRIES = 256
# Number of vector components a worker processes per slice of the nearest-centroid search.
SLICE_COMPONENTS = 1 << 20

CODEBOOKS_FILE = "codebooks.json"


@dataclass(frozen=True, eq=False)
class ProductQuantizer:
    """Product quantizer with integer `codebooks` of shape (parts, entries, subvector dimension).

    A component x is represented in fixed point as floor(scale * x). Vectors that are null or contain a null or
    non-finite component are dropped. Vectors shorter than the codebook dimension are zero-padded, and longer ones raise
    an error. Components are clipped only where a squared distance could overflow 64 bits: beyond 46,000 with the
    defaults and 64 dimensions.
    """

    codebooks: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        parts: int = 8,
        entries: int = 16,
        rounds: int = 6,
        scale: int = 4096,
    ) -> ProductQuantizer:
        """Fit on all `vec_id` and `embedding` rows, initializing from the `entries` vectors with the smallest ids.

        Each iteration moves every centroid to the mean of its subvectors, rounded down, and leaves unused centroids
        unchanged. The longest vector determines the subvector dimension. Null ids sort last, duplicate ids are ordered
        by vector, and duplicate rows all count. With fewer vectors than `entries`, there is one centroid per vector.
        """
        if parts < 1 or not 1 <= entries <= MAX_CODEBOOK_ENTRIES:
            raise ValueError(
                f"there must be at least one part, and from 1 to {MAX_CODEBOOK_ENTRIES} entries"
            )
        valid_df = _usable(embeddings)
        max_dim = valid_df.agg(F.max(F.size("embedding"))).first()[0] or 1
        seed_rows = (
            valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
            .limit(entries)
            .collect()
        )

        quantizer = cls(
            np.zeros((parts, 0, math.ceil(max_dim / parts)), np.int64), scale
        )
        if seed_rows:
            seed_vectors = pa.array(
                [row.embedding for row in seed_rows], pa.list_(pa.float64())
            )
            quantizer = replace(quantizer, codebooks=quantizer._points(seed_vectors))
            for _ in range(rounds):
                quantizer = quantizer._recentred(valid_df.select("embedding"))
        return quantizer

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> ProductQuantizer:
        """Load the quantizer from a completed `write_codes` folder, to decode its codes or encode more rows."""
        metadata = json.loads(Folder(spark, path).read_text(CODEBOOKS_FILE))
        return cls(
            np.array(metadata["components"], np.int64).reshape(metadata["shape"]),
            metadata["scale"],
        )

    def write_codes(
        self, embeddings: DataFrame, path: str, **extra_columns: str
    ) -> None:
        """Write the output of `encode` to a new folder. The codebooks file is written last and makes it readable."""
        self.encode(embeddings, **extra_columns).write.parquet(f"{path}/codes")
        metadata = {
            "scale": self.scale,
            "shape": self.codebooks.shape,
            "components": self.codebooks.ravel().tolist(),
        }
        Folder(embeddings.sparkSession, path).publish_text(
            CODEBOOKS_FILE, json.dumps(metadata)
        )

    def encode(self, embeddings: DataFrame, **extra_columns: str) -> DataFrame:
        """Return `vec_id`, `extra_columns` cast to the given types, `code` and squared `error` for each valid row.

        A code has one byte per subvector. Encoding runs map-side: rows with null or duplicate ids are encoded
        independently, other columns are ignored, and empty input produces empty output.
        """
        ship_package(embeddings.sparkSession)

        def encode_batch(vectors: pa.Array) -> pa.Array:
            results = [
                (indexes.T.astype(np.uint8).ravel(), errors)
                for _, indexes, errors in self._assign(vectors)
            ]
            codes, errors = map(np.concatenate, zip(*results))
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(self.codebooks)
            return pa.StructArray.from_arrays(
                [cut(codes, offsets, pa.binary()), errors], ["code", "error"]
            )

        encoded_col = F.arrow_udf(encode_batch, "struct<code: binary, error: long>")(
            "embedding"
        ).alias("embedding")
        encoded_df = _usable(embeddings, **extra_columns).select(
            "vec_id", *extra_columns, encoded_col
        )
        return encoded_df.select("vec_id", *extra_columns, "embedding.*")

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the vector for a code. Null codes give null; codes invalid for these codebooks raise an error."""
        ship_package(SparkSession.active())
        parts, entries, subvector_dim = self.codebooks.shape

        def decode_batch(codes: pa.Array) -> pa.Array:
            data, offsets = get_byte_buffers(codes.drop_null())
            if (np.diff(offsets) != parts).any() or (data >= entries).any():
                raise ValueError(
                    f"a code must have {parts} bytes, each below {entries}"
                )
            indexes = data.reshape(-1, parts)
            values = self.codebooks[np.arange(parts), indexes].ravel() / self.scale
            is_not_null = codes.is_valid().to_numpy(zero_copy_only=False)
            vectors = list_array(
                values, np.arange(len(indexes) + 1) * parts * subvector_dim
            )
            return vectors.take(pa.array(is_not_null.cumsum() - 1, mask=~is_not_null))

        return F.arrow_udf(decode_batch, "array<double>")(code)

    def _points(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to fixed-point integers with shape (parts, vectors, subvector dimension)."""
        parts, _, subvector_dim = self.codebooks.shape
        values, offsets = unpack_list_array(vectors)
        lengths = np.diff(offsets)
        dimensions = parts * subvector_dim
        if lengths.max() > dimensions:
            raise ValueError(
                f"a vector has {lengths.max()} components, but the codebooks have {dimensions}"
            )
        clip_bound = math.isqrt(np.iinfo(np.int64).max // dimensions) // 2 - 1
        points = np.zeros((len(vectors), dimensions), np.int64)
        scaled = (
            values.clip(-clip_bound / self.scale, clip_bound / self.scale) * self.scale
        )
        points[np.arange(dimensions) < lengths[:, None]] = np.floor(scaled)
        return points.reshape(-1, parts, subvector_dim).transpose(1, 0, 2).copy()

    def _assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the fixed-point subvectors, nearest centroid indexes and per-vector squared errors for each slice."""
        searchers = [OrchardIndex(codebook) for codebook in self.codebooks]
        slice_size = self._slice_rows()
        for start in range(0, len(vectors), slice_size):
            points = self._points(vectors[start : start + slice_size])
            results = [
                searcher.nearest(subvectors)
                for searcher, subvectors in zip(searchers, points)
            ]
            yield points, np.array([result.entries for result in results]), sum(
                result.distances for result in results
            )

    def _slice_rows(self) -> int:
        return math.ceil(
            SLICE_COMPONENTS / max(self.codebooks[:, 0].size, self.codebooks.shape[1])
        )

    def _recentred(self, vectors: DataFrame) -> ProductQuantizer:
        parts, entries, subvector_dim = self.codebooks.shape
        # For each centroid: the component-wise sums of its assigned subvectors, followed by their count.
        shape = (parts, entries, subvector_dim + 1)

        def compute_partial_sums(batches: Batches) -> Batches:
            totals = np.zeros(shape, np.int64)
            for batch in batches:
                for points, indexes, _ in self._assign(batch["embedding"]):
                    offsets = (
                        indexes + entries * np.arange(parts)[:, None]
                    ).ravel() * (subvector_dim + 1)
                    np.add.at(
                        totals.ravel(),
                        (offsets[:, None] + np.arange(subvector_dim)).ravel(),
                        points.ravel(),
                    )
                    np.add.at(totals.ravel(), offsets + subvector_dim, 1)
            yield pa.record_batch(
                {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
            )

        partial_sums_df = map_batches(
            vectors, compute_partial_sums, "cell long, total long"
        )
        totals = np.zeros(shape, object)
        for cell, total in (
            partial_sums_df.groupBy("cell")
            .agg(F.sum(F.col("total").cast("decimal(28,0)")))
            .collect()
        ):
            totals.flat[cell] = int(total)
        sums = totals[..., :subvector_dim]
        counts = totals[..., subvector_dim:]
        means = (sums // np.maximum(counts, 1)).astype(np.int64)
        return replace(self, codebooks=np.where(counts > 0, means, self.codebooks))


def read_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows written by `write_codes` and add the `embedding` reconstructed from each code."""
    quantizer = ProductQuantizer.read(spark, path)
    return spark.read.parquet(f"{path}/codes").withColumn(
        "embedding", quantizer.decode("code")
    )


def _usable(embeddings: DataFrame, **extra_columns: str) -> DataFrame:
    df = select_and_cast(
        embeddings, vec_id="long", embedding="array<double>", **extra_columns
    )
    # With no match, array_contains returns null if the array or any element is null, so those rows are dropped too.
    for value in (math.nan, math.inf, -math.inf):
        df = df.filter(~F.array_contains("embedding", value))
    return df
