"""Shingling, MinHash sketches, and approximate and exact Jaccard similarity checks for arrays of texts."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelworks.llm.arrays import GOLDEN_GAMMA, list_array, mix64, lengths_to_offsets
from funnelworks.llm.texts import get_byte_buffers, hash_windows, hash_words
from funnelworks.llm.workers import slice_by_size

SKETCH_SCHEMA = "struct<n_shingles: long, fingerprint: binary, signature: binary, buckets: array<long>>"
# Probability that signature verification rejects a pair exactly at the similarity threshold.
FALSE_REJECTION_PROBABILITY = 1e-6
# Hashed shingles per batch, sized to stay in the CPU cache while all hash functions are applied.
SHINGLE_CACHE_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near-duplicate texts: those whose shingle sets have a Jaccard similarity of at least `percent`%.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace and ASCII-lowercased. A shorter text is a
    single shingle, and a text without words has none. Shingles are compared by their 64-bit hashes. With the defaults,
    the probability that a pair shares no band is 3 in a million at the threshold and 7 in a billion at 85% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        data, offsets = get_byte_buffers(pc.ascii_lower(texts))
        word_hashes, word_offsets = hash_words(
            data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )
        window_hashes = hash_windows(word_hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(word_offsets.tolist()):
            if end - start < self.shingle_words:
                sets.append(hash_windows(word_hashes[start:end], max(end - start, 1)))
            else:
                shingles = np.sort(window_hashes[start : end - self.shingle_words + 1])
                sets.append(
                    shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
                )
        return sets

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        sets = self.shingle_sets(texts)
        return list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, fingerprint, signature and LSH bucket keys.

        The fingerprint is a 128-bit hash of the shingle set, or null if the set is empty. The signature has one byte
        per MinHash value, and there is one bucket key per band.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        min_hashes = np.zeros((len(sets), self.bands * self.rows), np.uint64)
        min_hashes[sizes > 0] = self._minima(np.concatenate(sets), sizes[sizes > 0])
        mixed_hashes = mix64(
            min_hashes + (np.arange(min_hashes.shape[1], dtype=np.uint64) << 32)
        )
        buckets = mixed_hashes.reshape(-1, self.rows).sum(1).view(np.int64)
        fingerprints = [
            sha256(shingles).digest()[:16] if len(shingles) else None
            for shingles in sets
        ]
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes),
                pa.array(fingerprints, pa.binary()),
                pa.array(
                    [row.tobytes() for row in mixed_hashes.astype(np.uint8)],
                    pa.binary(),
                ),
                list_array(buckets, np.arange(len(sets) + 1) * self.bands),
            ],
            ["n_shingles", "fingerprint", "signature", "buckets"],
        )

    def by_signature(
        self, signatures: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a lenient predicate that accepts pairs with enough equal MinHash values to possibly be similar."""
        matrix = get_byte_buffers(signatures)[0].reshape(len(signatures), -1)
        min_matches = self.least_agreement
        return (
            lambda query, candidates: (matrix[candidates] == matrix[query]).sum(1)
            >= min_matches
        )

    def by_full_sets(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that checks the exact Jaccard similarity against the threshold."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = lengths_to_offsets(sizes)
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )

        def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            in_query = np.zeros(len(unique_shingles), bool)
            in_query[shingle_ids[offsets[query] : offsets[query + 1]]] = True
            bounds = offsets[candidates[0] : candidates[-1] + 2]
            counts = np.add.reduceat(
                in_query[shingle_ids[bounds[0] : bounds[-1]]], bounds[:-1] - bounds[0]
            )
            intersection_sizes = counts[candidates - candidates[0]]
            return 100 * intersection_sizes >= self.percent * (
                sizes[query] + sizes[candidates] - intersection_sizes
            )

        return is_similar

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of equal MinHash values needed to pass signature verification.

        This is the binomial quantile at FALSE_REJECTION_PROBABILITY for a pair exactly at the threshold.
        """
        num_hashes = self.bands * self.rows
        threshold = self.percent / 100
        pmf = (
            math.comb(num_hashes, k)
            * threshold**k
            * (1 - threshold) ** (num_hashes - k)
            for k in range(num_hashes)
        )
        return sum(cdf <= FALSE_REJECTION_PROBABILITY for cdf in accumulate(pmf))

    def _minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute the minimum of each set under each universal hash function (a * x + b) mod 2^32, with a odd."""
        num_hashes = self.bands * self.rows
        coefficients = mix64(
            (
                np.arange(2 * num_hashes, dtype=np.uint64)
                + np.uint64(1 + 2 * num_hashes * self.seed)
            )
            * GOLDEN_GAMMA
        )
        multipliers, increments = coefficients.astype(np.uint32).reshape(2, num_hashes)
        values = (mix64(shingles) >> 32).astype(np.uint32)
        offsets = lengths_to_offsets(sizes)
        min_hashes = np.empty((num_hashes, len(sizes)), np.uint32)
        for batch in slice_by_size(sizes, SHINGLE_CACHE_SIZE):
            batch_values = values[offsets[batch.start] : offsets[batch.stop]]
            starts = offsets[batch] - offsets[batch.start]
            hashed = np.empty_like(batch_values)
            for hash_index, (multiplier, increment) in enumerate(
                zip(multipliers | 1, increments)
            ):
                np.multiply(batch_values, multiplier, out=hashed)
                hashed += increment
                np.minimum.reduceat(hashed, starts, out=min_hashes[hash_index, batch])
        return min_hashes.T
