"""Tests for Orchard nearest-neighbor search and product quantization, using brute force as the reference."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from funnelworks.llm import queries
from funnelworks.llm.orchard import OrchardIndex
from funnelworks.llm.vector_codes import ProductQuantizer, read_codes
from tests.llm.corpus import collect_multiset, documents, add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def reference_quantization(
    vectors: list[list[float]], parts: int, entries: int, rounds: int
) -> tuple[list, list]:
    """Return the codebooks and each vector's code and squared error. The first vectors seed the centroids."""
    subvector_dim = len(vectors[0]) // parts
    codebooks = []
    assignments = []
    for subspace in range(parts):
        points = [
            [
                math.floor(4096 * x)
                for x in vector[subspace * subvector_dim :][:subvector_dim]
            ]
            for vector in vectors
        ]
        codebook = points[:entries]
        for rounds_left in range(rounds, -1, -1):
            nearest = [
                min(
                    (sum((a - b) ** 2 for a, b in zip(point, centroid)), index)
                    for index, centroid in enumerate(codebook)
                )
                for point in points
            ]
            for index in {index for _, index in nearest} if rounds_left else ():
                cluster_points = [
                    point
                    for point, (_, assigned_index) in zip(points, nearest)
                    if assigned_index == index
                ]
                codebook[index] = [
                    sum(values) // len(cluster_points)
                    for values in zip(*cluster_points)
                ]
        codebooks.append(codebook)
        assignments.append(nearest)
    return codebooks, [
        (bytes(index for _, index in row), sum(error for error, _ in row))
        for row in zip(*assignments)
    ]


@pytest.mark.parametrize(
    ("entries", "spread"), [(1, 5), (2, 2), (16, 2), (16, 1000), (200, 4)]
)
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(entries, spread):
    rng = np.random.default_rng(entries)
    codebook = rng.integers(-spread, spread, (entries, 3))
    points = rng.integers(-spread - 1, spread + 1, (3000, 3))
    distances = ((points[:, None] - codebook) ** 2).sum(2)
    result = OrchardIndex(codebook).nearest(points)
    assert result.entries.tolist() == distances.argmin(1).tolist()
    assert result.distances.tolist() == distances.min(1).tolist()


def test_search_prunes_most_distance_computations():
    rng = np.random.default_rng(0)
    result = OrchardIndex(rng.integers(1000, size=(256, 2))).nearest(
        rng.integers(1000, size=(1000, 2))
    )
    assert result.measured < 1000 * 256 / 10


def test_query_matches_reference_quantization(spark, sample_dir):
    table = (
        pq.read_table(f"{sample_dir('sf0.01')}/embeddings.parquet")
        .sort_by("vec_id")
        .to_pydict()
    )
    codebooks, codes = reference_quantization(
        table["embedding"], parts=8, entries=16, rounds=6
    )
    digest = sha256(",".join(map(str, np.ravel(codebooks))).encode()).hexdigest()
    label_errors = Counter()
    for label, (_, error) in zip(table["label"], codes):
        label_errors[label] += error
    assert collect_multiset(
        queries.vector_codes(spark, sample_dir("sf0.01"))
    ) == Counter(
        (vec_id, code.hex(), error, label_errors[label], digest)
        for vec_id, label, (code, error) in zip(table["vec_id"], table["label"], codes)
    )


def test_quantizer_drops_invalid_vectors_and_zero_pads_short_ones(spark):
    rng = random.Random(0)
    valid_rows = [
        (-5, [0.0] * 4),
        (1, [-0.0001, 0.5, 0.5, 0.5]),
        (1, [0.25] * 4),
        *[(2, [0.25] * 4)] * 30,
    ]
    valid_rows += [
        (vec_id, [rng.uniform(-1, 1) for _ in range(4)])
        for vec_id in [*range(3, 40), None, None]
    ]
    invalid_rows = [
        (-9, None),
        *(
            (-8, [1.0, value, 1.0, 1.0])
            for value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    short_rows = [(50, [1.0]), (51, [])]
    embeddings_df = add_conflicting_columns(
        documents(
            spark,
            rng.sample([*valid_rows, *invalid_rows, *short_rows], 79),
            EMBEDDINGS_SCHEMA,
        )
    )

    valid_rows += [
        (vec_id, vector + [0.0] * (4 - len(vector))) for vec_id, vector in short_rows
    ]
    codebooks, codes = reference_quantization(
        [vector for _, vector in valid_rows], parts=2, entries=5, rounds=2
    )
    quantizer = ProductQuantizer.fit(embeddings_df, parts=2, entries=5, rounds=2)
    assert quantizer.codebooks.tolist() == codebooks
    assert collect_multiset(quantizer.encode(embeddings_df)) == Counter(
        (vec_id, *code) for (vec_id, _), code in zip(valid_rows, codes)
    )


def test_round_trip_is_lossless_with_fewer_vectors_than_centroids(spark):
    embeddings_df = documents(
        spark, [(1, [0.5, -0.25, 2.0]), (2, [1.0, 1.0, -3.0])], EMBEDDINGS_SCHEMA
    )
    quantizer = ProductQuantizer.fit(embeddings_df, parts=2, rounds=1)
    codes_df = quantizer.encode(embeddings_df).union(
        documents(spark, [(3, None, None)], "vec_id long, code binary, error long")
    )
    decoded_rows = (
        codes_df.coalesce(1)
        .select("vec_id", "error", quantizer.decode("code"))
        .collect()
    )
    assert sorted(decoded_rows) == [
        (1, 0, [0.5, -0.25, 2.0, 0.0]),
        (2, 0, [1.0, 1.0, -3.0, 0.0]),
        (3, None, None),
    ]
    with pytest.raises(Exception, match="has 5 components"):
        quantizer.encode(
            documents(spark, [(1, [0.0] * 5)], EMBEDDINGS_SCHEMA)
        ).collect()


@pytest.mark.parametrize("count", [60, 0])
def test_stored_codes_decode_with_reported_reconstruction_error(spark, tmp_path, count):
    vectors = np.random.default_rng(0).normal(size=(count, 6))
    embeddings_df = documents(
        spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    ).selectExpr("*", "vec_id % 3 AS label")
    quantizer = ProductQuantizer.fit(
        embeddings_df, parts=3, entries=4, rounds=1, scale=64
    )
    quantizer.write_codes(embeddings_df, str(tmp_path), label="int")

    decoded_rows = read_codes(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [(row.vec_id, row.label) for row in decoded_rows] == [
        (vec_id, vec_id % 3) for vec_id in range(count)
    ]
    for row, vector in zip(decoded_rows, vectors):
        assert (
            (np.floor(64 * vector) - 64 * np.array(row.embedding)) ** 2
        ).sum() == row.error
    assert collect_multiset(
        ProductQuantizer.read(spark, str(tmp_path)).encode(embeddings_df)
    ) == collect_multiset(quantizer.encode(embeddings_df))


@pytest.mark.parametrize(
    "codes", [["00", "000100"], ["0002"]], ids=["other parts", "other entries"]
)
def test_decode_rejects_codes_from_incompatible_codebooks(spark, codes):
    quantizer = ProductQuantizer(np.zeros((2, 2, 1), np.int64), scale=1)
    codes_df = (
        documents(spark, [(code,) for code in codes], "code string")
        .selectExpr("unhex(code) AS code")
        .coalesce(1)
    )
    with pytest.raises(PythonException, match="must have 2 bytes, each below 2"):
        codes_df.select(quantizer.decode("code")).collect()


def test_large_components_do_not_overflow(spark):
    embeddings_df = documents(
        spark,
        [(1, [1e300, -1e300]), (2, [-1e30, 1e30]), (3, [-1e300, 1e300])],
        EMBEDDINGS_SCHEMA,
    )
    errors = dict(
        ProductQuantizer.fit(embeddings_df, parts=1, entries=1, rounds=0)
        .encode(embeddings_df)
        .drop("code")
        .collect()
    )
    assert errors[1] == 0 and errors[2] == errors[3] > 2**62


def test_query_groups_null_labels_and_is_empty_without_valid_vectors(spark, tmp_path):
    rows = [
        (vec_id, [float(vec_id**2)] * 8, [None, 7][vec_id % 2]) for vec_id in range(24)
    ]
    for name, input_rows in (("some", rows), ("none", [(1, None, 1)])):
        documents(spark, input_rows, f"{EMBEDDINGS_SCHEMA}, label int").write.parquet(
            f"{tmp_path}/{name}/embeddings.parquet"
        )
    result_rows = (
        queries.vector_codes(spark, f"{tmp_path}/some").orderBy("vec_id").collect()
    )
    assert [row.label_error for row in result_rows] == [
        sum(row.error for row in result_rows[offset::2]) for offset in (0, 1)
    ] * 12
    assert queries.vector_codes(spark, f"{tmp_path}/none").count() == 0
