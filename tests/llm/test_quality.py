"""Test chunking, gradients and training of the byte-level quality classifier."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from funnelworks.llm import byte_network
from funnelworks.llm.byte_network import CHUNK_BYTES, PADDING, STRIDE, WIDTH
from funnelworks.llm.quality import QualityClassifier
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_sample_text(doc_id: int) -> str:
    """Return clean prose for even IDs and deliberately corrupted prose for odd IDs."""
    text = generate_prose(30 + doc_id % 70, doc_id)
    return (
        text
        if doc_id % 2 == 0
        else [text.replace(" ", " ### "), text.upper(), text[:6] * 60][doc_id % 3]
    )


@pytest.mark.parametrize(
    "size", [0, 1, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 3000]
)
def test_every_window_is_fully_contained_in_a_chunk(size):
    text = generate_prose(1000, size).encode()[:size]
    chunks, bounds = byte_network.chunk_texts(pa.array([b"before", text, b"after"]))
    text_chunks = [
        chunk.tobytes().rstrip(bytes([PADDING]))
        for chunk in chunks[bounds[1] : bounds[2]]
    ]
    assert all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[start : start + WIDTH] in chunk for chunk in text_chunks)
        for start in range(size)
    )


def reference_probability(weights: dict, text: str) -> float:
    data = text.encode().ljust(CHUNK_BYTES, bytes([PADDING]))
    starts = [*range(0, len(data) - CHUNK_BYTES, STRIDE), len(data) - CHUNK_BYTES]
    features = {"mean": [], "peak": []}
    for kernel, bias in zip(
        weights["filters"].reshape(-1, WIDTH, byte_network.EMBEDDING),
        weights["filter_bias"],
    ):
        activations = [
            bias
            + sum(
                tap @ weights["embedding"][byte]
                for tap, byte in zip(kernel, data[offset:])
            )
            for offset in range(len(data) - WIDTH + 1)
        ]
        max_pooled = [max(activations[start : start + STRIDE]) for start in starts]
        features["mean"].append(sum(max_pooled) / len(max_pooled))
        features["peak"].append(max(max_pooled))
    hidden = np.tanh(
        (features["mean"] + features["peak"]) @ weights["hidden"]
        + weights["hidden_bias"]
    )
    return 1 / (1 + math.exp(-hidden @ weights["output"] - weights["output_bias"][0]))


def test_scores_match_reference_convolution(spark):
    rng = np.random.default_rng(0)
    texts = [
        "",
        "é",
        "x" * CHUNK_BYTES,
        "y" * (CHUNK_BYTES + 1),
        generate_prose(200, 1) + " 中文 😀",
    ]
    weights = {
        name: rng.normal(size=value.shape) / 5
        for name, value in byte_network.initial_weights(0).items()
    }
    scores = dict(
        QualityClassifier(weights)
        .score(documents(spark, list(enumerate(texts))))
        .collect()
    )
    assert scores == pytest.approx(
        {
            doc_id: reference_probability(weights, text)
            for doc_id, text in enumerate(texts)
        }
    )


def test_gradients_match_finite_differences():
    rng, texts, labels = (
        np.random.default_rng(0),
        pa.array([generate_prose(90, 1), "", "A ### B"]),
        np.array([1, 0, 0]),
    )
    initial_weights = byte_network.initial_weights(0)
    weights = {
        name: value + rng.normal(size=value.shape) / 9
        for name, value in initial_weights.items()
    }

    def compute_loss(name: str, perturbation: np.ndarray) -> float:
        probabilities = byte_network.predict_probabilities(
            weights | {name: weights[name] + perturbation}, texts
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in byte_network.compute_gradients(
        weights, *byte_network.chunk_texts(texts), labels
    ).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        assert (gradient * step).sum() == pytest.approx(
            (compute_loss(name, step) - compute_loss(name, -step)) / 2, rel=1e-3
        )


def test_classifies_held_out_texts_and_detects_trailing_noise(spark):
    docs_df = documents(
        spark, [(doc_id, generate_sample_text(doc_id)) for doc_id in range(400)]
    )
    labels_df = documents(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    classifier = QualityClassifier.fit(docs_df, labels_df, steps=200)
    scores = dict(classifier.score(docs_df.filter("doc_id >= 200")).collect())
    assert (
        sum((score > 0.5) == (doc_id % 2 == 0) for doc_id, score in scores.items())
        >= 194
    )

    clean_text = generate_prose(3000, 1)
    long_text_scores = dict(
        classifier.score(
            documents(spark, [(1, clean_text), (2, clean_text + " ### x" * 20_000)])
        ).collect()
    )
    assert long_text_scores[1] > 0.5 > long_text_scores[2]


def test_sharded_training_detects_noise_at_any_offset(spark):
    def generate_long_text(doc_id: int) -> str:
        # For odd IDs, deliberately corrupt 100 of the 8,000 bytes.
        text = generate_prose(1200, doc_id)[:8000]
        offset = random.Random(doc_id).randrange(7901)
        return (
            text[:offset] + "#$%&" * 25 + text[offset + 100 :] if doc_id % 2 else text
        )

    docs_df = documents(
        spark, [(doc_id, generate_long_text(doc_id)) for doc_id in range(400)]
    )
    labels_df = documents(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    scores_df = QualityClassifier.fit(
        docs_df, labels_df, shard_examples=70, steps=150
    ).score(docs_df.filter("doc_id >= 200"))
    assert all(
        (score > 0.5) == (doc_id % 2 == 0) for doc_id, score in scores_df.collect()
    )


def test_fit_is_independent_of_input_partitioning(spark):
    docs_df = documents(
        spark, [(doc_id, generate_sample_text(doc_id)) for doc_id in range(60)]
    )
    labels_df = documents(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(60)], LABELS_SCHEMA
    )
    model_a, model_b = (
        QualityClassifier.fit(
            docs_df.repartition(n), labels_df, shard_examples=20, steps=10
        )
        for n in (1, 5)
    )
    assert all(
        np.array_equal(value, model_b.weights[name])
        for name, value in model_a.weights.items()
    )


def test_edge_case_rows_and_labels(spark):
    docs_df = create_edge_case_documents(spark)
    labels_df = documents(
        spark,
        [(1, 0), (2, None), (4, 1), (4, 0), (None, 1), (3, 7), (99, 0), (2**63 - 1, 1)],
        LABELS_SCHEMA,
    )
    classifier = QualityClassifier.fit(docs_df, labels_df, steps=20)
    rows = classifier.score(docs_df).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in rows) and dict(rows)[1] == pytest.approx(
        dict(rows)[2]
    )
    assert classifier.score(documents(spark, [])).count() == 0
    untrained_classifier = QualityClassifier.fit(
        docs_df, documents(spark, [], LABELS_SCHEMA)
    )
    assert {row.score for row in untrained_classifier.score(docs_df).collect()} == {0.5}
