"""Shared training utilities for the classifiers: fold assignment, sampling of labelled texts and gradient descent."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.rows import select_and_cast, select_texts
from funnelworks.llm.workers import valid_text

Weights = dict[str, np.ndarray]


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for at most `max_examples` labelled documents, sampled by id hash.

    Null ids and labels other than 0 and 1 are dropped. Duplicate ids are resolved by taking the maximum label and text.
    """
    labels_df = select_and_cast(labels, **{"doc_id": "long", label_column: "int"}).toDF(
        "doc_id", "label"
    )
    sampled_labels_df = (
        labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts_df = select_texts(docs).join(F.broadcast(sampled_labels_df), "doc_id")
    return texts_df.groupBy("doc_id", "label").agg(
        F.max(valid_text("text")).alias("text")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class AdamOptimizer:
    """Adam optimizer (Kingma and Ba, 2015) with a learning rate that decays towards zero over `steps`.

    `state` stacks the weights and both moment estimates in one array, so several runs can be averaged and resumed.
    """

    def __init__(self, weights: Weights, steps: int, rate: float) -> None:
        self._shapes = {name: value.shape for name, value in weights.items()}
        self._ends = np.cumsum([value.size for value in weights.values()])
        self._steps, self._rate = steps, rate
        flat_weights = self._flat(weights)
        self.state = np.stack(
            [flat_weights, np.zeros_like(flat_weights), np.zeros_like(flat_weights)]
        )

    def weights(self, state: np.ndarray) -> Weights:
        chunks = np.split(state[0], self._ends[:-1])
        return {
            name: chunk.reshape(shape)
            for (name, shape), chunk in zip(self._shapes.items(), chunks)
        }

    def advanced(
        self, gradient_fn: Callable[[Weights], Weights], steps: range
    ) -> np.ndarray:
        """Return the state after running the given zero-based steps, without modifying `self.state`."""
        flat_weights, first_moment, second_moment = state = self.state.copy()
        weights = self.weights(state)
        for step in range(steps.start + 1, steps.stop + 1):
            rate_scale = (
                min(1, 2 - 2 * step / (self._steps + 1))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradient = self._flat(gradient_fn(weights))
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            flat_weights -= (
                self._rate * rate_scale * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
        return state

    def _flat(self, weights: Weights) -> np.ndarray:
        return np.concatenate([weights[name].ravel() for name in self._shapes])


def optimize_weights(
    weights: Weights, gradient_fn: Callable[[Weights], Weights], steps: int, rate: float
) -> Weights:
    optimizer = AdamOptimizer(weights, steps, rate)
    return optimizer.weights(optimizer.advanced(gradient_fn, range(steps)))
