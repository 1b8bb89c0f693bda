"""A language-agnostic quality classifier that operates on raw bytes and needs no tokenizer.

It trains on full texts using federated averaging (McMahan and others, "Communication-efficient learning of deep
networks from decentralized data", 2017). The labelled texts are hash-partitioned into shards. In each round, one task
per shard runs several local gradient steps, and the results are averaged. The texts stay on the executors; only model
state is transferred.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.llm import byte_network
from funnelworks.llm.arrays import unpack_list_array, lengths_to_offsets, concat_ranges
from funnelworks.llm.rows import select_texts
from funnelworks.llm.training import AdamOptimizer, Weights, sample_labelled_docs
from funnelworks.llm.workers import Batches, map_batches, map_text
from funnelworks.scratch import (
    materialize,
    materialize_preserving_partitions,
    short_lived_scratch,
)

# Each shard must fit in one task's memory, so long texts increase the shard count.
SHARD_BYTES = 32 << 20
BATCH_TEXTS = 16
STEPS_PER_ROUND = 50
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class QualityClassifier:
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 5000,
        shard_examples: int = 1000,
        steps: int = 500,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on the full text of up to `max_examples` documents whose `quality` in `labels` is 1 (good) or 0.

        Each shard has about `shard_examples` texts, and each step uses a mini-batch of 16 per shard. The result is
        independent of input partitioning. If there are no labels, every text scores 0.5.
        """
        optimizer = AdamOptimizer(
            byte_network.initial_weights(seed), steps, LEARNING_RATE
        )
        with short_lived_scratch():
            sample = materialize(
                sample_labelled_docs(docs, labels, "quality", max_examples), "examples"
            )
            num_examples, total_bytes = sample.agg(
                F.count("*"), F.sum(F.octet_length("text"))
            ).first()
            if num_examples:
                shards = _materialize_shards(
                    sample,
                    math.ceil(
                        max(num_examples / shard_examples, total_bytes / SHARD_BYTES)
                    ),
                )
                for start in range(0, steps, STEPS_PER_ROUND):
                    optimizer.state = _run_training_round(
                        shards,
                        optimizer,
                        range(steps)[start : start + STEPS_PER_ROUND],
                        seed,
                    )
        return cls(optimizer.weights(optimizer.state))

    def probability(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, computed from all of its bytes."""
        return map_text(
            text,
            lambda texts: pa.array(
                byte_network.predict_probabilities(self.weights, texts)
            ),
            "double",
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 for each input row, computed map-side from the text alone.

        Null and empty texts are scored as one chunk of padding, and long texts are not truncated. Rows with null or
        duplicate ids are scored independently. Other columns are ignored, and empty input produces empty output.
        """
        return select_texts(docs).select(
            "doc_id", self.probability("text").alias("score")
        )


def _materialize_shards(sample: DataFrame, shards: int) -> DataFrame:
    """Write one partition per shard to shared storage, so that rounds need no shuffle and survive executor loss."""
    sharded = sample.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(shards)))
    return materialize_preserving_partitions(
        sharded.repartitionById(shards, "shard").sortWithinPartitions("doc_id")
    )


def _run_training_round(
    shards: DataFrame, optimizer: AdamOptimizer, steps: range, seed: int
) -> np.ndarray:
    """Run `steps` on every shard and return the mean optimizer state, weighted by each shard's number of texts."""

    def train(batches: Batches) -> Batches:
        if batches := list(batches):
            shard = pa.concat_batches(batches)
            state = _trained_on(shard, optimizer, steps, seed)
            yield pa.record_batch(
                {
                    "shard": shard["shard"][:1],
                    "texts": [len(shard)],
                    "state": [state.ravel()],
                }
            )

    results = (
        map_batches(shards, train, "shard int, texts long, state array<float>")
        .toArrow()
        .sort_by("shard")
    )
    states = unpack_list_array(results["state"].combine_chunks())[0].reshape(
        -1, *optimizer.state.shape
    )
    return np.average(states, 0, results["texts"].to_numpy()).astype(np.float32)


def _trained_on(
    shard: pa.RecordBatch, optimizer: AdamOptimizer, steps: range, seed: int
) -> np.ndarray:
    """Return the optimizer state after training on one shard. Each epoch visits every text once, in a new order."""
    (chunks, offsets), labels = (
        byte_network.chunk_texts(shard["text"]),
        shard["label"].to_numpy(),
    )
    chunk_counts = np.diff(offsets)
    batches_per_epoch = math.ceil(len(shard) / BATCH_TEXTS)
    step_iter = iter(steps)

    def compute_batch_gradients(weights: Weights) -> Weights:
        epoch, batch_index = divmod(next(step_iter), batches_per_epoch)
        text_indices = np.random.default_rng([seed, epoch]).permutation(len(shard))[
            batch_index::batches_per_epoch
        ]
        chunk_indices = concat_ranges(offsets[text_indices], chunk_counts[text_indices])
        gradients = byte_network.compute_gradients(
            weights,
            chunks[chunk_indices],
            lengths_to_offsets(chunk_counts[text_indices]),
            labels[text_indices],
        )
        return {
            name: gradient + WEIGHT_DECAY * weights[name]
            for name, gradient in gradients.items()
        }

    return optimizer.advanced(compute_batch_gradients, steps)
