"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

`grammar` assigns each clause a weight. A text's evidence is the sum of its clause weights, and its score is a logistic
function of that evidence and of the evidence per hundred words, so a single stray match does not flag a long text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from funnelworks.llm.arrays import list_array, unpack_list_array
from funnelworks.llm.clauses import Clauses, Tokens
from funnelworks.llm.grammar import PRIOR_FACTORS, clause_machine
from funnelworks.llm.insults import learn_stems
from funnelworks.llm.rows import rename_by_position, get_positional_column, select_texts
from funnelworks.llm.training import (
    Weights,
    optimize_weights,
    sample_labelled_docs,
    sigmoid,
)
from funnelworks.llm.workers import map_text
from funnelworks.scratch import materialize, short_lived_scratch

# Priors for the intercept and for the coefficients of log evidence and log evidence density.
PRIOR_SLOPES = (-5.0, 3.0, 2.5)
# Strength of the L2 regularization towards the priors; a few labelled texts outweigh it.
PRIOR_STRENGTH = 1.0
# Lower bound on the word count used to compute evidence density.
MIN_WORDS = 50

ASSESSMENT_SCHEMA = "struct<score: double, n_clauses: long, worst_clause: string>"


@dataclass(frozen=True)
class ToxicityScorer:
    """Toxicity model. Works unfitted with the built-in vocabulary; `fit` adds corpus insults and tunes the weights."""

    insult_stems: tuple[str, ...] = ()
    factors: dict[str, float] = field(default_factory=PRIOR_FACTORS.copy)
    slopes: tuple[float, ...] = PRIOR_SLOPES

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
    ) -> ToxicityScorer:
        """Train on at most `max_examples` documents whose `toxic` value in `labels` is 0 or 1.

        Texts stay on the executors; only stems and a few counts per example are collected to the driver. If there are
        no labels, the result is the unfitted scorer.
        """
        with short_lived_scratch():
            sample_df = materialize(
                sample_labelled_docs(docs, labels, "toxic", max_examples), "examples"
            )
            stems = learn_stems(sample_df)
            counts_col = map_text(
                "text",
                lambda texts: _count_pattern_matches(texts, stems),
                "array<long>",
            )
            examples = (
                sample_df.select("doc_id", "label", counts_col.alias("counts"))
                .toArrow()
                .sort_by("doc_id")
            )
        counts = unpack_list_array(examples["counts"].combine_chunks())[0].reshape(
            -1, 1 + len(clause_machine().patterns)
        )
        fitted_weights = _fit_weights(
            counts[:, 0], counts[:, 1:], examples["label"].to_numpy()
        )
        factors = dict(
            zip(PRIOR_FACTORS, np.exp(fitted_weights["log_factors"]).tolist())
        )
        return cls(stems, factors, tuple(fitted_weights["slopes"].tolist()))

    def assessment(self, text: Column | str) -> Column:
        """Return a struct column with the `score`, the number of matched clauses and the highest-weighted clause."""
        return map_text(text, self._assess, ASSESSMENT_SCHEMA)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, a `score` from 0 to 1, `n_clauses` and `worst_clause` for each row, computed map-side.

        Null and empty texts score the same as any text without a match and have a null `worst_clause`. Long texts are
        not truncated, and ties for the worst clause go to the first one. Rows with null or duplicate ids are scored
        independently, other columns are ignored, and empty input produces empty output.
        """
        return (
            select_texts(docs)
            .withColumn("assessment", self.assessment("text"))
            .select("doc_id", "assessment.*")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below `threshold`, with all columns unchanged."""
        score = self.assessment(get_positional_column(docs, "text").cast("string"))[
            "score"
        ]
        return rename_by_position(docs).filter(score < threshold).toDF(*docs.columns)

    def _assess(self, texts: pa.Array) -> pa.Array:
        tokens = Tokens.of(texts)
        clauses = Clauses.of(tokens, self.insult_stems)
        weights = clauses.matches @ _compute_pattern_weights(
            np.log([self.factors[name] for name in PRIOR_FACTORS])
        )
        evidence = np.bincount(clauses.owners, weights, len(texts))
        scores = sigmoid(_build_features(evidence, tokens.word_counts()) @ self.slopes)

        matched = np.argsort(-weights, kind="stable")[: np.count_nonzero(weights)]
        worst_clauses = [None] * len(texts)
        for clause_idx in matched[
            np.unique(clauses.owners[matched], return_index=True)[1]
        ]:
            words = tokens.distinct.take(
                tokens.uses[clauses.starts[clause_idx] : clauses.ends[clause_idx]]
            )
            worst_clauses[clauses.owners[clause_idx]] = " ".join(
                word for word in words.to_pylist() if word != "\n"
            )
        columns = [
            scores,
            np.bincount(clauses.owners[matched], minlength=len(texts)),
            pa.array(worst_clauses, pa.string()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["score", "n_clauses", "worst_clause"]
        )


def _count_pattern_matches(texts: pa.Array, stems: tuple[str, ...]) -> pa.Array:
    """Return one list per text: its word count followed by its match count for each pattern."""
    tokens = Tokens.of(texts)
    clauses = Clauses.of(tokens, stems)
    match_counts = np.zeros((len(texts), clauses.matches.shape[1]), np.int64)
    np.add.at(match_counts, clauses.owners, clauses.matches)
    counts = np.column_stack([tokens.word_counts(), match_counts])
    return list_array(counts.ravel(), np.arange(len(texts) + 1) * counts.shape[1])


def _build_pattern_factor_matrix() -> np.ndarray:
    return np.array(
        [
            [name in pattern for name in PRIOR_FACTORS]
            for pattern in clause_machine().patterns
        ],
        float,
    )


def _compute_pattern_weights(log_factors: np.ndarray) -> np.ndarray:
    return np.exp(_build_pattern_factor_matrix() @ log_factors)


def _per_hundred_words_scale(word_counts: np.ndarray) -> np.ndarray:
    return 100 / np.maximum(word_counts, MIN_WORDS)


def _build_features(evidence: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(evidence)),
            np.log1p(evidence),
            np.log1p(evidence * _per_hundred_words_scale(word_counts)),
        ]
    )


def _fit_weights(
    word_counts: np.ndarray, match_counts: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the maximum a posteriori (MAP) estimate of the log factors and slopes under Gaussian priors."""
    priors = {
        "log_factors": np.log(list(PRIOR_FACTORS.values())),
        "slopes": np.array(PRIOR_SLOPES),
    }
    factor_matrix, scale, match_counts = (
        _build_pattern_factor_matrix(),
        _per_hundred_words_scale(word_counts),
        match_counts.astype(float),
    )

    def compute_gradients(weights: Weights) -> Weights:
        pattern_weights = _compute_pattern_weights(weights["log_factors"])
        slopes = weights["slopes"]
        evidence = match_counts @ pattern_weights
        features = _build_features(evidence, word_counts)
        errors = sigmoid(features @ slopes) - labels
        evidence_grad = errors * (
            slopes[1] / (1 + evidence) + slopes[2] * scale / (1 + evidence * scale)
        )
        pattern_grad = evidence_grad @ match_counts * pattern_weights
        loss_grads = {
            "log_factors": pattern_grad @ factor_matrix,
            "slopes": errors @ features,
        }
        return {
            name: grad + PRIOR_STRENGTH * (weights[name] - priors[name])
            for name, grad in loss_grads.items()
        }

    return optimize_weights(priors, compute_gradients, steps=400, rate=0.1)
