"""Learn insult stems from document-level toxicity labels."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.arrays import list_array, unpack_list_array
from funnelworks.llm.clauses import WORD_END, Tokens
from funnelworks.llm.workers import Batches, map_batches, map_text, slice_texts

SHORTEST_STEM, LONGEST_STEM = 3, 10
# A stem must be this many times as frequent in toxic texts as in clean ones, with at least this log-likelihood ratio.
MIN_RATIO, MIN_EVIDENCE = 12, 6.0
# It must also occur in this many toxic texts and earn MIN_CREDIT after sharing credit with their other stems.
MIN_TEXTS, MIN_CREDIT = 2, 0.5
CREDIT_ROUNDS = 3


def learn_stems(sample: DataFrame) -> tuple[str, ...]:
    """Return the word prefixes and whole words that are strongly associated with `label` 1.

    Every word of a heavily duplicated toxic text looks toxic. To correct for this, each toxic text distributes one
    unit of credit among its stems in proportion to their overall credit, and low-credit stems are dropped.
    """
    candidates = _drop_overlapping_stems(_rank_stems_by_evidence(sample).collect())
    stems = list(candidates)
    matched_stems = map_text(
        "text", lambda texts: _match_stems(texts, stems), "array<int>"
    )
    toxic_docs = (
        sample.filter("label = 1")
        .select("doc_id", matched_stems.alias("stems"))
        .toArrow()
        .sort_by("doc_id")
    )
    stem_ids, offsets = unpack_list_array(toxic_docs["stems"].combine_chunks())

    doc_indices = np.repeat(np.arange(len(toxic_docs)), np.diff(offsets))
    credit = np.array(list(candidates.values()))
    for _ in range(CREDIT_ROUNDS):
        credit = np.bincount(
            stem_ids,
            credit[stem_ids] / np.bincount(doc_indices, credit[stem_ids])[doc_indices],
            len(stems),
        )
    keep_mask = (credit >= MIN_CREDIT) & (
        np.bincount(stem_ids, minlength=len(stems)) >= MIN_TEXTS
    )
    return tuple(sorted(stems[stem_id] for stem_id in np.flatnonzero(keep_mask)))


def _drop_overlapping_stems(
    ranked_stems: Iterable[tuple[str, float]],
) -> dict[str, float]:
    """Select stems in rank order, skipping any that is a prefix or an extension of one already selected."""
    selected, seen_prefixes = {}, set()
    for stem, evidence in ranked_stems:
        prefixes = {stem[:size] for size in range(SHORTEST_STEM, LONGEST_STEM + 1)}
        if stem not in seen_prefixes and selected.keys().isdisjoint(prefixes):
            selected[stem] = evidence
            seen_prefixes |= prefixes
    return selected


def _rank_stems_by_evidence(sample: DataFrame) -> DataFrame:
    """Rank stems overrepresented in toxic texts by descending log-likelihood ratio (`evidence`), then longest first."""
    partial_counts = map_batches(
        sample, _count_words, "word string, toxic long, clean long"
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    lengths = sample.selectExpr("label", "octet_length(text) AS size")
    toxic_fraction = lengths.agg(
        F.expr("(coalesce(sum(label * size), 0) + 1) / (coalesce(sum(size), 0) + 2)")
    ).first()[0]

    max_length_sql = (
        f"greatest(least(length(word), {LONGEST_STEM}), {SHORTEST_STEM - 1})"
    )
    stem_counts = (
        word_counts.selectExpr(
            "*", f"explode(sequence({SHORTEST_STEM - 1}, {max_length_sql})) AS size"
        )
        .groupBy(
            F.expr(
                f"if(size < {SHORTEST_STEM}, word || '{WORD_END}', left(word, size))"
            ).alias("stem")
        )
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    evidence = sum(
        count
        * F.log(F.greatest(count, F.lit(1)) / ((toxic + clean) * expected_fraction))
        for count, expected_fraction in (
            (toxic, toxic_fraction),
            (clean, 1 - toxic_fraction),
        )
    )
    return (
        stem_counts.filter(
            (toxic / toxic_fraction >= MIN_RATIO * clean / (1 - toxic_fraction))
            & (evidence >= MIN_EVIDENCE)
        )
        .select("stem", evidence.alias("evidence"))
        .orderBy(F.desc("evidence"), F.length("stem").desc(), "stem")
    )


def _count_words(batches: Batches) -> Batches:
    """Yield each word's document frequency in toxic and clean texts, for each slice of texts."""
    for batch in batches:
        for rows in slice_texts(batch["text"]):
            tokens = Tokens.of(batch["text"][rows])
            labels = batch["label"][rows].to_numpy()
            pairs = np.sort(
                np.repeat(np.arange(len(labels)), np.diff(tokens.offsets)) << 32
                | tokens.uses
            )
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            counts = np.bincount(
                2 * (pairs & 0xFFFFFFFF) + labels[pairs >> 32],
                minlength=2 * len(tokens.distinct),
            )
            columns = {
                "word": tokens.distinct.cast(pa.string()),
                "toxic": counts[1::2],
                "clean": counts[::2],
            }
            yield pa.record_batch(columns).filter(tokens.are_words())


def _match_stems(texts: pa.Array, stems: list[str]) -> pa.Array:
    """Return the indices of the stems in each text. No stem is a prefix of another, so a word matches at most one."""
    tokens = Tokens.of(texts)
    stem_ids = tokens.stem_numbers(stems)[tokens.uses]
    positions = np.flatnonzero(stem_ids >= 0)
    pairs = np.unique(tokens.owners(positions) << 32 | stem_ids[positions])
    return list_array(
        pairs.astype(np.int32), np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
    )
