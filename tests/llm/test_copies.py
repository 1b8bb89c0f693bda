"""Test exact and near-duplicate detection against brute-force pairwise comparison."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from collections.abc import Callable
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from funnelworks.llm import spanning
from funnelworks.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from funnelworks.llm.groups import with_group_aggregates
from funnelworks.llm.minhash import MinHash
from funnelworks.llm.near_copies import drop_near_duplicates, find_near_duplicates
from funnelworks.llm.prefixes import meetings, build_prefix_entries
from funnelworks.llm.rows import KeyedRows
from funnelworks.llm.stars import components
from funnelworks.session import session_settings
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_edge_case_texts,
    collect_multiset,
    documents,
    mutate_text,
    collect_ids_and_texts,
    create_edge_case_documents,
    generate_prose,
    words,
)

NO_COALESCE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def shingles(text: str, width: int) -> set[tuple]:
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force_near_duplicates(rows: list[tuple[int, str]], width: int) -> Counter:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    pairs = combinations(shingle_sets, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
        > 0
    ]
    roots = reference_connected_components(list(shingle_sets), edges)
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def test_exact_duplicates_match_grouping_by_normalized_text(spark):
    rng = random.Random(0)
    similar_texts = [
        "".join(rng.choices(["abcd", "abce", "é"], k=rng.randrange(6)))
        for _ in range(400)
    ]
    whitespace_variants = [
        "a b",
        "a\tb",
        "a \r\n\x0b\x0c b",
        " a b",
        "a b ",
        "a\xa0b",
        "A b",
        "a b\x00",
    ]
    rows = list(
        enumerate(
            [
                *similar_texts,
                *whitespace_variants,
                *generate_edge_case_texts(200),
                *["a third of all rows are this text"] * 300,
            ]
        )
    )
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text) for _, text in rows]
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in normalized]
    expected = Counter(
        (
            doc_id,
            normalized.index(text),
            normalized.count(text),
            doc_id == normalized.index(text),
            digests[doc_id],
        )
        for doc_id, text in enumerate(normalized)
    )
    assert (
        collect_multiset(find_exact_duplicates(documents(spark, rows), block_bytes=4))
        == expected
    )


def test_exact_duplicates_on_edge_case_rows(spark):
    result_df = find_exact_duplicates(
        create_edge_case_documents(spark), block_bytes=1 << 18
    ).drop("text_sha256")
    empty_rows = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    duplicate_rows = [(4, 4, 3, True), (4, 4, 3, False), (None, 4, 3, False)]
    unique_rows = [
        (doc_id, doc_id, 1, True) for doc_id in (3, 4, None, -(2**63), 2**63 - 1)
    ]
    assert collect_multiset(result_df) == Counter(
        [*empty_rows, *duplicate_rows, *unique_rows]
    )
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_drop_exact_duplicates_keeps_one_row_per_text_and_all_columns(spark):
    docs_df = create_edge_case_documents(spark)
    deduped_df = drop_exact_duplicates(docs_df, block_bytes=1 << 20)
    dropped_rows = [
        (2, ""),
        (None, None),
        (4, generate_prose(40, 4)),
        (None, generate_prose(40, 4)),
    ]
    assert deduped_df.columns == docs_df.columns and collect_ids_and_texts(
        deduped_df
    ) == Counter(EDGE_CASE_ROWS) - Counter(dropped_rows)


def test_long_texts_differing_in_last_byte_are_not_exact_duplicates(spark):
    docs_df = documents(
        spark, [(1, LONG_TEXT + "a"), (2, LONG_TEXT + "b"), (3, LONG_TEXT + "a")]
    )
    assert dict(
        find_exact_duplicates(docs_df, 1 << 18).select("doc_id", "keep_id").collect()
    ) == {1: 1, 2: 2, 3: 1}


@pytest.mark.parametrize(("width", "block_nodes"), [(4, 1000), (5, 8)])
def test_near_duplicates_match_brute_force(spark, width, block_nodes):
    texts = [mutate_text(generate_prose(150, 1), seed % 8, seed) for seed in range(120)]
    edit_chain = [generate_prose(120, 2)]
    for seed in range(25):
        edit_chain.append(mutate_text(edit_chain[-1], 2, seed))
    tokens = words(50 + width - 1, seed=3)
    threshold_texts = [
        " ".join(tokens),
        " ".join(tokens[:-10]).upper(),
        " ".join(tokens[11:]),
    ]
    shared_prefix_texts = [
        f"{generate_prose(90, 4)} {generate_prose(seed, 100 + seed)}"
        for seed in range(5, 40)
    ]
    texts += [
        *edit_chain,
        *threshold_texts,
        *shared_prefix_texts,
        *generate_edge_case_texts(100),
        "É a",
        "é a",
        "",
        " ",
        "A\nb",
        "a b",
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    result_df = find_near_duplicates(
        documents(spark, rows), MinHash(shingle_words=width), block_nodes
    )
    assert collect_multiset(result_df) == brute_force_near_duplicates(rows, width)


@pytest.fixture
def compared_last(monkeypatch) -> Callable[[], int]:
    """Return a function that reports and resets the number of texts the final step sent to comparison tiles."""
    counts = []

    def count_candidates(entries, only_hubs):
        candidates_df = meetings(entries, only_hubs)
        counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(spanning, "meetings", count_candidates)
    return lambda: sum(counts.pop() for _ in range(len(counts)))


def test_long_edit_history_is_connected_without_pairwise_block_comparison(
    spark, compared_last
):
    rng = random.Random(0)
    texts = [generate_prose(150, 1)]
    for seed in range(4000):
        texts.append(mutate_text(rng.choice(texts), 1, seed))
    result_df = find_near_duplicates(
        documents(spark, list(enumerate(texts))), block_nodes=100
    )
    assert (
        collect_multiset(result_df.select("component_id")) == {(0,): 4001}
        and compared_last() < 1000
    )


def test_near_duplicates_on_edge_case_rows(spark):
    blank_rows = [(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, None)]
    duplicate_rows = [(4, 36, 4, True), (4, 36, 4, False), (None, 36, 4, False)]
    unique_rows = [
        (doc_id, n, doc_id, True)
        for doc_id, n in ((4, 36), (None, 36), (-(2**63), 1), (2**63 - 1, 149_996))
    ]
    docs_df = create_edge_case_documents(spark)
    assert collect_multiset(find_near_duplicates(docs_df)) == Counter(
        [*blank_rows, *duplicate_rows, *unique_rows]
    )
    deduped_df = drop_near_duplicates(docs_df)
    dropped_rows = [(4, generate_prose(40, 4)), (None, generate_prose(40, 4))]
    assert deduped_df.columns == docs_df.columns and collect_ids_and_texts(
        deduped_df
    ) == Counter(EDGE_CASE_ROWS) - Counter(dropped_rows)
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_minhash_estimates_jaccard_similarity():
    minhash, errors = MinHash(), []
    for seed in range(200):
        pair = generate_prose(100, seed), mutate_text(
            generate_prose(100, seed), 3, seed
        )
        signatures = minhash.sketch(pa.array(pair)).field("signature").to_pylist()
        signature_a, signature_b = (
            np.frombuffer(signature, np.uint8) for signature in signatures
        )
        a, b = (shingles(text, 5) for text in pair)
        errors.append((signature_a == signature_b).mean() - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.045


def test_connected_components_on_chains_hubs_and_random_graphs(spark):
    rng = random.Random(0)
    chain_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((400, leaf) for leaf in range(200, 400)),
    ]
    edges += [tuple(rng.sample(range(500, 900), 2)) for _ in range(250)]
    result_df = components(
        documents(spark, [*edges, (7, 7), (999, 999)], "a long, b long")
    )
    roots = reference_connected_components(
        sorted({node for edge in edges for node in edge}), edges
    )
    assert collect_multiset(result_df) == Counter(
        (node, root) for node, root in roots.items() if node != root
    )


def test_group_aggregates_spread_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS group")
    with session_settings(spark, NO_COALESCE_SETTINGS):
        hot_key_df = with_group_aggregates(
            skewed_df, "group", spread_by="id", having="size > 1", size=F.count("*")
        )
        partition_counts = (
            hot_key_df.groupBy(F.spark_partition_id(), "size").count().collect()
        )
    assert {row.size for row in partition_counts} == {10_000}
    assert (
        sum(row["count"] for row in partition_counts) == 10_000
        and max(row["count"] for row in partition_counts) < 3000
    )


def test_identical_rows_get_unique_keys_independent_of_partitioning(spark):
    docs_df = spark.range(5000).selectExpr(
        "if(id < 2500, 1, NULL) AS doc_id", "'same' AS text"
    )
    keys = collect_multiset(KeyedRows(docs_df).rows.select("key"))
    assert len(keys) == 5000 and keys == collect_multiset(
        KeyedRows(docs_df.repartition(5)).rows.select("key")
    )


@pytest.mark.parametrize("with_core", [False, True])
def test_templated_pages_are_pruned_without_losing_edges(
    spark, compared_last, with_core
):
    # With 196 shared template shingles, two pages reach 80% Jaccard similarity if they have at most 49 others combined.
    unique_word_counts = [(30, 45, 70)[doc_id % 3] for doc_id in range(120)] + [
        10
    ] * with_core
    rows = [
        (doc_id, f"{generate_prose(200, 999)} {generate_prose(count, doc_id)}")
        for doc_id, count in enumerate(unique_word_counts)
    ]
    results = (
        find_near_duplicates(documents(spark, rows), block_nodes=5)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        0 if with_core and count <= 30 else doc_id
        for doc_id, count in enumerate(unique_word_counts)
    ]
    assert [row.component_id for row in results] == expected
    assert compared_last() < len(rows)


def test_recrawled_templated_pages_need_linear_comparisons(spark, compared_last):
    pages = [
        f"{generate_prose(400, 999)} {generate_prose(90, page)}" for page in range(400)
    ]
    rows = list(
        enumerate(
            text
            for seed, page in enumerate(pages)
            for text in (page, mutate_text(page, 2, seed))
        )
    )
    result_df = find_near_duplicates(documents(spark, rows), block_nodes=20)
    assert all(row.component_id == row.doc_id // 2 * 2 for row in result_df.collect())
    assert compared_last() <= len(rows)


@pytest.mark.parametrize("percent", [50, 80])
def test_prefix_filter_emits_candidates_for_both_ends_of_every_new_edge(spark, percent):
    rng = random.Random(percent)
    base_sets = [rng.sample(range(150), rng.randrange(1, 30)) for _ in range(25)]
    shingle_sets = [
        {
            *filter(lambda _: rng.random() < 0.9, rng.choice(base_sets)),
            rng.randrange(150),
        }
        for _ in range(300)
    ]
    component_ids = [rng.choice([0, 1, node]) for node in range(len(shingle_sets))]
    rows = [
        (0, node, component_ids[node], node % 40, len(shingle_set), list(shingle_set))
        for node, shingle_set in enumerate(shingle_sets)
    ]
    members_df = documents(
        spark,
        rows,
        "group long, node long, known long, block long, size long, shingles array<long>",
    )
    entries_df = build_prefix_entries(members_df, percent).join(
        members_df.drop("size", "shingles"), "node"
    )
    candidates = set(
        collect_multiset(meetings(entries_df, only_hubs=False).select("node", "other"))
    )
    required = {
        (a, b % 40)
        for a, b in permutations(range(len(shingle_sets)), 2)
        if component_ids[a] != component_ids[b]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    }
    assert (
        100 < len(required)
        and required <= candidates
        and len(candidates) < 4 * len(required)
    )
