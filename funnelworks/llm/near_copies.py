"""Near-duplicate detection with MinHash LSH.

1. Sketch every text in a single pass. Rows with identical shingle sets collapse into one node.
2. Cluster nodes that share an LSH bucket and pass signature verification into candidate groups. If a bucket is too
   large for one task, all of its nodes become candidates.
3. Within each cluster, verify edges against the full shingle sets. The connected components are the near-duplicate
   groups.

Steps 2 and 3 both use `spanning` to avoid enumerating pairs, and `stars` to compute connected components.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.groups import (
    collect_salt_mask,
    explode_salts,
    with_salt,
    with_group_aggregates,
)
from funnelworks.llm.minhash import SKETCH_SCHEMA, MinHash
from funnelworks.llm.prefixes import build_prefix_entries
from funnelworks.llm.rows import KeyedRows
from funnelworks.llm.spanning import SimilarityLinker
from funnelworks.llm.workers import map_text, valid_text
from funnelworks.scratch import materialize

# Target number of nodes per block. Blocks are smaller if their shingle sets would exceed BLOCK_SHINGLES.
BLOCK_NODES = 1000
BLOCK_SHINGLES = 250_000
# Number of signature slices used as sort keys to co-locate near-duplicates in clusters that span several blocks.
SORT_ORDERS = 4


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    A component is a set of transitively connected near-duplicates. The row with the smallest id (nulls last) provides
    the `component_id` and is kept; if that row is duplicated, exactly one copy is kept. Texts that are null or have no
    words never match. Long texts are compared in full, other columns are ignored, and empty input gives empty output.
    """
    return _group_duplicates(KeyedRows(docs), minhash, block_nodes).selectExpr(
        "key.id AS doc_id",
        "n_shingles",
        "keeper.id AS component_id",
        "key = keeper AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all original columns unchanged."""
    keyed_rows = KeyedRows(docs)
    return keyed_rows.without(
        _group_duplicates(keyed_rows, minhash, BLOCK_NODES).filter("key != keeper")
    )


def _group_duplicates(
    keyed_rows: KeyedRows, minhash: MinHash, block_nodes: int
) -> DataFrame:
    """Return each row's `key` and `n_shingles`, and the key of its component's canonical row as `keeper`."""
    texts = keyed_rows.texts()
    sketched = texts.select(
        "key", map_text("text", minhash.sketch, SKETCH_SCHEMA).alias("sketch")
    ).select("key", "sketch.*")
    sketches = with_salt(materialize(sketched, "sketches"), spread_by="key")
    nodes = _distinct_shingle_sets(sketches)

    clusters = _candidate_clusters(nodes, minhash, block_nodes)
    components = _verify_candidates(
        clusters.join(nodes, "node").join(texts, "key"), minhash, block_nodes
    )

    labeled_nodes = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    canonical_keys = with_group_aggregates(
        labeled_nodes, "component", spread_by="node", keeper=F.min("key")
    )
    return sketches.join(
        explode_salts(canonical_keys.select("fingerprint", "salts", "keeper")),
        ["fingerprint", "salt"],
        "left",
    ).select("key", "n_shingles", F.coalesce("keeper", "key").alias("keeper"))


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a unique `node` id, its sketch and its smallest key."""
    sketch_columns = (
        F.any_value(name).alias(name) for name in ("n_shingles", "signature", "buckets")
    )
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    distinct_sets = by_fingerprint.agg(
        F.min("key").alias("key"), collect_salt_mask(), *sketch_columns
    )
    return materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()), "sets"
    )


def _candidate_clusters(
    nodes: DataFrame, minhash: MinHash, block_nodes: int
) -> DataFrame:
    members = nodes.selectExpr("explode(buckets) AS group", "node", "1L AS weight")
    signatures = nodes.selectExpr("node", "signature AS payload")
    clusters = SimilarityLinker(
        signatures, minhash.by_signature, block_nodes
    ).candidates(members)
    return clusters.union(
        clusters.selectExpr("component AS node", "component").distinct()
    )


def _verify_candidates(
    candidates: DataFrame, minhash: MinHash, block_nodes: int
) -> DataFrame:
    # Cap the weight so that a block always fits several texts, regardless of their length.
    weight = F.greatest(
        F.least("n_shingles", F.lit(BLOCK_SHINGLES // 4)),
        F.lit(BLOCK_SHINGLES // block_nodes),
    )
    columns = (
        F.col("component").alias("group"),
        "node",
        weight.alias("weight"),
        valid_text("text").alias("payload"),
    )
    materialized = materialize(
        candidates.select(*columns, "n_shingles", "signature"), "candidates"
    )
    slice_length = max(minhash.bands * minhash.rows // SORT_ORDERS, 1)
    keys = F.array(
        *(
            F.substring("signature", 1 + i * slice_length, slice_length)
            for i in range(SORT_ORDERS)
        )
    )
    linker = SimilarityLinker(
        materialized.select("node", "payload"), minhash.by_full_sets, BLOCK_SHINGLES
    )
    members = materialized.select("group", "node", "weight")
    sort_keys = materialized.select("node", keys.alias("keys"))
    return linker.components(
        members, sort_keys, partial(_build_prefix_entries, materialized, minhash)
    )


def _build_prefix_entries(
    candidates: DataFrame, minhash: MinHash, members: DataFrame
) -> DataFrame:
    shingles = map_text("payload", minhash.shingle_lists, "array<long>")
    member_texts = members.join(
        candidates.selectExpr("node", "n_shingles AS size", "payload"), "node"
    )
    return build_prefix_entries(
        member_texts.withColumn("shingles", shingles), minhash.percent
    )
