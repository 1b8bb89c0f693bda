"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond" (SoCC 2014). Edges always point from a `node` to
a smaller `parent`. Minimum neighbours are computed with a salted aggregation to avoid skew on high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.groups import (
    collect_salt_mask,
    explode_salts,
    with_salt,
    with_group_aggregates,
)
from funnelworks.scratch import materialize
from funnelworks.sizing import estimate_size_bytes

# The session's partition count is tuned for the corpus, but the graph is much smaller and is written many times.
# Repartition it into a few files; coalescing would make one task hold the hash tables of all those partitions.
MIN_FILE_BYTES = 1 << 20


def components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its smallest connected node as `component`, omitting roots.

    Each iteration is materialized to shared scratch storage to truncate lineage, so executor loss costs one iteration.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    edges = materialize(edges.distinct(), "edges")
    num_files = 1 + estimate_size_bytes(edges) // MIN_FILE_BYTES
    while not (
        inner_nodes := materialize(
            _find_inner_nodes(edges).repartition(num_files), "inner-nodes"
        )
    ).isEmpty():
        edges = materialize(
            _small_star(_large_star(edges, inner_nodes)).repartition(num_files), "edges"
        )
    return edges.toDF("node", "component")


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and degree > 1, with their smallest neighbour. A star forest has none."""
    adjacency = with_salt(
        edges.selectExpr("stack(2, node, parent, parent, node) AS (centre, neighbour)"),
        "neighbour",
    )
    aggs = (
        F.min("neighbour").alias("smallest"),
        F.count("*").alias("degree"),
        collect_salt_mask(),
    )
    node_stats = adjacency.groupBy("centre").agg(*aggs)
    return node_stats.filter("smallest < centre AND degree > 1")


def _large_star(edges: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = explode_salts(
        inner_nodes.selectExpr("centre AS parent", "smallest", "salts")
    )
    joined_df = with_salt(edges, "node").join(parents, ["parent", "salt"], "left")
    return joined_df.selectExpr("node", "coalesce(smallest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_parent_df = with_group_aggregates(
        edges, "node", spread_by="parent", smallest=F.min("parent")
    )
    return min_parent_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()
