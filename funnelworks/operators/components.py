"""Connected components by randomised contraction.

Each iteration merges every node into its neighbour with the lowest hash, which removes a constant
fraction of the nodes regardless of graph topology. Even a long chain therefore needs only a logarithmic
number of iterations, each over a smaller graph. See Bögeholz, Brand and Todor, "In-database connected component
analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.operators.skew import salted_join
from funnelworks.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` ID of each `node` that is linked to another node by an edge `(a, b)`.

    A component's ID is one of its nodes. Every iteration is materialized to scratch space, which
    truncates the lineage and lets intermediate results survive executor loss.
    """
    edges = _materialize_edges(edges)
    merge_history: list[DataFrame] = []
    while not merge_history or not edges.isEmpty():
        merge_history.append(
            materialize(_find_min_neighbours(edges, seed=len(merge_history)), "merges")
        )
        edges = _materialize_edges(_contract_edges(edges, merge_history[-1]))

    components = merge_history.pop()
    for merges in reversed(merge_history):
        later_merges = components.toDF("component", "merged_into")
        components = salted_join(merges, later_merges, ["component"]).selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.expr(f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS node)")
            for endpoint in ("a", "b")
        )
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("candidate")
        )
        .groupBy("node")
        .agg(F.min("candidate")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = salted_join(
            edges, merges.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    return edges.selectExpr("new_a AS a", "new_b AS b")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    undirected_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected_edges.distinct(), "edges")
