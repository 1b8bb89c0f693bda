"""Connected components of the matching pairs within each group, computed without materializing all pairs.

Each task processes a bounded tile of a group, skips pairs already known to be connected, and emits one edge per
member. Most groups fit in one tile. Larger groups are split into blocks and connected in up to three steps:

1. Replicate the group's smallest node, the hub, to every block. This is sufficient when all members are similar.
2. Sort the members so that similar ones are adjacent, and use consecutive runs as tiles. This links chains of edits.
3. Use prefix filtering (`prefixes`) to send each member only to the tiles of blocks where it may still have a match,
   so no edge is missed. A first pass tries only the likeliest candidates, leaving few components for the second.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.groups import with_group_aggregates
from funnelworks.llm.prefixes import meetings
from funnelworks.llm.stars import components
from funnelworks.llm.workers import Batches, map_batches
from funnelworks.operators.skew import salted_join
from funnelworks.scratch import materialize
from funnelworks.sizing import get_shuffle_partitions

# Takes a tile's payloads and returns a function that tests one member against candidates, all given as tile indices.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]
# Takes all members of some groups with their `known` components and returns their `prefixes.build_prefix_entries`.
PrefixBuilder = Callable[[DataFrame], DataFrame]


class SimilarityLinker:
    """Link similar `(node, payload)` rows. Each block weighs about `block_weight`; a tile spans at most two blocks."""

    def __init__(
        self, payloads: DataFrame, matcher: Matcher, block_weight: int
    ) -> None:
        self._payloads = payloads
        self._matcher = matcher
        self._block_weight = block_weight
        self._partitions = get_shuffle_partitions(payloads.sparkSession)

    def candidates(self, members: DataFrame) -> DataFrame:
        """Like `components`, but treat each multi-block group as connected, to be split later by a stricter matcher."""
        return components(
            self._within_blocks(members).select("node", F.coalesce("hub", "root"))
        )

    def components(
        self, members: DataFrame, sort_keys: DataFrame, build_prefixes: PrefixBuilder
    ) -> DataFrame:
        """Return the connected components (see `stars.components`) of the `(group, node, weight)` members.

        `sort_keys` maps each `node` to a `keys` array, with one key per sort order used in step 2.
        """
        block_edges = self._within_blocks(members)
        edges = block_edges.select("node", "root")
        multi_block_df = block_edges.filter(
            "hub IS NOT NULL AND (node != hub OR tile = 0)"
        )
        if multi_block_df.filter("root != hub").isEmpty():
            return components(edges)

        multi_block_df = multi_block_df.select("group", "node", "weight")
        labels = components(
            edges.union(self._among_neighbours(multi_block_df.join(sort_keys, "node")))
        )
        unresolved_df = self._unsettled(multi_block_df, labels)
        if unresolved_df.isEmpty():
            return labels

        entries = materialize(build_prefixes(unresolved_df), "prefixes")
        for only_hubs in (
            () if entries.filter("reach >= size").isEmpty() else (True, False)
        ):
            merges = components(
                self._across_blocks(entries.join(unresolved_df, "node"), only_hubs)
            )
            if not merges.isEmpty():
                joined = salted_join(
                    labels, merges.toDF("component", "merged"), ["component"]
                )
                labels = materialize(
                    merges.union(
                        joined.select("node", F.coalesce("merged", "component"))
                    ),
                    "edges",
                )
                unresolved_df = (
                    self._unsettled(multi_block_df, labels)
                    if only_hubs
                    else unresolved_df
                )
        return labels

    def _unsettled(self, members: DataFrame, labels: DataFrame) -> DataFrame:
        """Return members of groups that still span multiple components, with their `known` component and `block`."""
        labeled_df = members.join(labels, "node", "left").withColumn(
            "known", F.coalesce("component", "node")
        )
        aggs = {
            "first": F.min("known"),
            "last": F.max("known"),
            "load": F.sum("weight"),
        }
        groups = with_group_aggregates(
            labeled_df, "group", spread_by="node", having="first < last", **aggs
        )
        block_id = F.pmod(
            F.xxhash64("node"), F.ceil(F.col("load") / self._block_weight)
        ).alias("block")
        return materialize(groups.select("group", "node", "known", block_id), "members")

    def _within_blocks(self, members: DataFrame) -> DataFrame:
        aggs = {"size": F.count("*"), "load": F.sum("weight"), "hub": F.min("node")}
        groups = with_group_aggregates(
            members, "group", spread_by="node", having="size > 1", **aggs
        )
        tiled_df = groups.withColumn(
            "blocks", F.ceil(F.col("load") / self._block_weight)
        ).selectExpr(
            "group",
            "explode(if(node = hub, sequence(0, blocks - 1), array(pmod(xxhash64(group, node), blocks)))) AS tile",
            "node",
            "node AS known",
            "if(blocks > 1, hub, NULL) AS hub",
            "weight",
        )
        return materialize(
            self._connect(self._by_tile(tiled_df)).filter(
                "root != node OR hub IS NOT NULL"
            ),
            "links",
        )

    def _among_neighbours(self, members: DataFrame) -> DataFrame:
        block_weight = self._block_weight
        sort_cols = ("group", "turn", "key", "node")

        def assign_tiles(batches: Batches) -> Batches:
            weight_offset = 0
            for batch in batches:
                cumulative_weights = weight_offset + np.cumsum(
                    batch["weight"].to_numpy()
                )
                yield batch.append_column(
                    "tile", pa.array(cumulative_weights // block_weight)
                )
                weight_offset = cumulative_weights[-1]

        rows = (
            members.join(self._payloads, "node")
            .selectExpr("*", "posexplode(keys) AS (turn, key)")
            .drop("keys")
        )
        sorted_df = rows.repartitionByRange(
            self._partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        projected_df = sorted_df.selectExpr(
            "group", "node AS known", "weight", "payload"
        )
        return self._connect(projected_df, assign_tiles).select("known", "root")

    def _across_blocks(self, entries: DataFrame, only_hubs: bool) -> DataFrame:
        """Find cross-block edges, using one tile per block pair that holds only the candidate members."""
        tile_expr = (
            "shiftleft(least(block, other), 32) + greatest(block, other) AS tile"
        )
        tiled_df = meetings(entries, only_hubs).selectExpr(
            "group", tile_expr, "node", "known"
        )
        return self._connect(self._by_tile(tiled_df)).select("known", "root")

    def _by_tile(self, tiled_df: DataFrame) -> DataFrame:
        """Join payloads and range-partition by tile to balance row counts; hashing could co-locate large tiles."""
        rows = tiled_df.join(self._payloads, "node")
        return rows.repartitionByRange(
            self._partitions, "group", "tile"
        ).sortWithinPartitions("group", "tile")

    def _connect(
        self, rows: DataFrame, assign_tiles: Callable[[Batches], Batches] = iter
    ) -> DataFrame:
        """Add `root`, the smallest `known` component connected to the row's component within its tile."""
        matcher = self._matcher
        passthrough_cols = [name for name in rows.columns if name != "payload"]

        def compute_roots(batches: Batches) -> Batches:
            for batch in _align_batches_to_tiles(assign_tiles(batches)):
                roots = batch["known"].to_numpy().copy()
                payloads = batch["payload"]
                for start, end in pairwise(
                    [*_find_tile_starts(batch).tolist(), len(batch)]
                ):
                    _lower_roots(roots[start:end], matcher(payloads[start:end]))
                yield batch.select(passthrough_cols).append_column(
                    "root", pa.array(roots)
                )

        return map_batches(
            rows,
            compute_roots,
            ", ".join(f"`{name}` long" for name in [*passthrough_cols, "root"]),
        )


def _lower_roots(
    roots: np.ndarray, match_fn: Callable[[int, np.ndarray], np.ndarray]
) -> None:
    for member in range(len(roots) - 1):
        candidates = member + (roots[member:] != roots[member]).nonzero()[0]
        if not len(candidates):
            return
        matched_roots = roots[candidates[match_fn(member, candidates)]]
        if len(matched_roots):
            roots_to_merge = np.sort(np.append(matched_roots, roots[member]))
            roots[
                roots_to_merge.take(roots_to_merge.searchsorted(roots), mode="clip")
                == roots
            ] = roots_to_merge[0]


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    groups = batch["group"].to_numpy()
    tiles = batch["tile"].to_numpy()
    return np.flatnonzero(
        np.append(True, (groups[1:] != groups[:-1]) | (tiles[1:] != tiles[:-1]))
    )


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Rebatch the rows so that no tile spans a batch boundary."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = _find_tile_starts(batch)[-1]
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending
