"""Merkle manifest: a root digest that commits to every row of a corpus, with a short inclusion proof per row.

A leaf is the SHA-256 of a row's fields. The leaves of each source, ordered by `doc_id`, form a tree: each group of up
to `arity` consecutive nodes is hashed into a parent until only the source's subroot remains. The subroots, ordered by
source, form the top tree in the same way. Digests are lowercase hex strings and are hashed in that form.

No source is collected into a single task: leaves are numbered with a range sort and hashed in blocks of bounded size.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelworks.llm.arrays import list_array, lengths_to_offsets
from funnelworks.llm.groups import collect_salt_mask, explode_salts, with_salt
from funnelworks.llm.octopus import TOP_TREE, Coordinate, MerkleMultiproof
from funnelworks.llm.rows import select_and_cast
from funnelworks.operators.picking import keep_first
from funnelworks.operators.skew import null_safe_join, salted_join
from funnelworks.operators.sorting import sort_and_number
from funnelworks.scratch import materialize
from funnelworks.shipping import ship_package
from funnelworks.sources.folders import Folder

FIELDS = {
    "doc_id": "long",
    "source": "string",
    "lang": "string",
    "n_chars": "long",
    "text": "string",
}
EMPTY_ROOT = sha256().hexdigest()

# Maximum nodes per block. Each shuffle builds as many tree levels as fit above one block.
BLOCK_NODES = 1024
# Number of consecutive leaves that share one multiproof.
PARTITION_LEAVES = 512

HEAD_FILE = "manifest.json"
NODE_KEY = ["tree", "level", "index"]
PROOF_SCHEMA = "subroot string, proof array<struct<before: string, after: string>>"


def leaf_digest(**overrides: Column) -> Column:
    """Hash a row into a leaf, encoding each field as `<byte length>:<value>`, or as `-` if null.

    Keyword arguments override the column that a field is read from.
    """
    values = [overrides.get(name, F.col(name)).cast("string") for name in FIELDS]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    ]
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root digest from a leaf and its proof. Use `verify_proof` for untrusted proofs."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def verify_proof(leaf: Column | str, proof: Column | str, root: str) -> Column:
    """Check whether a proof shows that a leaf is included under a trusted root.

    Siblings must be complete digests. Otherwise a forged step could reconstruct a real row around a leaf digest
    embedded in that row's text, proving the inclusion of a row that was never in the corpus.
    """

    def are_digests(siblings: Column) -> Column:
        return ~siblings.rlike("[^0-9a-f]") & (
            F.length(siblings) % len(EMPTY_ROOT) == 0
        )

    is_well_formed = F.forall(
        proof, lambda step: are_digests(step["before"]) & are_digests(step["after"])
    )
    return F.coalesce(
        is_well_formed & (compute_root_from_proof(leaf, proof) == root), F.lit(False)
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle `root` and the two tables that back it.

    leaves: each input row's `doc_id`, `source`, `leaf` digest and `position` in the corpus, the id (`tree`) and
        `size` of its source's tree, and its `index` within that tree.
    nodes: the `digest` of every node, including leaves, keyed by `tree`, `level` and `index`.
    """

    root: str
    arity: int
    sources: int
    leaves: DataFrame
    nodes: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, arity: int = 3, **extra_columns: str) -> Manifest:
        """Hash all rows in a single pass. `extra_columns` are cast to the given types and stored with each leaf.

        Null and empty fields hash differently, and long texts are hashed in full. Null sources sort first and null ids
        last. Rows with duplicate ids are ordered by leaf digest, and duplicate rows each get their own leaf. Other
        columns are ignored. Empty input produces no leaves and EMPTY_ROOT as the root.
        """
        if not 2 <= arity <= BLOCK_NODES:
            raise ValueError(f"arity must be from 2 to {BLOCK_NODES}")
        return cls._over(_hash_leaves(docs, **extra_columns), arity)

    def updated(
        self, added: DataFrame | None = None, removed: DataFrame | None = None
    ) -> Manifest:
        """Return the manifest `build` would produce after deleting the `doc_id`s in `removed` and inserting `added`.

        Only the added texts are read; existing leaf digests are reused. To replace a document, include it in both
        inputs. A null id removes all rows with a null id, and unknown ids are ignored. Added rows must also include
        the manifest's extra columns.
        """
        hashed = self.leaves.drop("position", "tree", "size", "index")
        if removed is not None:
            removed_ids = (
                select_and_cast(removed, doc_id="long")
                .distinct()
                .withColumn("position", F.lit(0))
            )
            hashed = (
                salted_join(hashed, removed_ids, ["doc_id"], null_safe=True)
                .filter("position IS NULL")
                .drop("position")
            )
        if added is not None:
            hashed = hashed.unionByName(
                _hash_leaves(
                    added, **dict(hashed.drop("doc_id", "source", "leaf").dtypes)
                )
            )
        return self._over(hashed, self.arity)

    @classmethod
    def _over(cls, hashed: DataFrame, arity: int) -> Manifest:
        leaves, trees = _assign_leaf_positions(hashed)
        num_sources, max_size = trees.agg(
            F.count("*"), F.coalesce(F.max("size"), F.lit(0))
        ).first()

        forest = _build_trees(
            leaves.select("tree", "size", "index", F.col("leaf").alias("digest")),
            max_size,
            arity,
        )
        subroots = _filter_roots(forest).selectExpr(
            f"{TOP_TREE}L AS tree", f"{num_sources}L AS size", "tree AS index", "digest"
        )
        top_tree = _build_trees(materialize(subroots, "subroots"), num_sources, arity)
        root = _filter_roots(top_tree).first().digest if num_sources else EMPTY_ROOT
        return cls(
            root,
            arity,
            num_sources,
            leaves,
            forest.unionByName(top_tree).select(*NODE_KEY, "digest"),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        metadata = json.loads(Folder(spark, path).read_text(HEAD_FILE))
        return cls(
            **metadata,
            leaves=spark.read.parquet(f"{path}/leaves"),
            nodes=spark.read.parquet(f"{path}/nodes"),
        )

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. The JSON metadata file is written last and acts as a commit marker."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.nodes.write.parquet(f"{path}/nodes")
        metadata = {"root": self.root, "arity": self.arity, "sources": self.sources}
        Folder(self.leaves.sparkSession, path).publish_text(
            HEAD_FILE, json.dumps(metadata)
        )

    def prove(self, target_leaves: DataFrame | None = None) -> DataFrame:
        """Add `subroot` and `proof` columns to `target_leaves`, a subset of `leaves` that defaults to all rows.

        A proof has one step per level up to the root, holding the siblings `before` and `after` the node. Each
        partition of leaves requests the nodes it is missing, a single join fetches them, and the partition computes
        the remaining nodes locally.
        """
        target_leaves = self.leaves if target_leaves is None else target_leaves
        ship_package(target_leaves.sparkSession)
        arity, num_sources = self.arity, self.sources

        def build_multiproof(leaves: pa.Table) -> MerkleMultiproof:
            tree_sizes = dict(
                zip(leaves["tree"].to_pylist(), leaves["size"].to_pylist())
            )
            return MerkleMultiproof(
                _coordinates(leaves), tree_sizes | {TOP_TREE: num_sources}, arity
            )

        def list_missing_nodes(
            partition: tuple[pa.Scalar], leaves: pa.Table
        ) -> pa.Table:
            missing = np.array(build_multiproof(leaves).missing(), np.int64).reshape(
                -1, 3
            )
            return pa.table(
                [np.full(len(missing), partition[0].as_py()), *missing.T],
                ["partition", *NODE_KEY],
            )

        def attach_proofs(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
            leaf_coords = _coordinates(leaves)
            digests = zip(
                leaf_coords + _coordinates(fetched),
                leaves["leaf"].to_pylist() + fetched["digest"].to_pylist(),
            )
            proofs = build_multiproof(leaves).expand(dict(digests))
            steps = pa.array(
                proofs.steps, pa.struct({"before": pa.string(), "after": pa.string()})
            )
            paths = [proofs.paths[leaf] for leaf in leaf_coords]
            path_steps = steps.take(np.fromiter(chain.from_iterable(paths), np.int64))
            return (
                leaves.drop_columns(["partition", "level"])
                .append_column(
                    "subroot",
                    pa.array([proofs.roots[tree] for tree, _, _ in leaf_coords]),
                )
                .append_column(
                    "proof",
                    list_array(
                        path_steps, lengths_to_offsets([len(path) for path in paths])
                    ),
                )
            )

        partitioned = target_leaves.selectExpr(
            "*", "0L AS level", f"position div {PARTITION_LEAVES} AS partition"
        )
        grouped_coords = partitioned.select("partition", "size", *NODE_KEY).groupBy(
            "partition"
        )
        missing_nodes = grouped_coords.applyInArrow(
            list_missing_nodes, "partition long, tree long, level long, index long"
        )
        fetched = salted_join(
            materialize(missing_nodes, "missing-nodes"), self.nodes, NODE_KEY, "inner"
        )
        schema = StructType([*target_leaves.schema, *StructType.fromDDL(PROOF_SCHEMA)])
        return (
            partitioned.groupBy("partition")
            .cogroup(fetched.groupBy("partition"))
            .applyInArrow(attach_proofs, schema)
        )

    def verify(self, docs: DataFrame, root: str) -> DataFrame:
        """Verify any subset of the corpus against `root`, returning each row's `doc_id` and a `verified` flag.

        Only the root is trusted. A row passes if a proof built from this manifest's tables links its recomputed leaf
        to the root. A missing or corrupted node fails the rows whose proofs depend on it.
        """
        hashed = materialize(
            select_and_cast(docs, **FIELDS).select(
                "doc_id", leaf_digest().alias("leaf")
            ),
            "delivered",
        )
        unique_leaves = keep_first(
            self.leaves, ["leaf"], ["position"], ["tree", "size", "index"]
        )
        target_leaves = materialize(
            unique_leaves.join(hashed.select("leaf").distinct(), "leaf"), "wanted"
        )
        results = self.prove(target_leaves).select(
            "leaf", verify_proof("leaf", "proof", root).alias("verified")
        )
        return salted_join(hashed, results, ["leaf"]).selectExpr(
            "doc_id", "coalesce(verified, false) AS verified"
        )

    def changes_since(self, older: Manifest) -> DataFrame:
        """Diff against an older manifest without reading any text, returning `source`, `doc_id` and `change`.

        The change is "added" if the id only gained rows, "removed" if it only lost rows, and "changed" otherwise.
        Duplicate rows count individually, and nulls compare equal. Sources with matching subroots are skipped.
        """
        new_leaves = self._leaves_unlike(older).withColumn("copies", F.lit(1))
        old_leaves = older._leaves_unlike(self).withColumn("copies", F.lit(-1))
        deltas = (
            new_leaves.union(old_leaves)
            .groupBy("source", "doc_id", "leaf")
            .agg(F.sum("copies").alias("copies"))
        )
        change_type = "CASE WHEN min(copies) > 0 THEN 'added' WHEN max(copies) < 0 THEN 'removed' ELSE 'changed' END"
        return (
            deltas.filter("copies != 0")
            .groupBy("source", "doc_id")
            .agg(F.expr(change_type).alias("change"))
        )

    def _leaves_unlike(self, other: Manifest) -> DataFrame:
        """Return the leaves of trees whose subroot is not in `other`.

        Leaf digests include the source name, so a subroot present in both manifests represents the same rows.
        """
        changed_trees = materialize(
            self._subroots().join(other._subroots(), "digest", "anti").select("tree"),
            "trees",
        )
        return salted_join(self.leaves, changed_trees, ["tree"], "semi").select(
            "source", "doc_id", "leaf"
        )

    def _subroots(self) -> DataFrame:
        return self.nodes.filter(f"tree = {TOP_TREE} AND level = 0").selectExpr(
            "index AS tree", "digest"
        )


def _hash_leaves(docs: DataFrame, **extra_columns: str) -> DataFrame:
    return select_and_cast(docs, **FIELDS, **extra_columns).select(
        "doc_id", "source", leaf_digest().alias("leaf"), *extra_columns
    )


def _assign_leaf_positions(hashed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the leaves with their positions, and a DataFrame with one row per tree."""
    # The unique tiebreaker lets the range sort split many identical rows across partitions.
    materialized = materialize(
        hashed.withColumn("serial", F.monotonically_increasing_id()), "hashed-rows"
    )
    sort_keys = ["source", F.asc_nulls_last("doc_id"), *hashed.columns[2:], "serial"]
    salted = with_salt(
        sort_and_number(materialized, sort_keys, "position").drop("serial"),
        spread_by="position",
    )

    sources = salted.groupBy("source").agg(
        F.min("position").alias("start"),
        F.count("*").alias("size"),
        collect_salt_mask(),
    )
    trees = sort_and_number(sources, ["start"], "tree").withColumn(
        "tree", F.col("tree") - 1
    )
    leaves = null_safe_join(salted, explode_salts(trees), ["source", "salt"])
    index = (F.col("position") - F.col("start")).alias("index")
    return (
        materialize(
            leaves.select(*hashed.columns, "position", "tree", "size", index), "leaves"
        ),
        trees,
    )


def _build_trees(leaves: DataFrame, max_size: int, arity: int) -> DataFrame:
    """Return the leaves and all their ancestors. A node's `span` is the maximum number of leaves it can cover."""
    height = max(
        levels
        for levels in range(1, BLOCK_NODES.bit_length())
        if arity**levels <= BLOCK_NODES
    )
    nodes = new_nodes = leaves.selectExpr("*", "0L AS level", "1L AS span")
    level = 0
    while arity**level < max_size:
        new_nodes = materialize(
            _build_parent_levels(
                new_nodes.filter(f"level = {level} AND span < size"), height, arity
            ),
            "nodes",
        )
        nodes = nodes.unionByName(new_nodes)
        level = level + height
    return nodes


def _build_parent_levels(nodes: DataFrame, height: int, arity: int) -> DataFrame:
    """Build up to `height` levels above a single level of nodes, stopping at each tree's root."""
    sorted_digests = F.expr(
        "sort_array(collect_list(struct(index, digest))).digest AS up_0"
    )
    blocks = nodes.groupBy(
        "tree", "size", "level", "span", F.expr(f"index div {arity**height} AS block")
    ).agg(sorted_digests)
    for step in range(1, height + 1):
        group_starts = f"sequence(1, size(up_{step - 1}), {arity})"
        parent_digest = (
            f"sha2(concat_ws('', slice(up_{step - 1}, first, {arity})), 256)"
        )
        blocks = blocks.withColumn(
            f"up_{step}", F.expr(f"transform({group_starts}, first -> {parent_digest})")
        )
    stack_args = ", ".join(
        f"level + {step}, span * {arity**step}, block * {arity ** (height - step)}, up_{step}"
        for step in range(1, height + 1)
    )
    return (
        blocks.selectExpr(
            "tree",
            "size",
            f"stack({height}, {stack_args}) AS (level, span, start, digests)",
        )
        .filter(f"span div {arity} < size")
        .selectExpr("*", "posexplode(digests) AS (place, digest)")
        .selectExpr("tree", "size", "start + place AS index", "digest", "level", "span")
    )


def _filter_roots(nodes: DataFrame) -> DataFrame:
    return nodes.filter("span >= size")


def _coordinates(nodes: pa.Table) -> list[Coordinate]:
    return list(zip(*(nodes[name].to_numpy().tolist() for name in NODE_KEY)))
