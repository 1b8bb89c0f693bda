"""Exact prefix filtering, which prunes candidate pairs in a large cluster using each member's rarest shingles.

See Xiao and others, "Efficient similarity joins for near duplicate detection" (WWW 2008). A cluster's shingles are
ordered by frequency, rarest first. The overlap of two sets is bounded by the number of shingles remaining in either
from their first common shingle onward. At each shingle, a set therefore has a `reach`: the size of the largest set it
could still match. It only needs entries for the few shingles where that bound is large enough, which form its prefix.
The smaller set of a matching pair also has a `reach` of at least its own size, and such entries are *indexed*.

Shingles that occur in only one known component sort first, as they cannot produce new edges. Pages that add unique
words to a shared template therefore have short or empty prefixes, however often each was crawled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.llm.groups import with_group_aggregates
from funnelworks.scratch import materialize

# Bit flags for an entry's `kind`; APART means outside the token's main component.
# A pair is a candidate only if the bitwise OR of its two entries has both flags set.
INDEXED, APART = 1, 2
INDEXED_AND_APART = INDEXED | APART


def build_prefix_entries(shingle_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return one row per prefix `token` of each set, with its `node`, `size` and `reach`.

    The input must have the columns `group`, `node`, `known`, `size` and `shingles`.
    """
    tokens = shingle_sets.selectExpr(
        "group", "node", "known", "size", "explode(shingles) AS shingle"
    ).selectExpr("xxhash64(group, shingle) AS token", "node", "known", "size")
    aggregates = {
        "holders": F.count("*"),
        "first": F.min("known"),
        "last": F.max("known"),
    }
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "token")
    return (
        with_group_aggregates(
            tokens, "token", spread_by="node", having="first < last", **aggregates
        )
        .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
        .filter(f"100 * rest >= {threshold_percent} * size")
        .selectExpr(
            "token",
            "node",
            "size",
            f"rest * {100 + threshold_percent} div {threshold_percent} - size AS reach",
        )
    )


def meetings(entries: DataFrame, only_hubs: bool) -> DataFrame:
    """Return the candidate blocks (`other`) in which each member may match a member of another component.

    `entries` is the output of `build_prefix_entries` plus `group`, `block` and the `known` component. Members are
    joined to per-block summaries, never to each other. Members of a token's main component are joined only to blocks
    that contain other components. With `only_hubs`, only the smallest set for each token is treated as indexed.
    """
    bounds = {
        "first": F.min("known"),
        "last": F.max("known"),
        "smallest": F.min("size"),
        "furthest": F.max("reach"),
    }
    # Estimate the largest component by taking that of a pseudorandom member.
    main = F.expr("min_by(known, xxhash64(node, token))")
    hub = F.expr("min(if(reach >= size, (size, node), NULL))")
    postings = with_group_aggregates(
        entries,
        "token",
        "node",
        having="first < last AND hub IS NOT NULL",
        main=main,
        hub=hub,
        **bounds,
    )
    may_match = (
        "smallest <= reach AND size <= furthest AND (known != first OR known != last)"
    )
    kind_expr = f"if({'node = hub.node' if only_hubs else 'reach >= size'}, {INDEXED}, 0) + if(known != main, {APART}, 0)"
    candidates = materialize(
        postings.filter(may_match).selectExpr(*entries.columns, f"{kind_expr} AS kind"),
        "prefix-lists",
    )

    summary_keys = ["token", "kind", "block"]
    summaries = candidates.groupBy(*summary_keys).agg(
        *(aggregate.alias(name) for name, aggregate in bounds.items())
    )
    partner_kinds_expr = f"explode(filter(sequence(0, {INDEXED_AND_APART}), other -> kind | other = {INDEXED_AND_APART})) AS wanted"
    partner_summaries = summaries.withColumnsRenamed(
        {"kind": "wanted", "block": "other"}
    )
    block_pairs = summaries.selectExpr(*summary_keys, partner_kinds_expr).join(
        partner_summaries, ["token", "wanted"]
    )
    return (
        candidates.join(block_pairs, summary_keys)
        .filter(may_match)
        .select("group", "node", "known", "block", "other")
        .distinct()
    )
