"""Test the generic operators against reference implementations and for partition balance under key skew."""

from __future__ import annotations

import random
import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelworks.operators.components import connected_components
from funnelworks.operators.differences import compute_net_sums, find_new_rows
from funnelworks.operators.picking import keep_first, keep_last
from funnelworks.operators.quantiles import median, quantile, build_ranked_histogram
from funnelworks.operators.running import (
    greatest,
    least,
    number_rows,
    with_running_aggregates,
    total,
)
from funnelworks.operators.series import fill_missing_days
from funnelworks.operators.sessions import merge_sessions
from funnelworks.operators.skew import (
    fan_out_join,
    hot_keys,
    null_safe_join,
    apply_per_key,
    salted_join,
)
from funnelworks.operators.sorting import sort_and_number
from funnelworks.scratch import materialize
from funnelworks.session import session_settings
from funnelworks.sizing import BROADCAST_KEYS_CONF, ROWS_PER_TASK_CONF
from funnelworks.sources.literals import create_small_df
from tests.comparing import assert_same_rows, collect_rows

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a DataFrame where a third of the rows share one key, using 32 shuffle partitions without coalescing."""
    settings = {
        ROWS_PER_TASK_CONF: 200,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        yield spark.range(ROW_COUNT, numPartitions=64).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "id AS position"
        )


def max_partition_share(df) -> float:
    """Return the size of the final stage's largest partition as a fraction of ROW_COUNT."""
    sizes = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count(F.hash(*df.columns) / 2))
    )
    return max(size for _, size in sizes.collect()) / ROW_COUNT


def test_keep_first_and_last_prefer_non_nulls_and_return_whole_rows(spark):
    rows = [
        ("k", None, "a", 1),
        ("k", 2, None, 2),
        ("k", 2, "😀", 3),
        ("k", 2, "～", 4),
        (None, None, None, 5),
    ]
    df = create_small_df(spark, rows, "key string, time int, name string, tag int")
    first_df = keep_first(df, ["key"], ["time", "name"], ["tag"], rows=F.count("*"))
    assert_same_rows(first_df, [("k", 2, "～", 4, 4), (None, None, None, 5, 1)])
    assert_same_rows(
        keep_last(df, ["key"], ["time", "name"], ["tag"]),
        [("k", 2, "😀", 3), (None, None, None, 5)],
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, null_safe):
    key_expr = "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 999 WHEN 2 THEN id END AS key"
    df = spark.range(300, numPartitions=7).selectExpr(key_expr)
    lookup_df = create_small_df(
        spark,
        [(1, "a"), (1, "b"), (6, "c"), (None, "d"), (-5, "e")],
        "key long, value string",
    )
    expected_df = (
        null_safe_join(df, lookup_df, ["key"], how)
        if null_safe
        else df.join(lookup_df, "key", how)
    )
    assert hot_keys(df, ["key"]).count() == 3
    assert_same_rows(salted_join(df, lookup_df, ["key"], how, null_safe), expected_df)


def distinct_days(rows):
    return rows.select("key", F.col("position") % 7).distinct().groupBy("key").count()


@pytest.mark.parametrize(
    "broadcast_keys",
    [0, 200],
    ids=["too many hot keys to broadcast", "hot keys broadcast"],
)
def test_apply_per_key_matches_direct_transform(spark, skewed, broadcast_keys):
    with session_settings(spark, {BROADCAST_KEYS_CONF: broadcast_keys}):
        assert_same_rows(
            apply_per_key(skewed, ["key"], distinct_days), distinct_days(skewed)
        )


def test_salted_join_splits_hundreds_of_hot_keys(spark, skewed):
    df = spark.range(600_000, numPartitions=16).selectExpr("id % 300 AS key")
    joined_df = salted_join(
        df, spark.range(300).selectExpr("id AS key", "id AS value"), ["key"]
    )
    partitions_per_key = (
        joined_df.select("value", F.spark_partition_id())
        .distinct()
        .groupBy("value")
        .count()
    )
    assert collect_rows(
        partitions_per_key.selectExpr("count(*)", "min(count) > 3")
    ) == [(300, True)]


def test_apply_per_key_shuffles_regular_keys_once_and_distributes_hot_keys(
    skewed, capsys
):
    apply_per_key(skewed.filter("key != 0"), ["key"], distinct_days).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert max_partition_share(apply_per_key(skewed, ["key"], lambda rows: rows)) < 0.08


def test_salted_join_distributes_duplicate_rows(spark, skewed):
    duplicates_df = skewed.select("key")
    lookup_df = spark.range(ROW_COUNT).selectExpr("id AS key", "id * 2 AS value")
    assert max_partition_share(duplicates_df.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_share(salted_join(duplicates_df, lookup_df, ["key"])) < 0.08


@pytest.mark.parametrize("rows_per_task", [4, 10_000], ids=["dealt out", "in one task"])
def test_fan_out_join_pairs_every_copy_with_every_match(spark, rows_per_task):
    left_rows = [
        ("hot", "a", 37),
        ("hot", "b", 1),
        ("cold", "c", 2),
        ("unknown", "d", 9),
        (None, "e", 6),
    ]
    right_rows = [
        ("hot", 1),
        ("hot", 1),
        ("hot", 2),
        ("cold", 3),
        ("unused", 4),
        (None, 5),
    ]
    expected = [
        (key, name, copies, value, copy_index)
        for key, name, copies in left_rows
        for value in [
            value for right_key, value in right_rows if key and right_key == key
        ]
        or [None]
        for copy_index in range(copies)
    ]
    with session_settings(spark, {ROWS_PER_TASK_CONF: rows_per_task}):
        left_df = create_small_df(
            spark, left_rows, "key string, name string, copies long"
        )
        assert_same_rows(
            fan_out_join(
                left_df,
                create_small_df(spark, right_rows, "key string, value int"),
                ["key"],
            ),
            expected,
        )


@pytest.mark.parametrize(
    "groups", [1, 600], ids=["copies of one row", "different rows"]
)
def test_fan_out_join_distributes_output_of_single_key(spark, skewed, groups):
    left_df = spark.range(groups, numPartitions=1).selectExpr(
        "0 AS key", "id AS name", f"{600 // groups}L AS copies"
    )
    right_df = spark.range(ROW_COUNT // 600, numPartitions=1).selectExpr(
        "0 AS key", "id AS value"
    )
    assert (
        max_partition_share(
            fan_out_join(
                materialize(left_df, "left"), materialize(right_df, "right"), ["key"]
            )
        )
        < 0.08
    )


def test_net_sums_preserve_types_and_nulls(spark):
    ddl = "key string, orders int, value decimal(6,2)"
    added_df = create_small_df(
        spark, [("a", 1, Decimal("1.50")), ("a", 2, None), (None, 1, None)], ddl
    )
    totals_df = compute_net_sums(
        ["key"], added_df, lost=create_small_df(spark, [("a", 3, Decimal("0.25"))], ddl)
    )
    assert totals_df.dtypes == added_df.dtypes
    assert_same_rows(totals_df, [("a", 0, Decimal("1.25")), (None, 1, None)])


@pytest.mark.parametrize(
    "seen_rows", [10, 3_000_000], ids=["few seen", "far more seen than new"]
)
def test_find_new_rows_returns_distinct_unseen_rows(spark, seen_rows):
    seen_df = spark.range(seen_rows).selectExpr(
        "nullif(id, 0) AS number", "CAST(NULL AS string) AS name"
    )
    rows = [(None, None), (1, None), (1, ""), (-1, None), (-1, None), (0, None)]
    new_df = find_new_rows(
        create_small_df(spark, rows, "number long, name string"), seen_df
    )
    assert_same_rows(new_df, [(1, ""), (-1, None), (0, None)])


def test_hot_keys_are_detected_in_highly_compressed_input(spark):
    duplicates_df = materialize(spark.range(2_000_000).selectExpr("1 AS key"), "copies")
    assert hot_keys(duplicates_df.filter("key > 0"), ["key"]).count() == 1
    assert hot_keys(duplicates_df.limit(100), ["key"]).count() == 0


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_window_functions(spark, include_current):
    rng = random.Random(0)
    keys = ["a", "a", "b", None]
    rows = [
        (rng.choice(keys), 3 * i, rng.choice([None, i % 17 - 8]))
        for i in range(-100, 200)
    ]
    df = create_small_df(spark, rows, "key string, time int, value int")
    aggregates = {
        "total": total("value"),
        "least": least("value"),
        "greatest": greatest("value"),
    }
    frame_end = 0 if include_current else -1
    window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    assert_same_rows(
        with_running_aggregates(
            df,
            ["key"],
            F.floor(F.col("time") / 10),
            ["time"],
            include_current,
            **aggregates,
        ),
        df.select(
            "*", *(agg_func("value").over(window) for agg_func in (F.sum, F.min, F.max))
        ),
    )


def test_number_rows_distributes_hot_key(skewed):
    numbered_df = number_rows(
        skewed, ["key"], F.floor(F.col("position") / 200), ["position"], "number"
    )
    assert max_partition_share(numbered_df) < 0.08
    assert numbered_df.filter("number != if(key = 0, position div 3 + 1, 1)").isEmpty()


def test_sort_and_number_assigns_row_numbers_without_skew(skewed):
    numbered_df = sort_and_number(skewed, ["key", "position"], "number")
    assert max_partition_share(numbered_df) < 0.08
    rows = collect_rows(numbered_df)
    assert rows == [
        (row_number, *row)
        for row_number, row in enumerate(sorted(collect_rows(skewed)), start=1)
    ]


@pytest.mark.parametrize("few_values", [False, True])
def test_quantiles_are_exact(spark, few_values):
    rng = random.Random(1)
    groups = {
        "wide": [rng.randrange(-(10**6), 10**7) for _ in range(200)],
        "tied": [rng.choice([1, 1, 70_000]) for _ in range(51)],
        "pair": [1, 10**9],
        None: [-5],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("void", None)]
    histogram_df = build_ranked_histogram(
        create_small_df(spark, rows, "key string, value long"),
        ["key"],
        "value",
        few_values,
    )
    expected = [
        (
            key,
            *np.percentile(values, [50, 99], method="inverted_cdf").tolist(),
            statistics.median(values),
        )
        for key, values in groups.items()
    ]
    actual_df = histogram_df.groupBy("key").agg(
        quantile("value", 50), quantile("value", 99), median("value")
    )
    assert_same_rows(actual_df, [*expected, ("void", None, None, None)])


def test_merge_sessions_matches_sequential_interval_merge(spark):
    rng = random.Random(2)
    intervals = []
    for _ in range(400):
        offset = timedelta(
            seconds=rng.randrange(4000) * 30, microseconds=rng.randrange(2)
        )
        start = datetime(2022, 11, 1) + offset
        duration = timedelta(seconds=rng.choice([0, 0, 0, 30, 900]))
        intervals.append((rng.choice("ab"), start, start + duration, 1))
    expected = []
    for key, start, end, count in sorted(intervals):
        if (
            expected
            and expected[-1][0] == key
            and start - expected[-1][2] <= timedelta(seconds=120)
        ):
            expected[-1] = (
                key,
                expected[-1][1],
                max(end, expected[-1][2]),
                expected[-1][3] + count,
            )
        else:
            expected.append((key, start, end, count))
    df = create_small_df(
        spark,
        intervals,
        "key string, session_start timestamp_ntz, session_end timestamp_ntz, events long",
    )
    assert_same_rows(merge_sessions(df, "key", 120, ["events"]), expected)


def test_missing_days_are_filled_with_zero(spark):
    days = [date(2022, 11, day) for day in range(1, 8)]
    entries = [
        ("a", 2, 5),
        ("a", 2, 2),
        ("a", 4, None),
        (None, 1, 1),
        (None, 5, 3),
        ("b", 0, 9),
    ]
    rows = [(key, days[day_index], value) for key, day_index, value in entries]
    df = create_small_df(spark, rows, "key string, date date, value long")
    expected = {"a": [0, 7, 0, 0, 0], None: [1, 0, 0, 0, 3]}
    assert_same_rows(
        fill_missing_days(df, ["key"], ["value"], days[1], days[5]),
        [
            (key, day, value)
            for key, values in expected.items()
            for day, value in zip(days[1:], values)
        ],
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = range(500)
    star = range(1000, 1300)
    ring = range(2000, 2010)
    star_edges = [(leaf, star[150]) for leaf in star]
    edges = [
        *pairwise(chain),
        *star_edges,
        *pairwise([*ring, ring[0]]),
        (7, 6),
        (9999, 9999),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "a long, b long")
    )
    components = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .collect()
    )
    assert sorted(row.nodes for row in components) == [
        list(chain),
        list(star),
        list(ring),
    ]
    assert all(row.component in row.nodes for row in components)
