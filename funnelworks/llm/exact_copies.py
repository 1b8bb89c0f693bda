"""Exact deduplication by deterministic block naming, in pure Spark SQL.

Texts are split into blocks, and sorting assigns equal blocks the same integer id (the `name` column). Each pair of
adjacent ids is then assigned an id in the same way, level by level, until a text has one id left (Karp, Miller and
Rosenberg, "Rapid identification of repeated patterns in strings, trees and arrays", 1972). Two texts are equal if and
only if they end on the same level with the same id. Hashes are only used for partitioning, so a collision cannot
produce a false duplicate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelworks.llm.groups import with_group_aggregates
from funnelworks.llm.rows import KeyedRows
from funnelworks.scratch import materialize
from funnelworks.sizing import broadcast_if_small, get_shuffle_partitions

# Matches every run of ASCII whitespace that is not already a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
SORT_BUCKETS = 1 << 24
# Skew detection samples one in this many texts. The sample only affects partitioning, never equality.
SAMPLE_RATE_DENOMINATOR = 50


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Group exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` per input row.

    Texts are compared and hashed after collapsing every run of ASCII whitespace to one space. Each group keeps the
    row with the smallest id (nulls last), and exactly one copy if that row is repeated. A null text equals the empty
    string, long texts are not truncated, other columns are ignored, and empty input returns no rows. The texts are
    shuffled once.
    """
    return _group_duplicates(KeyedRows(docs), block_bytes).selectExpr(
        "key.id AS doc_id",
        "keeper.id AS keep_id",
        "group_size",
        "key = keeper AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns unchanged."""
    keyed = KeyedRows(docs)
    return keyed.without(_group_duplicates(keyed, block_bytes).filter("key != keeper"))


def _group_duplicates(keyed: KeyedRows, block_bytes: int) -> DataFrame:
    levels = [_assign_value_ids(_split_into_blocks(keyed.texts(), block_bytes))]
    max_blocks = levels[0].agg(F.max("parts")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            _assign_value_ids(_pair_adjacent_ids(levels[-1].filter("parts > 1")))
        )

    roots_by_level = (
        block_ids.filter("parts = 1").select(
            "key", "text_sha256", F.struct(F.lit(level), "name").alias("identity")
        )
        for level, block_ids in enumerate(levels)
    )
    content_ids = reduce(DataFrame.union, roots_by_level)
    return with_group_aggregates(
        content_ids,
        "identity",
        spread_by="key",
        keeper=F.min("key"),
        group_size=F.count("*"),
    )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block with its `value`, its index `place`, and the text's block count `parts`.

    Only the first block carries the text's digest.
    """
    block_count_sql = f"greatest(int(ceil(length(bytes) / {block_bytes})), 1)"
    return (
        texts.select(
            "key",
            F.regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " ")
            .cast("binary")
            .alias("bytes"),
        )
        .selectExpr("*", "sha2(bytes, 256) AS digest", f"{block_count_sql} AS parts")
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS place")
        .selectExpr(
            "key",
            "parts",
            "place",
            "if(place = 0, digest, NULL) AS text_sha256",
            f"substring(bytes, place * {block_bytes} + 1, {block_bytes}) AS value",
        )
    )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's values. An unpaired last id is padded with 0, which is never an id."""
    return block_ids.groupBy(
        "key", F.expr("(parts + 1) div 2 AS parts"), F.expr("place div 2 AS place")
    ).agg(
        F.max("text_sha256").alias("text_sha256"),
        F.expr(
            "struct(sum(if(place % 2 = 0, name, 0)), sum(if(place % 2 = 1, name, 0)))"
        ).alias("value"),
    )


def _assign_value_ids(values: DataFrame) -> DataFrame:
    """Replace `value` with an id, `name`, that two rows share if and only if their values are equal.

    Skewed values get a negative id that is joined on before the shuffle, so their rows are shuffled without the value.
    """
    is_not_skewed = F.col("hot_name").isNull()
    bucketed = values.join(
        broadcast_if_small(_find_skewed_values(values)), "value", "left"
    ).withColumns(
        {
            "bucket": F.when(is_not_skewed, _bucket("value")).otherwise(
                _bucket("key", "place")
            ),
            "value": F.when(is_not_skewed, F.col("value")),
        }
    )
    with_ids = bucketed.withColumn("name", F.coalesce("hot_name", _rank_based_id()))
    return materialize(with_ids.drop("value", "bucket", "hot_name"), "names")


def _find_skewed_values(values: DataFrame) -> DataFrame:
    """Find the values that would fill half a shuffle partition. There are at most two per partition."""
    sample = values.filter(
        F.pmod(F.xxhash64("key"), F.lit(SAMPLE_RATE_DENOMINATOR)) == 0
    )
    counts = sample.groupBy("value").count()
    threshold = counts.agg(F.sum("count")).scalar() / (
        2 * get_shuffle_partitions(values.sparkSession)
    )
    skewed = counts.filter(F.col("count") > F.greatest(threshold, F.lit(1))).withColumn(
        "bucket", _bucket("value")
    )
    return materialize(
        skewed.select("value", (-_rank_based_id()).alias("hot_name")), "hot-values"
    )


def _bucket(*columns: str) -> Column:
    return F.pmod(F.hash(*columns), F.lit(SORT_BUCKETS))


def _rank_based_id() -> Column:
    """Build a unique id from a value's bucket and its dense rank within that bucket."""
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    return rank.cast("long") * SORT_BUCKETS + F.col("bucket")
