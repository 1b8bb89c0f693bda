"""Seeded global shuffle and sharding of a corpus, using a two-pass external shuffle in pure Spark SQL.

The first pass hash-partitions rows into buckets that fit in memory. The second applies a Fisher-Yates shuffle to each
bucket and writes it. Concatenating the buckets yields a uniformly random permutation (Sanders, "Random
permutations on distributed, external and hierarchical memory", 1998).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelworks.llm.rows import KeyedRows, select_texts

# Approximate memory overhead per row, excluding its text. This also caps the number of rows per bucket.
ROW_BYTES = 256
ADDED_COLUMNS = ("shard", "bucket", "slot")


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 64 << 20
) -> DataFrame:
    """Assign each row a `shard`, a `bucket` and a `slot` (its contiguous, zero-based index within the shard).

    Shard row counts differ by at most one. The order depends on the rows, the seed and the size parameters, not on
    the input partitioning. Text is not part of the shuffle key, so duplicates are distributed like any other rows, as
    are rows with null or duplicate ids. Null, empty and long texts and other columns pass through, but the three new
    columns overwrite existing columns of the same name. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    total_bytes = (
        select_texts(docs)
        .agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES))
        .first()[0]
        or 0
    )
    num_buckets = max(math.ceil(total_bytes / bucket_bytes), 2 * num_shards)
    bucket_id = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(num_buckets)).cast("int")
    bucketed_df = KeyedRows(docs).rows.withColumn("bucket", bucket_id)

    row_index = F.row_number().over(Window.partitionBy("bucket").orderBy("key")) - 1
    indexed_df = bucketed_df.repartitionById(num_buckets, "bucket").withColumn(
        "arrival", row_index
    )
    permutations_df = _compute_bucket_offsets(bucketed_df).repartitionById(
        num_buckets, "bucket"
    )
    permutations_df = with_shuffled_positions(
        permutations_df, F.xxhash64(F.lit(seed), "bucket")
    )
    # The permutations hold one entry per input row in total, so they must not be broadcast.
    joined_df = indexed_df.join(permutations_df.hint("merge"), "bucket")

    doc_cols = [
        F.col(f"c{i}").alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in ADDED_COLUMNS
    ]
    return (
        joined_df.withColumn("position", F.expr("start + places[arrival]"))
        .withColumn("shard", F.expr(f"int(position * {num_shards} div total)"))
        .withColumn(
            "slot",
            F.expr(f"position - (shard * total + {num_shards - 1}) div {num_shards}"),
        )
        .select(*doc_cols, *ADDED_COLUMNS)
    )


def write_shards(shuffled_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned as `shard=S/bucket=B`. Reading a shard in ascending bucket order gives slot order."""
    shuffled_df.sortWithinPartitions(*ADDED_COLUMNS).write.partitionBy(
        "shard", "bucket"
    ).parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the shards using the shuffled DataFrame's schema, which cannot be inferred when the shards are empty."""
    return spark.read.schema(schema).parquet(path)


def with_shuffled_positions(buckets_df: DataFrame, seed: Column) -> DataFrame:
    """Add `places`, the final index of each of `n` items after a forward Fisher-Yates shuffle.

    Step i swaps cell i with a random cell in [0, i]. SQL arrays are immutable, so the swaps are traced instead, in
    O(n log n). Each step makes two writes (`touch` in the SQL): write i to the random cell and write n + i to cell i.
    Item i is placed by write i. A value stays in its cell until a later step j selects that cell and moves the value
    to cell j. Pointer doubling resolves each chain of moves to its final position.
    """

    def swap_index_sql(step: str) -> str:
        return f"pmod(xxhash64(draw_seed, {step}), {step} + 1)"

    column_exprs = {
        "by_cell": f"""sort_array(transform(sequence(0, 2 * n - 1), touch ->
            struct(if(touch < n, {swap_index_sql("touch")}, touch - n) AS cell, touch % n AS step, touch AS touch)))""",
        "moves": """sort_array(zip_with(by_cell, slice(by_cell, 2, 2 * n), (this, next) ->
            struct(this.touch AS touch, if(next.cell = this.cell, n + next.step, this.touch) AS leads_to)))""",
        "ends": """aggregate(sequence(0, ceil(log2(n))), moves.leads_to, (leads, doubling) ->
            transform(leads, touch -> leads[int(touch)]))""",
        "places": f"transform(slice(ends, 1, n), touch -> if(touch < n, {swap_index_sql('touch')}, touch - n))",
    }
    result_df = buckets_df.withColumn("draw_seed", seed)
    for name, expression in column_exprs.items():
        result_df = result_df.withColumn(name, F.expr(expression))
    return result_df.select(*buckets_df.columns, "places")


def _compute_bucket_offsets(bucketed_df: DataFrame) -> DataFrame:
    """Return each bucket's row count `n`, its `start` offset and the `total` row count. Only ids are read."""
    running_window = Window.orderBy("bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed_df.groupBy("bucket")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "start": F.sum("n").over(running_window) - F.col("n"),
                "total": F.sum("n").over(full_window),
            }
        )
    )
