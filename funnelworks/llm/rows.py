"""Unique row keys for a corpus whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.scratch import materialize
from funnelworks.sizing import broadcast_if_small, get_shuffle_partitions

# Duplicates of a row are numbered in batches of this size, so that the work can be spread across tasks.
COPIES_PER_RUN = 1000


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns to c0, c1, ... to avoid name collisions with each other or with new columns."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def get_positional_column(df: DataFrame, name: str) -> Column:
    """Return the column of `rename_by_position(df)` whose original name is exactly `name`."""
    if name not in df.columns:
        raise ValueError(f"no column {name!r} among {df.columns}")
    return F.col(f"c{df.columns.index(name)}")


def select_and_cast(df: DataFrame, **column_types: str) -> DataFrame:
    """Select the named columns and cast them to the given types."""
    return rename_by_position(df).select(
        *(
            get_positional_column(df, name).cast(dtype).alias(name)
            for name, dtype in column_types.items()
        )
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return select_and_cast(docs, doc_id="long", text="string").fillna({"text": ""})


class KeyedRows:
    """Wraps a DataFrame with a unique `key` per row that is independent of row order and partitioning.

    The key is a struct of `unnamed`, `id` and `tag`, and sorts by id with nulls last. The tag is 0 for unique ids.
    For duplicate ids, it is a hash of the row's content and its index among identical rows.
    """

    def __init__(self, df: DataFrame, id_column: str = "doc_id") -> None:
        self._frame = df
        id_expr = get_positional_column(df, id_column).cast("long")
        key = F.struct(id_expr.isNull().alias("unnamed"), id_expr.alias("id"), "tag")
        self.rows = (
            _tag_duplicate_ids(rename_by_position(df), id_expr)
            .withColumn("key", key)
            .drop("tag")
        )

    def column(self, name: str) -> Column:
        return get_positional_column(self._frame, name)

    def texts(self) -> DataFrame:
        """Select `key` and `text`, replacing null text with an empty string."""
        return self.rows.select(
            "key",
            F.coalesce(self.column("text").cast("string"), F.lit("")).alias("text"),
        )

    def without(self, excluded_keys: DataFrame) -> DataFrame:
        """Return the original DataFrame without the rows whose `key` is in `excluded_keys`."""
        return (
            self.rows.join(excluded_keys.select("key"), "key", "left_anti")
            .drop("key")
            .toDF(*self._frame.columns)
        )


def _tag_duplicate_ids(df: DataFrame, id_expr: Column) -> DataFrame:
    id_counts = df.groupBy(id_expr.alias("shared_id")).count()
    duplicate_ids = materialize(
        id_counts.filter("count > 1").select("shared_id"), "shared-ids"
    )
    default_tag = F.lit(0).cast("long").alias("tag")
    if duplicate_ids.isEmpty():
        return df.select("*", default_tag)

    duplicate_ids = broadcast_if_small(duplicate_ids)
    join_condition = id_expr.eqNullSafe(F.col("shared_id"))
    tagged_duplicates = (
        df.join(duplicate_ids, join_condition, "left_semi")
        .groupBy(*df.columns)
        .count()
        .selectExpr("*", f"explode(sequence(0, count - 1, {COPIES_PER_RUN})) AS run")
        .withColumn("content", F.xxhash64(F.to_json(F.struct(*df.columns))))
        .repartition(get_shuffle_partitions(df.sparkSession), "content", "run")
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {COPIES_PER_RUN}, count) - 1)) AS copy",
        )
        .select(*df.columns, F.xxhash64("content", "copy").alias("tag"))
    )
    return (
        df.join(duplicate_ids, join_condition, "left_anti")
        .select("*", default_tag)
        .unionByName(tagged_duplicates)
    )
