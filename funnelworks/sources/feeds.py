"""Streaming file sources: directories that receive a raw table's new rows as Parquet files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelworks.session import session_settings
from funnelworks.sources.folders import Folder
from funnelworks.sources.schemas import TableSpec
from funnelworks.sources.store import Store
from funnelworks.sources.tables import Tables, table_path

# Cap the file size so that each micro-batch of a large table can be read by many tasks in parallel.
ROWS_PER_FILE = 500_000


def read_feed(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory as a stream with the table's declared schema."""
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_feeds(
    data_dir: str, specs: Sequence[TableSpec], staging: Store, num_batches: int
) -> dict[TableSpec, DataFrame]:
    """Replay stored tables as streams of about `num_batches` micro-batches each.

    Tables with enough files are streamed in place. The others are first split into smaller files in
    `staging`. This happens only once, so a resumed replay sees the same files.
    """
    spark = staging.spark
    tables = Tables.from_folder(spark, data_dir)
    feeds = {}
    for spec in specs:
        df = tables[spec]
        path = table_path(data_dir, spec)
        if Folder(spark, path).data_file_count() < num_batches:
            if not staging.has(spec.name):
                write_settings = {
                    "spark.sql.files.maxRecordsPerFile": min(
                        math.ceil(df.count() / num_batches), ROWS_PER_FILE
                    )
                }
                with session_settings(spark, write_settings), staging.commit() as txn:
                    txn.replace(spec.name, df)
            (path,) = staging.paths(spec.name)
        feeds[spec] = read_feed(
            spark,
            path,
            spec,
            math.ceil(Folder(spark, path).data_file_count() / num_batches),
        )
    return feeds
