"""Scratch storage shared by all executors."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from funnelworks.sources.folders import TemporaryFolder

# Scratch directories are only read after a successful write, so tasks can commit directly to the destination.
SCRATCH_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_block")
_materialized: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(
        TemporaryFolder(spark, tempfile.gettempdir(), "funnelworks").path
    )
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary directory under the checkpoint directory. It is deleted on application exit."""
    folder = TemporaryFolder(
        spark, get_checkpoint_dir(spark), prefix=f"funnelworks-{label}"
    )
    _scoped_temp_folders.get([]).append(folder)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch directories created in this context on exit. They must not be read afterwards."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write `df` to shared scratch storage and read it back, so it is reusable and survives executor loss."""
    if df in _materialized:
        return df
    spark = df.sparkSession
    path = create_scratch_dir(spark, label)
    df.write.options(**SCRATCH_WRITE_OPTIONS).parquet(path, mode="append")
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


def materialize_preserving_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitioning and row order within partitions."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
