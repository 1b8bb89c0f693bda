"""Commit protocol for files written directly by tasks, using temporary files and a manifest.

A task writes to a unique hidden file and renames it once complete. Final names and contents depend only on the data,
so task retries are idempotent. The manifest is published last, and readers open only the files it lists: an
interrupted job leaves no readable output and can safely be rerun.

Executors access the folder through PyArrow, which supports mounted file systems, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from funnelworks.sources.folders import Folder

MANIFEST = "manifest.jsonl"


def open_output(spark: SparkSession, path: str) -> Folder:
    """Return the output folder for a new set of files, refusing to overwrite a committed set."""
    folder = Folder(spark, path)
    if folder.child(MANIFEST).exists():
        raise FileExistsError(f"{path} already holds committed files")
    return folder


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed to `name` only if the block exits without an exception."""
    fs, folder = FileSystem.from_uri(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{folder}/{name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    fs, folder = FileSystem.from_uri(folder_uri)
    return fs.open_input_file(f"{folder}/{name}")


def commit(folder: Folder, entries: list[dict]) -> None:
    """Publish the manifest, with one sequentially numbered line per file."""
    lines = (
        json.dumps({"number": number, **entry}) + "\n"
        for number, entry in enumerate(entries)
    )
    folder.publish_text(MANIFEST, "".join(lines))


def committed_files(spark: SparkSession, path: str, columns_ddl: str) -> DataFrame:
    """Read the given columns of the manifest, with one partition per file."""
    manifest = spark.read.schema(f"number int, {columns_ddl}").json(
        Folder(spark, path).child(MANIFEST).path, mode="FAILFAST"
    )
    return manifest.repartitionById(max(manifest.count(), 1), "number")
