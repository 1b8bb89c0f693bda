"""Distribute this package to executors so that Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from funnelworks.scratch import get_checkpoint_dir
from funnelworks.sources.folders import TemporaryFolder

WORKER_ARCHIVE_NAME = "funnelworks-workers.zip"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, once per SparkContext.

    This is a no-op when running from an archive, which spark-submit has already distributed.
    """
    package_dir = Path(__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), "funnelworks-code")
    folder.publish_bytes(WORKER_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.child(WORKER_ARCHIVE_NAME).uri())
    _shipped_contexts.add(spark.sparkContext)
