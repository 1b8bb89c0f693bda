"""Test that workers can import the package using only the shipped archive."""

from __future__ import annotations

import subprocess
import sys

from pyspark import SparkFiles

from funnelworks.shipping import WORKER_ARCHIVE_NAME, ship_package


def test_shipped_archive_is_importable(spark, tmp_path):
    ship_package(spark)
    script = "import sys; sys.path.insert(0, sys.argv[1]); import funnelworks.terms as found; print(found.__file__)"
    module_path = subprocess.check_output(
        [sys.executable, "-c", script, SparkFiles.get(WORKER_ARCHIVE_NAME)],
        cwd=tmp_path,
        text=True,
    )
    assert module_path.strip().endswith(f"{WORKER_ARCHIVE_NAME}/funnelworks/terms.py")
