"""Distribute this library to the executors so that Python workers can import it."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import eventlens
from eventlens.folders import create_scratch_dir

_ARCHIVE_NAME = "eventlens-for-tasks.zip"
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source files to the executors once per application, unless it was loaded from an archive."""
    package_dir = Path(eventlens.__file__).parent
    with _lock:
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        archive_path = create_scratch_dir(spark, lasting=True) / _ARCHIVE_NAME
        archive_path.publish_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.path)
