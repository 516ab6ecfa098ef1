"""Path utilities for Hadoop-compatible file systems, and shared scratch storage for jobs."""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)
_scoped_scratch_dirs: ContextVar[list[HadoopPath]] = ContextVar("short_lived")


class HadoopPath:
    """A path bound to its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the names of this directory's direct children, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch a single "{path,path}" string: one Py4J call per entry is slow once a job has run many batches.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return (
            f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:]
            if len(paths)
            else []
        )

    def publish(self, write_fn: Callable[[str], None]) -> bool:
        """Atomically create this path with ``write_fn`` unless it exists, and return whether it was created.

        ``write_fn`` writes to a hidden staging path in the same directory, which is then renamed. Readers never see
        partial output, and a failed attempt does not block a retry.
        """
        if self.exists():
            _log.warning("%s was written earlier and stays as it is", self.path)
            return False
        staging = (
            HadoopPath(self.spark, self._path.getParent().toString())
            / f"_draft-{uuid.uuid4().hex}"
        )
        write_fn(staging.path)
        if self.exists() or not self._files.rename(staging._path, self._path):
            raise OSError(
                f"could not publish {self.path}; is another job writing to it?"
            )
        return True

    def publish_json(self, value: Any) -> bool:
        """Atomically write a small JSON file to this path, unless it exists."""
        return self.publish_bytes(json.dumps(value).encode())

    def publish_bytes(self, content: bytes) -> bool:
        """Atomically write a small file to this path, unless it exists."""

        def write(path: str) -> None:
            stream = self._files.create(HadoopPath(self.spark, path)._path, False)
            try:
                stream.write(content)
            finally:
                stream.close()

        return not self.exists() and self.publish(write)

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    @cached_property
    def _path(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)


class BatchDirectories:
    """The write-once ``batch_id=N`` entries under a root directory."""

    _PREFIX = "batch_id="

    def __init__(self, root: HadoopPath):
        self.root = root
        self._made: dict[int, HadoopPath] = {}

    def __getitem__(self, batch_id: int) -> HadoopPath:
        return self.root / f"{self._PREFIX}{batch_id}"

    def ids(self, before: int | None = None) -> list[int]:
        """Return the published batch ids in ascending order, optionally only those less than ``before``."""
        all_ids = (
            int(name.removeprefix(self._PREFIX))
            for name in self.root.names()
            if name.startswith(self._PREFIX)
        )
        return sorted(
            batch_id for batch_id in all_ids if before is None or batch_id < before
        )

    def publish(self, batch_id: int, write_fn: Callable[[str], None]) -> None:
        batch_path = self[batch_id]
        if batch_path.publish(write_fn):
            self._made[batch_id] = batch_path

    def publish_json(self, batch_id: int, value: Any) -> None:
        batch_path = self[batch_id]
        if batch_path.publish_json(value):
            self._made[batch_id] = batch_path

    def release(self, before: int) -> None:
        """Delete this instance's published batches with ids less than ``before``. Batches from other runs are kept."""
        for batch_id in [
            published_id for published_id in self._made if published_id < before
        ]:
            batch_path = self._made.pop(batch_id)
            batch_path._files.delete(batch_path._path, True)


def create_scratch_dir(spark: SparkSession, lasting: bool = False) -> HadoopPath:
    """A new folder under ``spark.checkpoint.dir`` that every executor can reach.

    It goes when the application ends or, unless it is ``lasting``, with the :func:`releasing_scratch` around it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-"))
        checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = HadoopPath(spark, checkpoint_dir) / f"eventlens-{uuid.uuid4().hex}"
    scratch_dir._files.mkdirs(scratch_dir._path)
    scratch_dir._files.deleteOnExit(scratch_dir._path)
    if not lasting:
        _scoped_scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories that the current thread created inside the ``with`` block."""
    scratch_dirs: list[HadoopPath] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir._files.delete(scratch_dir._path, True)
            scratch_dir._files.cancelDeleteOnExit(scratch_dir._path)


def materialize(rows: DataFrame, scratch: HadoopPath | None = None) -> DataFrame:
    """Write a DataFrame to an empty scratch directory (a new one by default) and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{scratch or create_scratch_dir(spark)}/rows"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
