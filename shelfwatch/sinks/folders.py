"""Directory utilities for the cluster's shared file system, using the session's Hadoop configuration."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


class FileSystemClient:
    """Thin wrapper around the Hadoop file system for ``root``, with the operations needed to publish output."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def create_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def children(self, path: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the recursive size of a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def write_text(self, path: str, text: str) -> None:
        """Atomically write a small file, which must not exist yet."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def qualified(self, path: str) -> str:
        """Return ``path`` fully qualified with its scheme, so it resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def scratch(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory in ``parent`` that is hidden from table scans and deleted on exit.

        The only other data the library deletes is the uncommitted output of a failed release.
        """
        path = f"{parent}/_scratch-{uuid.uuid4().hex}"
        self.create_folder(path)
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert ``folder`` to a URI that tasks can open with PyArrow's file systems."""
    return quote(
        re.sub(r"\As3[an]:", "s3:", FileSystemClient(spark, folder).qualified(folder)),
        safe="/:@",
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which all executors can access.

    It is required unless the session is local, in which case it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="shelfwatch-")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path in the shared directory."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory on shared storage for intermediate tables, and delete it on exit."""
    parent = get_shared_folder(spark)
    with FileSystemClient(spark, parent).scratch(parent) as path:
        yield path


def materialize(
    rows: DataFrame,
    folder: str,
    spark: SparkSession | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a new Parquet table in ``folder`` and read it back, so they are computed only once.

    Unlike caching, this survives executor loss, truncates the lineage, allows column pruning
    and gives the planner accurate size statistics. If provided, ``spark`` is used for the read:
    a micro-batch has its own session, in which adaptive query execution may be disabled.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=codec)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)
