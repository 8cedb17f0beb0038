"""Executor-side helpers for writing named CSV files, and a data source that commits them atomically.

This module is pickled by value and shipped to executors, so it must not import other shelfwatch modules.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters to percent-encode: those invalid in file names, "%" itself, and a leading "." or "_", which hides a file.
UNSAFE_NAME_PATTERN = r'[\x00-\x1f\x7f/\\:*?"<>|%]|\A[._]'
MAX_NAME_BYTES = 200

FILES_PREFIX = "files-"


def file_name(stem: str, suffix: str) -> str:
    """Build a CSV file name that is valid on any file system and unique to ``stem``."""
    safe_stem = (
        re.sub(UNSAFE_NAME_PATTERN, lambda match: f"%{ord(match[0]):02X}", stem) or "%"
    )
    if len(safe_stem.encode()) > MAX_NAME_BYTES:
        safe_stem = f"{safe_stem[: MAX_NAME_BYTES // 6]}%%{hashlib.sha256(stem.encode()).hexdigest()}"
    return f"{safe_stem}{suffix}.csv"


def group_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[dict]]]:
    """Group rows into (file name, rows) pairs. The input must be sorted by ``stem`` and ``suffix``."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return (
        (file_name(*key), chunks)
        for key, chunks in groupby(rows, key=itemgetter("stem", "suffix"))
    )


def copy_spool_chunks(
    stream: pa.NativeFile,
    chunks: Iterable[dict],
    spool_location: tuple[FileSystem, str],
) -> None:
    """Copy each chunk (``size`` bytes at ``offset`` in its ``spool`` file) to ``stream``."""
    fs, root = spool_location
    for chunk in chunks:
        with fs.open_input_file(f"{root}/{chunk['spool']}") as spool:
            stream.write(spool.read_at(chunk["size"], chunk["offset"]))


@dataclass
class TaskCommitMessage(WriterCommitMessage):
    """Names the task manifest, in the spool directory, that lists the files a successful task wrote or reused."""

    listing: str


class ReleaseWriter(DataSourceArrowWriter):
    """Writes files to a directory that no manifest references, then commits them by publishing the manifest.

    Each task attempt writes to its own directory, which isolates the output of retried and speculative tasks.
    An input row is either a chunk of a new file, or the ``path`` and ``bytes`` of a published file to reuse.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self.destination = options["destination"]
        self.spools = options["spools"]
        self.manifest = options["manifest"]
        self.header = options["header"].encode()
        self.folder = f"{FILES_PREFIX}{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskCommitMessage:
        (fs, root), spool_location = FileSystem.from_uri(
            self.destination
        ), FileSystem.from_uri(self.spools)
        attempt_id = uuid.uuid4().hex[:16]
        with spool_location[0].open_output_stream(
            f"{spool_location[1]}/{attempt_id}.jsonl"
        ) as task_manifest:
            for name, chunks in group_by_file(iterator):
                file = next(chunks)
                if file["path"] is None:
                    fs.create_dir(f"{root}/{self.folder}/{attempt_id}")
                    file["path"] = f"{self.folder}/{attempt_id}/{name}"
                    with fs.open_output_stream(f"{root}/{file['path']}") as stream:
                        stream.write(self.header)
                        copy_spool_chunks(stream, chain([file], chunks), spool_location)
                        file["bytes"] = stream.tell()
                entry = {
                    "path": file["path"],
                    "bytes": file["bytes"],
                    **json.loads(file["about"]),
                }
                task_manifest.write(
                    json.dumps(entry, ensure_ascii=False).encode() + b"\n"
                )
        return TaskCommitMessage(f"{attempt_id}.jsonl")

    def commit(self, messages: list[TaskCommitMessage | None]) -> None:
        (fs, root), (spool_fs, spool_root) = FileSystem.from_uri(
            self.destination
        ), FileSystem.from_uri(self.spools)
        fs.create_dir(f"{root}/{self.folder}")
        with fs.open_output_stream(
            temp_path := f"{root}/{self.folder}/_manifest"
        ) as manifest:
            for message in filter(None, messages):
                with spool_fs.open_input_file(
                    f"{spool_root}/{message.listing}"
                ) as task_manifest:
                    manifest.write(task_manifest.read())
        if fs.get_file_info(f"{root}/{self.manifest}").type != FileType.NotFound:
            raise FileExistsError(
                f"another job has published {self.manifest} meanwhile"
            )
        fs.move(temp_path, f"{root}/{self.manifest}")

    def abort(self, messages: list[TaskCommitMessage | None]) -> None:
        """Delete this writer's output directory, unless the manifest already exists and might reference it."""
        fs, root = FileSystem.from_uri(self.destination)
        manifest_info, folder_info = fs.get_file_info(
            [f"{root}/{self.manifest}", f"{root}/{self.folder}"]
        )
        if (
            manifest_info.type == FileType.NotFound
            and folder_info.type == FileType.Directory
        ):
            fs.delete_dir(folder_info.path)


class ReleaseSource(DataSource):
    """Data source that exposes ``ReleaseWriter`` as the ``csv_release`` format."""

    @classmethod
    def name(cls) -> str:
        return "csv_release"

    def writer(self, schema: StructType, overwrite: bool) -> ReleaseWriter:
        return ReleaseWriter(self.options)
