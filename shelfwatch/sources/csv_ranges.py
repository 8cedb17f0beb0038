"""Splits CSV files of any size on record boundaries so that multiple tasks can read one file in parallel.

A line break inside quotes does not end a record, and a task that starts mid-file can't tell whether it is
inside quotes. That is why Spark's own reader assigns a multiline file to a single task. Here each byte
range is scanned once for each of the three possible initial parser states, producing a summary of the
final state and the end offset of the last record. Chaining these summaries in file order gives the actual
boundaries. A file's last range needs no scan, so small files are read only once.

A quote opens a quoted field only at the start of a field and is a literal character elsewhere, so
hand-edited files are split exactly as a sequential reader would split them. Tasks read through Arrow's
file systems. This module is pickled by value and shipped to the executors.
"""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from shelfwatch.functions.batches import merged
from shelfwatch.sinks.folders import to_arrow_uri
from shelfwatch.sources.schemas import BIGINT, INT, STRING, columns, concat_schemas

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows from small files are coalesced into batches of about this size before being returned to Spark.
RESULT_BYTES = 1 << 20
RANGE_BYTES = 8 << 20
RANGES_PER_TASK = 16
HEAD_BYTES = 256
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_BYTES = 16 << 10

# Parser states. The position after a closing quote counts as FIELD_START, since another quote re-enters QUOTED.
FIELD_START, UNQUOTED, QUOTED = range(3)
_STATE_PREFIXES = (b",", b"x", b',"x')
_SEPARATORS = list(b",\n")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()

_RANGE_SCHEMA = columns(path=STRING, start=BIGINT, end=BIGINT)
_RANGE_SUMMARY_SCHEMA = concat_schemas(
    _RANGE_SCHEMA,
    columns(outcomes=ArrayType(columns(state=INT, records=BIGINT, last_end=BIGINT))),
)
_SPLIT_SCHEMA = concat_schemas(_RANGE_SCHEMA, columns(first_line=BIGINT))


class CsvSplit(NamedTuple):
    """A chunk of complete records from the file at ``path``. ``head`` holds the first bytes of the file.

    The first line of ``text`` is not a data record: it is either the file's header or empty.
    ``first_line`` is that line's zero-based record number in the file.
    """

    path: str
    head: bytes
    first_line: int
    text: bytes


def find_record_ends(data: bytes, state: int) -> tuple[np.ndarray, int]:
    """Scan ``data`` from ``state`` and return the offset after each record terminator, plus the final state.

    Only odd-length runs of quotes affect quoting. After a separator they toggle it. Anywhere else they
    close an open quoted field, or are literal text if none is open.
    """
    prefix = _STATE_PREFIXES[state]
    chars = np.frombuffer(prefix + data, np.uint8)
    run_starts, run_stops = (
        np.flatnonzero(np.diff(chars == ord('"'), prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    is_odd = (run_stops - run_starts) % 2 == 1
    follows_separator = np.isin(chars[run_starts - 1], _SEPARATORS)
    toggles = np.cumsum(is_odd & follows_separator)
    in_quotes = np.append(
        False,
        (toggles - np.maximum.accumulate(toggles * (is_odd & ~follows_separator))) % 2
        == 1,
    )
    newlines = np.flatnonzero(chars == ord("\n"))
    ends = newlines[~in_quotes[np.searchsorted(run_starts, newlines)]] + 1 - len(prefix)
    if in_quotes[-1]:
        return ends, QUOTED
    at_closing_quote = chars[-1] == ord('"') and (
        in_quotes[-2] or follows_separator[-1]
    )
    return ends, (
        FIELD_START if at_closing_quote or chars[-1] in _SEPARATORS else UNQUOTED
    )


def extract_records(split: CsvSplit) -> tuple[np.ndarray, pa.Array]:
    """Return a split's record numbers and record bytes, without line endings. Empty lines are counted but skipped."""
    text = split.text
    starts, _ = find_record_ends(_mask_bom(text), FIELD_START)
    stops = np.append(
        starts - 1 - (np.frombuffer(text, np.uint8)[starts - 2] == ord("\r")), len(text)
    )[1:]
    non_empty = np.flatnonzero(stops > starts)
    records = [
        text[start:stop]
        for start, stop in zip(starts[non_empty].tolist(), stops[non_empty].tolist())
    ]
    return split.first_line + 1 + non_empty, pa.array(records, pa.binary())


def _mask_bom(data: bytes) -> bytes:
    """Replace a leading byte-order mark with separators so that a quote right after it opens a field."""
    return data.removeprefix(_BYTE_ORDER_MARK).rjust(len(data), b",")


def list_csv_files(
    spark: SparkSession, folder: str, recursive: bool = False
) -> DataFrame:
    """List the relative ``path`` and ``bytes`` of each CSV file in ``folder``, skipping hidden paths (_ or . prefix)."""
    fs, root = FileSystem.from_uri(to_arrow_uri(spark, folder))
    files = (
        entry
        for entry in fs.get_file_info(FileSelector(root, recursive=recursive))
        if entry.is_file
    )
    sizes = {
        posixpath.relpath(file.path, root): file.size
        for file in files
        if file.extension == "csv"
    }
    visible_paths = [
        path
        for path in sorted(sizes)
        if not any(name[0] in "_." for name in path.split("/"))
    ]
    listing = {
        "path": pa.array(visible_paths, pa.string()),
        "bytes": pa.array([sizes[path] for path in visible_paths], pa.int64()),
    }
    return spark.createDataFrame(pa.table(listing))


def map_csv_splits(
    files: DataFrame,
    folder: str,
    parse: Callable[[CsvSplit], Iterable[pa.RecordBatch]],
    schema: StructType,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Apply ``parse`` to every split of ``files``, a listing of ``path`` (relative to ``folder``) and ``bytes``.

    A split is at most ``range_bytes`` plus one record long.
    """
    uri = to_arrow_uri(files.sparkSession, folder)

    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for path, start, end, first_line in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with fs.open_input_file(f"{root}/{path}") as file:
                text = file.read_at(end - start, start)
                head = file.read_at(HEAD_BYTES, 0) if start else text[:HEAD_BYTES]
            yield from parse(CsvSplit(path, head, first_line, text))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merged(parse_splits(batches), RESULT_BYTES)

    is_large = F.col("bytes") > range_bytes
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    cost_bytes, num_large_files = files.agg(
        F.sum(F.col("bytes") + OPEN_BYTES), F.count_if(is_large)
    ).first()
    num_partitions = max(
        parallelism, (cost_bytes or 0) // (RANGE_BYTES * RANGES_PER_TASK)
    )
    # Similar files are adjacent in the listing, so repartition round-robin to spread the expensive ones across tasks.
    splits = files.where(~is_large).selectExpr(
        "path", "0L AS start", "bytes AS end", "0L AS first_line"
    )
    splits = splits.repartition(num_partitions)
    if num_large_files:
        splits = splits.union(
            _compute_splits(files.where(is_large), uri, range_bytes, num_partitions)
        )
    return splits.mapInArrow(read_partition, schema)


def _compute_splits(
    files: DataFrame, uri: str, range_bytes: int, num_partitions: int
) -> DataFrame:
    """Compute the splits of large files. Only the range summaries, a few bytes each, are shuffled to one task per file."""
    summary_schema = to_arrow_schema(_RANGE_SUMMARY_SCHEMA)
    split_schema = to_arrow_schema(_SPLIT_SCHEMA)

    def summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for path, size, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            end = min(start + range_bytes, size)
            outcomes = None
            if end < size:
                with fs.open_input_file(f"{root}/{path}") as file:
                    data = file.read_at(end - start, start)
                data = data if start else _mask_bom(data)
                scans = (
                    find_record_ends(data, state)
                    for state in (FIELD_START, UNQUOTED, QUOTED)
                )
                outcomes = [
                    (state, len(ends), start + int(ends.max(initial=0)))
                    for ends, state in scans
                ]
            yield pa.record_batch(
                [[path], [start], [end], [outcomes]], schema=summary_schema
            )

    def resolve_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = FIELD_START
        split_start = 0
        records_seen = 0
        for batch in batches:
            splits = []
            for path, start, end, outcomes in (
                row.values() for row in batch.to_pylist()
            ):
                if start == 0:
                    state = FIELD_START
                    split_start = 0
                    records_seen = 0
                state, num_records, last_end = (
                    outcomes[state].values() if outcomes else (state, 1, end)
                )
                if num_records:
                    splits.append(
                        {
                            "path": path,
                            "start": split_start,
                            "end": last_end,
                            "first_line": max(records_seen - 1, 0),
                        }
                    )
                    split_start = last_end - 1
                    records_seen = records_seen + num_records
            yield pa.RecordBatch.from_pylist(splits, split_schema)

    ranges = files.selectExpr(
        "path", "bytes", f"explode(sequence(0L, bytes - 1, {range_bytes}L)) AS start"
    )
    summaries = ranges.repartition(num_partitions).mapInArrow(
        summarize_ranges, _RANGE_SUMMARY_SCHEMA
    )
    sorted_summaries = summaries.repartition("path").sortWithinPartitions(
        "path", "start"
    )
    return sorted_summaries.mapInArrow(resolve_splits, _SPLIT_SCHEMA).repartition(
        num_partitions
    )
