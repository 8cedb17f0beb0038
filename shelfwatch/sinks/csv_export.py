"""CSV exports for spreadsheets: UTF-8 with a byte-order mark (BOM), a header and a meaningful file name.

Spark's CSV writer can't name its files or write a BOM. Instead, all tasks spool chunks to the work
folder in parallel, however large a single file is, and each file's chunks are then concatenated.
Tasks use Arrow file systems (local, HDFS, S3, GCS, Azure), which, unlike the JVM, handle any file
name in any locale. Files are committed by rename, so task retries leave no partial or duplicate rows.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shelfwatch.functions.times import format_utc, utc_day
from shelfwatch.sinks.file_writers import group_by_file, copy_spool_chunks, file_name
from shelfwatch.sinks.folders import FileSystemClient, to_arrow_uri, work_folder
from shelfwatch.sources.csv_archive import parse_export_cell
from shelfwatch.sources.csv_ranges import (
    FIELD_START,
    RANGE_BYTES,
    CsvSplit,
    list_csv_files,
    map_csv_splits,
    find_record_ends,
)
from shelfwatch.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    OFFER_SCHEMA,
    STRING,
    TIMESTAMP,
    columns,
)

HEADER = ("\N{BYTE ORDER MARK}" + ",".join(OFFER_SCHEMA.names) + "\n").encode()

ROWS_PER_BACKUP_FILE = 20_000


def build_dated_file_name() -> tuple[Column, Column]:
    """Build the file name ``stem`` and ``suffix`` columns from ``store`` and ``day``."""
    return F.col("store").alias("stem"), F.date_format("day", "'_'MMddyyyy").alias(
        "suffix"
    )


def export_by_store_and_day(
    offers: DataFrame, folder: str, even_if_empty: DataFrame | None = None
) -> None:
    """Write ``<store>_<MMDDYYYY>.csv`` for each store and UTC day, overwriting any existing file.

    ``even_if_empty`` lists the ``store`` and ``day`` of files to write even without offers, to clear stale rows.
    """
    name_cols = build_dated_file_name()
    lines = offers.withColumn("day", utc_day("timestamp")).select(
        *name_cols, format_csv_record().alias("text")
    )
    if even_if_empty is not None:
        lines = lines.union(even_if_empty.select(*name_cols, F.lit("")))
    write_files(lines, folder)


def export_single_csv(offers: DataFrame, folder: str, name: str) -> None:
    """Write all offers to ``<name>.csv``, overwriting any existing file. Empty input writes only the header."""
    lines = offers.select(format_csv_record().alias("text")).union(
        offers.sparkSession.sql("SELECT ''")
    )
    write_files(
        lines.withColumns({"stem": F.lit(name), "suffix": F.lit("")}),
        folder,
        gather=False,
    )


def export_in_parts(offers: DataFrame, folder: str, name: str) -> None:
    """Write a table to small ``<name>-<number>.csv`` part files directly from its scan tasks, without a shuffle."""
    FileSystemClient(offers.sparkSession, folder).create_folder(folder)
    target_uri = to_arrow_uri(offers.sparkSession, folder)

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(target_uri)
        chunks = (
            (part.as_py(), batch["text"].filter(pc.equal(batch["part"], part)))
            for batch in batches
            for part in pc.unique(batch["part"])
        )
        for part, part_chunks in groupby(chunks, key=itemgetter(0)):
            with fs.open_output_stream(
                temp_path := f"{root}/_{uuid.uuid4().hex}"
            ) as stream:
                stream.write(HEADER)
                for _, records in part_chunks:
                    stream.write(b"".join(records.to_pylist()))
            fs.move(temp_path, f"{root}/{file_name(name, f'-{part}')}")
        yield from ()

    part = F.expr(f"monotonically_increasing_id() DIV {ROWS_PER_BACKUP_FILE} AS part")
    lines = offers.select(part, format_csv_record().cast("binary").alias("text"))
    lines.mapInArrow(write_parts, "nothing string").write.format("noop").mode(
        "append"
    ).save()


def read_export(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the offers in an export folder, adding a ``file_name`` column."""
    return read_exported_files(list_csv_files(spark, folder), folder, range_bytes)


def read_exported_files(
    files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Like ``read_export``, for ``files`` listed by ``path`` and ``bytes``. Large files are split across tasks.

    CSV doesn't distinguish null from an empty string. Empty cells are read as null for ``url`` and as '' elsewhere.
    """
    fields = OFFER_SCHEMA.names

    def parse_split(split: CsvSplit) -> Iterator[pa.RecordBatch]:
        if records := split.text.partition(b"\n")[2]:
            table = csv.read_csv(
                pa.BufferReader(records),
                csv.ReadOptions(
                    column_names=fields, block_size=len(records) + 1, use_threads=False
                ),
                csv.ParseOptions(newlines_in_values=True),
                csv.ConvertOptions(column_types=dict.fromkeys(fields, pa.string())),
            )
            file_names = pa.repeat(posixpath.basename(split.path), len(table))
            yield from table.append_column("file_name", file_names).to_batches()

    raw_df = map_csv_splits(
        files,
        folder,
        parse_split,
        columns(**dict.fromkeys([*fields, "file_name"], STRING)),
        range_bytes,
    )
    return raw_df.withColumns(
        {
            field.name: parse_export_cell(F.col(field.name), field)
            for field in OFFER_SCHEMA
        }
    )


def read_raw_records(
    files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read each record's raw bytes as ``text``, with its file's ``path`` and ``has_header`` flag.

    Nothing is parsed or decoded, so corrupt files can be read. Truncated records are returned too.
    """

    def extract_records(split: CsvSplit) -> Iterator[pa.RecordBatch]:
        offsets = np.union1d(
            find_record_ends(split.text, FIELD_START)[0], [len(split.text)]
        ).astype(np.int32)
        records = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, split.text))],
        )
        path, has_header = (
            pa.repeat(value, len(records))
            for value in (split.path, split.head.startswith(HEADER))
        )
        yield pa.record_batch({"path": path, "has_header": has_header, "text": records})

    return map_csv_splits(
        files,
        folder,
        extract_records,
        columns(path=STRING, has_header=BOOLEAN, text=BinaryType()),
        range_bytes,
    )


def write_files(
    texts: DataFrame, folder: str, header: bytes = HEADER, gather: bool = True
) -> None:
    """Write one ``<stem><suffix>.csv`` per ``stem`` and ``suffix``: ``header``, then its ``text`` values in any order.

    Set ``gather`` to False to skip shuffling the rows by file when they all belong to the same one.
    """
    spark = texts.sparkSession
    FileSystemClient(spark, folder).create_folder(folder)
    with work_folder(spark) as work_dir:
        spool_uri = to_arrow_uri(spark, work_dir)
        target_uri = to_arrow_uri(spark, folder)

        def assemble_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            spool_location, (fs, root) = FileSystem.from_uri(
                spool_uri
            ), FileSystem.from_uri(target_uri)
            for name, chunks in group_by_file(batches):
                temp_path = f"{root}/_{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(header)
                    copy_spool_chunks(stream, chunks, spool_location)
                fs.move(temp_path, f"{root}/{name}")
            yield from ()

        assembled = in_file_order(
            write_spool_files(texts, spool_uri, gather)
        ).mapInArrow(assemble_files, "nothing string")
        assembled.write.format("noop").mode("append").save()


def in_file_order(chunks: DataFrame) -> DataFrame:
    """Repartition and sort chunk metadata by output file.

    The metadata is tiny compared with the data it references, so the partition count is set to use all cores.
    """
    num_partitions = chunks.sparkSession.sparkContext.defaultParallelism
    return chunks.repartition(num_partitions, "stem", "suffix").sortWithinPartitions(
        "stem", "suffix"
    )


def write_spool_files(
    texts: DataFrame, spool_uri: str, gather: bool = True
) -> DataFrame:
    """Write each task's records to a ``spool`` file and return the offset and size of each output file's chunks."""

    def write_spool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), name = FileSystem.from_uri(spool_uri), uuid.uuid4().hex
        with fs.open_output_stream(f"{root}/{name}") as stream:
            for batch in batches:
                stems, suffixes, records = batch.columns
                key_changes = pc.or_(
                    pc.not_equal(stems[1:], stems[:-1]),
                    pc.not_equal(suffixes[1:], suffixes[:-1]),
                )
                starts = np.append(0, np.flatnonzero(key_changes) + 1)
                sizes = np.add.reduceat(
                    pc.binary_length(records).to_numpy().astype(np.int64), starts
                )
                locations = {
                    "spool": [name] * len(starts),
                    "offset": stream.tell() + sizes.cumsum() - sizes,
                    "size": sizes,
                }
                stream.write(b"".join(records.to_pylist()))
                yield pa.record_batch(
                    {
                        "stem": stems.take(starts),
                        "suffix": suffixes.take(starts),
                        **locations,
                    }
                )

    keyed = texts.selectExpr(
        "coalesce(stem, '') AS stem",
        "coalesce(suffix, '') AS suffix",
        "binary(text) AS text",
    )
    # Rebalancing keeps a small file in one task and splits a large one across many.
    grouped = (
        keyed.hint("rebalance", "stem", "suffix").sortWithinPartitions("stem", "suffix")
        if gather
        else keyed
    )
    return grouped.mapInArrow(
        write_spool,
        "stem string, suffix string, spool string, offset bigint, size bigint",
    )


def format_csv_record() -> Column:
    """Format an offer as a CSV record. Strings are always quoted, and large amounts avoid scientific notation."""
    cells = []
    for field in OFFER_SCHEMA:
        name = field.name
        if field.dataType == STRING:
            cell = F.expr(f"""'"' || replace({name}, '"', '""') || '"'""")
        elif field.dataType == DOUBLE:
            cell = F.expr(
                f"""CASE WHEN abs({name}) BETWEEN 1e7 AND 1e15 THEN format_number({name}, '0.0#########')
                         WHEN NOT isnan({name}) THEN string({name}) END"""
            )
        else:
            cell = (
                format_utc(name)
                if field.dataType == TIMESTAMP
                else F.col(name).cast("string")
            )
        cells.append(cell)
    return F.concat(
        F.array_join(F.array(*cells), ",", null_replacement=""), F.lit("\n")
    )
