"""Reads archived CSV exports, stored one file per row or in a folder, back into typed offers.

Spark's CSV reader expects files and silently tolerates malformed input. The archive is a string column
whose malformed records must be reported, so records and fields are split with regular expressions instead.
All quantifiers are possessive, which keeps matching linear in the length of any input.

Regex parsing is slow, though. For a folder, which may hold an entire warehouse, well-formed records are
parsed by Arrow as they are read, and only the rest fall back to the regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from shelfwatch.functions.text import to_number, parse_unsigned_int
from shelfwatch.functions.times import EXPORT_TIME_FORMAT, parse_utc
from shelfwatch.operators.relational import repartition_small_scan
from shelfwatch.sources.csv_ranges import (
    RANGE_BYTES,
    CsvSplit,
    list_csv_files,
    map_csv_splits,
    extract_records,
)
from shelfwatch.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    OFFER_SCHEMA,
    STRING,
    TIMESTAMP,
    columns,
    concat_schemas,
)

ARCHIVE_RECORD_SCHEMA = concat_schemas(columns(row_no=BIGINT), OFFER_SCHEMA)
MAX_DIGITS = 18

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_RECORD_PATTERN = (
    rf"(?:\A{_BYTE_ORDER_MARK})?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
_EXPORT_HEADER_PATTERN = rf"\A{_BYTE_ORDER_MARK}?+{','.join(OFFER_SCHEMA.names)}\r?\n"
# A field that all CSV readers parse the same way: fully quoted, or free of quotes and line breaks.
_WELL_FORMED_FIELD_PATTERN = r'(?:"(?:[^"\x00]|"")*"|[^",\r\n\x00]*)'
_CELL_COLUMNS = [f"{name}_cell" for name in ARCHIVE_RECORD_SCHEMA.names]


def read_archive_table(files: DataFrame) -> DataFrame:
    """Parse each data record in ``export_files`` into its file, ``record_no``, typed fields and any ``problem``.

    These files have ``form`` 'archive', meaning the first column is a row number. Malformed records keep
    their raw text in ``record``.
    """
    texts = repartition_small_scan(
        files.select("file_id", "file_name", "csv_text"), "file_id"
    )
    exploded_records = F.posexplode(
        F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN))
    ).alias("record_no", "record")
    records = texts.select("file_id", "file_name", exploded_records).filter(
        "record_no > 0 AND record != ''"
    )
    return _parse_records(
        records.withColumns(
            {"exported": F.lit(False), **dict.fromkeys(_CELL_COLUMNS, F.lit(None))}
        )
    )


def read_archive_folder(
    spark: SparkSession,
    folder: str,
    range_bytes: int = RANGE_BYTES,
    file_ids: Collection[int] | None = None,
) -> DataFrame:
    """Like ``read_archive_table``, for CSV files of any size under ``folder``, optionally filtered by ``file_ids``.

    A file's ``file_id`` is the hash of its relative path. Files written by ``sinks.csv_export`` may be
    mixed in; they are detected by their header and get ``form`` 'export'.
    """

    def parse_split(split: CsvSplit) -> Iterator[pa.RecordBatch]:
        record_numbers, records = extract_records(split)
        is_export = (
            re.match(_EXPORT_HEADER_PATTERN, split.head.decode(errors="replace"))
            is not None
        )
        names = _CELL_COLUMNS[1:] if is_export else _CELL_COLUMNS
        is_well_formed = pc.match_substring_regex(
            records,
            rf"\A{_WELL_FORMED_FIELD_PATTERN}(?:,{_WELL_FORMED_FIELD_PATTERN}){{{len(names) - 1}}}\z",
        )
        cells = dict.fromkeys(_CELL_COLUMNS, pa.nulls(len(records), pa.binary()))
        if is_well_formed.true_count:
            # Prepend an empty line so that Arrow doesn't strip a byte-order mark from the first cell.
            csv_bytes = b"\n".join(
                [b"", *records.filter(is_well_formed).to_pylist(), b""]
            )
            table = csv.read_csv(
                pa.BufferReader(csv_bytes),
                csv.ReadOptions(
                    column_names=names, block_size=len(csv_bytes) + 1, use_threads=False
                ),
                csv.ParseOptions(newlines_in_values=True),
                csv.ConvertOptions(column_types=dict.fromkeys(names, pa.binary())),
            )
            table = table.take(
                pc.if_else(is_well_formed, np.cumsum(is_well_formed) - 1, None)
            )
            cells |= {name: table[name].combine_chunks() for name in names}
        file_columns = {
            "path": pa.repeat(split.path, len(records)),
            "exported": pa.repeat(is_export, len(records)),
        }
        yield pa.record_batch(
            {**file_columns, "record_no": record_numbers, "record": records, **cells}
        )

    files = list_csv_files(spark, folder, recursive=True)
    file_id = F.xxhash64("path")
    if file_ids is not None:
        file_ids_df = spark.createDataFrame(
            pa.table({"wanted": pa.array(file_ids, pa.int64())})
        )
        files = files.join(file_ids_df, file_id == F.col("wanted"), "left_semi")
    binary_columns = dict.fromkeys(["record", *_CELL_COLUMNS], BinaryType())
    schema = columns(path=STRING, exported=BOOLEAN, record_no=BIGINT, **binary_columns)
    decoded = {
        name: F.expr(f"make_valid_utf8(string({name}))") for name in binary_columns
    }
    file_columns = {"file_id": file_id, "file_name": F.substring_index("path", "/", -1)}
    return _parse_records(
        map_csv_splits(files, folder, parse_split, schema, range_bytes).withColumns(
            file_columns | decoded
        )
    )


def _parse_records(records: DataFrame) -> DataFrame:
    """Cast and validate each ``record``, splitting it into fields unless ``_CELL_COLUMNS`` are already populated."""
    # Prepend an empty row number to export records so that both formats have the same fields.
    fields = F.regexp_extract_all(
        F.expr("if(exported, ',,', ',') || record"), F.lit(f",({_FIELD_PATTERN})")
    )
    cells_df = records.withColumn("raw", F.when(F.isnull(_CELL_COLUMNS[-1]), fields))
    cells_df = cells_df.withColumn("cells", F.transform("raw", _unquote))
    cells_df = cells_df.withColumns(
        {
            name: F.coalesce(name, F.get("cells", index))
            for index, name in enumerate(_CELL_COLUMNS)
        }
    )
    cells = dict(zip(ARCHIVE_RECORD_SCHEMA.names, map(F.col, _CELL_COLUMNS)))
    is_export = F.col("exported")

    def parse_field(field: StructField) -> Column:
        return F.when(is_export, parse_export_cell(cells[field.name], field)).otherwise(
            _cast_cell(cells[field.name], field)
        )

    has_unclosed_quote = F.element_at("raw", -1).rlike(
        rf'\A"{_QUOTED_CONTENT_PATTERN}\z'
    )
    problem = F.when(has_unclosed_quote, "unclosed_quote").when(
        F.size("raw") != len(ARCHIVE_RECORD_SCHEMA), "field_count"
    )
    required = {"row_no": ~is_export, "timestamp": F.lit(True)}
    for name in (
        field.name for field in ARCHIVE_RECORD_SCHEMA if field.dataType != STRING
    ):
        expects_value = required.get(name, F.lit(False)) | (cells[name] != "")
        problem = problem.when(expects_value & F.isnull(name), f"bad_{name}")
    typed_df = cells_df.withColumns(
        {field.name: parse_field(field) for field in ARCHIVE_RECORD_SCHEMA}
    )
    return typed_df.withColumn("problem", problem).selectExpr(
        *(
            "file_id",
            "file_name",
            "if(exported, 'export', 'archive') AS form",
            "record_no",
            *ARCHIVE_RECORD_SCHEMA.names,
        ),
        *("problem", "nvl2(problem, record, NULL) AS record"),
    )


def parse_export_cell(cell: Column, field: StructField) -> Column:
    """Parse a cell from an export file, where numbers may be signed, in scientific notation or infinite."""
    if field.dataType in (BIGINT, DOUBLE):
        return F.nullif(cell, F.lit("")).try_cast(field.dataType)
    return _cast_cell(cell, field)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def _cast_cell(cell: Column, field: StructField) -> Column:
    if field.dataType == BIGINT:
        return parse_unsigned_int(cell, MAX_DIGITS)
    if field.dataType == DOUBLE:
        return to_number(cell)
    if field.dataType == TIMESTAMP:
        return parse_utc(cell, EXPORT_TIME_FORMAT)
    return F.nullif(cell, F.lit("")) if field.name == "url" else cell
