"""Check that reading a CSV file in parallel byte ranges matches a sequential read. Malformed inputs are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwatch.sinks import csv_export
from shelfwatch.sources.csv_archive import read_archive_folder
from shelfwatch.sources.csv_ranges import (
    FIELD_START,
    QUOTED,
    UNQUOTED,
    list_csv_files,
    find_record_ends,
)
from tests.support import assert_same_rows, make_df, load, make_offer, collect_rows


def reference_record_ends(data, state):
    ends = []
    for offset, char in enumerate(data.decode(), 1):
        if char == '"':
            state = {FIELD_START: QUOTED, QUOTED: FIELD_START, UNQUOTED: UNQUOTED}[
                state
            ]
        elif state != QUOTED:
            state = FIELD_START if char in ",\n" else UNQUOTED
            ends += [offset] * (char == "\n")
    return ends, state


@given(
    st.text('"",\n\rx', max_size=40), st.sampled_from([FIELD_START, UNQUOTED, QUOTED])
)
def test_record_ends_match_reference_state_machine(text, state):
    ends, last_state = find_record_ends(text.encode(), state)
    assert (ends.tolist(), last_state) == reference_record_ends(text.encode(), state)


def test_parallel_read_handles_product_names_that_look_like_records(spark, tmp_path):
    names = [
        '"\n"Shop","Fake",1.0,1.0,"$",,0.0,"",,2024-01-29 00:00:00\n"',
        "\n" * 3000,
        '"' * 999,
        "ñ,\r\n",
        "",
    ]
    offers = [make_offer(names[i % 5], url=None, installments=i) for i in range(200)]
    csv_export.export_single_csv(
        make_df(spark, "offer_history", offers), str(tmp_path), "all"
    )
    rows = collect_rows(
        csv_export.read_export(spark, str(tmp_path), 1001).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert len({row.pop("task") for row in rows}) >= min(
        2, spark.sparkContext.defaultParallelism
    )
    assert {row.pop("file_name") for row in rows} == {"all.csv"}
    assert_same_rows(rows, offers)


@pytest.mark.parametrize("range_bytes", [7, 500])
def test_malformed_files_yield_same_records_and_numbering_for_any_range_size(
    spark, awkward_dir, tmp_path, range_bytes
):
    texts = [file["csv_text"] or "" for file in load(awkward_dir, "export_files")]
    texts += [
        '﻿"head\ner"\n1,24" screen\n\n﻿2,"a"b"\n"\n3,"never closed\n4,x\n',
        "".join(texts),
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    expected = collect_rows(read_archive_folder(spark, str(tmp_path)))
    assert {row["problem"] for row in expected} > {
        None,
        "field_count",
        "unclosed_quote",
    }
    assert_same_rows(read_archive_folder(spark, str(tmp_path), range_bytes), expected)


def test_hidden_files_and_folders_are_not_listed(spark, tmp_path):
    for name in ("a.csv", "sub/b.csv", "_replaced/c.csv", "sub/.d.csv", "e.txt"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("x")
    assert list(map(tuple, list_csv_files(spark, str(tmp_path), True).collect())) == [
        ("a.csv", 1),
        ("sub/b.csv", 1),
    ]
