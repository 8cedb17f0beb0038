"""Table-driven tests for the Column expressions."""

import math
import re
import unicodedata
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import functions as F

from shelfwatch.functions import prices, statuses, text, times


def assert_expression_results(spark, expression, cases):
    inputs = spark.createDataFrame(pa.table({"x": list(cases)}))
    actual = inputs.select(expression(F.col("x")).alias("y")).toArrow()["y"].to_pylist()
    assert dict(zip(cases, actual)) == cases


def test_to_number_is_stricter_than_a_cast(spark):
    valid = {
        "12": 12.0,
        "\xa0+1.5\n\N{EM SPACE}": 1.5,
        "-.5": -0.5,
        "5.": 5.0,
        "007": 7.0,
    }
    invalid = [
        "",
        " ",
        ".",
        "12d",
        "1e3",
        "NaN",
        "Infinity",
        "1,5",
        "1.2.3",
        "- 1",
        "1 2",
        "١٢",
        "\x1f1",
        None,
    ]
    assert_expression_results(spark, text.to_number, valid | dict.fromkeys(invalid))


def test_replacements_are_literal_and_ordered(spark):
    assert_expression_results(
        spark,
        lambda x: text.delete(x, ".00", "."),
        {"1.000": "10", "1x00": "1x00", None: None},
    )
    assert_expression_results(
        spark,
        lambda x: text.apply_replacements(x, ("$U", "$"), ("USD", "U$S")),
        {"$USD": "$SD", "USD": "U$S"},
    )


def test_tokens_split_on_all_whitespace(spark):
    assert_expression_results(
        spark,
        lambda x: text.token_at(text.tokens(x), 2),
        {" a\xa0b\N{EM SPACE}c": "b", "a": "", "": "", None: None},
    )
    assert_expression_results(spark, text.trim_space, {"\xa0 a  b \n": "a  b", " ": ""})


def test_name_normalization_matches_unicodedata(spark):
    def reference_normalize(name):
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFKD", name)
            if unicodedata.category(c)[0] != "M"
        )
        return re.sub("[^a-z0-9]+", " ", unaccented.lower()).strip()

    code_points = [
        *range(0x20, 0x250),
        *range(0x300, 0x370),
        *range(0x2000, 0x2190),
        *range(0xFF01, 0xFF60),
    ]
    names = [
        'Sillón  "XL"',
        "ﬁno ½ m²",
        "İSTANBUL ™",
        "🔥",
        "𝐁𝐨𝐥𝐝",
        *(f"a{chr(code)}b" for code in code_points),
    ]
    assert_expression_results(
        spark, text.match_name, {name: reference_normalize(name) for name in names}
    )


def test_inferred_price(spark):
    formats = dict.fromkeys(
        ["1.299,00", "1,299.00", "$ 1.299", "1,299.-", "USD 1299 o 5"], 1299.0
    )
    assert_expression_results(
        spark,
        prices.inferred_price,
        formats | {"1.2.3": 12.3, "0,5": 0.5, ",5": 5.0, "1.2345": 12345.0, "-": None},
    )


def test_implausible_list_price_falls_back_to_price(spark):
    cases = {
        150.0: 150.0,
        90.0: 100.0,
        1e6: 100.0,
        math.inf: 100.0,
        math.nan: 100.0,
        None: 100.0,
    }
    assert_expression_results(
        spark, lambda x: prices.list_price(F.lit(100.0), x), cases
    )


def test_shown_currency(spark):
    assert_expression_results(
        spark,
        prices.shown_currency,
        {"us$ 1": "U$S", "R$ 1": "other", "$U 1": "$", "uyu": "$", "uſd": "none"},
    )


def test_statuses(spark):
    assert_expression_results(
        spark, statuses.failed, {200: False, 301: True, None: True}
    )
    assert_expression_results(
        spark, statuses.retryable, {200: False, 410: False, 404: True, None: True}
    )


def test_times_use_utc_regardless_of_session_time_zone(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    assert_expression_results(
        spark,
        times.utc_day,
        {in_dst_gap: date(2024, 3, 10), before_epoch: date(1969, 12, 31)},
    )
    formatted = {in_dst_gap: "2024-03-10 02:30:00", before_epoch: "1969-12-31 23:59:59"}
    assert_expression_results(spark, times.format_utc, formatted)
    assert_expression_results(
        spark, lambda x: times.time_bucket_index(x, 300), {before_epoch: -1}
    )
    invalid = [
        "02/30/2024 00:00:00",
        "3/10/2024 02:30:00",
        "03/10/2024 02:30:60",
        "01/01/0000 00:00:00",
        None,
    ]
    cases = {"03/10/2024 02:30:00": in_dst_gap, **dict.fromkeys(invalid)}
    assert_expression_results(
        spark, lambda x: times.parse_utc(x, times.CARD_TIME_FORMAT), cases
    )
