"""Column building blocks: JVM-style splitting, strict integers, dates and number text."""

import datetime

from pyspark.sql import functions as F

from tallyworks.functions.formatting import double_text
from tallyworks.functions.timeparse import parse_invoice_ts, utc_day
from tallyworks.functions.tokens import distinct_items, split_tokens


def _split(spark, values, sep=" "):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", split_tokens(F.col("s"), sep).alias("t")).orderBy("i").collect()
    return [r["t"] for r in rows]


def test_split_matches_jvm_string_split(spark):
    # Expected values are what java.lang.String.split(" ") returns for each input.
    got = _split(spark, ["a  b ", " a", "", " ", "a\tb c", "a b  ", "  a"])
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb", "c"], ["a", "b"], ["", "", "a"]]


def test_split_on_semicolon_drops_trailing_empty_fields(spark):
    got = _split(spark, ["1;ab;", "1;;3", ";;", "1;ab;3;;", "x"], ";")
    assert got == [["1", "ab"], ["1", "", "3"], [], ["1", "ab", "3"], ["x"]]


def test_split_null_stays_null(spark):
    assert _split(spark, [None]) == [None]


def test_distinct_items_sorted_and_non_empty(spark):
    df = spark.createDataFrame([("b a  b Milk milk ",), ("",), ("   ",)], "s string")
    got = [r[0] for r in df.select(distinct_items(F.col("s"))).collect()]
    assert got == [["Milk", "a", "b", "milk"], [], []]


def test_invoice_dates(spark):
    cases = {
        "12/1/2023 8:10": datetime.datetime(2023, 12, 1, 8, 10),
        "2/29/2024 23:59": datetime.datetime(2024, 2, 29, 23, 59),
        "02/03/2024 07:05": datetime.datetime(2024, 2, 3, 7, 5),
        "2/30/2024 1:00": None,
        "13/1/2024 1:00": None,
        "1/1/2024 24:00": None,
        "1/1/2024 1:5": None,
        "1/1/2024": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    rows = df.select("d", parse_invoice_ts(F.col("d")).alias("ts")).collect()
    assert {r["d"]: r["ts"] for r in rows} == cases


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT timestamp_micros(1709251200000000 + 3599999999) AS ts")  # 2024-03-01 00:59:59.999999 UTC
        row = df.select(utc_day(F.col("ts")).alias("d")).first()
        assert row["d"] == datetime.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_double_text_is_shortest_round_trip(spark):
    values = [a / b for b in range(1, 60) for a in range(1, b + 1)] + [0.1 + 0.2, 1.0, 0.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", double_text(F.col("v")).alias("s")).collect():
        assert r["s"] == repr(r["v"])
