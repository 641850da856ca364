"""Column expressions on hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions import columns as C


def one_column(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_text_to_int(spark):
    cases = {
        "825": 825, "822.0": 822, " 0930 ": 930, "\t45\n": 45, "-5": -5, "-5.7": -5, "+7": 7,
        ".5": 0, "2400": 2400, "2460": 2460, "1O30": None, "12:15": None, "": None, "1e3": None,
        "99999999999": None, "NaN": None, None: None,
    }
    df = one_column(spark, list(cases), "string").select("v", C.text_to_int("v").alias("i"))
    got = {r.v: r.i for r in df.collect()}
    assert got == cases


def test_text_to_int_in_sql_agrees_with_the_column_form(spark):
    texts = ["930", "930.0", "0930", "0930.0", "930.", "930.00", "930.5", "-5", "-5.0", "-0", "-0.0", "+7.0", ".0", ".5", "-.5", ".", "", " 930", "930 ",
             "930.0 ", "9.3.0", "930.0.0", "\x00930", "2147483647.0", "2147483648", "-2147483648.0", "1e3", "1O30", "NaN", "٣", None]
    df = one_column(spark, texts, "string").select("v", C.text_to_int("v").alias("by_column"), F.expr(C.text_to_int_sql("v")).alias("by_sql"))
    assert [r for r in df.collect() if r.by_column != r.by_sql] == []


def test_plain_numbers_need_no_pattern(spark, monkeypatch):
    monkeypatch.setattr(C, "DECIMAL_PATTERN", "matches nothing")
    df = one_column(spark, ["930", "1455.0", "-5", " 7"], "string").select(F.expr(C.text_to_int_sql("v")).alias("i"))
    assert [r.i for r in df.collect()] == [930, 1455, -5, None]


def test_double_to_int(spark):
    cases = [(1124.0, 1124), (2400.0, 2400), (-5.7, -5), (float("nan"), None), (1e12, None), (None, None)]
    df = one_column(spark, [c[0] for c in cases], "double").select(C.double_to_int("v").alias("i"))
    assert [r.i for r in df.collect()] == [c[1] for c in cases]


@pytest.mark.parametrize(
    "hhmm,hour", [(1630, 16), (930, 9), (45, 0), (5, 0), (2400, 24), (0, 0), (-5, 0), (None, None)]
)
def test_hour_of_clock(spark, hhmm, hour):
    df = one_column(spark, [hhmm], "int").select(C.hour_of_clock("v").alias("h"))
    assert df.first().h == hour


@pytest.mark.parametrize(
    "text,hour", [("1630", 16), ("930", 9), ("45", 4), ("5", 5), ("2400", 24), ("1124.0", 1), ("45.0", 45), (None, None)]
)
def test_legacy_hour_keeps_the_older_rule(spark, text, hour):
    df = one_column(spark, [text], "string").select(C.legacy_hour("v").alias("h"))
    assert df.first().h == hour


def test_date_from_parts(spark):
    df = spark.createDataFrame(
        [(2003.0, 12.0, 8.0), (2021.0, 2.0, 30.0), (None, 1.0, 1.0), (2004.0, 2.0, 29.0)], "y double, m double, d double"
    )
    got = [r.x for r in df.select(C.date_from_parts("y", "m", "d").alias("x")).collect()]
    assert got == [dt.date(2003, 12, 8), None, None, dt.date(2004, 2, 29)]


def test_iso_week_and_year(spark):
    df = spark.createDataFrame([(dt.date(2010, 1, 1),), (dt.date(2018, 12, 31),)], "d date")
    got = df.select(C.iso_week("d").alias("w"), C.calendar_year("d").alias("y")).collect()
    assert [(r.w, r.y) for r in got] == [(53, 2010), (1, 2018)]


def test_routes(spark):
    df = spark.createDataFrame([("BOS", "DCA"), ("DCA", "BOS"), ("ORD", None), ("aaa", "AAA")], "o string, d string")
    got = df.select(C.undirected_route("o", "d").alias("u"), C.directed_route("o", "d").alias("r")).collect()
    assert [r.u for r in got] == ["BOS<>DCA", "BOS<>DCA", None, "AAA<>aaa"]
    assert [r.r for r in got] == ["BOSDCA", "DCABOS", None, "aaaAAA"]


def test_percent_of(spark):
    df = spark.createDataFrame([(1, 3), (0, 5), (2, 0)], "p long, t long")
    got = [r.x for r in df.select(C.percent_of("p", "t").alias("x")).collect()]
    assert got == [1 / 3 * 100, 0.0, None]


def test_utc_keys_ignore_session_time_zone(spark):
    ts = dt.datetime(2026, 2, 1, 23, 30, 0)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(C.utc_date("t").alias("d"), C.epoch_millis("t").alias("ms")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2026, 2, 1)
    assert row.ms == int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert df.select(C.utc_hour_start(F.col("t")).alias("h")).first().h == dt.datetime(2026, 2, 1, 23, 0)
