"""Feed files read line by line, against Python's own CSV reader."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F

from tarmac.operators.harmonize import harmonize_feeds
from tarmac.plans import flights as FL
from tarmac.schemas import LEGACY_SCHEMA, YEARLY_SCHEMA
from tarmac.sources.feeds import read_table
from tarmac.sources.lines import parse_feed_lines, parse_lines


def read(line: str, schema, missing) -> tuple:
    fields = next(csv.reader([line]))[: len(schema)]
    out = []
    for text, field in zip(fields + [""] * (len(schema) - len(fields)), schema.fields):
        kind = field.dataType.simpleString()
        if text in missing:
            out.append(None)
        elif kind == "double":
            out.append(float(text) if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text) else None)
        elif kind == "date":
            try:
                out.append(dt.date.fromisoformat(text) if len(text) == 10 else None)
            except ValueError:
                out.append(None)
        else:
            out.append(text)
    return tuple(out)


def test_flight_table_from_lines_as_delivered(spark, sf0001, odd):
    for tables in (sf0001, odd):
        lines = read_table(spark, tables, "feed_lines").collect()
        feeds = []
        for folder, schema, missing in (("legacy/", LEGACY_SCHEMA, ("",)), ("yearly/", YEARLY_SCHEMA, ("", "NA"))):
            body = [r.line for r in lines if (r.file_name or "").startswith(folder) and (r.line_no or 0) > 1 and (r.line or "").strip()]
            feeds.append(spark.createDataFrame([read(line, schema, missing) for line in body], schema))
        expected = harmonize_feeds(*feeds)
        got = FL.ingest_feed_lines(spark, tables)
        assert got.columns == expected.columns and got.count() > 100
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_damaged_fields_cost_only_themselves(spark):
    # Made-up damage: quotes in odd places, wrong dates and numbers, missing and surplus fields.
    lines = {
        '2013-05-31,"A,B",12': ("2013-05-31", "A,B", 12.0),
        '31.05.2013,"say ""hi""",1e3': (None, 'say "hi"', 1000.0),
        '2013-02-30,"open,7': (None, '"open', 7.0),
        '"2013-05-31",a"b"c,"12.5"': ("2013-05-31", 'a"b"c', 12.5),
        ',"",': (None, None, None),
        "2013-05-31": ("2013-05-31", None, None),
        "2013-05-31,NA, 4 ,surplus,,": ("2013-05-31", None, 4.0),
        "2013-5-31,x,12f": (None, "x", None),
        "2013-05-31,x,NaN": ("2013-05-31", "x", None),
        "," * 30_000: (None, None, None),
        f'2013-05-31,"{"x," * 100_000}",3': ("2013-05-31", "x," * 100_000, 3.0),
        "  \t": None,
        "": None,
    }
    df = spark.createDataFrame([(line,) for line in [*lines, None]], "line string")
    schema = spark.createDataFrame([], "day date, name string, size double").schema
    got = [(r.day and str(r.day), r.name, r["size"]) for r in parse_lines(df, schema, ("", "NA")).collect()]
    assert Counter(got) == Counter(row for row in lines.values() if row)


def test_headers_and_other_files_are_left_out(spark):
    rows = [("legacy/a.csv", 1, "month"), ("legacy/a.csv", 2, "NA,3"), ("legacy/b.csv", 2, "7"), ("yearly/a.csv", 2, "2013-05-31,NA"), ("readme.txt", 2, "x"), (None, 2, "x")]
    legacy, yearly = parse_feed_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert {(r.month, r.dayofmonth) for r in legacy.collect()} == {(None, 3.0), (7.0, None)}
    assert [(str(r.FL_DATE), r.OP_CARRIER) for r in yearly.collect()] == [("2013-05-31", None)]


def test_delivered_years_replace_only_themselves(spark, sf0001):
    first = FL.reload_flight_years(spark, sf0001)
    lines = read_table(spark, sf0001, "feed_lines")
    delivered, expected = Counter(), Counter()
    for year in {r.y for r in lines.selectExpr("regexp_extract(file_name, '^yearly/([0-9]{4})', 1) AS y").distinct().collect()} - {""}:
        new = harmonize_feeds(*parse_feed_lines(lines.where(F.col("file_name").startswith(f"yearly/{year}"))))
        delivered[int(year)] = new.count()
        expected += Counter(map(tuple, new.collect()))
    assert all(delivered.values())
    expected += Counter(map(tuple, FL.load_flights(spark, sf0001).where(F.col("FL_DATE").isNull() | ~F.year("FL_DATE").isin(list(delivered))).collect()))
    again = FL.reload_flight_years(spark, sf0001)
    assert Counter(map(tuple, first.collect())) == expected == Counter(map(tuple, again.collect()))
