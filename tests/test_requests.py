"""Request bodies: parsing with reasons, and the encode/parse round trip."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.operators import requests as R
from tarmac.schemas import SCORING_REQUESTS_SCHEMA


def parse_one(spark, body):
    df = spark.createDataFrame([("r", "d", dt.datetime(2026, 2, 1), body)], SCORING_REQUESTS_SCHEMA)
    return R.parse_requests(df).first()


@pytest.mark.parametrize(
    "feature,error",
    [
        ("QX,731,AAB,CCD,745,100,480,20,7", None),
        ("DL,17,ATL,DEN,905,190,1200,51,9", None),
        (" dl , 17 ,atl,DEN,905,190,1200,51,9", None),
        ("DL,17,ATL,DEN,905,190,1200,51", "field_count"),
        ("DL,17,ATL,DEN,905,190,1200,51,9,", "field_count"),
        ("", "field_count"),
        ("DL,17,ATL,DEN,905,190.0,1200,51,9", "not_integer"),
        ("DL,x914,ATL,DEN,905,190,1200,51,9", "not_integer"),
        ("DL,17,ATL,DEN,905,190,1200,51,99999999999", "not_integer"),
        ("ZZ,17,ATL,DEN,905,190,1200,51,9", None),
    ],
)
def test_feature_field_checks(spark, feature, error):
    row = parse_one(spark, '{"feature": "' + feature + '"}')
    assert row.error == error
    if error is None:
        assert row.WEEK is not None and row.HOUR is not None
    else:
        assert row.OP_CARRIER is None and row.HOUR is None


@pytest.mark.parametrize(
    "body",
    ["not json", '{"features": "DL,17,ATL,DEN,905,190,1200,51,9"}', '{"feature": 5}', "[1, 2]", None, '{"feature": null}'],
)
def test_bad_json(spark, body):
    assert parse_one(spark, body).error == "bad_json"


def test_repeated_members(spark):
    fields = "DL,17,ATL,DEN,905,190,1200,51,9"
    assert parse_one(spark, f'{{"note": 1, "feature": "{fields}", "note": 2}}').error is None
    assert parse_one(spark, f'{{"feature": "AA", "feature": "{fields}"}}').OP_CARRIER == "DL"
    assert parse_one(spark, f'{{"feature": "{fields}", "feature": 5}}').error == "bad_json"


def test_valid_fields_are_typed_and_trimmed(spark):
    row = parse_one(spark, '{"feature": " dl , 17 ,atl,DEN,905,190,1200,51,9", "note": "ünïcödé"}')
    assert (row.OP_CARRIER, row.OP_CARRIER_FL_NUM, row.ORIGIN, row.DEST) == ("dl", 17, "atl", "DEN")
    assert (row.CRS_DEP_TIME, row.CRS_ELAPSED_TIME, row.DISTANCE, row.WEEK, row.HOUR) == (905, 190, 1200, 51, 9)


def test_encode_then_parse_gives_back_the_fields(spark):
    rows = [
        ("DL", 17, "ATL", "DEN", 905, 190.9, 1200.2, 51, 9, 1.0),
        ("A\"B", 1, "X,Y", "Z", 5, 0.0, -3.7, 1, 0, 0.0),  # made-up odd codes: a quote and a comma
    ]
    df = spark.createDataFrame(
        rows,
        "OP_CARRIER string, OP_CARRIER_FL_NUM int, ORIGIN string, DEST string, CRS_DEP_TIME int, "
        "CRS_ELAPSED_TIME double, DISTANCE double, WEEK int, HOUR int, CANCELLED double",
    )
    encoded = R.encode_requests(df).collect()
    assert encoded[0].body == '{"feature": "DL,17,ATL,DEN,905,190,1200,51,9"}'
    assert encoded[0].actual_result == 1
    req = spark.createDataFrame(
        [(str(i), "d", dt.datetime(2026, 2, 1), r.body) for i, r in enumerate(encoded)], SCORING_REQUESTS_SCHEMA
    )
    parsed = sorted(R.parse_requests(req).collect(), key=lambda r: r.request_id)
    assert parsed[0].error is None
    assert (parsed[0].CRS_ELAPSED_TIME, parsed[0].DISTANCE) == (190, 1200)
    assert parsed[1].error == "field_count"  # a comma inside a code cannot round-trip


def test_round_trip_over_the_training_rows(spark, sf0001):
    from pyspark.sql import functions as F

    from tarmac.plans.training import encode_requests, training_rows

    rows = training_rows(spark, sf0001)
    encoded = encode_requests(spark, sf0001).withColumn("request_id", F.monotonically_increasing_id().cast("string"))
    parsed = R.parse_requests(
        encoded.select("request_id", F.lit("d").alias("deployment_crn"), F.current_timestamp().alias("sent_ts"), "body")
    )
    assert parsed.where("error IS NOT NULL").count() == 0
    got = sorted(tuple(r) for r in parsed.drop("request_id", "deployment_crn", "error").collect())
    want = sorted(
        tuple(r)
        for r in rows.select(
            "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME",
            F.col("CRS_ELAPSED_TIME").cast("int"), F.col("DISTANCE").cast("int"), "WEEK", "HOUR",
        ).collect()
    )
    assert got == want
