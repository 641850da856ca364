"""CSV feeds, catalog tables and sinks."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from tarmac.operators.sampling import sample_fraction
from tarmac.plans import flights as FL
from tarmac.sources import catalog
from tarmac.sources.feeds import csv_scan_inferred, csv_scan_yearly, read_legacy_feed, read_yearly_feed


def test_csv_feeds_ingest_to_the_same_flight_table(spark, sf0001, scratch_dir):
    legacy_csv, yearly_csv = os.path.join(scratch_dir, "legacy"), os.path.join(scratch_dir, "yearly")
    read_legacy_feed(spark, sf0001).write.csv(legacy_csv, header=True)
    read_yearly_feed(spark, sf0001).write.csv(yearly_csv, header=True, nullValue="NA")
    table = FL.ingest_flight_feeds_from_csv(
        spark, legacy_csv, yearly_csv, "flights_from_csv", os.path.join(scratch_dir, "table")
    )
    # CSV does not tell an empty text from a missing one: empty codes read back as null.
    expected = FL.load_flights(spark, sf0001).withColumn(
        "CANCELLATION_CODE", F.when(F.col("CANCELLATION_CODE") != "", F.col("CANCELLATION_CODE"))
    )
    assert table.schema == expected.schema or [f.name for f in table.schema] == expected.columns
    assert Counter(map(tuple, table.collect())) == Counter(map(tuple, expected.collect()))


def test_yearly_csv_reads_na_as_null_and_keeps_every_row(spark, scratch_dir):
    path = os.path.join(scratch_dir, "y.csv")
    header = (
        "FL_DATE,OP_CARRIER,OP_CARRIER_FL_NUM,ORIGIN,DEST,CRS_DEP_TIME,DEP_TIME,DEP_DELAY,TAXI_OUT,WHEELS_OFF,"
        "WHEELS_ON,TAXI_IN,CRS_ARR_TIME,ARR_TIME,ARR_DELAY,CANCELLED,CANCELLATION_CODE,DIVERTED,CRS_ELAPSED_TIME,"
        "ACTUAL_ELAPSED_TIME,AIR_TIME,DISTANCE,CARRIER_DELAY,WEATHER_DELAY,NAS_DELAY,SECURITY_DELAY,"
        "LATE_AIRCRAFT_DELAY,Unnamed: 27"
    )
    # Made-up flights.
    rows = [
        "2013-05-17,QX,731,AAB,CCD,745,751.0,6.0,11.0,802.0,914.0,5.0,925,919.0,-6.0,0.0,,0.0,100.0,88.0,72.0,480.0,,,,,,",
        "2013-05-18,QX,NA,CCD,AAB,1955,NA,NA,NA,NA,NA,NA,2140,NA,NA,1.0,B,0.0,105.0,NA,NA,480.0,,,,,,",
    ]
    with open(path, "w") as fh:
        fh.write("\n".join([header, *rows]) + "\n")
    raw = csv_scan_yearly(spark, path)
    got = raw.collect()
    assert len(got) == 2
    assert got[1].OP_CARRIER_FL_NUM is None and got[1].DEP_TIME is None and got[1].CANCELLATION_CODE == "B"
    assert got[0].DEP_TIME == "751.0" and got[0].UNNAMED_27 is None


def test_table_is_created_only_when_absent(spark, sf0001, scratch_dir):
    location = os.path.join(scratch_dir, "t")
    df = FL.load_flights(spark, sf0001)
    first = catalog.table_create_if_absent(spark, df, "flights_once", location).count()
    second = catalog.table_create_if_absent(spark, df.limit(3), "flights_once", location).count()
    assert first == second == df.count()
    names = {r.tableName for r in catalog.catalog_list(spark).collect()}
    assert "flights_once" in names
    described = {r.col_name for r in catalog.table_describe(spark, "flights_once").collect()}
    assert "OP_CARRIER" in described


def test_partitioned_flight_table_reads_back_whole(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "by_year")
    counts = FL.partition_flight_table_by_year(spark, sf0001, out)
    stored = spark.read.parquet(out).drop("year")
    flights = FL.load_flights(spark, sf0001)
    assert sum(r.n_rows for r in counts.collect()) == flights.count()
    assert Counter(map(tuple, stored.select(*flights.columns).collect())) == Counter(map(tuple, flights.collect()))
    one_year = FL.read_partitioned_flights(spark, out, [2015])
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2015" in plan
    assert one_year.count() == flights.where("year(FL_DATE) = 2015").count()


def test_exports_and_scans_read_back(spark, sf0001, scratch_dir):
    flights = FL.load_flights(spark, sf0001).select("OP_CARRIER", "DISTANCE").where("OP_CARRIER IS NOT NULL AND DISTANCE IS NOT NULL")
    expected = Counter(map(tuple, flights.collect()))
    catalog.csv_sink(flights, f"{scratch_dir}/csv", single_file=True)
    inferred = csv_scan_inferred(spark, f"{scratch_dir}/csv")
    assert dict(inferred.dtypes)["DISTANCE"] in ("double", "int") and Counter(map(tuple, inferred.collect())) == expected
    catalog.table_create_if_absent(spark, flights, "flights_scanned", f"{scratch_dir}/table")
    cached = catalog.cached_scan(catalog.table_scan(spark, "flights_scanned"), ["OP_CARRIER"])
    assert cached.is_cached and cached.columns == ["OP_CARRIER"] and cached.count() == expected.total()
    cached.unpersist()
    assert catalog.table_scan(spark, "flights_scanned", ["DISTANCE"]).columns == ["DISTANCE"]
    some = sample_fraction(spark.range(20_000), 0.1, 7, key="id")
    assert abs(some.count() - 2000) < 200 and Counter(some.collect()) == Counter(sample_fraction(spark.range(20_000).repartition(3), 0.1, 7, key="id").collect())
