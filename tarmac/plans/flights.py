"""Flight-table jobs: ingest, quality reports and cancellation-rate reports.

Each job takes the folder that holds the raw tables (``<name>.parquet``) and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over views named after the raw tables; the tests compare both.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import harmonize, history, profiling, rates
from tarmac.session import files_tag, input_tag, list_children, run_id, shared_dir
from tarmac.sources.catalog import schema_report, table_create_if_absent
from tarmac.sources.feeds import read_legacy_feed, read_table, read_yearly_feed
from tarmac.sources.lines import parse_feed_lines, parse_yearly_files
from tarmac.streaming.store import BatchTable

# ---------------------------------------------------------------------------
# Reference SQL for the flight table (DuckDB dialect).
# ---------------------------------------------------------------------------


def _text_int_sql(col: str) -> str:
    s = f"regexp_replace(CAST({col} AS VARCHAR), '^\\s+|\\s+$', '', 'g')"
    whole = f"regexp_extract({s}, '^([+-]?[0-9]*)', 1)"
    return (
        f"CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN "
        f"CASE WHEN {whole} IN ('', '+', '-') THEN 0 ELSE TRY_CAST({whole} AS INTEGER) END END"
    )


def _double_int_sql(col: str) -> str:
    return f"TRY_CAST(trunc({col}) AS INTEGER)"


_LEGACY_DATE_SQL = (
    "TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(trunc(year) AS INTEGER), "
    "TRY_CAST(trunc(month) AS INTEGER), TRY_CAST(trunc(dayofmonth) AS INTEGER)) AS DATE)"
)

LEGACY_FLIGHTS_SQL = f"""
SELECT {_LEGACY_DATE_SQL} AS FL_DATE,
       {_double_int_sql('deptime')} AS DEP_TIME,
       {_double_int_sql('crsdeptime')} AS CRS_DEP_TIME,
       {_double_int_sql('arrtime')} AS ARR_TIME,
       {_double_int_sql('crsarrtime')} AS CRS_ARR_TIME,
       uniquecarrier AS OP_CARRIER,
       {_double_int_sql('flightnum')} AS OP_CARRIER_FL_NUM,
       actualelapsedtime AS ACTUAL_ELAPSED_TIME, crselapsedtime AS CRS_ELAPSED_TIME,
       airtime AS AIR_TIME, arrdelay AS ARR_DELAY, depdelay AS DEP_DELAY,
       origin AS ORIGIN, dest AS DEST, distance AS DISTANCE, taxiin AS TAXI_IN,
       taxiout AS TAXI_OUT, cancelled AS CANCELLED, cancellationcode AS CANCELLATION_CODE,
       diverted AS DIVERTED, carrierdelay AS CARRIER_DELAY, weatherdelay AS WEATHER_DELAY,
       nasdelay AS NAS_DELAY, securitydelay AS SECURITY_DELAY,
       lateaircraftdelay AS LATE_AIRCRAFT_DELAY
FROM legacy_feed
"""

YEARLY_FLIGHTS_SQL = f"""
SELECT FL_DATE,
       {_text_int_sql('DEP_TIME')} AS DEP_TIME,
       {_text_int_sql('CRS_DEP_TIME')} AS CRS_DEP_TIME,
       {_text_int_sql('ARR_TIME')} AS ARR_TIME,
       {_text_int_sql('CRS_ARR_TIME')} AS CRS_ARR_TIME,
       OP_CARRIER,
       {_text_int_sql('OP_CARRIER_FL_NUM')} AS OP_CARRIER_FL_NUM,
       ACTUAL_ELAPSED_TIME, CRS_ELAPSED_TIME, AIR_TIME, ARR_DELAY, DEP_DELAY, ORIGIN, DEST,
       DISTANCE, TAXI_IN, TAXI_OUT, CANCELLED, CANCELLATION_CODE, DIVERTED, CARRIER_DELAY,
       WEATHER_DELAY, NAS_DELAY, SECURITY_DELAY, LATE_AIRCRAFT_DELAY
FROM yearly_feed
"""

FLIGHTS_SQL = LEGACY_FLIGHTS_SQL + "UNION ALL" + YEARLY_FLIGHTS_SQL

_WITH_FLIGHTS = f"WITH flights AS ({FLIGHTS_SQL})\n"

INGEST_FLIGHT_FEEDS_SQL = _WITH_FLIGHTS + "SELECT * FROM flights"


def _rate_sql(key_expr: str, key_name: str, where_key: bool = True, keep_zero: bool = False) -> str:
    conds = []
    if not keep_zero:
        conds.append("count_cancelled > 0")
    if where_key:
        conds.append(f"{key_name} IS NOT NULL")
    where = ("WHERE " + " AND ".join(conds)) if conds else ""
    return (
        _WITH_FLIGHTS
        + f"""SELECT {key_name}, count_total, count_cancelled,
       count_cancelled::DOUBLE / count_total * 100 AS cancelled_percent
FROM (SELECT {key_expr} AS {key_name}, count(*)::BIGINT AS count_total,
             count_if(CANCELLED = 1)::BIGINT AS count_cancelled
      FROM flights GROUP BY ALL) g
{where}"""
    )


RATE_BY_CARRIER_SQL = _rate_sql("OP_CARRIER", "OP_CARRIER")
RATE_BY_CARRIER_ALL_GROUPS_SQL = _rate_sql("OP_CARRIER", "OP_CARRIER", where_key=False, keep_zero=True)
RATE_BY_YEAR_SQL = _rate_sql("CAST(year(FL_DATE) AS INTEGER)", "year")
RATE_BY_WEEK_SQL = _rate_sql("CAST(weekofyear(FL_DATE) AS INTEGER)", "week")
_ROUTE_SQL = "CASE WHEN ORIGIN IS NOT NULL AND DEST IS NOT NULL THEN least(ORIGIN, DEST) || '<>' || greatest(ORIGIN, DEST) END"
RATE_BY_ROUTE_SQL = _rate_sql(_ROUTE_SQL, "route", where_key=False)
TOP_ROUTES_BY_CANCEL_RATE_SQL = (
    f"SELECT * FROM ({RATE_BY_ROUTE_SQL}) r "
    "ORDER BY cancelled_percent DESC, count_total DESC, route ASC NULLS LAST LIMIT 10"
)
RATE_BY_ORIGIN_AIRPORT_SQL = _rate_sql("ORIGIN", "ORIGIN")
RATE_BY_DEPARTURE_HOUR_SQL = _rate_sql("CAST(trunc(CRS_DEP_TIME / 100) AS INTEGER)", "hour")
HUB_SHARE_BY_YEAR_SQL = (
    _WITH_FLIGHTS
    + """, dated AS (SELECT CAST(year(FL_DATE) AS INTEGER) AS year, ORIGIN, DEST, CANCELLED FROM flights WHERE FL_DATE IS NOT NULL),
touched AS (
    SELECT year, ORIGIN AS airport FROM dated WHERE ORIGIN IS NOT NULL
    UNION ALL
    SELECT year, DEST FROM dated WHERE DEST IS NOT NULL AND DEST IS DISTINCT FROM ORIGIN),
hubs AS (
    SELECT year, airport AS hub FROM touched GROUP BY year, airport
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, airport) = 1),
marked AS (
    SELECT year, hub, coalesce(ORIGIN = hub, false) OR coalesce(DEST = hub, false) AS at_hub, coalesce(CANCELLED = 1, false) AS gone
    FROM dated JOIN hubs USING (year))
SELECT year, hub, count(*)::BIGINT AS count_total, count_if(at_hub)::BIGINT AS count_hub,
       count_if(at_hub)::DOUBLE / count(*) * 100 AS hub_percent,
       count_if(at_hub AND gone)::DOUBLE / count_if(at_hub) * 100 AS hub_cancelled_percent,
       count_if(NOT at_hub AND gone)::DOUBLE / nullif(count_if(NOT at_hub), 0) * 100 AS rest_cancelled_percent
FROM marked GROUP BY year, hub"""
)
RATE_BY_CARRIER_YEAR_SQL = (
    _WITH_FLIGHTS
    + """SELECT OP_CARRIER, year, count_total, count_cancelled,
       count_cancelled::DOUBLE / count_total * 100 AS cancelled_percent
FROM (SELECT OP_CARRIER, CAST(year(FL_DATE) AS INTEGER) AS year, count(*)::BIGINT AS count_total,
             count_if(CANCELLED = 1)::BIGINT AS count_cancelled
      FROM flights GROUP BY ALL) g
WHERE count_cancelled > 0 AND OP_CARRIER IS NOT NULL AND year IS NOT NULL"""
)
CANCELLED_BY_DIRECTED_ROUTE_SQL = (
    _WITH_FLIGHTS
    + """SELECT ORIGIN || DEST AS route, count(*)::BIGINT AS count_cancelled
FROM flights WHERE CANCELLED = 1 GROUP BY ALL"""
)

_CANONICAL = [
    "FL_DATE", "DEP_TIME", "CRS_DEP_TIME", "ARR_TIME", "CRS_ARR_TIME", "OP_CARRIER",
    "OP_CARRIER_FL_NUM", "ACTUAL_ELAPSED_TIME", "CRS_ELAPSED_TIME", "AIR_TIME", "ARR_DELAY",
    "DEP_DELAY", "ORIGIN", "DEST", "DISTANCE", "TAXI_IN", "TAXI_OUT", "CANCELLED",
    "CANCELLATION_CODE", "DIVERTED", "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY",
    "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
]
NULL_PROFILE_CANCELLED_SQL = (
    _WITH_FLIGHTS
    + "SELECT "
    + ", ".join(f"count_if({c} IS NULL)::BIGINT AS {c}" for c in _CANONICAL)
    + " FROM flights WHERE CANCELLED = 1"
)
COLUMNS_WITH_NULLS_SQL = (
    f"SELECT column_name, null_count FROM (UNPIVOT ({NULL_PROFILE_CANCELLED_SQL}) "
    "ON COLUMNS(*) INTO NAME column_name VALUE null_count) WHERE null_count > 0"
)
CANCELLATION_CODE_BY_CARRIER_SQL = (
    _WITH_FLIGHTS
    + """SELECT OP_CARRIER, CANCELLATION_CODE, n, n::DOUBLE / sum(n) OVER (PARTITION BY OP_CARRIER) AS share
FROM (SELECT OP_CARRIER, CANCELLATION_CODE, count(*)::BIGINT AS n
      FROM flights WHERE CANCELLED = 1 GROUP BY ALL) g"""
)
DELAY_CAUSE_MINUTES_BY_YEAR_SQL = (
    _WITH_FLIGHTS
    + """SELECT CAST(year(FL_DATE) AS INTEGER) AS year,
       coalesce(sum(CARRIER_DELAY), 0)::DOUBLE AS carrier_min,
       coalesce(sum(WEATHER_DELAY), 0)::DOUBLE AS weather_min,
       coalesce(sum(NAS_DELAY), 0)::DOUBLE AS nas_min,
       coalesce(sum(SECURITY_DELAY), 0)::DOUBLE AS security_min,
       coalesce(sum(LATE_AIRCRAFT_DELAY), 0)::DOUBLE AS late_aircraft_min,
       count_if(ARR_DELAY >= 15)::BIGINT AS n_delayed
FROM flights WHERE CANCELLED = 0 AND FL_DATE IS NOT NULL GROUP BY 1"""
)

_YEARLY_RAW = [
    "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME", "DEP_TIME",
    "DEP_DELAY", "TAXI_OUT", "WHEELS_OFF", "WHEELS_ON", "TAXI_IN", "CRS_ARR_TIME", "ARR_TIME",
    "ARR_DELAY", "CANCELLED", "CANCELLATION_CODE", "DIVERTED", "CRS_ELAPSED_TIME",
    "ACTUAL_ELAPSED_TIME", "AIR_TIME", "DISTANCE", "CARRIER_DELAY", "WEATHER_DELAY",
    "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY", "UNNAMED_27",
]
_LEGACY_RAW = [
    "month", "dayofmonth", "dayofweek", "deptime", "crsdeptime", "arrtime", "crsarrtime",
    "uniquecarrier", "flightnum", "tailnum", "actualelapsedtime", "crselapsedtime", "airtime",
    "arrdelay", "depdelay", "origin", "dest", "distance", "taxiin", "taxiout", "cancelled",
    "cancellationcode", "diverted", "carrierdelay", "weatherdelay", "nasdelay", "securitydelay",
    "lateaircraftdelay", "year",
]
DUPLICATE_FLIGHT_ROWS_SQL = f"""
SELECT 'yearly' AS feed, CAST(year(FL_DATE) AS INTEGER) AS year, count(*)::BIGINT AS dup_groups,
       sum(members - 1)::BIGINT AS extra_rows
FROM (SELECT FL_DATE, count(*) AS members FROM yearly_feed
      GROUP BY {', '.join(_YEARLY_RAW)} HAVING count(*) > 1) g GROUP BY 2
UNION ALL
SELECT 'legacy', TRY_CAST(trunc(year) AS INTEGER), count(*)::BIGINT, sum(members - 1)::BIGINT
FROM (SELECT year, count(*) AS members FROM legacy_feed
      GROUP BY {', '.join(_LEGACY_RAW)} HAVING count(*) > 1) g GROUP BY 2
"""
FLIGHT_VOLUME_BY_FEED_YEAR_SQL = """
SELECT 'yearly' AS feed, CAST(year(FL_DATE) AS INTEGER) AS year, count(*)::BIGINT AS n_rows,
       count_if(CANCELLED = 1)::BIGINT AS n_cancelled, count_if(CANCELLED IS NULL)::BIGINT AS n_null_label
FROM yearly_feed GROUP BY 2
UNION ALL
SELECT 'legacy', TRY_CAST(trunc(year) AS INTEGER), count(*)::BIGINT,
       count_if(cancelled = 1)::BIGINT, count_if(cancelled IS NULL)::BIGINT
FROM legacy_feed GROUP BY 2
"""
_NUMBER = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$'"
FEED_PARSE_FAILURES_SQL = (
    "SELECT 'yearly' AS feed, col AS column, raw_value, count(*)::BIGINT AS n_rows FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS col, {c} AS raw_value FROM yearly_feed WHERE {c} IS NOT NULL AND NOT "
        f"regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), {_NUMBER})"
        for c in ["CRS_DEP_TIME", "DEP_TIME", "ARR_TIME", "CRS_ARR_TIME", "OP_CARRIER_FL_NUM"]
    )
    + ") y GROUP BY ALL UNION ALL "
    + "SELECT 'legacy', 'FL_DATE', printf('%d-%d-%d', TRY_CAST(trunc(year) AS INTEGER), "
    "TRY_CAST(trunc(month) AS INTEGER), TRY_CAST(trunc(dayofmonth) AS INTEGER)), count(*)::BIGINT "
    "FROM legacy_feed WHERE year IS NOT NULL AND month IS NOT NULL AND dayofmonth IS NOT NULL "
    f"AND {_LEGACY_DATE_SQL} IS NULL GROUP BY ALL"
)
PARTITION_FLIGHT_TABLE_BY_YEAR_SQL = (
    _WITH_FLIGHTS + "SELECT CAST(year(FL_DATE) AS INTEGER) AS year, count(*)::BIGINT AS n_rows FROM flights GROUP BY 1"
)

FLIGHT_HISTORY_FEATURES_SQL = (
    _WITH_FLIGHTS
    + f""", keyed AS (SELECT *, {_ROUTE_SQL} AS route FROM flights)
"""
    + "".join(
        f""", {name} AS (SELECT d.FL_DATE, d.k, count_if(h.CANCELLED IS NOT DISTINCT FROM 1)::DOUBLE / count(*) AS rate
  FROM (SELECT DISTINCT FL_DATE, {key} AS k FROM keyed) d
  JOIN keyed h ON h.{key} = d.k AND h.FL_DATE >= d.FL_DATE - 28 AND h.FL_DATE < d.FL_DATE GROUP BY 1, 2)
"""
        for name, key in (("carriers", "OP_CARRIER"), ("origins", "ORIGIN"), ("routes", "route"))
    )
    + """SELECT f.FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME, CRS_ARR_TIME, CANCELLED, CRS_ELAPSED_TIME, DISTANCE,
       CAST(trunc(CRS_DEP_TIME / 100) AS INTEGER) AS HOUR, CAST(weekofyear(f.FL_DATE) AS INTEGER) AS WEEK,
       c.rate AS carrier_rate, o.rate AS origin_rate, r.rate AS route_rate
FROM keyed f LEFT JOIN carriers c ON c.FL_DATE = f.FL_DATE AND c.k = OP_CARRIER
LEFT JOIN origins o ON o.FL_DATE = f.FL_DATE AND o.k = ORIGIN LEFT JOIN routes r ON r.FL_DATE = f.FL_DATE AND r.k = route"""
)
_REPORTS = {
    "carrier": (RATE_BY_CARRIER_SQL, "OP_CARRIER"), "year": (RATE_BY_YEAR_SQL, "year"),
    "week": (RATE_BY_WEEK_SQL, "week"), "route": (RATE_BY_ROUTE_SQL, "route"),
}
CANCELLATION_REPORT_SET_SQL = " UNION ALL ".join(
    [
        f"SELECT '{name}' AS report, CAST({key} AS VARCHAR) AS item, count_total, count_cancelled, cancelled_percent FROM ({sql}) AS {name}s"
        for name, (sql, key) in _REPORTS.items()
    ]
    + [
        f"SELECT 'direction', route, NULL, count_cancelled, NULL FROM ({CANCELLED_BY_DIRECTED_ROUTE_SQL}) AS directions",
        f"SELECT 'null_column', column_name, NULL, null_count, NULL FROM ({COLUMNS_WITH_NULLS_SQL}) AS null_columns",
    ]
)

# ---------------------------------------------------------------------------
# Jobs.
# ---------------------------------------------------------------------------


def load_flights(spark: SparkSession, tables_dir: str, with_row_key: bool = False) -> DataFrame:
    """The flight table derived from both raw feeds (lazy; no data is written)."""
    from tarmac.sources.feeds import ROW_KEY

    carry = (ROW_KEY,) if with_row_key else ()
    return harmonize.harmonize_feeds(
        read_legacy_feed(spark, tables_dir, with_row_key),
        read_yearly_feed(spark, tables_dir, with_row_key),
        carry,
    )


def feeds_tag(spark: SparkSession, tables_dir: str) -> str:
    """Changes with the feeds' files, so that tables and models of earlier feeds are not taken for current ones."""
    return files_tag(spark, f"{tables_dir}/yearly_feed.parquet", f"{tables_dir}/legacy_feed.parquet")


def flight_table_name(tables_dir: str) -> str:
    return f"flights_{input_tag(tables_dir)}"


def ingest_flight_feeds(
    spark: SparkSession, tables_dir: str, name: str | None = None, location: str | None = None
) -> DataFrame:
    """Merges both feeds into the Parquet flight table, creating it only if absent.

    The table goes to ``location`` (default: under the shared folder). An existing
    table of that name is left untouched. Returns the stored table; its schema is
    available from ``flight_table_schema``.
    """
    name = name or flight_table_name(tables_dir)
    location = location or shared_dir(spark, "tables", name)
    return table_create_if_absent(spark, load_flights(spark, tables_dir), name, location)


def ingest_flight_feeds_from_csv(
    spark: SparkSession, legacy_dir: str, yearly_dir: str, name: str, location: str
) -> DataFrame:
    """The same ingest for feeds delivered as CSV folders: the legacy folder under its
    declared 29-column schema, the yearly folder with ``NA`` as null and the trailing
    unnamed field declared."""
    from tarmac.sources.feeds import csv_scan_legacy, csv_scan_yearly

    flights = harmonize.harmonize_feeds(csv_scan_legacy(spark, legacy_dir), csv_scan_yearly(spark, yearly_dir))
    return table_create_if_absent(spark, flights, name, location)


def ingest_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flight table from both feeds' files as delivered, held line by line in ``feed_lines``.

    The table is created only if these lines have not been ingested yet.
    """
    name = f"flights_from_lines_{input_tag(tables_dir)}_{files_tag(spark, f'{tables_dir}/feed_lines.parquet')}"
    flights = harmonize.harmonize_feeds(*parse_feed_lines(read_table(spark, tables_dir, "feed_lines")))
    return table_create_if_absent(spark, flights, name, shared_dir(spark, "tables", name))


def reload_flight_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the years of the stored flight table that new yearly files bring, and returns the whole table.

    Every delivery is stored beside what was there, and of each year the newest delivery counts.
    So other years are neither read nor written, a result taken earlier stays readable, and
    loading a delivery again leaves the table's content as it is.
    """
    name = f"flights_by_delivery_{input_tag(tables_dir)}_{feeds_tag(spark, tables_dir)}"
    flights = load_flights(spark, tables_dir).withColumn("year", F.year("FL_DATE"))
    table = BatchTable(spark, shared_dir(spark, "tables", name), flights.schema, ["year"])
    table.add(0, flights)
    delivered = harmonize.harmonize_yearly(parse_yearly_files(read_table(spark, tables_dir, "feed_lines")), carry=("year",))
    table.add(table.next_batch(), delivered.repartition("year", F.pmod(F.hash("ORIGIN", "FL_DATE"), F.lit(8))))
    return newest_years(table).drop("year")


def newest_years(table: BatchTable) -> DataFrame:
    """Of each year, the rows of the last batch that has any; rows without a year all stay."""
    parts, replaced = [], set()
    for span in reversed(table.spans()):
        parts.append(table.read(only=span.last).where(F.col("year").isNull() | ~F.col("year").isin(sorted(replaced))))
        folders = list_children(table.spark, f"{table.path}/{span.folder}")
        replaced |= {int(f[5:]) for f in folders if re.fullmatch("year=-?[0-9]+", f)}
    return reduce(DataFrame.unionByName, parts)


def flight_history_features(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    return history.flight_history_features(load_flights(spark, tables_dir), days)


def cancellation_report_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cancellation reports from one pass over the stored flight table, which is built first if absent.

    Every run writes its reports to a folder of its own, one part per report, and returns them.
    """
    reports = rates.report_set(ingest_flight_feeds(spark, tables_dir))
    path = shared_dir(spark, "reports", f"cancellations_{input_tag(tables_dir)}", run_id())
    reports.write.partitionBy("report").parquet(path)
    return spark.read.schema(reports.schema).parquet(path).select(reports.columns)


def flight_table_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names, types and nullability of the written flight table."""
    return schema_report(ingest_flight_feeds(spark, tables_dir))


def rate_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_carrier(load_flights(spark, tables_dir))


def rate_by_carrier_all_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_carrier(load_flights(spark, tables_dir), keep_zero=True, keep_null_keys=True)


def rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_year(load_flights(spark, tables_dir))


def rate_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_week(load_flights(spark, tables_dir))


def rate_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_route(load_flights(spark, tables_dir))


def top_routes_by_cancel_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.top_routes_by_cancel_rate(load_flights(spark, tables_dir))


def cancelled_by_directed_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.cancelled_by_directed_route(load_flights(spark, tables_dir))


def rate_by_origin_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_origin_airport(load_flights(spark, tables_dir))


def rate_by_carrier_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_carrier_year(load_flights(spark, tables_dir))


def hub_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.hub_share_by_year(load_flights(spark, tables_dir))


def rate_by_departure_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_departure_hour(load_flights(spark, tables_dir))


def null_profile_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_profile_cancelled(load_flights(spark, tables_dir))


def columns_with_nulls(spark: SparkSession, tables_dir: str, threshold: int = 0) -> DataFrame:
    return profiling.columns_with_nulls(profiling.null_profile_cancelled(load_flights(spark, tables_dir)), threshold)


def approx_distinct_routes_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_routes_by_carrier(load_flights(spark, tables_dir))


def arrival_delay_quantiles_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.arrival_delay_quantiles_by_carrier(load_flights(spark, tables_dir))


def cancellation_code_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.cancellation_code_by_carrier(load_flights(spark, tables_dir))


def delay_cause_minutes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.delay_cause_minutes_by_year(load_flights(spark, tables_dir))


def duplicate_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harmonize.duplicate_groups(read_yearly_feed(spark, tables_dir), harmonize.FEED_YEARLY).unionByName(
        harmonize.duplicate_groups(read_legacy_feed(spark, tables_dir), harmonize.FEED_LEGACY)
    )


def flight_volume_by_feed_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harmonize.volume_by_feed_year(read_yearly_feed(spark, tables_dir), harmonize.FEED_YEARLY).unionByName(
        harmonize.volume_by_feed_year(read_legacy_feed(spark, tables_dir), harmonize.FEED_LEGACY)
    )


def feed_parse_failures(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Writes every raw value that fails conversion, with its reason and raw row, to a
    quarantine folder (replacing earlier output), and returns counts per value."""
    quarantine_dir = quarantine_dir or shared_dir(spark, "quarantine", f"feeds_{input_tag(tables_dir)}", run_id())
    failures = harmonize.parse_failures(read_yearly_feed(spark, tables_dir), read_legacy_feed(spark, tables_dir))
    failures.write.partitionBy("feed").parquet(quarantine_dir)
    stored = spark.read.schema(failures.schema).parquet(quarantine_dir)
    return harmonize.summarize_parse_failures(stored).select("feed", "column", "raw_value", "n_rows")


def partition_flight_table_by_year(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the flight table partitioned by calendar year (null dates in their own
    partition), by default to a new folder, and returns the rows per partition.

    Rows are range-partitioned on (year, date, origin) before the write, so each
    task holds a contiguous slice and writes into one or two year folders, and a
    year holding a large share of the rows is still split over many tasks. The
    counts come from the written folder, whose year partitions Spark can prune.
    """
    out_dir = out_dir or shared_dir(spark, "tables", f"flights_by_year_{input_tag(tables_dir)}", run_id())
    flights = load_flights(spark, tables_dir).withColumn("year", F.year("FL_DATE"))
    flights.repartitionByRange("year", "FL_DATE", "ORIGIN").write.partitionBy("year").parquet(out_dir)
    stored = spark.read.schema(flights.schema).parquet(out_dir)
    return stored.groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("n_rows"))


def read_partitioned_flights(spark: SparkSession, path: str, years: list[int] | None = None) -> DataFrame:
    """Reads a year-partitioned flight folder; a year filter prunes whole partitions."""
    df = spark.read.parquet(path)
    if years is not None:
        df = df.where(F.col("year").isin(years))
    return df
