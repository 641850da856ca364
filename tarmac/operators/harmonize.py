"""Merging the two flight feeds into one flight table, and ingest quality reports.

Both feeds become the 25 canonical columns with the same types before the union,
so the union never widens a column to text. Each feed is one projection over its
scan; the union adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    calendar_year,
    date_from_parts,
    date_from_parts_sql,
    double_to_int,
    double_to_int_sql,
    strip_whitespace,
    text_to_int_sql,
)
from tarmac.schemas import FLIGHT_COLUMNS, FLIGHT_SCHEMA, INT_COLUMNS, LEGACY_TO_CANONICAL, LABEL

FEED_YEARLY = "yearly"
FEED_LEGACY = "legacy"


def _carry(df: DataFrame, carry: tuple[str, ...]) -> list[str]:
    return [f"`{c}`" for c in carry if c in df.columns]


def harmonize_yearly(yearly: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Yearly-layout rows as flight-table rows.

    Clock readings and the flight number go from text to int (see ``text_to_int``);
    ``WHEELS_OFF``, ``WHEELS_ON`` and the unnamed trailing field are dropped.
    """
    types = {f.name: f.dataType.simpleString() for f in FLIGHT_SCHEMA.fields}
    cols = [
        f"{text_to_int_sql(name)} AS {name}" if name in INT_COLUMNS else f"CAST({name} AS {types[name]}) AS {name}"
        for name in FLIGHT_COLUMNS
    ]
    return yearly.selectExpr(*cols, *_carry(yearly, carry))


def harmonize_legacy(legacy: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Legacy-layout rows as flight-table rows.

    Columns map by meaning; the date is built from ``year``, ``month`` and
    ``dayofmonth`` (null when a part is null or the day does not exist); doubles
    that hold clock readings or flight numbers are truncated to int.
    """
    canonical_to_legacy = {v: k for k, v in LEGACY_TO_CANONICAL.items()}
    types = {f.name: f.dataType.simpleString() for f in FLIGHT_SCHEMA.fields}
    cols = []
    for name in FLIGHT_COLUMNS:
        if name == "FL_DATE":
            cols.append(f"{date_from_parts_sql('year', 'month', 'dayofmonth')} AS FL_DATE")
        elif name in INT_COLUMNS:
            cols.append(f"{double_to_int_sql(canonical_to_legacy[name])} AS {name}")
        else:
            cols.append(f"CAST({canonical_to_legacy[name]} AS {types[name]}) AS {name}")
    return legacy.selectExpr(*cols, *_carry(legacy, carry))


def harmonize_feeds(legacy: DataFrame, yearly: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The flight table: every row of both feeds, repeated rows kept, 25 columns."""
    return harmonize_legacy(legacy, carry).unionByName(harmonize_yearly(yearly, carry))


def feed_year(feed: str) -> Column:
    """Year a raw row belongs to: the year of ``FL_DATE`` (yearly) or the ``year`` column (legacy)."""
    if feed == FEED_YEARLY:
        return calendar_year("FL_DATE")
    return double_to_int("year")


def feed_label(feed: str) -> str:
    return LABEL if feed == FEED_YEARLY else "cancelled"


def parse_failures(yearly: DataFrame, legacy: DataFrame) -> DataFrame:
    """Raw values that fail conversion to the flight table, one row per value occurrence.

    Yearly feed: a clock reading or flight number that is empty or, once stripped,
    not a decimal number. Legacy feed: three non-null date parts that form no
    calendar date, shown as ``year-month-day``. Columns: ``feed``, ``column``,
    ``raw_value``, ``reason`` and ``record``, the whole raw row as JSON.
    """
    checked = ["CRS_DEP_TIME", "DEP_TIME", "ARR_TIME", "CRS_ARR_TIME", "OP_CARRIER_FL_NUM"]

    def fails(c: str) -> Column:
        v = F.col(c)
        return v.isNotNull() & ~F.coalesce(strip_whitespace(v).rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"), F.lit(False))

    any_fail = F.lit(False)
    for c in checked:
        any_fail = any_fail | fails(c)
    record = F.to_json(F.struct(*[F.col(c) for c in yearly.columns if not c.startswith("_")]))
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(c).alias("raw_value"),
                    F.when(F.col(c) == "", "empty").otherwise("not_a_number").alias("reason"),
                    fails(c).alias("failed"),
                )
                for c in checked
            ]
        )
    ).alias("cell")
    yearly_bad = (
        yearly.where(any_fail)
        .select(record.alias("record"), cells)
        .where("cell.failed")
        .select(
            F.lit(FEED_YEARLY).alias("feed"),
            "cell.column",
            "cell.raw_value",
            "cell.reason",
            "record",
        )
    )
    y, m, d = (double_to_int(c) for c in ("year", "month", "dayofmonth"))
    parts_present = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("dayofmonth").isNotNull()
    legacy_bad = legacy.where(parts_present & date_from_parts("year", "month", "dayofmonth").isNull()).select(
        F.lit(FEED_LEGACY).alias("feed"),
        F.lit("FL_DATE").alias("column"),
        F.concat_ws("-", y.cast("string"), m.cast("string"), d.cast("string")).alias("raw_value"),
        F.lit("invalid_date").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in legacy.columns if not c.startswith("_")])).alias("record"),
    )
    return yearly_bad.unionByName(legacy_bad)


def summarize_parse_failures(failures: DataFrame) -> DataFrame:
    return failures.groupBy("feed", "column", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_groups(raw: DataFrame, feed: str) -> DataFrame:
    """Groups of identical raw rows with more than one member, per feed and year.

    All raw columns take part in the comparison, nulls equal to nulls. A hash of each
    row is counted first, so only rows whose hash repeats are shuffled in full.
    """
    cols = [c for c in raw.columns if not c.startswith("_")]
    hashed = raw.select(*cols, F.xxhash64(*cols).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash")
    groups = (
        hashed.join(repeated, "_hash", "left_semi")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("members"))
        .where(F.col("members") > 1)
    )
    return (
        groups.select(feed_year(feed).alias("year"), "members")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("dup_groups"),
            F.sum(F.col("members") - 1).cast("long").alias("extra_rows"),
        )
        .select(F.lit(feed).alias("feed"), "year", "dup_groups", "extra_rows")
    )


def volume_by_feed_year(raw: DataFrame, feed: str) -> DataFrame:
    """Rows, cancelled rows and null labels per year of one raw feed."""
    label = F.col(feed_label(feed))
    return (
        raw.select(feed_year(feed).alias("year"), label.alias("label"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("label") == 1).alias("n_cancelled"),
            F.count_if(F.col("label").isNull()).alias("n_null_label"),
        )
        .select(F.lit(feed).alias("feed"), "year", "n_rows", "n_cancelled", "n_null_label")
    )
