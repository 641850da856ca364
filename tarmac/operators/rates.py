"""Outcome-rate reports: how often a yes/no outcome occurs per group.

One conditional aggregate computes both the group size and the number of positive
rows, so each report is a single scan and a single shuffle of partial aggregates,
with no join. Partial aggregation before the shuffle also absorbs hot keys (a hub
airport or a dominant carrier): each task sends at most one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    calendar_year,
    directed_route,
    hour_of_clock,
    iso_week,
    percent_of,
    undirected_route,
)
from tarmac.schemas import LABEL, POSITIVE

TOTAL = "count_total"
POSITIVES = "count_cancelled"
PERCENT = "cancelled_percent"


def filter_by_label(df: DataFrame, value: float, label: str = LABEL) -> DataFrame:
    """Rows whose label equals ``value``; a null label matches nothing."""
    return df.where(F.col(label) == F.lit(value))


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per group; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def outcome_rate(
    df: DataFrame,
    keys: Sequence[str | Column],
    label: str = LABEL,
    positive: float = POSITIVE,
    keep_zero: bool = False,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Group size, positive rows and their percentage, per group.

    ``count_total`` counts every row of the group, null labels included;
    ``count_cancelled`` counts rows whose label equals ``positive``;
    ``cancelled_percent`` is ``count_cancelled / count_total * 100``, unrounded.
    By default groups without a positive row and groups with a null key are left
    out; ``keep_zero`` and ``keep_null_keys`` keep them.
    """
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(TOTAL),
        F.count_if(F.col(label) == F.lit(positive)).alias(POSITIVES),
    )
    key_names = [c for c in grouped.columns if c not in (TOTAL, POSITIVES)]
    if not keep_zero:
        grouped = grouped.where(F.col(POSITIVES) > 0)
    if not keep_null_keys:
        for k in key_names:
            grouped = grouped.where(F.col(k).isNotNull())
    return grouped.select(*key_names, TOTAL, POSITIVES, percent_of(POSITIVES, TOTAL).alias(PERCENT))


def sort_desc(df: DataFrame, by: str, *tie_breakers: str | Column) -> DataFrame:
    """Global descending sort; the tie breakers make the order total."""
    return df.orderBy(F.col(by).desc(), *tie_breakers)


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """First ``k`` rows in the given order; Spark plans it as a per-task top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def rate_by_carrier(flights: DataFrame, keep_zero: bool = False, keep_null_keys: bool = False) -> DataFrame:
    """Cancellation rate per carrier code, highest first. Codes compare exactly."""
    rates = outcome_rate(flights, ["OP_CARRIER"], keep_zero=keep_zero, keep_null_keys=keep_null_keys)
    return sort_desc(rates, PERCENT, F.col("OP_CARRIER").asc_nulls_last())


def rate_by_year(flights: DataFrame) -> DataFrame:
    """Cancellation rate per calendar year of the flight date, latest year first."""
    rates = outcome_rate(flights, [calendar_year("FL_DATE").alias("year")])
    return rates.orderBy(F.col("year").desc())


def rate_by_week(flights: DataFrame) -> DataFrame:
    """Cancellation rate per ISO week of the flight date, all years pooled, highest week first."""
    rates = outcome_rate(flights, [iso_week("FL_DATE").alias("week")])
    return rates.orderBy(F.col("week").desc())


def rate_by_route(flights: DataFrame) -> DataFrame:
    """Cancellation rate per undirected route ``AAA<>BBB``, both directions pooled.

    A route with a null end is one null group and stays in the report.
    """
    rates = outcome_rate(flights, [undirected_route("ORIGIN", "DEST").alias("route")], keep_null_keys=True)
    return sort_desc(rates, PERCENT, F.col(TOTAL).desc(), F.col("route").asc_nulls_last())


def top_routes_by_cancel_rate(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` undirected routes with the highest cancellation rate, ties by size then name."""
    rates = outcome_rate(flights, [undirected_route("ORIGIN", "DEST").alias("route")], keep_null_keys=True)
    return top_k(rates, [F.col(PERCENT).desc(), F.col(TOTAL).desc(), F.col("route").asc_nulls_last()], k)


def cancelled_by_directed_route(flights: DataFrame) -> DataFrame:
    """Cancelled flights per direction of travel (origin then destination), most first."""
    counts = count_by(
        filter_by_label(flights, POSITIVE), [directed_route("ORIGIN", "DEST").alias("route")], POSITIVES
    )
    return sort_desc(counts, POSITIVES, F.col("route").asc_nulls_last())


def rate_by_origin_airport(flights: DataFrame) -> DataFrame:
    """Cancellation rate per departure airport, highest first."""
    return sort_desc(outcome_rate(flights, ["ORIGIN"]), PERCENT, "ORIGIN")


def rate_by_carrier_year(flights: DataFrame) -> DataFrame:
    """Cancellation rate per carrier and calendar year, latest year first."""
    rates = outcome_rate(flights, ["OP_CARRIER", calendar_year("FL_DATE").alias("year")])
    rates = rates.select("OP_CARRIER", "year", TOTAL, POSITIVES, PERCENT)
    return rates.orderBy(F.col("year").desc(), F.col(PERCENT).desc(), "OP_CARRIER")


def hub_share_by_year(flights: DataFrame) -> DataFrame:
    """Share of each year's flights that touch its busiest airport, and how often they and the others are cancelled.

    A flight touches its origin and its destination, once if they are the same. Of equally
    busy airports the least code is the hub. Years in which no flight names an airport are
    left out, and so are flights without a date. ``rest_cancelled_percent`` is null when
    every flight touches the hub.
    """
    routes = outcome_rate(
        flights, [calendar_year("FL_DATE").alias("year"), "ORIGIN", "DEST"], keep_zero=True, keep_null_keys=True
    ).where(F.col("year").isNotNull())
    # Each route counts for its airports, and once under null for the whole year.
    ends = F.expr("concat(array_distinct(array_compact(array(ORIGIN, DEST))), array(CAST(NULL AS STRING)))")
    airports = (
        routes.select("year", F.explode(ends).alias("airport"), TOTAL, POSITIVES)
        .groupBy("year", "airport")
        .agg(F.sum(TOTAL).alias("n"), F.sum(POSITIVES).alias("cancelled"))
    )
    years = airports.groupBy("year").agg(
        F.expr("min(IF(airport IS NOT NULL, struct(-n AS order, airport, n, cancelled), NULL))").alias("hub"),
        F.expr("max(IF(airport IS NULL, n, NULL))").alias(TOTAL),
        F.expr("max(IF(airport IS NULL, cancelled, NULL))").alias(POSITIVES),
    )
    return (
        years.where(F.col("hub").isNotNull())
        .select(
            "year",
            F.col("hub.airport").alias("hub"),
            TOTAL,
            F.col("hub.n").alias("count_hub"),
            percent_of("hub.n", TOTAL).alias("hub_percent"),
            percent_of("hub.cancelled", "hub.n").alias("hub_cancelled_percent"),
            percent_of(F.col(POSITIVES) - F.col("hub.cancelled"), F.col(TOTAL) - F.col("hub.n")).alias("rest_cancelled_percent"),
        )
        .orderBy("year")
    )


def rate_by_departure_hour(flights: DataFrame) -> DataFrame:
    """Cancellation rate per scheduled departure hour (``CRS_DEP_TIME`` div 100), by hour."""
    rates = outcome_rate(flights, [hour_of_clock("CRS_DEP_TIME").alias("hour")])
    return rates.orderBy("hour")


def report_set(flights: DataFrame) -> DataFrame:
    """The cancellation reports as one table, from one scan and one shuffle.

    Every flight counts for its carrier, year, ISO week and undirected route; a cancelled one
    also for its direction of travel and for each of its columns that is null. ``report`` names
    the report and ``item`` its key as text. The first four reports have ``count_total``,
    ``count_cancelled`` and ``cancelled_percent`` as in the reports of their own; the last two
    only ``count_cancelled``. Only routes and directions keep a null item.
    """
    keys = {
        "carrier": F.col("OP_CARRIER"), "year": calendar_year("FL_DATE"), "week": iso_week("FL_DATE"),
        "route": undirected_route("ORIGIN", "DEST"), "direction": directed_route("ORIGIN", "DEST"),
    }

    def item(report: str, key: Column) -> Column:
        return F.struct(F.lit(report).alias("report"), key.cast("string").alias("item"))

    rated = F.array(*[item(name, key) for name, key in keys.items() if name != "direction"])
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), item("null_column", F.lit(c))) for c in flights.columns]))
    cancelled = F.col(LABEL) == F.lit(POSITIVE)
    items = F.when(cancelled, F.concat(rated, F.array(item("direction", keys["direction"])), nulls)).otherwise(rated)
    counts = flights.select(cancelled.alias("cancelled"), F.explode(items).alias("i")).groupBy("i.report", "i.item").agg(
        F.count(F.lit(1)).alias(TOTAL), F.count_if("cancelled").alias(POSITIVES)
    )
    has_rate = ~F.col("report").isin("direction", "null_column")
    return counts.where((F.col(POSITIVES) > 0) & (F.col("item").isNotNull() | F.col("report").isin("route", "direction"))).select(
        "report", "item", F.when(has_rate, F.col(TOTAL)).alias(TOTAL), POSITIVES, F.when(has_rate, percent_of(POSITIVES, TOTAL)).alias(PERCENT)
    )
