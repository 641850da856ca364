"""Recent cancellation record of a flight's carrier, origin and route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import undirected_route
from tarmac.operators.sampling import add_hour_and_week
from tarmac.operators.sizing import join_small, materialize
from tarmac.schemas import LABEL, POSITIVE, TRAINING_COLUMNS


def _rate_before(flights: DataFrame, key: Column, days: int, name: str) -> DataFrame:
    """``key, day, name``: share of cancelled flights of a key in the ``days`` days before each of its days.

    Flights are counted per key and day first; the window runs over these counts, at most one row
    for each day of the calendar.
    """
    daily = flights.select(key.alias("_key"), F.col("FL_DATE").alias("_day"), LABEL).where("_key IS NOT NULL AND _day IS NOT NULL")
    daily = daily.groupBy("_key", "_day").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == POSITIVE).alias("gone"))
    before = Window.partitionBy("_key").orderBy(F.unix_date("_day")).rangeBetween(-days, -1)
    share = F.try_divide(F.sum("gone").over(before).cast("double"), F.sum("n").over(before))
    return materialize(daily.select("_key", "_day", share.alias(name)), name)


def flight_history_features(flights: DataFrame, days: int = 28) -> DataFrame:
    """The training columns of every flight, and how many of the flights like it were cancelled lately.

    ``carrier_rate``, ``origin_rate`` and ``route_rate`` (both directions) look at the ``days`` days
    before the flight's own day, so no flight tells on itself. Flights without an outcome count
    as not cancelled. A rate is null without a date, a code or earlier flights.
    """
    out = add_hour_and_week(flights).select(*TRAINING_COLUMNS)
    keys = {"carrier_rate": F.col("OP_CARRIER"), "origin_rate": F.col("ORIGIN"), "route_rate": undirected_route("ORIGIN", "DEST")}
    for name, key in keys.items():
        keyed = out.withColumns({"_key": key, "_day": F.col("FL_DATE")})
        out = join_small(keyed, _rate_before(flights, key, days, name), ["_key", "_day"], "left").drop("_key", "_day")
    return out
