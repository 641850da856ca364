"""Column profiles and distribution reports over the flight table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import calendar_year
from tarmac.operators.rates import filter_by_label
from tarmac.schemas import DELAY_CAUSES, FLIGHT_COLUMNS, NEGATIVE, POSITIVE

QUANTILES = (0.5, 0.9, 0.99)


def null_profile(df: DataFrame, columns: Sequence[str] = FLIGHT_COLUMNS) -> DataFrame:
    """Null count of every column, as one row (0 on empty input; NaN is not null).

    One global aggregate: each task sends one partial row, so the cost is one scan.
    """
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def null_profile_cancelled(flights: DataFrame) -> DataFrame:
    """Null count of every flight column among cancelled flights."""
    return null_profile(filter_by_label(flights, POSITIVE))


def columns_with_nulls(profile: DataFrame, threshold: int = 0) -> DataFrame:
    """Turns a one-row null profile into ``column_name, null_count`` rows above ``threshold``."""
    cols = profile.columns
    long = profile.unpivot([], cols, "column_name", "null_count")
    return long.where(F.col("null_count") > threshold).select(
        "column_name", F.col("null_count").cast("long").alias("null_count")
    )


def approx_distinct_routes_by_carrier(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct directed routes per carrier (HyperLogLog++).

    Each task keeps one fixed-size sketch per carrier, so memory does not grow with
    the number of routes.
    """
    # A carrier without any complete route stays, with zero.
    route = F.when(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull(), F.struct("ORIGIN", "DEST"))
    return flights.where(F.col("OP_CARRIER").isNotNull()).groupBy("OP_CARRIER").agg(
        F.approx_count_distinct(route, rsd).cast("long").alias("approx_routes")
    )


def quantiles_by(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    count_name: str,
    quantiles: Sequence[float] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact count and approximate quantiles (Greenwald-Khanna sketches) per group.

    Rank error is at most ``1/accuracy`` of the group size; sketches merge across
    tasks, so a large group is never sorted in one place.
    """
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    grouped = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(F.col(value).cast("double"), list(quantiles), accuracy).alias("_q"),
    )
    return grouped.select(
        *keys, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def arrival_delay_quantiles_by_carrier(flights: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per carrier."""
    return quantiles_by(flights.where(F.col("OP_CARRIER").isNotNull()), ["OP_CARRIER"], "ARR_DELAY", "n_rows")


def cancellation_code_by_carrier(flights: DataFrame) -> DataFrame:
    """Cancellation reason mix per carrier: rows per code and their share of the carrier.

    The per-code counts are aggregated first; the carrier totals come from a window
    over that small result, not over the flights.
    """
    counts = filter_by_label(flights, POSITIVE).groupBy("OP_CARRIER", "CANCELLATION_CODE").agg(
        F.count(F.lit(1)).alias("n")
    )
    carrier = Window.partitionBy("OP_CARRIER")
    return counts.select(
        "OP_CARRIER", "CANCELLATION_CODE", "n", (F.col("n") / F.sum("n").over(carrier)).alias("share")
    )


def delay_cause_minutes_by_year(flights: DataFrame) -> DataFrame:
    """Delay minutes by cause per calendar year among flights that operated."""
    ops = filter_by_label(flights, NEGATIVE).where(F.col("FL_DATE").isNotNull())
    sums = [F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for c, name in DELAY_CAUSES.items()]
    return ops.groupBy(calendar_year("FL_DATE").alias("year")).agg(
        *sums, F.count_if(F.col("ARR_DELAY") >= 15).alias("n_delayed")
    )
