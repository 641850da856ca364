"""Sampling, class rebalancing, train/test splits and evaluation draws.

With a row key, every random decision is a hash of (seed, key): the same row gets
the same decision however Spark splits or re-partitions the data, and a retried
task reproduces it. Without a key, Spark's seeded ``rand`` is used, which is
repeatable only for the same partitioning.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import hour_of_clock, iso_week
from tarmac.operators.sizing import join_small
from tarmac.schemas import FEATURES, LABEL, NEGATIVE, POSITIVE, TRAINING_COLUMNS

_UNIT = float(1 << 53)


def uniform(seed: int, key: str | Column | None) -> Column:
    """A value uniform on [0, 1): a hash of (seed, key), or seeded ``rand`` without a key."""
    if key is None:
        return F.rand(seed)
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), k), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def sample_fraction(df: DataFrame, fraction: float, seed: int, key: str | None = None) -> DataFrame:
    """Bernoulli sample without replacement: each row kept independently with ``fraction``."""
    return df.where(uniform(seed, key) < F.lit(fraction))


def rebalance_classes(
    df: DataFrame,
    fractions: dict[float, float],
    seed: int,
    label: str = LABEL,
    key: str | None = None,
) -> DataFrame:
    """Keeps each row with the probability given for its label; other labels never.

    One filter over one scan, so no union of two filtered scans is needed.
    """
    u = uniform(seed, key)
    keep = F.lit(False)
    for value, p in fractions.items():
        cond = F.col(label) == F.lit(value)
        keep = F.when(cond, F.lit(True) if p >= 1.0 else (u < F.lit(p))).otherwise(keep)
    return df.where(keep)


def add_hour_and_week(df: DataFrame) -> DataFrame:
    """Adds ``HOUR`` (departure reading div 100) and ``WEEK`` (ISO week of the date)."""
    return df.withColumn("HOUR", hour_of_clock("CRS_DEP_TIME")).withColumn("WEEK", iso_week("FL_DATE"))


def build_training_set(
    flights: DataFrame,
    negative_fraction: float = 0.03,
    seed: int = 3,
    key: str | None = None,
) -> DataFrame:
    """Every cancelled flight, a ``negative_fraction`` sample of the others, plus HOUR and WEEK."""
    kept = rebalance_classes(flights, {POSITIVE: 1.0, NEGATIVE: negative_fraction}, seed, key=key)
    extra = [key] if key else []
    return add_hour_and_week(kept).select(*TRAINING_COLUMNS, *extra)


def drop_incomplete(df: DataFrame, subset: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Drops rows holding a null or NaN in any of the columns (all by default)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def train_test_split(df: DataFrame, test_fraction: float = 0.25, seed: int = 42, key: str | None = None) -> DataFrame:
    """Labels every row ``test`` with probability ``test_fraction``, else ``train``."""
    return df.withColumn("split", F.when(uniform(seed, key) < F.lit(test_fraction), "test").otherwise("train"))


def draw_eval_batches(training: DataFrame, batches: int = 10, size: int = 100, seed: int = 11) -> DataFrame:
    """``batches * size`` independent uniform draws, with replacement, of training rows.

    ``training`` is read from stored files, so each task has the same rows in the same order each
    time. Counting the rows of each task numbers all of them without a sort: a drawn number is a
    place in one task's rows. Only the counts and the drawn numbers pass through the driver.
    """
    numbered = training.select(*FEATURES, LABEL).withColumn("_row", F.monotonically_increasing_id())
    counts = sorted(map(tuple, numbered.groupBy(F.shiftrightunsigned("_row", 33).alias("task")).count().collect()))
    ends = list(accumulate(n for _, n in counts))
    draws = []
    if ends:
        random = Random(seed)
        for i in range(batches * size):
            number = random.randrange(ends[-1])
            at = bisect_right(ends, number)
            draws.append((i // size, i % size, (counts[at][0] << 33) + number - (ends[at - 1] if at else 0)))
    drawn = training.sparkSession.createDataFrame(draws, "batch long, slot int, _row long")
    return join_small(numbered, drawn, ["_row"]).select("batch", "slot", *FEATURES, LABEL)
