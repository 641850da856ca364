"""Joins with a side whose size is checked before it is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import run_id, shared_dir

# A side is broadcast only when it has at most this many rows; above it the join
# falls back to a shuffle join, which works at any size.
MAX_BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame, name: str = "scratch") -> DataFrame:
    """Writes an intermediate result once, as Parquet under the shared checkpoint folder,
    and reads it back, cutting its lineage.

    Every later use sees the same rows, even where the plan holds expressions whose
    value depends on task layout, and a lost executor re-reads the written result
    instead of recomputing it.
    """
    path = shared_dir(df.sparkSession, "scratch", f"{name}-{run_id()}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def join_small(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe_keys: Sequence[str] = (),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Equi-join of a large DataFrame with a small one on ``keys``.

    The small side is counted first (materialize it beforehand so the count is
    cheap); it is broadcast only when the count is within ``max_broadcast_rows``,
    so the large side is never shuffled for it. Keys in ``null_safe_keys`` match
    null to null. The result keeps the large side's key columns.
    """
    n = small.count()
    right = F.broadcast(small) if n <= max_broadcast_rows else small
    alias_l, alias_r = big.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        l, r = F.col(f"_l.{k}"), F.col(f"_r.{k}")
        c = l.eqNullSafe(r) if k in null_safe_keys else l == r
        cond = c if cond is None else cond & c
    joined = alias_l.join(alias_r, cond, how)
    rest = [F.col(f"_r.{c}") for c in small.columns if c not in keys]
    return joined.select("_l.*", *rest)
