"""Row positions computed across many tasks.

A window ``row_number()`` partitioned by a key sends each whole key to one task,
and an unpartitioned one sends the whole table to one task. Both fail when one
key holds a large share of the rows (a busy deployment). Here rows are
range-partitioned on (group, order) instead: the partitioner samples the data, so
a hot group is spread over many tasks. Each task numbers its rows locally, a small
table of per-task counts gives each task its starting offset within each group,
and the offsets are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.sizing import join_small, materialize

_PID = "_task"
_POS = "_pos"


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def position_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds the 1-based position of each row within its group in the given order.

    ``order_cols`` must order the rows of a group totally (end with a unique key);
    then the positions are deterministic and a recomputed task gives the same
    numbers. ``group_cols`` may be empty for one position over the whole table.
    """
    n = num_partitions or _shuffle_partitions(df)
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # monotonically_increasing_id is (task index << 33) + row number within the task.
    # Written once: the local numbers depend on which task holds which rows, so the
    # counts and the join below must both read the same realization.
    numbered = materialize(
        ranged.withColumn(_PID, F.spark_partition_id()).withColumn(
            _POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
        ),
        "positions",
    )
    # At most one row per task and group it holds: small.
    counts = materialize(
        numbered.groupBy(_PID, *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_first")),
        "position_counts",
    )
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID, *group_cols, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    joined = join_small(numbered, offsets, [_PID, *group_cols], null_safe_keys=list(group_cols))
    return joined.withColumn(
        name, (F.col("_offset") + F.col(_POS) - F.col("_first") + 1).cast("long")
    ).drop(_PID, _POS, "_first", "_offset")


def sum_before(df: DataFrame, group_cols: Sequence[str], order_col: str, value: str, name: str = "before") -> DataFrame:
    """Adds the sum of ``value`` over all rows of the group that come earlier; 0 for the first.

    ``order_col`` must be unique within a group and ``group_cols`` free of nulls. Like
    ``position_within``, this spreads a group over tasks: each sums up its own rows, and a small
    table of per-task sums gives each its start.
    """
    ranged = df.repartitionByRange(_shuffle_partitions(df), *group_cols, order_col).withColumn(_PID, F.spark_partition_id())
    placed = materialize(ranged, "sums")
    totals = materialize(placed.groupBy(_PID, *group_cols).agg(F.sum(value).alias("_sum")), "task_sums")
    tasks = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(_PID, *group_cols, F.coalesce(F.sum("_sum").over(tasks), F.lit(0)).alias("_start"))
    own = Window.partitionBy(_PID, *group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    joined = join_small(placed.withColumn(name, F.coalesce(F.sum(value).over(own), F.lit(0))), starts, [_PID, *group_cols])
    return joined.withColumn(name, F.col(name) + F.col("_start")).drop(_PID, "_start")
