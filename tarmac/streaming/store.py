"""Stored tables that grow by numbered batches.

A batch is written to a folder of its own and becomes visible with a marker file. A batch that
is cut short and run again writes to a new folder and is marked once, so its rows count once.
Nothing is replaced or removed: whoever reads the table goes on reading the same files.

So that a reader never meets many small folders, eight neighbouring ones of the same span are
folded into one. A row is rewritten once for each eightfold growth of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import create_file, list_children, run_id

FOLD = 8


@dataclass(frozen=True, order=True)
class Span:
    """A visible folder and the batches it holds."""

    first: int
    last: int
    folder: str


class BatchTable:
    """``schema`` is that of the rows, as SQL text; ``partition_by`` names columns that readers filter on."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str] = ()):
        self.spark, self.path, self.schema, self.partition_by = spark, path.rstrip("/"), schema, partition_by

    def spans(self) -> list[Span]:
        """Visible folders in the order of their batches, without those folded into a larger one."""
        marked = [Span(int(name[5:17]), int(name[18:30]), name) for name in list_children(self.spark, f"{self.path}/_marks")]
        out: list[Span] = []
        for span in sorted(marked, key=lambda s: (s.first, -s.last, s.folder)):
            if not out or span.last > out[-1].last:
                out.append(span)
        return out

    def holds(self, batch: int) -> bool:
        return any(s.first <= batch <= s.last for s in self.spans())

    def next_batch(self) -> int:
        """Number for a batch that has none of its own."""
        return max((s.last for s in self.spans()), default=-1) + 1

    def _write(self, first: int, last: int, rows: DataFrame) -> None:
        # Named like a partition, so that Spark reads all folders as one table.
        folder = f"span={first:012d}-{last:012d}-{run_id()}"
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{folder}")
        create_file(self.spark, f"{self.path}/_marks/{folder}")

    def add(self, batch: int, rows: DataFrame) -> None:
        """Stores a batch; does nothing if the table holds it."""
        if not self.holds(batch):
            self._write(batch, batch, rows)

    def read(self, only: int | None = None, before: int | None = None) -> DataFrame:
        """Rows of all batches, of one, or of those before one."""
        spans = [s for s in self.spans() if (only is None or s.first == s.last == only) and (before is None or s.last < before)]
        return self._read(spans)

    def _read(self, spans: list[Span]) -> DataFrame:
        if not spans:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/{s.folder}" for s in spans]
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders).drop("span")

    def fold(self, how: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Folds the newest folders where eight hold equally many batches; ``how`` may merge their rows."""
        while len(newest := self.spans()[-FOLD:]) == FOLD and len({s.last - s.first for s in newest}) == 1:
            rows = how(self._read(newest))
            if self.partition_by:
                rows = rows.repartition(*map(F.col, self.partition_by), F.pmod(F.xxhash64(*rows.columns), F.lit(FOLD)))
            self._write(newest[0].first, newest[-1].last, rows)
