"""A stored labelled-prediction table that log rows and late labels are merged into.

The table keeps, per request id, the earliest log row and the latest label (with the greatest
and least value seen at that time). A merge stores the state of its own rows only; states are
combined when the table is read. Combining is idempotent and order-insensitive, so batches may
arrive in any order, a label may arrive before its log row, and merging a batch again changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.monitoring import batch_state, merge_state, state_view
from tarmac.streaming.store import BatchTable

STATE_SCHEMA = (
    "request_id string, "
    "log struct<logged_ts: timestamp, deployment_crn: string, model_crn: string, input_data: string, prediction: int>, "
    "label_ts timestamp, label_max int, label_min int"
)


class LabelledPredictionTable:
    def __init__(self, spark: SparkSession, path: str):
        self.states = BatchTable(spark, path, STATE_SCHEMA)

    def merge(self, log: DataFrame | None = None, labels: DataFrame | None = None, batch: int | None = None) -> None:
        """Merges prediction-log rows and/or late labels; a numbered batch is merged once."""
        self.states.add(self.states.next_batch() if batch is None else batch, batch_state(log, labels))
        self.states.fold(merge_state)

    def read(self) -> DataFrame:
        """The labelled predictions: one row per logged request id, none before the first merge."""
        return state_view(merge_state(self.states.read()))
