"""Streaming jobs: restarts from the checkpoint lose and repeat nothing, and the
streamed results equal the batch ones."""

from __future__ import annotations

from collections import Counter

import os

from pyspark.sql import functions as F

import oracle
from tarmac.operators.harmonize import harmonize_yearly
from tarmac.plans import streams as ST
from tarmac.sources.feeds import read_table
from tarmac.streaming import jobs as J


def split_into_files(spark, src_dir, table, out_dir, parts):
    """Copies a table into ``parts`` Parquet folders named like the table, one per slice."""
    df = read_table(spark, src_dir, table)
    cut = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    folders = []
    for i in range(parts):
        folder = os.path.join(out_dir, f"part{i}")
        df.where(cut == i).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
        folders.append(folder)
    return folders


def test_ingest_restart_neither_loses_nor_repeats(spark, sf0001, scratch_dir):
    folders = split_into_files(spark, sf0001, "yearly_feed", scratch_dir + "/src", 3)
    landing = scratch_dir + "/landing"
    os.makedirs(landing)
    paths = J.StreamPaths.under(scratch_dir + "/job")

    def run():
        stream = J.file_stream(spark, landing, ST.J.SCHEMAS["yearly_feed"], None, max_files_per_trigger=1)
        return J.run_once(J.yearly_ingest(stream), paths)

    for i, folder in enumerate(folders):
        inner = os.path.join(folder, "yearly_feed.parquet")
        for name in os.listdir(inner):
            if name.endswith(".parquet"):
                os.link(os.path.join(inner, name), os.path.join(landing, f"f{i}-{name}"))
        out = run()
        if i == 0:
            out_first = out.count()
    again = run()
    expected = harmonize_yearly(read_table(spark, sf0001, "yearly_feed"))
    assert out_first < expected.count()
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, expected.collect()))


def test_stream_jobs_match_their_sql_and_rerun_adds_nothing(spark, sf0001):
    for job, sql in [
        (ST.stream_attach_labels, ST.STREAM_ATTACH_LABELS_SQL),
        (ST.stream_window_accuracy, ST.STREAM_WINDOW_ACCURACY_SQL),
        (ST.stream_request_rejects, ST.STREAM_REQUEST_REJECTS_SQL),
    ]:
        first = job(spark, sf0001)
        oracle.assert_same(first, sql, sf0001)
        oracle.assert_same(job(spark, sf0001), sql, sf0001)


def test_streamed_scores_equal_batch_scores(spark, sf0001):
    from tarmac.plans.training import score_requests

    streamed = Counter(map(tuple, ST.stream_score_requests(spark, sf0001).collect()))
    batch = Counter(map(tuple, score_requests(spark, sf0001).collect()))
    assert streamed == batch
    assert len({r[0] for r in streamed}) == sum(streamed.values())
