"""Removes passages that other documents repeat, with super-k-mer partitioning.

A window is a fixed number of consecutive words; its minimiser is the least hash among the
short word groups inside it, so equal windows have equal minimisers. Consecutive windows
with the same minimiser (a super-k-mer) travel as one packed string of word hashes to the
minimiser's bucket, where sorting brings equal windows together. Minimisers found in one
document only are left out before anything is packed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.text import bounded, covered, split_words, window_hashes, windows_within
from tarmac.operators.sizing import materialize

WINDOW_WORDS = 50
GROUP_WORDS = 8
# Bytes kept of a word's hash inside a packed string.
WORD_BYTES = 6
LONGEST_RUN = 1024
BUCKET_STRINGS = 20_000
# Strings of one minimiser that go to one bucket; a more frequent one is spread over several.
HOT_STRINGS = 50_000

_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
_KEYS = ["order_id", "text_key"]


def _keyed(docs: DataFrame) -> DataFrame:
    """A document without id counts as later than all others."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("order_id"),
        F.xxhash64("text").alias("text_key"),
        "text",
    )


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """Minimum of the n values from each position on."""
    have = 1
    while 2 * have <= n:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (n - have)], values[n - have :]) if n > have else values


def _super_kmers(window: int):
    """Task function: (order_id, text_key, text) to (minimiser, order_id, text_key, start, n)."""
    group = min(GROUP_WORDS, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            words = split_words(batch.column("text"))
            at = windows_within(words.starts, window)
            if not len(at):
                continue
            least = _least(window_hashes(words.hashes(), group), window - group + 1)[at]
            new = np.ones(len(at), bool)
            new[1:] = (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)
            begin = np.flatnonzero(new)
            length = np.diff(np.append(begin, len(at)))
            cuts = -(-length // LONGEST_RUN)
            nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            begin = np.repeat(begin, cuts) + nth * LONGEST_RUN
            length = np.minimum(np.repeat(length, cuts) - nth * LONGEST_RUN, LONGEST_RUN)
            of = np.searchsorted(words.starts, at[begin], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(least[begin].view(np.int64)), *(batch.column(k).take(pa.array(of)) for k in _KEYS),
                    pa.array(at[begin] - words.starts[of], pa.int32()), pa.array(length, pa.int32()),
                ],
                ["minimiser", *_KEYS, "start", "n"],
            )

    return cut


def _pack(window: int):
    """Task function: documents with the places of their super-k-mers to packed strings."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            words = split_words(batch.column("text"))
            raw = np.ascontiguousarray(words.hashes().view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]).tobytes()
            lists = batch.column("places")
            counts = lists.value_lengths().to_numpy(zero_copy_only=False)
            of = np.repeat(np.arange(len(counts)), counts)
            places = lists.flatten()
            start, n = (places.field(f).to_numpy(zero_copy_only=False).astype(np.int64) for f in ("start", "n"))
            begin = words.starts[of] + start
            end = begin + n + window - 1
            packed = [raw[b:e] for b, e in zip((begin * WORD_BYTES).tolist(), (end * WORD_BYTES).tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    places.field("bucket"), places.field("salted"), *(batch.column(k).take(pa.array(of)) for k in _KEYS),
                    places.field("start"), pa.array(packed, pa.binary()),
                ],
                ["bucket", "salted", *_KEYS, "start", "words"],
            )

    return pack


def _repeats(window: int):
    """Group function: the spans of a bucket's windows that start in an earlier document too."""

    def find(strings: pa.Table) -> pa.Table:
        packed = strings.column("words").combine_chunks()
        order_id, start = (strings.column(c).to_numpy().astype(np.int64) for c in ("order_id", "start"))
        sizes = np.fromiter(map(len, packed.to_pylist()), np.int64, len(packed)) // WORD_BYTES
        raw = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, WORD_BYTES)
        hashes = np.zeros((len(raw), 8), np.uint8)
        hashes[:, :WORD_BYTES] = raw
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = windows_within(offsets, window)
        of = np.searchsorted(offsets, at, "right") - 1
        keys = window_hashes(hashes.view(np.uint64).ravel(), window)[at]
        ids = order_id[of]
        order = np.lexsort((ids, keys))
        first = np.ones(len(order), bool)
        first[1:] = keys[order[1:]] != keys[order[:-1]]
        least = ids[order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        repeated = np.zeros(len(order), bool)
        repeated[order] = ids[order] > least
        place = at - offsets[of] + start[of]
        hit = np.flatnonzero(repeated)
        new = np.ones(len(hit), bool)
        new[1:] = (of[hit[1:]] != of[hit[:-1]]) | (hit[1:] != hit[:-1] + 1)
        begin = hit[new]
        end = hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1] if len(hit) else hit
        # Where a minimiser has several buckets, its other windows may start earlier in another one.
        undecided = np.flatnonzero(~repeated & strings.column("salted").to_numpy(zero_copy_only=False)[of])
        rows = np.concatenate([begin, undecided])
        return pa.table(
            {
                **{k: strings.column(k).combine_chunks().take(pa.array(of[rows])) for k in _KEYS},
                "start": pa.array(place[rows], pa.int32()),
                "stop": pa.array(np.concatenate([place[end], place[undecided]]) + window, pa.int32()),
                "window": pa.array(keys[rows].view(np.int64), mask=np.arange(len(rows)) < len(begin)),
            }
        )

    return find


def repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, hot_strings: int = HOT_STRINGS, bucket_strings: int = BUCKET_STRINGS
) -> DataFrame:
    """Word spans ``order_id, text_key, start, stop`` covered by windows that an earlier document holds too."""
    keyed = _keyed(docs)
    runs = keyed.mapInArrow(_super_kmers(window), "minimiser long, order_id long, text_key long, start int, n int")
    shared = materialize(
        runs.groupBy("minimiser")
        .agg(F.count("*").alias("strings"), F.min("order_id").alias("low"), F.max("order_id").alias("high"))
        .filter("low < high")
        .select("minimiser", "strings", F.ceil(F.col("strings") / hot_strings).alias("salts")),
        "minimisers",
    )
    total = shared.agg(F.coalesce(F.sum("strings"), F.lit(0))).first()[0]
    buckets = total // bucket_strings + 1
    salt = F.pmod(F.xxhash64("order_id"), F.col("salts"))
    places = (
        runs.join(shared, "minimiser")
        .withColumn("bucket", F.pmod(F.xxhash64("minimiser", salt), F.lit(buckets)))
        .groupBy(*_KEYS)
        .agg(F.collect_list(F.struct("bucket", F.expr("salts > 1").alias("salted"), "start", "n")).alias("places"))
    )
    found = (
        keyed.join(places, _KEYS)
        .mapInArrow(_pack(window), "bucket long, salted boolean, order_id long, text_key long, start int, words binary")
        .groupBy("bucket")
        .applyInArrow(_repeats(window), "order_id long, text_key long, start int, stop int, window long")
    )
    if not shared.filter("salts > 1").isEmpty():
        found = materialize(found, "windows")
        # At most a few rows per bucket have the same window here.
        rest = found.filter("window IS NOT NULL").withColumn("low", F.min("order_id").over(Window.partitionBy("window")))
        found = found.filter("window IS NULL").unionByName(rest.filter("order_id > low").drop("low"))
    return found.drop("window")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        counts = split_words(batch.column("text")).counts
        removed = np.zeros(len(counts), np.int64)
        texts = batch.column("text")
        changed: dict[int, str] = {}
        for i in np.flatnonzero(batch.column("spans").is_valid().to_numpy(zero_copy_only=False)).tolist():
            spans = batch.column("spans")[i].values
            gone = covered(int(counts[i]), *(spans.field(f).to_numpy(zero_copy_only=False) for f in ("start", "stop")))
            removed[i] = gone.sum()
            words = _WORD.findall(texts[i].as_py().encode())
            changed[i] = b"".join(w for w, g in zip(words, gone.tolist()) if not g).decode()
        if changed:
            texts = pa.array([changed.get(i, t) for i, t in enumerate(texts.to_pylist())], texts.type)
        kept = [c for c in batch.schema.names if c not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), texts, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            [*kept, "text", "n_words", "n_removed"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, **limits: int) -> DataFrame:
    """Takes out of every text each word inside a window that also starts in a document with a smaller id.

    Returns all rows and columns of ``docs``, with what is left as ``text``, and ``n_words``
    (before) and ``n_removed``; columns of these names are replaced. White space between
    kept words stays; a text without repeats stays as it is. A null text has no words.
    Rows that repeat an id are the same document, none earlier than the other.
    """
    # Columns other than id and text travel under neutral names, so that theirs never clash.
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    carried = docs.select(
        F.col("doc_id").alias("own_id"), F.struct(*(F.col(f"`{c}`") for c in rest), F.lit(0).alias("_")).alias("others"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("order_id"), F.xxhash64("text").alias("text_key"), "text",
    )
    spans = repeated_spans(docs, window, **limits).groupBy(*_KEYS).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    joined = carried.join(spans, _KEYS, "left").drop(*_KEYS)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in joined.select("own_id", "others").schema)
    done = joined.mapInArrow(_cut_out, f"{kinds}, text string, n_words bigint, n_removed bigint")
    others = {c: F.col(f"others.`{c}`").alias(c) for c in rest}
    named = {"doc_id": F.col("own_id").alias("doc_id"), "text": F.col("text"), **others}
    return done.select(*(named[c] for c in docs.columns if c in named), "n_words", "n_removed")
