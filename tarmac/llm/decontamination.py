"""Finds benchmark text inside training documents with a positional inverted index.

The index is partitioned by document: each segment holds the posting lists (sorted word
positions) of some documents. A phrase is found by intersecting the posting lists of its
words, each shifted by the word's place in the phrase, starting from the rarest word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import ALNUM, bounded, split_words, windows_within
from tarmac.operators.sizing import materialize

WINDOW_WORDS = 13
# Benchmark text that a task searches for at once; a larger benchmark is searched in parts.
PART_BYTES = 16 << 20

_INDEX_SCHEMA = "segment bigint, doc_ids array<{kind}>, starts binary, terms binary, ends binary, positions binary"
_MATCH_SCHEMA = "segment bigint, nth int, item_id {kind}, start int, stop int, near boolean"


def _array(scalar: pa.Scalar, kind) -> np.ndarray:
    return np.frombuffer(scalar.as_buffer(), kind) if scalar.is_valid else np.empty(0, kind)


def build_index(docs: DataFrame) -> DataFrame:
    """Positional index of ``docs`` (``doc_id``, ``text``), one row per segment of documents.

    ``positions`` holds the posting lists one after another, in the order of the sorted
    word hashes ``terms``; list i ends at ``ends[i]``. Word positions run through the
    segment, document k of it beginning at ``starts[k]``. Every word is indexed, so one index
    serves any benchmark. It is written to the shared folder.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(bounded(batches)):
            words = split_words(batch.column("text"), ALNUM)
            vocab = words.vocab_hashes()
            order = np.argsort(vocab)
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order))
            at = np.argsort(place[words.codes], kind="stable")
            ends = np.cumsum(np.bincount(words.codes, minlength=len(vocab))[order])
            columns = [words.starts.astype("<u4"), vocab[order], ends.astype("<u4"), at.astype("<u4")]
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([(task << 32) + number], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    *(pa.array([c.tobytes()], pa.binary()) for c in columns),
                ],
                ["segment", "doc_ids", "starts", "terms", "ends", "positions"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return materialize(docs.select("doc_id", "text").mapInArrow(segments, _INDEX_SCHEMA.format(kind=kind)), "postings")


class Phrases:
    """Windows of the benchmark items: the items' word hashes one after another, and where the windows of each length begin."""

    def __init__(self, items: pa.Table, words_in_window: int):
        words = split_words(items.column("text").combine_chunks(), ALNUM)
        self.hashes, counts = words.hashes(), words.counts
        self.ids = items.column("item_id").combine_chunks()
        self.groups = []
        for n in sorted({*np.minimum(counts, words_in_window).tolist()} - {0}):
            fits = counts >= n if n == words_in_window else counts == n
            at = windows_within(words.starts, n)
            of = np.searchsorted(words.starts, at, "right") - 1
            self.groups.append((n, at[fits[of]], of[fits[of]]))


def _find(phrases: Phrases, slop: int, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray):
    """Yields (window length, item, starts, exact) for each window with places in the segment."""
    if not len(terms):
        return
    term = np.minimum(np.searchsorted(terms, phrases.hashes), len(terms) - 1)
    begins = np.concatenate([[0], ends[:-1]])
    sizes = (ends - begins)[term]
    absent = np.concatenate([[0], np.cumsum(terms[term] != phrases.hashes)])
    for n, windows, of in phrases.groups:
        for i in np.flatnonzero(absent[windows + n] == absent[windows]):
            words = slice(windows[i], windows[i] + n)
            order = np.argsort(sizes[words], kind="stable")
            lists = [positions[begins[t] : ends[t]] for t in term[words][order]]
            start = lists[0] - order[0]
            exact = np.ones(len(start), bool)
            for place, own in zip(order[1:], lists[1:]):
                want = start + place
                at = np.searchsorted(own, want)
                off = np.minimum(np.abs(own[np.minimum(at, len(own) - 1)] - want), np.abs(own[np.maximum(at - 1, 0)] - want))
                near = off <= slop
                start, exact = start[near], (exact & (off == 0))[near]
                if not len(start):
                    break
            if len(start):
                yield n, of[i], start, exact


def search_index(index: DataFrame, items: pa.Table, words_in_window: int = WINDOW_WORDS, slop: int = 2) -> DataFrame:
    """Places of the items' windows: ``segment, nth, item_id, start, stop, near``.

    ``nth`` is the document's place in the segment; ``start`` and ``stop`` are word positions
    in the document. Overlapping places of one item in a document are merged. ``near`` marks
    proximity matches: every word stands within ``slop`` words of its place in the phrase.
    """
    phrases = index.sparkSession.sparkContext.broadcast(Phrases(items, words_in_window))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = phrases.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                docs = _array(row["starts"], "<u4").astype(np.int64)
                lists = _array(row["terms"], "<u8"), _array(row["ends"], "<u4").astype(np.int64), _array(row["positions"], "<u4").astype(np.int64)
                found = []
                for length, of, start, exact in _find(known, slop, *lists):
                    stop = start + length
                    doc = np.searchsorted(docs, start, "right") - 1
                    inside = (start >= 0) & (stop <= docs[np.minimum(doc + 1, len(docs) - 1)])
                    for near, these in ((False, inside & exact), (True, inside & ~exact)):
                        n = int(these.sum())
                        found.append((np.full(n, of), doc[these], start[these], stop[these], np.full(n, near)))
                if not found:
                    continue
                item, doc, start, stop, near = map(np.concatenate, zip(*found))
                order = np.lexsort((start, near, item, doc))
                item, doc, start, stop, near = (x[order] for x in (item, doc, start, stop, near))
                new = np.ones(len(item), bool)
                # Equally long windows of one item: starts and ends rise together within a group.
                new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (near[1:] != near[:-1]) | (start[1:] > stop[:-1])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(item)) - 1 if len(item) else first
                begin = docs[doc[first]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(first), row["segment"].as_py()), pa.int64()), pa.array(doc[first], pa.int32()),
                        known.ids.take(pa.array(item[first], pa.int64())), pa.array(start[first] - begin, pa.int32()),
                        pa.array(stop[last] - begin, pa.int32()), pa.array(near[first]),
                    ],
                    ["segment", "nth", "item_id", "start", "stop", "near"],
                )

    kind = {pa.int64(): "bigint", pa.int32(): "int"}.get(items.schema.field("item_id").type, "string")
    return index.mapInArrow(search, _MATCH_SCHEMA.format(kind=kind))


def _documents(index: DataFrame) -> DataFrame:
    """One row per indexed document: its place in the index, id and number of words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, ids, starts in zip(*(batch.column(c) for c in ("segment", "doc_ids", "starts"))):
                n = np.diff(_array(starts, "<u4").astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment.as_py()] * len(n), pa.int64()), pa.array(np.arange(len(n)), pa.int32()), ids.values, pa.array(n)],
                    ["segment", "nth", "doc_id", "n_words"],
                )

    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    return index.select("segment", "doc_ids", "starts").mapInArrow(rows, f"segment bigint, nth int, doc_id {kind}, n_words bigint")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hit words and items of each document from its merged places."""
    for batch in batches:
        hits, items, near, names = [], [], [], []
        for places in batch.column("places").to_pylist():
            exact = sorted((p["start"], p["stop"]) for p in places or () if not p["near"])
            total, done = 0, 0
            for start, stop in exact:
                total += max(0, stop - max(start, done))
                done = max(done, stop)
            own = sorted({str(p["item_id"]) for p in places or () if not p["near"]})
            hits.append(total)
            items.append(len(own))
            near.append(len({p["item_id"] for p in places or ()}) - len(own))
            names.append(hashlib.sha256(",".join(own).encode()).hexdigest())
        kept = batch.drop_columns(["places"])
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(hits, pa.int64()), pa.array(items, pa.int64()), pa.array(near, pa.int64()), pa.array(names, pa.string())],
            [*kept.schema.names, "n_hit", "n_items", "n_near_items", "items_sha256"],
        )


def contamination(docs: DataFrame, benchmark: DataFrame, words_in_window: int = WINDOW_WORDS, slop: int = 2) -> DataFrame:
    """Per row of ``docs`` how much of it is text of ``benchmark`` (``item_id``, ``text``).

    A document word is hit when it lies in an exact place of a window of an item; an item
    with fewer words is one window. ``contaminated`` means that at least a twentieth of the
    words are hit. ``n_near_items`` counts items that match by proximity only. A null text
    has no words; null or empty items match nothing; repeated rows are judged one by one.
    The benchmark is searched in parts of bounded size, one after another, so that neither the
    driver nor a worker ever holds more than one of them; the matches of each are written.
    """
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // PART_BYTES))
    tables = (items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == p).toArrow() for p in range(parts))
    index = build_index(docs)
    found = [materialize(search_index(index, part, words_in_window, slop), "matches") for part in tables]
    matches = reduce(DataFrame.unionByName, found)
    places = matches.groupBy("segment", "nth").agg(F.collect_list(F.struct("item_id", "start", "stop", "near")).alias("places"))
    joined = _documents(index).join(places, ["segment", "nth"], "left").select("doc_id", "n_words", "places")
    kind = joined.schema["doc_id"].dataType.simpleString()
    counted = joined.mapInArrow(
        _digest, f"doc_id {kind}, n_words bigint, n_hit bigint, n_items bigint, n_near_items bigint, items_sha256 string"
    )
    return counted.withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))
