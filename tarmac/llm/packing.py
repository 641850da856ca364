"""Packs tokenised documents into fixed-length training sequences.

Best-fit packing is planned over the histogram of lengths, which has at most one entry
per length, instead of over the documents. The plan says, for each length, which slots
its pieces take; a piece finds its slot by its rank among the pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.text import SMALL_SLICE_BYTES, bounded, split_words
from tarmac.operators.sizing import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
# Words whose ids a worker remembers; the others are encoded each time they turn up.
REMEMBERED_WORDS = 400_000
# Words encoded in one call: each result takes far more memory than its ids.
ENCODED_WORDS = 10_000

_encoders: dict[str, tuple] = {}


def _word_ids(words: list[str], path: str) -> list[bytes]:
    """Token ids of each word, four bytes an id. The vocabulary drops white space, so words encode on their own."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _encoders[path] = Tokenizer.from_file(path), {}
    tokenizer, known = _encoders[path]
    new = [w for w in words if w not in known]
    fresh = {}
    for at in range(0, len(new), ENCODED_WORDS):
        some = new[at : at + ENCODED_WORDS]
        encoded = tokenizer.encode_batch_fast(some, add_special_tokens=False)
        fresh.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(some, encoded))
    found = [fresh[w] if w in fresh else known[w] for w in words]
    for word in new[: max(0, REMEMBERED_WORDS - len(known))]:
        known[word] = fresh[word]
    return found


def _encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, each text closed by the end id, and where each text starts."""
    words = split_words(texts)
    ids = _word_ids(words.vocab.to_pylist(), path)
    ids.append(np.array([END_ID], "<u4").tobytes())
    codes = np.insert(words.codes, words.starts[1:], len(ids) - 1)
    starts = words.starts + np.arange(len(words.starts))
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat, first = np.frombuffer(b"".join(ids), "<u4"), np.concatenate([[0], np.cumsum(lengths)[:-1]])
    ends = np.concatenate([[0], np.cumsum(lengths[codes])])
    at = np.repeat(first[codes] - ends[:-1], lengths[codes]) + np.arange(ends[-1])
    return flat[at], ends[starts]


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    Also gives ``task`` and ``nth``, the position among the pieces of this length that
    the same task has made. A null or empty text is the end id alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in bounded(batches, most=SMALL_SLICE_BYTES):
            ids, starts = _encode(batch.column("text"), tokenizer)
            n = -(-np.diff(starts) // size)
            of = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
            begin = starts[of] + piece * size
            end = np.minimum(begin + size, starts[of + 1])
            length = end - begin
            order = np.argsort(length, kind="stable")
            runs = np.bincount(length, minlength=size + 1)
            nth = np.empty(len(of), np.int64)
            nth[order] = np.arange(len(of)) - np.repeat(np.cumsum(runs) - runs, runs)
            nth += made[length]
            made += runs
            crc = [zlib.crc32(ids[b:e]) for b, e in zip(begin.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(of)),
                    pa.array(piece, pa.int32()), pa.array(piece * size, pa.int64()), pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()), pa.array(np.full(len(of), task), pa.int32()), pa.array(nth, pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"
    )


def plan_slots(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Best-fit plan over lengths, longest first: rows of length, first rank, first sequence, per sequence, offset.

    The piece with rank r >= first rank of its length goes to sequence
    ``first sequence + (r - first rank) // per sequence``, at
    ``offset + (r - first rank) % per sequence * length``. Sequences with equal room are
    handled as one range, so the work depends on the number of lengths, not of pieces.
    """
    open_rooms: list[int] = []
    ranges: dict[int, list[tuple[int, int]]] = {}
    plan, sequences = [], 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in ranges:
                insort(open_rooms, room)
            ranges.setdefault(room, []).append((first, n))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(open_rooms, length)
            if at < len(open_rooms):
                room = open_rooms[at]
                first, n = ranges[room].pop()
                if not ranges[room]:
                    del ranges[room], open_rooms[at]
            else:
                room, first, n = size, sequences, -(-left // (size // length))
                sequences += n
            fit = room // length
            full, rest = divmod(min(left, n * fit), fit)
            plan.append((length, rank, first, fit, size - room))
            leave(room - fit * length, first, full)
            if rest:
                leave(room - rest * length, first + full, 1)
            leave(room, first + full + bool(rest), n - full - bool(rest))
            rank += full * fit + rest
            left -= full * fit + rest
    return np.array(plan, np.int64).reshape(-1, 5)


def _take_slots(plan: np.ndarray, most: int):
    """Task function that looks up each piece's slot by (length, rank)."""
    order = np.lexsort((plan[:, 1], plan[:, 0]))
    length, first_rank, sequence, fit, offset = plan[order].T
    keys = length * most + first_rank

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(keys, own * most + rank, "right") - 1
            nth = rank - first_rank[at]
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence[at] + nth // fit[at]), pa.array(offset[at] + nth % fit[at] * own)],
                [*kept.schema.names, "sequence_id", "offset"],
            )

    return take


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packs all rows of ``docs`` (``doc_id``, ``text``) into as few sequences of ``size`` tokens as best-fit finds.

    Only documents longer than a sequence are cut. Returns per piece ``doc_id, piece,
    start, length, ids_crc32, sequence_id, offset``; a sequence's pieces lie without gaps
    from offset 0. Repeated rows are packed each for itself, a null id stays null, and an
    empty table gives no rows. ``tokenizer`` defaults to the word vocabulary in the
    folder named by ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = materialize(token_pieces(docs, path, size), "pieces")
    made = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = made.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # One row per length: at most ``size`` rows, whatever the number of documents.
    histogram = {r.length: r.n for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    ranked = pieces.join(offsets.select("task", "length", "before"), ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank")
    )
    most = max(histogram.values(), default=0) + 1
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.drop("rank").schema)
    return ranked.mapInArrow(_take_slots(plan_slots(histogram, size), most), f"{schema}, sequence_id bigint, offset bigint")
