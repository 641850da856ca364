"""Scores texts with a bigram model whose counts live in a log-frequency Bloom filter.

Counts of word pairs are quantised on a logarithmic scale. An entry of level q is
inserted q times, once per level, so a reader finds the level by probing one level after
another until a probe fails. The counts are gathered from the whole corpus by a shuffle on
ranges of the hash. Each range becomes a segment of the filter, as large as its entries need
for a fixed rate of false positives. The filter grows with the corpus: up to a stated size its
segments are broadcast together; a larger one stays where it is, and the texts' word pairs
travel to the segments. Both ways probe the same bits and give the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import LOWER, bounded, mix, per_text, split_words
from tarmac.operators.sizing import materialize

# Ratio of the counts of neighbouring levels; counts below LEAST_COUNT are not stored.
LEVEL_RATIO = 1.4
LEAST_COUNT = 2
PROBES = 3
# Share of the keys without an entry of some level that seem to have one.
FALSE_RATE = 0.01
ENTRY_BITS = -PROBES / math.log(1 - FALSE_RATE ** (1 / PROBES))
PROBED_KEYS = 1 << 16
# Share of a token's probability that comes from the pair, the rest from the word alone.
PAIR_WEIGHT = 0.15
RANGE_TERMS = 1_000_000
# Largest filter that is broadcast. Every Python worker holds a copy.
MAX_BROADCAST_BYTES = 128 << 20

END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = "block long, doc_ids array<{kind}>, held_out binary, starts binary, codes binary, terms binary, counts binary, n_train long"


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Blocks one by one: a batch may hold many, and each is large."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def _packed(codes: np.ndarray) -> bytes:
    return pa.compress(codes.astype("<u4").tobytes(), codec="zstd", asbytes=True)


def _tokens(row: dict) -> tuple[np.ndarray, ...]:
    """Starts, codes, word hashes and held-out marks of a block."""
    starts = np.frombuffer(row["starts"], "<i8")
    codes = np.frombuffer(pa.decompress(row["codes"], int(starts[-1]) * 4, "zstd"), "<u4")
    return starts, codes, np.frombuffer(row["terms"], "<u8"), np.frombuffer(row["held_out"], bool)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token codes of a few documents, with each distinct word's hash and count in training documents."""
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(bounded(batches)):
        words = split_words(batch.column("text"), LOWER)
        vocab = np.append(words.vocab_hashes(), END)
        codes = np.insert(words.codes, words.starts[1:], len(vocab) - 1)
        starts = words.starts + np.arange(len(words.starts))
        held = batch.column("held_out").to_numpy(zero_copy_only=False)
        trained = codes[np.repeat(~held, np.diff(starts))]
        order = np.argsort(vocab)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        counts = np.bincount(trained, minlength=len(vocab))[order]
        ids = batch.column("doc_id")
        cells = (held.tobytes(), starts.astype("<i8").tobytes(), _packed(place[codes]), vocab[order].tobytes(), counts.astype("<i8").tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([(task << 32) + number], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                *(pa.array([c], pa.binary()) for c in cells), pa.array([len(trained)], pa.int64()),
            ],
            ["block", "doc_ids", "held_out", "starts", "codes", "terms", "counts", "n_train"],
        )


def _ranges(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the 2**bits ranges hold some of the sorted keys, and where the keys of each begin, with their end."""
    part = keys >> np.uint64(64 - bits)
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    return part[first].astype(np.int64), np.append(first, len(keys))


def _slices(values: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.array([values[i:j].tobytes() for i, j in zip(at[:-1], at[1:])], pa.binary())


def _word_requests(bits: int):
    """Task function: each block's words and their counts, by range of the hash."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                terms, counts = np.frombuffer(row["terms"], "<u8"), np.frombuffer(row["counts"], "<i8")
                parts, at = _ranges(terms, bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts), pa.array([row["block"]] * len(parts), pa.int64()), _slices(terms, at), _slices(counts, at)],
                    ["part", "block", "terms", "counts"],
                )

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Corpus counts of the words that each block asked for, and the number of distinct training words."""
    terms = [np.frombuffer(t, "<u8") for t in asked.column("terms").to_pylist()]
    counts = np.concatenate([np.frombuffer(c, "<i8") for c in asked.column("counts").to_pylist()])
    distinct, at = np.unique(np.concatenate(terms), return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, at, counts)
    ends = np.cumsum([len(t) for t in terms])
    replies = [x.astype("<i8").tobytes() for x in np.split(sums[at], ends[:-1])]
    return pa.table(
        {
            "block": asked.column("block"), "part": asked.column("part"), "counts": pa.array(replies, pa.binary()),
            "n_types": pa.array([int((sums > 0).sum()), *[0] * (len(terms) - 1)], pa.int64()),
        }
    )


def _pairs(starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Key of each token together with the one before it; a text begins after an end."""
    before = np.empty_like(hashes)
    before[1:] = hashes[:-1]
    before[starts[:-1]] = END
    return mix(before * _PAIR + hashes)


def _gram_requests(bits: int, training: bool):
    """Task function: distinct word pairs of a block, 5 bytes each, by range; of its training documents or of all."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                starts, codes, terms, held = _tokens(row)
                keys = _pairs(starts, terms[codes])
                keys, n = np.unique(keys[np.repeat(~held, np.diff(starts))] if training else keys, return_counts=True)
                parts, at = _ranges(keys, bits)
                short = np.ascontiguousarray(_short(keys, bits).view(np.uint8).reshape(-1, 8)[:, :5])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts), pa.array([row["block"]] * len(parts), pa.int64()), _slices(short, at), _slices(n.astype("<u4"), at)],
                    ["part", "block", "grams", "counts"],
                )

    return ask


def _long(grams: list[bytes]) -> np.ndarray:
    """Keys from their 5 stored bytes."""
    raw = np.frombuffer(b"".join(grams), np.uint8).reshape(-1, 5)
    keys = np.zeros((len(raw), 8), np.uint8)
    keys[:, :5] = raw
    return keys.view(np.uint64).ravel()


def _short(keys: np.ndarray, bits: int) -> np.ndarray:
    """The 40 bits of a key after those that name its range."""
    return (keys << np.uint64(bits)) >> np.uint64(24)


def _cell(keys: np.ndarray, level: int, probe: int, cells: np.ndarray | np.uint64) -> np.ndarray:
    seed = np.uint64((level * PROBES + probe + 1) * int(_PAIR) % (1 << 64))
    return (mix(keys + seed) % cells).astype(np.int64)


def _segment(asked: pa.Table) -> pa.Table:
    """Filter segment of one range of keys, and the highest level in it."""
    keys = _long(asked.column("grams").to_pylist())
    counts = np.frombuffer(b"".join(asked.column("counts").to_pylist()), "<u4")
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sums = np.add.reduceat(counts[order].astype(np.int64), first)
    often = sums >= LEAST_COUNT
    keys, levels = keys[first][often], 1 + np.floor(np.log(sums[often] / LEAST_COUNT) / math.log(LEVEL_RATIO) + 1e-9)
    highest = int(levels.max(initial=0))
    bits = np.zeros(math.ceil(levels.sum() * ENTRY_BITS / 8) * 8, bool)
    for level in range(1, highest + 1):
        for probe in range(PROBES):
            bits[_cell(keys[levels >= level], level, probe, np.uint64(len(bits)))] = True
    return pa.table(
        {"part": asked.column("part")[:1], "highest": pa.array([highest], pa.int64()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())}
    )


class LogFrequencyFilter:
    """Approximate counts: never too low by more than a level, seldom too high."""

    def __init__(self, segments: dict[int, tuple[int, bytes]], bits: int):
        """``segments``: the highest level and the bits of each range that has keys."""
        self.bits = bits
        self.highest, sizes = np.zeros(1 << bits, np.int64), np.zeros(1 << bits, np.int64)
        for part, (highest, data) in segments.items():
            self.highest[part], sizes[part] = highest, len(data)
        self.cells, self.begins = (sizes * 8).astype(np.uint64), np.cumsum(sizes) - sizes
        self.data = np.empty(int(sizes.sum()), np.uint8)
        for part, (_, data) in segments.items():
            self.data[self.begins[part] : self.begins[part] + len(data)] = np.frombuffer(data, np.uint8)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Approximate count of each key."""
        return _level_counts(self.levels(keys))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key, 0 for those without an entry, found in steps that need little memory."""
        steps = range(0, len(keys), PROBED_KEYS)
        return np.concatenate([self._probe(keys[i : i + PROBED_KEYS]) for i in steps] or [np.empty(0, np.uint8)])

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        part = (keys >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(keys), np.int64)
        short, begins, cells, highest = _short(keys, self.bits), self.begins[part], self.cells[part], self.highest[part]
        levels, left, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 1
        while len(left := left[highest[left] >= level]):
            for probe in range(PROBES):
                cell = _cell(short[left], level, probe, cells[left])
                left = left[(self.data[begins[left] + (cell >> 3)] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1]
            levels[left] = level
            level += 1
        return levels


def _level_counts(levels: np.ndarray) -> np.ndarray:
    return np.where(levels > 0, LEAST_COUNT * LEVEL_RATIO ** (levels - 1.0), 0.0)


def _look_up(asked: pa.Table, segment: pa.Table) -> pa.Table:
    """Levels of the pairs that each block asked one segment for; all 0 if the segment has no entries."""
    grams = asked.column("grams").to_pylist()
    found = {0: (s["highest"], s["bits"]) for s in segment.select(["highest", "bits"]).to_pylist()}
    # A filter of a single range takes the 40 bits from the top of a key.
    levels = LogFrequencyFilter(found, 0).levels(_long(grams) << np.uint64(24))
    at = np.cumsum([0, *(len(g) // 5 for g in grams)])
    return pa.table({"block": asked.column("block"), "part": asked.column("part"), "counts": _slices(levels, at)})


def _joined(answers: list[dict], kind) -> np.ndarray:
    """A block's answers in the order of its sorted keys."""
    return np.frombuffer(b"".join(a["counts"] for a in sorted(answers, key=lambda a: a["part"])), kind)


def _score(model, n_tokens: int, n_types: int):
    """Task function: blocks with the corpus counts of their words to one row per document.

    Levels of pairs come from ``model``, or where it is None from the answers in ``pair_answers``.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids in zip(_rows(batch.drop_columns(["doc_ids"])), batch.column("doc_ids")):
                starts, codes, terms, held = _tokens(row)
                exact = _joined(row["answers"], "<i8")
                share = (exact + 1) / (n_tokens + n_types + 1)
                before = np.empty(len(codes), np.int64)
                before[1:] = exact[codes[:-1]]
                before[starts[:-1]] = exact[np.searchsorted(terms, END)]
                pairs = _pairs(starts, terms[codes])
                if model is None:
                    together = _level_counts(_joined(row["pair_answers"], np.uint8))[np.unique(pairs, return_inverse=True)[1]]
                else:
                    together = model.value.counts(pairs)
                together = np.minimum(together, np.minimum(before, exact[codes]))
                # A word never seen before another one leaves its whole weight to the word alone.
                weight = np.where(before > 0, PAIR_WEIGHT, 0.0)
                smoothed = weight * together / np.maximum(before, 1) + (1 - weight) * share[codes]
                sums = [np.add.reduceat(np.log10(v), starts[:-1]) for v in (share[codes], smoothed)]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values, pa.array(held), pa.array(np.diff(starts)), pa.array(per_text(exact[codes] > 0, starts)),
                        pa.array(np.full(len(held), n_tokens)), *map(pa.array, sums),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return score


def score_documents(
    docs: DataFrame,
    held_out: str = "pmod(crc32(CAST(doc_id AS STRING)), 7) = 2",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` (``doc_id``, ``text``) under models of those not held out.

    Tokens are the words, A-Z lower-cased, and an end per document. ``base_score`` comes from
    exact word counts with one added to each; ``score`` from the bigram model in the filter.
    A null text is an end alone; a row without id trains and is scored; repeated rows count
    each; an empty table gives no rows. ``n_known`` counts tokens seen in training.
    """
    marked = docs.select("doc_id", "text", F.expr(f"coalesce({held_out}, false)").alias("held_out"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = materialize(marked.mapInArrow(_blocks, _BLOCK.format(kind=kind)), "tokens")
    asked, n_tokens = blocks.agg(
        F.coalesce(F.sum(F.length("terms") / 8), F.lit(0)), F.coalesce(F.sum("n_train"), F.lit(0))
    ).first()
    bits = max(4, math.ceil(math.log2(max(1, asked) / RANGE_TERMS + 1)))
    answers = materialize(
        blocks.select("block", "terms", "counts")
        .mapInArrow(_word_requests(bits), "part long, block long, terms binary, counts binary")
        .groupBy("part")
        .applyInArrow(_answer, "block long, part long, counts binary, n_types long"),
        "word_counts",
    )
    n_types = answers.agg(F.coalesce(F.sum("n_types"), F.lit(0))).first()[0]
    # Word pairs outnumber the words that blocks ask for about eight times.
    bits += 3
    asks = "part long, block long, grams binary, counts binary"
    texts = blocks.select("block", "starts", "codes", "terms", "held_out")
    asked = texts.mapInArrow(_gram_requests(bits, training=True), asks).select("part", "grams", "counts")
    segments = materialize(asked.groupBy("part").applyInArrow(_segment, "part long, highest long, bits binary"), "pair_filter")
    scored = blocks.drop("counts", "n_train").join(_by_block(answers, "answers"), "block")
    if (segments.agg(F.sum(F.length("bits"))).first()[0] or 0) <= max_broadcast_bytes:
        found = {row.part: (row.highest, bytes(row.bits)) for row in segments.toLocalIterator()}
        model = docs.sparkSession.sparkContext.broadcast(LogFrequencyFilter(found, bits))
    else:
        model = None
        asked = texts.mapInArrow(_gram_requests(bits, training=False), asks).select("part", "block", "grams")
        replies = asked.groupBy("part").cogroup(segments.groupBy("part")).applyInArrow(_look_up, "block long, part long, counts binary")
        scored = scored.join(_by_block(replies, "pair_answers"), "block")
    return scored.mapInArrow(
        _score(model, int(n_tokens), int(n_types)),
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def _by_block(answers: DataFrame, name: str) -> DataFrame:
    return answers.groupBy("block").agg(F.collect_list(F.struct("part", "counts")).alias(name))
