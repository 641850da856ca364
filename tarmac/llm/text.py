"""Vectorised word handling for Arrow batches inside Spark tasks.

A batch of texts becomes one flat array of word codes with a start offset per text, so
that hashing, shingling and window work is done by NumPy over many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20
# For work that needs some fifty times the memory of its text.
SMALL_SLICE_BYTES = 2 << 20

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Letters (lower-cased A-Z), digits and everything outside ASCII; the rest separates words.
ALNUM = bytes(b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in LOWER)

_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of a batch of texts: ``vocab[codes[starts[i]:starts[i + 1]]]`` are those of text i."""

    codes: np.ndarray
    vocab: pa.Array
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def vocab_bytes(self) -> list[bytes]:
        return self.vocab.cast(pa.large_binary()).to_pylist()

    def vocab_hashes(self) -> np.ndarray:
        """One 64-bit hash per distinct word, equal for equal words in every task."""
        return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in self.vocab_bytes()), np.uint64, len(self.vocab))

    def hashes(self) -> np.ndarray:
        """The hash of every word."""
        return self.vocab_hashes()[self.codes]


def bounded(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that one holds at most ``most`` bytes of text, or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(at, to - at)
            at = to
    # Spark keeps the worker for later tasks; what this one has freed goes back to the system.
    pa.default_memory_pool().release_unused()


def plain(texts: pa.Array, table: bytes | None = None) -> pa.Array:
    """Texts without nulls, each byte replaced by ``table``; multi-byte characters stay whole."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if table is None or not len(texts):
        return texts
    texts = pa.concat_arrays([texts, pa.array([""], pa.large_string())])
    _, offsets, data = texts.buffers()
    if data is None:
        return texts[:-1]
    changed = pa.py_buffer(data.to_pybytes().translate(table))
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, changed], offset=texts.offset)[:-1]


def split_words(texts: pa.Array, table: bytes | None = None) -> Words:
    """Words between ASCII white space, after ``table`` has replaced bytes. A null text has none."""
    lists = pc.ascii_split_whitespace(plain(texts, table))
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    values = lists.flatten()
    full = pc.greater(pc.binary_length(values), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    coded = values.filter(full).dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    return Words(
        coded.indices.to_numpy(zero_copy_only=False).astype(np.int64),
        coded.dictionary,
        before[np.concatenate([[0], ends])],
    )


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on all of them."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; the last n - 1 positions have none."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:size].copy()
    for j in range(1, n):
        out *= _STEP
        out += hashes[j : j + size]
    return mix(out)


def windows_within(starts: np.ndarray, n: int) -> np.ndarray:
    """Positions at which a window of n words ends inside its own text."""
    counts = np.maximum(np.diff(starts) - n + 1, 0)
    first = np.repeat(starts[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return first + np.arange(len(first))


def per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in one of the spans [start, end)."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(edges)[:size] > 0
