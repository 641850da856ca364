"""Groups spelling variants: words that differ by one letter, led by the most frequent.

If two words differ by one inserted, deleted or replaced letter, their common prefix and
suffix together reach the longer word's length less one, so one of the two covers half of it.
Words are therefore dealt out by their first and by their last half. Inside such a bucket,
words are rows of padded code-point matrices that are compared as a whole: a bucket is cut into
blocks, and every pair of blocks is a tile of its own, so that no task needs a whole bucket.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import bounded
from tarmac.operators.sizing import materialize

BLOCK_WORDS = 1024
# Words that one call compares, many small tiles or few large ones.
GROUP_WORDS = 32_768
_PAIRS_AT_ONCE = 1 << 17

# Latin letters in one byte each: A-Z lower-cased, U+00C0 to U+00FF as they are, the rest blank.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def word_counts(docs: DataFrame, least_letters: int = 6) -> DataFrame:
    """``doc_id, word, n`` for the distinct words of every row of ``docs`` (``doc_id``, ``text``).

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, with only A-Z
    lower-cased; shorter ones than ``least_letters`` are left out. A null text has none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            words, counts, per_doc = [], [], []
            for text in batch.column("text"):
                # Characters outside Latin-1 separate words, like any other that is no letter.
                found = Counter((text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split())
                long = [(w, n) for w, n in found.items() if len(w) >= least_letters]
                words.extend(w for w, _ in long)
                counts.extend(n for _, n in long)
                per_doc.append(len(long))
            rows = np.repeat(np.arange(batch.num_rows), per_doc)
            spelt = b" ".join(words).decode("latin-1").split(" ") if words else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(spelt, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "word", "n"]
            )

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, word string, n long")


def _pairs(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of one tile, many at once. ``ends``: for each row, where its tile ends."""
    left, apart, kept, size = np.arange(len(ends)), 1, [], 0
    while left.size:
        left = left[left + apart < ends[left]]
        kept.append((left, left + apart))
        size, apart = size + left.size, apart + 1
        if size >= _PAIRS_AT_ONCE or not left.size:
            yield tuple(np.concatenate(side) for side in zip(*kept))
            kept, size = [], 0


def _compare(words: np.ndarray, longer: int, tile: np.ndarray, block: np.ndarray, suffix: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs of rows one edit apart, among words of ``longer`` letters or one less. Rows are sorted by tile."""
    left_aligned = words.astype(f"U{longer}").view(np.uint32).reshape(-1, longer)
    if left_aligned.max() < 256:
        left_aligned = left_aligned.astype(np.uint8)
    short = left_aligned[:, -1] == 0
    right_aligned = left_aligned.copy()
    right_aligned[short] = np.roll(left_aligned[short], 1, axis=1)
    right_aligned = np.ascontiguousarray(right_aligned[:, ::-1])
    ends = np.searchsorted(tile, tile, "right")
    # Across two blocks, only words of different blocks are compared; block -1 is compared in itself.
    for a, b in _pairs(ends):
        wanted = ~(short[a] & short[b]) & ((block[a] != block[b]) | (block[a] < 0))
        a, b = a[wanted], b[wanted]
        prefix = (left_aligned[a] == left_aligned[b]).argmin(axis=1)
        tail = (right_aligned[a] == right_aligned[b]).argmin(axis=1)
        # Words that share both halves meet twice and count where they share the first.
        here = np.where(suffix[a], (prefix < longer // 2) & (tail >= longer // 2), prefix >= longer // 2)
        near = here & (prefix + tail >= longer - 1)
        yield np.stack([a[near], b[near]])


def _near_words(table: pa.Table) -> pa.Table:
    """Compares the words of all tiles of a group."""
    table = table.sort_by([("longer", "ascending"), ("tile", "ascending")])
    column = {c: table.column(c).to_numpy() for c in ("longer", "tile", "block", "suffix")}
    edges = [0, *(np.flatnonzero(np.diff(column["longer"])) + 1), table.num_rows]
    found = [np.empty((2, 0), np.int64)]
    for at, to in zip(edges, edges[1:]):
        words = np.array(table.column("word").slice(at, to - at).to_pylist())
        own = (column[c][at:to] for c in ("tile", "block", "suffix"))
        found.extend(pair + at for pair in _compare(words, int(column["longer"][at]), *own))
    a, b = np.concatenate(found, axis=1)
    rows, near = table.take(pa.array(np.concatenate([a, b]))), table.take(pa.array(np.concatenate([b, a])))
    return pa.table({"word": rows.column("word"), "near": near.column("word"), "near_n": near.column("n")})


def near_words(vocabulary: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, near, near_n`` for all words of ``vocabulary`` (``word``, ``n``; each word once) that are one edit apart."""
    half = "longer div 2"
    keyed = (
        vocabulary.selectExpr("word", "n", "explode(array(char_length(word), char_length(word) + 1)) AS longer")
        .selectExpr("*", "explode(array(false, true)) AS suffix")
        .withColumn("bucket", F.expr(f"xxhash64(longer, suffix, IF(suffix, right(word, {half}), left(word, {half})))"))
    )
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("size"))
    sizes = materialize(sizes.filter("size > 1").withColumn("blocks", F.expr(f"CAST(ceil(size / {block_words}) AS INT)")), "word-buckets")
    total = sizes.agg(F.sum(F.expr("size * blocks"))).first()[0] or 0
    tiled = (
        keyed.join(sizes, "bucket")
        .withColumn("own", F.expr("CAST(pmod(xxhash64(word), blocks) AS INT)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .selectExpr(
            "word", "n", "longer", "suffix", "IF(own = other, -1, own) AS block",
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        )
    )
    group = F.expr(f"pmod(tile, {total // GROUP_WORDS + 1})")
    return tiled.groupBy(group).applyInArrow(_near_words, "word string, near string, near_n long")


def spelling_variants(
    words: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Form and root of every word of ``words`` (``word``, ``n``; a word may come in many rows).

    Words of fewer letters or occurrences are left out. Two words are near if one inserted,
    deleted or replaced code point turns one into the other. A word's ``form`` is its most
    frequent near word, the least of equally frequent ones, if that is ``times`` as frequent;
    else null. Returns ``word, form, root, n, n_near, form_n``; ``root`` is where the forms of
    forms end, the word itself without any. Null words are left out.
    """
    counted = words.filter(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    vocabulary = materialize(counted.filter(F.col("n") >= least_count), "vocabulary")
    best = near_words(vocabulary, block_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.expr("min(struct(-near_n AS order, near, near_n))").alias("best")
    )
    leads = f"best.near_n >= {times} * n"
    found = vocabulary.join(best, "word", "left").selectExpr(
        "word", "n", "coalesce(n_near, 0L) AS n_near", f"IF({leads}, best.near, NULL) AS form", f"IF({leads}, best.near_n, NULL) AS form_n"
    )
    found = materialize(found, "word-forms")
    # Frequency grows by a factor with every form, so chains are short; each join halves what is left of them.
    roots, moved = found.filter("form IS NOT NULL").selectExpr("word", "form AS root"), True
    while moved:
        ahead = roots.selectExpr("word AS root", "root AS next")
        roots = materialize(roots.join(ahead, "root", "left").selectExpr("word", "coalesce(next, root) AS root", "next IS NOT NULL AS moved"), "word-roots")
        moved = not roots.filter("moved").isEmpty()
        roots = roots.select("word", "root")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
