"""Joins documents whose sets of word n-grams are similar, by T-occurrence search.

Documents at or above a Jaccard similarity share at least T n-grams. In a shard, an
inverted index maps each n-gram to the documents that hold it. For one document, the lists
of its rare n-grams are merged and counted; only documents met often enough are probed, by
binary search, in the long lists (DivideSkip). The shards come from min-hash bands, which
bring every similar pair together but for one in a thousand million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.bloom import key_filter
from tarmac.llm.components import connected_components
from tarmac.llm.text import LOWER, bounded, mix, split_words, window_hashes
from tarmac.operators.sizing import materialize

MISSED = 1e-9
MOST_HASHES = 500
# N-grams of a shard's documents together; a larger family of candidates is cut into blocks.
SHARD_GRAMS = 2_000_000
# Weight of a probe against a merged entry when long lists are set apart.
PROBE_WEIGHT = 0.01
# Long lists are merged too where candidates would need more probes than this share of their entries.
PROBED_SHARE = 0.1
PROBES_AT_ONCE = 1 << 18


def _grams(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-grams of each text; fewer than n words count as one gram."""
    words = split_words(texts, LOWER)
    hashes = words.hashes()
    whole = window_hashes(hashes, n)
    for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        if end - start >= n:
            yield np.unique(whole[start : end - n + 1])
        elif end > start:
            yield window_hashes(np.append(hashes[start:end], np.uint64(end - start)), end - start + 1)
        else:
            yield np.empty(0, np.uint64)


def _bands(percent: int) -> tuple[int, int]:
    """Bands and rows a band: the most selective choice that still misses fewer than MISSED."""
    most = (1, 1)
    for rows in range(1, 64):
        hit = (percent / 100) ** rows
        bands = 1 if hit == 1 else math.ceil(math.log(MISSED) / math.log(1 - hit))
        if bands * rows > MOST_HASHES:
            break
        most = (bands, rows)
    return most


def _sketch(n: int, percent: int):
    """Task function: texts to the size, fingerprint and bands of their sets."""
    bands, rows = _bands(percent)
    factors = np.random.default_rng(7).integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    number = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def least(grams: np.ndarray) -> np.ndarray:
        short = (grams >> np.uint64(32)).astype(np.uint32)
        found = np.full(len(factors), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(short), 1024):
            np.minimum(found, (factors[:, None] * short[at : at + 1024]).min(axis=1), out=found)
        return found

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            sizes, sums, xors, keys = [], [], [], []
            for grams in _grams(batch.column("text"), n):
                sizes.append(len(grams))
                sums.append(int(mix(grams).sum()))
                xors.append(int(np.bitwise_xor.reduce(grams)) if len(grams) else 0)
                keys.append(least(grams).reshape(bands, rows))
            key = number.copy()[None, :].repeat(len(keys), 0)
            cells = np.array(keys, np.uint64).reshape(len(keys), bands, rows)
            for r in range(rows):
                key = mix(key * np.uint64(31) + cells[:, :, r])
            flat = pa.array(key.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                    pa.array(np.array(sums, np.uint64).view(np.int64)), pa.array(np.array(xors, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * bands, pa.int32()), flat),
                ],
                ["doc_id", "text_key", "n_grams", "sum", "xor", "bands"],
            )

    return sketch


def _sets(n: int):
    """Task function: documents with their shards to one row per shard with the set packed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            packed = pa.array([g.tobytes() for g in _grams(batch.column("text"), n)], pa.binary())
            shards = batch.column("shards")
            of = pa.array(np.repeat(np.arange(len(shards)), shards.value_lengths().to_numpy(zero_copy_only=False)))
            own = [batch.column(c).take(of) for c in ("doc_id", "text_key", "copies")]
            yield pa.RecordBatch.from_arrays(
                [shards.flatten(), batch.column("sides").flatten(), *own, packed.take(of)],
                ["shard", "side", "doc_id", "text_key", "copies", "grams"],
            )

    return pack


def search_shard(
    sets: list[np.ndarray], percent: int, copies: np.ndarray, sides: np.ndarray, probe_weight: float = PROBE_WEIGHT
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Finds all similar pairs of sets (sorted, by size rising).

    Returns links that join all sets connected by similarity, and for each set the number of
    ``copies`` of those similar to it. Sets on the same side, unless it is -1, meet elsewhere.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    n = len(sets)
    owner = np.repeat(np.arange(n), sizes)
    terms, rank = np.unique(np.concatenate(sets) if n else np.empty(0, np.uint64), return_inverse=True)
    postings = np.sort(rank.astype(np.int64) * n + owner)
    ends = np.cumsum(np.bincount(rank, minlength=len(terms)))
    begins = ends - np.bincount(rank, minlength=len(terms))
    first = np.cumsum(sizes) - sizes
    label, links, n_links = np.arange(n), [], np.zeros(n, np.int64)
    for x in range(n):
        own = rank[first[x] : first[x] + sizes[x]]
        low = int(np.searchsorted(sizes, -(-percent * sizes[x] // 100)))
        if low >= x or not len(own):
            continue
        lengths = ends[own] - begins[own]
        own = own[np.argsort(lengths, kind="stable")]
        needed = -(-percent * int(sizes[x] + sizes[low]) // (100 + percent))
        apart = min(needed - 1, int(needed / (probe_weight * math.log2(lengths.max() + 1) + 1)))
        merged = np.concatenate([postings[begins[t] : ends[t]] - t * n for t in own[: len(own) - apart]])
        met = np.bincount(merged, minlength=n)[low:x]
        candidates = np.flatnonzero((met >= max(1, needed - apart)) & ((sides[low:x] != sides[x]) | (sides[x] < 0))) + low
        far = own[len(own) - apart :]
        if len(candidates) * apart > PROBED_SHARE * (ends[far] - begins[far]).sum():
            merged = np.concatenate([postings[begins[t] : ends[t]] - t * n for t in far])
            shared = (met + np.bincount(merged, minlength=n)[low:x])[candidates - low]
        else:
            shared, step = met[candidates - low], max(1, PROBES_AT_ONCE // max(1, apart))
            for i in range(0, len(candidates), step):
                keys = far[:, None] * n + candidates[i : i + step]
                at = np.minimum(np.searchsorted(postings, keys), len(postings) - 1)
                shared[i : i + step] += (postings[at] == keys).sum(axis=0)
        similar = candidates[100 * shared >= percent * (sizes[x] + sizes[candidates] - shared)]
        n_links[x] += copies[similar].sum()
        n_links[similar] += copies[x]
        groups, at = np.unique(label[similar], return_index=True)
        links += [(x, y) for y in similar[at].tolist()]
        label[np.isin(label, groups)] = label[x]
    return links, n_links


def _search(percent: int):
    def search(shard: pa.Table) -> pa.Table:
        # A row that is repeated brings its set again.
        keys, first = np.unique(shard.column("text_key").to_numpy(), return_index=True)
        grams = shard.column("grams")
        sets = [np.frombuffer(grams[i].as_py(), np.uint64) for i in first.tolist()]
        order = np.argsort([len(g) for g in sets], kind="stable")
        ids, copies, sides = (shard.column(c).to_numpy()[first][order] for c in ("doc_id", "copies", "side"))
        found, n_links = search_shard([sets[i] for i in order], percent, copies, sides)
        links, linked = np.array(found, np.int64).reshape(-1, 2), np.flatnonzero(n_links)
        none = [pa.nulls(k, pa.int64()) for k in (len(links), len(linked))]
        columns = [(ids[links[:, 0]], none[1]), (ids[links[:, 1]], none[1]), (none[0], keys[order][linked]), (none[0], n_links[linked])]
        return pa.table(
            [pa.chunked_array([pa.array(part, pa.int64()) for part in c]) for c in columns], ["a", "b", "text_key", "n_links"]
        )

    return search


def _shards(families: DataFrame, limit: int) -> DataFrame:
    """Adds the shards of each candidate. A family over the limit is cut into blocks, and each pair of blocks meets.

    Where two blocks meet, the side tells them apart; a block alone and whole families have the side -1.
    """
    sizes = families.groupBy("family").agg(F.sum("n_grams").alias("grams"))
    total = sizes.agg(F.coalesce(F.sum("grams"), F.lit(0))).first()[0]
    joined = families.join(sizes.withColumn("blocks", F.expr(f"grams div {limit} + 1")), "family")
    joined = joined.withColumn("block", F.expr("pmod(xxhash64(doc_id, text_key), blocks)"))
    pairs = "transform(sequence(0L, blocks - 1), o -> xxhash64(family, least(o, block), greatest(o, block)))"
    return joined.select(
        "doc_id", "text_key", "copies",
        F.expr(f"IF(blocks > 1, {pairs}, array(pmod(xxhash64(family), {4 * total // limit + 1})))").alias("shards"),
        F.expr("transform(sequence(0L, blocks - 1), o -> IF(o = block, -1L, block))").alias("sides"),
    )


def similar_documents(docs: DataFrame, n: int = 3, percent: int = 90, shard_grams: int = SHARD_GRAMS) -> DataFrame:
    """Groups documents (``doc_id``, ``text``) connected by links of a Jaccard similarity of ``percent`` or more.

    The sets are distinct n-grams of words, A-Z lower-cased. Returns per row of ``docs``
    ``doc_id, n_grams, component_id, n_links``: the least id reachable over links, and the
    number of other rows with an id whose set is similar to the row's own. Documents with
    equal sets are compared once. A text without words has the empty set and no links; a row
    without id has no component and no links; rows that repeat an id share a component.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    sketches = materialize(
        keyed.mapInArrow(
            _sketch(n, percent), "doc_id long, text_key long, n_grams long, `sum` long, `xor` long, bands array<long>"
        ),
        "sketches",
    )
    own = ["n_grams", "sum", "xor"]
    linked = sketches.filter("n_grams > 0 AND doc_id IS NOT NULL")
    alone = linked.groupBy(*own).agg(F.min("doc_id").alias("least"), F.expr("min_by(struct(text_key, bands), doc_id)").alias("of"), F.count("*").alias("copies"))
    alone = materialize(alone.selectExpr("least AS doc_id", "of.text_key", "of.bands", "copies", *(f"`{c}`" for c in own)), "sets")
    copies = linked.select("doc_id", *own).join(alone.select(F.col("doc_id").alias("b"), *own), own).selectExpr("doc_id AS a", "b")

    banded = alone.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n")
    near = connected_components(banded.join(hubs, "band").selectExpr("doc_id AS a", "b").distinct())
    families = alone.join(near.selectExpr("node AS doc_id", "component AS family"), "doc_id")
    families = materialize(families.select("doc_id", "text_key", "n_grams", "copies", "family"), "families")
    members = _shards(families, shard_grams)
    # Only texts that may have candidates travel to the join.
    texts = key_filter(families, "doc_id", "text_key").possible(keyed)
    found = (
        texts.join(members, ["doc_id", "text_key"])
        .mapInArrow(_sets(n), "shard long, side long, doc_id long, text_key long, copies long, grams binary")
        .groupBy("shard")
        .applyInArrow(_search(percent), "a long, b long, text_key long, n_links long")
    )
    found = materialize(found, "links")
    groups = connected_components(found.filter("a <> b").select("a", "b").unionByName(copies.filter("a <> b")))
    others = found.filter("text_key IS NOT NULL").groupBy("text_key").agg(F.sum("n_links").alias("others"))
    counted = alone.join(others, "text_key", "left").select(*own, F.expr("copies - 1 + coalesce(others, 0)").alias("links"))
    return (
        sketches.select("doc_id", *own)
        .join(counted, own, "left")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id", "n_grams", F.coalesce("component", "doc_id").alias("component_id"),
            F.expr("IF(doc_id IS NULL, 0L, coalesce(links, 0L))").alias("n_links"),
        )
    )
