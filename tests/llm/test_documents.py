"""Document operators against brute force in plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tarmac.llm import decontamination, jobs, language_model, licenses, packing, quality, similarity, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def same(got, expected) -> None:
    assert Counter(map(tuple, got)) == Counter(map(tuple, expected))


def windows(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def test_quality_measurements(both):
    def measure(text):
        text = text or ""
        words = WORD.findall(text)
        count = Counter(windows(words, 3))
        repeated = {i + j for i, w in enumerate(windows(words, 3)) if count[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    for docs, rows in both:
        got = quality.quality_ledger(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        same(got.collect(), [(i, *measure(t)) for i, t in rows])


def test_rule_ablation_counts_what_one_rule_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (2,), (3,), (4,)], "failed_rules long")
    got = {r.rule: (r.failed, r.only_rejected) for r in quality.rule_ablation(ledger, "base").collect()}
    assert got == {"too_short": (2, 1), "repetitive": (2, 1)}
    assert ledger.filter(quality.passes("base")).count() == 2


def test_document_quality_names_the_rule_that_alone_rejects(spark, sf0001):
    got = jobs.document_quality(spark, sf0001).collect()
    names, mask = [name for name, _ in quality.RULES], quality.policy_mask(jobs.QUALITY_POLICY)
    failed = {r.doc_id: [n for i, n in enumerate(names) if r.failed_rules & mask & 1 << i] for r in got}
    alone = Counter(f[0] for f in failed.values() if len(f) == 1)
    assert alone and all(r.kept == (not failed[r.doc_id]) for r in got)
    for r in got:
        sole = failed[r.doc_id][0] if len(failed[r.doc_id]) == 1 else None
        assert (r.sole_rule, r.sole_rule_rejects) == (sole, alone[sole] if sole else None)


def similar_groups(rows, n, percent):
    sets = []
    for _, text in rows:
        words = WORD.findall(lower(text))
        sets.append(set(windows(words, n)) if len(words) >= n else {tuple(words)} if words else set())
    parent, links = {i: i for i, _ in rows if i is not None}, Counter()

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, (i, _) in enumerate(rows):
        for b, (j, _) in enumerate(rows[:a]):
            shared = len(sets[a] & sets[b])
            if i is not None and j is not None and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
                links.update((a, b))
    return [(i, len(s), None if i is None else root(i), links[a]) for a, ((i, _), s) in enumerate(zip(rows, sets))]


@pytest.mark.parametrize(("n", "percent", "limits"), [(3, 90, {}), (5, 80, {"shard_grams": 2000})])
def test_similar_documents(both, n, percent, limits):
    for docs, rows in both:
        same(similarity.similar_documents(docs, n, percent, **limits).collect(), similar_groups(rows, n, percent))


def test_a_chain_of_similar_documents_is_one_group(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[3 * i : 3 * i + 100])) for i in range(30)]
    groups = similarity.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), shard_grams=300).collect()
    same(groups, similar_groups(rows, 3, 90))
    assert {g.component_id for g in groups} == {0}


def kept_words(rows, window):
    first: dict[tuple, float] = {}
    order = [math.inf if i is None else i for i, _ in rows]
    for key, (_, text) in zip(order, rows):
        for w in windows(WORD.findall(text or ""), window):
            first[w] = min(first.get(w, math.inf), key)
    for key, (i, text) in zip(order, rows):
        words = WORD.findall(text or "")
        gone = {k + j for k, w in enumerate(windows(words, window)) if first[w] < key for j in range(window)}
        yield i, len(words), len(gone), tuple(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("limits", [{}, {"hot_strings": 2, "bucket_strings": 100}])
def test_repeated_passages_are_removed(both, limits):
    for docs, rows in both:
        left = substrings.remove_repeated_passages(docs.select("doc_id", "text"), **limits).collect()
        same([(r.doc_id, r.n_words, r.n_removed, tuple(WORD.findall(r.text or ""))) for r in left], kept_words(rows, 50))


def test_texts_without_repeats_keep_their_layout_and_columns(odd_docs, odd_rows):
    left = substrings.remove_repeated_passages(odd_docs).collect()
    assert all(r.start == 5 for r in left)
    untouched = Counter((r.doc_id, r.text) for r in left if not r.n_removed)
    assert not untouched - Counter(odd_rows)


def test_word_counts_and_base_score(both):
    def held(i):
        return i is not None and zlib.crc32(str(i).encode()) % 7 == 2

    for docs, rows in both:
        tokens = [(i, [*WORD.findall(lower(t)), None]) for i, t in rows]
        count = Counter(w for i, t in tokens if not held(i) for w in t)
        n = sum(count.values())
        base = lambda t: round(sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in t), 5)
        got = language_model.score_documents(docs).collect()
        same(
            [(*r[:5], round(r.base_score, 5)) for r in got],
            [(i, held(i), len(t), sum(count[w] > 0 for w in t), n, base(t)) for i, t in tokens],
        )
        assert all(r.score < 0 for r in got)


def test_model_beats_word_counts_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = [r for r in language_model.score_documents(docs).collect() if r.held_out]
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_a_filter_too_large_to_broadcast_gives_the_same_scores(both):
    for docs, _ in both:
        same(language_model.score_documents(docs, max_broadcast_bytes=0).collect(), language_model.score_documents(docs).collect())


def filter_of(keys, counts):
    import pyarrow as pa

    short = np.ascontiguousarray(language_model._short(keys, 0).view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()
    table = pa.table({"part": [0], "grams": [short], "counts": [counts.astype("<u4").tobytes()]})
    segment = language_model._segment(table).to_pylist()[0]
    return language_model.LogFrequencyFilter({0: (segment["highest"], segment["bits"])}, 0)


@pytest.mark.parametrize("n", [1, 1000, 1_000_000])
def test_unseen_pairs_stay_rare_in_a_filter_of_any_size(n):
    rng = np.random.default_rng(2)
    known = filter_of(rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2), rng.integers(2, 50, n))
    unseen = known.counts(rng.integers(0, 1 << 63, 100_000, np.uint64) * np.uint64(2))
    assert np.mean(unseen > 0) < 1.5 * language_model.FALSE_RATE


def test_filter_counts_are_close():
    rng = np.random.default_rng(1)
    keys, counts = rng.integers(0, 1 << 63, 5000, np.uint64) * np.uint64(2), rng.integers(1, 500, 5000)
    found = filter_of(keys, counts).counts(keys)
    stored = counts >= language_model.LEAST_COUNT
    assert (found[stored] * language_model.LEVEL_RATIO > counts[stored] * 0.999).all()
    assert np.mean(found[stored] <= counts[stored] * 1.001) > 0.98


def test_license_phrases(both):
    phrases = {tuple(p.split()): label for p, label in licenses.PHRASES.items()}

    def scan(text):
        words = ALNUM.findall(lower(text))
        found = [(i, label) for p, label in phrases.items() for i, w in enumerate(windows(words, len(p))) if w == p]
        starts = [i for i, _ in found]
        return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))

    for docs, rows in both:
        same([r[:6] for r in licenses.scan_licenses(docs).collect()], [(i, *scan(t)) for i, t in rows])


def test_a_changed_notice_is_still_found(spark):
    notice = " ".join(ALNUM.findall(lower(licenses.PARAGRAPHS["bsd"][0])))
    text = "some words before " + notice.replace("without modification", "without any modification") + " and after"
    found = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (found.n_base, found.base_labels, found.labels) == (0, "", "bsd")
    assert 0.9 <= found.score < 1


def test_packing_round_trip(both):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    for docs, rows in both:
        expected = []
        for i, text in rows:
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
            pieces = [(s, ids[s : s + 2048]) for s in range(0, len(ids), 2048)]
            expected += [(i, s // 2048, s, len(p), zlib.crc32(p.tobytes())) for s, p in pieces]
        got = packing.pack_documents(docs).collect()
        same([r[:5] for r in got], expected)
        ends: dict[int, int] = {}
        for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == ends.get(r.sequence_id, 0)
            ends[r.sequence_id] = r.offset + r.length
        assert max(ends.values()) <= 2048
        assert len(ends) <= 1.05 * sum(r.length for r in got) / 2048 + 1


def test_benchmark_text_is_found(spark, both, sf0001):
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text")
    items = items.unionByName(spark.createDataFrame([(900, "A b c"), (901, None), (902, " .")], "item_id long, text string"))
    known: dict[tuple, set] = {}
    for r in items.collect():
        words = ALNUM.findall(lower(r.text))
        for w in windows(words, min(13, len(words))) if words else ():
            known.setdefault(w, set()).add(r.item_id)
    lengths = {len(w) for w in known}

    def judge(text):
        words = ALNUM.findall(lower(text))
        hit, found = set(), set()
        for n in lengths:
            for i, w in enumerate(windows(words, n)):
                if w in known:
                    found |= known[w]
                    hit |= {*range(i, i + n)}
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        return len(words), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(words)

    for docs, rows in both:
        got = decontamination.contamination(docs, items)
        got = got.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
        same(got, [(i, *judge(t)) for i, t in rows])


def test_a_large_benchmark_is_searched_in_parts(spark, documents, sf0001, monkeypatch):
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    whole = decontamination.contamination(documents, items).collect()
    monkeypatch.setattr(decontamination, "PART_BYTES", 2000)
    same(decontamination.contamination(documents, items).collect(), whole)


def test_words_near_their_place_match_by_proximity(spark):
    phrase = [f"p{i}" for i in range(13)]
    docs = spark.createDataFrame([(1, " ".join([*phrase[:6], "extra", *phrase[6:]])), (2, " ".join(phrase[::-1]))], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(phrase))], "item_id long, text string")
    got = {r.doc_id: (r.n_items, r.n_near_items) for r in decontamination.contamination(docs, items).collect()}
    assert got == {1: (0, 1), 2: (0, 0)}


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        quality.quality_ledger(docs), similarity.similar_documents(docs), substrings.remove_repeated_passages(docs),
        language_model.score_documents(docs), licenses.scan_licenses(docs), packing.pack_documents(docs),
        decontamination.contamination(docs, items),
    ]
    assert [r.count() for r in results] == [0] * len(results)
