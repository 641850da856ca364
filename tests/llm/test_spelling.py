"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tarmac.llm.spelling import spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: Counter, letters: int, least: int, times: int) -> list[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    lead = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in lead.items() if words[v] >= times * words[w]}
    out = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None))
    return sorted(out)


@pytest.mark.parametrize("block_words", [3, 1024])
def test_variants_of_made_up_words(spark, block_words):
    # Made up for the test: chains of ever rarer spellings, ties, many words with the same start, one very long word.
    counts = Counter({"letters": 1000, "leters": 100, "leter": 20, "lettres": 7, "lexters": 4, "xetters": 1000, "éléments": 50, "elements": 10, "élements": 10})
    counts.update({f"common{c}": i + 1 for i, c in enumerate("abcdefghijklmnopqrstuvwxyz")})
    counts.update({f"{c}ending": 30 * (i + 1) for i, c in enumerate("abcdefgh")})
    counts.update({"a" * 9000: 3, "a" * 9001: 30, "ab": 9, "ba": 9, "a": 90})
    rows = [(w, n // 2) for w, n in counts.items()] + [(w, n - n // 2) for w, n in counts.items()] + [(None, 5)]
    words = spark.createDataFrame(rows, "word string, n long")
    for limits in ((6, 5, 5), (1, 1, 2)):
        got = spelling_variants(words, *limits, block_words=block_words)
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert sorted(map(tuple, got.collect())) == expected(counts, *limits)


def test_words_of_documents(both):
    for docs, rows in both:
        want = Counter()
        for i, text in rows:
            for word in re.findall("[A-Za-zÀ-ÿ]{6,}", text or ""):
                want[i, re.sub("[A-Z]", lambda m: m[0].lower(), word)] += 1
        got = Counter()
        for r in word_counts(docs).collect():
            got[r.doc_id, r.word] += r.n
        assert got == want


def test_empty_table(spark):
    assert spelling_variants(word_counts(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
