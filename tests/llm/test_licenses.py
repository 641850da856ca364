"""License labels against plain loops over words."""

from __future__ import annotations

import re
from collections import defaultdict

from tarmac.llm import licenses
from tarmac.llm.licenses import LEAST_SHARE, NEIGHBOURS, PARAGRAPHS, PHRASES, scan_licenses, template_pairs


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text: str | None) -> tuple[str, float]:
    """Labels and score: a template's pairs are followed through the text, each at most a few words off the last."""
    words, labels, best = words_of(text), set(), 0.0
    templates = defaultdict(list)
    for template, label, exact, n, place, a, b in template_pairs():
        templates[template, label, exact, n].append((place, a, b))
    for (_, label, exact, n), pairs in templates.items():
        hits = sorted((at - place, at, place) for at, seen in enumerate(zip(words, words[1:])) for place, *pair in pairs if tuple(pair) == seen)
        on_shift = {shift: len({place for s, _, place in hits if s == shift}) for shift, _, _ in hits}
        hits = [h for h in hits if on_shift[h[0]] > 1 or n == 1]
        spans, last = [], None
        for shift, at, place in hits:
            if last is None or shift - last > (0 if exact else NEIGHBOURS):
                spans.append([])
            spans[-1].append((at, place))
            last = shift
        for span in spans:
            done, count = (-1, -1), 0
            for at, place in sorted(span):
                if at > done[0] and place > done[1]:
                    done, count = (at, place), count + 1
            if not exact or count == n:
                best = max(best, count / n)
                if count >= LEAST_SHARE * n:
                    labels.add(label)
    return ",".join(sorted(labels)), best


def test_labels_equal_plain_loops(spark, both):
    whole = {label: "\n\n".join(texts) for label, texts in PARAGRAPHS.items()}
    made_up = [
        "Apache License, Version 1.1, not Version 2.0", *whole.values(), *(t for texts in PARAGRAPHS.values() for t in texts),
        whole["mit"].replace("hereby", "now").replace("copyright holders", "owners"), " ".join(reversed(whole["bsd"].split())),
        "copyright notice " * 50, "x " * 3000 + whole["isc"] + " y" * 3000 + whole["isc"], *PHRASES, *licenses.NAMES,
    ]
    docs = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    for table, rows in (*both, (docs, list(enumerate(made_up)))):
        got = scan_licenses(table).select("doc_id", "labels", "score").collect()
        assert sorted(map(str, map(tuple, got))) == sorted(str((i, *expected(t))) for i, t in rows)


def test_part_of_a_license_is_enough_and_a_near_name_is_not(spark):
    rows = [(1, "Apache License, Version 1.1, not Version 2.0"), (2, PARAGRAPHS["mit"][2]), (3, PARAGRAPHS["bsd"][4].replace("COPYRIGHT HOLDER OR", "REGENTS OR"))]
    got = {r.doc_id: (r.base_labels, r.labels) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("apache", "apache"), 2: ("", "mit"), 3: ("", "bsd")}
