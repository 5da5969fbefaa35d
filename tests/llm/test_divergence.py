"""Source divergence against sums over all terms with Python's own integers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from churnwatch.llm.divergence import source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _value(p, q):
    return (p - q) ** 2 // q


def _ranked(values, limit=None):
    ordered = sorted(values, key=lambda v: (-v[1], v[0].encode()))
    return [(item, value, rank) for rank, (item, value) in enumerate(ordered[:limit], 1)]


def _expected(docs, top):
    counts, found_in = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((x or "" for x in row) for row in docs):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        found_in[lang].update(set(terms))
    rows = set()
    for lang, docs_with in found_in.items():
        kept = [t for t, n in docs_with.items() if n >= 3]

        def shares(own, kept=kept):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 1) // (total + len(kept)) for t in kept}

        sources = {s: c for (of, s), c in counts.items() if of == lang}
        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(o, sum(_value(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            telling = [(t, _value(p[s][t], q[t])) for t in kept if sources[s][t] and p[s][t] > q[t]]
            rows |= {(lang, s, "pair", *r) for r in _ranked(pairs)} | {(lang, s, "term", *r) for r in _ranked(telling, top)}
    return rows


def _rows(spark, docs, top=200):
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, term int")
    rows = [tuple(r) for r in source_divergence(table, top_terms=top).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_divergence_matches_sums_over_all_terms(spark):
    draw = random.Random(3)
    # Made up for the test: words of uneven frequency, with accents, capitals and other scripts.
    words = [f"{a}{b}" for a in ("The", "an", "é", "ÀB", "日本", "x") for b in "abcdefghijklmnopqrstuvwxyz" * 2] + ["und"] * 40
    docs = [(draw.choice(["en", "de", None]), draw.choice(["web", "books", "Ümlaut", None]),
             draw.choice([" ", "-", "\n7"]).join(draw.choices(words, k=draw.choice([1, 30, 400])))) for _ in range(90)]
    docs += [("en", "silent", None), ("en", "blank", " 12 "), ("fr", "a", "once"), ("fr", "b", None), ("it", "alone", "uno uno uno"), docs[0], docs[0]]
    for top in (200, 7):
        assert _rows(spark, docs, top) == _expected(docs, top)


def test_sources_without_common_terms_have_pairs_of_value_0(spark):
    assert _rows(spark, [("fr", "a", "once"), ("fr", "b", None)]) == {("fr", "a", "pair", "b", 0, 1), ("fr", "b", "pair", "a", 0, 1)}


def test_no_documents_have_no_divergence(spark):
    assert _rows(spark, []) == set()
