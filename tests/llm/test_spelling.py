"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from churnwatch.llm.spelling import spelling_variants

# Invented words: changed, missing, added and doubled letters, accents, short and rare ones.
COUNTS = {"account": 80, "acount": 9, "accounnt": 5, "accoumt": 16, "acoumt": 5, "accoun": 5, "renewal": 30, "renewel": 6, "renewl": 6,
          "éclair": 40, "eclair": 8, "Éclair": 5, "aaaaaa": 25, "aaaaaaa": 5, "aaabaaa": 5, "support": 4, "supports": 9, "short": 50,
          "bridge": 10, "fridge": 10, "badger": 7, "a" * 3000: 6, "a" * 1500 + "b" + "a" * 1499: 5}


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(texts, dominance=5):
    runs = (w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and words[v] >= dominance * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def _rows(spark, texts):
    docs = spark.createDataFrame([(t, "extra") for t in texts], "text string, word string")
    return {tuple(r) for r in spelling_variants(docs).collect()}


def test_variants_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    words = [w.upper() if k % 7 == 0 and w.isascii() else w for w, n in COUNTS.items() for k in range(n)]
    # Made up for the test: random words of three letters, so that many are near each other.
    words += ["".join(draw.choices("abc", k=draw.randint(6, 8))) for _ in range(4000)]
    draw.shuffle(words)
    texts = [draw.choice([" ", ", ", "1", "\n"]).join(words[k: k + 300]) for k in range(0, len(words), 300)] + [None, "", " 12 ", "×÷"]
    want = _expected(texts)
    assert ("acoumt", "accoumt", "accoumt", 5, 3, 16) not in want and any(r[1] for r in want)
    assert _rows(spark, texts) == want


def test_forms_chain_to_their_root(spark):
    texts = [" ".join(["planning"] * 150 + ["planing"] * 30 + ["plaing"] * 6)]
    rows = {r[0]: r[1:3] for r in _rows(spark, texts)}
    assert rows == {"planning": (None, "planning"), "planing": ("planning", "planning"), "plaing": ("planing", "planning")}


def test_no_documents_have_no_variants(spark):
    assert _rows(spark, []) == set() and _rows(spark, [None, ""]) == set()
