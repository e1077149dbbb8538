"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from kinora.llm.spelling import spelling_variants


def apart(a: str, b: str) -> int:
    """Edit distance, by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def expected(texts):
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    words = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if n >= 2 and len(w) >= 7}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and apart(v, w) == 1] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(out)


@pytest.mark.parametrize("trie_words", [20_000, 7])
def test_variants_equal_all_pairs(spark, trie_words):
    """Invented words, some with letters added, missing or changed, in texts of odd kinds."""
    r = random.Random(3)
    words = ["".join(r.choices("abcé×", k=r.randint(6, 9))) for _ in range(60)]
    texts = []
    for w in words:
        at = r.randrange(len(w))
        texts += [" ".join([w] * r.choice([2, 3, 30, 300])), (w[:at] + w[at + 1:] + ",") * r.choice([1, 2, 3]),
                  (w[:at] + r.choice("abX") + w[at:] + " ") * 2, f"{w[:at]}b{w[at + 1:]}\n" * 20]
    long = "ab" * 40_000
    texts += [None, "", "ABCABCA abcabca ΑbcabcabcΑ", f"{long} {long} {long}c {long}c", texts[0], texts[0]]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n bigint")
    got = spelling_variants(docs, trie_words=trie_words).collect()
    assert sorted(tuple(r) for r in got if len(r.word) < 80_000) == expected(
        [t for t in texts if not t or len(t) < 80_000])
    assert {(r.n, r.n_near, r.form) for r in got if len(r.word) >= 80_000} == {(2, 1, None)}


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling_variants(docs).collect() == []
    assert spelling_variants(docs.limit(0)).collect() == []
