"""Spelling variants against a comparison of all pairs of words, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from kestrel.llm import stages
from kestrel.llm.spelling_variants import one_edit_pairs, spelling_variants


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("tile", [512, 9])
@pytest.mark.parametrize("letters,least,most", [("ab", 2, 7), ("abcé", 6, 9), ("aaaab", 6, 14)])
def test_pairs_equal_all_comparisons(spark, monkeypatch, letters, least, most, tile):
    monkeypatch.setattr(stages, "TILE_ROWS", tile)
    rnd = random.Random(1)
    words = sorted({"".join(rnd.choices(letters, k=rnd.randint(least, most))) for _ in range(300)})
    got = one_edit_pairs(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")).collect()
    assert sorted((r.word, r.other) for r in got) == [(a, b) for a in words for b in words if _near(a, b)]
    assert all(words[r.n] == r.word and words[r.other_n] == r.other for r in got)


def test_forms_and_roots_equal_plain_python(spark):
    rnd = random.Random(2)
    counts = {"planet": 900, "planets": 150, "planeta": 150, "plxnets": 30, "plxnetz": 5, "Àplanet": 6, "long" * 2_000: 5, "plane": 999, "rare" * 2: 4}
    counts |= {"".join(rnd.choices("ab", k=6)): rnd.choice([5, 6, 30, 200, 1_100]) for _ in range(60)}
    runs = [w.upper() if i % 3 == 0 and w.isascii() else w for w, c in counts.items() for i in range(c)]
    rnd.shuffle(runs)
    texts = [" 1,日".join(runs[i:i + 40]) for i in range(0, len(runs), 40)] + [None, "", "..."]
    words = {w: c for w, c in Counter(counts).items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {w: f for w, others in near.items() if others and words[f := min(others, key=lambda v: (-words[v], v))] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = spelling_variants(docs).collect()
    assert sorted(map(tuple, got)) == sorted((w, form.get(w), root(w), c, len(near[w]), words.get(form.get(w))) for w, c in words.items())
    assert root("plxnetz") == "planet"
    assert spelling_variants(docs.limit(0)).collect() == []
