"""Spelling variants against brute force over made-up words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from martlake.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    forms, found = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        found[word] = len(near)
    roots = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        roots[word] = root
    return {w: (forms[w], roots[w], n, found[w], counts.get(forms[w])) for w, n in counts.items()}


def _words(rng: random.Random) -> list[str]:
    parts = ["ba", "ab", "no", "on", "é", "ß", "a", "b", "rst", "tsr", "漢", "😀"]
    words = {"".join(rng.choices(parts, k=rng.randrange(1, 6))) for _ in range(700)}
    return sorted(words | {"a" * 300, "a" * 301, "a" * 299 + "b", "ÿ", "÷"})


@pytest.mark.parametrize("box,leaf", [(20, 4), (8192, 128)])
def test_variants_equal_brute_force(spark, monkeypatch, box, leaf):
    monkeypatch.setattr(spelling, "BOX", box)
    monkeypatch.setattr(spelling, "LEAF", leaf)
    rng = random.Random(box)
    counts = {w: int(10 ** rng.uniform(0, 6)) for w in _words(rng)}
    odd = [(None, 3), ("", 4), ("ab", None)]
    words = spark.createDataFrame([(w, n) for w, n in counts.items() if w != "ab"] + odd, "word string, n long")
    counts.pop("ab", None)
    found = {r.word: tuple(r[1:]) for r in spelling.group_variants(words).collect()}
    assert found == _expected(counts)
    assert max(f[3] for f in found.values()) > 3 and any(f[0] and f[1] != f[0] for f in found.values())


def test_chains_of_forms_lead_to_their_end(spark):
    words = ["a" * i + "b" * (20 - i) for i in range(14)]
    counts = {w: 5 ** i for i, w in enumerate(words)}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.root for r in found} == {words[-1]}
    assert {r.word: r.form for r in found} == dict(zip(words, words[1:] + [None]))


def test_words_of_odd_texts(spark):
    texts = [None, "", "12 34", "Straße straße STRAßE", "naïve×naïve Ünal ünal", "naïve×naïve Ünal ünal", "x漢y"]
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string")
    assert dict(spelling.count_words(docs).collect()) == \
        {"straße": 3, "naïve×naïve": 2, "Ünal": 2, "ünal": 2, "x": 1, "y": 1}
    assert spelling.group_texts(docs.limit(0)).count() == 0
    assert spelling.group_texts(docs, letters=2, occurrences=2).count() == 4


def test_routes_reach_every_box_with_a_near_word():
    rng = np.random.default_rng(5)
    points = spelling.letter_counts(["".join(w) for w in rng.choice(list("abcdef"), (400, 7))])
    tree = spelling.fit_tree(points, 16)
    at, home = spelling.route(tree, points, False, False)
    assert sorted(at) == list(range(400)) and len(set(home)) > 8
    own = dict(zip(at.tolist(), home.tolist()))
    reached = set(zip(*[x.tolist() for x in spelling.route(tree, points, True, True)]))
    for i in range(400):
        for j in np.flatnonzero(np.abs(points - points[i]).sum(axis=1) <= 2):
            assert (i, own[int(j)]) in reached
