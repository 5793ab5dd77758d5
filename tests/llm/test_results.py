"""The corpus operators against brute force, exact round trips and texts made up to hold what they look for."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.llm import (decontamination, interpolation, mixing, pseudonyms, simhash,
                          spot_signatures, token_counts, toxicity)
from martlake.operators.components import connected_components

WORDS = [f"{a}{b}{c}" for a in "bcdfglm" for b in "aeiou" for c in ("nt", "rd", "st", "lm", "ck", "pe", "so")]


def _text(rng: random.Random, n: int) -> list[str]:
    return rng.choices(WORDS, k=n)


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _classes(n, linked):
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if label[i] != label[j] and linked(i, j):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(20)] + [(None, 1)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    both = {x for x in links if None not in x} | {x[::-1] for x in links if None not in x}
    expected = _classes(130, lambda i, j: (i, j) in both)
    assert found == {i: c for i, c in enumerate(expected) if i != c}


def test_fitted_budgets_are_nearest():
    rng = np.random.default_rng(2)
    for _ in range(40):
        lengths = rng.choice(np.arange(1, 60), 5, replace=False)
        counts = rng.integers(1, 4, 5)
        budget = int(rng.integers(0, (lengths * counts).sum() + 1))
        take = mixing.fit_counts(lengths, counts, budget, seed=3)
        even = mixing.even_counts(lengths, counts, budget, np.random.default_rng(3))
        possible = itertools.product(*[range(a, b + 1) for a, b in zip(even, counts)])
        assert (take >= even).all() and (take <= counts).all()
        assert 0 <= budget - (lengths * even).sum() <= lengths.max()
        assert abs((take * lengths).sum() - budget) == min(abs((np.array(p) * lengths).sum() - budget) for p in possible)


def test_every_length_gives_its_share():
    rng = np.random.default_rng(18)
    lengths = np.unique(np.exp(rng.normal(6, 1.5, 4000)).astype(int) + 1)
    counts = np.ones(len(lengths), dtype=int)
    takes = [mixing.fit_counts(lengths, counts, int(lengths.sum() * 0.7), seed) for seed in (1, 2)]
    for take in takes:
        assert take @ lengths == int(lengths.sum() * 0.7)
        assert [part.mean() for part in np.array_split(take, 4)] == pytest.approx([0.7] * 4, abs=0.03)
    assert (takes[0] != takes[1]).mean() > 0.2


def test_targets_share_what_full_sources_leave():
    assert mixing.source_targets([100, 10, 100], [3, 1, 2], 1.5, 2) == pytest.approx([177, 20, 118])
    assert mixing.source_targets([10, 1000], [3, 1], 1.5, 2) == pytest.approx([20, 1495])
    assert mixing.source_targets([], [], 1.5, 2) == []


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(_text(rng, 300)) for _ in range(40)]
    texts += [t.replace(t.split()[150], "other", 1) for t in texts[:20]] + ["", "a", "A"]
    prints = [simhash.fingerprint(t, 4) & (2 ** 64 - 1) for t in texts]
    expected = _classes(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 6)
    found = {r.doc_id: r.component_id for r in simhash.simhash_groups(_docs(spark, texts), 4, 6).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_language_model_prefers_seen_pairs(spark):
    rng = random.Random(7)
    follows = {w: rng.sample(WORDS, 3) for w in WORDS}

    def chain(n):
        found = [rng.choice(WORDS)]
        while len(found) < n:
            found.append(rng.choice(follows[found[-1]]))
        return " ".join(found)

    docs = _docs(spark, [chain(200) for _ in range(80)])
    held_out = F.col("doc_id") % 8 == 0
    scored = interpolation.score_texts(docs, ~held_out).filter(held_out)
    model, base, tokens = scored.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert base / tokens < -2 and model / tokens > -1


def _scored_plainly(texts, trains):
    """(n_tokens, n_known, train_tokens, base_score, score) of each text, token by token and without bins or chunks."""
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for t in texts]
    chains = [list(zip(["", *words], words)) for words in split]
    word, pair = Counter(), Counter()
    for chain, own in zip(chains, trains):
        word.update(w for _, w in chain if own)
        pair.update(chain if own else ())
    n, v = sum(word.values()), len(word)
    parts = lambda x, less: [(pair[x] - less) / max(word[x[0]] - less, 1), (word[x[1]] - less) / (n - less), 1 / (v + 1)]
    bucket = lambda x, less: int(math.log2(word[x[0]] - less + 1))
    seen = [(bucket(x, 1), parts(x, 1)) for chain, own in zip(chains, trains) if own for x in chain]
    mix = defaultdict(lambda: [1 / 3] * 3, {0: [0, 1 / 3, 1 / 3]})
    for _ in range(interpolation.EM_ROUNDS):
        sums = defaultdict(lambda: [0, 0.5, 0.5])
        for k, shares in seen:
            claims = [a * b for a, b in zip(mix[k], shares)]
            sums[k] = [a + b / sum(claims) for a, b in zip(sums[k], claims)]
        mix = defaultdict(lambda: [0, 0.5, 0.5], {k: [x / sum(s) for x in s] for k, s in sums.items()})
    return [(len(c), sum(word[w] > 0 for _, w in c), n, sum(math.log10((word[w] + 1) / (n + v + 1)) for _, w in c),
             sum(math.log10(sum(a * b for a, b in zip(mix[bucket(x, 0)], parts(x, 0)))) for x in c)) for c in chains]


@pytest.mark.parametrize("chunk", [5_000, 6_000_000])
def test_language_model_equals_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(interpolation, "CHUNK_CHARS", chunk)
    rng = random.Random(19)
    common = WORDS[:12]
    texts = [" ".join(rng.choice(common if rng.random() < 0.7 else WORDS) for _ in range(rng.choice([1, 30, 200]))) for _ in range(60)]
    texts += [" ".join(_text(rng, 3000)), None, "", " \t", "Never SEEN\u00a0words \x0b\u00c4 b", texts[0]]
    trains = [i % 7 != 2 and i != 64 for i in range(len(texts))]
    found = interpolation.score_texts(_docs(spark, texts), (F.col("doc_id") % 7 != 2) & (F.col("doc_id") != 64)).collect()
    rows = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found}
    for i, expected in enumerate(_scored_plainly(texts, trains)):
        assert rows[i][:3] == expected[:3]
        assert rows[i][3] == pytest.approx(expected[3]) and rows[i][4] == pytest.approx(expected[4], rel=0.02)


def test_language_model_weighs_all_texts_alike(spark, monkeypatch):
    monkeypatch.setattr(interpolation, "CHUNK_CHARS", 20_000)
    rng = random.Random(17)
    texts = [" ".join(_text(rng, 200)) for _ in range(40)] + [" ".join((WORDS * 2)[i:i + 200]) for i in range(40)]
    scores = [dict(interpolation.score_texts(_docs(spark, x), F.lit(True)).select("doc_id", "score").collect())
              for x in (texts, texts[::-1])]
    assert [scores[0][i] for i in range(80)] == pytest.approx([scores[1][79 - i] for i in range(80)])


def test_pseudonyms_are_valid_and_restorable(spark):
    # Made-up values of each format.
    values = ["4467920212765298", "4467-9202-1276-5298", "(743) 555-3824", "+1 743 555 3824", "233.1.171.25", "2024-02-29",
              "31.12.1999", "12/31/1999", "25/12/1990", "13/01/2001", "29/02/2000", "123-45-6789", "+44 20 7946 0958"]
    wrong = ["4467920212765299", "300.1.1.1", "2023-02-29", "000-45-6789", "29/02/2001", "32/12/1990"]
    value, new = F.col("value"), F.col("new")
    rows = spark.createDataFrame([(v,) for v in values + wrong], "value string") \
        .withColumn("new", pseudonyms.pseudonym(value, "key")).withColumn("back", pseudonyms.pseudonym(new, "key", back=True)).collect()
    assert all(r.back == r.value for r in rows)
    assert {r.value for r in rows if r.new == r.value} == set(wrong)
    docs = _docs(spark, [f"call {values[2]}, or {values[2]}; not {wrong[1]}.", "some.one@example.com wrote", "nothing 12"])
    found = sorted(pseudonyms.pseudonymize(docs, "key").collect())
    assert [r.n_replaced for r in found] == [2, 1, 0]
    phone = next(r.new for r in rows if r.value == values[2])
    assert found[0].text == f"call {phone}, or {phone}; not {wrong[1]}." and found[2].text == "nothing 12"


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(8)
    items = [_text(rng, 35) for _ in range(5)]
    edited = [w for i, w in enumerate(items[1]) if i not in (7, 19)]
    edited[12] = "changed"
    texts = [_text(rng, 80) + items[0] + _text(rng, 60), edited + _text(rng, 300), _text(rng, 400), items[2][:8] + _text(rng, 90)]
    benchmark = spark.createDataFrame(list(enumerate(map(" ".join, items))), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(_docs(spark, map(" ".join, texts)), benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1)} and found[0, 0] == 1 and 0.7 < found[1, 1] < 1


@pytest.mark.parametrize("step", [4, 5])
def test_benchmark_items_with_regular_edits_are_found(spark, step):
    rng = random.Random(15)
    items = [_text(rng, 35) for _ in range(4)]
    edited = [["changed" if i % step == step - 1 else w for i, w in enumerate(item)] for item in items]
    texts = [_text(rng, 50) + e + _text(rng, 50) for e in edited] + [items[0] + _text(rng, 90)]
    benchmark = spark.createDataFrame(list(enumerate(map(" ".join, items))), "item_id long, text string")
    found = decontamination.find_leaks(_docs(spark, map(" ".join, texts)), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 0)}


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(9)
    texts = [" ".join(w for x in _text(rng, 120) for w in (rng.choice(["the", "of", "and"]), x, rng.choice(WORDS))) for _ in range(25)]
    texts += [t.replace(t.split()[100], "other") for t in texts[:12]] + ["", "the"]
    sets = [spot_signatures.signatures(t) for t in texts]
    expected = _classes(len(texts), lambda i, j: spot_signatures.likeness(sets[i], sets[j]) >= 0.8)
    found = dict(spot_signatures.similar_documents(_docs(spark, texts)).collect())
    assert [found[i] for i in range(len(texts))] == expected and len(set(expected)) < len(texts)


def test_longest_match_counts():
    rng = random.Random(10)
    pieces = {bytes(rng.choices(b"abc", k=rng.randint(1, 6))) for _ in range(40)} | {b"a", b"b"}
    automaton = token_counts.LongestMatch(pieces)
    for _ in range(2000):
        word = rest = bytes(rng.choices(b"abc", k=rng.randint(0, 20)))
        count = 0
        while rest:
            piece = next((rest[:k] for k in range(len(rest), 0, -1) if rest[:k] in pieces), None)
            if piece is None:
                count, rest = 1, b""
            else:
                count, rest = count + 1, rest[len(piece):]
        assert automaton.count(word) == count


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        words, toxic = _text(rng, 60), int(rng.random() < 0.3)
        for _ in range(3 * toxic):  # made-up insults of an unlisted stem, and listed ones
            words.insert(rng.randrange(60), rng.choice(["zorgling", "zorgler", "zorgish", "idiot", "1d1ot"]))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs, docs.filter("doc_id < 300").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs.filter("doc_id >= 300"), model)
    assert scored.filter("predicted = toxic").count() >= 98
