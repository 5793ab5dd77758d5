"""Groups spelling variants: words that differ by one inserted, deleted or replaced letter.

One edit changes a word's letter counts by at most two: a replacement takes one
letter away and adds another, an insertion only adds one. So words are points in
a space of letter counts, and K-d trees, one for each word length, find a word's
near words by range searches that skip every box out of that reach. The upper
levels of the trees deal the words out to tasks; a word also visits the boxes in
reach of its own. The order of the letters is compared last.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import materialize

RUN = re.compile("[A-Za-zÀ-ÿ]+")
# Lower-cases A-Z in text and leaves every other letter alone.
LOWER = {letter: letter + 32 for letter in range(65, 91)}
# Distinct words that a task counts before it passes them on.
COUNTED = 500_000
# About how many words the upper levels of the trees are fitted on, at most; all words are then dealt out by them.
FITTED = 200_000
# Words of a box that one task searches, on average, and of a box that is searched without further cuts.
BOX, LEAF = 8192, 128
# Letters are counted in this many classes: a to z, and six for all others. More than _MOST of one count as _MOST.
_CLASSES, _MOST = 32, 200
# Pairs whose letters are compared at a time.
_PAIRS = 1 << 18


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of letter counts per word."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    letters = np.where((points >= 97) & (points < 123), points - 97, 26 + points % 6).astype(np.int64)
    rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(rows * _CLASSES + letters, minlength=len(words) * _CLASSES)
    return np.minimum(counts, _MOST).astype(np.float32).reshape(-1, _CLASSES)


def _cut(points: np.ndarray) -> tuple[int, int] | None:
    """The letter class and count that halve the points best; None if all are equal."""
    best, cut = 0, None
    for letter in np.argsort(-points.var(axis=0))[:4]:
        column = points[:, letter]
        at = int(np.median(column))
        for count in (at - 1, at):
            even = min(n := int((column <= count).sum()), len(column) - n)
            if even > best:
                best, cut = even, (int(letter), count)
    return cut


def _reach(points: np.ndarray, less: np.ndarray, more: np.ndarray, letter: int, count: int, low: bool) -> tuple:
    """Which searches reach one side of a cut, and what letters each may still take away and add beyond it.

    ``less`` and ``more`` tell whether a search may still take a letter away and add one. Crossing a cut uses up one.
    """
    column = points[:, letter]
    inside = (column <= count) == low
    crosses = ~inside & (less & (column == count + 1) if low else more & (column == count))
    reached = np.flatnonzero(inside | crosses)
    return reached, (less & ~crosses if low else less)[reached], (more if low else more & ~crosses)[reached]


def fit_tree(points: np.ndarray, boxes: int) -> list | int:
    """Upper levels of a K-d tree with about ``boxes`` boxes: [letter, count, lower part, upper part], or 1 for a box."""
    cut = _cut(points) if boxes > 1 and len(points) > 1 else None
    if cut is None:
        return 1
    low = points[:, cut[0]] <= cut[1]
    return [*cut, fit_tree(points[low], boxes // 2), fit_tree(points[~low], boxes - boxes // 2)]


def _boxes(tree: list | int) -> int:
    return tree if isinstance(tree, int) else _boxes(tree[2]) + _boxes(tree[3])


def route(tree: list | int, points: np.ndarray, less: bool, more: bool) -> tuple[np.ndarray, np.ndarray]:
    """Every (word, box) such that a word's search, which may take away or add one letter, reaches the box."""
    found = []

    def down(tree, at, less, more, box):
        if not len(at):
            return
        if isinstance(tree, int):
            found.append((at, np.full(len(at), box)))
            return
        for low, part, first in ((True, tree[2], box), (False, tree[3], box + _boxes(tree[2]))):
            reached, fewer, further = _reach(points[at], less, more, tree[0], tree[1], low)
            down(part, at[reached], fewer, further, first)

    down(tree, np.arange(len(points)), np.full(len(points), less), np.full(len(points), more), 0)
    return np.concatenate([f[0] for f in found] or [np.zeros(0, int)]), np.concatenate([f[1] for f in found] or [np.zeros(0, int)])


def near_points(points: np.ndarray, searches: np.ndarray, less: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (search, point) such that adding a letter to the search, and taking one away if ``less``, gives the point."""
    todo = [(np.arange(len(points)), np.arange(len(searches)), np.full(len(searches), less), np.ones(len(searches), bool))]
    reach = 2 if less else 1  # squared distance: the counts of at most two classes differ, each by one
    squares, own = (searches ** 2).sum(axis=1), (points ** 2).sum(axis=1)
    while todo:
        at, by, fewer, further = todo.pop()
        cut = _cut(points[at]) if len(at) > LEAF and len(by) else None
        if cut:
            low = points[at, cut[0]] <= cut[1]
            for side in (True, False):
                reached, *flags = _reach(searches[by], fewer, further, *cut, side)
                todo.append((at[low == side], by[reached], *flags))
            continue
        rows = max(1, _PAIRS // max(len(at), 1))
        for start in range(0, len(by), rows):
            some = by[start:start + rows]
            i, j = np.nonzero(squares[some][:, None] + own[at] - 2 * searches[some] @ points[at].T <= reach)
            yield some[i], at[j]


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether words differ by exactly one edit; rows of code points, of equal length or one longer."""
    if shorter.shape[1] == longer.shape[1]:
        return (shorter != longer).sum(axis=1) == 1
    same, shifted = shorter == longer[:, :-1], shorter == longer[:, 1:]
    ahead = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    behind = np.logical_and.accumulate(shifted[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= shorter.shape[1]


def _code_points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def _search_box(part: pd.DataFrame) -> pd.DataFrame:
    """Near words within a box: how many each word has, and the most frequent of them."""
    words, n, visits = part["word"].tolist(), part["n"].to_numpy(), part["visit"].to_numpy()
    home = np.flatnonzero(visits == 0)
    own = [words[i] for i in home]
    links = [np.zeros((2, 0), int)]
    for visit in (0, 1, 2) if own else ():
        guests = np.flatnonzero(visits == visit)
        if not len(guests):
            continue
        others = [words[i] for i in guests]
        points, letters = _code_points(own), _code_points(others)
        for i, j in near_points(letter_counts(own), letter_counts(others), less=visit < 2):
            if visit == 0:
                i, j = i[i < j], j[i < j]
            rows = max(1, (_PAIRS << 3) // letters.shape[1])
            for at in range(0, len(i), rows):
                a, b = i[at:at + rows], j[at:at + rows]
                near = one_edit(letters[a], points[b])
                links.append(np.array([guests[a[near]], home[b[near]]]))
    word, near = np.concatenate(links + [pair[::-1] for pair in links], axis=1)
    spelling = np.empty(len(words), int)
    spelling[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((spelling[near], -n[near], word))
    word, first, count = np.unique(word[order], return_index=True, return_counts=True)
    near = near[order][first]
    names = np.array(words, object)
    return pd.DataFrame({"word": names[word], "n_near": count, "near": names[near], "near_n": n[near]})


def near_words(words: DataFrame) -> DataFrame:
    """Near words of ``words`` (word, n), distinct and not empty: (word, n_near, near), for words that have any.

    ``near`` is a struct of the most frequent near word's count and spelling; of equally frequent ones it is the first
    in code-point order. One row per word length and about ``FITTED`` words reach the driver, which fits the trees.
    """
    sizes = dict(words.groupBy(F.char_length("word")).count().collect())
    total = sum(sizes.values())
    drawn = F.xxhash64("word") < int(2 ** 64 * min(1, FITTED / max(total, 1))) - 2 ** 63 - 1
    sample = [r.word for r in words.filter(drawn).select("word").collect()] if total > BOX else []
    fitted: dict[int, list[str]] = {}
    for word in sample:
        fitted.setdefault(len(word), []).append(word)
    trees = {length: fit_tree(letter_counts(fitted[length]), -(-n // BOX)) if length in fitted else 1
             for length, n in sizes.items()}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for length, part in rows.groupby(rows["word"].str.len()):
                words, n = part["word"].to_numpy(object), part["n"].to_numpy()
                points = letter_counts(words.tolist())
                at, home = route(trees[length], points, False, False)
                own = np.empty(len(part), int)
                own[at] = home
                visits = [(length, 0, at, home)]
                at, box = route(trees[length], points, True, True)
                visits.append((length, 1, at[box > own[at]], box[box > own[at]]))  # each pair of boxes meets once
                if length + 1 in trees:
                    visits.append((length + 1, 2, *route(trees[length + 1], points, False, True)))
                for to, visit, at, box in (v for v in visits if len(v[2])):
                    yield pd.DataFrame({"word": words[at], "n": n[at], "length": to, "box": box, "visit": visit})

    return words.select("word", "n").mapInPandas(deal, "word string, n long, length int, box int, visit int") \
        .groupBy("length", "box").applyInPandas(_search_box, "word string, n_near long, near string, near_n long") \
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("near")) \
        .select("word", "n_near", F.struct((-F.col("near.less")).alias("n"), F.col("near.near").alias("word")).alias("near"))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Points every word of ``words`` (word, n) to the form that it is a variant of.

    A word's form is its most frequent near word (``near_words``), if that is at least ``ratio`` times as frequent
    as itself; ``root`` is where following the forms ends, the word itself if it has none. Words are distinct; rows
    with a NULL or empty word or a NULL count are left out. The result has (word, form, root, n, n_near, form_n).
    """
    words = materialize(words.filter("length(word) > 0 and n is not null").select("word", F.col("n").cast("long").alias("n")), "words")
    found = words.join(near_words(words), "word", "left")
    is_form = F.col("near.n") >= ratio * F.col("n")
    forms = materialize(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                     F.when(is_form, F.col("near.word")).alias("form"),
                                     F.when(is_form, F.col("near.n")).alias("form_n")), "forms")
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    # Each pass doubles the steps taken. Counts grow by the ratio at every step, which bounds the steps.
    most, steps = forms.agg(F.max("form_n")).first()[0] or 0, 1
    while ratio ** steps <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        steps *= 2
    return forms.join(roots, "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every distinct run of letters in ``docs`` (text, ...), A-Z in lower case: (word, n).

    NULL and empty texts have no words.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for rows in batches:
            for text in rows["text"]:
                seen.update(RUN.findall(text.translate(LOWER)) if isinstance(text, str) else ())
                if len(seen) > COUNTED:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def group_texts(docs: DataFrame, letters: int = 6, occurrences: int = 5) -> DataFrame:
    """Spelling variants (``group_variants``) among the words of ``docs`` (text, ...) that are long and frequent enough."""
    return group_variants(count_words(docs).filter((F.char_length("word") >= letters) & (F.col("n") >= occurrences)))
