"""The similarity join against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from voltwatch.llm.jaccard_join import choose_matches, similar_groups

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(rows)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = top(i), top(j)
                label[max(x, y)] = min(x, y)
    first = {}
    for i, (key, _) in enumerate(rows):
        first[top(i)] = min(key, first.get(top(i), key))
    return sorted((key, len(sets[i]), first[top(i)]) for i, (key, _) in enumerate(rows))


def corpus(seed: int) -> list[tuple[int, str | None]]:
    """Made-up texts: groups of exact and near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = [rng.choice(vocabulary) for _ in range(30)]
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two", "one  two", "x " * 4000, "é è", "É è"]
    for size in (4, 12, 25, 60, 140):
        base = [rng.choice(vocabulary) for _ in range(size)]
        for edits in range(0, 9):
            for _ in range(4):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
                texts.append("  ".join(copy))
    for _ in range(40):
        texts.append(" ".join(passage + [rng.choice(vocabulary) for _ in range(rng.randrange(2, 60))]).upper())
    rng.shuffle(texts)
    ids = rng.sample(range(-50, 5000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 70)])
def test_equals_all_pairs(spark, words, percent):
    rows = corpus(words)
    docs = spark.createDataFrame([(k, t, "extra", 1) for k, t in rows], "doc_id long, text string, set_key string, n long").repartition(5)
    got = sorted(tuple(r) for r in similar_groups(docs, words, percent, sketch_bits=12).collect())
    assert got == brute_force(rows, words, percent)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (None, "alone"), (9, "else")]
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (3, 3), (9, 9)]
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string"), 3, 90).count() == 0


def test_texts_without_an_id_link_to_near_ones(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join(words)), (None, " ".join(words)), (5, " ".join([*words, "end"])), (6, " ".join([*words, "end", "more"]))]
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert [r.component_id for r in got] == [5] * 4


def test_one_frequent_shingle_asks_for_more_matches_and_copies_do_not():
    alone, copies = np.ones(100, np.int64), np.full(100, 1000)
    alone[9] = 1000
    assert choose_matches(alone, 100, 90) == (2, 12)
    assert choose_matches(copies, 100, 90) == (1, 11)
