"""Context-tree weighting, against a plain recursion over all contexts, and as a probability."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from voltwatch.llm import context_trees
from voltwatch.llm.context_trees import DEPTH, END
from voltwatch.llm.text_arrays import utf8


def steps(text: bytes):
    """(bytes before, latest first; bits before in this byte; bit) for every decision in a text and its end."""
    line = bytes([END]) * DEPTH + text + bytes([END])
    for i in range(DEPTH, len(line)):
        bits = f"{line[i]:08b}"
        for j in range(8):
            yield line[i - DEPTH : i][::-1], bits[:j], int(bits[j])


class PlainTrees:
    def __init__(self, texts: list[bytes]):
        self.counts, self.longer = defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for before, bits, bit in steps(text):
                for d in range(DEPTH + 1):
                    self.counts[before[:d], bits][bit] += 1
                    if d:
                        self.longer[before[: d - 1], bits].add(before[:d])
        self.known = {}

    def own(self, node):
        a, b = self.counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weighted(self, node):
        if node not in self.known:
            own = self.own(node)
            if len(node[0]) < DEPTH:
                own = math.log(0.5) + np.logaddexp(own, sum(self.weighted((c, node[1])) for c in self.longer[node]))
            self.known[node] = own
        return self.known[node]

    def probability(self, before, bits, bit):
        guess = None
        for d in range(DEPTH, -1, -1):
            node = before[:d], bits
            if node in self.counts:
                n = self.counts[node]
                own = (n[bit] + 0.5) / (sum(n) + 1)
                weight = math.exp(math.log(0.5) + self.own(node) - self.weighted(node))
                guess = own if guess is None else weight * own + (1 - weight) * guess
        return 0.5 if guess is None else guess

    def score(self, text: bytes) -> float:
        return sum(math.log10(self.probability(*step)) for step in steps(text))


# Made-up texts with repeated words, other scripts, odd white space, no text at all and a control character.
PIECES = ["the", "The", "then", "ab", "aba", "ñandú", "中文", " ", "  ", "\n", "\t", "\x1c", "x" * 40]


def made_up(n: int) -> list[str | None]:
    rng = random.Random(4)
    return [None, "", " "] + [" ".join(rng.choice(PIECES) for _ in range(rng.randrange(25))) for _ in range(n)]


def test_windows_hold_the_runs_of_every_text():
    data, offsets = utf8(pa.array(made_up(30)))
    want = [bytes(data[a:b]) for a, b in zip(offsets, offsets[1:])]
    for window in (1, 3, 50, 10**6):
        got = [[] for _ in want]
        for runs, begins in context_trees.byte_runs(data, offsets, window=window):
            assert len(runs) == begins[-1]
            for own, a, b in zip(got, begins, begins[1:]):
                own += [int(run) for run in runs[a:b]]
        for own, text in zip(got, want):
            line = bytes([END]) * DEPTH + text + bytes([END])
            assert own == [int.from_bytes(line[i - DEPTH : i][::-1] + line[i : i + 1], "big") for i in range(DEPTH, len(line))]


def test_trees_are_weighed_by_whole_pairs():
    pairs = np.sort(np.random.default_rng(3).integers(0, 30, 1000))
    keys = pairs << 24 | np.arange(1000)
    batches = [pa.RecordBatch.from_arrays([pa.array(x[i : i + 70]) for x in (keys, np.ones(1000, int), pairs)], ["key", "n", "pair"]) for i in range(0, 1000, 70)]
    parts = [trees.levels[0].pairs >> np.uint64(24) for trees in context_trees._tree_parts(iter(batches), most=100)]
    assert len(parts) > 4 and np.concatenate(parts).tolist() == pairs.tolist()
    assert all(a[-1] < b[0] for a, b in zip(parts, parts[1:]))


@pytest.mark.parametrize(("n", "block_bytes"), [(60, 300), (60, 10**6), (0, 10**6)])
def test_scores(spark, n, block_bytes):
    rows = [(i, text, i % 4 != 1 if n else None, "clash") for i, text in enumerate(made_up(n))]
    rows += [rows[-1], (None, "the ab", True, "no id")] if n else []
    table = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, word string").repartition(3)
    got = sorted(context_trees.score_texts(table, "learn", block_bytes).collect(), key=str)

    train = [text or "" for _, text, learn, _ in rows if learn]
    tokens = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text)] + [None] for text in train]
    counts = Counter(w for own in tokens for w in own)
    total, trees = sum(counts.values()), PlainTrees([text.encode() for text in train])
    want = []
    for key, text, learn, _ in rows:
        own = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        want.append((key, bool(learn), len(own), sum(counts[w] > 0 for w in own), total, base, trees.score((text or "").encode())))
    assert len(got) == len(want)
    for a, b in zip(sorted(map(tuple, got), key=lambda r: str(r[:2])), sorted(want, key=lambda r: str(r[:2]))):
        assert a[:5] == b[:5]
        assert a[5:] == pytest.approx(b[5:], abs=1e-6)


def test_all_next_bytes_have_probability_one():
    rng = np.random.default_rng(1)
    texts = [bytes(rng.integers(97, 101, 30).astype(np.uint8)) for _ in range(20)]
    runs = Counter()
    for text in texts:
        line = bytes([END]) * DEPTH + text + bytes([END])
        runs.update(int.from_bytes(line[i - DEPTH : i][::-1] + line[i : i + 1], "big") for i in range(DEPTH, len(line)))
    for before in (b"abca", b"zabc", b"zzzz", bytes([END]) * DEPTH):
        every = runs | {int.from_bytes(before + bytes([b]), "big"): runs.get(int.from_bytes(before + bytes([b]), "big"), 0) for b in range(256)}
        keys = np.array(sorted(every), np.uint64)
        trees = context_trees.ContextTrees(keys, np.array([every[int(k)] for k in keys]))
        ahead = keys >> np.uint64(8) == np.uint64(int.from_bytes(before, "big"))
        assert (10 ** trees.log10(context_trees.ShortContexts(*merged(trees.sums())))[ahead]).sum() == pytest.approx(1)


def merged(sums):
    place = np.unique(sums[0])
    return place, *(np.bincount(np.searchsorted(place, sums[0]), x) for x in sums[1:])


def test_no_texts(spark):
    assert context_trees.score_texts(spark.createDataFrame([], "doc_id long, text string, learn boolean"), "learn").count() == 0


def test_held_out_texts_take_few_bits(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id", "text", "doc_id % 5 != 0 as learn")
    length = documents.where("not learn").selectExpr("sum(octet_length(text))").first()[0]
    score = context_trees.score_texts(documents, "learn").where("not train").selectExpr("sum(score)").first()[0]
    assert -score * math.log2(10) / length < 3.5
