"""Context-tree weighting over bytes, learned from and applied to corpora of any size.

The next byte is predicted by its eight bits, one after the other. For each of these decisions
there is a tree of contexts: no byte before it, the last one, the last two, and so on up to
``DEPTH``. Every context counts the zeros and ones that followed it and has a
Krichevsky-Trofimov estimate of its own. A context's weight against its longer versions is how
well it would have coded everything that it has seen, compared with them; so all depths are
mixed, each as far as the corpus supports it. The mixture gives the probability of a text,
its end included, and so its code length.

Counts do not depend on the order of texts, so they are sums that Spark can add up. A text needs
the probability of every run of ``DEPTH + 1`` bytes in it. Texts are gathered in blocks; each
block asks once for each distinct run, and gets a dictionary of its own back. Nothing has
to hold the whole model. Word counts are looked up the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwatch.llm.text_arrays import BYTE_VALUES_FOLDED, SLICE_BYTES, hashes, slices, utf8, words
from voltwatch.worktables import WorkTable

DEPTH = 4
#: A byte that no UTF-8 text holds stands for the end of a text, and before its beginning.
END = 0xFF
BLOCK_BYTES = 32 << 20
WINDOW = 1 << 21
#: Runs of bytes that a task weighs at once, or a little more.
WEIGH_ROWS = 500_000
_BIT = [np.uint64(8 - j) for j in range(9)]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers, by Stirling's series eight steps up."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3)) - np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def log_weighted(own: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """What a context gives its sequence: half by its own estimate, half by its longer versions."""
    return np.log(0.5) + np.logaddexp(own, longer)


class Level:
    """All contexts of one length: for each bit, its nodes with counts, and the node of every (context, byte) pair."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray):
        self.pairs = pairs
        self.first, self.node, self.counts, self.weighted = [], [], [], []
        for j in range(8):
            prefix = pairs >> _BIT[j]
            new = np.concatenate([[True], prefix[1:] != prefix[:-1]])
            node = np.cumsum(new) - 1
            ones = self.bit(j)
            self.first.append(np.flatnonzero(new))
            self.node.append(node)
            self.counts.append((np.bincount(node, counts * ~ones), np.bincount(node, counts * ones)))

    def bit(self, j: int) -> np.ndarray:
        return (self.pairs >> _BIT[j + 1] & np.uint64(1)).astype(bool)


class ContextTrees:
    """The trees of contexts of two and more bytes for some (last two bytes); complete in themselves.

    ``runs`` are sorted and distinct: the last byte before comes first, then the one before that,
    and the predicted byte comes at the end. ``counts`` may be 0 for runs that only need a prediction.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray, depth: int = DEPTH):
        self.levels = [Level(runs, counts)]
        self.up: list[np.ndarray] = []  # from each pair to that with the context one byte shorter
        for _ in range(depth - 2):
            pairs = self.levels[-1].pairs
            shorter = (pairs >> np.uint64(16) << np.uint64(8)) | (pairs & np.uint64(0xFF))
            fewer, to = np.unique(shorter, return_inverse=True)
            counts = np.bincount(to, counts)
            self.up.append(to)
            self.levels.append(Level(fewer, counts))
        for i, level in enumerate(self.levels):
            for j in range(8):
                own = log_estimate(*level.counts[j])
                if i:
                    below = self.levels[i - 1]
                    parent = level.node[j][self.up[i - 1][below.first[j]]]
                    own = log_weighted(own, np.bincount(parent, below.weighted[j], len(own)))
                level.weighted.append(own)

    def sums(self) -> tuple[np.ndarray, ...]:
        """For the contexts of one byte: (byte, node of the bit tree), what their longer versions give, zeros and ones."""
        top, out = self.levels[-1], []
        for j in range(8):
            pairs = top.pairs[top.first[j]]
            place = (pairs >> np.uint64(16)).astype(np.int64) << 8 | bit_node(pairs, j)
            found, to = np.unique(place, return_inverse=True)
            out.append((found, *(np.bincount(to, x) for x in (top.weighted[j], *top.counts[j]))))
        return tuple(np.concatenate(x) for x in zip(*out))

    def log10(self, short: ShortContexts) -> np.ndarray:
        """log10 of the probability of each run's last byte after the others."""
        total = np.zeros(len(self.levels[0].pairs))
        for j in range(8):
            one = self.levels[0].bit(j)
            at = np.arange(len(one))
            guess, seen = np.full(len(one), 0.5), np.zeros(len(one), bool)
            for i, level in enumerate(self.levels):
                at = self.up[i - 1][at] if i else at
                node = level.node[j][at]
                zeros, ones = (x[node] for x in level.counts[j])
                own = log_estimate(*level.counts[j])
                weight = np.exp(np.log(0.5) + own - level.weighted[j])[node] if i else 1.0
                guess, seen = mixed(guess, seen, np.where(one, ones, zeros), zeros + ones, weight)
            pairs = self.levels[0].pairs
            last = (pairs >> np.uint64(8 * len(self.levels) + 8)).astype(np.int64)
            total += np.log10(short.mixed(last, bit_node(pairs, j), one, guess, seen))
        return total


def mixed(guess: np.ndarray, seen: np.ndarray, hits: np.ndarray, n: np.ndarray, weight: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """The prediction of a context, given that of its longer version; contexts never seen have no say."""
    own = (hits + 0.5) / (n + 1)
    return np.where(seen, weight * own + (1 - weight) * guess, own), n > 0


def bit_node(pairs: np.ndarray, j: int) -> np.ndarray:
    """The node of the bit tree that predicts bit ``j``: 1 for the first, and a child for every bit before it."""
    return ((pairs & np.uint64(0xFF)) >> _BIT[j]).astype(np.int64) | 1 << j


class ShortContexts:
    """Contexts of one byte and of none, for all trees; their size does not depend on the corpus."""

    def __init__(self, place: np.ndarray, longer: np.ndarray, zeros: np.ndarray, ones: np.ndarray):
        table = np.zeros((3, 256 * 256))
        table[:, place] = longer, zeros, ones
        longer, *one = table.reshape(3, 256, 256)
        none = [x.sum(0) for x in one]
        own = log_estimate(*one)
        both = log_weighted(own, longer)
        root = log_estimate(*none)
        self.counts = one, none
        self.weights = np.exp(np.log(0.5) + own - both), np.exp(np.log(0.5) + root - log_weighted(root, both.sum(0)))

    def mixed(self, last: np.ndarray, node: np.ndarray, one: np.ndarray, guess: np.ndarray, seen: np.ndarray) -> np.ndarray:
        for (zeros, ones), weight, at in zip(self.counts, self.weights, ((last, node), node)):
            guess, seen = mixed(guess, seen, np.where(one, ones[at], zeros[at]), zeros[at] + ones[at], weight[at])
        return guess


def byte_runs(data: np.ndarray, offsets: np.ndarray, depth: int = DEPTH, window: int = WINDOW) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each window over the texts: the run that ends at every byte and text end, and where each text's begin.

    Begins have one more entry than there are texts.
    """
    n = len(offsets) - 1
    line = np.full(len(data) + depth * (n + 1), END, np.uint8)
    line[np.arange(len(data)) + np.repeat(depth * np.arange(1, n + 1), np.diff(offsets))] = data
    begins = offsets + depth * np.arange(1, n + 2)
    for start in range(depth, len(line), window):
        end = min(start + window, len(line))
        run = line[start:end].astype(np.uint64)
        for k in range(1, depth + 1):
            run |= line[start - k : end - k].astype(np.uint64) << np.uint64(8 * (depth + 1 - k))
        predicted = np.ones(end - start, bool)
        for k in range(1, depth):  # of the bytes between two texts only the first is an end
            between = begins - k - start
            predicted[between[(between >= 0) & (between < end - start)]] = False
        before = np.concatenate([[0], np.cumsum(predicted)])
        yield run[predicted], before[np.clip(begins - start, 0, end - start)]


class Distinct:
    """Distinct 64-bit keys with summed counts."""

    def __init__(self):
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        to, own = pd.factorize(keys)
        own_counts = np.bincount(to, counts, len(own)).astype(np.int64)
        both, found = pd.factorize(np.concatenate([self.keys, own]))
        self.counts = np.bincount(both, np.concatenate([self.counts, own_counts]), len(found)).astype(np.int64)
        self.keys = found


def _blocks(size: int):
    """Number the texts of a task by blocks of about ``size`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId() << 32, 0
        for part in (p for batch in batches for p in slices(batch, most=min(size, SLICE_BYTES))):
            if held > size:
                block, held = block + 1, 0
            held += part.column("text").nbytes
            yield pa.RecordBatch.from_arrays([pa.array([block] * part.num_rows, pa.int64()), *part.columns], ["block", *part.schema.names])

    return run


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and byte runs of each block, with how often the training texts hold them."""
    block, found = None, (Distinct(), Distinct())

    def rows() -> Iterator[pa.RecordBatch]:
        for word, own in zip((True, False), found):
            for at in range(0, len(own.keys), WEIGH_ROWS):
                keys = own.keys[at : at + WEIGH_ROWS].view(np.int64)
                n = len(keys)
                columns = [pa.array(np.full(n, block)), pa.array(np.full(n, word)), pa.array(keys), pa.array(own.counts[at : at + WEIGH_ROWS])]
                yield pa.RecordBatch.from_arrays(columns, ["block", "word", "key", "n"])

    for part in (p for batch in batches for p in slices(batch)):
        numbers = part.column("block").to_numpy()
        for number in np.unique(numbers).tolist():
            if number != block:
                yield from rows()
                block, found = number, (Distinct(), Distinct())
            own = part.filter(pa.array(numbers == number))
            train = own.column("train").to_numpy(zero_copy_only=False).astype(np.int64)
            data, offsets = utf8(own.column("text"))
            starts, ends, first = words(data, offsets)
            found[0].add(hashes(data, starts, ends, BYTE_VALUES_FOLDED), np.repeat(train, np.diff(first)))
            for runs, begins in byte_runs(data, offsets):
                found[1].add(runs, np.repeat(train, np.diff(begins)))
    yield from rows()


def _tree_parts(batches: Iterator[pa.RecordBatch], most: int = WEIGH_ROWS) -> Iterator[ContextTrees]:
    """Trees from rows sorted by ``pair``, as many whole pairs at a time as make ``most`` rows."""
    held, n = [], 0
    for batch in batches:
        if n >= most:
            pairs = batch.column("pair").to_numpy()
            same = int(np.searchsorted(pairs, held[-1].column("pair")[-1].as_py(), "right"))
            if same < len(pairs):
                yield _trees([*held, batch.slice(0, same)])
                held, n, batch = [], 0, batch.slice(same)
        held.append(batch)
        n += batch.num_rows
    if n:
        yield _trees(held)


def _trees(batches: list[pa.RecordBatch]) -> ContextTrees:
    runs = np.concatenate([b.column("key").to_numpy() for b in batches]).view(np.uint64)
    counts = np.concatenate([b.column("n").to_numpy() for b in batches])
    order = np.argsort(runs)
    return ContextTrees(runs[order], counts[order])


def _short_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for trees in _tree_parts(batches):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in trees.sums()], ["place", "longer", "zeros", "ones"])


def run_probabilities(runs: DataFrame) -> DataFrame:
    """``key, value``: log10 of the probability that each run's last byte follows the others.

    ``runs`` has each distinct run once as ``key``, with its count ``n``. All runs with the same two
    bytes before the last are weighed together; there are at most 256 ** (DEPTH - 1) of them.
    """
    paired = runs.select("key", F.col("n").cast("long").alias("n"), F.shiftright("key", 8 * (DEPTH - 1)).alias("pair"))
    dealt = paired.repartition("pair").sortWithinPartitions("pair")
    sums = dealt.mapInArrow(_short_rows, "place long, longer double, zeros double, ones double")
    rows = sums.groupBy("place").agg(*(F.sum(c).alias(c) for c in ("longer", "zeros", "ones"))).toPandas()  # at most 256 * 255 rows
    short = runs.sparkSession.sparkContext.broadcast(ShortContexts(rows["place"].to_numpy(np.int64), *(rows[c].to_numpy(np.float64) for c in ("longer", "zeros", "ones"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trees in _tree_parts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(trees.levels[0].pairs.view(np.int64)), pa.array(trees.log10(short.value))], ["key", "value"])

    return dealt.mapInArrow(run, "key long, value double")


def _looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    to, own = pd.factorize(keys)
    return values[np.searchsorted(known, own)][to]


def _scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Sums over the words and bytes of each text of a block, by the block's dictionary."""
    dictionary = []
    for word in (True, False):
        own = answers.filter(pc.equal(answers.column("word"), word))
        keys = own.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        dictionary.append((keys[order], own.column("value").to_numpy()[order]))
    out = []
    for part in (p for batch in texts.combine_chunks().to_batches() for p in slices(batch)):
        data, offsets = utf8(part.column("text"))
        starts, ends, first = words(data, offsets)
        value = _looked_up(hashes(data, starts, ends, BYTE_VALUES_FOLDED), *dictionary[0]) if len(starts) else np.empty(0)
        known, total = (np.concatenate([[0], np.cumsum(x)])[first] for x in (value > 0, value))
        score = np.zeros(part.num_rows)
        for runs, begins in byte_runs(data, offsets):
            score += np.diff(np.concatenate([[0], np.cumsum(_looked_up(runs, *dictionary[1]))])[begins])
        columns = [part.column("doc_id"), part.column("train"), *(pa.array(x) for x in (np.diff(first), np.diff(known), np.diff(total), score))]
        out.append(pa.RecordBatch.from_arrays(columns, ["doc_id", "train", "n_words", "n_known", "log_counts", "score"]))
    return pa.Table.from_batches(out, pa.schema([("doc_id", pa.int64()), ("train", pa.bool_()), ("n_words", pa.int64()), ("n_known", pa.int64()), ("log_counts", pa.float64()), ("score", pa.float64())]))


def score_texts(documents: DataFrame, train: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text by a model of those where the boolean column ``train`` is true.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row, repeated rows too: ``doc_id``, ``train`` (null counts as false), ``n_tokens`` (words and the
    text's end), ``n_known`` (tokens that training texts hold), ``train_tokens`` (all of theirs),
    ``base_score`` (log10 probability by word counts, each raised by one) and ``score`` (log10
    probability of the text's bytes and its end). A null text counts as an empty one. Words are told apart by
    64-bit hashes, with A-Z folded to a-z. Without training texts every bit has probability 1/2.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(train, F.lit(False)).alias("train"), F.coalesce("text", F.lit("")).alias("text"))
    texts = WorkTable.write(rows.mapInArrow(_blocks(block_bytes), "block long, doc_id long, train boolean, text string"), "text blocks", "zstd")
    asked = WorkTable.write(texts.df.mapInArrow(_asked, "block long, word boolean, key long, n long"), "distinct words and runs", "zstd")
    counts = WorkTable.write(asked.df.groupBy("word", "key").agg(F.sum("n").alias("n")), "word and run counts", "zstd")

    totals = counts.df.where("word and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    ends = texts.df.where("train").count()
    n, v = totals[0] + ends, totals[1] + (ends > 0)

    runs = run_probabilities(counts.df.where("not word")).select(F.lit(False).alias("word"), "key", "value")
    values = counts.df.where("word").select("word", "key", F.log10(F.col("n") + F.lit(1.0)).alias("value")).union(runs)
    answers = asked.df.select("block", "word", "key").join(values, ["word", "key"]).select("block", "word", "key", "value")
    scored = texts.df.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scored, "doc_id long, train boolean, n_words long, n_known long, log_counts double, score double"
    )
    tokens = F.col("n_words") + 1
    return scored.select(
        "doc_id", "train", tokens.alias("n_tokens"), (F.col("n_known") + int(ends > 0)).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log_counts") + float(np.log10(ends + 1)) - tokens * float(np.log10(n + v + 1))).alias("base_score"), "score",
    )
