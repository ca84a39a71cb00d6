"""Score texts for quality with word vectors from random indexing and a small network.

Every word has a fixed sparse random index vector. A word's own vector is the sum of the
index vectors of its neighbours over the whole corpus, so words used alike get similar
vectors, in one pass and without a matrix of word pairs. Words share ``WORDS`` hashed rows,
which bounds the table for any corpus. A document is the mean vector of its words. A
network with one hidden layer learns the labels from these; its output is then cooled or
heated by one temperature, fitted on labelled rows that it was not trained on, so that
scores are probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltwatch.llm import array_sums
from voltwatch.llm.text_arrays import hashes, runs, slices, utf8

WORDS, SIZE, REACH = 1 << 14, 32, 2
#: At most so many labelled documents train the network; the corpus vectors see every document.
MOST_LABELS = 20_000

_KIND = np.full(256, 3, np.uint8)  # symbols
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1
_KIND[ord("0") : ord("9") + 1] = 2

_draw = np.random.default_rng(11)
INDEX_AT = _draw.integers(0, SIZE, (2, WORDS))
INDEX_SIGN = _draw.choice([-1.0, 1.0], (2, WORDS))


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed row of every word, number and symbol group, and how many precede each text."""
    data, offsets = utf8(texts)
    starts, ends = runs(_KIND[data], offsets)
    return (hashes(data, starts, ends) >> np.uint64(50)).astype(np.int64), np.searchsorted(starts, offsets)


def corpus_vectors(documents: DataFrame) -> np.ndarray:
    """A unit vector for each of the WORDS rows, from the neighbours of every word in ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORDS * SIZE)
        for part in (p for batch in batches for p in slices(batch)):
            rows, first = word_rows(part.column("text"))
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            for away in range(1, REACH + 1):
                near = text[away:] == text[:-away]
                left, right = rows[:-away][near], rows[away:][near]
                for word, other in ((left, right), (right, left)):
                    for at, sign in zip(INDEX_AT, INDEX_SIGN):
                        total += np.bincount(word * SIZE + at[other], sign[other], WORDS * SIZE)
        yield from array_sums.to_blocks(total.astype(np.float32))

    sums = array_sums.summed(documents.select("text").mapInArrow(run, array_sums.SCHEMA), WORDS * SIZE, np.float32).reshape(WORDS, SIZE)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without words."""
    rows, first = word_rows(texts)
    out = np.zeros((len(texts), SIZE), np.float32)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        out[some] = np.add.reduceat(vectors[rows], first[some]) / np.diff(first)[some, None]
    return out


@dataclass(frozen=True)
class QualityModel:
    """Everything that scoring needs; a few megabytes, whatever the corpus."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, pooled_texts: np.ndarray) -> np.ndarray:
        inner = np.tanh((pooled_texts - self.mean) / self.scale @ self.hidden + self.hidden_bias)
        return (inner @ self.out + self.out_bias) / self.temperature

    def scores(self, pooled_texts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled_texts), -30, 30)))


def train(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, check: np.ndarray, units: int = 16, steps: int = 600) -> QualityModel:
    """Fit the network on the rows outside ``check`` and its temperature on those inside.

    With labels of one kind only, or none, every score is that kind's smoothed share.
    """
    rng = np.random.default_rng(0)
    own, truth = x[~check], y[~check].astype(np.float64)
    if len(own) == 0 or truth.min() == truth.max():
        share = (y.sum() + 1) / (len(y) + 2)
        zero = np.zeros((SIZE, units))
        return QualityModel(vectors, np.zeros(SIZE), np.ones(SIZE), zero, zero[0], zero[0], float(np.log(share / (1 - share))))
    mean, scale = own.mean(0), own.std(0) + 1e-3
    own = (own - mean) / scale
    weights = [rng.normal(0, SIZE**-0.5, (SIZE, units)), np.zeros(units), rng.normal(0, units**-0.5, units), np.zeros(1)]
    speed, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        inner = np.tanh(own @ weights[0] + weights[1])
        wrong = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -30, 30))) - truth) / len(own)
        back = np.outer(wrong, weights[2]) * (1 - inner**2)
        slopes = [own.T @ back + 1e-4 * weights[0], back.sum(0), inner.T @ wrong + 1e-4 * weights[2], wrong.sum(keepdims=True)]
        for w, g, v, s in zip(weights, slopes, speed, square):
            v += 0.1 * (g - v)
            s += 0.01 * (g * g - s)
            w -= 0.02 * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    model = QualityModel(vectors, mean, scale, weights[0], weights[1], weights[2], float(weights[3][0]))
    if not check.any():
        return model
    logits, truth = model.logits(x[check]), y[check]
    choices = np.geomspace(0.25, 8, 60)
    loss = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in choices]
    return QualityModel(**model.__dict__ | {"temperature": float(choices[int(np.argmin(loss))])})


def fit(documents: DataFrame, examples: DataFrame, most: int = MOST_LABELS) -> QualityModel:
    """Learn from ``documents`` (``doc_id, text``) and ``examples`` (``doc_id, label`` 0 or 1).

    Word vectors come from all documents. At most ``most`` examples are used, chosen by a hash
    of their id, a fifth of them for the temperature. Examples with a null are left out.
    """
    vectors = corpus_vectors(documents)
    chosen = examples.select("doc_id", "label").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            rows = [x.tobytes() for x in pooled(part.column("text"), shared.value)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), pa.array(rows, pa.binary())], ["doc_id", "label", "x"])

    labelled = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))), "doc_id")
    rows = sorted(labelled.select("doc_id", "label", "text").mapInArrow(run, "doc_id long, label int, x binary").collect())
    x = np.array([np.frombuffer(r.x, np.float32) for r in rows]).reshape(len(rows), SIZE)
    return train(vectors, x, np.array([r.label for r in rows], np.int64), np.arange(len(rows)) % 5 == 4)


def score(documents: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) and ``score``, the probability of label 1.

    Only ``text`` is looked at. Null and empty texts get a score too, that of a text without
    words. A column named ``score`` is replaced.
    """
    keep = [c for c in (documents.columns if keep is None else keep) if c != "score"]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            scores = shared.value.scores(pooled(part.column("text"), shared.value.vectors))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(scores, pa.float64())], [*keep, "score"])

    rows = documents.select(*dict.fromkeys([*keep, "text"]))
    return rows.mapInArrow(run, T.StructType([rows.schema[c] for c in keep] + [T.StructField("score", T.DoubleType())]))
