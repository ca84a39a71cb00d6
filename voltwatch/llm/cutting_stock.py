"""Pack documents into fixed-length training sequences by column generation.

A document longer than a sequence is cut into full sequences and a rest. The rests are
a cutting-stock problem: sequences are stock, and a pattern says how many pieces of
each length share one. Only the histogram of lengths is needed to solve it, a few
hundred numbers for any corpus. A linear program finds how often to use each pattern;
new patterns are priced by a knapsack over the program's dual values until none helps.
Rounded down, the patterns take nearly all pieces; the few left are packed first-fit.

Pieces are then ranked within their length class, and the rank alone says which copy
of which pattern a piece belongs to. No task sees more than its share of the pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltwatch.llm.library_ids import part_ids, read_tokenizer
from voltwatch.llm.text_arrays import slices
from voltwatch.operators.enrich import checked_broadcast

SEQUENCE = 2048
# Lengths are rounded up to a multiple of this many tokens for the histogram.
GRAIN = 16
# A broadcast table has one row per task and size class; beyond this the pieces are shuffled to it.
BROADCAST_ROWS = 2_000_000
PIECES = "doc_id long, start long, length int, doc_tokens long, ids binary, size int, part int, place long"


@dataclass(frozen=True)
class Pattern:
    """``copies`` sequences that each hold ``pieces[size]`` pieces of every size class."""

    copies: int
    pieces: dict[int, int]


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``room``, any piece any number of times (unbounded knapsack)."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    order = np.argsort(sizes)
    fitting = np.searchsorted(sizes[order], np.arange(room + 1), "right")
    for c in range(1, room + 1):
        best[c] = best[c - 1]
        if fitting[c]:
            own = order[: fitting[c]]
            worth = values[own] + best[c - sizes[own]]
            k = int(worth.argmax())
            if worth[k] > best[c] + 1e-12:
                best[c], choice[c] = worth[k], own[k]
    counts, c = np.zeros(len(sizes)), room
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            counts[choice[c]] += 1
            c -= sizes[choice[c]]
    return float(best[room]), counts


def solve(histogram: dict[int, int], room: int, gap: float = 2e-3) -> list[Pattern]:
    """Patterns that use every piece of the histogram (size class -> pieces) exactly once.

    Revised simplex with an explicit inverse of the basis. It stops when no pattern has a
    reduced cost, or when the solution is within ``gap`` of the best lower bound so far. Rounding
    errors in the inverse only cost a little waste: what the patterns leave is packed first-fit.
    """
    sizes = np.array(sorted(s for s, n in histogram.items() if n), np.int64)
    if not len(sizes):
        return []
    demand = np.array([histogram[int(s)] for s in sizes], np.float64)
    basis = np.diag((room // sizes).astype(np.float64))
    inverse = np.diag(1 / np.diag(basis))
    used, bound = inverse @ demand, 0.0
    for _ in range(40 * len(sizes)):
        worth, column = best_pattern(inverse.sum(axis=0), sizes, room)
        bound = max(bound, used.sum() / worth)
        if worth <= 1 + 1e-9 or used.sum() <= bound * (1 + gap):
            break
        direction = inverse @ column
        rows = np.flatnonzero(direction > 1e-9)
        out = rows[np.argmin(used[rows] / direction[rows])]
        basis[:, out] = column
        pivot = inverse[out] / direction[out]
        inverse -= np.outer(direction, pivot)
        inverse[out] = pivot
        used = np.maximum(inverse @ demand, 0)
    left = {int(s): int(n) for s, n in zip(sizes, demand)}
    patterns = []
    for column, times in zip(basis.T, used):
        pieces = {int(s): int(n) for s, n in zip(sizes, column) if n}
        copies = min([int(times + 1e-6), *(left[s] // n for s, n in pieces.items())])
        if copies:
            patterns.append(Pattern(copies, pieces))
            for s, n in pieces.items():
                left[s] -= copies * n
    return patterns + _first_fit(left, room)


def _first_fit(left: dict[int, int], room: int) -> list[Pattern]:
    """Fill one sequence after the other with the largest pieces that still fit."""
    patterns = []
    while any(left.values()):
        free, pieces = room, {}
        for s in sorted(left, reverse=True):
            if n := min(left[s], free // s):
                pieces[s] = n
                free -= n * s
        copies = min(left[s] // n for s, n in pieces.items())
        patterns.append(Pattern(copies, pieces))
        for s, n in pieces.items():
            left[s] -= copies * n
    return patterns


def cut(documents: DataFrame, tokenizer_path: str, end_id: int, sequence: int = SEQUENCE, grain: int = GRAIN) -> DataFrame:
    """Encode every document, add ``end_id``, and cut it into pieces of at most ``sequence`` ids.

    ``place`` numbers the pieces of a size class within a task (``part``). Write the result before
    packing it, so that these numbers stand. A null or empty text is its end id alone.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = part_ids(tokenizer.value), TaskContext.get().partitionId()
        places = [0] * (-(-sequence // grain) + 1)
        for piece in (p for batch in batches for p in slices(batch)):
            rows = []
            for key, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                ids = encoder.ids(text or "") + end
                for at in range(0, len(ids), 4 * sequence):
                    own = ids[at : at + 4 * sequence]
                    size = -(-len(own) // (4 * grain))
                    rows.append((key, at // 4, len(own) // 4, len(ids) // 4, own, size, part, places[size]))
                    places[size] += 1
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], [c.split()[0] for c in PIECES.split(", ")])
        encoder.rest()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def pack(pieces: DataFrame, sequence: int = SEQUENCE, grain: int = GRAIN) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to written pieces (``cut``); other columns pass through.

    Pieces of a sequence lie one after the other from offset 0.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("size", "part").agg(F.count(F.lit(1)).alias("_n"))
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("_n").alias("n")).collect()}
    before = counts.select("size", "part", (F.sum("_n").over(Window.partitionBy("size").orderBy("part")) - F.col("_n")).alias("_before"))

    ranges, taken, first = [], dict.fromkeys(histogram, 0), 0
    for pattern in solve(histogram, sequence // grain):
        slot = 0
        for size, each in pattern.pieces.items():
            ranges.append((size, taken[size], taken[size] + pattern.copies * each, each, first, slot))
            taken[size] += pattern.copies * each
            slot += each
        first += pattern.copies
    plan = spark.createDataFrame(ranges, "size int, _from long, _to long, _each int, _first long, _slot int")  # bounded by the number of size classes

    ranked = pieces.join(checked_broadcast(before, BROADCAST_ROWS, "pieces of earlier tasks"), ["size", "part"]).withColumn("_rank", F.col("place") + F.col("_before"))
    placed = ranked.join(F.broadcast(plan), (ranked["size"] == plan["size"]) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))).drop(plan["size"])
    at = F.col("_rank") - F.col("_from")
    placed = placed.withColumn("sequence_id", F.col("_first") + F.expr("(_rank - _from) div _each")).withColumn("_slot", F.col("_slot") + at % F.col("_each"))
    ahead = Window.partitionBy("sequence_id").orderBy("_slot")
    return placed.withColumn("offset", F.sum("length").over(ahead) - F.col("length")).select(
        *[c for c in pieces.columns if c not in ("size", "part", "place")], "sequence_id", "offset"
    )
