"""Similarity join on word shingles with prefixes whose length adapts to their cost.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. All shingles have one global order, rare ones first. Two linked sets
must then share shingles near their beginnings: any ``m`` common ones lie in the
first ``n - ceil(t * n) + m`` of each. With ``m = 1`` this is the classic prefix
filter. A set whose prefix holds frequent shingles would meet many others by one
match, so every set picks the ``m`` with the least estimated cost: a longer prefix
to look up against fewer candidates to verify. A pair is verified when it shares as
many prefix shingles as the less demanding of its two sets asks for, and when the
positions of those still leave room for the overlap it needs. No linked pair is lost.

Every set also has a parity sketch: whether it holds an odd number of shingles in each of
``SKETCH_CELLS`` cells. Two sketches never differ in more cells than their sets do in
shingles, so most candidates are ruled out for certain before whole sets are sent anywhere.

Large groups of copies never become all their pairs:

* equal sets are one node from the start;
* each node is first verified against a single hub, the set that holds a shared
  shingle at the earliest position, and linked nodes fall into one component;
* only then are the remaining candidates joined, and only across components.

Shingle counts come from all texts, in a table of ``2 ** sketch_bits`` cells. It only
sets the order, so a crowded table costs time and never a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwatch.llm import array_sums
from voltwatch.llm.text_arrays import shingle_sets, slices, utf8
from voltwatch.operators.graph import connected_components
from voltwatch.worktables import WorkTable

MOST_MATCHES = 4
# Cost of verifying a pair, in look-ups of a posting.
VERIFY_COST = 40
FILTER_BITS = 26
SKETCH_CELLS = 1024
_KEYS = "doc_id long, n_shingles long, set_key long, parity array<long>"


def _set_key(own: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def _parity(own: np.ndarray) -> np.ndarray:
    """Whether each cell holds an odd number of a set's shingles, as bits of 64-bit integers."""
    cells = (own >> np.uint64(40)).astype(np.int64) % SKETCH_CELLS
    return np.packbits(np.bincount(cells, minlength=SKETCH_CELLS).astype(np.uint8) & 1).view(np.int64)


def similar_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80, sketch_bits: int = 20) -> DataFrame:
    """Each document's group under links of at least ``percent`` Jaccard similarity.

    ``documents`` needs ``doc_id`` (long) and ``text``. Returns one row per input row:
    ``doc_id, n_shingles, component_id``, the last being the smallest ``doc_id`` reachable
    by links, its own included. Texts without words link with nothing. Rows without a
    ``doc_id`` link like others and never name a group; a group of only such rows has a
    null ``component_id``.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    first = WorkTable.write(texts.mapInArrow(_measure(shingle_words, 1 << sketch_bits), f"{_KEYS}, {array_sums.SCHEMA}"), "shingle sets")
    sizes = first.df.where("block is null").select("doc_id", "n_shingles", "set_key", "parity")
    counts = array_sums.summed(first.df.where("block is not null"), 1 << sketch_bits, np.uint32)
    one_each = sizes.where("n_shingles > 0").groupBy("set_key")
    nodes = WorkTable.write(one_each.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("parity").alias("parity")), "distinct sets")

    prefixes = WorkTable.write(texts.mapInArrow(_prefixes(documents, shingle_words, percent, counts), _PREFIX), "shingle prefixes")
    hubs = prefixes.df.groupBy("token").agg(
        F.count(F.lit(1)).alias("_sets"), F.min(F.struct("entry.place", "entry.set_key", "entry.n", "entry.matches")).alias("hub")
    )
    shared = WorkTable.write(prefixes.df.join(hubs.where("_sets > 1").drop("_sets"), "token"), "shared prefix shingles")
    prefixes.drop()

    verify = _Verifier(texts, nodes.df, shingle_words, percent)
    to_hub = (
        shared.df.where((F.col("entry.set_key") != F.col("hub.set_key")) & _leaves_room("entry", "hub", percent))
        .groupBy(F.col("entry.set_key").alias("a"), F.col("hub.set_key").alias("b"))
        .agg(F.count(F.lit(1)).alias("_matches"))
        .groupBy("a")
        .agg(F.max_by("b", F.struct("_matches", "b")).alias("b"))
    )
    tried = WorkTable.write(to_hub, "hub candidates")
    linked = verify(tried.df)
    parts = WorkTable.write(connected_components(linked.df, "a", "b"), "hub groups")

    rest = WorkTable.write(_across(shared.df.drop("hub"), parts.df, percent).join(tried.df, ["a", "b"], "left_anti"), "candidates")
    shared.drop()
    links = linked.df.union(verify(rest.df).df)
    groups = WorkTable.write(connected_components(links, "a", "b"), "similar groups")
    return _labelled(sizes, groups.df)


def _measure(words: int, cells: int):
    """Size, key and sketch of every shingle set, and how many texts hold each shingle."""
    names = ["doc_id", "n_shingles", "set_key", "parity", "block", "cells"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(cells, np.uint32)
        for part in (p for batch in batches for p in slices(batch)):
            sets = shingle_sets(*utf8(part.column("text")), words)
            if sets:
                cell = np.concatenate(sets) & np.uint64(cells - 1)
                seen += np.bincount(cell.astype(np.int64), minlength=cells).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([_parity(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.nulls(len(sets), pa.int32()),
                    pa.nulls(len(sets), pa.binary()),
                ],
                names,
            )
        for block in array_sums.to_blocks(seen):
            nothing = pa.nulls(block.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([nothing, nothing, nothing, pa.nulls(block.num_rows, pa.list_(pa.int64())), *block.columns], names)

    return run


_PREFIX = "token long, entry struct<set_key: long, n: int, place: int, matches: int>"


def choose_matches(counts: np.ndarray, n: int, percent: int) -> tuple[int, int]:
    """How many prefix matches a set asks for, and the prefix length that goes with it.

    ``counts`` are the set's shingle counts in global order. Looking up a prefix costs the sum of
    its counts. Sets that share ``m`` of its shingles are about as many as hold the ``m``-th most
    frequent one: copies and passages share all of theirs, so asking for more only helps against
    frequent shingles that stand alone.
    """
    at_least = -(-percent * n // 100)
    costs = []
    for m in range(1, min(MOST_MATCHES, at_least) + 1):
        prefix = counts[: n - at_least + m]
        costs.append((int(prefix.sum()) + VERIFY_COST * int(np.partition(prefix, -m)[-m]), m))
    matches = min(costs)[1]
    return matches, n - at_least + matches


def _prefixes(documents: DataFrame, words: int, percent: int, counts: np.ndarray):
    """The prefix of every distinct set in a task, one row per shingle."""
    shared = documents.sparkSession.sparkContext.broadcast(counts)
    by_chance = np.uint32(np.median(counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, done = shared.value, set()
        for part in (p for batch in batches for p in slices(batch)):
            tokens, rows = [], []
            for own in shingle_sets(*utf8(part.column("text")), words):
                if not len(own) or (key := _set_key(own)) in done:
                    continue
                done.add(key)
                often = count[own & np.uint64(len(count) - 1)]
                order = np.argsort(often, kind="stable")
                own, often = own[order], np.maximum(often[order], by_chance) - by_chance + 1
                matches, length = choose_matches(often, len(own), percent)
                tokens.append(own[:length].view(np.int64))
                rows.append((key, len(own), matches, length))
            if not rows:
                continue
            key, n, matches, length = (np.array(x, np.int64) for x in zip(*rows))
            place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            entry = pa.StructArray.from_arrays(
                [pa.array(np.repeat(key, length))] + [pa.array(x.astype(np.int32)) for x in (np.repeat(n, length), place, np.repeat(matches, length))],
                ["set_key", "n", "place", "matches"],
            )
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(tokens)), entry], ["token", "entry"])

    return run


def _overlap(a: str, b: str, percent: int) -> Column:
    """The least number of common shingles with which two sets link."""
    return F.ceil(percent * (F.col(f"{a}.n") + F.col(f"{b}.n")) / F.lit(100 + percent))


def _leaves_room(a: str, b: str, percent: int) -> Column:
    """Whether a common shingle at these places can be one of the first that a linked pair shares."""
    behind = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return behind + F.least(f"{a}.matches", f"{b}.matches") - 1 >= _overlap(a, b, percent)


def _across(shared: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) of sets that hub links have not brought together.

    For each shingle the sets of its largest component are only met by the others, never by
    each other, so a large group of copies costs one look per outsider.
    """
    placed = shared.join(parts.select(F.col("node").alias("_node"), "component"), F.col("entry.set_key") == F.col("_node"), "left").select(
        "token", "entry", F.coalesce("component", "entry.set_key").alias("part")
    )
    placed = WorkTable.write(placed, "placed prefix shingles").df
    main = (
        placed.groupBy("token", "part").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("token").agg(F.count(F.lit(1)).alias("_parts"), F.max_by("part", F.struct("_n", "part")).alias("main"))
        .where("_parts > 1").drop("_parts")
    )
    mixed = placed.join(main, "token")
    left = mixed.where("part != main").select("token", F.col("entry").alias("x"), F.col("part").alias("x_part"))
    right = mixed.select("token", F.col("entry").alias("y"), F.col("part").alias("y_part"), "main")
    return (
        left.join(right, "token")
        .where(((F.col("y_part") == F.col("main")) | (F.col("x_part") < F.col("y_part"))) & _leaves_room("x", "y", percent))
        .groupBy(F.col("x.set_key").alias("x"), F.col("y.set_key").alias("y"))
        .agg(F.count(F.lit(1)).alias("_matches"), F.max(F.least("x.matches", "y.matches")).alias("_asked"))
        .where("_matches >= _asked")
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
    )


class _Verifier:
    """Keep the candidate pairs whose whole shingle sets are similar enough."""

    def __init__(self, texts: DataFrame, nodes: DataFrame, words: int, percent: int):
        self.texts, self.nodes, self.words, self.percent = texts, nodes, words, percent

    def __call__(self, pairs: DataFrame) -> WorkTable:
        near = WorkTable.write(self._not_ruled_out(pairs), "pairs to verify")
        keys = near.df.select(F.col("a").alias("set_key")).union(near.df.select("b")).distinct()
        wanted = WorkTable.write(self.nodes.select("set_key", "doc_id").join(keys, "set_key"), "sets to verify")
        found = self._sets(wanted.df).join(wanted.df.select("set_key"), "set_key", "left_semi").dropDuplicates(["set_key"])
        sets = WorkTable.write(found, "shingles to verify")
        a = sets.df.select(F.col("set_key").alias("a"), F.col("shingles").alias("_a"))
        b = sets.df.select(F.col("set_key").alias("b"), F.col("shingles").alias("_b"))
        common = F.size(F.array_intersect("_a", "_b"))
        enough = common * (100 + self.percent) >= self.percent * (F.size("_a") + F.size("_b"))
        links = WorkTable.write(near.df.join(a, "a").join(b, "b").where(enough).select("a", "b"), "links")
        for table in (near, wanted, sets):
            table.drop()
        return links

    def _not_ruled_out(self, pairs: DataFrame) -> DataFrame:
        """Pairs whose sketches differ in no more cells than linked sets of their sizes may differ in shingles."""
        a = self.nodes.select(F.col("set_key").alias("a"), F.struct("n", "parity").alias("x"))
        b = self.nodes.select(F.col("set_key").alias("b"), F.struct("n", "parity").alias("y"))
        odd = F.zip_with("x.parity", "y.parity", lambda p, q: F.bit_count(p.bitwiseXOR(q)))
        differ = F.aggregate(odd, F.lit(0), lambda total, n: total + n)
        return pairs.join(a, "a").join(b, "b").where(differ <= F.col("x.n") + F.col("y.n") - 2 * _overlap("x", "y", self.percent)).select("a", "b")

    def _sets(self, wanted: DataFrame) -> DataFrame:
        """Shingle sets of the wanted documents, and of a few others that a fixed-size filter lets through."""
        place = F.pmod(F.coalesce("doc_id", F.lit(-1)), F.lit(1 << FILTER_BITS)) + 1
        bits = np.zeros(1 << FILTER_BITS >> 3, np.uint8)
        rows = wanted.select(place.alias("_at")).groupBy(F.bitmap_bucket_number("_at").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("bits"))
        for row in rows.collect():
            bits[(row.bucket - 1) * len(row.bits) : row.bucket * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
        shared, words = wanted.sparkSession.sparkContext.broadcast(bits), self.words

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False) % (1 << FILTER_BITS)
                for part in slices(batch.filter(pa.array(shared.value[ids >> 3] >> (ids & 7) & 1 == 1))):
                    sets = shingle_sets(*utf8(part.column("text")), words)
                    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("doc_id"),
                            pa.array([_set_key(s) for s in sets], pa.int64()),
                            pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64))),
                        ],
                        ["doc_id", "set_key", "shingles"],
                    )

        return self.texts.mapInArrow(run, "doc_id long, set_key long, shingles array<long>")


def _labelled(sizes: DataFrame, groups: DataFrame) -> DataFrame:
    """Give every document the smallest document id of its group."""
    named = sizes.join(groups, F.col("set_key") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_key").alias("_group")
    )
    first = named.where("_group is not null").groupBy("_group").agg(F.min("doc_id").alias("_first"))
    return named.join(first, "_group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("_group").isNull(), F.col("doc_id")).otherwise(F.col("_first")).alias("component_id")
    )
