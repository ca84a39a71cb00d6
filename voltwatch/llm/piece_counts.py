"""Greedy word-piece counts without building pieces.

The vocabulary is a trie over bytes. A word, with a space in front, is matched against it
from left to right, longest piece first. Where the trie has no way on, a failure link leads
to the node that holds the bytes not yet covered once the pieces before them are popped, and
the number of popped pieces is stored with the link. So each byte is read once, whatever the
vocabulary. Links are followed ahead of time: every node knows, for every next byte, the
node that follows and the pieces popped on the way. Words are then run through the table
side by side, one byte of each at a time.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwatch.llm.byte_bpe import read_ranks
from voltwatch.llm.text_arrays import slices, utf8, words


class Automaton:
    """Piece counts of words for a vocabulary that holds every single byte."""

    def __init__(self, pieces: list[bytes]):
        if not {bytes([b]) for b in range(256)} <= set(pieces):
            raise ValueError("the vocabulary must hold every single byte")
        depth_of, children, owner = [0], [{}], [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    depth_of.append(depth_of[node] + 1)
                    owner.append(False)
                node = children[node][byte]
            owner[node] = True
        n = len(children)
        parent, letter = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for node, below in enumerate(children):
            for byte, child in below.items():
                parent[child], letter[child] = node, byte
        depth, is_piece = np.array(depth_of), np.array(owner)
        # fail: the node for what is left of a node's bytes after popping pieces; popped: how many.
        fail, popped = np.zeros(n, np.int32), np.zeros(n, np.int32)
        self.after = np.zeros((n, 256), np.int32)
        self.pops = np.zeros((n, 256), np.uint8)
        for d in range(depth.max() + 1):
            level = np.flatnonzero(depth == d)
            if d:
                whole, part = level[is_piece[level]], level[~is_piece[level]]
                fail[whole], popped[whole] = 0, 1
                up, byte = fail[parent[part]], letter[part]
                fail[part] = self.after[up, byte]
                popped[part] = popped[parent[part]] + self.pops[up, byte]
                self.after[level] = self.after[fail[level]]
                self.pops[level] = self.pops[fail[level]] + popped[level, None].astype(np.uint8)
            below = np.flatnonzero((depth == d + 1))
            self.after[parent[below], letter[below]] = below
            self.pops[parent[below], letter[below]] = 0
        # Pieces that a node's own bytes come to when the word ends there.
        self.at_end = popped.astype(np.int64)
        left = fail.copy()
        while left.any():
            self.at_end += np.where(left > 0, popped[left], 0)
            left = np.where(left > 0, fail[left], 0)
        self.start = int(self.after[0, ord(" ")])

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word ``data[start:end]``."""
        order = np.argsort(starts - ends, kind="stable")  # longest first: words that go on stay in front
        at, lengths = starts[order], (ends - starts)[order]
        node, total = np.full(len(at), self.start, np.int32), np.zeros(len(at), np.int64)
        longest = int(lengths[0]) if len(lengths) else 0
        going = np.searchsorted(-lengths, -np.arange(longest), "left") if longest else []
        for k, n in enumerate(going):
            byte = data[at[:n] + k]
            total[:n] += self.pops[node[:n], byte]
            node[:n] = self.after[node[:n], byte]
        out = np.empty(len(at), np.int64)
        out[order] = total + self.at_end[node]
        return out


@lru_cache(maxsize=1)
def automaton(ranks: bytes) -> Automaton:
    """The automaton of a rank file's vocabulary; a Python worker builds it once."""
    return Automaton([base64.b64decode(line.split()[0]) for line in ranks.splitlines() if line])


def count_pieces(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_words, n_pieces``: each text's words and their greedy longest-match pieces.

    Words are what stands between white space; each is matched with one space in front. A null or
    empty text has no words and no pieces.
    """
    spark = documents.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = automaton(ranks.value)
        for part in (p for batch in batches for p in slices(batch)):
            data, offsets = utf8(part.column("text"))
            starts, ends, first = words(data, offsets)
            before = np.concatenate([[0], np.cumsum(counter.counts(data, starts, ends))])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(np.diff(before[first]), pa.int64())],
                ["doc_id", "n_words", "n_pieces"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_words long, n_pieces long")
