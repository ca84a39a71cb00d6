"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

tiktoken matches its split pattern over a whole text in one call. Long texts are
cut first, always where a character that is no white space meets a space or a line
feed. No match of the pattern spans such a place and none looks back, so the ids of
the parts are the ids of the text, while the working memory stays small. Very long runs of
white space would exhaust the pattern's stack. The pattern takes such a run as one piece,
but for its last character if a word follows; that piece is encoded directly.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.llm.text_arrays import slices

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 100_000
#: Runs of at least so much white space are encoded directly.
LONG_SPACE = 10_000
_LONG_SPACE = re.compile(rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{LONG_SPACE},}}+")
_SAFE_CUT = re.compile(r"(?<=[^\s\x1c-\x1f])[ \n]")
SCHEMA = "doc_id long, ids binary, n_tokens long, decoded binary"


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file's content, read once on the driver through Spark so that it may lie in any store."""
    row = spark.read.format("binaryFile").load(path).select("content").first()
    return bytes(row.content)


@lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; a Python worker builds it once."""
    merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("local ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def parts(text: str, most: int = PART_CHARS) -> Iterator[str]:
    """The text in parts of ``most`` characters or a little more, cut only at safe places."""
    start = 0
    while len(text) - start > most and (cut := _SAFE_CUT.search(text, start + most)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def whole_piece(tokenizer: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same tokenizer for a single piece of the split pattern."""
    if not hasattr(tokenizer, "whole_piece"):
        tokenizer.whole_piece = tiktoken.Encoding("one piece", pat_str="(?s:.+)", mergeable_ranks=tokenizer._mergeable_ranks, special_tokens={})
    return tokenizer.whole_piece


def encode(tokenizer: tiktoken.Encoding, text: str, most: int = PART_CHARS) -> np.ndarray:
    """Token ids of a whole text, as ``encode_ordinary`` gives them."""
    found, at = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= LONG_SPACE else ():
        end = run.end() - (run.end() < len(text))
        found += [tokenizer.encode_ordinary(part) for part in parts(text[at : run.start()], most)]
        found.append(whole_piece(tokenizer).encode_ordinary(text[run.start() : end]))
        at = end
    found += [tokenizer.encode_ordinary(part) for part in parts(text[at:], most)]
    return np.concatenate([np.array(ids, "<u4") for ids in found])


def decode(tokenizer: tiktoken.Encoding, ids: np.ndarray) -> bytes:
    """The bytes that the ids stand for. They need not be valid UTF-8 if ids were cut from a text."""
    return tokenizer.decode_bytes(ids.tolist())


def encode_and_decode(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids, n_tokens, decoded`` of every document.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the bytes they stand for.
    A null or empty text has no ids. Repeated rows give repeated results.
    """
    spark = documents.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks.value)
        for part in (p for batch in batches for p in slices(batch)):
            ids = [encode(tokenizer, text or "") for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([x.tobytes() for x in ids], pa.binary()),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([decode(tokenizer, x) for x in ids], pa.binary()),
                ],
                ["doc_id", "ids", "n_tokens", "decoded"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def digests(encoded: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: a compact record to compare encodings by."""
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
