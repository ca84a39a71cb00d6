"""Token ids of whole texts by the tokenizers library, each distinct word encoded once.

Byte-level tokenizers never join a character that is no white space with white
space after it. A text is therefore cut before each space that follows such a character,
and the ids of its parts follow each other. Most parts repeat: a worker keeps the ids of
those it has seen, in two generations, so that its memory stays bounded and frequent parts
stay known. New parts go to the library's model piece by piece, unless a piece is known.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from voltwatch.llm.byte_bpe import SPLIT_PATTERN

_SPACE = r"[^\S\x1c-\x1f]"  # white space as the tokenizers' patterns know it
PARTS = re.compile(rf"{_SPACE}*[\S\x1c-\x1f]+|{_SPACE}+")
PIECES = regex.compile(SPLIT_PATTERN)
#: Words in a generation. A worker holds at most two, about 200 bytes a word, and one between tasks.
GENERATION = 400_000


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer file's content, read once on the driver through Spark so that it may lie in any store."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first().content).decode()


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _SpaceBefore(Exception):
    """A word ends in white space, so the space after it may belong to a longer run."""


class PartIds(dict):
    """Word -> ids of the word with a space before it, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer, generation: int = GENERATION):
        super().__init__()
        self.tokenizer, self.model, self.generation = tokenizer, tokenizer.model, generation
        self.older: dict[str, bytes] = {}
        self.letters = _byte_letters()
        self.bytes_of = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        self.inner_piece = lru_cache(1 << 15)(self._piece)

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise _SpaceBefore
        if len(self) >= self.generation:
            self.older = dict(self)
            self.clear()
        found = self.older.get(word)
        if found is None:
            found = self._encode(" " + word)
        self[word] = found
        return found

    def rest(self) -> None:
        """Keep the larger generation until the worker's next task and free the other."""
        if len(self.older) > len(self):
            self.clear()
            self.update(self.older)
        self.older = {}
        pa.default_memory_pool().release_unused()

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece of the split pattern."""
        return b"".join([self.bytes_of[token.id] for token in self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))])

    def _encode(self, part: str) -> bytes:
        if not part:
            return b""
        if max(part) >= "\u0250":  # the classes of later letters depend on the Unicode version
            return np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
        if part[0] == " " and part[1:].isalpha() or len(pieces := PIECES.findall(part)) == 1:
            return self._piece(part)
        # The word in "word," may be known already.
        return b"".join([(self.get(p[1:]) or self._piece(p)) if p[0] == " " else self.inner_piece(p) for p in pieces])

    def ids(self, text: str) -> bytes:
        """Ids of a whole text, without special tokens."""
        first, *words = text.split(" ")
        try:
            if words and first[-1:].isspace():
                raise _SpaceBefore
            return self._encode(first) + b"".join(map(self.__getitem__, words))
        except _SpaceBefore:
            parts = PARTS.findall(text)
            return b"".join([self[p[1:]] if p[0] == " " and not p[-1].isspace() else self._encode(p) for p in parts])


@lru_cache(maxsize=2)
def part_ids(tokenizer: str) -> PartIds:
    """The encoder of a tokenizer file's content; a Python worker keeps it between tasks."""
    loaded = Tokenizer.from_str(tokenizer)
    loaded.encode_special_tokens = True
    return PartIds(loaded)
