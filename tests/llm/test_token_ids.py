"""Encoders, token files and packing, against the tokenizer libraries called directly."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from voltwatch.llm import byte_bpe, cutting_stock, token_planes
from voltwatch.llm.library_ids import PartIds
from voltwatch.worktables import WorkTable


@pytest.fixture(scope="session")
def library(tokenizer_dir) -> Tokenizer:
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return tokenizer


def random_texts(n: int) -> list[str]:
    rng = random.Random(3)
    letters = " \n\t\r\x0b\x1c\x1e\x85  aAbé中9½'.,-_$stmd" + "  the"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(n)]


def test_whole_texts_and_parts_have_the_same_ids(tokenizer_dir, odd_documents):
    with open(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken", "rb") as f:
        tokenizer = byte_bpe.encoding(f.read())
    texts = [r.text or "" for r in odd_documents.collect()] + random_texts(1500)
    for text in texts:
        want = tokenizer.encode_ordinary(text)
        for most in (1, 7, 100_000):
            assert byte_bpe.encode(tokenizer, text, most).tolist() == want
        assert byte_bpe.decode(tokenizer, np.array(want)) == text.encode()


def test_very_long_white_space(tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken", "rb") as f:
        tokenizer = byte_bpe.encoding(f.read())
    for run in (" " * 20_000, "\t" * 20_000, " \n\x85" * 8_000):
        for text in (run, f"a{run}", f"{run}b", f"a {run}b{run}\x1c{run}", f"{run}'s"):
            assert byte_bpe.encode(tokenizer, text).tolist() == tokenizer.encode_ordinary(text)
    for space in " \t\n":
        text = f"word{space * 5_000_000}word"
        ids = byte_bpe.encode(tokenizer, text)
        assert byte_bpe.decode(tokenizer, ids) == text.encode()
        # The last space belongs to the word; other white space is a piece of its own.
        assert ids[-len(tail := tokenizer.encode_ordinary(f"{space}word")) :].tolist() == tail


def test_encode_and_decode_documents(tokenizer_dir, odd_documents):
    path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    got = byte_bpe.encode_and_decode(odd_documents.select("doc_id", "text", "size"), path).collect()
    want = sorted((r.doc_id, (r.text or "").encode()) for r in odd_documents.collect())
    assert sorted((r.doc_id, bytes(r.decoded)) for r in got) == want
    assert all(len(r.ids) == 4 * r.n_tokens for r in got)
    assert byte_bpe.digests(byte_bpe.encode_and_decode(odd_documents.limit(0), path)).count() == 0


def test_remembered_parts_have_the_library_s_ids(library, odd_documents):
    encoder = PartIds(library, generation=50)
    for text in [r.text or "" for r in odd_documents.collect()] + random_texts(1500):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_round_trip(bits):
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0, "<u4"), np.array([0], "<u4"), rng.integers(0, 50_257, 1001).astype("<u4"), np.array([2**32 - 1, 5], "<u4")):
        planes, sizes, payload = token_planes.pack_chunk(ids, bits, block_ids=300)
        assert token_planes.unpack_chunk(payload, sizes, planes, len(ids), bits, block_ids=300).tolist() == ids.tolist()


def test_token_files(spark, tokenizer_dir, odd_documents, library, monkeypatch):
    monkeypatch.setattr(token_planes, "CHUNK_IDS", 2000)
    path = tempfile.mkdtemp(prefix="voltwatch-test-") + "/ids"
    token_planes.write_token_files(odd_documents, path, f"{tokenizer_dir}/byte_bpe_50k.json", end_id=2, plane_bits=1)
    got = sorted(token_planes.read_token_files(spark, path).collect(), key=lambda r: r.start)
    start = 0
    for r, d in zip(got, sorted(odd_documents.collect(), key=lambda d: d.doc_id), strict=True):
        assert (r.doc_id, r.start) == (d.doc_id, start)
        if d.doc_id != 1:
            assert np.frombuffer(r.ids, "<u4").tolist() == [*library.encode(d.text or "", add_special_tokens=False).ids, 2]
        start += r.n_tokens


def packed_well(rows, documents, library, sequence, end):
    """Every id lies in exactly one piece, and pieces fill their sequence without gaps."""
    sequences, starts = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        starts[r.doc_id].append((r.start, r.length, bytes(r.ids)))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= sequence
    for d in documents:
        if d.doc_id != 1:
            assert b"".join(x for *_, x in sorted(starts[d.doc_id])) == np.array([*library.encode(d.text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_packing(spark, tokenizer_dir, odd_documents, library):
    pieces = WorkTable.write(cutting_stock.cut(odd_documents, f"{tokenizer_dir}/byte_bpe_50k.json", 1), "pieces").df
    packed_well(cutting_stock.pack(pieces).collect(), odd_documents.collect(), library, 2048, 1)
    nothing = WorkTable.write(cutting_stock.cut(odd_documents.limit(0), f"{tokenizer_dir}/byte_bpe_50k.json", 1), "pieces").df
    assert cutting_stock.pack(nothing).count() == 0


def test_patterns_use_every_piece_once_with_little_waste():
    rng = np.random.default_rng(5)
    for histogram in (
        {int(s): int(n) for s, n in zip(range(1, 65), rng.integers(0, 4000, 64))},
        {64: 9}, {33: 1000, 31: 1000}, {25: 7}, {1: 10**12, 50: 3}, {},
    ):
        patterns = cutting_stock.solve(histogram, 64)
        got = defaultdict(int)
        for p in patterns:
            assert sum(s * n for s, n in p.pieces.items()) <= 64
            for s, n in p.pieces.items():
                got[s] += n * p.copies
        assert dict(got) == {s: n for s, n in histogram.items() if n}
    full = cutting_stock.solve({s: 1000 + s for s in range(5, 50)}, 64)
    tokens = sum((1000 + s) * s for s in range(5, 50))
    assert sum(p.copies for p in full) * 64 < 1.01 * tokens


