"""Shared fixtures: the folder of public tokenizer files, and odd texts."""

from __future__ import annotations

import os

import pytest

# Made up for the tests: white space of all kinds, control characters, joined scripts, symbols, and a long text.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", " a", "a ", "it's  they'll 12,5\t\tx", "x y  z", "a\x1cb \x1d c!\x1f", "¡olé! ñandú №5 ½",
    "中文 字符 テスト", "👩‍👩‍👧 family", "<|endoftext|> as text", "a" * 3000, " " * 3000 + "b", "é" * 999 + " end", "word " * 30000, "$$$ it.&&& x_y-z",
    "tail \n", "\r\n\r\nrow", "\x85next line", "ſecret K Kelvin",
]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i * 7 - 20, text, "clash", i) for i, text in enumerate(ODD_TEXTS)] + [(1, "a", "repeated row", 0)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, size int").repartition(3)
