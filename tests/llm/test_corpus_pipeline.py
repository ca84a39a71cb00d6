"""What the stages of the corpus pipeline keep."""

from __future__ import annotations

import random

import corpus_pipeline


def test_one_row_of_each_group_of_near_duplicates(spark):
    rng = random.Random(3)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(5))
    rows = [
        (1, a, "repeated row"), (1, a, "repeated row"), (1, a, "repeated row"),
        (None, b, "no id"), (None, b, "no id"), (None, f"{b} more", "no id"),
        (7, c, "first"), (8, f"{c} more", "copy"), (8, d, "other text under the id of a copy"),
        (None, e, "copy without id"), (9, e, "with id"),
        (None, None, "no text"), (None, None, "no text"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, note string").repartition(5)
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted((r.doc_id or 0, r.note) for r in kept.collect())
    assert got == [(0, "no id"), (0, "no text"), (0, "no text"), (1, "repeated row"), (7, "first"), (8, "other text under the id of a copy"), (9, "with id")]
