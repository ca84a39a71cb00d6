"""Token ids in compact files: fixed-size blocks, split into planes, each compressed.

A block's ids are laid out plane by plane: first the lowest byte (or bit) of every id,
then the next. Planes of high digits hold few distinct values and shrink well. Every
plane is compressed with zstandard on its own.

A file row is a chunk: a run of whole documents with the compressed planes in
``payload`` and an index beside it: the documents with their lengths, the number of
ids before the chunk, and the size of every plane. Parquet is the container, so
writes are committed by Spark, any store works, and a reader that wants the index or
a few documents reads no other payloads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltwatch.llm.library_ids import part_ids, read_tokenizer
from voltwatch.llm.text_arrays import slices

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
LEVEL = 1
SCHEMA = (
    "part int, chunk int, ids_before long, n_ids long, plane_bits int, planes int, "
    "doc_ids array<long>, doc_tokens array<long>, plane_bytes array<int>, payload binary"
)


def to_planes(ids: np.ndarray, planes: int, plane_bits: int) -> list[bytes]:
    """The planes of one block, lowest digit first. Bits are packed, eight ids to a byte."""
    digits = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(len(ids), 4)
    if plane_bits == 8:
        return [digits[:, k].tobytes() for k in range(planes)]
    bits = np.unpackbits(digits, axis=1, bitorder="little")
    return [np.packbits(bits[:, k], bitorder="little").tobytes() for k in range(planes)]


def from_planes(planes: list[bytes], n: int, plane_bits: int) -> np.ndarray:
    """The ids of a block of ``n`` ids."""
    if plane_bits == 8:
        digits = np.zeros((n, 4), np.uint8)
        for k, plane in enumerate(planes):
            digits[:, k] = np.frombuffer(plane, np.uint8)
        return digits.view("<u4").ravel()
    ids = np.zeros(n, "<u4")
    for k, plane in enumerate(planes):
        ids |= np.unpackbits(np.frombuffer(plane, np.uint8), bitorder="little", count=n).astype("<u4") << np.uint32(k)
    return ids


def pack_chunk(ids: np.ndarray, plane_bits: int = 8, block_ids: int = BLOCK_IDS) -> tuple[int, list[int], bytes]:
    """Number of planes in a block, compressed size of every plane in turn, and the payload."""
    largest = int(ids.max()) if len(ids) else 0
    planes = max(1, -(-largest.bit_length() // plane_bits))
    press = zstandard.ZstdCompressor(level=LEVEL)
    done = [press.compress(p) for at in range(0, len(ids), block_ids) for p in to_planes(ids[at : at + block_ids], planes, plane_bits)]
    return planes, [len(p) for p in done], b"".join(done)


def unpack_chunk(payload: bytes, plane_bytes: list[int], planes: int, n_ids: int, plane_bits: int, block_ids: int = BLOCK_IDS) -> np.ndarray:
    """All ids of a chunk."""
    ends = np.cumsum([0, *plane_bytes])
    press, view, out = zstandard.ZstdDecompressor(), memoryview(payload), np.empty(n_ids, "<u4")
    for block, at in enumerate(range(0, n_ids, block_ids)):
        n = min(block_ids, n_ids - at)
        own = [press.decompress(view[ends[i] : ends[i + 1]]) for i in range(block * planes, (block + 1) * planes)]
        out[at : at + n] = from_planes(own, n, plane_bits)
    return out


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int, plane_bits: int = 8) -> None:
    """Encode every document, add ``end_id``, and write the ids in ascending ``doc_id`` order.

    A null or empty text is its end id alone. Rows without a ``doc_id`` come first; rows with the
    same one stand together. Parts follow each other in ``doc_id`` order, as do a part's chunks.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, chunk, before = part_ids(tokenizer.value), TaskContext.get().partitionId(), 0, 0
        held: list[tuple[int, bytes]] = []
        size = 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), "<u4")
            planes, plane_bytes, payload = pack_chunk(ids, plane_bits)
            row = (part, chunk, before, len(ids), plane_bits, planes, [k for k, _ in held], [len(x) // 4 for _, x in held], plane_bytes, payload)
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], [c.split()[0] for c in SCHEMA.split(", ")])

        for piece in (p for batch in batches for p in slices(batch)):
            for key, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                held.append((key, encoder.ids(text or "") + end))
                size += len(held[-1][1]) // 4
                if size >= CHUNK_IDS:
                    yield closed()
                    before, chunk, held, size = before + size, chunk + 1, [], 0
        if held:
            yield closed()
        encoder.rest()

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files.

    ``start`` counts the ids of all documents before it. ``ids`` holds little-endian unsigned
    32-bit integers.
    """
    chunks = spark.read.schema(SCHEMA).parquet(path)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
    offsets = parts.select("part", (F.sum("_ids").over(Window.orderBy("part")) - F.col("_ids")).alias("_offset"))  # one row per file part

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            ids = unpack_chunk(row["payload"], row["plane_bytes"], row["planes"], row["n_ids"], row["plane_bits"])
            ends = np.cumsum([0, *row["doc_tokens"]])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["part"]] * len(row["doc_ids"]), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(ends[:-1] + row["ids_before"], pa.int64()),
                    pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                ],
                ["part", "doc_id", "start", "n_tokens", "ids"],
            )

    documents = chunks.mapInArrow(run, "part int, doc_id long, start long, n_tokens long, ids binary")
    return documents.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("_offset")).alias("start"), "n_tokens", "ids")
