"""The operators of this package applied to the stored tables, with production parameters.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. Tokenizer files are
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.llm import (
    byte_bpe,
    context_trees,
    cutting_stock,
    jaccard_join,
    orchard_clusters,
    piece_counts,
    quality_model,
    rule_ledger,
    secret_scan,
    shard_table,
    syncmers,
    token_planes,
)
from voltwatch.session import new_work_dir
from voltwatch.worktables import WorkTable


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(name: str) -> str:
    return f"file://{os.environ['TOKENIZER_DIR']}/{name}"


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual byte-level ranks and decode it again, as digests."""
    return byte_bpe.digests(byte_bpe.encode_and_decode(_documents(spark, data_dir), tokenizer_path("byte_bpe_multi_50k.tiktoken")))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents (end id 2) to plane files, and read every document back."""
    path = new_work_dir(spark, "token_files")
    token_planes.write_token_files(_documents(spark, data_dir), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_planes.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 90 % of their three-word shingles."""
    return jaccard_join.similar_groups(_documents(spark, data_dir), shingle_words=3, percent=90)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents (end id 1) into sequences of 2048 tokens; one row per piece."""
    pieces = WorkTable.write(cutting_stock.cut(_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), end_id=1), "token pieces", "zstd")
    small = pieces.df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return cutting_stock.pack(small).select("doc_id", "start", F.col("length").cast("long"), "ids_crc32", "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document to one of 256 shards by its id, and list from the files where each is, with its size."""
    placed = shard_table.assign(_documents(spark, data_dir), F.col("doc_id"), [f"shard-{i:03d}" for i in range(256)])
    path = new_work_dir(spark, "shards")
    shard_table.write_shards(placed, path)
    return shard_table.read_shards(spark, path, placed.schema).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "slot", "shard")


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and greedy word pieces."""
    return piece_counts.count_pieces(_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.tiktoken"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, all spans, and a digest of those found by pattern alone."""
    spans = F.col("secrets")
    kinds = ("assign", "access", "hex")
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    count = [F.size(F.array_compact(F.transform(spans, lambda s: F.when(s["kind"] == kind, 1)))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return secret_scan.scan(_documents(spark, data_dir)).select(
        "doc_id", *count,
        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"), secret_scan.listed(spans).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited text whose second half comes from the next document."""
    rows = _documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = syncmers.with_next(syncmers.with_anchors(rows, "text", "anchors"), "doc_id", ["text", "anchors"])
    n = F.length("text")
    half = F.expr("length(text) div 2").cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - half), F.substr("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "anchors", "next_anchors", edited.alias("edited"))
    return syncmers.with_anchors(rows, "edited", "edited_anchors").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.fingerprint(F.col("anchors")).alias("fingerprint"),
        syncmers.fingerprint(F.col("edited_anchors")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        syncmers.likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"),
    )


def document_quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document, keep its failed rules as bits, and judge it by the current policy."""
    return rule_ledger.ledger(_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~rule_ledger.passes("base")).alias("base_failed"), rule_ledger.passes("v1").alias("kept"), "failures",
    )


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def learned_quality(spark: SparkSession, data_dir: str) -> quality_model.QualityModel:
    """The quality model of the stored documents; labels of a third of all ids are never learned from."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality_model.fit(_documents(spark, data_dir), labels)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, marking those whose labels the model has not seen."""
    scored = quality_model.score(_documents(spark, data_dir), learned_quality(spark, data_dir), ["doc_id"])
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every embedding of 64 components, in steps of 1/64, to one of 16 centroids after three rounds."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    placed, centroids = orchard_clusters.cluster(rows, "vec_id", "embedding", size=64, scale=64, clusters=16, rounds=3)
    written = F.array(*(F.lit(",".join(map(str, c))) for c in centroids.tolist()))
    return placed.withColumn("centroid_sha256", F.sha2(F.get(written, F.col("cluster")), 256))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by word counts and by context trees, both learned from six sevenths of all ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = context_trees.score_texts(_documents(spark, data_dir).withColumn("train", ~held_out), "train")
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
