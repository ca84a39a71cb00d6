"""Turn raw documents into packed training sequences, one written stage after the other.

Documents that fail the quality rules go first, then those that the quality model rejects,
then all but one of each group of near duplicates. Secrets are cut out of the texts that are
left, which are then encoded and packed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.llm import cutting_stock, jaccard_join, quality_model, queries, rule_ledger, secret_scan
from voltwatch.worktables import WorkTable

POLICY = "v1"
REJECT_BELOW = 0.5


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current rule policy."""
    rows = docs.withColumn("_document", F.struct(*docs.columns))
    return rule_ledger.ledger(rows.select("_document", "text")).where(rule_ledger.passes(POLICY)).select("_document.*")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model, learned from all stored documents, does not reject."""
    return quality_model.score(docs, queries.learned_quality(spark, sf_dir)).where(F.col("score") >= REJECT_BELOW).select(docs.columns)


def _row_key() -> Column:
    """A number of its own for every row, with low bits that differ between partitions too."""
    return F.monotonically_increasing_id() + F.pmod(F.spark_partition_id().cast("long") * 41_473_933, F.lit(1 << jaccard_join.FILTER_BITS))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group that shares 80 % of its five-word shingles: that with the smallest id.

    Ids may be null or stand on several rows; rows are told apart by a key of their own.
    """
    rows = WorkTable.write(docs.withColumn("_row", _row_key()), "keyed documents", "zstd").df
    groups = jaccard_join.similar_groups(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=5, percent=80)
    placed = rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    first = placed.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first"))
    return rows.join(first.select("_first._row"), "_row", "left_semi").select(docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = docs.withColumn("text", secret_scan.redacted("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids (end id 1) as pieces of sequences of at most 2048 tokens."""
    pieces = WorkTable.write(cutting_stock.cut(docs, queries.tokenizer_path("byte_bpe_50k.json"), end_id=1), "token pieces", "zstd")
    return cutting_stock.pack(pieces.df)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again, then dropped."""
    docs, table = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        done = WorkTable.write(stage(spark, docs, sf_dir), name)
        if table:
            table.drop()
        docs, table = done.df, done
    return docs
