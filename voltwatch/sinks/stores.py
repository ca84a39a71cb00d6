"""Stored tables: atomic snapshots, partition overwrites and the current-value store.

Three write patterns cover the stored outputs:

* ``write_snapshot`` writes a complete new version under a fresh folder and
  then repoints a one-line ``_CURRENT`` file, so a reader sees either the old
  or the new version, never a half-written one.
* ``overwrite_partitions`` replaces only the partitions present in the new
  rows (Spark's dynamic partition overwrite); other partitions stay.
* ``CurrentValueStore`` merges deliveries into a table of current values
  partitioned by year, rewriting only the years a delivery touches; each
  delivery's contribution is its own partition, so a repeated or resumed
  merge changes nothing.

Old snapshot folders are left in place for readers still using them;
removing them is a retention decision for the table's owner.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltwatch.operators.indicators import PERIOD_KEY

POINTER = "_CURRENT"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def _write_pointer(spark: SparkSession, root: str, version: str) -> None:
    """Write the pointer beside the old one and rename it over that, so that a reader always finds one."""
    fs, new = _hadoop_path(spark, f"{root.rstrip('/')}/{POINTER}-{version}")
    out = fs.create(new, True)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(new.toUri(), spark._jsc.hadoopConfiguration())
    files.rename(new, hadoop.Path(f"{root.rstrip('/')}/{POINTER}"), how)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The snapshot id ``_CURRENT`` points to, or None for a new table."""
    fs, p = _hadoop_path(spark, f"{root.rstrip('/')}/{POINTER}")
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return line.strip() if line else None


def write_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new complete version of the table at ``root`` and switch to it."""
    spark = df.sparkSession
    version = uuid.uuid4().hex
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root.rstrip('/')}/snapshots/{version}")
    _write_pointer(spark, root, version)
    return version


def read_snapshot(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """The current version of a snapshot table, or the one named; partition filters prune folders."""
    version = version or current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no table at {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/snapshots/{version}")


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("set_id", T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("generated_on", T.DateType()),
        T.StructField("versions", T.LongType()),
        T.StructField("set_name", T.StringType()),
        T.StructField("distributor", T.StringType()),
    ]
)
FOLDED_SCHEMA = T.StructType([*CURRENT_SCHEMA.fields, T.StructField("delivery", T.StringType())])
#: With so many deliveries of a year stored one by one, a merge folds them into one table.
MOST_DELIVERIES = 16
CURRENT_COLUMNS = ["set_id", "indicator", "year", "month", "value", "generated_on", "versions"]


#: Stands for a missing date behind all others.
NO_DATE = 2**31 - 1


def _holder_order():
    """Order of the row holding a key's current value: latest date, largest value,
    then smallest set name and distributor (nulls after text). ``min`` picks it."""
    days = F.datediff(F.col("generated_on"), F.lit("1970-01-01").cast("date"))
    return F.struct(
        F.coalesce(-days, F.lit(NO_DATE)).alias("d"),
        (-F.col("value")).alias("v"),
        F.col("set_name").isNull().alias("nn"),
        F.col("set_name").alias("n"),
        F.col("distributor").isNull().alias("na"),
        F.col("distributor").alias("a"),
    )


def current_rows(clean: DataFrame, versions: str | None = None) -> DataFrame:
    """Per key: the holder of the current value and the number of versions.

    ``clean`` has the clean-row columns (with set_name and distributor); when
    ``versions`` names a column it is summed (merging stored rows), otherwise
    rows are counted. The aggregation is associative and commutative.
    """
    count = F.sum(versions) if versions else F.count(F.lit(1))
    agg = clean.groupBy(*PERIOD_KEY).agg(F.min(_holder_order()).alias("h"), count.alias("versions"))
    return agg.select(
        *PERIOD_KEY,
        (-F.col("h.v")).alias("value"),
        F.when(F.col("h.d") != NO_DATE, F.date_from_unix_date(-F.col("h.d"))).alias("generated_on"),
        F.col("versions").cast("bigint"),
        F.col("h.n").alias("set_name"),
        F.col("h.a").alias("distributor"),
    )


class CurrentValueStore:
    """Current indicator values kept at ``root``, merged delivery by delivery.

    Each delivery's per-key result (latest value and row count) is stored as
    its own contribution partition, ``contributions/year=<y>/delivery=<id>``;
    the current values in ``data`` (partitioned by year) are the contributions
    of a year combined with the same associative aggregation. Once a year has
    ``most_deliveries`` contributions they are folded into one table, which also names them,
    so a merge never reads more than that many. A folded delivery is final: merging
    it again changes nothing. A merge rewrites
    the delivery's contribution partitions and then recomputes only the years
    the delivery touches. Both steps replace whole partitions with values that
    depend only on the stored contributions, so merging a delivery again, or
    rerunning a merge interrupted at any point, leaves the same table; order
    and split of the deliveries do not matter.
    """

    def __init__(self, spark: SparkSession, root: str, most_deliveries: int = MOST_DELIVERIES):
        self.spark = spark
        self.most_deliveries = most_deliveries
        self.root = root.rstrip("/")
        self.data_path = f"{self.root}/data"
        self.contrib_path = f"{self.root}/contributions"
        self._staging: list[str] = []

    def _exists(self, path: str) -> bool:
        fs, p = _hadoop_path(self.spark, path)
        return bool(fs.exists(p))

    def _contributions(self) -> DataFrame:
        schema = T.StructType(list(CURRENT_SCHEMA.fields) + [T.StructField("delivery", T.StringType())])
        return self.spark.read.schema(schema).parquet(self.contrib_path)

    def stored_parts(self, year: int | None) -> tuple[DataFrame, list[str], list[str]]:
        """What the current values of a year are made of: its rows, the deliveries folded and those stored singly."""
        rows = self._contributions().where(F.col("year").eqNullSafe(F.lit(year).cast("int")))
        every = [r.delivery for r in rows.select("delivery").distinct().collect()]  # folder names
        root = f"{self.root}/folded/{year}"
        if current_version(self.spark, root) is None:
            return rows.select(*CURRENT_SCHEMA.names), [], every
        folded = self.spark.read.schema(FOLDED_SCHEMA).parquet(f"{root}/snapshots/{current_version(self.spark, root)}")
        ids = [r.delivery for r in folded.where("delivery is not null").select("delivery").collect()]
        single = rows.where(~F.col("delivery").isin(ids)).select(*CURRENT_SCHEMA.names)
        return folded.where("delivery is null").select(*CURRENT_SCHEMA.names).union(single), ids, sorted(set(every) - set(ids))

    def _fold(self, merged: DataFrame, year: int | None, deliveries: list[str]) -> None:
        """Keep a year's merged rows and the ids of their deliveries as one new version of its folded table."""
        own = merged.where(F.col("year").eqNullSafe(F.lit(year).cast("int"))).withColumn("delivery", F.lit(None).cast("string"))
        ids = self.spark.createDataFrame([(d,) for d in deliveries], "delivery string")
        write_snapshot(own.unionByName(ids, allowMissingColumns=True), f"{self.root}/folded/{year}")

    def merged_ids(self) -> set[str]:
        """Ids of the deliveries merged so far (a small set: one per delivery)."""
        if not self._exists(self.contrib_path):
            return set()
        return {r[0] for r in self._contributions().select("delivery").distinct().collect()}

    def read(self) -> DataFrame:
        """All stored columns, including the labels of the row holding each value."""
        if not self._exists(self.data_path):
            return self.spark.createDataFrame([], CURRENT_SCHEMA)
        return self.spark.read.schema(CURRENT_SCHEMA).parquet(self.data_path).select(*CURRENT_SCHEMA.names)

    def merge(self, clean_rows: DataFrame, delivery_id: str) -> DataFrame:
        """Merge one delivery of clean rows and return the keys it touches.

        The keys (set, indicator, year, month) let downstream tables refresh
        only what the delivery touched.
        """
        staging_root = f"{self.root}/_staging/{uuid.uuid4().hex}"
        self._staging.append(staging_root)
        staged = f"{staging_root}/delivery"
        current_rows(clean_rows).write.parquet(staged)
        delivered = self.spark.read.schema(CURRENT_SCHEMA).parquet(staged).select(*CURRENT_SCHEMA.names)
        overwrite_partitions(delivered.withColumn("delivery", F.lit(delivery_id)), self.contrib_path, ["year", "delivery"])
        years = [r[0] for r in delivered.select("year").distinct().collect()]
        if years:
            parts = {year: self.stored_parts(year) for year in years}
            # A year's first delivery has one row per key already.
            first = [rows for rows, folded, single in parts.values() if not folded and single == [delivery_id]]
            later = [rows for rows, folded, single in parts.values() if folded or single != [delivery_id]]
            merged = first + ([current_rows(reduce(DataFrame.union, later), versions="versions")] if later else [])
            overwrite_partitions(reduce(DataFrame.union, merged), self.data_path, ["year"])
            for year, (_, folded, single) in parts.items():
                if len(single) >= self.most_deliveries:
                    self._fold(self.read(), year, folded + single)
        return delivered.select(*PERIOD_KEY)

    def cleanup(self) -> None:
        """Remove the staging folders this store object created in this run."""
        for root in self._staging:
            fs, p = _hadoop_path(self.spark, root)
            fs.delete(p, True)
        self._staging = []
