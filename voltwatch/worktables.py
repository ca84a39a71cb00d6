"""Intermediate tables written once to the shared checkpoint folder.

A job that needs an intermediate result more than once writes it here instead
of recomputing it. The table survives lost executors, cuts the lineage, and
belongs to the run that wrote it: it can be dropped as soon as nothing reads it
any more, and what is left goes when the Spark application ends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voltwatch.session import new_work_dir


def delete_folder_of_run(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written; a folder already gone is fine."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)


@dataclass(frozen=True)
class WorkTable:
    """A written intermediate table: ``df`` reads it, ``drop`` removes its files."""

    df: DataFrame
    path: str

    @staticmethod
    def write(df: DataFrame, label: str, compression: str = "snappy") -> WorkTable:
        """Write ``df`` to a fresh folder of its own and read it back with the same schema."""
        spark = df.sparkSession
        path = new_work_dir(spark, label.replace(" ", "_"))
        df.write.option("compression", compression).parquet(path)
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
        return WorkTable(spark.read.schema(df.schema).parquet(path), path)

    def written_bytes(self) -> int:
        """Size of the table's files."""
        hadoop_path = self.df.sparkSession._jvm.org.apache.hadoop.fs.Path(self.path)
        return hadoop_path.getFileSystem(self.df.sparkSession._jsc.hadoopConfiguration()).getContentSummary(hadoop_path).getLength()

    def drop(self) -> None:
        delete_folder_of_run(self.df.sparkSession, self.path)
