"""Station-month weather kept current from station lines arriving as a stream.

Lines of one file may arrive in any order and across many micro-batches,
header and preamble included, and late hours may follow later months. Each
batch therefore:

1. stores its lines under ``lines/bucket=<b>/batch=<id>`` (rewriting the same
   folder when a batch is replayed, so replays add nothing);
2. re-parses, from all stored lines, only the files the batch touched; the
   bucket of a file name lets the scan skip the other files' folders;
3. replaces those files' station-month contributions (sums, maxima, counts,
   which merge across files) in the folders of their buckets.

The station-month table is the contributions summed by station and month, so
it equals the batch result once every line has arrived, whatever the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.config import DEFAULT_PARAMS, StudyParams
from voltwatch.operators.enrich import STATION_FILES_BROADCAST_ROWS, checked_broadcast
from voltwatch.operators.weather import STATION_KEY
from voltwatch.sinks import stores
from voltwatch.sources import station_files as sf
from voltwatch.sources import tables
from voltwatch.worktables import WorkTable

BUCKETS = 64


def _bucket(col: str = "file_name"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def file_contributions(lines: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Per file and station-month: rain sum, strongest gust, heavy hours and hours."""
    hours = sf.station_hours(lines, params)
    cond = F.col("year") == params.year
    for k in STATION_KEY:
        cond = cond & F.col(k).isNotNull()
    return hours.filter(cond).groupBy("file_name", *STATION_KEY).agg(
        F.sum("rain_mm").alias("rain_sum"),
        F.max("gust_ms").alias("max_gust_ms"),
        F.count_if(F.col("rain_mm") >= params.rain_threshold_mm).cast("bigint").alias("heavy_rain_hours"),
        F.count(F.lit(1)).cast("bigint").alias("hours"),
    )


def station_months_from(contributions: DataFrame) -> DataFrame:
    """Station-months from file contributions, as the batch roll-up defines them."""
    return contributions.groupBy(*STATION_KEY).agg(
        F.coalesce(F.sum("rain_sum"), F.lit(0.0)).alias("rain_total_mm"),
        F.max("max_gust_ms").alias("max_gust_ms"),
        F.sum("heavy_rain_hours").cast("bigint").alias("heavy_rain_hours"),
        F.sum("hours").cast("bigint").alias("hours"),
    )


class StationMonthStream:
    """Stored state of the streaming station-month roll-up under ``root``."""

    def __init__(self, spark: SparkSession, root: str, params: StudyParams = DEFAULT_PARAMS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.params = params
        self.lines_path = f"{self.root}/lines"
        self.contrib_path = f"{self.root}/contributions"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_name", "line_no", "line").withColumn("bucket", _bucket()).withColumn(
            "batch", F.lit(batch_id)
        )
        stores.overwrite_partitions(lines, self.lines_path, ["bucket", "batch"])
        touched = checked_broadcast(
            lines.select("bucket", "file_name").distinct(), STATION_FILES_BROADCAST_ROWS, "touched station files"
        )
        # At most BUCKETS small integers: the folders to read, so the scan skips the others.
        buckets = [r[0] for r in touched.select("bucket").distinct().collect()]
        stored = self.spark.read.schema(
            "file_name string, line_no bigint, line string, bucket int, batch bigint"
        ).parquet(self.lines_path).filter(F.col("bucket").isin(buckets))
        file_lines = stored.join(touched, ["bucket", "file_name"], "left_semi").select(
            "file_name", "line_no", "line"
        )
        # Contributions lie in the same buckets: only those of touched files are replaced, the others stay as they are.
        kept = self._contributions().filter(F.col("bucket").isin(buckets)).join(touched, ["bucket", "file_name"], "left_anti")
        fresh = file_contributions(file_lines, self.params).withColumn("bucket", _bucket())
        # A row without a file for each bucket, so that a bucket left without contributions is replaced too.
        marks = self.spark.createDataFrame([(b,) for b in buckets], "bucket int")
        replaced = WorkTable.write(kept.unionByName(fresh).unionByName(marks, allowMissingColumns=True), "file contributions")
        stores.overwrite_partitions(replaced.df, self.contrib_path, ["bucket"])
        replaced.drop()

    def _contributions(self) -> DataFrame:
        schema = f"{file_contributions_schema()}, bucket int"
        fs, path = stores._hadoop_path(self.spark, self.contrib_path)
        if not fs.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.contrib_path).where("file_name is not null")

    def station_months(self) -> DataFrame:
        return station_months_from(self._contributions())


def file_contributions_schema() -> str:
    return (
        "file_name string, state string, station string, station_code string, year int, month int, "
        "rain_sum double, max_gust_ms double, heavy_rain_hours bigint, hours bigint"
    )


def station_line_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(tables.STATION_LINES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_station_stream(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    params: StudyParams = DEFAULT_PARAMS,
    max_files_per_trigger: int | None = None,
) -> StationMonthStream:
    """Process every station-line file available now and stop."""
    state = StationMonthStream(spark, root, params)
    query = (
        station_line_stream(spark, source_dir, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(state.process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state
