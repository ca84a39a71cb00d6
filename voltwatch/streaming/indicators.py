"""Indicator deliveries read as a stream, merged into the current-value store.

Each micro-batch is cleaned like the batch load and merged into a
``CurrentValueStore`` under the delivery id ``batch-<id>``. Spark's
checkpoint records which input files each batch consumed, and a replayed
batch rewrites its own contribution partitions in the store, so a restarted
stream neither skips nor double-counts a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltwatch.config import DEFAULT_PARAMS, StudyParams
from voltwatch.operators import indicators as ind
from voltwatch.sinks.stores import CURRENT_COLUMNS, CurrentValueStore
from voltwatch.sources import tables


def indicator_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw indicator rows of the Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(tables.INDICATORS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_indicator_ingest(
    spark: SparkSession,
    source_dir: str,
    store_root: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    params: StudyParams = DEFAULT_PARAMS,
    max_files_per_trigger: int | None = None,
) -> CurrentValueStore:
    """Process every file available now, merge each batch, and stop."""
    store = CurrentValueStore(spark, store_root)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge(ind.clean_indicator_rows(batch, params), f"batch-{batch_id}")

    query = (
        indicator_stream(spark, source_dir, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    store.cleanup()
    return store


def current_values(store: CurrentValueStore) -> DataFrame:
    """The stored current values in the columns of the batch upsert."""
    return store.read().select(*CURRENT_COLUMNS)
