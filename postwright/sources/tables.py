"""Reading the input tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED = "post_feed"
BACKFILL = "post_backfill"
RUNS = "collector_runs"
TERMS = "watch_terms"
STORE = "post_store"
LABELS = "topic_labels"

FEED_SCHEMA = "delivery_id BIGINT, run_id BIGINT, arrived_at TIMESTAMP, value STRING"

# Feed that one micro-batch takes, so that a backlog is worked off in batches of bounded size.  Each batch opens the state of
# every partition, so a count of files would make a feed of many small ones slow.  Lines take about ten times this as text.
FEED_BATCH_BYTES = 1_000_000_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_feed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed of ``folder`` as a streaming frame with its declared schema.

    The table may be one Parquet file or a directory of them, on any file
    system: the path is given as a pattern, which Spark resolves to either.
    A micro-batch takes ``FEED_BATCH_BYTES`` of it, or the given number of files.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", FEED_BATCH_BYTES)
    return reader.parquet(table_path(folder, FEED).removesuffix("t") + "[t]")
