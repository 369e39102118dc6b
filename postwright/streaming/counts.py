"""Counts kept current while the raw feed streams, exact across restarts.

The stream first keeps one row per delivery id (streaming deduplication,
state keyed by delivery id, so a copy arriving in a later batch or a replayed
batch is never counted twice), then maintains a count per key tuple in the
aggregation state.  In update mode each micro-batch emits only the keys it
changed; they are written to the batch's own folder, and the current value of
a key is its row from the latest batch.  Nothing is dropped for lateness: no
watermark is set, so a row counts in its own window however late it comes.
The state then grows with the number of distinct keys; it is partitioned by
key across the state store, like a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwright.streaming.ingest import disk_state


def start_keyed_counts(events: DataFrame, keys: Sequence[str], aggs: Sequence[Column], sink: str, checkpoint: str,
                       trigger: str | None = None) -> StreamingQuery:
    """Maintain ``aggs`` per ``keys`` over a stream of deliveries, writing changed keys per batch."""
    counted = events.dropDuplicates(["delivery_id"]).groupBy(*keys).agg(*aggs)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{sink}/batch_id={batch_id}")

    w = counted.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    with disk_state(events.sparkSession):
        return w.start()


def read_keyed_counts(spark: SparkSession, sink: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current value of every key: its row from the latest batch that changed it."""
    df = spark.read.parquet(sink).drop("batch_id")
    latest = df.groupBy(*keys).agg(F.max(F.struct("_batch", *values)).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{v}").alias(v) for v in values])
