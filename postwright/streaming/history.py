"""Every version of every stored post, with the time during which it was current.

The stream of landed lines is written as a plain table of kept versions, one
folder for each micro-batch, which a replay overwrites.  When a version was current
follows from the receipt times of the id's versions, so it is worked out when
the table is read: a version that comes late, from a backfill or another batch, takes its place among older ones by itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwright.functions.json import accept_repeated_members
from postwright.operators.judge import judge_landed
from postwright.operators.latest import latest_by_key
from postwright.plans.feed import ARRIVAL_ORDER
from postwright.sources.landing import if_present, read_landing_stream

VERSION_SCHEMA = "id BIGINT, delivery_id BIGINT, text STRING, arrived_at TIMESTAMP"
VERSION_COLUMNS = ["id", "delivery_id", "text", "arrived_at"]


def start_history(spark: SparkSession, landing_path: str, root: str, keywords: Sequence[str], trigger: str | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Record the kept versions among landed lines under ``root`` as they appear; its checkpoint is kept there too."""
    accept_repeated_members(spark)

    def record(batch: DataFrame, batch_id: int) -> None:
        kept = judge_landed(batch, keywords).where("kept").select(*VERSION_COLUMNS)
        kept.write.mode("overwrite").parquet(f"{root}/versions/batch_id={batch_id}")

    w = (read_landing_stream(spark, landing_path, max_files_per_trigger).writeStream.foreachBatch(record)
         .option("checkpointLocation", f"{root}/_checkpoint"))
    return (w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)).start()


def _recorded(spark: SparkSession, root: str) -> DataFrame:
    versions = if_present(lambda: spark.read.schema(VERSION_SCHEMA).parquet(f"{root}/versions"))
    return spark.createDataFrame([], VERSION_SCHEMA) if versions is None else versions.select(*VERSION_COLUMNS)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """(id, delivery_id, text, valid_from, valid_to) of every version; ``valid_to`` is null for the current one.

    The versions of an id are put in order hour by hour, and each hour's last one ends with the next hour's first.  So
    no task sorts all versions of a post that is delivered very often.
    """
    versions = _recorded(spark, root).withColumn("hour", F.date_trunc("hour", "arrived_at"))
    within = Window.partitionBy("id", "hour").orderBy(*ARRIVAL_ORDER)
    hours = versions.groupBy("id", "hour").agg(F.min("arrived_at").alias("first"))
    later = hours.select("id", "hour", F.lead("first").over(Window.partitionBy("id").orderBy("hour")).alias("next_hour"))
    return (versions.withColumn("next", F.lead("arrived_at").over(within)).join(later, ["id", "hour"])
            .select("id", "delivery_id", "text", F.col("arrived_at").alias("valid_from"), F.coalesce("next", "next_hour").alias("valid_to")))


def read_store_at(spark: SparkSession, root: str, moment: dt.datetime) -> DataFrame:
    """The store as the deliveries received up to ``moment`` alone would give it: (id, delivery_id, text, arrived_at)."""
    return latest_by_key(_recorded(spark, root).where(F.col("arrived_at") <= F.lit(moment)), "id", ARRIVAL_ORDER).select(*VERSION_COLUMNS)
