"""Checks between the stages of the ingest: is any delivery lost or doubled on its way from receipt to the store?

Each stage is counted from what it wrote itself, per arrival minute, so a fault in one shows against the others.
While data flow, later stages are behind earlier ones; a minute that stays unbalanced has a fault.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwright.functions.time import utc_minute
from postwright.operators.cleanup import clean_raw
from postwright.sources.landing import if_present, read_landing
from postwright.streaming.counts import read_keyed_counts, start_keyed_counts
from postwright.streaming.ingest import read_outcomes, read_quarantine, read_store

STAGES = ["received", "landed", "quarantined", "excluded", "kept", "stored"]


def start_received(raw: DataFrame, root: str, trigger: str | None = None) -> StreamingQuery:
    """Count the cleaned deliveries of a raw stream per arrival minute, each once, under ``root``."""
    cleaned = clean_raw(raw).select("delivery_id", utc_minute("arrived_at").alias("minute"))
    return start_keyed_counts(cleaned, ["minute"], [F.count(F.lit(1)).alias("received")], f"{root}/counts", f"{root}/_checkpoint", trigger)


def stage_counts(spark: SparkSession, received: str, landing: str, ingest: str) -> DataFrame:
    """(minute, one count for each of ``STAGES``, balanced) as things stand.

    ``received``, ``landing`` and ``ingest`` are the folders of ``start_received``, of the landing area, and of an ingest started
    with ``outcomes``.  Every landed line must be in quarantine, excluded or kept, and none may be stored that was not kept.
    """
    def per_minute(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("minute").agg(F.count(F.lit(1)).alias(name))

    arrival = utc_minute("arrived_at").alias("minute")
    came = if_present(lambda: read_keyed_counts(spark, f"{received}/counts", ["minute"], ["received"]))
    parts = [per_minute(read_landing(spark, landing), "landed"), read_outcomes(spark, ingest),
             per_minute(read_quarantine(spark, ingest).select(arrival), "quarantined"),
             per_minute(read_store(spark, ingest, columns=["id", "arrived_at"]).select(arrival), "stored"), *([] if came is None else [came])]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, spark.createDataFrame([], "minute STRING, received BIGINT"))
    counts = rows.groupBy("minute").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in STAGES])
    judged = F.col("quarantined") + F.col("excluded") + F.col("kept")
    balanced = (F.col("landed") <= F.col("received")) & (F.col("landed") == judged) & (F.col("stored") <= F.col("kept"))
    return counts.withColumn("balanced", balanced)


def stay_unbalanced(earlier: DataFrame, now: DataFrame) -> DataFrame:
    """Minutes that two checks find unbalanced with the same counts, so that no stage is just behind."""
    return now.where(~F.col("balanced")).join(earlier.where(~F.col("balanced")), ["minute", *STAGES], "left_semi")
