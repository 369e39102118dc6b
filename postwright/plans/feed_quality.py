"""Checks of what the collectors wrote: copies, ordering, line kinds, stalls,
session consistency, the fields of landed posts and the landing minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.functions.json import is_object, json_kind, json_long, member, with_single_value
from postwright.functions.text import trim_controls
from postwright.functions.time import bucket_start, seconds_between, utc_minute
from postwright.operators.ordered import max_before
from postwright.operators.tracking import VARIANT
from postwright.plans import feed as fd
from postwright.sources.tables import RUNS, read_table

# Consecutive delivery ids handled by one ordered task when looking for
# out-of-order arrivals within a run.
ORDER_BLOCK = 1 << 20

def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery ids written more than once, with the number of copies and whether they are identical."""
    feed = fd.feed(spark, folder)
    row = F.struct("run_id", "arrived_at", F.sha2("value", 256))
    agg = feed.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi"))
    return agg.where(F.col("copies") > 1).select("delivery_id", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))


def out_of_order_arrivals(spark: SparkSession, folder: str, block_size: int = ORDER_BLOCK) -> DataFrame:
    """Deliveries that arrived before some delivery of the same run with a smaller delivery id."""
    once = fd.feed(spark, folder).select("delivery_id", "run_id", "arrived_at").dropDuplicates(["delivery_id"])
    m = max_before(once, ["run_id"], "delivery_id", "arrived_at", block_size, "prev_max")
    late = m.where(F.col("prev_max") > F.col("arrived_at"))
    return late.select("delivery_id", "run_id", "arrived_at", seconds_between(F.col("prev_max"), F.col("arrived_at")).alias("behind_s"))


def line_kind(value, v) -> F.Column:
    """null, blank, malformed, not_object, notice or post for one raw value and ``v``, the one JSON value it holds."""
    line = trim_controls(value)
    has_id = member(v, "$.id").isNotNull()
    has_text = member(v, "$.text").isNotNull()
    return (F.when(value.isNull(), "null").when(line == "", "blank")
            .when(v.isNull(), "malformed").when(~is_object(line), "not_object")
            .when(~has_id & ~has_text, "notice").otherwise("post"))


def raw_line_kinds_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries per collector session and kind of line: post, notice or junk."""
    parsed = with_single_value(fd.feed(spark, folder), "_p", trim_controls(F.col("value")))
    kinds = parsed.select("delivery_id", "run_id", line_kind(F.col("value"), F.col("_p")).alias("kind")).dropDuplicates(["delivery_id"])
    return kinds.groupBy("run_id", "kind").agg(F.count(F.lit(1)).alias("deliveries"))


def silent_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Whole UTC minutes inside a session in which that session wrote nothing."""
    runs = read_table(spark, folder, RUNS)
    feed = fd.feed(spark, folder)
    last = feed.groupBy("run_id").agg(F.max("arrived_at").alias("last_arrival"))
    s = runs.join(last, "run_id", "left").withColumn("end", F.coalesce("stopped_at", "last_arrival"))
    s = s.where(F.col("end").isNotNull())
    first_m = F.unix_micros(bucket_start(F.col("started_at") + F.expr("INTERVAL 59999999 MICROSECONDS"), 60))
    last_m = F.unix_micros(bucket_start(F.col("end"), 60)) - F.lit(60_000_000)
    seq = F.when(first_m <= last_m, F.sequence(first_m, last_m, F.lit(60_000_000)))
    minutes = s.select("run_id", F.explode(seq).alias("m"))
    minutes = minutes.select("run_id", F.timestamp_micros("m").alias("m"))
    busy = feed.select("run_id", bucket_start(F.col("arrived_at"), 60).alias("m")).distinct()
    quiet = minutes.join(busy, ["run_id", "m"], "left_anti")
    return quiet.select("run_id", utc_minute(F.col("m")).alias("minute"))


def feed_run_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries whose session is unknown, or that arrived before its start or at or after its stop."""
    once = fd.feed(spark, folder).select("delivery_id", "run_id", "arrived_at").dropDuplicates(["delivery_id"])
    runs = read_table(spark, folder, RUNS).select("run_id", "started_at", "stopped_at", F.lit(True).alias("known"))
    j = once.join(runs, "run_id", "left")
    problem = (F.when(F.col("known").isNull(), "unknown_run")
               .when(F.col("arrived_at") < F.col("started_at"), "before_start")
               .when(F.col("stopped_at").isNotNull() & (F.col("arrived_at") >= F.col("stopped_at")), "after_stop"))
    return j.select("delivery_id", "run_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each top-level member of landed posts: lines carrying it, its JSON types, first and last seen."""
    landed = fd.landed(spark, folder, keep_variant=True)
    members = landed.select("delivery_id", "arrived_at", "value",
                            F.explode(F.try_variant_get(F.col(VARIANT), "$", "map<string,variant>")).alias("field", "x"))
    # Copies of a delivery have the same members, so they are dropped per member, without their lines.
    members = members.select("field", "delivery_id", "arrived_at", json_kind(F.col("x"), F.col("value"), F.col("field")).alias("t")
                             ).dropDuplicates(["field", "delivery_id"])
    return members.groupBy("field").agg(
        F.count(F.lit(1)).alias("lines"), F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"), F.array_sort(F.collect_set("t")).alias("json_types"))


def landing_minute_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing minute: lines, distinct valid ids, first and last arrival, and bytes with line ends."""
    landed = fd.landed(spark, folder, keep_variant=True)
    landed = landed.withColumn("id", json_long(F.col(VARIANT), "$.id")).withColumn("size", F.octet_length("value") + F.lit(1))
    return fd.once(landed, "delivery_id", "arrived_at", "minute", "id", "size").groupBy("minute").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("distinct_ids"),
        F.min("arrived_at").alias("first_arrival"), F.max("arrived_at").alias("last_arrival"),
        F.sum("size").cast("bigint").alias("bytes"))


# Reference SQL (DuckDB, tables registered as views under their names) for
# the checks above that need no JSON parsing.
DUPLICATE_DELIVERIES_SQL = """
SELECT delivery_id, count(*) AS copies,
       min(hash(run_id, arrived_at, value)) = max(hash(run_id, arrived_at, value)) AS identical
FROM post_feed GROUP BY delivery_id HAVING count(*) > 1
"""

FEED_RUN_VALIDATION_SQL = """
SELECT * FROM (
  SELECT d.delivery_id, d.run_id,
         CASE WHEN r.run_id IS NULL THEN 'unknown_run'
              WHEN d.arrived_at < r.started_at THEN 'before_start'
              WHEN r.stopped_at IS NOT NULL AND d.arrived_at >= r.stopped_at THEN 'after_stop' END AS problem
  FROM (SELECT DISTINCT delivery_id, run_id, arrived_at FROM post_feed) d
  LEFT JOIN collector_runs r ON r.run_id = d.run_id) t
WHERE problem IS NOT NULL
"""

OUT_OF_ORDER_ARRIVALS_SQL = """
SELECT delivery_id, run_id, arrived_at, (epoch_us(prev) - epoch_us(arrived_at)) / 1e6 AS behind_s
FROM (SELECT *, max(arrived_at) OVER (PARTITION BY run_id ORDER BY delivery_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM (SELECT DISTINCT delivery_id, run_id, arrived_at FROM post_feed) d) m
WHERE prev > arrived_at
"""
