"""Which landing minutes are complete, for each collector session.

A session writes its deliveries in order of their ids.  Like a rolling log
file, its minute is complete once it writes a delivery that arrived after the
minute's end.  Lines may still come late: from the session itself, out of order,
or from a backfill.  They land like any other; the minute is then reopened, which
``reopened_since`` tells those who have read it.

The stream keeps only ids: one folder for each micro-batch, which a replay
overwrites.  What is complete is worked out from them when it is read, so it does not depend on batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwright.sources.landing import if_present, read_landing, read_landing_stream

LINE_SCHEMA = "run_id BIGINT, minute STRING, delivery_id BIGINT, live BOOLEAN, batch_id BIGINT"
MINUTE = ["run_id", "minute"]


def start_minutes(spark: SparkSession, landing_path: str, root: str, live_parts: str, trigger: str | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Record under ``root`` which lines land; the checkpoint is kept there too.

    Parts of the landing area whose names begin with ``live_parts`` hold what sessions write, such as the id of the landing
    stream.  Only these lines close minutes; all others are recovered ones.  Damaged records belong to no session.
    """
    def record(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("delivery_id").isNotNull() & F.col("run_id").isNotNull())
        (lines.select(*MINUTE, "delivery_id", F.col("part").startswith(live_parts).alias("live"))
         .write.mode("overwrite").parquet(f"{root}/lines/batch_id={batch_id}"))

    w = (read_landing_stream(spark, landing_path, max_files_per_trigger).writeStream.foreachBatch(record)
         .option("checkpointLocation", f"{root}/_checkpoint"))
    return (w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)).start()


def _lines(spark: SparkSession, root: str) -> DataFrame:
    lines = if_present(lambda: spark.read.schema(LINE_SCHEMA).parquet(f"{root}/lines"))
    return spark.createDataFrame([], LINE_SCHEMA) if lines is None else lines


def last_batch(spark: SparkSession, root: str) -> int:
    """The newest batch recorded, to be handed to ``reopened_since`` later; -1 before the first."""
    return _lines(spark, root).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]


def read_minutes(spark: SparkSession, root: str, through: int | None = None) -> DataFrame:
    """(run_id, minute, closed_by, lines, late_lines, recovered_lines) of each session's minutes, now or as of a batch.

    ``closed_by`` is the delivery that closed the minute, null while it is open.  ``late_lines`` were written by the
    session behind that delivery.  Lines are searched for late ones only in minutes that have some.
    """
    lines = _lines(spark, root)
    if through is not None:
        lines = lines.where(F.col("batch_id") <= through)
    written = F.when(F.col("live"), F.col("delivery_id"))
    minutes = lines.groupBy(*MINUTE).agg(F.min(written).alias("first"), F.max(written).alias("last"), F.count(F.lit(1)).alias("lines"),
                                         F.count_if(~F.col("live")).alias("recovered_lines"))
    later = Window.partitionBy("run_id").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn("closed_by", F.min("first").over(later))
    overtaken = minutes.where(F.col("last") > F.col("closed_by")).select(*MINUTE, "closed_by")
    late = (lines.where("live").join(overtaken, MINUTE).where(F.col("delivery_id") > F.col("closed_by"))
            .groupBy(*MINUTE).agg(F.count(F.lit(1)).alias("late_lines")))
    return minutes.join(late, MINUTE, "left").select(*MINUTE, "closed_by", "lines", F.coalesce("late_lines", F.lit(0)).alias("late_lines"),
                                                     "recovered_lines")


def read_closed(spark: SparkSession, landing_path: str, root: str) -> DataFrame:
    """The landed lines of complete minutes only."""
    closed = read_minutes(spark, root).where(F.col("closed_by").isNotNull()).select(*MINUTE)
    return read_landing(spark, landing_path).join(closed, MINUTE, "left_semi")


def reopened_since(spark: SparkSession, root: str, batch: int) -> DataFrame:
    """(run_id, minute, added_lines) of minutes that were complete as of ``batch`` and have got more lines since."""
    closed = read_minutes(spark, root, batch).where(F.col("closed_by").isNotNull()).select(*MINUTE)
    added = _lines(spark, root).where(F.col("batch_id") > batch).groupBy(*MINUTE).agg(F.count(F.lit(1)).alias("added_lines"))
    return added.join(closed, MINUTE, "left_semi")
