"""How many different posts were kept in any range of minutes, from small summaries.

The stream writes one HyperLogLog sketch for each arrival minute and micro-batch.  Sketches have a bounded
size and merge without counting an id twice, so neither replays nor copies nor late rows change an estimate.
Any range of minutes is answered from them, without the posts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwright.functions.json import accept_repeated_members
from postwright.functions.time import utc_minute
from postwright.operators.judge import judge_landed
from postwright.sources.landing import if_present, read_landing_stream

# Base-2 logarithm of a sketch's registers: 16 kB at most, and a standard error of 0.8 %.
SKETCH_SIZE = 14
SUMMARY_SCHEMA = "minute_number BIGINT, ids BINARY"
# Minutes whose running unions one task works out.
BLOCK = 1440


def start_unique_summaries(spark: SparkSession, landing_path: str, root: str, keywords: Sequence[str], trigger: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Summarise the kept posts among landed lines under ``root`` as they appear; the checkpoint is kept there too."""
    accept_repeated_members(spark)

    def summarise(batch: DataFrame, batch_id: int) -> None:
        kept = judge_landed(batch, keywords).where("kept")
        minute = F.floor(F.unix_micros("arrived_at") / F.lit(60_000_000)).alias("minute_number")
        (kept.groupBy(minute).agg(F.hll_sketch_agg("id", SKETCH_SIZE).alias("ids"))
         .write.mode("overwrite").parquet(f"{root}/summaries/batch_id={batch_id}"))

    w = (read_landing_stream(spark, landing_path, max_files_per_trigger).writeStream.foreachBatch(summarise)
         .option("checkpointLocation", f"{root}/_checkpoint"))
    return (w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)).start()


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """(minute_number, ids): one sketch for each minute with kept posts; minutes are counted from the epoch."""
    found = if_present(lambda: spark.read.schema(SUMMARY_SCHEMA).parquet(f"{root}/summaries"))
    parts = spark.createDataFrame([], SUMMARY_SCHEMA) if found is None else found
    return parts.groupBy("minute_number").agg(F.hll_union_agg("ids").alias("ids"))


def unique_between(summaries: DataFrame, first: int, last: int) -> DataFrame:
    """One row, ``unique_posts``: the estimate for the minutes ``first`` to ``last``."""
    chosen = summaries.where(F.col("minute_number").between(first, last))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("ids")), F.lit(0)).alias("unique_posts"))


def trailing_uniques(summaries: DataFrame, trailing: Mapping[str, int], so_far: str) -> DataFrame:
    """For each minute, the estimates over the last ``trailing[name]`` minutes, itself included, and over all up to it.

    Minutes are worked on in blocks of a day.  A block also gets the minutes before it that its first ones look back on,
    and one sketch of everything before the block.
    """
    reach = max(trailing.values())
    if reach > BLOCK:
        raise ValueError(f"a trailing range has at most {BLOCK} minutes")
    number, block = F.col("minute_number"), F.floor(F.col("minute_number") / F.lit(BLOCK))
    ahead = F.floor((number + F.lit(reach - 1)) / F.lit(BLOCK))
    seen = summaries.select("*", F.explode(F.array_distinct(F.array(block, ahead))).alias("block"))
    order = Window.partitionBy("block").orderBy("minute_number")
    own = F.when(block == F.col("block"), F.col("ids"))
    ranges = {name: F.hll_union_agg("ids").over(order.rangeBetween(1 - minutes, 0)) for name, minutes in trailing.items()}
    within = seen.select("minute_number", "block", F.hll_union_agg(own).over(order.rangeBetween(Window.unboundedPreceding, 0)).alias("today"),
                         *[sketch.alias(name) for name, sketch in ranges.items()]).where(block == F.col("block"))
    days = summaries.groupBy(block.alias("block")).agg(F.hll_union_agg("ids").alias("ids"))
    by_day = Window.orderBy("block")
    past = F.hll_union_agg("ids").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    before = days.select("block", F.when(F.row_number().over(by_day) > 1, past).alias("before"))  # no ids give a sketch of another size
    total = F.coalesce(F.hll_union("today", "before"), "today")
    minute = utc_minute(F.timestamp_seconds(number * F.lit(60))).alias("minute")
    estimates = [F.hll_sketch_estimate(name).cast("double").alias(name) for name in trailing]
    return within.join(before, "block").select(minute, *estimates, F.hll_sketch_estimate(total).cast("double").alias(so_far))
