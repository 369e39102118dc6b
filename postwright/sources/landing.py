"""The landing area: plain text files in one folder per UTC arrival minute, in parts.

A record is the delivery id, collector run and receipt time (microseconds
since the epoch), each followed by a tab, and then the raw line exactly as
received (after trimming its ends).  Plain text tools can search the files.
Records end with a control character and a line feed: JSON may contain line
feeds between its members, but never that character.

Folders are ``part=<name>/minute=yyyy-MM-dd-HHmm``, so a filter on ``minute``
prunes whole folders.  Every write makes a part of its own: a stream, a backfill
and a batch job can land side by side, since none touches the others' files, and
all readers see all parts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_COLUMNS = ["delivery_id", "run_id", "arrived_at", "value", "minute"]
FILE_SCHEMA = "value STRING, part STRING, minute STRING"
RECORD_END = "\x1e\n"

# New files that one micro-batch of a reader takes, so that a backlog is worked off in batches of bounded size.
BATCH_BYTES = 10_000_000_000


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_DEFAULT = "10000"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let a task list many folders: by default each of them gets a task, which takes longer than reading small ones.

    A setting of the session's own is left alone.
    """
    if spark.conf.get(LISTING_TASKS) == LISTING_TASKS_DEFAULT:
        spark.conf.set(LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None when its path does not exist or has no file yet; any other error is raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def to_records(landed: DataFrame) -> DataFrame:
    """(value, minute): each landed delivery as one text record."""
    prefix = [F.col("delivery_id"), F.col("run_id"), F.unix_micros("arrived_at")]
    fields = [F.coalesce(c.cast("string"), F.lit("")) for c in prefix]
    return landed.select(F.concat_ws("\t", *fields, "value").alias("value"), "minute")


def from_records(records: DataFrame) -> DataFrame:
    """Landed deliveries from text records.  A damaged record keeps its text as the line and has no delivery id."""
    parts = F.split("value", "\t", 4)
    numbers = [F.try_element_at(parts, F.lit(i)).try_cast("bigint") for i in (1, 2, 3)]
    line = F.try_element_at(parts, F.lit(4))
    whole = line.isNotNull() & numbers[0].isNotNull()
    return records.select(
        F.when(whole, numbers[0]).alias("delivery_id"), F.when(whole, numbers[1]).alias("run_id"),
        F.when(whole, F.timestamp_micros(numbers[2])).alias("arrived_at"),
        F.when(whole, line).otherwise(F.col("value")).alias("value"), "minute", "part")


def write_landing(landed: DataFrame, path: str, part: str | None = None) -> None:
    """Write landed deliveries per minute, each once, in a new part or in the one named ``part``.

    A minute's lines are gathered in files that are split by size.  Named parts are batches of a stream: their size is
    bounded, and a stream's session does not plan adaptively, so there each minute is one file.
    """
    lines = landed.select(*LANDING_COLUMNS)
    if part:
        once = lines.repartition("minute").dropDuplicates(["minute", "delivery_id"])
    else:
        once = lines.dropDuplicates(["delivery_id"]).hint("rebalance", "minute")
    (to_records(once).write.mode("append").partitionBy("minute").option("lineSep", RECORD_END)
     .text(f"{path}/part={part or uuid.uuid4().hex}"))


def land_missing(landed: DataFrame, path: str, part: str | None = None) -> None:
    """Write those landed deliveries that the landing area does not have yet; doing so again changes nothing.

    Copies of a delivery share their receipt time, so only folders of the minutes at hand are searched.  With
    ``part``, only that part is: a batch that may have been written before names its own.
    """
    spark = landed.sparkSession
    there = if_present(lambda: read_landing(spark, f"{path}/part={part}" if part else path))
    if there is not None and not part:
        first, last = landed.agg(F.min("minute"), F.max("minute")).first()
        there = there.where(F.col("minute").between(first, last))
    write_landing(landed if there is None else landed.join(there.select("delivery_id"), "delivery_id", "left_anti"), path, part)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of the landing area."""
    list_in_few_tasks(spark)
    return from_records(spark.read.schema(FILE_SCHEMA).option("lineSep", RECORD_END).text(path))


def read_landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch the landing area; each new file is read once, when its write commits, whoever wrote it."""
    list_in_few_tasks(spark)
    reader = spark.readStream.schema(FILE_SCHEMA).option("lineSep", RECORD_END)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return from_records(reader.text(path))
