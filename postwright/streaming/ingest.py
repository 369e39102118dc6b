"""The streaming ingest: landing folders in, a keyed store and a quarantine out.

Two Structured Streaming queries joined by the landing folder, which may run
side by side:

* ``start_landing`` reads raw deliveries, cleans and tracks them, keeps one row
  per delivery id (state keyed by delivery id) and writes each landed line to
  the folder of its arrival minute, in a part of the landing area for each micro-batch.  A
  replayed batch lands only what its part lacks.  Others, such as a backfill, may land in the same area meanwhile.
* ``start_ingest`` watches the landing folder and, for every micro-batch,
  judges the lines, writes rejected lines to the quarantine, and upserts the
  latest kept version of each id into the store.

The store is a change table: each micro-batch writes its own ``batch_id=N``
folder (overwritten when a batch is replayed, so a replay has no double
effect), and ``read_store`` keeps the latest version of every id across all
folders by (arrived_at, delivery_id).  The result therefore does not depend on
how input was split into batches or files, and an older version picked up
later never replaces a newer one.

History is merged in levels, so that a read opens few files however long the
ingest runs: ``FANOUT`` batches make a run with one row per id, as many runs of one level make one of
the next.  Runs are divided into buckets by id, and reading some ids opens only theirs.
``compact_store`` gathers everything in one run.  The ingest goes on beside both.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwright.functions.json import accept_repeated_members
from postwright.functions.text import contains_any
from postwright.operators.judge import judge_landed
from postwright.operators.latest import latest_by_key
from postwright.operators.tracking import FOLDED, VARIANT, land_tracked
from postwright.plans.feed import ARRIVAL_ORDER, STORE_COLUMNS
from postwright.sources.landing import if_present, land_missing, read_landing_stream

# Interval at which the ingest polls the landing folder for new files.
POLL_INTERVAL = "2 seconds"

# Batches, or runs of one level, that are merged into one run.
FANOUT = 8
# Folders by id in which a run lies.
BUCKETS = 16

# Takes the valid deliveries of a batch and returns those to keep.  Besides the landed columns they have id, text,
# the folded text and the whole parsed post (columns FOLDED and VARIANT of the tracking module).
Filter = Callable[[DataFrame], DataFrame]

DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Partitions of a stream's state, or two a core on larger clusters.  Every batch opens and saves each of them, however little
# it holds, and each task reports on all of them, so their number must not follow the size of the data as a shuffle's does.
STATE_PARTITIONS = 32


@dataclass(frozen=True)
class IngestPaths:
    """Where one ingest keeps its state; all under one root tied to one checkpoint."""

    root: str

    @property
    def store(self) -> str:
        return f"{self.root}/store"

    @property
    def compacted(self) -> str:
        return f"{self.root}/compacted"

    @property
    def compactions(self) -> str:
        return f"{self.root}/compactions"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def owner(self) -> str:
        return f"{self.root}/_owner"


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk, not in each executor's memory, and in few partitions.

    A session with fewer shuffle partitions keeps its own number.  A query that has a checkpoint keeps the one it began with.
    """
    provider, shuffle = "spark.sql.streaming.stateStore.providerClass", "spark.sql.shuffle.partitions"
    before = {name: spark.conf.get(name) for name in (provider, shuffle)}
    most = max(STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set(provider, DISK_STATE)
    spark.conf.set(shuffle, str(min(int(before[shuffle]), most)))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def store_owner(spark: SparkSession, paths: IngestPaths) -> str | None:
    """Id of the streaming query whose checkpoint the store belongs to."""
    owner = if_present(lambda: spark.read.schema("query STRING").json(paths.owner))
    row = owner.first() if owner is not None else None
    return row["query"] if row else None


def claim_store(spark: SparkSession, paths: IngestPaths, query: str | None) -> None:
    """Tie the store to the query id that its checkpoint holds; refuse a store of another checkpoint.

    Batch ids restart at 0 with a new checkpoint, so mixing two checkpoints in
    one change table would overwrite committed batches.  ``query`` is None when
    there is no checkpoint yet.
    """
    owner = store_owner(spark, paths)
    if owner is None:
        if query is not None:
            spark.createDataFrame([(query,)], "query string").coalesce(1).write.json(paths.owner)
    elif owner != query:
        raise RuntimeError(f"the store at {paths.store} belongs to the checkpoint of query {owner}, not to that of {query}")


def checkpoint_query(spark: SparkSession, checkpoint: str) -> str | None:
    """The id in a checkpoint's metadata, or None when there is no checkpoint."""
    metadata = if_present(lambda: spark.read.schema("id STRING").json(f"{checkpoint}/metadata"))
    row = metadata.first() if metadata is not None else None
    return row["id"] if row else None


def start_landing(raw: DataFrame, phrases: Sequence[str], landing_path: str, checkpoint: str, trigger: str | None = None,
                  on_batch_written: Callable[[int], None] | None = None) -> StreamingQuery:
    """Land a stream of raw deliveries, each delivery id once.

    A micro-batch is bounded by the source's per-trigger limit.  ``on_batch_written`` is called
    after a batch's files are written and before the batch is recorded as done.
    """
    spark = raw.sparkSession
    accept_repeated_members(spark)

    def land(batch: DataFrame, batch_id: int) -> None:
        land_missing(batch, landing_path, f"{checkpoint_query(spark, checkpoint)}-{batch_id}")
        if on_batch_written is not None:
            on_batch_written(batch_id)

    landed = land_tracked(raw, phrases).dropDuplicates(["delivery_id"])
    w = landed.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    with disk_state(spark):
        return _trigger(w, trigger).start()


def without_keywords(keywords: Sequence[str]) -> Filter:
    """Keeps deliveries whose folded text contains none of ``keywords``."""
    return lambda valid: valid.where(~contains_any(F.col(FOLDED), keywords))


def without_deleted(keep: Filter | Sequence[str], deletions: str) -> Filter:
    """``keep`` without posts whose id is in the table ``deletions``, read anew for each batch: a deleted post never comes back."""
    chosen = keep if callable(keep) else without_keywords(keep)

    def filtered(valid: DataFrame) -> DataFrame:
        return chosen(valid).join(valid.sparkSession.read.parquet(deletions).select("id"), "id", "left_anti")

    return filtered


def ingest_batch(batch: DataFrame, batch_id: int, paths: IngestPaths, keep: Filter | Sequence[str], outcomes: bool = False) -> None:
    """Judge one micro-batch and write its quarantine, store changes and counts, and with ``outcomes`` what it kept and excluded.

    Every output goes to the batch's own folder with overwrite, so replaying
    the batch after a crash rewrites the same files.
    """
    judged = judge_landed(batch, [])
    if not callable(keep):  # keywords are looked for in the text, so the parsed posts need not be held beside the lines
        keep, judged = without_keywords(keep), judged.drop(VARIANT)
    judged = judged.persist()
    try:
        part = f"batch_id={batch_id}"
        (judged.where(F.col("reason").isNotNull()).select("delivery_id", "run_id", "arrived_at", "value", "reason")
         .distinct().write.mode("overwrite").parquet(f"{paths.quarantine}/{part}"))
        kept = keep(judged.where(F.col("reason").isNull()))
        changes = latest_by_key(kept, "id", ARRIVAL_ORDER, [c for c in STORE_COLUMNS if c != "id"]).select(*STORE_COLUMNS)
        changes.write.mode("overwrite").parquet(f"{paths.store}/{part}")
        (judged.groupBy("run_id").agg(F.count_distinct("delivery_id").alias("received"),
                                      F.max(F.struct(*ARRIVAL_ORDER)).alias("latest"))
         .write.mode("overwrite").parquet(f"{paths.counts}/{part}"))
        if outcomes:
            passed = kept.select("delivery_id", F.lit(True).alias("kept"))
            (judged.where(F.col("reason").isNull()).select("delivery_id", "minute").join(passed, "delivery_id", "left")
             .groupBy("minute").agg(F.count("kept").alias("kept"), F.count_if(F.col("kept").isNull()).alias("excluded"))
             .write.mode("overwrite").parquet(f"{paths.outcomes}/{part}"))
    finally:
        judged.unpersist()


def start_ingest(spark: SparkSession, landing_path: str, root: str, keep: Filter | Sequence[str],
                 trigger: str | None = POLL_INTERVAL, max_files_per_trigger: int | None = None,
                 on_batch_written: Callable[[int], None] | None = None, fanout: int | None = FANOUT,
                 outcomes: bool = False) -> StreamingQuery:
    """Start the ingest of ``landing_path`` into the store under ``root``.

    ``keep`` chooses the deliveries to store: a list of excluded keywords, or
    any filter of the caller.  ``trigger`` is a processing-time interval, or
    None to process what is available and stop.  ``on_batch_written`` is called
    after a batch's files are written and before the batch is recorded as done.
    History is merged in levels behind every ``fanout`` batches, or only by the caller when that is None.
    With ``outcomes`` each batch also records how many deliveries of each minute it kept and excluded, for ``read_outcomes``.
    """
    accept_repeated_members(spark)
    paths = IngestPaths(root)
    claim_store(spark, paths, checkpoint_query(spark, paths.checkpoint))

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:  # by now the checkpoint has its id
            claim_store(spark, paths, checkpoint_query(spark, paths.checkpoint))
        if fanout and batch_id and batch_id % fanout == 0:  # all earlier batches are done by now
            merge_levels(spark, root, fanout)
        ingest_batch(batch, batch_id, paths, keep, outcomes)
        if on_batch_written is not None:
            on_batch_written(batch_id)

    src = read_landing_stream(spark, landing_path, max_files_per_trigger)
    w = src.writeStream.foreachBatch(run).option("checkpointLocation", paths.checkpoint)
    return _trigger(w, trigger).start()


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = if_present(lambda: spark.read.schema(schema).parquet(path))
    return spark.createDataFrame([], schema) if found is None else found


STORE_SCHEMA = ("id BIGINT, text STRING, user_id BIGINT, screen_name STRING, lang STRING, delivery_id BIGINT, "
                "arrived_at TIMESTAMP, value STRING")
QUARANTINE_SCHEMA = "delivery_id BIGINT, run_id BIGINT, arrived_at TIMESTAMP, value STRING, reason STRING"
OUTCOMES_SCHEMA = "minute STRING, kept BIGINT, excluded BIGINT"
COUNTS_SCHEMA = "run_id BIGINT, received BIGINT, latest STRUCT<arrived_at: TIMESTAMP, delivery_id: BIGINT>"


@dataclass(frozen=True)
class Run:
    """Merged changes of the batches ``first`` to ``through``, one row per id."""

    folder: str
    first: int
    through: int
    level: int
    buckets: int


RUN_SCHEMA = "folder STRING, first BIGINT, through BIGINT, level INT, buckets INT"


def current_runs(spark: SparkSession, paths: IngestPaths) -> list[Run]:
    """The runs that readers use, oldest first: those that no other run holds."""
    rows = if_present(lambda: spark.read.schema(RUN_SCHEMA).json(paths.compactions))
    runs = [Run(**r.asDict()) for r in rows.collect()] if rows is not None else []
    current: list[Run] = []
    for run in sorted(runs, key=lambda r: (r.first, -r.through, -r.level, r.folder)):
        if not current or run.through > current[-1].through:
            current.append(run)
    return current


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _latest(changes: DataFrame, columns: Sequence[str] = STORE_COLUMNS) -> DataFrame:
    return latest_by_key(changes, "id", ARRIVAL_ORDER, [c for c in columns if c != "id"]).select(*columns)


def _changes(spark: SparkSession, paths: IngestPaths, runs: Sequence[Run], after: int, through: int | None = None,
             ids: Sequence[int] | None = None) -> DataFrame:
    """Changes in some runs and in the batches behind ``after``, of all ids or of some."""
    batches = _read_batches(spark, paths.store, f"{STORE_SCHEMA}, batch_id BIGINT").where(F.col("batch_id") > after)
    parts = [batches if through is None else batches.where(F.col("batch_id") <= through)]
    for run in runs:
        part = spark.read.schema(f"{STORE_SCHEMA}, bucket INT").parquet(f"{paths.compacted}/{run.folder}")
        if ids is not None:
            part = part.where(F.col("bucket").isin([bucket_of(F.lit(i).cast("bigint"), run.buckets) for i in ids]))
        parts.append(part)
    parts = [part.select(*STORE_COLUMNS) for part in parts]
    return reduce(DataFrame.unionByName, parts if ids is None else [part.where(F.col("id").isin(list(ids))) for part in parts])


def read_store(spark: SparkSession, root: str, ids: Sequence[int] | None = None, columns: Sequence[str] = STORE_COLUMNS) -> DataFrame:
    """The store: the latest kept version of every id, or of those in ``ids``, from the runs and the batches since.

    Only ``columns`` are read and shuffled, so a report names those it needs.
    """
    paths = IngestPaths(root)
    runs = current_runs(spark, paths)
    done = runs[-1].through if runs else -1
    changes = _changes(spark, paths, runs, done, ids=ids)
    newer = _read_batches(spark, paths.store, f"{STORE_SCHEMA}, batch_id BIGINT").where(F.col("batch_id") > done)
    return changes.select(*columns) if len(runs) == 1 and newer.isEmpty() else _latest(changes, columns)  # a run alone has one row per id


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected landed lines, each delivery once; damaged records have no delivery id and are all kept."""
    q = _read_batches(spark, IngestPaths(root).quarantine, QUARANTINE_SCHEMA)
    return q.select("delivery_id", "run_id", "arrived_at", "value", "reason").distinct()


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current counts, readable while the ingest runs: (run_id, received, latest) of each session,
    the latest delivery given by receipt time and id.

    Landing writes each delivery once, so batch counts add up.  How many posts
    are stored is the count of ``read_store``.
    """
    counts = _read_batches(spark, IngestPaths(root).counts, COUNTS_SCHEMA)
    return counts.groupBy("run_id").agg(F.sum("received").alias("received"), F.max("latest").alias("latest"))


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """(minute, kept, excluded): the valid deliveries of each minute that the ingest kept and excluded so far."""
    outcomes = _read_batches(spark, IngestPaths(root).outcomes, OUTCOMES_SCHEMA)
    return outcomes.groupBy("minute").agg(F.sum("kept").alias("kept"), F.sum("excluded").alias("excluded"))


def newest_batch(spark: SparkSession, paths: IngestPaths) -> int:
    """The last batch that the checkpoint has recorded as done, -1 before the first; one still being written is left alone."""
    commits = if_present(lambda: spark.read.text(f"{paths.checkpoint}/commits"))
    newest = commits.agg(F.max(F.col("_metadata.file_name").try_cast("bigint"))).first()[0] if commits is not None else None
    return -1 if newest is None else newest


def _compared(rows: DataFrame) -> DataFrame:
    """Rows of the store with digests for their long columns, so that comparing them moves little data."""
    return rows.withColumns({c: F.unhex(F.sha2(c, 256)) for c in ("text", "value")})


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often, nulls being equal to nulls."""
    both = one.withColumn("_side", F.lit(1)).unionByName(other.withColumn("_side", F.lit(-1)))
    return both.groupBy(*one.columns).agg(F.sum("_side").alias("_more")).where("_more != 0").isEmpty()


def _merge(spark: SparkSession, paths: IngestPaths, runs: Sequence[Run], after: int, through: int, buckets: int) -> bool:
    """Merge runs and the batches from behind ``after`` to ``through`` into one run; True if readers now use it.

    The run takes over by one appended record, and only if it equals what it replaces.
    """
    folder = f"through-{through}-{uuid.uuid4().hex[:12]}"
    changes = _changes(spark, paths, runs, after, through)
    # Few rows share an id by now, so they go to their buckets as they are and the latest is chosen there.
    dealt = changes.withColumn("bucket", bucket_of(F.col("id"), buckets)).repartition("bucket")
    (latest_by_key(dealt, ["bucket", "id"], ARRIVAL_ORDER, [c for c in STORE_COLUMNS if c != "id"]).sortWithinPartitions("bucket", "id")
     .write.partitionBy("bucket").parquet(f"{paths.compacted}/{folder}"))
    new = spark.read.schema(STORE_SCHEMA).parquet(f"{paths.compacted}/{folder}").select(*STORE_COLUMNS)
    if not same_rows(_latest(_compared(changes)), _compared(new)):
        return False
    run = (folder, runs[0].first if runs else after + 1, through, max((r.level for r in runs), default=0) + 1, buckets)
    spark.createDataFrame([run], RUN_SCHEMA).coalesce(1).write.mode("append").json(paths.compactions)
    return True


def merge_levels(spark: SparkSession, root: str, fanout: int = FANOUT, buckets: int = BUCKETS) -> int:
    """Merge batches and runs wherever ``fanout`` of one level have gathered; how many merges that took.

    Each row is written once a level, and a read finds fewer than ``fanout`` runs on each.
    Batches and runs that were merged stay where they are; once no reader uses them any more they may be deleted.
    """
    paths, merges = IngestPaths(root), 0
    runs, newest = current_runs(spark, paths), newest_batch(spark, IngestPaths(root))
    done = runs[-1].through if runs else -1
    if newest - done >= fanout:
        merges += _merge(spark, paths, [], done, newest, buckets)
    while True:
        runs = current_runs(spark, paths)
        last = runs[-fanout:]
        if len(last) < fanout or len({r.level for r in last}) > 1 or not _merge(spark, paths, last, last[-1].through, last[-1].through, buckets):
            return merges
        merges += 1


def compact_store(spark: SparkSession, root: str, buckets: int = BUCKETS) -> bool:
    """Gather the store in one run with one row per id; True if readers now use it."""
    paths = IngestPaths(root)
    runs, newest = current_runs(spark, paths), newest_batch(spark, paths)
    done = runs[-1].through if runs else -1
    if newest <= done and len(runs) < 2:
        return False
    return _merge(spark, paths, runs, done, max(newest, done), buckets)
