"""Streaming jobs over one data folder.  Each runs real Structured Streaming
queries in a fresh folder under the session's shared folder, then returns a
batch read of what they wrote."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwright.functions.json import accept_repeated_members, json_string, parse_variant, variant_type
from postwright.functions.text import contains_any, contains_any_word, fold_case
from postwright.functions.time import bucket_start
from postwright.operators.judge import judge_landed
from postwright.operators.tracking import FOLDED, VARIANT, land_tracked
from postwright.plans import feed as fd
from postwright.plans.counters import post_keys, prior_received, side_by_side, stored_posts
from postwright.session import job_dir
from postwright.sources.landing import land_missing, read_landing, read_landing_stream, write_landing
from postwright.sources.tables import BACKFILL, FEED, STORE, read_feed_stream, read_table, table_path
from postwright.streaming import archive
from postwright.streaming.checks import stage_counts, start_received
from postwright.streaming.counts import read_keyed_counts, start_keyed_counts
from postwright.streaming.history import read_history, start_history
from postwright.streaming.ingest import (POLL_INTERVAL, Filter, checkpoint_query, compact_store, read_counts, read_quarantine,
                                         read_store, start_ingest, start_landing)
from postwright.streaming.minutes import read_minutes, start_minutes
from postwright.streaming.uniques import read_summaries, start_unique_summaries, trailing_uniques

# Parts, by arrival minute, in which landed deliveries appear where a job runs across several restarts.
SLICES = 4


def drain(q: StreamingQuery) -> None:
    """Let a query process what is available, then stop it."""
    try:
        q.processAllAvailable()
    finally:
        q.stop()


def ingest_landing_to_store(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Land the feed, then stream the landing folders into the keyed store, polling every 2 seconds."""
    work = work or job_dir(spark, "ingest")
    landing = f"{work}/landing"
    write_landing(fd.landed(spark, folder), landing)
    drain(start_ingest(spark, landing, f"{work}/ingest", fd.keywords(spark, folder), trigger=POLL_INTERVAL))
    return read_store(spark, f"{work}/ingest")


def quarantine_rejects(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Run the streaming ingest and return the quarantine it wrote beside the store."""
    work = work or job_dir(spark, "quarantine")
    ingest_landing_to_store(spark, folder, work)
    return read_quarantine(spark, f"{work}/ingest")


def feed_to_store_stream(spark: SparkSession, folder: str, work: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Raw feed to landing folders to store: landing and ingest run side by side until the feed has passed."""
    work = work or job_dir(spark, "feed_to_store")
    landing = f"{work}/landing"
    write_landing(fd.landed(spark, folder).limit(0), landing)  # the ingest needs a folder to watch
    lander = start_landing(read_feed_stream(spark, folder, files_per_batch), fd.phrases(spark, folder), landing,
                           f"{work}/_landing_checkpoint", trigger=POLL_INTERVAL)
    try:
        ingest = start_ingest(spark, landing, f"{work}/ingest", fd.keywords(spark, folder))
        try:
            lander.processAllAvailable()
        finally:
            drain(ingest)
    finally:
        lander.stop()
    return read_store(spark, f"{work}/ingest")


def stored_counter(spark: SparkSession, root: str, existing: DataFrame) -> Callable[[], DataFrame]:
    """Gives ``stored_posts`` of the ingest's store at this moment, as one row.

    Posts are counted anew only when the store has other files than at the last call, so frequent reports cost no more as it grows.
    """
    last: dict[frozenset[str], int] = {}

    def stored() -> DataFrame:
        ids = read_store(spark, root).select("id")
        files = frozenset(ids.inputFiles())
        if files not in last:
            found = stored_posts(existing, ids).first()["stored_posts"]
            last.clear()
            last[files] = found
        return spark.range(0, 1, 1, 1).select(F.lit(last[files]).cast("bigint").alias("stored_posts"))

    return stored


def current_counts(spark: SparkSession, root: str, documents: DataFrame, stored: DataFrame) -> DataFrame:
    """The monitor's figures at this moment, while landing and ingest go on; one row.

    The session is that of the latest landed delivery.  ``documents`` is the store as it stood before, and ``stored`` one row
    with the number of stored posts.  A report reads batch counts and ids, never the posts themselves.
    """
    counts = read_counts(spark, root)
    last = counts.agg(F.max(F.struct("latest", "run_id", "received")).alias("l"), F.coalesce(F.sum("received"), F.lit(0)).alias("total"))
    sessions = last.select(F.col("l.run_id").alias("run_id"), F.coalesce("l.received", F.lit(0)).alias("session_received"), "total")
    row = side_by_side(sessions, prior_received(documents), stored)
    return row.select("run_id", "session_received", (F.col("prior_received") + F.col("total")).alias("lifetime_received"), "stored_posts")


def live_monitor_stream(spark: SparkSession, folder: str, work: str | None = None, report_every: float = 30) -> DataFrame:
    """Land and ingest side by side, appending the counts to a table every 30 seconds; returns the final counts."""
    work = work or job_dir(spark, "monitor")
    root, done = f"{work}/ingest", threading.Event()
    documents = read_table(spark, folder, STORE)
    post_keys(documents).write.parquet(f"{work}/existing_posts")
    stored = stored_counter(spark, root, spark.read.parquet(f"{work}/existing_posts"))

    def report() -> None:
        while not done.wait(report_every):
            current_counts(spark, root, documents, stored()).withColumn("reported_at", F.current_timestamp()).write.mode("append").parquet(f"{work}/reports")

    reporter = threading.Thread(target=report, daemon=True)
    reporter.start()
    try:
        feed_to_store_stream(spark, folder, work)
    finally:
        done.set()
        reporter.join()
    return current_counts(spark, root, documents, stored())


def land_in_slices(spark: SparkSession, folder: str, landing: str, slices: int = SLICES) -> Iterator[int]:
    """Land the feed by arrival minute, in parts; yields each part's number once it is there."""
    path = f"{landing}-all"
    minutes = [r["minute"] for r in fd.landed(spark, folder).select("minute").distinct().orderBy("minute").collect()]
    fd.landed(spark, folder).select("delivery_id", "run_id", "arrived_at", "value", "minute").write.parquet(path)
    landed = spark.read.parquet(path)
    size = -(-len(minutes) // slices)
    for s in range(slices):
        part = minutes[s * size:(s + 1) * size]
        write_landing(landed.where(F.col("minute").between(part[0], part[-1])) if part else landed.limit(0), landing)
        yield s


def read_landing_stream_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Watch the landing folders and copy each landed line once, with its minute, to a table.

    Files arrive in parts, some while the query runs and some while it is
    stopped; it resumes from its checkpoint and reads no file twice.
    """
    work = work or job_dir(spark, "read_landing")
    landing, query = f"{work}/landing", None
    for part in land_in_slices(spark, folder, landing):
        if query is None:
            query = (read_landing_stream(spark, landing).select("minute", "value").writeStream.format("parquet")
                     .option("checkpointLocation", f"{work}/_checkpoint").trigger(processingTime=POLL_INTERVAL).start(f"{work}/lines"))
        query.processAllAvailable()
        if part % 2:
            query.stop()
            query = None
    if query is not None:
        drain(query)
    return spark.read.parquet(f"{work}/lines").select("minute", "value")


def ingest_restart_resume(spark: SparkSession, folder: str, work: str | None = None,
                          interrupt: Callable[[int], None] | None = None) -> DataFrame:
    """Ingest landed data across stops and restarts on one checkpoint.

    The ingest is started anew for each part that lands.  ``interrupt`` is
    called after a batch is written and before it is recorded; whatever it
    raises ends the query, as a lost driver would, and the next start replays the batch.
    """
    work = work or job_dir(spark, "restart")
    landing, root, keywords = f"{work}/landing", f"{work}/ingest", fd.keywords(spark, folder)

    def default_interrupt(batch_id: int) -> None:
        if batch_id == 1:
            raise InterruptedError("stopped after a write, to resume from the checkpoint")

    for part in land_in_slices(spark, folder, landing):
        first = interrupt or (default_interrupt if part == 1 else None)
        try:
            start_ingest(spark, landing, root, keywords, trigger=None, on_batch_written=first).awaitTermination()
        except StreamingQueryException as e:
            if "InterruptedError" not in str(e):
                raise
            start_ingest(spark, landing, root, keywords, trigger=None).awaitTermination()
    return read_store(spark, root)


def compacted_store(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Ingest in parts, gathering the store's changes in one folder half way and at the end."""
    work = work or job_dir(spark, "compaction")
    landing, root = f"{work}/landing", f"{work}/ingest"
    for part in land_in_slices(spark, folder, landing):
        start_ingest(spark, landing, root, fd.keywords(spark, folder), trigger=None).awaitTermination()
        if part in (1, SLICES - 1):
            compact_store(spark, root)
    return read_store(spark, root)


def typed_log_archive(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Archive the landed logs with typed columns, in parts and across restarts, and read some fields from it.

    Fields that only the last minutes have are found when they come.
    """
    work = work or job_dir(spark, "archive")
    for _ in land_in_slices(spark, folder, f"{work}/landing"):
        archive.start_archive(spark, f"{work}/landing", f"{work}/archive").awaitTermination()
    fields = archive.read_fields(spark, f"{work}/archive")

    def field(path: str, kind: str) -> Column:
        return archive.archived(fields, path, kind)

    tags = F.try_variant_get(F.when(variant_type(field("entities.hashtags", archive.OTHER)).startswith("ARRAY"),
                                    field("entities.hashtags", archive.OTHER)), "$", "array<variant>")
    texts = F.filter(F.transform(tags, lambda tag: json_string(tag, "$.text")), lambda text: text.isNotNull())
    return archive.read_archive(spark, f"{work}/archive").select(
        "delivery_id", "arrived_at", field("id", archive.BIGINT).alias("id"), field("text", archive.STRING).alias("text"),
        field("user.followers_count", archive.BIGINT).alias("followers_count"),
        field("extended_tweet.full_text", archive.STRING).alias("full_text"), texts.alias("hashtags"),
        field("edit_controls.edits_remaining", archive.BIGINT).alias("edits_remaining"),
        field("metrics.impression_id", archive.INTEGER).alias("impression_id"))


def full_text_filter(keywords: list[str]) -> Filter:
    """Keeps deliveries without a keyword in their text or in the full text of a long post."""
    def keep(valid: DataFrame) -> DataFrame:
        full = fold_case(json_string(F.col(VARIANT), "$.extended_tweet.full_text"))
        return valid.where(~contains_any(F.col(FOLDED), keywords) & ~F.coalesce(contains_any(full, keywords), F.lit(False)))

    return keep


def full_text_exclusion_ingest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The streaming ingest with a filter on the whole post: keywords in a long post's full text exclude it too."""
    work = work or job_dir(spark, "full_text")
    landing = f"{work}/landing"
    write_landing(fd.landed(spark, folder), landing)
    start_ingest(spark, landing, f"{work}/ingest", full_text_filter(fd.keywords(spark, folder)), trigger=None).awaitTermination()
    full = json_string(parse_variant(F.col("value")), "$.extended_tweet.full_text")
    return read_store(spark, f"{work}/ingest").select("id", "delivery_id", "arrived_at", F.coalesce(full, "text").alias("full_text"))


def whole_word_filter(keywords: list[str]) -> Filter:
    """Keeps deliveries without a keyword as a whole word, in their text or in the full text of a long post."""
    def keep(valid: DataFrame) -> DataFrame:
        full = fold_case(json_string(F.col(VARIANT), "$.extended_tweet.full_text"))
        return valid.where(~contains_any_word(F.col(FOLDED), keywords) & ~F.coalesce(contains_any_word(full, keywords), F.lit(False)))

    return keep


def store_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """(id, change, old_delivery_id, new_delivery_id) of posts that two stores don't hold in the same version."""
    sides = [store.select("id", F.col("delivery_id").alias(name)) for store, name in ((old, "old_delivery_id"), (new, "new_delivery_id"))]
    before, after = F.col("old_delivery_id"), F.col("new_delivery_id")
    change = F.when(before.isNull(), "added").when(after.isNull(), "removed").otherwise("replaced")
    return (sides[0].join(sides[1], "id", "full_outer").where(~before.eqNullSafe(after))
            .select("id", change.alias("change"), "old_delivery_id", "new_delivery_id"))


def replay_with_new_filter(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Replay all landed logs into a new store that excludes whole words only, and tell how it differs from the old one.

    The old store stays as it is and readable.  The new one has a checkpoint of its own, so its ingest goes on from there.
    """
    work = work or job_dir(spark, "replay")
    landing, keywords = f"{work}/landing", fd.keywords(spark, folder)
    write_landing(fd.landed(spark, folder), landing)
    for root, keep in ((f"{work}/ingest", keywords), (f"{work}/replayed", whole_word_filter(keywords))):
        start_ingest(spark, landing, root, keep, trigger=None).awaitTermination()
    return store_differences(read_store(spark, f"{work}/ingest"), read_store(spark, f"{work}/replayed"))


def stage_checks_stream(spark: SparkSession, folder: str, work: str | None = None, check_every: float = 30) -> DataFrame:
    """Stream the feed into the store and compare the stages' counts every 30 seconds; returns the last check.

    Each check is a folder of the table ``checks``, numbered in order.
    """
    work = work or job_dir(spark, "stage_checks")
    received, landing, root, done = f"{work}/received", f"{work}/landing", f"{work}/ingest", threading.Event()

    def check(number: int) -> str:
        path = f"{work}/checks/number={number}"
        stage_counts(spark, received, landing, root).write.parquet(path)
        return path

    write_landing(fd.landed(spark, folder).limit(0), landing)  # the ingest needs a folder to watch
    feed = read_feed_stream(spark, folder)
    queries = [start_received(feed, received, POLL_INTERVAL),
               start_landing(feed, fd.phrases(spark, folder), landing, f"{work}/_landing_checkpoint", POLL_INTERVAL),
               start_ingest(spark, landing, root, fd.keywords(spark, folder), outcomes=True)]
    numbers = count()

    def check_often() -> None:
        while not done.wait(check_every):
            check(next(numbers))

    checker = threading.Thread(target=check_often, daemon=True)
    checker.start()
    try:
        for query in queries:  # the ingest comes last, when everything has landed
            query.processAllAvailable()
    finally:
        done.set()
        checker.join()
        for query in queries:
            query.stop()
    return spark.read.parquet(check(next(numbers)))


def recovered_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill's deliveries that the feed never brings, ready to land."""
    known = fd.feed(spark, folder).select("delivery_id")
    return land_tracked(read_table(spark, folder, BACKFILL).join(known, "delivery_id", "left_anti"), fd.phrases(spark, folder))


def feed_in_batches(spark: SparkSession, folder: str, work: str, batches: int = SLICES) -> DataFrame:
    """The feed as a stream of several batches, from files like those that collectors write.

    A batch has several files where the cluster can write them at once.
    """
    each = max(1, spark.sparkContext.defaultParallelism // batches)
    fd.feed(spark, folder).repartition(batches * each, "delivery_id").write.parquet(table_path(f"{work}/feed", FEED))
    return read_feed_stream(spark, f"{work}/feed", max_files_per_trigger=each)


def backfill_while_streaming(spark: SparkSession, folder: str, work: str | None = None, backfill_after: int = 0) -> DataFrame:
    """Land recovered deliveries while landing and ingest stream, and tell for each stored post where it came from.

    The backfill lands behind batch ``backfill_after`` of the landing stream, as a writer of its own.  The ingest finds
    its lines among the stream's, without a restart.
    """
    work = work or job_dir(spark, "backfill_while_streaming")
    landing, root, keywords = f"{work}/landing", f"{work}/ingest", fd.keywords(spark, folder)
    late = recovered_deliveries(spark, folder)
    write_landing(late.limit(0), landing)  # the ingest needs a folder to watch

    def backfill(batch_id: int) -> None:
        if batch_id == backfill_after:
            land_missing(late, landing)

    feed = feed_in_batches(spark, folder, work)
    lander = start_landing(feed, fd.phrases(spark, folder), landing, f"{work}/_landing_checkpoint", POLL_INTERVAL, backfill)
    try:
        ingest = start_ingest(spark, landing, root, keywords)
        try:
            lander.processAllAvailable()
        finally:
            drain(ingest)
    finally:
        lander.stop()
    kept = judge_landed(read_landing(spark, landing), keywords).where("kept").groupBy("id").agg(F.count(F.lit(1)).alias("kept_deliveries"))
    came_late = late.select("delivery_id", F.lit(True).alias("late")).distinct()
    return (read_store(spark, root).join(kept, "id").join(came_late, "delivery_id", "left")
            .select("id", "delivery_id", "arrived_at", "text", "kept_deliveries", F.coalesce("late", F.lit(False)).alias("recovered")))


def store_version_history(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Keep every version of each stored post while the feed streams and its backfill comes late."""
    work = work or job_dir(spark, "history")
    landing, root, keywords = f"{work}/landing", f"{work}/history", fd.keywords(spark, folder)
    feed = feed_in_batches(spark, folder, work)
    start_landing(feed, fd.phrases(spark, folder), landing, f"{work}/_landing_checkpoint").awaitTermination()
    start_history(spark, landing, root, keywords).awaitTermination()
    land_missing(recovered_deliveries(spark, folder), landing)
    start_history(spark, landing, root, keywords).awaitTermination()
    return read_history(spark, root)


def close_landing_minutes(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Tell for each session's landing minute what closed it, and how many lines came late or were recovered afterwards."""
    work = work or job_dir(spark, "minutes")
    landing, root, checkpoint = f"{work}/landing", f"{work}/minutes", f"{work}/_landing_checkpoint"
    feed = feed_in_batches(spark, folder, work)
    start_landing(feed, fd.phrases(spark, folder), landing, checkpoint).awaitTermination()
    sessions = checkpoint_query(spark, checkpoint)
    start_minutes(spark, landing, root, sessions).awaitTermination()
    land_missing(recovered_deliveries(spark, folder), landing)
    start_minutes(spark, landing, root, sessions).awaitTermination()
    return read_minutes(spark, root)


def trailing_unique_posts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Estimated unique posts kept over the last ten minutes, the last hour and so far, at the end of each minute."""
    work = work or job_dir(spark, "uniques")
    write_landing(fd.landed(spark, folder), f"{work}/landing")
    start_unique_summaries(spark, f"{work}/landing", f"{work}/uniques", fd.keywords(spark, folder)).awaitTermination()
    return trailing_uniques(read_summaries(spark, f"{work}/uniques"), {"last_10_minutes": 10, "last_hour": 60}, "so_far")


def landing_backfill(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Land a late backfill into the running ingest, and tell what became of each post in it.

    Deliveries that the feed already has are left out.  The store orders
    versions by receipt time, so a recovered older version never replaces a newer one.
    """
    work = work or job_dir(spark, "backfill")
    landing, root = f"{work}/landing", f"{work}/ingest"
    keywords = fd.keywords(spark, folder)
    write_landing(fd.landed(spark, folder), landing)
    start_ingest(spark, landing, root, keywords, trigger=None).awaitTermination()
    before = read_store(spark, root).select("id", F.col("delivery_id").alias("previous_delivery_id"))
    before.write.parquet(f"{work}/before")

    late = recovered_deliveries(spark, folder)
    land_missing(late, landing)
    start_ingest(spark, landing, root, keywords, trigger=None).awaitTermination()

    kept = judge_landed(late, keywords).where("kept").groupBy("id").agg(F.count_distinct("delivery_id").alias("backfilled"))
    after = read_store(spark, root).select("id", F.col("delivery_id").alias("stored_delivery_id"), F.col("arrived_at").alias("stored_arrived_at"))
    outcome = (F.when(F.col("previous_delivery_id").isNull(), "inserted")
               .when(F.col("previous_delivery_id") != F.col("stored_delivery_id"), "replaced").otherwise("older"))
    return (kept.join(after, "id").join(spark.read.parquet(f"{work}/before"), "id", "left")
            .select("id", "backfilled", "previous_delivery_id", "stored_delivery_id", "stored_arrived_at", outcome.alias("outcome")))


def _judged_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed feed, judged in one parse; copies of a delivery are still there."""
    accept_repeated_members(spark)
    landed = land_tracked(read_feed_stream(spark, folder), fd.phrases(spark, folder), keep_variant=True)
    return judge_landed(landed, fd.keywords(spark, folder))


def kept_per_minute_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per arrival minute, kept deliveries and distinct kept ids, maintained as the feed streams."""
    work = work or job_dir(spark, "kept_per_minute")
    kept = _judged_stream(spark, folder).where(F.col("kept")).select("delivery_id", "minute", "id")
    start_keyed_counts(kept, ["minute", "id"], [F.count(F.lit(1)).alias("n")], f"{work}/counts", f"{work}/_checkpoint").awaitTermination()
    c = read_keyed_counts(spark, f"{work}/counts", ["minute", "id"], ["n"])
    return c.groupBy("minute").agg(F.sum("n").cast("bigint").alias("kept"), F.count(F.lit(1)).alias("distinct_ids"))


def author_window_counts_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Kept posts per author in 5-minute arrival windows, maintained as the feed streams."""
    work = work or job_dir(spark, "author_windows")
    kept = _judged_stream(spark, folder).where(F.col("kept")).select(
        "delivery_id", bucket_start(F.col("arrived_at"), 300).alias("window_start"), "user_id", "id")
    keys = ["window_start", "user_id", "id"]
    start_keyed_counts(kept, keys, [F.count(F.lit(1)).alias("n")], f"{work}/counts", f"{work}/_checkpoint").awaitTermination()
    c = read_keyed_counts(spark, f"{work}/counts", keys, ["n"])
    return c.groupBy("window_start", "user_id").agg(F.sum("n").cast("bigint").alias("deliveries"),
                                                    F.count(F.lit(1)).alias("distinct_ids"))


def session_counts_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Landed deliveries per session kept in checkpointed state, across a stop and a restart."""
    work = work or job_dir(spark, "session_counts")
    accept_repeated_members(spark)
    for _ in range(2):
        landed = (land_tracked(read_feed_stream(spark, folder), fd.phrases(spark, folder))
                  .select("delivery_id", "run_id", "arrived_at"))
        start_keyed_counts(landed, ["run_id"], [F.count(F.lit(1)).alias("received"), F.max("arrived_at").alias("last_arrival")],
                           f"{work}/counts", f"{work}/_checkpoint").awaitTermination()
    return read_keyed_counts(spark, f"{work}/counts", ["run_id"], ["received", "last_arrival"])
