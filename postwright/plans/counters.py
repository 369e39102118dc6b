"""Counters the collector's monitor reported, computed from the landed data.

Landed and stored data are the source of truth: a counter is an aggregate
over them, so it is exact, survives restarts and never loses increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.functions.json import accept_repeated_members, with_single_value
from postwright.functions.text import contains_any, trim_controls
from postwright.functions.time import bucket_start
from postwright.operators.cleanup import clean_raw
from postwright.operators.judge import judge_landed
from postwright.operators.ordered import running_sums
from postwright.operators.tracking import FOLDED, with_post_text
from postwright.plans import feed as fd
from postwright.session import job_dir
from postwright.sources.tables import RUNS, STORE, read_table

COUNTER_KEY = "received_counter"


def total_received(spark: SparkSession, folder: str) -> DataFrame:
    """Landed deliveries over the whole feed, each delivery once."""
    return fd.landed(spark, folder).agg(F.count_distinct("delivery_id").alias("total_received"))


def _landed_per_run(spark: SparkSession, folder: str) -> DataFrame:
    return fd.landed(spark, folder).groupBy("run_id").agg(F.count_distinct("delivery_id").alias("received"))


def session_received(spark: SparkSession, folder: str) -> DataFrame:
    """Landed deliveries per collector session, 0 for a session without any."""
    runs = read_table(spark, folder, RUNS).select("run_id")
    return runs.join(_landed_per_run(spark, folder), "run_id", "left").select(
        "run_id", F.coalesce(F.col("received"), F.lit(0)).cast("bigint").alias("received"))


def unique_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct post ids in the store: ids with at least one kept delivery."""
    kept = fd.judged(spark, folder).where(F.col("kept"))
    return kept.agg(F.count_distinct("id").alias("unique_stored"))


def prior_received(documents: DataFrame) -> DataFrame:
    """One row: the lifetime count that a document store (doc_key, body) had recorded, 0 without a whole number."""
    body = trim_controls(F.col("body"))
    counter = F.when(body.rlike(r"^[+-]?[0-9]+$"), body.try_cast("bigint"))
    return documents.where(F.col("doc_key") == COUNTER_KEY).agg(F.coalesce(F.max(counter), F.lit(0)).alias("prior_received"))


def post_keys(documents: DataFrame) -> DataFrame:
    """The keys of those documents (doc_key, body) that are posts, with an id as key and a JSON object as body."""
    accept_repeated_members(documents.sparkSession)
    numbered = documents.select("doc_key", "body").where(F.col("doc_key").rlike(r"^-?[0-9]+$"))
    parsed = with_single_value(numbered, "_value", trim_controls(F.col("body")), objects_only=True)
    return parsed.where(F.col("_value").isNotNull()).select("doc_key")


def stored_posts(existing: DataFrame, ids: DataFrame) -> DataFrame:
    """One row: how many posts a store holds that had the keys ``existing`` (doc_key) and got the posts ``ids`` (id).

    Only keys are read and shuffled; no documents are merged.
    """
    keys = existing.select("doc_key").unionByName(ids.select(F.col("id").cast("string").alias("doc_key")))
    return keys.agg(F.count_distinct("doc_key").alias("stored_posts"))


def side_by_side(*rows: DataFrame) -> DataFrame:
    """One row with the columns of several one-row frames: a union that is folded, so no join is needed."""
    names = [c for r in rows for c in r.columns]
    union = None
    for r in rows:
        wide = r.select(*[F.col(c) if c in r.columns else F.lit(None).cast("bigint").alias(c) for c in names])
        union = wide if union is None else union.unionByName(wide)
    return union.agg(*[F.max(c).alias(c) for c in names])


def lifetime_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Start-up figures: prior stored count, this feed's received count, their sum, stored posts."""
    documents = read_table(spark, folder, STORE)
    kept = fd.judged(spark, folder).where("kept").select("id")
    row = side_by_side(prior_received(documents), total_received(spark, folder), stored_posts(post_keys(documents), kept))
    return row.select("prior_received", "total_received", (F.col("prior_received") + F.col("total_received")).alias("lifetime_received"),
                      "stored_posts")


def progress_monitor(spark: SparkSession, folder: str, every_seconds: int = 30, table_path: str | None = None) -> DataFrame:
    """Per 30-second arrival window: running received, per-session and unique stored counts.

    Each window's run is the run of its latest landed delivery.  Counts are
    aggregated per window first; the running sums then see one row per window
    (per run for the session count), split into daily blocks.
    """
    path = table_path or job_dir(spark, "progress_report")
    # The feed is parsed once; every count comes from these few columns.
    status = fd.once(fd.judged(spark, folder), "delivery_id", "run_id", "arrived_at", "kept", "id")
    status.write.parquet(f"{path}-deliveries")
    landed = spark.read.parquet(f"{path}-deliveries").withColumn("w", bucket_start(F.col("arrived_at"), every_seconds))
    day = F.date_trunc("day", F.col("w"))
    per_run = landed.groupBy("run_id", "w").agg(F.count(F.lit(1)).alias("n"))
    per_run = running_sums(per_run, "w", ["n"], day, partition_cols=["run_id"])
    windows = landed.groupBy("w").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("arrived_at", "delivery_id", "run_id")).alias("last"))
    first_kept = (landed.where(F.col("kept")).groupBy("id").agg(F.min("w").alias("w"))
                  .groupBy("w").agg(F.count(F.lit(1)).alias("new_ids")))
    windows = windows.join(first_kept, "w", "left").fillna(0, ["new_ids"])
    windows = running_sums(windows, "w", ["n", "new_ids"], day)
    out = windows.select("w", F.col("last.run_id").alias("run_id"),
                         F.col("n_running").alias("total_received"),
                         F.col("new_ids_running").alias("unique_stored"))
    out = out.join(per_run.select("run_id", "w", F.col("n_running").alias("session_received")), ["run_id", "w"])
    res = out.select((F.col("w") + F.expr(f"INTERVAL {every_seconds} SECONDS")).alias("window_end"), "run_id",
                     F.col("total_received").cast("bigint").alias("total_received"),
                     F.col("session_received").cast("bigint").alias("session_received"),
                     F.col("unique_stored").cast("bigint").alias("unique_stored"))
    res.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery of the raw feed once, with how far it came: cleaned, landed, rejected, excluded, kept; and its id."""
    judged = judge_landed(with_post_text(clean_raw(fd.feed(spark, folder), keep_null=True)), fd.keywords(spark, folder))
    landed = F.coalesce(F.col("text").isNotNull() & contains_any(F.col(FOLDED), fd.phrases(spark, folder)), F.lit(False))
    flags = {"cleaned": F.col("value").isNotNull(), "landed": landed, "rejected": landed & F.col("reason").isNotNull(),
             "excluded": landed & F.coalesce("excluded", F.lit(False)), "kept": landed & F.coalesce("kept", F.lit(False))}
    return fd.once(judged.select("delivery_id", "run_id", "arrived_at", "id", *[c.alias(n) for n, c in flags.items()]),
                   "delivery_id", "run_id", "arrived_at", "id", *flags)


def ingest_funnel_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector session: deliveries, cleaned, landed, rejected, excluded, kept and new ids."""
    path = job_dir(spark, "delivery_status")
    delivery_status(spark, folder).write.parquet(path)
    st = spark.read.parquet(path)
    counts = st.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        *[F.count(F.when(F.col(c), 1)).alias(c) for c in ("cleaned", "landed", "rejected", "excluded", "kept")])
    first = (st.where(F.col("kept")).groupBy("id").agg(F.min(F.struct("arrived_at", "delivery_id", "run_id")).alias("f"))
             .groupBy(F.col("f.run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("new_ids")))
    runs = read_table(spark, folder, RUNS).select("run_id")
    out = runs.join(counts, "run_id", "left").join(first, "run_id", "left")
    cols = ["deliveries", "cleaned", "landed", "rejected", "excluded", "kept", "new_ids"]
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def collector_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each collector session's span, end, rows, deliveries, landed deliveries and gap to the host's next session."""
    from pyspark.sql import Window

    from postwright.functions.time import seconds_between

    runs = read_table(spark, folder, RUNS)
    feed = fd.feed(spark, folder)
    rows = feed.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("delivery_id").alias("deliveries"),
                                      F.max("arrived_at").alias("last_arrival"))
    out = runs.join(rows, "run_id", "left").join(_landed_per_run(spark, folder), "run_id", "left")
    out = out.withColumn("ended_at", F.coalesce(F.col("stopped_at"), F.col("last_arrival")))
    nxt = F.lead("started_at").over(Window.partitionBy("host").orderBy("started_at", "run_id"))
    out = out.withColumn("next_start", nxt)
    return out.select(
        "run_id", "host", "started_at", "ended_at", "stop_reason",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
        F.coalesce(F.col("received"), F.lit(0)).cast("bigint").alias("landed"),
        seconds_between(F.col("next_start"), F.col("ended_at")).alias("gap_s"))


def store_growth_per_run(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Documents that each collector session added to the existing store and replaced in it, and the store's size afterwards.

    A delivery adds a document when its key is new.  The size after a run is
    counted from totals of earlier minutes, plus what came within the minute of
    its last kept delivery, so no task orders the whole feed.
    """
    existing = read_table(spark, folder, STORE).select("doc_key")
    path = table_path or job_dir(spark, "store_growth")
    fd.once(fd.judged(spark, folder).where("kept"), "delivery_id", "run_id", "id", "arrived_at", "minute").write.parquet(f"{path}-kept")
    order = F.struct("arrived_at", "delivery_id")
    kept = spark.read.parquet(f"{path}-kept").withColumn("at", order)
    added = (kept.groupBy("id").agg(F.min(F.struct("at", "run_id", "minute")).alias("f")).select("id", "f.*")
             .withColumn("doc_key", F.col("id").cast("string")).join(existing, "doc_key", "left_anti"))
    new = added.groupBy("run_id").agg(F.count(F.lit(1)).alias("new_documents"))
    touched = kept.select("run_id", "id").distinct()
    replaced = (touched.join(added.select("run_id", "id"), ["run_id", "id"], "left_anti")
                .groupBy("run_id").agg(F.count(F.lit(1)).alias("replaced_documents")))

    per_minute = added.groupBy("minute").agg(F.count(F.lit(1)).alias("n")).unionByName(
        kept.select("minute", F.lit(0).cast("bigint").alias("n")).distinct()).groupBy("minute").agg(F.sum("n").alias("n"))
    through = running_sums(per_minute, "minute", ["n"], F.substring("minute", 1, 10))
    ends = kept.groupBy("run_id").agg(F.max(F.struct("at", "minute")).alias("l")).select("run_id", F.col("l.at").alias("end"), "l.minute")
    later = (ends.join(added.select("minute", "at"), "minute").where(F.col("at") > F.col("end"))
             .groupBy("run_id").agg(F.count(F.lit(1)).alias("later")))
    size = (ends.join(through, "minute").join(later, "run_id", "left")
            .select("run_id", (F.lit(existing.count()) + F.col("n_running") - F.coalesce("later", F.lit(0))).alias("documents_after")))

    runs = read_table(spark, folder, RUNS).select("run_id")
    out = runs.join(new, "run_id", "left").join(replaced, "run_id", "left").join(size, "run_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("new_documents", "replaced_documents")]
    out.select("run_id", *counts, F.col("documents_after").cast("bigint").alias("documents_after")).write.parquet(path)
    return spark.read.parquet(path)
