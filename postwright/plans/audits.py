"""Audit queries over the landed data and the store: what reached the store,
what was set aside or excluded, and where repeated versions concentrate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwright.functions.json import json_long, json_string
from postwright.operators.cleanup import clean_raw
from postwright.operators.search import count_texts_with_terms
from postwright.operators.tracking import VARIANT, with_variant
from postwright.plans import feed as fd
from postwright.plans.ingest import merged_store
from postwright.session import job_dir

DEFAULT_NEEDLE = "kv_fanfeed_bot"


def raw_log_search(spark: SparkSession, folder: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Landed lines containing ``needle`` as a literal, case-sensitive substring, with their post ids."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    hits = fd.landed(spark, folder, keep_variant=True).where(F.col("value").contains(F.lit(needle)))
    return fd.once(hits.withColumn("id", json_long(F.col(VARIANT), "$.id")), "delivery_id", "id", "minute")


def search_logs_for_all_users(spark: SparkSession, folder: str) -> DataFrame:
    """For each author's name: the landed lines that contain it anywhere, as ``raw_log_search`` finds them, and the author's own."""
    path = job_dir(spark, "log_search")
    lines = fd.landed(spark, folder, keep_variant=True)
    lines.select("delivery_id", "value", json_string(F.col(VARIANT), "$.user.screen_name").alias("name")).write.parquet(path)
    lines = spark.read.parquet(path)
    names = lines.where(F.length("name") > 0).groupBy("name").agg(F.count_distinct("delivery_id").alias("own_lines"))
    return count_texts_with_terms(lines, "delivery_id", "value", names, "name", "lines").select("name", "lines", "own_lines")


def store_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """For each valid landed id: its landed and excluded versions, and whether it reached the store."""
    j = fd.once(fd.judged(spark, folder).where(F.col("reason").isNull()),
                "delivery_id", "id", "arrived_at", "excluded", "kept")
    agg = j.groupBy("id").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count(F.when(F.col("excluded"), 1)).alias("excluded"),
        F.max(F.when(F.col("kept"), F.struct("arrived_at", "delivery_id"))).alias("s"))
    return agg.select("id", "landed", "excluded", F.col("s").isNotNull().alias("stored"),
                      F.col("s.delivery_id").alias("stored_delivery_id"))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected landed lines per landing minute and reason, with the smallest delivery id as a sample."""
    j = fd.judged(spark, folder).where(F.col("reason").isNotNull())
    return j.groupBy("minute", "reason").agg(F.count_distinct("delivery_id").alias("rejected"),
                                             F.min("delivery_id").alias("sample_delivery_id"))


def shadowed_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posts whose later landed versions were all excluded, so the store shows an older one."""
    j = fd.once(fd.judged(spark, folder).where(F.col("reason").isNull()),
                "delivery_id", "id", "arrived_at", "excluded", "kept")
    stored = (j.where(F.col("kept")).groupBy("id")
              .agg(F.max(F.struct("arrived_at", "delivery_id")).alias("s")))
    ex = j.where(F.col("excluded")).select("id", F.struct("arrived_at", "delivery_id").alias("e"))
    later = ex.join(stored, "id").where(F.col("e") > F.col("s"))
    return later.groupBy("id").agg(
        F.first(F.col("s.delivery_id")).alias("stored_delivery_id"),
        F.max("e").delivery_id.alias("latest_excluded_delivery_id"),
        F.count(F.lit(1)).alias("excluded_versions"))


def announced_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """(id, notices, last_notice_at) of every post that the feed announced as deleted."""
    clean = with_variant(clean_raw(fd.feed(spark, folder)))
    notices = clean.select("delivery_id", "arrived_at", json_long(F.col(VARIANT), "$.delete.status.id").alias("id"))
    notices = notices.where(F.col("id").isNotNull())
    return notices.groupBy("id").agg(F.count_distinct("delivery_id").alias("notices"), F.max("arrived_at").alias("last_notice_at"))


def purge_deleted_posts(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """The merged document store without the posts that the feed announced as deleted.

    The deletions are recorded beside the store, in ``<table>-deletions``.  A
    deletion is final: whatever is merged, later versions included, is checked against the record.
    """
    path = table_path or job_dir(spark, "purged_store")
    announced_deletions(spark, folder).write.parquet(f"{path}-deletions")
    deleted = spark.read.parquet(f"{path}-deletions").select(F.col("id").cast("string").alias("doc_key"))
    merged_store(spark, folder).join(deleted, "doc_key", "left_anti").select("doc_key", "body").write.parquet(path)
    return spark.read.parquet(path)


def deleted_posts_in_store(spark: SparkSession, folder: str) -> DataFrame:
    """Posts announced deleted by feed notices that the merged document store still holds."""
    per_id = announced_deletions(spark, folder)
    store = merged_store(spark, folder).select("doc_key", "origin")
    return per_id.join(store, per_id["id"].cast("string") == store["doc_key"]).select(
        "id", "notices", "last_notice_at", "origin")


def redelivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Post ids landed more than once: versions, first and last arrival, runs, distinct texts, kept versions."""
    j = fd.once(fd.judged(spark, folder).where(F.col("reason").isNull()),
                "delivery_id", "id", "run_id", "arrived_at", "text", "kept")
    agg = j.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"), F.count_distinct("run_id").alias("runs"),
        F.count_distinct("text").alias("texts"), F.count(F.when(F.col("kept"), 1)).alias("kept_versions"))
    return agg.where(F.col("versions") >= 2)


def store_changes_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival minute, kept deliveries that inserted a new id and those that replaced a stored version."""
    kept = fd.once(fd.judged(spark, folder).where(F.col("kept")), "delivery_id", "id", "arrived_at", "minute")
    firsts = kept.groupBy("id").agg(F.min(F.struct("arrived_at", "delivery_id")).alias("f")).select(
        F.col("f.delivery_id").alias("delivery_id"), F.lit(True).alias("first"))
    flagged = kept.join(firsts, "delivery_id", "left")
    return flagged.groupBy("minute").agg(
        F.count(F.when(F.col("first"), 1)).alias("inserted"),
        F.count(F.when(F.col("first").isNull(), 1)).alias("replaced"))


def top_redelivered_posts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` post ids landed most often (ties to the smaller id), and whether each is stored."""
    j = fd.once(fd.judged(spark, folder).where(F.col("reason").isNull()), "delivery_id", "id", "kept")
    per_id = j.groupBy("id").agg(F.count(F.lit(1)).alias("deliveries"), F.max("kept").alias("stored"))
    top = per_id.orderBy(F.col("deliveries").desc(), F.col("id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("deliveries").desc(), F.col("id").asc()))
    return top.select(rank.cast("int").alias("rank"), "id", "deliveries", "stored")
