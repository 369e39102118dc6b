"""Batch queries for the ingest stages: cleanup, tracking, landing, parsing,
exclusion, the keyed store and its document form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.functions.json import json_long
from postwright.operators.cleanup import clean_raw, one_per_delivery
from postwright.operators.documents import merge_documents, partition_by_key, to_documents
from postwright.operators.judge import exclude_keywords, parse_with_rejects
from postwright.operators.latest import latest_by_key
from postwright.operators.tracking import VARIANT, track_phrases, with_post_text
from postwright.plans import feed as fd
from postwright.session import job_dir
from postwright.sources.landing import read_landing, write_landing
from postwright.sources.tables import STORE, read_table


def clean_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivery with a non-null value, its line trimmed of U+0000..U+0020."""
    return one_per_delivery(clean_raw(fd.feed(spark, folder)).select("delivery_id", "run_id", "arrived_at", "value"))


def tracked_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned deliveries whose post text contains a tracked phrase, with the phrases matched."""
    df = with_post_text(clean_raw(fd.feed(spark, folder)))
    out = track_phrases(df, fd.phrases(spark, folder), with_matches=True)
    return one_per_delivery(out.select("delivery_id", "text", "phrases"))


def land_tracked_feed(spark: SparkSession, folder: str, landing_path: str | None = None) -> DataFrame:
    """Land each tracked delivery once, in a folder per UTC arrival minute, and read it back."""
    path = landing_path or job_dir(spark, "landing")
    write_landing(fd.landed(spark, folder), path)
    return read_landing(spark, path).select("delivery_id", "run_id", "arrived_at", "minute", "value")


def parse_posts_with_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every cleaned line: id and text for valid posts, a reject reason for the rest."""
    return one_per_delivery(parse_with_rejects(clean_raw(fd.feed(spark, folder)).select("delivery_id", "value")))


def excluded_keyword_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Landed deliveries whose folded text contains no excluded keyword (no id validation)."""
    df = fd.landed(spark, folder, keep_variant=True)
    df = with_post_text(df).withColumn("id", json_long(F.col(VARIANT), "$.id"))
    return one_per_delivery(exclude_keywords(df, fd.keywords(spark, folder)).select("delivery_id", "id", "text"))


def batch_store(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed store after the whole feed, computed in one batch."""
    return fd.store(spark, folder)


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed delivery set aside for a missing or malformed id, once."""
    j = fd.judged(spark, folder).where(F.col("reason").isNotNull())
    return fd.once(j, "delivery_id", "run_id", "arrived_at", "value", "reason")


def latest_post_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid delivery of each post id over the whole cleaned feed, tracked or not."""
    parsed = parse_with_rejects(clean_raw(fd.feed(spark, folder)).select("delivery_id", "arrived_at", "value"))
    return latest_by_key(parsed.where(F.col("reason").isNull()), "id", fd.ARRIVAL_ORDER, ["delivery_id", "arrived_at", "text"],
                         count_as="versions")


def keyed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored post as a document key plus a JSON body."""
    return to_documents(fd.store(spark, folder, [c for c in fd.STORE_COLUMNS if c != "value"]), "id")


def partition_posts_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Kept deliveries hash-partitioned so that every version of an id shares a partition."""
    kept = fd.once(fd.judged(spark, folder).where(F.col("kept")), "delivery_id", "id")
    return partition_by_key(kept, "id").select("delivery_id", "id", F.spark_partition_id().alias("part"))


def merge_feed_into_store(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Upsert the feed's stored posts into the existing document store and write the result."""
    existing = read_table(spark, folder, STORE).select("doc_key", "body")
    incoming = fd.store(spark, folder, ["id", "value"]).select(F.col("id").cast("string").alias("doc_key"), F.col("value").alias("body"))
    merged = merge_documents(existing, incoming)
    path = table_path or job_dir(spark, "merged_store")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merged_store(spark: SparkSession, folder: str) -> DataFrame:
    """The merged document store as a plan, without writing it."""
    existing = read_table(spark, folder, STORE).select("doc_key", "body")
    incoming = fd.store(spark, folder, ["id", "value"]).select(F.col("id").cast("string").alias("doc_key"), F.col("value").alias("body"))
    return merge_documents(existing, incoming)


def excluded_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every excluded version with the keywords that caused its exclusion."""
    j = fd.judged(spark, folder, with_keywords=True).where(F.col("excluded"))
    return fd.once(j, "delivery_id", "id", "text", "keywords")



def infer_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """One merged nested schema of all landed lines, in the form that readers and streams are declared with.

    The per-line schemas are merged by an aggregate, combined map-side, so
    inference is one distributed pass.  Returns the schema and the number of
    deliveries it covers.  A member that is only ever null is a string.
    """
    landed = fd.landed(spark, folder, keep_variant=True)
    merged = landed.agg(F.schema_of_variant_agg(F.col(VARIANT)).alias("s"), F.count_distinct("delivery_id").alias("lines"))
    columns = F.regexp_extract("s", "^OBJECT<(.*)>$", 1)
    declared = columns
    for written, wanted in ((r"\bOBJECT<", "STRUCT<"), (r"\bVOID\b", "STRING"), (": ", " ")):
        declared = F.regexp_replace(declared, written, wanted)
    return merged.select(declared.alias("schema"), "lines")


def publish_minute_logs(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write landed lines as plain log files, one per collector session and minute, with a manifest of their digests.

    Lines are in order of receipt, each as landed and followed by a line feed.
    The manifest is made from the written files and fails if a file's size
    differs from that of its lines.
    """
    path = path or job_dir(spark, "minute_logs")
    landed = fd.once(fd.landed(spark, folder), "delivery_id", "run_id", "arrived_at", "minute", "value")
    landed.write.parquet(f"{path}/landed")
    landed = spark.read.parquet(f"{path}/landed")
    keys = ["run_id", "minute"]
    (landed.repartition(*keys).sortWithinPartitions(*keys, *fd.ARRIVAL_ORDER).select(*keys, "value")
     .write.partitionBy(*keys).text(f"{path}/logs"))
    files = (spark.read.format("binaryFile").schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY, run_id BIGINT, minute STRING")
             .option("pathGlobFilter", "part-*").load(f"{path}/logs").select(*keys, F.col("length").alias("bytes"), F.sha2("content", 256).alias("sha256")))
    sizes = landed.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("value") + F.lit(1)).alias("size"))
    whole = F.when(F.col("bytes") == F.col("size"), F.col("bytes")).otherwise(F.raise_error(F.lit("a log file differs from its lines")).cast("bigint"))
    sizes.join(files, keys, "left").select(*keys, "lines", whole.alias("bytes"), "sha256").write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")
