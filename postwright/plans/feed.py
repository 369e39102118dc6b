"""The shared building blocks of every batch query over one data folder.

Each query reads the raw feed and the watch terms of a folder and derives the
stage it needs: cleaned deliveries, landed deliveries, judged deliveries or
the store.  Nothing is materialised between queries; each plan is one Spark
job that Catalyst optimises end to end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.functions.json import accept_repeated_members
from postwright.functions.terms import EXCLUDE, TRACK, load_terms
from postwright.operators.judge import judge_landed
from postwright.operators.latest import latest_by_key
from postwright.operators.tracking import land_tracked
from postwright.sources.tables import FEED, TERMS, read_table

STORE_COLUMNS = ["id", "text", "user_id", "screen_name", "lang", "delivery_id", "arrived_at", "value"]
ARRIVAL_ORDER = ["arrived_at", "delivery_id"]


def feed(spark: SparkSession, folder: str) -> DataFrame:
    accept_repeated_members(spark)
    return read_table(spark, folder, FEED)


def phrases(spark: SparkSession, folder: str) -> list[str]:
    return load_terms(read_table(spark, folder, TERMS), TRACK)


def keywords(spark: SparkSession, folder: str) -> list[str]:
    return load_terms(read_table(spark, folder, TERMS), EXCLUDE)


def landed(spark: SparkSession, folder: str, keep_variant: bool = False) -> DataFrame:
    """Landed deliveries; repeated rows of one delivery are still present."""
    return land_tracked(feed(spark, folder), phrases(spark, folder), keep_variant=keep_variant)


def judged(spark: SparkSession, folder: str, with_keywords: bool = False) -> DataFrame:
    """Landed deliveries with id, text, reason, excluded, kept, user_id, screen_name, lang.

    Repeated rows of one delivery are identical and still present; callers
    that report per delivery collapse them with ``once``.
    """
    return judge_landed(landed(spark, folder, keep_variant=True), keywords(spark, folder),
                        with_keywords=with_keywords)


def once(df: DataFrame, *cols: str) -> DataFrame:
    """Project to ``cols`` and keep one row per delivery_id."""
    return df.select(*cols).dropDuplicates(["delivery_id"])


def store_of(judged_df: DataFrame, columns: Sequence[str] = STORE_COLUMNS) -> DataFrame:
    """Latest kept delivery per id, by arrived_at then delivery_id.

    Only ``columns`` are shuffled, so a report names those it needs.
    """
    kept = judged_df.where(F.col("kept"))
    return latest_by_key(kept, "id", ARRIVAL_ORDER, [c for c in columns if c != "id"]).select(*columns)


def store(spark: SparkSession, folder: str, columns: Sequence[str] = STORE_COLUMNS) -> DataFrame:
    """The store after ingesting the whole feed, computed in one batch."""
    return store_of(judged(spark, folder), columns)
