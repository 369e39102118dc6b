"""Keyed documents: the shape a key-value store receives, and merging into it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Timestamps in document bodies: ISO-8601 in UTC with microseconds.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def to_documents(df: DataFrame, key: str, exclude: Sequence[str] = ()) -> DataFrame:
    """(doc_key, body): the key in decimal and a JSON object of the non-null columns.

    Integers are written exactly, strings escaped by the JSON writer, and
    timestamps as UTC ISO-8601 strings with microseconds.  Null members are
    left out, as ``to_json`` does by default.
    """
    cols = [c for c in df.columns if c not in exclude]
    body = F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampFormat": ISO_MICROS, "timeZone": "UTC"})
    return df.select(F.col(key).cast("string").alias("doc_key"), body.alias("body"))


def partition_by_key(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition on ``key``: all rows of one key share a partition, none removed."""
    return df.repartition(partitions, key) if partitions else df.repartition(key)


def merge_documents(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` (doc_key, body) into ``existing`` (doc_key, body).

    An incoming document replaces the existing one with the same key; every
    other existing document, posts or not, stays as it is.  ``origin`` tells
    which side each row came from.  A full outer join on the key: both sides
    are shuffled once on doc_key and nothing is broadcast.
    """
    e = existing.select(F.col("doc_key"), F.col("body").alias("_old"))
    i = incoming.select(F.col("doc_key"), F.col("body").alias("_new"))
    j = e.join(i, "doc_key", "full_outer")
    return j.select(
        "doc_key",
        F.coalesce(F.col("_new"), F.col("_old")).alias("body"),
        F.when(F.col("_new").isNotNull(), F.lit("feed")).otherwise(F.lit("existing")).alias("origin"),
    )
