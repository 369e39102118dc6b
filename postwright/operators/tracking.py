"""Tracking: keep deliveries whose post text mentions a tracked phrase, and land them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.functions.json import json_string, materialize, with_single_value
from postwright.functions.text import contains_any, fold_case, matching_terms
from postwright.functions.time import utc_minute
from postwright.operators.cleanup import clean_raw

VARIANT = "_v"
FOLDED = "_folded"


def with_variant(df: DataFrame, line: str = "value") -> DataFrame:
    """Add the parsed line as a VARIANT column (null when the line is not exactly
    one JSON object).  Later fields are read from it without parsing again."""
    if VARIANT in df.columns:
        return df
    return with_single_value(df, VARIANT, F.col(line), objects_only=True)


def with_post_text(df: DataFrame, line: str = "value") -> DataFrame:
    """Add ``text``: the top-level text when the line is one JSON object and text is a string."""
    df = with_variant(df, line)
    if "text" in df.columns:
        return df
    df = materialize(df, "text", json_string(F.col(VARIANT), "$.text"))
    return materialize(df, FOLDED, fold_case(F.col("text")))


def track_phrases(df: DataFrame, phrases: Sequence[str], with_matches: bool = False) -> DataFrame:
    """Keep rows whose folded ``text`` contains a tracked phrase as a substring.

    ``phrases`` are already trimmed and folded.  An empty list keeps nothing.
    With ``with_matches`` the distinct matching phrases are added, sorted.
    """
    folded = F.col(FOLDED) if FOLDED in df.columns else fold_case(F.col("text"))
    out = df.where(F.col("text").isNotNull() & contains_any(folded, phrases))
    if with_matches:
        out = out.withColumn("phrases", matching_terms(folded, phrases))
    return out


def land_tracked(feed: DataFrame, phrases: Sequence[str], keep_variant: bool = False) -> DataFrame:
    """Clean raw deliveries, keep tracked posts and tag each with its UTC arrival minute.

    Returns delivery_id, run_id, arrived_at, minute, value (the trimmed line,
    otherwise unchanged).  Repeated rows of one delivery are not removed here:
    they are identical, so writers and counters collapse them on delivery_id.
    """
    tracked = track_phrases(with_post_text(clean_raw(feed)), phrases)
    cols = ["delivery_id", "run_id", "arrived_at", utc_minute("arrived_at").alias("minute"), "value"]
    if keep_variant:
        cols += [VARIANT, "text", FOLDED]
    return tracked.select(*cols)
