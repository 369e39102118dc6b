"""Judging landed posts: reject lines without a usable id, exclude by keyword, keep the rest.

Every landed line is a JSON object with a string text (tracking guarantees it).
A line is rejected with 'missing_id' when its top-level id is absent or null
and 'malformed' when the id is anything but a JSON integer within signed 64
bits (quoted numbers included).  A non-rejected delivery is excluded when its
folded text contains an excluded keyword; the rest are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.functions.json import json_long, json_string, member, number_text, variant_type
from postwright.functions.text import contains_any, fold_case, matching_terms
from postwright.operators.tracking import FOLDED, VARIANT, with_post_text, with_variant

MISSING_ID = "missing_id"
MALFORMED = "malformed"
MISSING_TEXT = "missing_text"


def id_reject_reason(v) -> F.Column:
    """'missing_id' / 'malformed' / null for the top-level id of a JSON object; 'malformed' when there is no object."""
    t = variant_type(member(v, "$.id"))
    return (F.when(v.isNull(), F.lit(MALFORMED)).when(t.isNull() | (t == "VOID"), F.lit(MISSING_ID))
            .when(t != "BIGINT", F.lit(MALFORMED)))


def judge_landed(landed: DataFrame, keywords: Sequence[str], with_keywords: bool = False) -> DataFrame:
    """Add id, text, reason, excluded and kept to landed deliveries.

    Also adds user_id, screen_name and lang, read from the same parsed line.
    ``excluded`` is only true for non-rejected deliveries.
    """
    df = with_post_text(landed)
    v = F.col(VARIANT)
    folded = F.col(FOLDED)
    reason = id_reject_reason(v)
    df = (
        df.withColumn("id", json_long(v, "$.id"))
        .withColumn("reason", reason)
        .withColumn("user_id", json_long(v, "$.user.id"))
        .withColumn("screen_name", json_string(v, "$.user.screen_name"))
        .withColumn("lang", json_string(v, "$.lang"))
        .withColumn("excluded", F.col("reason").isNull() & contains_any(folded, keywords))
        .withColumn("kept", F.col("reason").isNull() & ~F.col("excluded"))
    )
    if with_keywords:
        df = df.withColumn("keywords", matching_terms(folded, keywords))
    return df


def exclude_keywords(df: DataFrame, keywords: Sequence[str], text: str = "text") -> DataFrame:
    """Drop rows whose folded text contains any keyword; an empty list drops nothing.

    Rows with a null text are not decided here: callers split them off first.
    """
    return df.where(~contains_any(fold_case(F.col(text)), keywords))


def parse_with_rejects(lines: DataFrame, line: str = "value") -> DataFrame:
    """Parse cleaned lines into id, text and a reject reason (null for a valid post).

    Reasons, first that applies: empty line 'missing_id'; not exactly one JSON
    object 'malformed'; id absent or null 'missing_id'; id not a JSON integer
    within signed 64 bits (quoted numbers included) 'malformed'; text absent or
    null 'missing_text'; text an object, array or boolean 'malformed'.  A
    numeric text is kept as its literal.  Other columns pass through.
    """
    df = with_variant(lines, line)
    vv = F.col(VARIANT)
    id_t = variant_type(member(vv, "$.id"))
    tx = member(vv, "$.text")
    tx_t = variant_type(tx)
    is_num = (tx_t == "BIGINT") | (tx_t == "DOUBLE") | tx_t.startswith("DECIMAL")
    reason = (
        F.when(F.col(line) == "", F.lit(MISSING_ID))
        .when(vv.isNull(), F.lit(MALFORMED))
        .when(id_t.isNull() | (id_t == "VOID"), F.lit(MISSING_ID))
        .when(id_t != "BIGINT", F.lit(MALFORMED))
        .when(tx_t.isNull() | (tx_t == "VOID"), F.lit(MISSING_TEXT))
        .when((tx_t != "STRING") & ~is_num, F.lit(MALFORMED))
    )
    text = F.when(tx_t == "STRING", F.try_variant_get(tx, "$", "string")).when(is_num, number_text(F.col(line), "text", vv))
    keep = [c for c in lines.columns if c != line]
    return df.select(*keep, json_long(vv, "$.id").alias("id"), text.alias("text"), reason.alias("reason"))
