"""Tracked phrases and excluded keywords, read from the watch-terms table.

The terms table is a small dimension: it holds entries typed by operators and
does not grow with the feed.  Its distinct folded terms are read once on the
driver and compiled into literal predicates, which keeps the per-row test in
generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.functions.text import fold_case, trim_controls

TRACK = "track"
EXCLUDE = "exclude"


def normalise_terms(terms) -> list[str]:
    """Trim, fold case and de-duplicate a list of terms given in code."""
    out = set()
    for t in terms:
        if t is None:
            continue
        s = t.strip("".join(chr(c) for c in range(0x21))).lower()
        if s:
            out.add(s)
    return sorted(out)


def terms_frame(watch_terms: DataFrame, role: str) -> DataFrame:
    """Distinct trimmed, case-folded terms of one role, with how many entries give each."""
    t = fold_case(trim_controls(F.col("term")))
    return (
        watch_terms.where((F.col("role") == role) & F.col("term").isNotNull())
        .select(t.alias("term"))
        .where(F.length("term") > 0)
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("entries"))
    )


def load_terms(watch_terms: DataFrame, role: str) -> list[str]:
    """Distinct folded terms of ``role``, sorted by code point."""
    return sorted(r["term"] for r in terms_frame(watch_terms, role).select("term").collect())
