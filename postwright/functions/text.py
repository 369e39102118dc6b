"""String expressions shared by the filters.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set that Java's String.trim removes from
# both ends of a raw line (space, tab, CR, LF and the other C0 controls).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


# Terms joined into one OR of generated code.
MAX_CHAINED_TERMS = 200


def trim_controls(col: Column | str) -> Column:
    """Remove leading and trailing U+0000..U+0020, keep everything else.

    Spark's ``trim`` removes spaces only; raw lines also end in CR, LF and tabs.
    Trimming takes many times the memory of the text, so a bare JSON object, which has nothing to trim, is left as it is.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.startswith("{") & c.endswith("}"), c).otherwise(F.btrim(c, F.lit(CONTROL_AND_SPACE)))


def fold_case(col: Column | str) -> Column:
    """Locale-independent full lower-case mapping ('İ' becomes 'i' + U+0307)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def contains_any(folded: Column, terms: Sequence[str]) -> Column:
    """True when the already folded text contains any of ``terms`` as a substring.

    An empty term list matches nothing.  The terms are literals, never patterns,
    and the OR short-circuits at the first hit.  Very many terms are looped over
    instead, since generated code has a size limit.
    """
    if not terms:
        return F.lit(False)
    if len(terms) > MAX_CHAINED_TERMS:
        return F.exists(F.array(*map(F.lit, terms)), lambda t: folded.contains(t))
    cond = None
    for t in terms:
        hit = folded.contains(F.lit(t))
        cond = hit if cond is None else (cond | hit)
    return cond


def contains_any_word(folded: Column, terms: Sequence[str]) -> Column:
    """Like ``contains_any``, but with no letter or decimal digit directly before or after the term: 'husband' has no 'band'."""
    if not terms:
        return F.lit(False)
    literal = ["".join(c if c.isalnum() or c == "_" else f"\\x{{{ord(c):x}}}" for c in t) for t in terms]
    return folded.rlike(rf"(?<![\p{{L}}\p{{Nd}}])(?:{'|'.join(literal)})(?![\p{{L}}\p{{Nd}}])")


def matching_terms(folded: Column, terms: Sequence[str]) -> Column:
    """Sorted array of the distinct ``terms`` that the folded text contains."""
    if not terms:
        return F.array().cast("array<string>")
    arr = F.array(*[F.lit(t) for t in sorted(set(terms))])
    return F.filter(arr, lambda t: folded.contains(t))
