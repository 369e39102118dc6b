"""Latest version per key, as an aggregation rather than a window.

``max(struct(order..., payload...))`` is combined map-side before the shuffle,
so a key with millions of versions costs one partial row per task instead of
one giant window partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str], columns: Sequence[str] | None = None,
                  count_as: str | None = None) -> DataFrame:
    """One row per non-null ``key``, of one column or several: the row with the greatest ``order_by`` tuple.

    ``order_by`` must end in a column that is unique per row (for example a
    delivery id) so that the winner is deterministic.  ``columns`` are the
    payload columns returned beside the key (default: all others).  With
    ``count_as`` the number of distinct ``order_by`` tuples per key is added.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = list(dict.fromkeys(list(order_by) + [c for c in columns if c not in order_by]))
    packed = F.struct(*[F.col(c).alias(c) for c in payload])
    aggs = [F.max(packed).alias("_w")]
    if count_as:
        aggs.append(F.count_distinct(*[F.col(c) for c in order_by]).alias(count_as))
    out = df.where(reduce(and_, [F.col(k).isNotNull() for k in keys])).groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_w.{c}").alias(c) for c in columns]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
