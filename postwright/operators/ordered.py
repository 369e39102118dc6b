"""Ordered computations without a single-partition window over the data.

A window ordered across a whole key (or the whole table) runs in one task.
These helpers split the order into fixed-size blocks: each block is handled
by its own window task, and only one summary row per block goes through the
ordered pass that stitches the blocks together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, order_col: str, value_cols: Sequence[str], block: Column,
                 partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``<c>_running``: the sum of ``c`` over all rows with order_col <= this row's.

    ``df`` holds at most one row per (partition_cols, order_col) value, such
    as one row per time window.  ``block`` maps order_col to a coarser ordered
    bucket (for example the day of a window) that bounds each window task.
    """
    parts = list(partition_cols)
    d = df.withColumn("_blk", block)
    w_in = Window.partitionBy(*parts, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    inner = d.select("*", *[F.sum(c).over(w_in).alias(f"_{c}_in") for c in value_cols])
    totals = d.groupBy(*parts, "_blk").agg(*[F.sum(c).alias(f"_{c}_tot") for c in value_cols])
    w_off = Window.partitionBy(*parts).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_blk", *[F.coalesce(F.sum(f"_{c}_tot").over(w_off), F.lit(0)).alias(f"_{c}_off")
                                              for c in value_cols])
    out = inner.join(offsets, [*parts, "_blk"])
    for c in value_cols:
        out = out.withColumn(f"{c}_running", F.col(f"_{c}_in") + F.col(f"_{c}_off"))
    return out.drop("_blk", *[f"_{c}_in" for c in value_cols], *[f"_{c}_off" for c in value_cols])


def max_before(df: DataFrame, partition_cols: Sequence[str], order_col: str, value_col: str,
               block_size: int, out: str) -> DataFrame:
    """Add ``out``: max of ``value_col`` over rows of the same partition with a smaller ``order_col``.

    ``order_col`` is an integer, unique within a partition.  Rows are cut into
    blocks of ``block_size`` consecutive order values; a hot partition key then
    spreads over many blocks instead of one task.
    """
    parts = list(partition_cols)
    d = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)))
    w_in = Window.partitionBy(*parts, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = d.withColumn("_in", F.max(value_col).over(w_in))
    blocks = d.groupBy(*parts, "_blk").agg(F.max(value_col).alias("_bmax"))
    w_off = Window.partitionBy(*parts).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offs = blocks.select(*parts, "_blk", F.max("_bmax").over(w_off).alias("_off"))
    res = inner.join(offs, [*parts, "_blk"])
    return res.withColumn(out, F.greatest(F.col("_in"), F.col("_off"))).drop("_blk", "_in", "_off")
