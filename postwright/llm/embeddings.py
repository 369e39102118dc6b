"""Embeddings as vectors of whole numbers, on which sums and products are exact, and sums over many of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.llm.arrow import map_partitions


def is_finite(vector: Column) -> Column:
    """The vector is there and holds neither nulls nor NaN nor infinities."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def whole_numbers(vector: Column, scale: int, offset: int = 0) -> Column:
    """floor(scale * c) + offset of each component c."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))) + F.lit(offset).cast("bigint"))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def added_up(rows: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray], kind: str = "bigint") -> np.ndarray:
    """The sum over all batches of the array, of one size, that ``of_batch`` gives for each; flat, and empty without rows.

    Each task adds up its own batches first, so only one array a task is shuffled.
    """
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(batch)
                total = part if total is None else total + part
        if total is not None:
            yield {"cell": np.arange(total.size), "total": total.ravel()}

    cells = map_partitions(rows, totals, f"cell int, total {kind}").groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell")
    return np.array([c["total"] for c in cells.collect()], np.int64 if kind == "bigint" else np.float64)
