"""Passing columns between Spark and Python tasks as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


# Bytes of one batch between Spark and a Python task.  Rows hold whole texts, so 10,000 of them can be large.
BATCH_BYTES = 4_000_000


def bound_batches(spark: SparkSession) -> None:
    """Make the session cut batches by ``BATCH_BYTES``, which bounds the memory of both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def rename(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns, under fixed names: other columns never clash with an operator's own."""
    return df.select(*[df[source].alias(name) for name, source in columns.items()])


def map_partitions(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]], schema: str) -> DataFrame:
    """Apply ``work`` to each partition's batches; it gives any number of dictionaries of columns for ``schema``."""
    bound_batches(df.sparkSession)
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield record_batch(columns, target)
        # Arrow holds on to freed memory, which the executor's other processes may need.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], Iterable[dict]], schema: str) -> DataFrame:
    """Apply ``work`` to each batch of rows, as ``map_partitions`` does to whole partitions."""
    return map_partitions(df, lambda batches: (columns for batch in batches for columns in work(batch)), schema)


def record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of ``schema`` from columns given as lists, numpy arrays or Arrow arrays."""
    def array(name: str, kind: pa.DataType) -> pa.Array:
        c = columns[name]
        if isinstance(c, pa.Array):
            return c if c.type == kind else c.cast(kind)
        return pa.array(c, kind)

    return pa.RecordBatch.from_arrays([array(f.name, f.type) for f in schema], schema=schema)
