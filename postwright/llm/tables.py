"""Input tables and intermediate tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postwright.session import job_dir
from postwright.sources.tables import read_table


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


# Row groups of tables whose rows hold megabytes each.  Spark reads up to 4,096 rows at once, but never beyond a row group,
# and Parquet would otherwise look at the size of pages and row groups only after every 100 rows.
LARGE_ROWS = {"parquet.block.size": 16_000_000, "parquet.page.size.row.check.min": 1}


def staged(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared storage and read it back.

    This cuts the lineage: a lost executor then costs a reread, not the whole
    computation, and the written size is known to the planner.  With
    ``large_rows`` few rows are in memory at once, in writers and readers.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.options(**LARGE_ROWS if large_rows else {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
