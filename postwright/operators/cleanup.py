"""Raw record cleanup: drop null records and trim the ends of the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.functions.text import trim_controls


def clean_raw(feed: DataFrame, value: str = "value", keep_null: bool = False) -> DataFrame:
    """Drop null values and strip U+0000..U+0020 from both ends of each line.

    Characters inside the line stay; a line that becomes empty stays as ''.
    ``keep_null`` keeps null values too.  Works on batch and streaming frames alike.
    """
    present = feed if keep_null else feed.where(F.col(value).isNotNull())
    return present.withColumn(value, trim_controls(F.col(value)))


def one_per_delivery(df: DataFrame, key: str = "delivery_id") -> DataFrame:
    """Keep one row per delivery.  Repeated rows of a delivery are exact copies,
    so which copy survives does not matter."""
    return df.dropDuplicates([key])
