"""A bounded sample of labelled texts to fit a classifier on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every fifth document, by checksum of its id, is never learned from.
FOLDS = 5


def held_out(key: Column) -> Column:
    return F.crc32(key.cast("string").cast("binary")) % FOLDS == 0


def training_texts(texts: DataFrame, labels: DataFrame, label: str, per_class: int, key: str = "doc_id",
                   text: str = "text") -> pa.Table:
    """(label, text) of at most ``per_class`` texts with label 0 and as many with label 1, held-out keys left out.

    The choice is by hash of the key, so it is the same in every run.  Null
    labels and keys are ignored; a key with several labels counts with each.
    """
    known = (labels.select(labels[key].alias("key"), labels[label].cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & ~held_out(F.col("key"))).distinct())
    order = [F.xxhash64("key"), F.col("key")]
    chosen = None
    for value in (0, 1):
        some = known.where(F.col("label") == value).orderBy(*order).limit(per_class)
        chosen = some if chosen is None else chosen.unionAll(some)
    return (texts.select(texts[key].alias("key"), texts[text].alias("text"))
            .join(F.broadcast(chosen), "key").orderBy(*order, "label").select("label", "text").toArrow())
