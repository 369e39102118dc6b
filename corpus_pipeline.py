"""Preparing a document corpus for training: filter, de-duplicate, decontaminate and pack.

Each stage works on what the one before it kept.  All but the last take and
return documents (doc_id, text, lang, source, n_chars); the last returns the
packed pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm.contamination import find_contamination
from postwright.llm.packing import packing_table
from postwright.llm.repeats import remove_repeats
from postwright.llm.simhash import simhash_groups
from postwright.llm.tables import read_documents, staged
from postwright.llm.toxicity import without_toxic
from postwright.sources.tables import read_table

# A passage of so many words is cut when it repeats.  With the spaces between them, they have this many bytes at least.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 2 * PASSAGE_WORDS - 1


def numbered(docs: DataFrame, number: Column) -> DataFrame:
    """(row, document): each document whole, whatever its columns are called, and a number, since ids may be null or repeat."""
    return docs.select(number.alias("row"), F.struct("*").alias("document"))


def texts_of(rows: DataFrame) -> DataFrame:
    return rows.select("row", "document.text")


def without_rows(rows: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The documents of ``rows`` without those of ``dropped``, which are written first: when they are few, the texts need no shuffle."""
    return rows.join(staged(dropped.select("row"), name), "row", "left_anti").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each SimHash group: one with the smallest id, or without an id if none has any.

    The numbers are written with the rows, so that they never change: several rows may repeat one document under the same id.
    """
    rows = staged(numbered(docs, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash_groups(texts_of(rows), key="row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = (groups.join(rows.select("row", "document.doc_id"), "row").groupBy("component_id")
            .agg(F.min(order)["row"].alias("row")))
    return without_rows(rows, groups.join(kept.select("row"), "row", "left_anti"), "near-duplicates")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of over 50 words that occur elsewhere too.

    Cuts lie between words, so no character is ever split.
    """
    # The other columns go along under names that no column of theirs can upset.
    places = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    rows = docs.toDF(*places.values())
    row = F.xxhash64(places["doc_id"], places["text"])
    rows = rows.select(row.alias("row"), F.col(places["text"]).alias("text"), F.struct("*").dropFields(places["text"]).alias("others"))
    out = remove_repeats(rows, PASSAGE_BYTES, key="row", carry=["others"], least_words=PASSAGE_WORDS)
    columns = {name: F.col("others")[place] for name, place in places.items()}
    columns["text"] = F.col("kept").cast("string")
    columns["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length(columns["text"]).cast("bigint")).otherwise(columns["n_chars"])
    return out.select(*[c.alias(name) for name, c in columns.items()])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word phrase of the benchmark."""
    rows = numbered(docs, F.xxhash64("doc_id", "text"))
    found = find_contamination(texts_of(rows), read_table(spark, sf_dir, "benchmark"), key="row")
    return without_rows(rows, found.where(F.size("hits") > 0), "contaminated")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each token of the remaining documents lies in the training sequences."""
    return packing_table(docs, keep_encoder=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
