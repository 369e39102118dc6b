"""Token counts of whole texts, without keeping the ids.

Texts are encoded in Arrow batches whose sizes are balanced by bytes; long
texts are split where the tokenizer always starts a new piece, so the counts
equal those of encoding each text whole.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm.arrow import map_batches, rename
from postwright.llm.tables import read_documents
from postwright.llm.tokens import encoder, tokenizer_path

CONTEXT_TOKENS = 2048


def count_tokens(texts: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens) of each row, in any order.

    ``vocabulary`` is the path of a tokenizers ``.json`` or sentencepiece
    ``.model`` file.  Begin, end and other added special tokens don't count;
    special strings inside a text are read as the library does by default.  A
    null text counts as empty: 0 bytes, 0 tokens.  Repeated rows are counted
    each, null keys pass through, other columns are ignored, and an empty
    table gives an empty result.
    """
    kind = dict(texts.dtypes)[key]

    def work(batch):
        lengths = [len(ids) // 4 for ids in encoder(vocabulary).encode_column(batch["text"])]
        yield {"key": batch["key"], "n_bytes": pc.fill_null(pc.binary_length(batch["text"]), 0), "n_tokens": lengths}

    return (map_batches(rename(texts, key=key, text=text), work, f"key {kind}, n_bytes bigint, n_tokens bigint")
            .withColumnRenamed("key", key))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048 tokens."""
    counts = count_tokens(read_documents(spark, folder), tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
