"""A binary store of token ids with Elias-Fano document boundaries.

Documents are laid end to end in ascending key order.  The store is a Parquet
dataset, so any file system that Spark writes will hold it and lost tasks are
written again; each row is one block:

* ``ids``: the block's ids, little-endian, 2 bytes each when the vocabulary
  allows it and else 4 (``id_bytes``);
* ``boundaries``: where its documents end in the block, as an Elias-Fano
  sequence: about 2 + log2(ids per document) bits a document, not 64;
* ``keys``: the documents' keys, in order;
* ``task`` and ``before``: the writing task and how many ids it wrote before.

Where a task's ids begin in the whole store follows from the tasks' totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm.arrow import map_batches, map_partitions, rename
from postwright.llm.tables import read_documents
from postwright.llm.tokens import encoder, tokenizer_path
from postwright.session import job_dir

BLOCK_IDS = 1_000_000


class EliasFano:
    """A non-decreasing sequence of non-negative integers below 2^63 in near-minimal space.

    Each value's low bits are stored as they are; the high bits are counts in
    unary: value i sets bit ``(value >> low) + i``.  ``select`` finds the i-th
    set bit through a directory of counts per 64-bit word.
    """

    def __init__(self, data: bytes):
        self.count, self.low = (int(x) for x in np.frombuffer(data, "<u4", 2))
        split = 8 + (self.count * self.low + 7) // 8
        self._lower = np.frombuffer(data, np.uint8, split - 8, 8)
        upper = data[split:]
        self._words = np.frombuffer(upper + bytes(-len(upper) % 8), "<u8")
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        n = len(values)
        low = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low_bits = (values[:, None] >> np.arange(low)) & 1
        upper = np.zeros(n + (int(values[-1]) >> low) + 1 if n else 0, np.uint8)
        upper[(values >> low) + np.arange(n)] = 1
        return (np.array([n, low], "<u4").tobytes() + np.packbits(low_bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
                + np.packbits(upper, bitorder="little").tobytes())

    def select(self, i: int) -> int:
        """The i-th value, without decoding the others."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        w = int(np.searchsorted(self._before, i, side="right")) - 1
        word = int(self._words[w])
        for _ in range(i - int(self._before[w])):
            word &= word - 1
        high = 64 * w + (word & -word).bit_length() - 1 - i
        first = i * self.low
        window = int.from_bytes(self._lower[first // 8:(first + self.low + 7) // 8].tobytes(), "little")
        return high << self.low | (window >> first % 8) & ((1 << self.low) - 1)

    def values(self) -> np.ndarray:
        """All values in order."""
        set_bits = np.flatnonzero(np.unpackbits(self._words.view(np.uint8), bitorder="little"))
        low_bits = np.unpackbits(self._lower, count=self.count * self.low, bitorder="little").reshape(self.count, self.low)
        lower = low_bits.astype(np.int64) @ (np.int64(1) << np.arange(self.low, dtype=np.int64))
        return ((set_bits - np.arange(self.count)) << self.low) + lower


def write_token_store(texts: DataFrame, path: str, vocabulary: str, end_id: int, id_bytes: int = 2,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending key order to ``path``.

    A null text counts as empty: its document is the end id alone.  Null keys
    come first; rows that share a key stay side by side in no fixed order.
    Other columns are ignored, and an empty table gives an empty store.
    """
    kind = dict(texts.dtypes)[key]
    schema = (f"task int, block int, `before` bigint, n_ids bigint, id_bytes int, keys array<{kind}>, "
              "boundaries binary, ids binary")
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        task, block, before = TaskContext.get().partitionId(), 0, 0
        keys, parts, n = [], [], 0

        def finished() -> dict:
            ids = np.frombuffer(b"".join(parts), "<u4")
            if id_bytes == 2 and ids.max() > 0xFFFF:
                raise ValueError("this vocabulary needs id_bytes=4")
            ends = np.cumsum([len(p) // 4 for p in parts])
            return {"task": [task], "block": [block], "before": [before], "n_ids": [n], "id_bytes": [id_bytes], "keys": [keys],
                    "boundaries": [EliasFano.encode(ends)], "ids": [ids.astype(f"<u{id_bytes}").tobytes()]}

        for batch in batches:
            for k, ids in zip(batch["key"], encoder(vocabulary).encode_column(batch["text"]), strict=True):
                keys.append(k.as_py())
                parts.append(ids + end)
                n += len(parts[-1]) // 4
                if n >= BLOCK_IDS:
                    yield finished()
                    block, before, keys, parts, n = block + 1, before + n, [], [], 0
        if keys:
            yield finished()

    ordered = rename(texts, key=key, text=text).repartitionByRange("key").sortWithinPartitions("key")
    map_partitions(ordered, blocks, schema).write.parquet(path)


def read_token_store(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, ids) of every document: ids of all documents before it, and its own, 4 bytes each."""
    blocks = spark.read.parquet(path)
    # One row per writing task: the keys' order is the tasks' order.
    tasks = (blocks.groupBy("task").agg(F.sum("n_ids").alias("n"), F.min(F.struct("block", F.col("keys")[0].alias("k"))).alias("first"))
             .orderBy(F.col("first.k").asc_nulls_first(), "task").select("task", "n").collect())
    starts = np.concatenate([[0], np.cumsum([t["n"] for t in tasks], dtype=np.int64)]).tolist()
    origin = spark.createDataFrame([(t["task"], s) for t, s in zip(tasks, starts)], "task int, origin bigint")
    kind = dict(blocks.dtypes)["keys"].removeprefix("array<").removesuffix(">")

    def documents(batch: pa.RecordBatch) -> Iterator[dict]:
        for row in range(batch.num_rows):
            data = {name: batch[name][row] for name in ("keys", "start", "boundaries", "ids", "id_bytes")}
            ends = EliasFano(data["boundaries"].as_py()).values()
            ids = np.frombuffer(data["ids"].as_buffer(), f"<u{data['id_bytes'].as_py()}").astype("<u4")
            begins = np.concatenate([[0], ends[:-1]])
            yield {"key": data["keys"].values, "start": begins + data["start"].as_py(),
                   "ids": [ids[a:b].tobytes() for a, b in zip(begins, ends, strict=True)]}

    placed = (blocks.join(F.broadcast(origin), "task")
              .select("keys", (F.col("origin") + F.col("before")).alias("start"), "boundaries", "ids", "id_bytes"))
    return map_batches(placed, documents, f"key {kind}, start bigint, ids binary").withColumnRenamed("key", key)


def document_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and read back where each lies, with a checksum of its ids."""
    path = job_dir(spark, "token-store")
    write_token_store(read_documents(spark, folder), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_store(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
