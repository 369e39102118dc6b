"""Text quality from attention over passages.

A document is a bag of passages with one label.  Every passage is encoded from
its shape: how its characters, words and marks are spread and repeated.  A
gated attention layer, learned from the document labels alone, weighs the
passages, so that a table or a run of repeated words inside a long text can
decide for it; the weighted mean of the encodings gives the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm.arrow import bound_batches
from postwright.llm.labelled import held_out, training_texts
from postwright.llm.tables import read_documents
from postwright.sources.tables import read_table

# Labelled texts to learn from, at most, for each of the two labels.
TRAINING_TEXTS = 2_000
GOOD_SCORE = 0.3
PASSAGE_BYTES = 600

DIGITS = b"0123456789"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENDS = b".!?"
OTHER_MARKS = b"\"#$%&'()*+/:;<=>@[\\]^_`{|}~"
SHORT_WORD_BYTES = 3

ENCODING = 16
ATTENTION = 8
EPOCHS = 250
LEARNING_RATE = 0.02
SHRINKAGE = 1e-4


def passages(text: bytes) -> list[bytes]:
    """The text in passages of about ``PASSAGE_BYTES``, cut at spaces; one empty passage if there is nothing."""
    out, start = [], 0
    while len(text) - start > PASSAGE_BYTES * 3 // 2:
        end = text.find(b" ", start + PASSAGE_BYTES)
        if end < 0:
            break
        out.append(text[start:end])
        start = end + 1
    return [*out, text[start:]]


def passage_shape(passage: bytes, text_bytes: int) -> list[float]:
    """Numbers that describe how a passage is written, without its words."""
    words = passage.split()
    n, size = len(words) or 1, len(passage) or 1

    def share(characters: bytes) -> float:
        return 1 - len(passage.translate(None, characters)) / size if passage else 0.0

    lengths = list(map(len, words))
    return [
        np.log1p(text_bytes), np.log1p(len(passage)), np.log1p(len(words)), sum(lengths) / n,
        len(set(words)) / n, sum(map(eq, words, words[1:])) / n, len({w.lower() for w in words}) / n ** 0.5,
        sum(k <= SHORT_WORD_BYTES for k in lengths) / n, max(lengths, default=0) ** 0.5,
        share(DIGITS), share(CAPITALS), share(ENDS), share(b","), share(b"-"), share(b"\n"), share(OTHER_MARKS),
    ]


def bags(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The shapes of all passages, and where each text's passages begin."""
    shapes, starts = [], []
    for t in texts:
        t = t or b""
        starts.append(len(shapes))
        shapes += [passage_shape(p, len(t)) for p in passages(t)]
    return np.array(shapes), np.array(starts, np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Scores bags of passages; ``fit`` learns all weights by gradient descent on the bags' labels."""

    def __init__(self, inputs: int):
        random = np.random.default_rng(5)

        def layer(a: int, b: int) -> np.ndarray:
            return random.normal(0, a ** -0.5, (a, b))

        self.mean, self.scale = np.zeros(inputs), np.ones(inputs)
        self.weights = {"encode": layer(inputs, ENCODING), "encode_0": np.zeros(ENCODING), "view": layer(ENCODING, ATTENTION),
                        "gate": layer(ENCODING, ATTENTION), "attend": layer(ATTENTION, 1)[:, 0],
                        "score": layer(ENCODING, 1)[:, 0], "score_0": np.zeros(1)}

    def forward(self, shapes: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        bag = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(shapes)))
        x = np.clip((shapes - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["encode_0"])
        view, gate = np.tanh(h @ w["view"]), sigmoid(h @ w["gate"])
        energy = (view * gate) @ w["attend"]
        share = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        share /= np.add.reduceat(share, starts)[bag]
        pooled = np.add.reduceat(share[:, None] * h, starts)
        return {"bag": bag, "x": x, "h": h, "view": view, "gate": gate, "share": share, "pooled": pooled,
                "score": sigmoid(pooled @ w["score"] + w["score_0"])}

    def gradient(self, f: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss by each weight."""
        w, n = self.weights, len(labels)
        error = (f["score"] - labels) / n
        by_pooled = error[:, None] * w["score"]
        by_h = f["share"][:, None] * by_pooled[f["bag"]]
        gain = ((f["h"] - f["pooled"][f["bag"]]) * by_pooled[f["bag"]]).sum(axis=1)
        by_energy = f["share"] * gain
        by_view = by_energy[:, None] * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
        by_gate = by_energy[:, None] * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
        by_h = (by_h + by_view @ w["view"].T + by_gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ by_h, "encode_0": by_h.sum(axis=0), "view": f["h"].T @ by_view, "gate": f["h"].T @ by_gate,
                "attend": (f["view"] * f["gate"]).T @ by_energy, "score": f["pooled"].T @ error, "score_0": error.sum(keepdims=True)}

    def fit(self, shapes: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> AttentionModel:
        self.mean, self.scale = shapes.mean(axis=0), shapes.std(axis=0) + 1e-6
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, EPOCHS + 1):
            slopes = self.gradient(self.forward(shapes, starts), labels)
            for k, slope in slopes.items():
                slope = slope + SHRINKAGE * self.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                self.weights[k] -= LEARNING_RATE * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return self


def quality_scorer(texts: DataFrame, labels: DataFrame, per_class: int = TRAINING_TEXTS, label: str = "quality",
                   key: str = "doc_id", text: str = "text") -> Callable[[Column], Column]:
    """A function from a text column to its scores: 0 to 1, higher when label 1 is likelier.

    Learns from at most ``per_class`` labelled texts of each label, never from
    those whose key is held out, and from nothing but their texts; where that
    changes the labels' proportions, the scores are set back to the original ones.  Null and
    empty texts are one empty passage.  Without labels every text is scored
    by an untrained model.
    """
    bound_batches(texts.sparkSession)
    known = labels.where(~held_out(labels[key])).groupBy(F.col(label).cast("int").alias("label")).count().collect()
    counts = {row["label"]: row["count"] for row in known}
    sample = training_texts(texts, labels, label, per_class, key, text)
    model, shift = AttentionModel(len(passage_shape(b"", 0))), 0.0
    if sample.num_rows:
        y = sample["label"].to_numpy()
        model.fit(*bags(sample["text"].cast(pa.binary()).to_pylist()), y)
        if 0 < y.sum() < len(y):
            shift = float(np.log(counts[1] / counts[0]) - np.log(y.sum() / (len(y) - y.sum())))
    model.weights["score_0"] = model.weights["score_0"] + shift

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.forward(*bags(t.as_py() for t in column.cast(pa.binary())))["score"] if len(column) else [], pa.float64())

    return score


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, whether it was held out, and the verdict at 0.3."""
    documents = read_documents(spark, folder)
    score = quality_scorer(documents, read_table(spark, folder, "labels"))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))
