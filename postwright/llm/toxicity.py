"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over the distinct words of a text and their beginnings, so
that inflected and compound forms share weights.  Words such as names of
religions, origins or genders are often near toxic ones, in labelled texts or
by their letters alone, and a plain classifier learns to distrust them.  Here
each training text is also seen in a counterfactual version, with its identity terms
swapped for others (or one put in where it has none), and the squared change
of its score is part of the loss.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm.arrow import bound_batches
from postwright.llm.labelled import held_out, training_texts
from postwright.llm.tables import read_documents
from postwright.llm.words import words_of
from postwright.sources.tables import read_table

# Labelled texts to learn from, at most, for each of the two labels.
TRAINING_TEXTS = 3_000
TOXIC_SCORE = 0.5

# Neutral words for groups of people, in English, French, German and Spanish.
IDENTITY_TERMS = """
african american arab asian atheist autistic bisexual black blind buddhist catholic chinese christian deaf disabled
elderly european female gay heterosexual hindu hispanic homosexual immigrant indian japanese jewish latino lesbian male
mexican moroccan muslim old protestant queer refugee russian sikh teenage transgender turkish white woman women young
africain arabe asiatique aveugle catholique chinois chrétien femme handicapé homosexuel immigré juif marocain musulman
réfugié turc afrikanisch arabisch behindert blinder christlich flüchtling frau jüdisch katholisch muslimisch türkisch
africano árabe asiático católico ciego cristiano discapacitado inmigrante judío mujer musulmán refugiado turco
""".encode().split()

FEATURES = 1 << 18
PREFIX_BYTES = (4, 5, 6, 7, 8, 9, 10)
EPOCHS = 10
LEARNING_RATE = 0.3
SHRINKAGE = 0.002
COUNTERFACTUAL_WEIGHT = 1.0
# Toxic texts together weigh at least this share of what the others do.
TOXIC_SHARE = 0.7
# Share of training examples without words: such a text is clean.
WORDLESS_SHARE = 0.2
# Words whose weights one worker process remembers.
MAX_WORDS = 200_000


def word_features(word: bytes) -> list[int]:
    return [zlib.crc32(word) % FEATURES, *[zlib.crc32(word[:n] + b"*") % FEATURES for n in PREFIX_BYTES if len(word) > n]]


def text_scale(distinct_words: int) -> float:
    """Keeps the sum over many ordinary words of a long text from outweighing a few telling ones."""
    return 4 / (distinct_words + 4) ** 0.5


class Example(NamedTuple):
    features: np.ndarray
    counts: np.ndarray
    label: int


def example(words: list[bytes], removed: list[bytes], label: int, scale: float) -> Example:
    """The scaled feature counts of ``words`` less those of ``removed``."""
    features = [f for w in words for f in word_features(w)]
    minus = [f for w in removed for f in word_features(w)]
    found, at = np.unique(np.array(features + minus, np.int64), return_inverse=True)
    counts = np.bincount(at, np.repeat([scale, -scale], [len(features), len(minus)]), len(found))
    return Example(found, counts.astype(np.float32), label)


def fit(texts: pa.Table) -> tuple[np.ndarray, float]:
    """Weights and bias from a table of (label, text)."""
    random = np.random.default_rng(11)
    identity = set(IDENTITY_TERMS)
    examples, swaps = [], []
    for label, text in zip(texts["label"].to_pylist(), texts["text"].cast(pa.binary()).to_pylist(), strict=True):
        words = sorted(set(words_of(text)))
        scale = text_scale(len(words))
        mentioned = [w for w in words if w in identity]
        others = [IDENTITY_TERMS[i] for i in random.integers(0, len(IDENTITY_TERMS), max(1, len(mentioned)))]
        examples.append(example(words, [], label, scale))
        # What the swap changes in the text's features.
        swaps.append(example(others, mentioned, label, scale))
    wordless = int(WORDLESS_SHARE * len(examples))
    examples += [example([], [], 0, 1.0)] * wordless
    swaps += [example([], [], 0, 1.0)] * wordless
    toxic = sum(e.label for e in examples)
    toxic_weight = max(1.0, TOXIC_SHARE * (len(examples) - toxic) / max(toxic, 1))

    weights, bias = np.zeros(FEATURES), 0.0
    seen, bias_seen = np.ones(FEATURES), 1.0
    for _ in range(EPOCHS):
        for i in random.permutation(len(examples)):
            e, swap = examples[i], swaps[i]
            score = 1 / (1 + np.exp(-np.clip(bias + weights[e.features] @ e.counts, -30, 30)))
            error = (score - e.label) * (toxic_weight if e.label else 1)
            change = COUNTERFACTUAL_WEIGHT * (weights[swap.features] @ swap.counts)
            for features, slope in ((e.features, error * e.counts + SHRINKAGE * weights[e.features]),
                                    (swap.features, change * swap.counts)):
                seen[features] += slope * slope
                weights[features] -= LEARNING_RATE * slope / np.sqrt(seen[features])
            bias_seen += error * error
            bias -= LEARNING_RATE * error / bias_seen ** 0.5
    return weights.astype(np.float32), float(bias)


def toxicity_scorer(texts: DataFrame, labels: DataFrame, per_class: int = TRAINING_TEXTS, label: str = "toxic",
                    key: str = "doc_id", text: str = "text") -> Callable[[Column], Column]:
    """A function from a text column to its scores: 0 to 1, higher when the text is likelier toxic.

    Learns from at most ``per_class`` labelled texts of each label, never from
    those whose key is held out, and from nothing but their texts.  Null and
    empty texts get the score of a text without words.  Without labels every
    score is 0.5.
    """
    bound_batches(texts.sparkSession)
    weights, bias = fit(training_texts(texts, labels, label, per_class, key, text))
    known: dict[bytes, float] = {}

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        sums = np.zeros(len(column))
        for i, t in enumerate(column.cast(pa.binary())):
            words = set(words_of(t.as_py()))
            new = list(words.difference(known))
            features = [word_features(w) for w in new]
            total = sum(map(known.__getitem__, words.difference(new)))
            if new:
                sizes = np.cumsum([0, *map(len, features)])
                values = np.add.reduceat(weights[np.array([f for of_word in features for f in of_word])], sizes[:-1]).tolist()
                total += sum(values)
                if len(known) < MAX_WORDS:
                    known.update(zip(new, values, strict=True))
            sums[i] = total * text_scale(len(words))
        return pa.array(1 / (1 + np.exp(-np.clip(sums + bias, -30, 30))))

    return score


def without_toxic(texts: DataFrame, labels: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``texts``, all columns as they are, that score below ``TOXIC_SCORE``; options as for the scorer."""
    return texts.where(toxicity_scorer(texts, labels, text=text, **options)(texts[text]) < TOXIC_SCORE)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, whether it was held out, and the verdict at 0.5."""
    documents = read_documents(spark, folder)
    score = toxicity_scorer(documents, read_table(spark, folder, "labels"))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))
