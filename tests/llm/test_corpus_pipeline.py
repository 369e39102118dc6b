"""The corpus pipeline over a small corpus made up for the test."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def words(random, n):
    return " ".join(f"w{i}" for i in random.integers(0, 900, n))


@pytest.fixture()
def corpus(spark, work):
    random = np.random.default_rng(1)
    passage, benchmark = words(random, 120), words(random, 30)
    texts = {i: words(random, 200) for i in range(60)}
    texts |= {100: texts[0], 101: f"{words(random, 60)} {passage} {words(random, 60)}", 102: f"{words(random, 90)} {passage} {words(random, 70)}",
              103: f"{words(random, 100)} {benchmark}", 104: None, 105: "grubby vermin " * 30}
    texts |= {i: f"{words(random, 100)} grubby vermin {words(random, 20)}" for i in range(200, 240)}
    rows = [(i, t, "en", "made", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id bigint, text string").write.parquet(f"{work}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i >= 200)) for i in [*range(60), *range(200, 240)]],
                          "doc_id bigint, quality int, toxic int").write.parquet(f"{work}/labels.parquet")
    return work, texts, passage


def test_each_stage_takes_effect(spark, corpus):
    folder, texts, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "test-stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    toxicity, simhash, suffix, clean = kept.values()
    assert 105 not in toxicity and {*range(60), 100, 101, 102, 103, 104} <= toxicity.keys()
    assert toxicity.keys() - simhash.keys() == {100}
    assert suffix.keys() == simhash.keys()
    assert all(passage not in suffix[i].text and suffix[i].n_chars == len(suffix[i].text) < len(texts[i]) - 350 for i in (101, 102))
    assert suffix[5].text == texts[5] and suffix[104].text is None
    assert suffix.keys() - clean.keys() == {103}
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == clean.keys()


DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_repeated_passages_go_by_their_words(spark):
    random = np.random.default_rng(2)
    passages = [words(random, 51), " ".join("abcdefghij"[i] for i in random.integers(0, 10, 51)), words(random, 50),
                " ".join(f"word-of-many-letters-{i}" for i in random.integers(0, 900, 50))]
    edges = [(words(random, 60), words(random, 60)) for _ in range(8)]
    texts = [f"{a} x{i}é {passages[i // 2]} y{i} {b}" for i, (a, b) in enumerate(edges)]
    docs = spark.createDataFrame([(i, t, "en", "made", len(t)) for i, t in enumerate(texts)], DOCUMENTS)
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found == {i: t.replace(passages[i // 2], "") if i < 4 else t for i, t in enumerate(texts)}


def test_repeated_rows_and_null_ids(spark, work):
    random = np.random.default_rng(3)
    benchmark, twice, unnamed, mixed, *others = (words(random, 120) for _ in range(8))
    spark.createDataFrame([(1, benchmark)], "item_id bigint, text string").write.parquet(f"{work}/benchmark.parquet")
    rows = [(1, twice), (1, twice), (None, unnamed), (None, unnamed), (None, mixed), (9, mixed), (8, mixed), (2, others[0]), (2, others[1]),
            (None, others[2]), (None, f"{others[3]} {benchmark}"), (2, benchmark)]
    docs = spark.createDataFrame([(i, t, "en", "made", len(t)) for i, t in rows], DOCUMENTS)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated, corpus_pipeline.cut_repeated_passages):
        docs = corpus_pipeline.staged(stage(spark, docs, work), "test-stage")
    expected = [(1, twice), (None, unnamed), (8, mixed), (2, others[0]), (2, others[1]), (None, others[2])]
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(expected, key=str)


def test_cuts_leave_other_characters_alone(spark):
    """The replacement characters are made up for the test, as if the texts had been decoded wrongly before."""
    random = np.random.default_rng(4)
    passage = words(random, 60)
    texts = [f"caf\ufffd {words(random, 20)} é{passage}è {words(random, 20)} \ufffd", f"{words(random, 20)} ê{passage}ë \ufffd\ufffd"]
    docs = spark.createDataFrame([(i, t, "en", "made", len(t)) for i, t in enumerate(texts)], DOCUMENTS)
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    inner = " ".join(passage.split()[1:-1])
    assert {i: r.text for i, r in found.items()} == {i: t.replace(inner, "") for i, t in enumerate(texts)}
    assert all(r.n_chars == len(r.text) for r in found.values())


def without_repeated_windows(texts, n=corpus_pipeline.PASSAGE_WORDS):
    """Texts without the runs of words in which every ``n`` words in a row occur more than once, by brute force."""
    spans = [[(m.start(), m.end()) for m in re.finditer(r"\S+", t)] for t in texts]
    windows = [[t[s[i][0]:s[i + n - 1][1]] for i in range(len(s) - n + 1)] for t, s in zip(texts, spans)]
    count = Counter(w for of_text in windows for w in of_text)
    out = []
    for text, s, of_text in zip(texts, spans, windows):
        cut = {j for i, w in enumerate(of_text) if count[w] > 1 for j in range(s[i][0], s[i + n - 1][1])}
        out.append("".join(c for j, c in enumerate(text) if j not in cut))
    return out


def test_repeated_passages_against_brute_force(spark):
    random = np.random.default_rng(5)

    def passage(n):
        size = random.integers(1, 9)
        return " ".join("".join(random.choice(list("abcdefghijklmnop"), random.integers(1, 2 * size))) for _ in range(n))

    shared = [passage(int(n)) for n in random.integers(45, 90, 40)]
    shared += [f"{passage(30)} {'q' * 450}{i} {passage(30)}" for i in range(3)]  # a word longer than the strings compared
    texts = []
    for i in range(120):
        chosen = [shared[j] for j in random.integers(0, len(shared), random.integers(0, 4))]
        texts.append(" ".join(x for s in chosen for x in (f"n{i}x{random.integers(1 << 30)}", s, f"m{random.integers(1 << 30)}", passage(9))))
    docs = spark.createDataFrame([(i, t, "en", "made", len(t)) for i, t in enumerate(texts)], DOCUMENTS)
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    expected = without_repeated_windows(texts)
    assert expected != texts and [found[i] for i in range(len(texts))] == expected


def test_any_other_columns_and_empty_tables(spark, corpus):
    folder, texts, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clashing = ["kept", "n_bytes", "row", "key", "document", "others", "component_id", "hits", "a.b"]
    wide = docs.select("*", *[F.col("doc_id").alias(c) for c in clashing])
    for docs in (wide, wide.limit(0)):
        rows = docs.count()
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.staged(stage(spark, docs, folder), "test-stage")
            assert docs.columns == wide.columns
        kept = docs.collect()
        assert bool(kept) == bool(rows) and all(r[c] == r.doc_id for r in kept for c in clashing)
        assert bool(corpus_pipeline.STAGES[-1][1](spark, docs, folder).count()) == bool(rows)
