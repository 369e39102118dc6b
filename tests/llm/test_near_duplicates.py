"""Near-duplicate texts and vectors, repeated strings and benchmark phrases, against brute force.

All texts and vectors are made up for the tests.
"""

import hashlib
import re
from collections import Counter, defaultdict
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from postwright.llm import contamination, repeats, simhash, vectors
from postwright.llm.components import connected_components
from postwright.llm.tables import staged


def smallest_reachable(ids, linked):
    """The smallest id reachable from each, given a matrix of links."""
    group = np.array(ids)
    while True:
        new = np.minimum(group, np.where(linked, group[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (new == group).all():
            return group.tolist()
        group = new


def words(random, n, vocabulary=300):
    return " ".join(f"w{i}" for i in random.integers(0, vocabulary, n))


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(50, i) for i in range(51, 90)] + [(100, 101), (101, 102), (102, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 50 for i in range(50, 90)}, **{i: 100 for i in range(100, 103)}}


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def reference_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(found[i:i + 3]) for i in range(max(len(found) - 2, min(len(found), 1)))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fuzzy_keys_meet_within_two_bits():
    random = np.random.default_rng(2)
    a = random.integers(0, 1 << 64, 3000, np.uint64)
    flips = random.integers(0, 64, (2, 3000)).astype(np.uint64)
    b = a ^ (np.uint64(1) << flips[0]) ^ (np.uint64(1) << flips[1])
    keys = [defaultdict(set), defaultdict(set)]
    for side, prints in zip(keys, (a, b)):
        for row, key in zip(*(x.tolist() for x in simhash.fuzzy_keys(prints))):
            side[row].add(key)
    assert all(keys[0][i] & keys[1][i] for i in range(3000))


@pytest.mark.parametrize("pairwise", [64, 2])
def test_simhash_groups(spark, monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE_KEY_SIZE", pairwise)
    random = np.random.default_rng(3)
    base = [words(random, 400) for _ in range(12)]
    texts = [None, "", " \t\n", "one", "One", "one two", "A b C", "É x y", *base]
    for t in base[:4]:  # copies with one or two words changed
        for _ in range(12):
            w = t.split()
            w[int(random.integers(0, 400))] = "new"
            texts.append(" ".join(w))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(3, "one", 0)], "doc_id bigint, text string, bits int")
    rows = sorted(simhash.simhash_groups(df).distinct().collect())
    prints = np.array([reference_fingerprint(t) for t in texts], np.uint64)
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints.tolist()]
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    assert [r.component_id for r in rows] == smallest_reachable(range(len(texts)), near)


def brute_repeats(texts, length):
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), kept))
    return out


def test_repeated_strings(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUFFER_STARTS", 3000)  # long texts in several parts
    random = np.random.default_rng(4)
    passage, short, edge = words(random, 150), words(random, 60)[:199], words(random, 80)[:200]
    texts = [None, "", "é" * 300, "ab" * 400, words(random, 2000), passage, passage]
    for i in range(20):
        texts.append(words(random, 100) + passage[:250 + 13 * i] + words(random, 20) + (short if i % 2 else edge) + words(random, 30))
    texts.append(words(random, 900) + passage + passage[5:] + "x")
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id bigint, text string, run string")
    rows = sorted(repeats.remove_repeats(df, length=200, carry=["run"]).collect(), key=lambda r: r.doc_id)
    expected = brute_repeats([(t or "").encode() for t in texts], 200)
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept or b"")) for r in rows] == expected
    assert {r.run for r in rows} == {"s"} and rows[0].kept is None


def test_repeated_rows_lose_their_text(spark):
    text = words(np.random.default_rng(5), 200)
    df = spark.createDataFrame([(1, text), (1, text), (None, text[:150]), (1, "other")], "doc_id bigint, text string")
    assert sorted((len(r.kept) for r in repeats.remove_repeats(df, length=200).collect())) == [0, 0, 5, 150]
    assert repeats.remove_repeats(df.limit(0)).collect() == []


def test_multikey_order():
    random = np.random.default_rng(6)
    tokens = [random.integers(0, k, 500) for k in (5, 4, 1000)]
    order = repeats.multikey_order(tokens)
    rows = list(zip(*(t.tolist() for t in tokens)))
    assert [rows[i] for i in order] == sorted(rows)


@pytest.mark.parametrize("block", [100_000, 5])
def test_benchmark_phrases(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_PHRASES", block)
    monkeypatch.setattr(contamination, "SEGMENT_BYTES", 2000)
    random = np.random.default_rng(7)
    items = [(1, words(random, 15)), (2, words(random, 12)), (10, "Tiny Été item"), (3, None), (4, " .. "), (None, words(random, 20)),
             (5, words(random, 11, 3))]
    inside = items[0][1].upper().replace(" ", ", ")
    reordered = " ".join(items[1][1].split()[::-1])
    texts = [None, "", "a tiny été item!", f"x {inside} y", reordered, "tiny x été item", items[0][1][:30], f"{inside} {inside}"]
    texts += [words(random, 200, 3) for _ in range(5)] + [f"{words(random, 50)} {items[1][1]}" for _ in range(5)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, hits int")
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for r in found.collect():
        w = split(texts[r.doc_id])
        hits, owners, near = set(), set(), set()
        for item, t in items:
            p = split(t)
            if item is None or not p:
                continue
            for s in range(max(len(p) - 9, 1)):
                phrase = p[s:s + 10]
                for i in range(len(w)):
                    if w[i:i + len(phrase)] == phrase:
                        hits.update(range(i, i + len(phrase)))
                        owners.add(str(item))
                    if set(phrase) <= set(w[i:i + 15]):
                        near.add(str(item))
        assert (r.n_words, r.hits, r.items, r.near_items) == (len(w), sorted(hits), sorted(owners), sorted(near)), texts[r.doc_id]


def test_phrases_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert contamination.find_contamination(docs.limit(0), items).collect() == []
    assert [(r.n_words, r.hits) for r in contamination.find_contamination(docs, items.limit(0)).collect()] == [(2, [])]


def test_few_segments_of_the_text_index_are_read_at_once(spark, monkeypatch):
    """Readers hold a row group in memory, however many texts a task indexed."""
    folders = []
    monkeypatch.setattr(contamination, "staged", lambda df, name, **kw: folders.append(staged(df, name, **kw)) or folders[-1])
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(300_000)), lambda i: F.hex(i + F.col("id") * 1_000_000)), " ")
    texts = spark.range(0, 6, 1, 1).select(F.col("id").alias("doc_id"), words.alias("text"))
    items = spark.createDataFrame([(1, "f4241 f4242")], "item_id bigint, text string")
    assert [r.doc_id for r in contamination.find_contamination(texts, items).where("size(hits) > 0").collect()] == [1]
    groups = [file.metadata.row_group(i) for file in map(pq.ParquetFile, (urlparse(f).path for f in folders[0].inputFiles()))
              for i in range(file.metadata.num_row_groups)]
    assert max(g.total_byte_size for g in groups) < 25_000_000 < sum(g.total_byte_size for g in groups)


@pytest.mark.parametrize("block", [1000, 20])
def test_near_duplicate_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    random = np.random.default_rng(8)
    base = random.normal(size=(60, 24))
    made = [base[0] + random.normal(size=24) * 0.15 for _ in range(80)]  # a dense group
    made += [base[i % 60] * random.uniform(0.5, 2) + random.normal(size=24) * random.choice([0, 0.1, 0.2]) for i in range(200)]
    made += [made[5]] * 4
    rows = [(i, v.tolist(), 1) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [1.0] * 23]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, links int")).collect()
    x = np.array(made)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    expected = list(zip(range(len(made)), linked.sum(axis=1).tolist(), smallest_reachable(range(len(made)), linked)))
    expected += [(1000 + i, 0, 1000 + i) for i in range(len(odd))]
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_digest_of_kept_text(spark, work):
    spark.createDataFrame([(1, "short"), (2, None)], "doc_id bigint, text string").write.parquet(f"{work}/documents.parquet")
    rows = {r.doc_id: r.kept_sha256 for r in repeats.documents_without_repeats(spark, work).collect()}
    assert rows == {1: hashlib.sha256(b"short").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
