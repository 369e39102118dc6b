"""Literal search for very many terms, compared with testing each term on each text."""

import random

import pytest

from postwright.operators.search import count_texts_with_terms

SCHEMA = "term string, extra int"


def counted(spark, texts, terms, **options):
    t = spark.createDataFrame(texts, "key long, text string")
    found = count_texts_with_terms(t, "key", "text", spark.createDataFrame([(x, 1) for x in terms], SCHEMA), "term", "n", **options)
    assert found.columns == ["term", "extra", "n"]
    return sorted((r.term or "", r.n) for r in found.collect())


def plain(texts, terms):
    return sorted((x or "", len({k for k, t in texts if x and t and x in t})) for x in terms)


@pytest.mark.parametrize("bits", [2 ** 27, 4096])
def test_all_lengths_and_scripts(spark, bits):
    rng = random.Random(5)
    texts = [(i, "".join(rng.choices("abcd é日😀.%_", k=rng.randrange(90)))) for i in range(300)]
    texts += [(300, None), (301, ""), (7, texts[7][1]), (302, "abc" * 100_000)]
    terms = {t[a:a + n] for _, t in texts if t for n in (1, 2, 3, 4, 5, 7, 8, 9, 16, 21, 40) for a in (rng.randrange(len(t)),)}
    terms |= {"".join(rng.choices("abcd", k=rng.randrange(1, 9))) for _ in range(300)} | {"", None, ".*", "%", "_"}
    assert counted(spark, texts, terms, bits=bits) == plain(texts, terms)


def test_a_hundred_thousand_terms(spark):
    terms = [f"user_{i}" for i in range(100_000)]
    texts = [(i, f"user_{i * 499} and user_{i}") for i in range(200)]
    expected = {}
    for key, text in texts:
        for start in (0, text.index("and") + 4):
            word = text[start:].split()[0]
            for end in range(len("user_") + 1, len(word) + 1):
                expected.setdefault(word[:end], set()).add(key)
    assert [x for x in counted(spark, texts, terms) if x[1]] == sorted((t, len(keys)) for t, keys in expected.items())


def test_nothing_to_search(spark):
    assert counted(spark, [], ["a"]) == [("a", 0)]
    assert counted(spark, [(1, "a")], []) == []
