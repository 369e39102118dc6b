"""Rules of each operator on small rows built by the tests, odd rows included.

All post texts and JSON lines here are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from postwright.functions.terms import normalise_terms
from postwright.operators.cleanup import clean_raw
from postwright.operators.judge import exclude_keywords, judge_landed, parse_with_rejects
from postwright.operators.latest import latest_by_key
from postwright.operators.tracking import track_phrases, with_post_text

PHRASES = normalise_terms(["justin bieber", "Justin Bieber", "JustinBieber", "justinbieber", "JustinBBieber"])
KEYWORDS = normalise_terms(["music", "band", "tour", "number", "genre", "radio", "audio", "audio", "song"])


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "delivery_id bigint, value string")


def test_terms_fold_and_deduplicate():
    assert PHRASES == ["justin bieber", "justinbbieber", "justinbieber"]
    assert len(KEYWORDS) == 8


def test_clean_trims_control_characters_only(spark):
    rows = _lines(spark, [" \t{\"a\":1}\r\n", None, "\x00\x1f x \x01", " y ", "\n\r\t "])
    out = {r.delivery_id: r.value for r in clean_raw(rows).collect()}
    assert out == {0: '{"a":1}', 2: "x", 3: " y ", 4: ""}
    again = {r.delivery_id: r.value for r in clean_raw(clean_raw(rows)).collect()}
    assert again == out


def test_tracking_is_case_insensitive_substring(spark):
    texts = ["JUSTIN BIEBER!", "#justinbieber", "JUSTINBBIEBER", "bieber, justin", "justin", "justin  bieber",
             "justin bieber", "justİn bieber"]
    rows = _lines(spark, [json.dumps({"id": i, "text": t}) for i, t in enumerate(texts)])
    kept = {r.delivery_id: r.phrases for r in track_phrases(with_post_text(rows), PHRASES, with_matches=True).collect()}
    assert kept == {0: ["justin bieber"], 1: ["justinbieber"], 2: ["justinbbieber"]}


def test_tracking_reads_top_level_text_only(spark):
    rows = _lines(spark, ['{"id":1,"retweeted_status":{"text":"justin bieber"}}', '[{"id":2,"text":"justin bieber"}]',
                          '{"id":3,"text":{"t":"justin bieber"}}', '{"id":4,"text":"justin bieber"} x'])
    assert track_phrases(with_post_text(rows), PHRASES).count() == 0
    assert track_phrases(with_post_text(_lines(spark, ['{"text":"justin bieber"}'])), []).count() == 0


def test_exclusion_matches_substrings(spark):
    texts = {"new SONG out": False, "Numbers game": False, "my husband": False, "a detour": False,
             "abandon ship": False, "sing along": True, "mu sic": True, "#NowPlaying \U0001F3B5": True, "": True}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    kept = {r.text for r in exclude_keywords(df, KEYWORDS).collect()}
    assert kept == {t for t, k in texts.items() if k}
    assert exclude_keywords(df, []).count() == len(texts)


def test_parse_reasons(spark):
    # Malformed and partial lines made up for the test.
    cases = [
        ('{"id":1,"text":"ok"}', 1, "ok", None),
        ('{"id":5,"text":42}', 5, "42", None),
        ('{"id":2,"text":"cut', None, None, "malformed"),
        ("null", None, None, "malformed"),
        ('{"id":"x","text":"bad id"}', None, "bad id", "malformed"),
        ('{"id":"7","text":"quoted"}', None, "quoted", "malformed"),
        ('[{"id":6,"text":"p"},{"id":7,"text":"q"}]', None, None, "malformed"),
        ("", None, None, "missing_id"),
        ('{"text":"no id"}', None, "no id", "missing_id"),
        ('{"other":{"id":1}}', None, None, "missing_id"),
        ('{"delete":{"status":{"id":9}}}', None, None, "missing_id"),
        ('{"id":3}', 3, None, "missing_text"),
        ('{"id":4,"text":null}', 4, None, "missing_text"),
        ('{"id":8,"text":true}', 8, None, "malformed"),
        ('{"id":9,"text":[1]}', 9, None, "malformed"),
        ('{"id":99999999999999999999,"text":"big"}', None, "big", "malformed"),
        ('{"id":1.5,"text":"frac"}', None, "frac", "malformed"),
        ('{"id":1200000000000000001,"text":"exact"}', 1200000000000000001, "exact", None),
    ]
    out = {r.delivery_id: (r.id, r.text, r.reason) for r in parse_with_rejects(_lines(spark, [c[0] for c in cases])).collect()}
    for i, (_, idv, text, reason) in enumerate(cases):
        assert out[i] == (idv, text, reason), cases[i][0]
        assert (reason is None) == (out[i][0] is not None and out[i][1] is not None)


def test_judge_rejects_before_excluding(spark):
    rows = _lines(spark, ['{"id":1,"text":"justin bieber song","user":{"id":7,"screen_name":"a"},"lang":"en"}',
                          '{"id":"2","text":"justin bieber song"}', '{"id":null,"text":"justin bieber"}',
                          '{"id":3,"text":"justin bieber","lang":5}'])
    rows = rows.withColumn("arrived_at", F.current_timestamp()).withColumn("run_id", F.lit(1))
    out = {r.delivery_id: r for r in judge_landed(rows, KEYWORDS).collect()}
    assert (out[0].reason, out[0].excluded, out[0].kept, out[0].user_id, out[0].lang) == (None, True, False, 7, "en")
    assert (out[1].reason, out[1].excluded, out[1].kept) == ("malformed", False, False)
    assert (out[2].reason, out[2].kept) == ("missing_id", False)
    assert (out[3].reason, out[3].kept, out[3].lang) == (None, True, None)


def test_latest_by_key_orders_and_breaks_ties(spark):
    df = spark.createDataFrame([(1, 10, 1, "a"), (1, 10, 3, "b"), (1, 9, 7, "c"), (2, 5, 2, "d"), (None, 99, 9, "e")],
                               "id bigint, ts bigint, delivery_id bigint, text string")
    out = {r.id: (r.delivery_id, r.text, r.versions) for r in
           latest_by_key(df, "id", ["ts", "delivery_id"], ["delivery_id", "text"], count_as="versions").collect()}
    assert out == {1: (3, "b", 3), 2: (2, "d", 1)}
