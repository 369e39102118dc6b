"""Lines that are almost JSON, extreme numbers, clock changes and many terms, in every query that reads them.

All lines and tables here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from postwright.functions.json import accept_repeated_members
from postwright.functions.text import contains_any
from postwright.functions.time import utc_minute
from postwright.operators.judge import parse_with_rejects
from postwright.plans import counters, feed_quality, ingest

T0 = dt.datetime(2026, 3, 14, 18, 0, 0)


def folder_of(spark, path, lines, store=(), arrived=None):
    """A data folder whose feed holds ``lines``, with one tracked phrase and one excluded keyword."""
    feed = [(i, 1, (arrived or T0) + dt.timedelta(seconds=i), v) for i, v in enumerate(lines)]
    spark.createDataFrame(feed, "delivery_id bigint, run_id bigint, arrived_at timestamp, value string").write.parquet(f"{path}/post_feed.parquet")
    terms = [(1, "star", "track", T0), (2, "band", "exclude", T0)]
    spark.createDataFrame(terms, "term_id bigint, term string, role string, added_at timestamp").write.parquet(f"{path}/watch_terms.parquet")
    spark.createDataFrame(list(store), "doc_key string, body string").write.parquet(f"{path}/post_store.parquet")
    return path


TWO_VALUES = ['{"id":1,"text":"star"}{"id":2,"text":"star"}', '{"id":1,"text":"star"}{oops}', '{"id":1,"text":"star"}} {',
              '{"id":1,"text":"star"}] [{"id":2}', '"a" "b"', '{"id":1,"text":"star"},0', '{"id":1,"text":"star"},0] [1']


def test_two_values_on_a_line_are_malformed(spark, work):
    f = folder_of(spark, work, TWO_VALUES)
    assert {r.reason for r in ingest.parse_posts_with_rejects(spark, f).collect()} == {"malformed"}
    assert ingest.tracked_deliveries(spark, f).count() == ingest.land_tracked_feed(spark, f).count() == 0
    assert [(r.kind, r.deliveries) for r in feed_quality.raw_line_kinds_by_run(spark, f).collect()] == [("malformed", len(TWO_VALUES))]


def test_repeated_members_are_valid(spark, work):
    f = folder_of(spark, work, ['{"id":1,"id":2,"text":"star","user":{"id":1,"id":3}}'])
    assert [(r.id, r.user_id) for r in ingest.batch_store(spark, f).collect()] == [(2, 3)]


def test_numbers_keep_their_characters(spark):
    accept_repeated_members(spark)
    lines = {1: "1.50", 2: "1e3", 3: "1.0", 4: "1" * 41, 5: "-7", 6: "0.10"}
    df = spark.createDataFrame([(i, f'{{"user":{{"text":5}},"id":{i},"text" : {x}}}') for i, x in lines.items()], "delivery_id bigint, value string")
    assert {r.id: r.text for r in parse_with_rejects(df).collect()} == lines


def test_number_types_follow_the_written_form(spark, work):
    numbers = {"a": "1.0", "b": "1" * 41, "c": "1e3", "d": "12", "e": "-0.5"}
    line = '{"id":1,"text":"star",' + ",".join(f'"{k}":{v}' for k, v in numbers.items()) + "}"
    found = {r.field: r.json_types for r in feed_quality.schema_drift_report(spark, folder_of(spark, work, [line])).collect()}
    assert {k: found[k] for k in numbers} == {"a": ["number"], "b": ["integer"], "c": ["number"], "d": ["integer"], "e": ["number"]}


@pytest.mark.parametrize("body, prior", [("9223372036854775807", 2 ** 63 - 1), (" +0000000000000000000012\n", 12), ("9" * 20, 0), ("1.5", 0), ("{}", 0)])
def test_stored_counter(spark, work, body, prior):
    f = folder_of(spark, work, [], [("received_counter", body), ("12", '{"id":12}'), ("13", '{"id":13}{}')])
    row = counters.lifetime_counters(spark, f).first()
    assert (row.prior_received, row.stored_posts) == (prior, 1)


def test_minutes_across_a_clock_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        times = [1793514600, 1793511000, 1772953200, -60]  # around both clock changes of 2026, and before the epoch
        df = spark.createDataFrame([(t,) for t in times], "t bigint").select("t", utc_minute(F.timestamp_seconds("t")).alias("m"))
        expected = {t: (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t)).strftime("%Y-%m-%d-%H%M") for t in times}
        assert {r.t: r.m for r in df.collect()} == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_very_many_terms(spark):
    df = spark.createDataFrame([("has term9999x",), ("none",), (None,)], "s string")
    found = df.select(contains_any(F.col("s"), [f"term{i}x" for i in range(20_000)]).alias("hit")).collect()
    assert [r.hit for r in found] == [True, False, None]


def test_inferred_schema_can_be_declared(spark, work):
    lines = [json.dumps({"id": 1, "text": "star", "user": {"id": 5, "name": "x"}, "gone": None}),
             json.dumps({"id": 2, "text": "star", "tags": [{"text": "t"}]})]
    f = folder_of(spark, f"{work}/data", lines)
    row = ingest.infer_feed_schema(spark, f).first()
    assert row.lines == 2
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{work}/lines")
    stream = spark.readStream.schema(row.schema).json(f"{work}/lines").select("id", "user.name", F.col("tags")[0].text.alias("tag"))
    query = stream.writeStream.format("memory").queryName("declared").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted((r.id, r.name, r.tag) for r in spark.table("declared").collect()) == [(1, "x", None), (2, None, "t")]
