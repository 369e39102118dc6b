"""Every query over the real tables against the brute-force model of the rules."""

import json

import pandas as pd
import pytest
from conftest import data_folder

import model as m
from postwright.plans import audits, counters, ingest
from postwright.streaming import jobs

FOLDERS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        return round(v, 3)
    return v


def _key(row):
    return tuple(sorted((k, _norm(v)) for k, v in row.items()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_counter_laws(spark, folder):
    f = data_folder(folder)
    funnel = counters.ingest_funnel_by_run(spark, f).collect()
    total = counters.total_received(spark, f).first()[0]
    unique = counters.unique_stored(spark, f).first()[0]
    assert sum(r.landed for r in funnel) == total
    assert sum(r.new_ids for r in funnel) == unique
    for r in funnel:
        assert r.landed == r.rejected + r.excluded + r.kept
        assert r.deliveries >= r.cleaned >= r.landed
    prog = counters.progress_monitor(spark, f).orderBy("window_end").collect()
    assert prog[-1].total_received == total and prog[-1].unique_stored == unique
    for a, b in zip(prog, prog[1:]):
        assert b.total_received >= a.total_received and b.unique_stored >= a.unique_stored
    for r in prog:
        assert r.session_received <= r.total_received and r.unique_stored <= r.total_received
    changes = audits.store_changes_per_minute(spark, f).collect()
    assert sum(r.inserted for r in changes) == unique
    merged = ingest.merged_store(spark, f)
    assert merged.count() == merged.select("doc_key").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_documents_hold_the_stored_posts(spark, folder):
    f = data_folder(folder)
    documents = {r.doc_key: json.loads(r.body) for r in ingest.keyed_documents(spark, f).collect()}
    stored = m.store(f)
    assert documents.keys() == {str(i) for i in stored}
    for i, d in stored.items():
        body = documents[str(i)]
        assert pd.Timestamp(body.pop("arrived_at")) == pd.Timestamp(m.utc(d["arrived_at"]))
        expected = {"id": i, **{k: d[k] for k in ("text", "user_id", "screen_name", "lang", "delivery_id")}}
        assert body == {k: v for k, v in expected.items() if v is not None}


@pytest.mark.parametrize("folder", FOLDERS)
def test_trailing_unique_posts_are_close(spark, folder):
    f = data_folder(folder)
    expected = m.q_trailing_uniques(f)
    rows = jobs.trailing_unique_posts(spark, f).collect()
    assert sorted(r.minute for r in rows) == sorted(expected)
    for r in rows:
        assert (r.last_10_minutes, r.last_hour, r.so_far) == pytest.approx(expected[r.minute], rel=0.05)


def test_versions_of_a_post_share_a_partition(spark):
    f = data_folder("sf0.001")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions would be joined
    try:
        rows = ingest.partition_posts_by_id(spark, f).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sorted((r.delivery_id, r.id) for r in rows) == sorted((d["delivery_id"], d["id"]) for d in m.kept(f))
    assert len({(r.id, r.part) for r in rows}) == len({r.id for r in rows}) and len({r.part for r in rows}) > 1
