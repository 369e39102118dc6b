"""The streaming ingest: upserts across batches, restarts, replays and checkpoint ownership."""

import datetime as dt
import pathlib
import re

import pytest
from pyspark.sql import functions as F

from postwright.functions.time import utc_minute
from postwright.operators.tracking import VARIANT
from postwright.sources.landing import read_landing, write_landing
from postwright.streaming import ingest, jobs
from postwright.streaming.history import read_history, read_store_at, start_history
from postwright.streaming.ingest import (IngestPaths, compact_store, current_runs, merge_levels, read_counts, read_quarantine, read_store,
                                         start_ingest, without_deleted)

KEYWORDS = ["audio", "band", "genre", "music", "number", "radio", "song", "tour"]
T0 = dt.datetime(2026, 3, 14, 18, 0, 0)


def _land(spark, path, rows):
    """rows: (delivery_id, seconds after T0, id, text); lines made up for the test."""
    import json

    data = [(d, 1, T0 + dt.timedelta(seconds=s), json.dumps({"id": i, "text": t}) if i is not None else '{"text":"%s"}' % t)
            for d, s, i, t in rows]
    df = spark.createDataFrame(data, "delivery_id bigint, run_id bigint, arrived_at timestamp, value string")
    write_landing(df.withColumn("minute", utc_minute("arrived_at")), path)


def _run(spark, landing, root, **kw):
    q = start_ingest(spark, landing, root, KEYWORDS, trigger=None, **kw)
    q.awaitTermination()


def _store(spark, root):
    return {r.id: r.text for r in read_store(spark, root).collect()}


def test_upsert_restart_replay(spark, work):
    landing, root = f"{work}/landing", f"{work}/ingest"
    _land(spark, landing, [(1, 1, 1, "a"), (2, 2, 2, "b"), (3, 3, 1, "c")])
    _run(spark, landing, root)
    assert _store(spark, root) == {1: "c", 2: "b"}
    _land(spark, landing, [(4, 4, 2, "d"), (5, 5, 3, "song")])
    _run(spark, landing, root)
    assert _store(spark, root) == {1: "c", 2: "d"}
    _land(spark, landing, [(6, 6, 1, "music")])
    _run(spark, landing, root)
    assert _store(spark, root) == {1: "c", 2: "d"}
    _land(spark, landing, [(7, 7, 4, "e"), (8, 8, None, "no id")])

    def crash(batch_id):
        raise RuntimeError("made-up crash after the write")

    with pytest.raises(Exception):
        _run(spark, landing, root, on_batch_written=crash)
    _run(spark, landing, root)
    assert _store(spark, root) == {1: "c", 2: "d", 4: "e"}
    _land(spark, landing, [(9, 0, 2, "z")])
    _run(spark, landing, root)
    _run(spark, landing, root)
    assert _store(spark, root) == {1: "c", 2: "d", 4: "e"}
    q = read_quarantine(spark, root).collect()
    assert [(r.delivery_id, r.reason) for r in q] == [(8, "missing_id")]
    assert read_landing(spark, landing).count() == 9


def test_store_refuses_other_checkpoint(spark, work):
    from postwright.streaming.ingest import IngestPaths, claim_store

    paths = IngestPaths(f"{work}/ingest")
    claim_store(spark, paths, "first")
    claim_store(spark, paths, "first")
    with pytest.raises(RuntimeError):
        claim_store(spark, paths, "second")


def test_minutes_are_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 14, 23, 59, 59, 999999),)], "t timestamp")
    assert df.select(utc_minute(F.col("t"))).first()[0] == "2026-03-14-2359"


def _feed(spark, folder, rows, files=3):
    """rows: (delivery_id, seconds after T0, id, text); a feed table of several files, made up for the test."""
    import json

    data = [(d, d % 2, T0 + dt.timedelta(seconds=s), json.dumps({"id": i, "text": t})) for d, s, i, t in rows]
    df = spark.createDataFrame(data, "delivery_id bigint, run_id bigint, arrived_at timestamp, value string")
    df.repartition(files, "delivery_id").write.parquet(f"{folder}/post_feed.parquet")
    terms = [(1, "star", "track", T0), (2, "band", "exclude", T0)]
    spark.createDataFrame(terms, "term_id bigint, term string, role string, added_at timestamp").write.parquet(f"{folder}/watch_terms.parquet")


ROWS = [(i, i * 20, i % 25, f"star {i}" + (" band" if i % 7 == 0 else "")) for i in range(60)]


def test_feed_of_several_files_streams_from_any_path(spark, work):
    from postwright.plans.ingest import batch_store
    from postwright.sources.tables import read_feed_stream

    _feed(spark, work, ROWS)
    expected = sorted(batch_store(spark, work).collect())
    for n, folder in enumerate([work, f"file:{work}", f"file://{work}"]):
        assert read_feed_stream(spark, folder).isStreaming
        assert sorted(jobs.feed_to_store_stream(spark, folder, f"{work}/job{n}", files_per_batch=1).collect()) == expected
        assert sum(r.received for r in jobs.session_counts_stream(spark, folder, f"{work}/count{n}").collect()) == len(ROWS)


def test_counts_landing_and_quarantine_after_several_batches(spark, work):
    _feed(spark, work, ROWS)
    jobs.feed_to_store_stream(spark, work, f"{work}/job", files_per_batch=1)
    root = f"{work}/job/ingest"
    assert {r.run_id: r.received for r in read_counts(spark, root).collect()} == {0: 30, 1: 30}
    assert read_landing(spark, f"{work}/job/landing").count() == 60 and read_quarantine(spark, root).count() == 0
    assert spark.read.parquet(f"{root}/store").select("batch_id").distinct().count() > 1


def test_landed_files_hold_the_lines_themselves(spark, work):
    import glob

    lines = ['{"id":1,\n"text":"a\\tb"}', '{"id":2,\t"text":"é \\u00e9"}', '{"id": 3, "text": "1.50"}']
    df = spark.createDataFrame([(i, 1, T0, v) for i, v in enumerate(lines)], "delivery_id bigint, run_id bigint, arrived_at timestamp, value string")
    landed = df.withColumn("minute", utc_minute("arrived_at"))
    write_landing(landed.unionAll(landed), f"{work}/landing")
    written = b"".join(open(f, "rb").read() for f in glob.glob(f"{work}/landing/part=*/minute=2026-03-14-1800/*.txt"))
    assert all(written.count(v.encode()) == 1 for v in lines)
    assert sorted(read_landing(spark, f"{work}/landing").select(*landed.columns).collect()) == sorted(landed.collect())


def test_damaged_records_go_to_the_quarantine(spark, work):
    _land(spark, f"{work}/landing", [(1, 1, 1, "a")])
    damaged = pathlib.Path(f"{work}/landing/part=damaged/minute=2026-03-14-1800")
    damaged.mkdir(parents=True)
    with open(damaged / "damaged.txt", "w") as f:  # made up, as after a torn write
        f.write("12\tx")
    _run(spark, f"{work}/landing", f"{work}/ingest")
    assert _store(spark, f"{work}/ingest") == {1: "a"}
    assert [(r.delivery_id, r.value, r.reason) for r in read_quarantine(spark, f"{work}/ingest").collect()] == [(None, "12\tx", "malformed")]


def test_replaced_checkpoint_is_refused(spark, work):
    import os

    landing, root = f"{work}/landing", f"{work}/ingest"
    _land(spark, landing, [(1, 1, 1, "a")])
    _run(spark, landing, root)
    os.rename(f"{root}/_checkpoint", f"{work}/moved")
    with pytest.raises(RuntimeError, match="belongs to the checkpoint"):
        _run(spark, landing, root)
    assert _store(spark, root) == {1: "a"}


def test_compaction_between_batches(spark, work):
    landing, root = f"{work}/landing", f"{work}/ingest"
    assert not compact_store(spark, root)
    _land(spark, landing, [(1, 1, 1, "a"), (2, 2, 2, "b"), (3, 30, 3, "c")])
    _run(spark, landing, root)
    assert compact_store(spark, root) and not compact_store(spark, root)
    assert _store(spark, root) == {1: "a", 2: "b", 3: "c"}
    _land(spark, landing, [(4, 4, 2, "new"), (5, 5, 3, "older"), (6, 6, 4, "d")])
    _run(spark, landing, root)
    assert _store(spark, root) == {1: "a", 2: "new", 3: "c", 4: "d"}
    assert compact_store(spark, root)
    assert _store(spark, root) == {1: "a", 2: "new", 3: "c", 4: "d"}


def test_store_is_merged_in_levels(spark, work):
    landing, root, expected = f"{work}/landing", f"{work}/ingest", {}
    for n in range(10):
        posts = [(10 * n + i, 100 - n if i == 2 else n, i * (n % 3 + 1), f"text {n} {i}") for i in range(3)]
        _land(spark, landing, posts)
        _run(spark, landing, root, fanout=2)
        for d, s, i, t in posts:
            if i not in expected or (s, d) > expected[i][0]:
                expected[i] = (s, d), t
        assert _store(spark, root) == {i: t for i, (_, t) in expected.items()}
    runs = current_runs(spark, IngestPaths(root))
    assert [(r.first, r.through, r.level) for r in runs] == [(0, 7, 3)]
    assert merge_levels(spark, root, fanout=2) == 1 and merge_levels(spark, root, fanout=2) == 0
    one = read_store(spark, root, ids=[2, 77])
    assert [(r.id, r.text) for r in one.collect()] == [(2, expected[2][1])]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ (IN|=|INSET)", plan) and "xxhash" not in plan
    assert compact_store(spark, root) and _store(spark, root) == {i: t for i, (_, t) in expected.items()}


def test_an_unrecorded_batch_is_not_merged(spark, work):
    landing, root = f"{work}/landing", f"{work}/ingest"
    _land(spark, landing, [(1, 1, 1, "a")])

    def crash(batch_id):
        raise RuntimeError("made-up crash after the write")

    with pytest.raises(Exception):
        _run(spark, landing, root, on_batch_written=crash)
    assert merge_levels(spark, root, fanout=1) == 0 and not compact_store(spark, root)
    _run(spark, landing, root)
    assert compact_store(spark, root) and _store(spark, root) == {1: "a"}


def test_deleted_posts_never_come_back(spark, work):
    landing, root = f"{work}/landing", f"{work}/ingest"
    keep = without_deleted(KEYWORDS, f"{work}/deletions")
    spark.createDataFrame([(2, 1)], "id bigint, notices bigint").write.parquet(f"{work}/deletions")
    for first in (0, 10):
        _land(spark, landing, [(first + 1, first, 1, "a"), (first + 2, first, 2, "gone"), (first + 3, first, 3, "song")])
        start_ingest(spark, landing, root, keep, trigger=None).awaitTermination()
        assert _store(spark, root) == {1: "a"}


def test_store_as_of_any_moment(spark, work):
    landing, root = f"{work}/landing", f"{work}/history"
    posts = [(1, 0, 1, "a"), (2, 5000, 1, "b"), (3, 9000, 1, "c"), (4, 9000, 1, "d"), (5, 100, 2, "e"), (6, 200, 2, "song"), (7, 4000, 1, "late"), (8, 50, 2, "late")]
    assert read_history(spark, root).collect() == []
    for part in (posts[:6], posts[6:]):
        _land(spark, landing, part)
        start_history(spark, landing, root, KEYWORDS).awaitTermination()
    kept = sorted((p for p in posts if p[3] != "song"), key=lambda p: (p[1], p[0]))
    history = {r.delivery_id: r for r in read_history(spark, root).collect()}
    assert history.keys() == {p[0] for p in kept}
    for seconds in (-1, 0, 49, 50, 150, 4500, 9000):
        moment = T0 + dt.timedelta(seconds=seconds)
        expected = {i: t for _, s, i, t in kept if s <= seconds}
        current = [r for r in history.values() if r.valid_from <= moment and (r.valid_to is None or r.valid_to > moment)]
        assert len(current) == len(expected) and {r.id: r.text for r in current} == expected
        assert {r.id: r.text for r in read_store_at(spark, root, moment).collect()} == expected


def test_other_errors_are_not_an_empty_store(spark, work):
    with open(f"{work}/store", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        read_store(spark, work).collect()


def test_ingest_with_a_trained_filter(spark, work):
    from postwright.plans.topic import not_about_music, train, word_features

    texts = [(f"star plays guitar {i}", 1.0) for i in range(20)] + [(f"star eats lunch {i}", 0.0) for i in range(20)]
    model = train(word_features(spark.createDataFrame(texts, "text string, y double")))
    _land(spark, f"{work}/landing", [(1, 1, 1, "plays guitar"), (2, 2, 2, "eats lunch"), (3, 3, 1, "lunch")])
    start_ingest(spark, f"{work}/landing", f"{work}/ingest", not_about_music(model), trigger=None).awaitTermination()
    assert _store(spark, f"{work}/ingest") == {1: "lunch", 2: "eats lunch"}


def test_backfill_into_a_streamed_landing(spark, work):
    """Lines of a backfill reach the landing, the store and the counts, whenever they land and however often."""
    from postwright.operators.tracking import land_tracked
    from postwright.sources.landing import land_missing
    from postwright.sources.tables import read_feed_stream
    from postwright.streaming.ingest import start_landing

    _feed(spark, f"{work}/feed", ROWS, files=4)
    _feed(spark, f"{work}/late", [(1000 + i, i * 20, 100 + i, f"star late {i}") for i in range(10)])
    landing, root = f"{work}/landing", f"{work}/ingest"
    late = land_tracked(spark.read.parquet(f"{work}/late/post_feed.parquet"), ["star"])
    crashes = []

    def during(batch_id):
        if batch_id == 1:
            land_missing(late, landing)
            if not crashes:
                crashes.append(batch_id)
                raise RuntimeError("made-up crash after a landing write")

    for _ in range(2):
        feed = read_feed_stream(spark, f"{work}/feed", 1)
        query = start_landing(feed, ["star"], landing, f"{work}/landing_checkpoint", on_batch_written=during)
        if not crashes:
            with pytest.raises(Exception, match="made-up crash"):
                query.awaitTermination()
            _run(spark, landing, root)
        else:
            query.awaitTermination()
    land_missing(late, landing)
    _run(spark, landing, root)
    ids = [r.delivery_id for r in read_landing(spark, landing).collect()]
    assert sorted(ids) == [*range(60), *range(1000, 1010)]
    assert _store(spark, root).keys() == {d[2] for d in ROWS if "band" not in d[3]} | set(range(100, 110))
    assert sum(r.received for r in read_counts(spark, root).collect()) == 70


@pytest.mark.parametrize("query, checkpoint", [
    ("kept_per_minute_stream", "_checkpoint"),
    ("stage_checks_stream", "received/_checkpoint"),
    ("live_monitor_stream", "_landing_checkpoint"),
    ("author_window_counts_stream", "_checkpoint"),
    ("session_counts_stream", "_checkpoint"),
    ("feed_to_store_stream", "_landing_checkpoint"),
])
def test_small_feed_files_share_a_batch(spark, work, query, checkpoint):
    """The state of every partition is opened once a batch, so batches follow the size of the feed, not its files."""
    _feed(spark, work, ROWS, files=20)
    spark.createDataFrame([("1", '{"id":1}', T0)], "doc_key string, body string, stored_at timestamp").write.parquet(f"{work}/post_store.parquet")
    assert len(list(pathlib.Path(f"{work}/post_feed.parquet").glob("*.parquet"))) > 8
    assert getattr(jobs, query)(spark, work, f"{work}/job").count() > 0
    assert [p.name for p in pathlib.Path(f"{work}/job/{checkpoint}/commits").iterdir() if p.name.isdigit()] == ["0"]


def test_stores_are_compared_row_for_row(spark):
    from postwright.streaming.ingest import same_rows

    def rows(*values):
        return spark.createDataFrame(values, "id bigint, text string")

    assert same_rows(rows((1, "a"), (2, None), (2, None)), rows((2, None), (1, "a"), (2, None)))
    for other in (rows((1, "a")), rows((1, "a"), (2, "")), rows((1, "a"), (2, None), (2, None)), rows((1, "b"), (2, None))):
        assert not same_rows(rows((1, "a"), (2, None)), other) and not same_rows(other, rows((1, "a"), (2, None)))


def test_the_merged_store_is_compared_by_digests(spark, work, monkeypatch):
    from postwright.streaming import ingest

    compared, same_rows = [], ingest.same_rows
    monkeypatch.setattr(ingest, "same_rows", lambda *stores: compared.extend(stores) or same_rows(*stores))
    _land(spark, f"{work}/landing", [(1, 1, 1, "a"), (2, 2, 2, "b" * 5000), (3, 3, 1, "c")])
    _run(spark, f"{work}/landing", f"{work}/ingest")
    assert compact_store(spark, f"{work}/ingest") and _store(spark, f"{work}/ingest") == {1: "c", 2: "b" * 5000}
    assert [len(r.value) for store in compared for r in store.collect()] == [32] * 4


def test_the_feed_streams_in_batches_of_files_written_at_once(spark, work, monkeypatch):
    """A batch has as many files as the cluster can write at once, and the stream still comes in several batches."""
    _feed(spark, work, ROWS)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    feed = jobs.feed_in_batches(spark, work, f"{work}/job")
    query = feed.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start(f"{work}/copy")
    query.awaitTermination()
    assert len(list(pathlib.Path(f"{work}/job/feed/post_feed.parquet").glob("*.parquet"))) > jobs.SLICES
    assert 2 <= len([p for p in pathlib.Path(f"{work}/checkpoint/commits").iterdir() if p.name.isdigit()]) <= jobs.SLICES
    assert spark.read.parquet(f"{work}/copy").count() == len(ROWS)


@pytest.mark.parametrize("query, checkpoint", [
    ("stage_checks_stream", "received/_checkpoint"),
    ("live_monitor_stream", "_landing_checkpoint"),
    ("author_window_counts_stream", "_checkpoint"),
    ("session_counts_stream", "_checkpoint"),
    ("feed_to_store_stream", "_landing_checkpoint"),
])
def test_state_has_few_partitions_whatever_the_shuffles_have(spark, work, monkeypatch, query, checkpoint):
    """Each batch opens and reports on every partition of the state, so their number doesn't grow with the data."""
    _feed(spark, work, ROWS)
    spark.createDataFrame([("1", '{"id":1}', T0)], "doc_key string, body string, stored_at timestamp").write.parquet(f"{work}/post_store.parquet")
    monkeypatch.setattr(ingest, "STATE_PARTITIONS", 2, raising=False)
    before, few = spark.conf.get("spark.sql.shuffle.partitions"), 2 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(few + 4))
    try:
        assert getattr(jobs, query)(spark, work, f"{work}/job").count() > 0
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(few + 4)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in pathlib.Path(f"{work}/job/{checkpoint}/state/0").iterdir() if p.name.isdigit()]) == few


def test_stored_posts_are_counted_again_only_when_the_store_has_changed(spark, work, monkeypatch):
    counts, stored_posts = [], jobs.stored_posts
    monkeypatch.setattr(jobs, "stored_posts", lambda *args: counts.append(args) or stored_posts(*args))
    landing, root = f"{work}/landing", f"{work}/ingest"
    stored = jobs.stored_counter(spark, root, spark.createDataFrame([("1",), ("9",)], "doc_key string"))
    for before, (delivery, post, expected) in enumerate([(None, None, 2), (1, 1, 2), (2, 2, 3)]):
        if delivery:
            _land(spark, landing, [(delivery, delivery, post, "a")])
            _run(spark, landing, root)
        assert [stored().first()["stored_posts"] for _ in range(3)] == [expected] * 3
        assert len(counts) == before + 1


@pytest.mark.parametrize("keep, parsed", [(KEYWORDS, False), (ingest.without_keywords(KEYWORDS), True)])
def test_parsed_posts_are_held_only_for_filters_that_may_read_them(spark, work, monkeypatch, keep, parsed):
    frame, held = type(spark.range(1)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *args: held.append(self.columns) or persist(self, *args))
    _land(spark, f"{work}/landing", [(1, 1, 1, "a"), (2, 2, 2, "song")])
    ingest.ingest_batch(read_landing(spark, f"{work}/landing"), 0, IngestPaths(f"{work}/ingest"), keep)
    assert [VARIANT in columns for columns in held] == [parsed] and _store(spark, f"{work}/ingest") == {1: "a"}
