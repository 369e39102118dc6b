"""Closed minutes while lines keep landing, checks between stages, and unique counts over chosen ranges.  The lines are made up for the tests."""

import datetime as dt
import json
import pathlib

from postwright.sources.landing import write_landing
from postwright.streaming.checks import stage_counts, start_received, stay_unbalanced
from postwright.streaming.ingest import start_ingest
from postwright.streaming.minutes import last_batch, read_closed, read_minutes, reopened_since, start_minutes
from postwright.streaming.uniques import read_summaries, start_unique_summaries, trailing_uniques, unique_between

START = dt.datetime(2026, 1, 1, 23, 50, tzinfo=dt.timezone.utc)


def land(spark, path, part, lines):
    rows = []
    for delivery, run, minute, post in lines:
        at = START + dt.timedelta(minutes=minute)
        rows.append((delivery, run, at, json.dumps({"id": post, "text": "x"}), at.strftime("%Y-%m-%d-%H%M")))
    write_landing(spark.createDataFrame(rows, "delivery_id long, run_id long, arrived_at timestamp, value string, minute string"), path, part)


def test_late_lines_reopen_a_minute(spark, work):
    landing, root = f"{work}/landing", f"{work}/minutes"

    def minutes():
        start_minutes(spark, landing, root, "live").awaitTermination()
        return sorted((r.run_id, r.minute[-4:], r.closed_by, r.lines, r.late_lines, r.recovered_lines) for r in read_minutes(spark, root).collect())

    land(spark, landing, "live-0", [(1, 1, 0, 1), (2, 1, 0, 2), (3, 1, 1, 3), (4, 2, 0, 4)])
    assert minutes() == [(1, "2350", 3, 2, 0, 0), (1, "2351", None, 1, 0, 0), (2, "2350", None, 1, 0, 0)]
    assert sorted(r.delivery_id for r in read_closed(spark, landing, root).collect()) == [1, 2]
    seen = last_batch(spark, root)
    assert reopened_since(spark, root, seen).isEmpty()

    land(spark, landing, "live-1", [(5, 1, 0, 5), (6, 1, 1, 6)])
    land(spark, landing, "other", [(90, 1, 0, 7), (91, 2, 3, 8)])  # recovered lines close nothing
    assert minutes() == [(1, "2350", 3, 4, 1, 1), (1, "2351", None, 2, 0, 0), (2, "2350", None, 1, 0, 0), (2, "2353", None, 1, 0, 1)]
    assert [(r.run_id, r.minute[-4:], r.added_lines) for r in reopened_since(spark, root, seen).collect()] == [(1, "2350", 2)]
    assert sorted(r.delivery_id for r in read_closed(spark, landing, root).collect()) == [1, 2, 5, 90]


def test_nothing_recorded_yet(spark, work):
    assert last_batch(spark, work) == -1 and read_minutes(spark, work).isEmpty() and read_summaries(spark, work).isEmpty()
    assert trailing_uniques(read_summaries(spark, work), {"ten": 10}, "all").isEmpty()


def test_ranges_over_midnight(spark, work):
    landing, root = f"{work}/landing", f"{work}/uniques"
    land(spark, landing, "a", [(i, 1, i // 10, i % 37) for i in range(200)])  # ten lines in each of twenty minutes
    start_unique_summaries(spark, landing, root, []).awaitTermination()
    land(spark, landing, "b", [(500 + i, 1, 3, 1000 + i) for i in range(5)])  # late
    start_unique_summaries(spark, landing, root, []).awaitTermination()
    summaries = read_summaries(spark, root)
    first = int(START.timestamp()) // 60

    def exact(a, b):
        return len({i % 37 for i in range(200) if a <= i // 10 <= b}) + 5 * (a <= 3 <= b)

    assert unique_between(summaries, first + 2, first + 4).first()[0] == exact(2, 4)
    assert unique_between(summaries, first - 9, first - 2).first()[0] == 0
    rows = trailing_uniques(summaries, {"three": 3, "ten": 10}, "all").orderBy("minute").collect()
    assert [(round(r.three), round(r.ten), round(r["all"])) for r in rows] == [(exact(i - 2, i), exact(i - 9, i), exact(0, i)) for i in range(20)]


def test_a_line_that_the_ingest_loses_shows(spark, work):
    landing, root = f"{work}/landing", f"{work}/ingest"
    land(spark, landing, "a", [(1, 1, 0, 1), (2, 1, 0, 2), (3, 1, 1, 3)])
    start_ingest(spark, landing, root, [], trigger=None, outcomes=True).awaitTermination()
    land(spark, landing, "b", [(4, 1, 1, 4)])  # no ingest takes it
    raw = spark.createDataFrame([(i, 1, START + dt.timedelta(minutes=i // 3), "x") for i in (1, 2, 3, 4)],
                                "delivery_id long, run_id long, arrived_at timestamp, value string")
    raw.write.parquet(f"{work}/raw")
    start_received(spark.readStream.schema(raw.schema).parquet(f"{work}/raw"), f"{work}/received").awaitTermination()
    counts = stage_counts(spark, f"{work}/received", landing, root)
    assert sorted((r.minute[-4:], r.received, r.landed, r.kept, r.stored, r.balanced) for r in counts.collect()) == [
        ("2350", 2, 2, 2, 2, True), ("2351", 2, 2, 1, 1, False)]
    assert [r.minute[-4:] for r in stay_unbalanced(counts, counts).collect()] == ["2351"]


def test_stages_are_compared_before_the_first_count_is_written(spark, work):
    """A stream makes the folder of its counts before the first file in it; a check at that moment must not fail."""
    land(spark, f"{work}/landing", "a", [(1, 1, 0, 1), (2, 1, 0, 2)])
    pathlib.Path(f"{work}/received/counts/batch_id=0/_temporary").mkdir(parents=True)
    counts = stage_counts(spark, f"{work}/received", f"{work}/landing", f"{work}/ingest")
    assert [(r.minute[-4:], r.received, r.landed, r.stored, r.balanced) for r in counts.collect()] == [("2350", 0, 2, 0, False)]
