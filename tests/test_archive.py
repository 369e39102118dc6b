"""The typed archive: kinds of members, fields that appear later, replays.  All lines are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from postwright.functions.time import utc_minute
from postwright.sources.landing import write_landing
from postwright.streaming import archive

T0 = dt.datetime(2026, 3, 14, 18, 0, 0)


def land(spark, work, first, lines):
    rows = [(first + i, 1, T0 + dt.timedelta(seconds=first + i), v) for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "delivery_id bigint, run_id bigint, arrived_at timestamp, value string")
    write_landing(df.withColumn("minute", utc_minute("arrived_at")), f"{work}/landing")


def run(spark, work):
    archive.start_archive(spark, f"{work}/landing", f"{work}/archive").awaitTermination()


def column(spark, work, path, kind):
    fields = archive.read_fields(spark, f"{work}/archive")
    rows = archive.read_archive(spark, f"{work}/archive").select("delivery_id", archive.archived(fields, path, kind).alias("x")).collect()
    return {r.delivery_id: r.x for r in rows if r.x is not None}


def test_fields_that_appear_later(spark, work, monkeypatch):
    assert archive.read_archive(spark, f"{work}/archive").collect() == []
    land(spark, work, 0, ['{"id": 1, "user": {"id": 7, "Id": "x"}, "n": null}', '{"id": "2", "a b.c": true, "list": [1, {"t": "u"}], "n": null}'])
    run(spark, work)
    before = archive.read_fields(spark, f"{work}/archive")
    land(spark, work, 10, ['{"id": 123456789012345678901, "user": "gone", "n": 1.50}', '{"id": 9007199254740993, "user": {"id": 8, "new": {"deep": 5}}, "n": 2}'])

    written = archive.read_fields
    with monkeypatch.context() as m:  # the batch is written, but the query ends before it is recorded
        real = archive.archive_batch
        m.setattr(archive, "archive_batch", lambda *a: (real(*a), 1 / 0))
        with pytest.raises(Exception, match="division by zero"):
            run(spark, work)
    run(spark, work)
    run(spark, work)
    assert written(spark, f"{work}/archive")[:len(before)] == before

    assert column(spark, work, "id", archive.BIGINT) == {0: 1, 11: 9007199254740993}
    assert column(spark, work, "id", archive.STRING) == {1: "2"}
    assert column(spark, work, "id", archive.INTEGER) == {0: Decimal(1), 10: Decimal("123456789012345678901"), 11: Decimal(9007199254740993)}
    assert column(spark, work, "user.id", archive.BIGINT) == {0: 7, 11: 8}
    assert column(spark, work, "user.Id", archive.STRING) == {0: "x"}
    assert column(spark, work, "user", archive.STRING) == {10: "gone"}
    assert column(spark, work, "user.new.deep", archive.BIGINT) == {11: 5}
    assert column(spark, work, "n", archive.BIGINT) == {11: 2}
    assert {i: x.toPython() for i, x in column(spark, work, "n", archive.OTHER).items()} == {10: Decimal("1.5")}
    assert {i: x.toPython() for i, x in column(spark, work, "list", archive.OTHER).items()} == {1: [1, {"t": "u"}]}
    assert ("a b.c",) in {f.path for f in before}


def test_lines_that_are_no_objects(spark, work):
    land(spark, work, 0, ["{}", "[1]", "x", '{"a": {}}'])
    run(spark, work)
    assert archive.read_archive(spark, f"{work}/archive").count() == 4
    assert {i: x.toPython() for i, x in column(spark, work, "a", archive.OTHER).items()} == {3: {}}
