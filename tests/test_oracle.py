"""Feed-quality queries against their reference SQL, run by DuckDB over the same tables."""

import duckdb
import pandas as pd
import pytest
from conftest import data_folder

from postwright.plans import feed_quality as fq

CASES = {
    "duplicate_deliveries": (fq.duplicate_deliveries, fq.DUPLICATE_DELIVERIES_SQL),
    "feed_run_validation": (fq.feed_run_validation, fq.FEED_RUN_VALIDATION_SQL),
    "out_of_order_arrivals": (lambda s, f: fq.out_of_order_arrivals(s, f, block_size=64), fq.OUT_OF_ORDER_ARRIVALS_SQL),
}


def _norm(v):
    if isinstance(v, pd.Timestamp) or (hasattr(v, "isoformat") and not isinstance(v, str)):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(records):
    return sorted(tuple(sorted((k, _norm(v)) for k, v in r.items())) for r in records)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    query, sql = CASES[name]
    f = data_folder(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("post_feed", "collector_runs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{f}/{t}.parquet')")
    exp = con.execute(sql).df().to_dict("records")
    got = [r.asDict() for r in query(spark, f).collect()]
    assert _rows(got) == _rows(exp)
