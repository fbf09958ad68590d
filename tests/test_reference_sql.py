"""Each report against its reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from blockscope.plans import reports
from blockscope.plans.oracle import reference_sql
from blockscope.operators.summary import gold_daily
from blockscope.sources import tables
from helpers import bag

TABLES = ["archive_lines", "object_listing", "measurement_lake", "loaded_files", "index_docs"]
SQL = reference_sql()
APPROX = {"approx_distinct_networks"}


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _report(spark, folder, name):
    if name == "gold_country_app_daily":
        return gold_daily(tables.lake(spark, folder))
    return getattr(reports, name)(spark, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    con = _duck(folder)
    cur = con.execute(SQL[name])
    cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    df = _report(spark, folder, name)
    assert df.columns == cols
    got = df.collect()
    if name in APPROX:
        exp = {(r[0], r[1]): (r[2], r[3]) for r in expected}
        assert len(got) == len(exp)
        for r in got:
            n, exact = exp[(r[0], r[1])]
            assert r[2] == n
            assert abs(r[3] - exact) <= max(1, 0.05 * exact)
        return
    assert bag(got) == bag(expected)
