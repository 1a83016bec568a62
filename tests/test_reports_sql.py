"""Every report job equals its SQL statement run in DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from orderlake.plans import report_sql, reports

from .conftest import data_dir

TABLES = ("batch_orders", "stream_records", "raw_objects", "lake_orders", "stores")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: [(x is None, str(x)) for x in r])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name", report_sql.names())
def test_report_matches_sql(spark, tables, name):
    root, con = tables
    expected = _rows(con.execute(report_sql.statement(name)).fetchall())
    got = _rows(getattr(reports, name)(spark, root).collect())
    assert got == expected


def test_dashboard_order(spark):
    rows = reports.store_performance_report(spark, data_dir("sf0.01")).collect()
    revenues = [r["revenue"] for r in rows]
    non_null = [x for x in revenues if x is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert revenues[len(non_null):] == [None] * (len(revenues) - len(non_null))
