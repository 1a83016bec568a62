"""Order metrics and load audits on small made-up clean rows."""

import datetime as dt

from orderlake.operators import metrics
from orderlake.schema import CLEAN_TYPES

AT = dt.datetime(2024, 4, 1, 12)
SCHEMA = ", ".join(f"{c} {t}" for c, t in CLEAN_TYPES.items())


def row(order_id, load_id, amount=10.0, source="batch_manual", at=AT):
    return (order_id, "CUST-1", "Ann", "Taco", "Mexican", amount, "Miami", "card",
            dt.datetime(2024, 1, 1, 10), "ST0001", "Brand", at, source, load_id)


def test_deduplicate_loads(spark):
    later = AT + dt.timedelta(hours=1)
    rows = [
        row("a", "batch-1"), row("b", "batch-1"), row("b", "batch-1"),          # repeat inside a load
        row("a", "batch-1-rerun", at=later), row("b", "batch-1-rerun", at=later),  # rerun of a present load
        row("c", "batch-2-rerun", at=later),                                      # rerun whose load is absent
        row("a", "batch-3"),                                                      # same order in another load
        row("s", "stream-1-rerun", source="stream_kinesis"),                      # the stream has no stream-1
        row("s", "batch-1", amount=None), row("s", "batch-1", amount=None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["order_id"], r["load_id"], r["amount"]) for r in metrics.deduplicate_loads(df).collect())
    assert got == sorted([("a", "batch-1", 10.0), ("b", "batch-1", 10.0), ("c", "batch-2-rerun", 10.0),
                          ("a", "batch-3", 10.0), ("s", "stream-1-rerun", 10.0), ("s", "batch-1", None)])


def test_load_duplicates(spark):
    rows = [row("a", "batch-1"), row("a", "batch-1"), row("b", "batch-1"), row("a", "batch-1-rerun")]
    got = {r["load_id"]: (r["row_count"], r["distinct_rows"], r["duplicate_rows"], r["rerun_of"])
           for r in metrics.load_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"batch-1": (3, 2, 1, None), "batch-1-rerun": (1, 1, 0, "batch-1")}


def test_totals_match_direct_metrics(spark):
    rows = [row(str(i), "batch-1", amount=0.1 * i) for i in range(20)] + [row("n", "batch-1", amount=None)]
    df = spark.createDataFrame(rows, SCHEMA)
    totals = metrics.store_totals(df)
    assert metrics.total_from_totals(totals).collect() == metrics.total_revenue(df).collect()
    assert metrics.performance_from_totals(totals).collect() == metrics.store_performance(df).collect()
