"""Loads of made-up exports and stream files that once lost or changed values."""

import gzip
import os
import time

import pytest

from orderlake.functions.times import parse_event_time
from orderlake.operators import events, metrics, quality
from orderlake.streaming.drain import drain_backlog, load_stream_gated, read_errors

ROW = {"order_id": "1", "customer_id": "c", "name": "n", "item": "i", "category": "k", "amount": "5.00", "city": "Austin",
       "payment_method": "card", "timestamp": "2024-01-01T10:00:00", "store_id": "ST1", "restaurant": "r", "promo_code": "p", "notes": "x"}


def export(folder, name, row):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as file:
        file.write(",".join(row) + "\n" + ",".join(row.values()) + "\n")


def landed(folder, name, text, days_ago=0):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as file:
        file.write(text)
    when = time.time() - 86400 * days_ago
    os.utime(f"{folder}/{name}", (when, when))


def test_large_amounts_count(spark):
    df = spark.createDataFrame([("a", 1e15), ("a", 2.0), ("b", None)], "store_id string, amount double")
    expected = {"a": 1e15 + 2.0, "b": None}
    assert {r["store_id"]: r["revenue"] for r in metrics.store_performance(df).collect()} == expected
    totals = metrics.store_totals(df)
    assert {r["store_id"]: r["revenue"] for r in metrics.performance_from_totals(totals).collect()} == expected
    assert metrics.total_from_totals(totals).first()["revenue"] == metrics.total_revenue(df).first()["revenue"] == 1e15 + 2.0


def test_numbers_keep_their_text(spark):
    data = '{"name": "a \\"amount\\": 7 {", "order_id": "1", "amount" : 12.50, "store_id": 1e2}'
    row = events.good_orders(spark.createDataFrame([(data,)], "data string")).first()
    assert (row["amount"], row["store_id"], row["name"]) == ("12.50", "1e2", 'a "amount": 7 {')
    assert events.decode_events(spark.createDataFrame([(data,)], "data string")).first()["store_id"] == "1e2"


def test_a_trailing_line_break_is_no_event_time(spark):
    df = spark.createDataFrame([("2024-01-15T10:00:00\n",), ("2024-01-15T10:00:00",)], "t string")
    assert [r[0] is None for r in df.select(parse_event_time("t")).collect()] == [True, False]


def test_old_and_empty_files_are_not_lost(spark, scratch):
    drain = lambda: drain_backlog(spark, f"{scratch}/raw", f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/log").awaitTermination()
    landed(f"{scratch}/raw", "a", '{"order_id": "new"}')
    drain()
    landed(f"{scratch}/raw", "b", '{"order_id": "old"}', days_ago=9)
    landed(f"{scratch}/raw", "c", "\n")
    drain()
    assert {r["order_id"] for r in spark.read.parquet(f"{scratch}/clean").collect()} == {"new", "old"}
    assert [r["reason"] for r in read_errors(spark, f"{scratch}/bad").collect()] == ["unparseable"]


@pytest.mark.parametrize(("city", "amount", "passes"), [("NY", "5", True), ("austin", "5", False), ("Austin", '"abc"', False)])
def test_the_stream_gate_judges_what_was_sent(spark, scratch, city, amount, passes):
    landed(f"{scratch}/raw", "a", f'{{"order_id": "1", "city": "{city}", "amount": {amount}}}')
    query = load_stream_gated(spark, f"{scratch}/raw", f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/log")
    if passes:
        query.awaitTermination()
    else:
        with pytest.raises(Exception, match="quality gate failed"):
            query.awaitTermination()
