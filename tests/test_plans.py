"""Plan shape and property tests: rule suites scan their input once, no report
plan evaluates Python, and splitting and event round trips hold on generated
text (made up for the tests)."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.functions.json import ORDER_FIELDS
from orderlake.operators import events
from orderlake.plans import reports

from .conftest import data_dir
from .test_events import brute_split

REPORTS = [name for name in dir(reports)
           if not name.startswith("_") and callable(getattr(reports, name))
           and getattr(getattr(reports, name), "__module__", "") == reports.__name__]


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_in_report_plans(spark, name):
    plan = executed_plan(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["default_rule_report", "batch_validation_report", "quality_gate",
                                  "unexpected_value_listing"])
def test_rule_suite_scans_once(spark, name):
    plan = executed_plan(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1


def test_scans_read_only_needed_columns(spark):
    plan = executed_plan(reports.store_performance(spark, data_dir("sf0.001")))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "store_id" in schema and "amount" in schema and "notes" not in schema and "city" not in schema


PIECES = st.lists(st.sampled_from(['{', '}', '"', '\\', 'a', ' ', '\n', ':', ',', '1', '{"k": "v"}', '"}"']),
                  max_size=30).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PIECES, min_size=1, max_size=20))
def test_split_on_generated_text(spark, bodies):
    df = spark.createDataFrame([(f"k{i}", b) for i, b in enumerate(bodies)], "object_key string, body string")
    got = {}
    for r in events.split_bodies(df, "body").collect():
        got.setdefault(r["object_key"], []).append((r["ordinal"], r["record"], r["complete"]))
    for i, body in enumerate(bodies):
        want = [(j + 1, rec, ok) for j, (rec, ok) in enumerate(brute_split(body))]
        assert sorted(got.get(f"k{i}", [])) == want, body


TEXT = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT, st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False))),
                min_size=1, max_size=10))
def test_encode_decode_round_trip(spark, orders):
    schema = ", ".join(f"{f} {'double' if f == 'amount' else 'string'}" for f in ORDER_FIELDS if f != "timestamp")
    rows = [tuple(name if f == "name" else city if f == "city" else amount if f == "amount" else f"id-{i}"
                  if f == "order_id" else None for f in ORDER_FIELDS if f != "timestamp")
            for i, (name, city, amount) in enumerate(orders)]
    df = spark.createDataFrame(rows, schema)
    encoded = events.encode_events(df, "category", fields=[f for f in ORDER_FIELDS if f != "timestamp"])
    back = {r["order_id"]: r for r in events.decode_events(encoded, "value").collect()}
    for i, (name, city, amount) in enumerate(orders):
        r = back[f"id-{i}"]
        assert r["decoded"] and r["name"] == name and r["city"] == city
        assert (r["amount"] is None) == (amount is None)
        if amount is not None:
            assert r["amount"] == pytest.approx(amount)
    assert all(json.loads(r["value"]) is not None for r in encoded.collect())
