"""Quality rules, reports and the gate, checked against plain Python counts
over small made-up export rows."""

import pytest
from pyspark.sql import functions as F

from orderlake.operators import quality
from orderlake.functions.text import NULL_TOKENS

ROWS = [
    # file, order_id, amount, city, restaurant, timestamp
    ("a.csv", "1", "12.50", "Chicago", "Brand A", "2024-01-01T10:00:00"),
    ("a.csv", "007", " 7 ", "NY", "Brand A", "2024-01-01 10:00:00"),
    ("a.csv", "1", "12.50", "Chicago", "Brand A", "2024-01-01T10:00:00"),
    ("b.csv", None, "0", "Maimi", "Nope", "01/02/2024"),
    ("b.csv", "NA", "1000.01", "austin", None, "2024-02-30T10:00:00"),
    ("b.csv", "3", "abc", "N/A", "Brand B", "2024"),
    ("b.csv", "4", "0.01", "new york", "Brand B", ""),
    ("b.csv", "5", "1000", "Miami", "Brand B", None),
    ("b.csv", "6", "0.005", " Miami", "Brand A", "2024-01-01T10:00:00Z"),
    ("b.csv", "7", "NaN", None, "Brand A", "2024-01-01T10:00:00.1234567"),
    ("c.csv", "8", "$5", "Seattle", "Brand A", "2024-01-01T10:00:00-05:00"),
    ("c.csv", "9", "1e2", "Seattle", "Brand A", "2024-01-01T10:00:00"),
]
SCHEMA = "file_name string, order_id string, amount string, city string, restaurant string, timestamp string"


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def as_null(v):
    return None if v is None or v in NULL_TOKENS else v


def number(v):
    try:
        if v is None or not v.strip() or any(ch.isalpha() and ch not in "eE" for ch in v) or "," in v:
            return None
        x = float(v)
    except ValueError:
        return None
    return x if x == x and abs(x) != float("inf") else None


def expected_report(rows):
    n = len(rows)
    oid = [as_null(r[1]) for r in rows]
    amt = [as_null(r[2]) for r in rows]
    city = [as_null(r[3]) for r in rows]
    between = [a for a in amt if a is not None and not (number(a) is not None and 0.01 <= number(a) <= 1000)]
    cities = [c for c in city if c is not None and c not in quality.ACCEPTED_CITIES]
    return {
        (quality.NOT_NULL, "order_id"): (n, oid.count(None), oid.count(None)),
        (quality.BETWEEN, "amount"): (n, amt.count(None), len(between)),
        (quality.IN_SET, "city"): (n, city.count(None), len(cities)),
    }


def test_default_report_matches_python(rows):
    got = {(r["rule"], r["column_name"]): (r["element_count"], r["missing_count"], r["unexpected_count"])
           for r in quality.validate(rows).collect()}
    assert got == expected_report(ROWS)


def test_report_per_file(rows):
    got = quality.validate(rows, by=["file_name"]).collect()
    for name in ("a.csv", "b.csv", "c.csv"):
        mine = [r for r in ROWS if r[0] == name]
        per = {(r["rule"], r["column_name"]): (r["element_count"], r["missing_count"], r["unexpected_count"])
               for r in got if r["file_name"] == name}
        assert per == expected_report(mine)
    success = {(r["file_name"], r["rule"]): r["success"] for r in got}
    assert all(success[("a.csv", rule)] for rule in (quality.NOT_NULL, quality.BETWEEN, quality.IN_SET))


def test_documented_suite(spark, rows):
    names = spark.createDataFrame([("Brand A",), ("Brand B",), ("Brand A",), (None,)], "restaurant string")
    got = {r["rule"] + ":" + r["column_name"]: r for r in quality.validate(rows, quality.documented_suite(names)).collect()}
    positive = got[quality.POSITIVE + ":amount"]
    # 0, abc and $5 are not positive numbers; 1000.01 and 0.005 are; NaN reads as missing.
    assert (positive["missing_count"], positive["unexpected_count"]) == (1, 3)
    restaurant = got[quality.IN_SET + ":restaurant"]
    assert (restaurant["missing_count"], restaurant["unexpected_count"]) == (1, 1)
    iso = got[quality.ISO_8601 + ":timestamp"]
    # Good: plain, Z, 7-digit fraction and offset forms.
    assert (iso["missing_count"], iso["unexpected_count"]) == (1, 5)
    assert iso["element_count"] == len(ROWS)


def test_unexpected_values_ranked(rows):
    got = quality.unexpected_values(rows, n=2).collect()
    by_rule = {}
    for r in got:
        by_rule.setdefault(r["rule"], []).append((r["rank"], r["value"], r["unexpected_rows"]))
    assert sorted(by_rule[quality.NOT_NULL]) == [(1, None, 1), (2, "NA", 1)]
    amounts = sorted(by_rule[quality.BETWEEN])
    assert [a[0] for a in amounts] == [1, 2] and all(a[2] == 1 for a in amounts)
    assert amounts[0][1] == "$5"


def test_gate(rows):
    passing = rows.where(F.col("file_name") == "a.csv")
    assert quality.quality_gate(passing) is passing
    with pytest.raises(quality.QualityGateError) as failure:
        quality.quality_gate(rows)
    assert any(not r["success"] for r in failure.value.report)
    decisions = {r["file_name"]: (r["passed"], r["failed_rules"]) for r in quality.gate_decisions(rows).collect()}
    assert decisions["a.csv"] == (True, [])
    assert decisions["b.csv"][0] is False
    assert decisions["c.csv"] == (False, [quality.BETWEEN])


def test_missing_column_is_an_error(rows):
    with pytest.raises(ValueError):
        quality.validate(rows.drop("city"))


def test_known_restaurant_from_list_or_table(spark, rows):
    from_list = quality.validate(rows, [quality.expect_known_restaurant("restaurant", ["Brand A", "Brand B"])])
    table = spark.createDataFrame([("Brand A",), ("Brand B",)], "restaurant string")
    from_table = quality.validate(rows, [quality.expect_known_restaurant("restaurant", table)])
    assert [r["unexpected_count"] for r in from_list.collect()] == [1]
    assert [r["unexpected_count"] for r in from_table.collect()] == [1]
