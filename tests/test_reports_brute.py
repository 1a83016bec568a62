"""Report jobs without a SQL statement, checked against plain Python over the
smallest tables and the odd copy (nulls, repeats, broken payloads)."""

import collections
import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from orderlake.operators.quality import ACCEPTED_CITIES
from orderlake.plans import reports

from .conftest import data_dir

SIZES = ["sf0.001", "odd"]
DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")


def table(sf, name):
    return pq.read_table(f"{data_dir(sf)}/{name}.parquet").to_pylist()


def split(text):
    """(record, complete) pieces by brace depth outside strings."""
    out, i, n, stray = [], 0, len(text or ""), None
    while i < n:
        ch = text[i]
        if ch == "{":
            if stray is not None:
                out.append((text[stray:i], False))
                stray = None
            depth, j, in_str, esc, end = 0, i, False, False, None
            while j < n:
                c = text[j]
                if in_str:
                    if esc:
                        esc = False
                    elif c == "\\":
                        esc = True
                    elif c == '"':
                        in_str = False
                elif c == '"':
                    in_str = True
                elif c == "{":
                    depth += 1
                elif c == "}":
                    depth -= 1
                    if depth == 0:
                        end = j + 1
                        break
                j += 1
            if end is None:
                out.append((text[i:], False))
                return out
            out.append((text[i:end], True))
            i = end
        else:
            if stray is None and ch not in " \t\n\r":
                stray = i
            i += 1
    if stray is not None:
        out.append((text[stray:], False))
    return out


def one_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def reason(text):
    v = one_object(text)
    if v is None:
        return "unparseable"
    if any(isinstance(x, (dict, list)) for x in v.values()):
        return "nested"
    oid = v.get("order_id")
    if not isinstance(oid, str) or oid == "":
        return "no_order_id"
    return None


def as_text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    return json.dumps(x)


def number(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x) if math.isfinite(float(x)) else None
    t = str(x).strip(" \t\n\r\f\v")
    if not DECIMAL.match(t):
        return None
    f = float(t)
    return f if math.isfinite(f) else None


def utc_date(ts):
    return ts.astimezone(dt.timezone.utc).date()


@pytest.mark.parametrize("sf", SIZES)
def test_concatenated_json_scan(spark, sf):
    want = collections.Counter()
    for row in table(sf, "raw_objects"):
        for i, (rec, ok) in enumerate(split(row["body"])):
            want[(row["object_key"], i + 1, rec, ok)] += 1
    got = collections.Counter(tuple(r) for r in reports.concatenated_json_scan(spark, data_dir(sf)).collect())
    assert got == want


@pytest.mark.parametrize("sf", SIZES)
def test_error_reason_counts(spark, sf):
    want = collections.Counter()
    for r in table(sf, "stream_records"):
        why = reason(r["data"])
        if why is not None:
            want[(utc_date(r["arrival_ts"]), why)] += 1
    got = {(r["arrival_date"], r["reason"]): r["records"]
           for r in reports.error_reason_counts(spark, data_dir(sf)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("sf", SIZES)
def test_order_event_decode(spark, sf):
    got = {r["sequence_number"]: r for r in reports.order_event_decode(spark, data_dir(sf)).collect()}
    records = table(sf, "stream_records")
    assert len(got) == len(records)
    for r in records:
        v = one_object(r["data"])
        row = got[r["sequence_number"]]
        assert row["decoded"] is (v is not None)
        if v is None:
            assert row["order_id"] is None and row["amount"] is None
            continue
        assert row["order_id"] == as_text(v.get("order_id"))
        assert row["city"] == as_text(v.get("city"))
        want_amount = number(v.get("amount"))
        assert (row["amount"] is None and want_amount is None) or row["amount"] == pytest.approx(want_amount)


@pytest.mark.parametrize("sf", SIZES)
def test_stream_rule_report(spark, sf):
    flat = []
    for r in table(sf, "stream_records"):
        v = one_object(r["data"])
        if v is not None and not any(isinstance(x, (dict, list)) for x in v.values()):
            flat.append(v)
    oid = [as_text(v.get("order_id")) or None for v in flat]
    amounts = [as_text(v.get("amount")) for v in flat]
    cities = [as_text(v.get("city")) for v in flat]
    bad_amount = sum(1 for a in amounts if a is not None and not (number(a) is not None and 0.01 <= number(a) <= 1000))
    want = {
        ("expect_column_values_to_not_be_null", "order_id"): (len(flat), oid.count(None), oid.count(None)),
        ("expect_column_values_to_be_between", "amount"): (len(flat), amounts.count(None), bad_amount),
        ("expect_column_values_to_be_in_set", "city"):
            (len(flat), cities.count(None), sum(1 for c in cities if c is not None and c not in ACCEPTED_CITIES)),
    }
    got = {(r["rule"], r["column_name"]): (r["element_count"], r["missing_count"], r["unexpected_count"])
           for r in reports.stream_rule_report(spark, data_dir(sf)).collect()}
    assert got == want


def event_time(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    base = text[:19]
    frac = re.match(r"^.{19}\.(\d+)", text)
    micros = int((frac.group(1) + "000000")[:6]) if frac else 0
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S").replace(microsecond=micros)
    except ValueError:
        return None
    zone = re.search(r"([+-])(\d{2}):(\d{2})$", text)
    if zone:
        minutes = int(zone.group(2)) * 60 + int(zone.group(3))
        t -= dt.timedelta(minutes=minutes if zone.group(1) == "+" else -minutes)
    return t.replace(tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("sf", SIZES)
def test_late_arrival_report(spark, sf):
    per_day = collections.defaultdict(list)
    for r in table(sf, "stream_records"):
        v = one_object(r["data"])
        t = event_time(v.get("timestamp")) if v is not None else None
        if t is not None:
            per_day[utc_date(r["arrival_ts"])].append((r["arrival_ts"] - t).total_seconds())
    got = {r["arrival_date"]: (r["records"], r["late"], r["max_delay_seconds"])
           for r in reports.late_arrival_report(spark, data_dir(sf)).collect()}
    assert set(got) == set(per_day)
    for day, delays in per_day.items():
        assert got[day][:2] == (len(delays), sum(1 for d in delays if d > 120))
        assert got[day][2] == pytest.approx(max(delays))


@pytest.mark.parametrize("sf", SIZES)
def test_feed_union_and_cleaning_keep_every_row(spark, sf):
    batch = table(sf, "batch_orders")
    good_stream = [r for r in table(sf, "stream_records") if reason(r["data"]) is None]
    union = collections.Counter(r["input_source"] for r in reports.feed_union(spark, data_dir(sf)).collect())
    assert union == collections.Counter({"batch_manual": len(batch), "stream_kinesis": len(good_stream)})
    cleaned = reports.order_cleaning(spark, data_dir(sf)).collect()
    assert len(cleaned) == len(batch)
    assert {r["input_source"] for r in cleaned} == {"batch_manual"}
    assert len({r["processed_at"] for r in cleaned}) == 1
    want_amounts = collections.Counter(number(r["amount"]) for r in batch)
    got_amounts = collections.Counter(r["amount"] for r in cleaned)
    assert got_amounts == want_amounts


ENCODED_FIELDS = ["order_id", "customer_id", "name", "item", "category", "amount", "city", "payment_method",
                  "timestamp", "store_id", "restaurant"]


@pytest.mark.parametrize("sf", SIZES)
def test_order_event_encode_round_trips(spark, sf):
    want = collections.Counter()
    for r in table(sf, "lake_orders"):
        ts = r["timestamp"]
        want[(r["category"], tuple(ts.strftime("%Y-%m-%dT%H:%M:%S.%f") if f == "timestamp" and ts is not None
                                   else r[f] for f in ENCODED_FIELDS))] += 1
    got = collections.Counter()
    for r in reports.order_event_encode(spark, data_dir(sf)).collect():
        value = json.loads(r["value"])
        assert sorted(value) == sorted(ENCODED_FIELDS)
        assert value["amount"] is None or isinstance(value["amount"], (int, float))
        got[(r["key"], tuple(float(value[f]) if f == "amount" and value[f] is not None else value[f]
                             for f in ENCODED_FIELDS))] += 1
    assert got == want
