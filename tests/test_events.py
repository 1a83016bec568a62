"""Splitting delivered bodies into JSON objects and classifying payloads,
checked against a plain character scanner and Python's json module on
generated bodies. All bodies and payloads are made up for the tests."""

import json
import random
import time

from pyspark.sql import functions as F

from orderlake.operators import events
from orderlake.streaming.drain import classify_records, split_and_clean


def brute_split(text):
    """Character-by-character split: top-level objects by brace depth outside
    strings; other non-space text as incomplete pieces."""
    out, i, n = [], 0, len(text or "")
    stray = None
    while i < n:
        ch = text[i]
        if ch == "{":
            if stray is not None:
                out.append((text[stray:i], False))
                stray = None
            depth, j, in_str, esc = 0, i, False, False
            end = None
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


def order(rng, i):
    o = {"order_id": f"id-{i}", "name": rng.choice(["Ann", "B {x}", 'Quote "q"', "back\\slash", "é"]),
         "amount": rng.choice([12.5, "7.25", None, 0]), "city": rng.choice(["Miami", None, "New York"])}
    if rng.random() < 0.1:
        o["extra"] = {"nested": {"deeper": {"deepest": {"bottom": [1, {"x": "}"}]}}}}
    return json.dumps(o)


def body(rng, k):
    parts = [order(rng, k * 100 + j) for j in range(rng.randint(0, 6))]
    if k % 40 == 0:
        parts.insert(rng.randint(0, len(parts)), '{"deep": ' * 40 + '"}"' + "}" * 40)
    sep = rng.choice(["", "\n", " \n "])
    text = sep.join(parts)
    roll = rng.random()
    if roll < 0.15 and text:
        text = text[: rng.randint(1, len(text) - 1)]
    elif roll < 0.25:
        text = text + "garbage"
    elif roll < 0.3:
        text = "{}" + text
    return text


def test_split_matches_brute_force(spark):
    rng = random.Random(7)
    bodies = [(f"k{k}", body(rng, k)) for k in range(300)] + [("empty", ""), ("null", None), ("space", " \n ")]
    df = spark.createDataFrame(bodies, "object_key string, body string")
    got = {}
    for r in events.split_bodies(df, "body").collect():
        got.setdefault(r["object_key"], []).append((r["ordinal"], r["record"], r["complete"]))
    for key, text in bodies:
        expected = [(i + 1, rec, ok) for i, (rec, ok) in enumerate(brute_split(text))]
        assert sorted(got.get(key, [])) == expected, key


def test_shape_matches_json_module(spark):
    deep = '{"a": ' * 40 + "1" + "}" * 40
    payloads = [deep, deep + deep, deep + " x", deep[:-1], deep + " \n", '{"order_id": "a"}', ' {"a": 1} ', "{}", '{"a": {"b": 1}}', '{"a": [1]}',
                '{"a": {"b": {"c": {"d": {"e": {"f": 1}}}}}}', '{"a": 1} x', '{"a": 1}{"b": 2}',
                '{"a": "}"}', '{"a": 1', "", "null", "[1]", "12", '"text"', '{"a": "\\u0041"}',
                '{"order_id": "x", "amount": "12.5"}', None]
    df = spark.createDataFrame([(p,) for p in payloads], "data string")
    got = {r["data"]: r["s"] for r in df.select("data", events.shape("data").alias("s")).collect()}
    for p in payloads:
        try:
            value = json.loads(p) if p is not None else None
        except ValueError:
            value = None
        if not isinstance(value, dict):
            want = "unparseable"
        elif any(isinstance(v, (dict, list)) for v in value.values()):
            want = "nested"
        else:
            want = "flat"
        assert got[p] == want, p


def test_error_reasons(spark):
    payloads = {
        '{"order_id": "a", "amount": 1}': None,
        '{"order_id": "", "amount": 1}': events.NO_ORDER_ID,
        '{"order_id": 5}': events.NO_ORDER_ID,
        '{"amount": 1}': events.NO_ORDER_ID,
        '{"order": {"order_id": "a"}}': events.NESTED,
        '{"order_id": "a"': events.UNPARSEABLE,
        "": events.UNPARSEABLE,
    }
    df = spark.createDataFrame([(p,) for p in payloads], "data string")
    good, bad = events.route_errors(df)
    reasons = {r["data"]: r["reason"] for r in bad.collect()}
    assert {r["data"] for r in good.collect()} == {p for p, why in payloads.items() if why is None}
    assert reasons == {p: why for p, why in payloads.items() if why is not None}


def test_members_are_text_as_sent(spark):
    many = "{" + ", ".join(f'"extra{k}": {k}' for k in range(20_000)) + ', "amount": 12.50, "item": 7}'
    sent = {many: ("12.50", "7", None), '{"name": {"x": [1.5, {"y": "}"}]}, "amount": 10.0, "item": 1e2}': ("10.0", "1e2", '{"x":[1.5,{"y":"}"}]}'),
            '{"amo\\u0075nt": -0.50, "item": "3.10 \\"4\\": 5", "name": null}': ("-0.50", '3.10 "4": 5', None),
            ' {"name":true,"item":"","amount":1E-2}': ("1E-2", "", "true")}
    df = spark.createDataFrame([(data,) for data in sent], "data string")
    for r in events.order_members(df, "data", ("data",)).collect():
        assert (r["amount"], r["item"], r["name"]) == sent[r["data"]]


def test_cut_off_file_takes_no_longer(spark):
    text = "".join(order(random.Random(3), k) for k in range(8000))
    def seconds(body):
        df = spark.createDataFrame([("k", body)], "object_key string, body string")
        start = time.perf_counter()
        assert events.split_bodies(df, "body").count() == 8000
        return time.perf_counter() - start
    seconds(text)
    assert seconds(text[:-5]) < 5 * seconds(text) + 2


def test_decode_and_encode_round_trip(spark):
    rows = [("u-1", "CUST-1", "Ann", "Taco", "Mexican", 12.5, "Miami", "card", None, "ST0001", "Brand"),
            ("u-2", None, 'Quote "q" {x}', "Pho", "Asian", None, None, None, None, None, None)]
    cols = "order_id string, customer_id string, name string, item string, category string, amount double, " \
           "city string, payment_method string, timestamp timestamp_ntz, store_id string, restaurant string"
    df = spark.createDataFrame(rows, cols)
    encoded = events.encode_events(df, "category")
    assert sorted(r["key"] for r in encoded.collect()) == ["Asian", "Mexican"]
    decoded = events.decode_events(encoded, "value")
    back = {r["order_id"]: r for r in decoded.collect()}
    assert back["u-1"]["amount"] == 12.5 and back["u-1"]["decoded"]
    assert back["u-2"]["name"] == 'Quote "q" {x}'
    assert back["u-2"]["amount"] is None and back["u-2"]["city"] is None


def test_split_and_clean_keeps_every_piece(spark):
    text = ('{"order_id": "a", "amount": "7.5", "city": "new york", "timestamp": "2024-01-02T03:04:05"}'
            '{"order_id": "b", "amount": 1, "city": null}\n{"nested": {"x": 1}}{"order_id": "c", "am')
    df = spark.createDataFrame([("f1", text)], "object_key string, body string")
    orders, bad = split_and_clean(df)
    got = {r["order_id"]: r for r in orders.collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["city"] == "New York" and got["a"]["amount"] == 7.5
    assert got["a"]["input_source"] == "stream_kinesis"
    assert sorted((r["ordinal"], r["reason"]) for r in bad.collect()) == [(3, "nested"), (4, "unparseable")]
    pieces = classify_records(events.split_bodies(df, "body"))
    assert pieces.count() == 4
    assert pieces.where(F.col("complete")).count() == 3
