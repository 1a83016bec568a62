"""Column expressions on small hand-made rows, odd values included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from orderlake.functions.numbers import parse_amount, revenue
from orderlake.functions.text import null_tokens_to_null, strip_space, title_case_words, utf8_length
from orderlake.functions.times import is_iso_8601, minute_start, parse_event_time, utc_date


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def evaluate(spark, values, expr):
    rows = one_column(spark, values).select("v", expr.alias("out")).collect()
    return {r["v"]: r["out"] for r in rows}


def test_parse_amount(spark):
    got = evaluate(spark, ["12.50", " 7 ", "1e2", "0.005", "-5", ".5", "5.",
                           "abc", "$5", "12,50", "NaN", "Infinity", "1e400", "", None],
                   parse_amount("v"))
    assert got["12.50"] == 12.5
    assert got[" 7 "] == 7.0
    assert got["1e2"] == 100.0
    assert got["0.005"] == 0.005
    assert got["-5"] == -5.0
    assert got[".5"] == 0.5
    assert got["5."] == 5.0
    for bad in ("abc", "$5", "12,50", "NaN", "Infinity", "1e400", "", None):
        assert got[bad] is None, bad


def test_revenue_is_order_independent(spark):
    amounts = [0.1] * 10 + [0.2] * 10 + [None]
    df = spark.createDataFrame([(a,) for a in amounts], "amount double")
    forward = df.agg(revenue("amount")).first()[0]
    backward = df.orderBy(F.desc("amount")).repartition(3).agg(revenue("amount")).first()[0]
    assert forward == backward == pytest.approx(3.0, abs=1e-12)
    assert spark.createDataFrame([(None,)], "amount double").agg(revenue("amount")).first()[0] is None


def test_null_tokens(spark):
    got = evaluate(spark, ["", "NA", "N/A", "null", "None", "NaN", "n/a", "#N/A", "nan", "na", " NA", "Chicago", None],
                   null_tokens_to_null("v"))
    for token in ("", "NA", "N/A", "null", "None", "NaN", "n/a", "#N/A", "nan"):
        assert got[token] is None, token
    assert got["na"] == "na"
    assert got[" NA"] == " NA"
    assert got["Chicago"] == "Chicago"


def test_title_case(spark):
    got = evaluate(spark, ["new york", "NY", "winston-salem", " miami", "SÃO PAULO", None], title_case_words("v"))
    assert got["new york"] == "New York"
    assert got["NY"] == "Ny"
    assert got["winston-salem"] == "Winston-salem"
    assert got[" miami"] == " Miami"
    assert got[None] is None


def test_strip_and_length(spark):
    got = evaluate(spark, ["\t 5 \n", "é"], strip_space("v"))
    assert got["\t 5 \n"] == "5"
    assert evaluate(spark, ["é", ""], utf8_length("v")) == {"é": 2, "": 0}


def test_parse_event_time(spark):
    values = ["2024-02-01T10:00:00", "2024-02-01 10:00:00", "2024-02-01T10:00:00Z",
              "2024-02-01T10:00:00-05:00", "2024-02-01T10:00:00.123456", "2024-02-01T23:30:00+01:30",
              "2024-02-30T10:00:00", "01/02/2024", "2024", "", "2024-02-01T24:00:00", None]
    got = evaluate(spark, values, parse_event_time("v"))
    assert got["2024-02-01T10:00:00"] == dt.datetime(2024, 2, 1, 10)
    assert got["2024-02-01 10:00:00"] == dt.datetime(2024, 2, 1, 10)
    assert got["2024-02-01T10:00:00Z"] == dt.datetime(2024, 2, 1, 10)
    assert got["2024-02-01T10:00:00-05:00"] == dt.datetime(2024, 2, 1, 15)
    assert got["2024-02-01T10:00:00.123456"] == dt.datetime(2024, 2, 1, 10, 0, 0, 123456)
    assert got["2024-02-01T23:30:00+01:30"] == dt.datetime(2024, 2, 1, 22)
    for bad in ("2024-02-30T10:00:00", "01/02/2024", "2024", "", "2024-02-01T24:00:00", None):
        assert got[bad] is None, bad


def test_iso_8601(spark):
    got = evaluate(spark, ["2024-02-01T10:00:00", "2024-02-01T10:00:00.123456789Z", "2024-02-01 10:00:00",
                           "2024-02-30T10:00:00", "2024", "", None], is_iso_8601("v"))
    assert got["2024-02-01T10:00:00"] is True
    assert got["2024-02-01T10:00:00.123456789Z"] is True
    assert got["2024-02-01 10:00:00"] is False
    assert got["2024-02-30T10:00:00"] is False
    assert got["2024"] is False
    assert got[""] is False
    assert got[None] is None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_minute_and_date_ignore_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 23, 59, 59, 999999),)], "t timestamp_ntz")
        row = df.select(minute_start("t").alias("m")).first()
        assert row["m"] == dt.datetime(2024, 3, 31, 23, 59)
        inst = spark.sql("SELECT TIMESTAMP_LTZ '2024-03-31 23:30:00 UTC' AS t")
        assert inst.select(utc_date("t")).first()[0] == dt.date(2024, 3, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_nan_free(spark):
    got = evaluate(spark, ["-0", "0"], parse_amount("v"))
    assert all(not math.isnan(v) for v in got.values())
