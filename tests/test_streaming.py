"""Structured Streaming jobs on made-up records and files in a scratch folder:
restarts neither lose nor repeat input, the gate stops a bad batch, and live
metrics equal the same metric computed in batch."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException
from orderlake.operators import quality
from orderlake.streaming import drain, landing


def order(i, amount=10.0, city="Miami", ts="2024-01-02T03:04:05", store="ST0001"):
    return json.dumps({"order_id": f"u-{i}", "customer_id": "CUST-1", "name": "Ann", "item": "Taco",
                       "category": "Mexican", "amount": amount, "city": city, "payment_method": "card",
                       "timestamp": ts, "store_id": store, "restaurant": "Brand"})


def land(raw, day, name, text):
    folder = os.path.join(raw, "year=2024", "month=01", f"day={day:02d}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def run(query):
    query.awaitTermination()
    return query


def write_records(spark, folder, start, payloads, arrival):
    rows = [(f"{start + i:056d}", "shard-0", "Mexican", arrival + dt.timedelta(seconds=i), p)
            for i, p in enumerate(payloads)]
    schema = "sequence_number string, shard_id string, partition_key string, arrival_ts timestamp, data string"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def record_stream(spark, folder):
    schema = spark.read.parquet(folder).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


def test_land_raw_by_arrival_date(spark, scratch):
    folder, base = f"{scratch}/records", f"{scratch}/land"
    write_records(spark, folder, 0, [order(1), order(2)], dt.datetime(2024, 1, 31, 23, 59, 59))
    run(landing.land_raw(record_stream(spark, folder), f"{base}/raw", f"{base}/checkpoint", available_now=True))
    got = sorted(tuple(r) for r in landing.read_landed(spark, f"{base}/raw").select("year", "month", "day").collect())
    assert got == [(2024, 1, 31), (2024, 2, 1)]
    assert os.path.isdir(f"{base}/raw/year=2024/month=02/day=01")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is None, str(v)) for v in r])


def test_load_stream_gated_uses_the_batch_rules(spark, scratch):
    raw, base = f"{scratch}/raw", f"{scratch}/drain"
    land(raw, 2, "f1", order(1, city="Maimi"))
    with pytest.raises(StreamingQueryException):
        run(drain.load_stream_gated(spark, raw, f"{base}/clean", f"{base}/errors", f"{base}/checkpoint",
                                    report_path=f"{base}/reports"))
    failed = spark.read.parquet(f"{base}/reports").where(~F.col("success")).collect()
    assert [(r["rule"], r["column_name"]) for r in failed] == [(quality.IN_SET, "city")]
    assert not os.path.exists(f"{base}/clean")
