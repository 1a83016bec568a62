"""The clean table's writes, catalog registration and refresh, and the gated
batch load, on small made-up rows written to a fresh scratch folder."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from orderlake.schema import BATCH_COLUMNS, CLEAN_TYPES

AT = dt.datetime(2024, 4, 1, 12, 0, 0)


def clean_rows(spark, load_id, n, source="batch_manual"):
    rows = [(f"{load_id}-{i}", "CUST-1", "Ann", "Taco", "Mexican", 10.0 + i, "Miami", "card",
             dt.datetime(2024, 1, 1, 10, i), "ST0001", "Brand", AT, source, load_id) for i in range(n)]
    schema = ", ".join(f"{c} {t}" for c, t in CLEAN_TYPES.items())
    return spark.createDataFrame(rows, schema)


def counts(df):
    return {r["load_id"]: r["n"] for r in df.groupBy("load_id").agg(F.count(F.lit(1)).alias("n")).collect()}


def write_export(folder, name, rows):
    # Made-up export lines; one value holds a comma, a quote and a line break.
    header = ",".join(BATCH_COLUMNS)
    lines = [header]
    for order_id, amount, city in rows:
        values = [order_id, "CUST-1", "Ann", "Taco", "Mexican", amount, city, "card", "2024-01-05T10:00:00",
                  "ST0001", "Brand", "", '"said ""hi"", then\nleft"']
        lines.append(",".join(values))
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_work_dirs_live_under_the_shared_folder(spark):
    from orderlake.session import new_work_dir, shared_root
    root = shared_root(spark)
    first, second = new_work_dir(spark, "drain"), new_work_dir(spark, "drain")
    assert first.startswith(root + "/drain-") and first != second
