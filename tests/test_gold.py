"""The gold build writes the same numbers the report jobs compute directly."""

import uuid

from orderlake.operators import metrics
from orderlake.plans.gold import build_gold
from orderlake.sources.tables import read_table

from .conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is None, str(v)) for v in r])


def test_gold_tables_equal_direct_metrics(spark, scratch):
    clean = read_table(spark, data_dir("sf0.01"), "lake_orders")
    view = f"clean_{uuid.uuid4().hex[:8]}"
    clean.createOrReplaceTempView(view)
    database = f"gold_{uuid.uuid4().hex[:8]}"
    counts = {r["gold_table"]: r["row_count"] for r in build_gold(spark, view, f"{scratch}/gold", database).collect()}
    perf = spark.table(f"{database}.store_performance")
    total = spark.table(f"{database}.total_revenue")
    minutes = spark.table(f"{database}.orders_per_minute")
    assert rows(perf) == rows(metrics.store_performance(clean))
    assert rows(total) == rows(metrics.total_revenue(clean))
    assert rows(minutes) == rows(metrics.orders_per_minute(clean))
    assert counts == {"store_performance": perf.count(), "total_revenue": 1, "orders_per_minute": minutes.count()}
