"""Daily store performance from loads that arrive in steps, against plain sums."""

import uuid
from collections import defaultdict
from datetime import datetime

from orderlake.plans.store_days import update_store_days

#: Made-up orders: (input_source, load_id, timestamp, store_id, amount)
DAYS = [datetime(2024, 1, 1, 23, 59), datetime(2024, 1, 2), None]
FIRST = [(s, load, DAYS[k % 3], ["s1", "s2", None][k % 4 % 3], [1.25, 2.5, None][k % 5 % 3]) for s in "ab" for load in ("x", "y") for k in range(20)]
LATER = [("a", "x-rerun", DAYS[0], "s1", 7.0), ("a", "x-rerun", DAYS[0], "s1", 7.0), ("b", "z", DAYS[1], "s3", None), ("a", "y-rerun-rerun", DAYS[2], None, 1.0)]


def by_hand(rows):
    loads, groups = {r[:2] for r in rows}, defaultdict(list)
    for source, load, at, store, amount in rows:
        if (source, load + "-rerun") not in loads:
            groups[at and at.date(), store].append(amount)
    paid = {k: [a for a in v if a is not None] for k, v in groups.items()}
    return {(*k, len(v), sum(paid[k]) if paid[k] else None, sum(paid[k]) / len(paid[k]) if paid[k] else None) for k, v in groups.items()}


def test_updates_apply_new_loads_only(spark, scratch):
    name = f"days_{uuid.uuid4().hex[:8]}.store_days"
    schema = "input_source string, load_id string, timestamp timestamp_ntz, store_id string, amount double"

    def updated(rows):
        spark.createDataFrame(rows, schema).createOrReplaceTempView("orders_so_far")
        return {tuple(r) for r in update_store_days(spark, "orders_so_far", scratch, name).collect()}

    assert updated([]) == set()
    assert updated(FIRST) == by_hand(FIRST)
    assert updated(FIRST + LATER) == updated(FIRST + LATER) == by_hand(FIRST + LATER)
    # Rows of loads that are summed up are not read again.
    assert updated([(*r[:4], 99.0) for r in FIRST + LATER]) == by_hand(FIRST + LATER)
