"""Subtotals of purchase spend, worked by hand on made-up orders."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from procura.operators import rollups


def test_orders_are_counted_once_per_group_at_every_level_without_listing_them(spark, monkeypatch):
    monkeypatch.setattr(rollups, "ITEMS_A_TASK", 2, raising=False)
    jan, feb = dt.date(2025, 1, 31), dt.date(2025, 2, 1)
    # Order B was delivered twice, with another date and vendor.
    heads = [("A", "V1", jan, ""), ("B", "V1", jan, ""), ("B", None, feb, ""), ("C", "V2", None, ""), ("D", "V1", jan, "X")]
    lines = [("A", "G1"), ("A", "G2"), ("A", "G1"), ("B", "G1"), ("B", None), ("C", "G1"), ("D", "G1"), (None, "G1")]
    ekko = spark.createDataFrame(heads, "ebeln string, lifnr string, bedat date, loekz string")
    ekpo = spark.createDataFrame([(e, g, Decimal(1), "") for e, g in lines], "ebeln string, matkl string, netwr decimal(15,2), loekz string")
    items, orders = Counter(), {}
    for order, group in lines:
        for number, vendor, day, deleted in heads:
            if order == number and not deleted:
                key = (day and f"{day:%Y-%m}", group, vendor)
                for level in range(4):
                    at = (level, *key[:3 - level], *[None] * level)
                    items[at] += 1
                    orders.setdefault(at, set()).add(order)
    out = rollups.spend_rollup(ekko, ekpo)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in out.collect()} == {k: (Decimal(n), n, len(orders[k])) for k, n in items.items()}
    assert out.count() == len(items)
    copied = [line for line in out._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert copied and "ebeln" not in copied[0]
