"""Customers as of every month against the plan of each month by itself."""
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from tagflow.operators import panel as P
from tagflow.operators.snapshots import customers_by_month
from usage_rows import usage_df, usage_row


def by_hand(spark):
    """A tag that changes class, one with unknown counts, one that pauses, a month
    without transactions, refunds and rows without a tag or a class."""
    months = ("201607", "201608", "201609", "201610", "201611", "201612")
    rows = [usage_row("1", m, "Car" if k < 3 else "Truck", 3 + k * k, k, 2) for k, m in enumerate(months) if k != 4]
    rows += [usage_row("2", m, "Car", None if k == 2 else 5, 1, 1) for k, m in enumerate(months) if k != 4]
    rows += [usage_row("3", m, "Bus", 40 - k, None, 1) for k, m in enumerate(months) if k in (0, 1, 3, 5)]
    rows += [usage_row("4", "201611", "Car", 0, 0, 0), usage_row("4", "201612", "Car", 0, 0, 0), usage_row(None, "201608", "Car", 9, 0, 1), usage_row("3", "201609", None, 7, 1, 1)]
    return usage_df(spark, rows + rows[:2])


def test_customers_and_trends_meet_once(spark):
    """The rows per month of all customers are many: one join brings their trend and outcome."""
    usage = by_hand(spark)
    months = P.month_catalog(usage)
    plan = customers_by_month(P.stamp_panel(usage, months), months)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner, ((Tag_ID") + plan.count("Join LeftOuter, ((Tag_ID") == 1, plan
