"""A five-month table small enough to work by hand, reaching every band."""

import pytest
from pyspark.sql import functions as F

from usage_rows import usage_df, usage_row
from tagflow.operators import panel as P
from tagflow.plans.retention import RetentionPlan

MONTHS = ["201609", "201610", "201611", "201612", "201701"]

# Tag, vehicle, then per month Txn_Count/Peak_Txn_Count/Txn_Cost (None: no row).
GOLDEN = [
    ("A", "Car", [(10, 10, 10), (40, 40, 20), (30, 30, 30), (40, 40, 40), (12, 12, 24)]),
    ("B", "Car", [(40, 10, 80), (60, 10, 60), (20, 10, 40), (10, 10, 20), None]),
    ("C", "Car", [(4, 1, 0), (8, 2, 0), (4, 1, 0), (4, 1, 0), (0, 0, 0)]),
    ("D", "Truck", [(9, 5, 20), None, (10, 5, 30), (11, 5, 50), (3, 1, 9)]),
    ("E", "Car", [(12, 9, 30), (22, 16, 30), (10, 8, 30), None, (1, 0, 2)]),
    ("F", "Truck", [None, (70, 0, 140), None, None, None]),
    ("G", "Car", [(25, 20, 50), None, None, (25, 25, 50), (5, 5, 10)]),
    ("H", None, [None, None, (26, 0, 52), (10, 0, 20), None]),
    ("Z", "Car", [None, None, None, None, (7, 0, 14)]),
]

EXPECTED = {
    # tag: months, total txn, total cost, usage bin, peak bin, txn slope, rev slope,
    #      growth bin, future count, recent count, retained
    "A": (4, 120, 100.0, "5", "6", 0.1, 0.1, "5", 12, 40, "YES"),
    "B": (4, 130, 200.0, "5", "3", -0.1, -0.1, "1", 0, 10, "NO"),
    "C": (4, 20, 0.0, "1", "2", 0.0, 0.0, "3", 0, 4, "NO"),
    "D": (3, 30, 100.0, "2", "3", 0.033333, 0.15, "4", 3, 11, "YES"),
    "E": (3, 44, 90.0, "3", "4", -0.030303, 0.0, "2", 1, 0, "YES"),
    "F": (1, 70, 140.0, "6", "1", -999.0, -999.0, "1", 0, 0, "NO"),
    "G": (2, 50, 100.0, "4", "5", -999.0, -999.0, "1", 5, 25, "YES"),
}


def golden_rows():
    rows = []
    for tag, vehicle, cells in GOLDEN:
        first = next(MONTHS[i] for i, c in enumerate(cells) if c)
        first_seen = f"{first[:4]}-{first[4:]}-01 00:00:00"
        for month, cell in zip(MONTHS, cells):
            if cell:
                rows.append(usage_row(tag, month, vehicle, *cell, first_seen=first_seen))
    return rows


@pytest.fixture(scope="module")
def plan(spark):
    usage = usage_df(spark, golden_rows())
    months = P.month_catalog(usage)
    return RetentionPlan(P.stamp_panel(usage, months), months)


def test_counts(plan):
    assert plan.months.months == tuple(MONTHS)
    assert plan.history.count() == 23
    assert plan.detail.count() == 21
    assert plan.future.count() == 6
    assert plan.recent.count() == 6
    assert plan.segments.count() == 7


def test_seasonality(plan):
    got = {r["Month"]: (r["Total_Month_Txn"], r["Seasonality"]) for r in plan.seasonality.collect()}
    assert got == {"201609": (100, 0.2), "201610": (200, 0.4), "201611": (100, 0.2), "201612": (100, 0.2)}


def test_attribute_table(plan):
    att = {r["Tag_ID"]: r for r in plan.attributes.collect()}
    assert set(att) == set(EXPECTED)
    for tag, exp in EXPECTED.items():
        r = att[tag]
        months, txn, cost, ub, pb, slope, _rev, gb, fut, rec, ret = exp
        assert r["Months_Showed_Up"] == months
        assert r["Total_Txn"] == txn
        assert r["Total_Cost"] == pytest.approx(cost)
        assert r["Avg_Monthly_Txn_Bin"][0] == ub
        assert r["Perc_Peak_Bin"][0] == pb
        assert r["Txn_Growth_Slope"] == pytest.approx(slope, abs=1e-6)
        assert r["Txn_Growth_Bin"][0] == gb
        assert r["Txn_Count_Future"] == fut
        assert r["Txn_Count_Recent"] == rec
        assert r["Retained"] == ret


def test_revenue_slopes(plan):
    got = {r["Tag_ID"]: r["Rev_Growth_Slope"] for r in plan.trends.collect()}
    for tag, exp in EXPECTED.items():
        assert got[tag] == pytest.approx(exp[6], abs=1e-6)


def test_adjusted_shares_of_a(plan):
    rows = plan.detail.where(F.col("Tag_ID") == "A").orderBy("Month").collect()
    assert [round(r["Txn_Count_Adj"], 9) for r in rows] == [50, 100, 150, 200]
    assert [round(r["Perc_Txns"], 9) for r in rows] == [0.1, 0.2, 0.3, 0.4]
    assert [r["Rank"] for r in rows] == [1.0, 2.0, 3.0, 4.0]


def test_split_size(plan):
    flags = [r["Train_Test_Flag"] for r in plan.flagged.collect()]
    assert flags.count("TEST") == 2 and flags.count("TRAIN") == 5


def test_null_vehicle_tag_counts_in_month_totals_only(plan):
    assert plan.summary.where(F.col("Tag_ID") == "H").count() == 0
    assert plan.detail.where(F.col("Tag_ID") == "H").count() == 0
    assert plan.recent.where(F.col("Tag_ID") == "H").count() == 1
