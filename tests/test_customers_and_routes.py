"""Tenure, routes, reconciled tolls, past training rows and usage profiles."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from compare import compare
from tagflow.functions.rows import row_digest
from tagflow.jobs import reconciliation, retention_sql, routes, tenure, training_set, transactions_sql
from tagflow.operators import panel as P
from tagflow.operators.quantiles import exact_quantiles
from tagflow.sources.sinks import new_run_dir
from usage_rows import usage_df, usage_row

CORRECTION = "restatement_id long, Tag_ID string, Month string, Vehicle_Type string, Txn_Count long, Txn_Cost decimal(18,2), Peak_Txn_Count long, reason string, received_at timestamp"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
@pytest.mark.parametrize(
    "job, query",
    [
        (tenure.customer_survival_curves, retention_sql.CUSTOMER_SURVIVAL_CURVES_SQL),
        (routes.plaza_route_times, transactions_sql.PLAZA_ROUTE_TIMES_SQL),
        (reconciliation.toll_revenue_reconciliation, transactions_sql.TOLL_REVENUE_RECONCILIATION_SQL),
    ],
)
def test_against_sql(spark, data_root, job, query, folder):
    folder = os.path.join(data_root, folder)
    ok, message = compare(job(spark, folder), query, folder)
    assert ok, message


def test_survival_by_hand(spark):
    """Of five alike customers one leaves after a month, one after two; one joins late."""
    rows = [("a", "Existing", 1, True), ("b", "Existing", 2, True), ("c", "Existing", 4, False), ("d", "Existing", 4, False), ("e", "Existing", 1, False)]
    rows += [("f", "Brand New", 3, True)]
    customers = spark.createDataFrame(rows, "Tag_ID string, Customer_Kind string, Tenure int, lost boolean").withColumn("First_Usage_Bin", F.lit("2: Low"))
    found = tenure.survival_curves(customers).orderBy("Customer_Kind", "Tenure").collect()
    assert [(r.Customer_Kind, r.Tenure, r.At_Risk, r.Lost) for r in found] == [
        *[("Brand New", 1, 1, 0), ("Brand New", 2, 1, 0), ("Brand New", 3, 1, 1)],
        *[("Existing", 1, 5, 1), ("Existing", 2, 3, 1), ("Existing", 3, 2, 0), ("Existing", 4, 2, 0)],
    ]
    assert [r.Survival for r in found] == pytest.approx([1, 1, 0, 4 / 5, 8 / 15, 8 / 15, 8 / 15])


def test_exact_quantiles(spark):
    rng = random.Random(5)
    groups = {"one": [7], "ties": [3] * 10 + [4] * 10, "wide": [rng.randint(-(10**12), 10**12) for _ in range(997)], "ten": list(range(10))}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v long")
    percents = {"low": 1, "half": 50, "most": 90, "all": 100}
    for width in (1, 60, 10**11):
        found = {r.k: r for r in exact_quantiles(rows, ["k"], "v", percents, width).collect()}
        for k, values in groups.items():
            expected = [sorted(values)[max(1, -(-len(values) * p // 100)) - 1] for p in percents.values()]
            assert [found[k][name] for name in percents] == expected, (k, width)


def test_rows_with_nulls_in_other_places_differ(spark):
    rows = spark.createDataFrame([(1, None, "x"), (None, 1, "x"), (1, None, "x"), (None, None, None), (1, 1, "")], "a long, b long, c string")
    assert rows.select(row_digest(rows.columns).alias("d")).distinct().count() == 4


def test_training_rows_know_nothing_later(spark):
    """Month 201612 is predicted from what had arrived by 15 December."""
    months = ("201609", "201610", "201611", "201612")
    rows = [usage_row("A", m, "Car", 10, 1, 20) for m in months] + [usage_row("B", m, "Car", 4, 1, 8) for m in months[:3]]
    on_time, late = dt.datetime(2016, 12, 16), dt.datetime(2016, 12, 16, 0, 0, 1)
    rows += [usage_row("C", "201611", "Car", 5, 0, 10, received_at=on_time), usage_row("D", "201611", "Car", 5, 0, 10, received_at=late)]
    corrections = [
        (1, "A", "201610", "Car", 40, None, None, None, dt.datetime(2016, 12, 1)),
        (2, "A", "201610", "Car", 90, None, None, None, late),
        (3, "A", "201612", "Car", 0, None, None, None, dt.datetime(2017, 3, 1)),
    ]
    table = f"{new_run_dir(spark, 'training')}/rows"
    found = training_set.write_training_set(usage_df(spark, rows), spark.createDataFrame(corrections, CORRECTION), table).collect()
    last = {r.Tag_ID: r for r in found if r.As_Of_Month == "201612"}
    assert {t: (r.Total_Txn, r.Months_Showed_Up, r.Retained) for t, r in last.items()} == {"A": (60, 3, "NO"), "B": (12, 3, "NO"), "C": (5, 1, "NO")}
    # Labels are those known by now: D turned up in November, if late.
    november = {r.Tag_ID: (r.Total_Txn, r.Retained) for r in found if r.As_Of_Month == "201611"}
    assert november == {"A": (20, "YES"), "B": (8, "YES")}
    assert last["A"].Txn_Growth_Slope != -999 and last["C"].Txn_Growth_Slope == -999
    assert training_set.scores_due("201612") == dt.datetime(2017, 1, 16, tzinfo=dt.timezone.utc)


def test_only_corrected_rows_are_set_apart(spark):
    """Rows that come twice stay two, and rows without a tag or class match no correction."""
    rows = [usage_row("A", m, "Car", 10, 1, 20) for m in ("201609", "201609", "201610")]
    rows += [usage_row(None, "201609", "Car", 1, 0, 2), usage_row("A", "201609", None, 3, 0, 6), usage_row("B", "201609", "Car", None, 0, 2)]
    usage = usage_df(spark, rows)
    fixes = [(i, tag, "201609", "Car", 30 + i, None, None, None, dt.datetime(2016, 10, i)) for i, tag in [(1, "A"), (2, "A"), (3, None), (4, "Z")]]
    corrections = spark.createDataFrame(fixes, CORRECTION)
    settled, named = training_set.split_by_correction(P.stamp_panel(usage, P.month_catalog(usage), keep=("received_at",)), corrections)
    assert [(r.Tag_ID, r.Month, r.Txn_Count) for r in named.collect()] == [("A", "201609", 10)] * 2
    key = ("Tag_ID", "Month", "Vehicle_Type", "Txn_Count")
    assert set(map(tuple, settled.select(*key).collect())) == {("A", "201610", "Car", 10), (None, "201609", "Car", 1), ("A", "201609", None, 3), ("B", "201609", "Car", None)}
    found = training_set.write_training_set(usage, corrections, f"{new_run_dir(spark, 'training')}/rows").collect()
    assert {(r.Tag_ID, r.Vehicle_Type): (r.Total_Txn, r.Months_Showed_Up, r.Retained) for r in found} == {("A", "Car"): (64, 2, "YES"), ("B", "Car"): (0, 1, "NO")}
