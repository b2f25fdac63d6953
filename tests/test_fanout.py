"""A tag that changes vehicle type: its history rows join both summary
rows, which changes ranks, shares and slopes, and its two future rows double
its attribute rows."""

import pytest
from pyspark.sql import functions as F

from usage_rows import usage_df, usage_row
from tagflow.jobs.retention import weighted_attributes
from tagflow.operators import panel as P
from tagflow.operators.skew import expand_evenly
from tagflow.operators.trends import join_in_pieces
from tagflow.plans.retention import RetentionPlan

MONTHS = ["201609", "201610", "201611", "201612", "201701"]
DATA = [
    ("M", "Car", [(10, 0, 10), (20, 0, 20), (30, 0, 30), None, (5, 0, 5)]),
    ("M", "Truck", [None, None, None, (40, 0, 40), (0, 0, 0)]),
    ("P", "Car", [(90, 0, 90), (80, 0, 80), (70, 0, 70), (60, 0, 60), None]),
]


@pytest.fixture(scope="module")
def plan(spark):
    rows = []
    for tag, vehicle, cells in DATA:
        for month, cell in zip(MONTHS, cells):
            if cell:
                rows.append(usage_row(tag, month, vehicle, *cell, first_seen="2016-09-01 00:00:00"))
    usage = usage_df(spark, rows)
    months = P.month_catalog(usage)
    return RetentionPlan(P.stamp_panel(usage, months), months)


def test_ranks_and_shares(plan):
    m = plan.detail.where(F.col("Tag_ID") == "M").collect()
    assert len(m) == 8
    assert sorted(r["Rank"] for r in m) == [1.5, 1.5, 3.5, 3.5, 5.5, 5.5, 7.5, 7.5]
    assert sorted(round(r["Perc_Txns"], 9) for r in m) == [0.05, 0.05, 0.1, 0.1, 0.15, 0.15, 0.2, 0.2]


def test_slopes(plan):
    got = {r["Tag_ID"]: r for r in plan.trends.collect()}
    assert got["M"]["Txn_Growth_Slope"] == pytest.approx(0.025)
    assert got["M"]["Rev_Growth_Slope"] == pytest.approx(0.083333, abs=1e-6)
    assert got["P"]["Txn_Growth_Slope"] == pytest.approx(-0.033333, abs=1e-6)


def test_attribute_rows(plan):
    att = plan.attributes.collect()
    m = [r for r in att if r["Tag_ID"] == "M"]
    assert len(m) == 4
    for v in ("Car", "Truck"):
        assert sorted(r["Retained"] for r in m if r["Vehicle_Type"] == v) == ["NO", "YES"]
    assert {r["Txn_Growth_Bin"] for r in m} == {"4: Slow Growth"}
    p = [r for r in att if r["Tag_ID"] == "P"]
    assert len(p) == 1 and p[0]["Retained"] == "NO"


def test_no_task_joins_all_rows_of_a_large_tag(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 900, "0").otherwise(F.col("id").cast("string")).alias("Tag_ID"), "id")
    info = rows.groupBy("Tag_ID").agg(F.max("id").alias("last"))
    whole = rows.join(info, "Tag_ID")
    dealt = join_in_pieces(rows, info, piece_rows=50)
    assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, whole.collect()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = join_in_pieces(rows, info, piece_rows=50).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(r["count"] for r in tasks) < 600


def test_rows_of_a_large_tag_are_summed_before_they_are_weighted(spark):
    rows = [usage_row("0", m, "Car", i, 0, i, first_seen="2016-09-01 00:00:00") for m in MONTHS for i in range(40)]
    usage = usage_df(spark, rows)
    months = P.month_catalog(usage)
    weighted = weighted_attributes(RetentionPlan(P.stamp_panel(usage, months), months)).collect()
    # 40 future rows with 40 recent rows each, one future row without transactions.
    assert sum(r["w"] for r in weighted) == 1600
    assert sum(r["w"] for r in weighted if r["Retained"] == "NO") == 40
    assert len(weighted) <= 4


def test_copies_of_one_row_are_written_by_several_tasks(spark):
    rows = spark.createDataFrame([("0", 1000), ("1", 1), ("2", 3)], "Tag_ID string, copies bigint")
    out = expand_evenly(rows, task_rows=100)
    assert out.columns == ["Tag_ID"]
    assert {r["Tag_ID"]: r["count"] for r in out.groupBy("Tag_ID").count().collect()} == {"0": 1000, "1": 1, "2": 3}
    assert out.select(F.spark_partition_id()).distinct().count() > 1
