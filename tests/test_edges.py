"""Edge cases of the retention rules: bins, missing values, ranks, dates,
month parsing and the exact split."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from usage_rows import usage_df, usage_row
from tagflow.functions.bins import growth_bin, peak_bin, usage_bin
from tagflow.functions.dates import try_parse_first_seen
from tagflow.functions.periods import month_from_file_name
from tagflow.operators import panel as P
from tagflow.operators.split import test_rows as n_test, train_test_flag
from tagflow.plans.retention import RetentionPlan

MONTHS = ["201609", "201610", "201611", "201612", "201701"]


def _plan(spark, rows):
    usage = usage_df(spark, rows)
    months = P.month_catalog(usage)
    return RetentionPlan(P.stamp_panel(usage, months), months)


def _bins(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_usage_bins_are_right_closed(spark):
    got = _bins(spark, usage_bin, [0.0, 5.0, 5.01, 10000.0, 10001.0])
    assert [g[0] if g else None for g in got] == [None, "1", "2", "6", None]


def test_peak_bins(spark):
    got = _bins(spark, peak_bin, [0.0, 0.99995, 1.0, 1.1])
    assert [g[0] if g else None for g in got] == ["1", "5", "6", None]


def test_growth_bins(spark):
    got = _bins(spark, growth_bin, [-999.0, -0.04, -0.01, 0.01, 0.04])
    assert [g[0] for g in got] == ["1", "1", "2", "3", "4"]


def test_month_from_file_name(spark):
    names = [
        "cust_month_summary_2016-9_o01403.csv",
        "cust_month_summary_2016-10_o00000_late.csv",
        "cust_month_summary_2016-09.csv",
        "cust_month_summary_2016-123_x.csv",
        "summary_2016-09.csv",
    ]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(month_from_file_name(F.col("n"))).collect()]
    assert got == ["201609", "201610", "201609", None, None]


def test_malformed_name_and_single_month_fail(spark):
    bad = usage_df(spark, [usage_row("A", "201609", "Car", 1, 0, 1, source_file="summary.csv")])
    with pytest.raises(ValueError):
        P.month_catalog(bad)
    one = usage_df(spark, [usage_row("A", "201609", "Car", 1, 0, 1)])
    with pytest.raises(ValueError):
        P.month_catalog(one)


def test_first_seen_formats(spark):
    texts = ["2016-07-04 09:05:31", "7/4/2016 9:05", "7/4/2016", " 12/31/2016 23:59 ", "", None, "junk", "2/30/2016"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(try_parse_first_seen(F.col("t")).cast("string")).collect()]
    assert got == [
        "2016-07-04 09:05:31",
        "2016-07-04 09:05:00",
        "2016-07-04 00:00:00",
        "2016-12-31 23:59:00",
        None,
        None,
        None,
        None,
    ]


def test_blank_first_seen_is_existing_and_junk_fails(spark):
    rows = [
        usage_row("A", "201609", "Car", 1, 0, 1, first_seen=""),
        usage_row("A", "201610", "Car", 1, 0, 1),
    ]
    plan = _plan(spark, rows)
    flags = {r["Month"]: r["New_Cust_Flag"] for r in plan.panel.collect()}
    assert flags == {"201609": "Existing", "201610": "Brand New"}
    junk = usage_df(spark, rows + [usage_row("B", "201610", "Car", 1, 0, 1, first_seen="junk")])
    months = P.month_catalog(junk)
    with pytest.raises(Exception, match="First_Seen"):
        P.stamp_panel(junk, months).collect()


def test_all_null_costs_and_zero_counts(spark):
    rows = [usage_row("N", m, "Car", 5, 1, None) for m in MONTHS[:3]]
    rows += [usage_row("Z", m, "Car", 0, 0, 1) for m in MONTHS[:3]]
    rows += [usage_row("Q", m, "Car", 10, 1, 1) for m in MONTHS]
    plan = _plan(spark, rows)
    summ = {r["Tag_ID"]: r for r in plan.banded.collect()}
    assert float(summ["N"]["Total_Cost"]) == 0.0
    assert summ["Z"]["Avg_Monthly_Txn_Bin"] is None and summ["Z"]["Perc_Peak_Bin"] is None
    det = plan.detail.where(F.col("Tag_ID") == "N").collect()
    assert {r["Perc_Rev"] for r in det} == {0.0}
    slopes = {r["Tag_ID"]: r["Txn_Growth_Slope"] for r in plan.trends.collect()}
    assert slopes["Z"] == -999.0


def test_one_null_count_gives_no_trend(spark):
    rows = [usage_row("A", m, "Car", 10 + i, 1, 1) for i, m in enumerate(MONTHS)]
    rows[1]["Txn_Count"] = None
    rows += [usage_row("B", m, "Car", 10, 1, 1) for m in MONTHS]
    plan = _plan(spark, rows)
    slopes = {r["Tag_ID"]: r["Txn_Growth_Slope"] for r in plan.trends.collect()}
    assert slopes["A"] == -999.0 and slopes["B"] != -999.0


def test_three_rows_in_one_month(spark):
    rows = [usage_row("T", "201610", "Car", 5, 1, 1) for _ in range(3)]
    rows += [usage_row("B", m, "Car", 10, 1, 1) for m in MONTHS]
    plan = _plan(spark, rows)
    t = plan.detail.where(F.col("Tag_ID") == "T").collect()
    assert [r["Rank"] for r in t] == [2.0, 2.0, 2.0]
    assert {r["Months_Showed_Up"] for r in t} == {3}
    tr = plan.trends.where(F.col("Tag_ID") == "T").first()
    assert tr["Txn_Growth_Slope"] == -999.0 and tr["Rev_Growth_Slope"] == -999.0


def test_zero_month_total(spark):
    rows = [usage_row("A", m, "Car", 0 if m == "201610" else 10, 1, 1) for m in MONTHS]
    rows += [usage_row("B", m, "Car", 5, 1, 1) for m in ("201609", "201611", "201612", "201701")]
    plan = _plan(spark, rows)
    seas = {r["Month"]: r["Seasonality"] for r in plan.seasonality.collect()}
    assert seas["201610"] == 0.0
    slopes = {r["Tag_ID"]: r["Txn_Growth_Slope"] for r in plan.trends.collect()}
    assert slopes["A"] == -999.0 and slopes["B"] != -999.0


def test_no_future_row(spark):
    rows = [usage_row("A", m, "Car", 10, 1, 1) for m in MONTHS[:-1]]
    rows.append(usage_row("B", MONTHS[-1], "Car", 1, 0, 1))
    r = _plan(spark, rows).attributes.where(F.col("Tag_ID") == "A").first()
    assert (r["Txn_Count_Future"], r["Txn_Cost_Future"], r["Retained"]) == (0, 0.0, "NO")


@pytest.mark.parametrize("n,expected", [(5, 1), (7, 2), (10007, 2002)])
def test_split_size_and_stability(spark, n, expected):
    assert n_test(n) == expected
    df = spark.range(n).select(F.col("id").cast("string").alias("k"))
    flags = []
    for parts in (1, 3, 8):
        out = train_test_flag(df.repartition(parts), ["k"], 0.2, 42, buckets=64)
        got = {r["k"] for r in out.where(F.col("Train_Test_Flag") == "TEST").collect()}
        assert len(got) == expected
        flags.append(got)
    assert flags[0] == flags[1] == flags[2]


def test_null_segments_compare_equal(spark):
    from tagflow.operators.segments import segment_catalog

    rows = [("1", None, 3, "Car", "1"), ("1", None, 3, "Car", "1"), ("2", "x", 2, "Bus", None)]
    df = spark.createDataFrame(
        rows, "Avg_Monthly_Txn_Bin string, Perc_Peak_Bin string, Months_Showed_Up bigint, Vehicle_Type string, Txn_Growth_Bin string"
    )
    got = segment_catalog(df).collect()
    assert len(got) == 2 and sorted(r["Seg_ID"] for r in got) == [0, 1]


def test_missing_column_is_an_analysis_error(spark):
    df = spark.createDataFrame([("a",)], "Tag_ID string")
    with pytest.raises(AnalysisException):
        df.select("Txn_Count").collect()
