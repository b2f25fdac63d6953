"""Registered jobs on small tables, with results worked out by hand."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from tagflow.jobs import approx, corrections, retention, streams
from test_golden import golden_rows
from usage_rows import month_file, usage_df, usage_row

PLACEHOLDER = "0000000000000"
LOG_SCHEMA = "file_name string, period_text string, delivery_kind string, delivered_at timestamp, header array<string>, declared_rows long"


def store(df, folder, table="tag_month_usage"):
    df.write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    """Seven customers A to G over five months; the last one is the future month."""
    return store(usage_df(spark, golden_rows()), tmp_path_factory.mktemp("golden"))


def at(text):
    return dt.datetime.fromisoformat(text)


# ------------------------------------------------------ the customer table


def test_segments_and_split(spark, golden):
    sizes = retention.segment_sizes(spark, golden).collect()
    assert [r["Rows"] for r in sizes] == [1] * 7
    assert sum(r["Retained"] for r in sizes) == 4
    assert (sum(r["Train_Rows"] for r in sizes), sum(r["Test_Rows"] for r in sizes)) == (5, 2)

    split = {r["Train_Test_Flag"]: r for r in retention.split_balance(spark, golden).collect()}
    assert (split["TRAIN"]["Rows"], split["TEST"]["Rows"]) == (5, 2)
    assert split["TRAIN"]["Retained"] + split["TEST"]["Retained"] == 4
    assert split["TEST"]["Retention_Rate"] == split["TEST"]["Retained"] / 2


def test_first_rows(spark, golden):
    got = {}
    for r in retention.first_rows_per_customer(spark, golden).collect():
        got.setdefault(r["Tag_ID"], []).append((r["Rank_In_Group"], r["Month"]))
    assert {tag: len(rows) for tag, rows in got.items()} == {"A": 3, "B": 3, "C": 3, "D": 3, "E": 3, "F": 1, "G": 2}
    assert sorted(got["A"]) == [(1, "201609"), (2, "201610"), (3, "201611")]
    assert sorted(got["D"]) == [(1, "201609"), (2, "201611"), (3, "201612")]


def test_detail_lines(spark, golden):
    lines = sorted(retention.detail_sorted_export(spark, golden).collect())
    assert [r["Line_No"] for r in lines] == list(range(1, 22))
    keys = [(r["Tag_ID"], r["Month"]) for r in lines]
    assert keys == sorted(keys)


# ------------------------------------------------------ outputs kept in place


def test_outputs_replace_earlier_ones_when_complete(spark, golden, tmp_path):
    place = str(tmp_path / "outputs")
    assert retention.latest_outputs(spark, place) is None
    expected = {("future", 6, 4), ("recent", 6, 4), ("attributes", 7, 15), ("segments", 7, 6), ("detail", 21, 43)}
    assert set(map(tuple, retention.retention_outputs_run(spark, golden, place).collect())) == expected
    first = retention.latest_outputs(spark, place)
    assert set(map(tuple, retention.retention_outputs_run(spark, golden, place).collect())) == expected
    second = retention.latest_outputs(spark, place)
    assert second > first
    # A run that stopped before its report does not count.
    os.makedirs(f"{place}/99999999999999999999-stopped/future")
    assert retention.latest_outputs(spark, place) == second


RETENTION_BY_MONTH = {"201610": (6, 4, 110.0), "201611": (7, 5, 130.0), "201612": (7, 5, 160.0), "201701": (7, 4, 45.0)}


# ------------------------------------------------------ checks and corrections


def test_correction_impact_and_stream(spark, golden, tmp_path):
    shutil.copytree(f"{golden}/tag_month_usage.parquet", tmp_path / "tag_month_usage.parquet")
    fixes = [
        (1, "A", "201610", "Car", 140, None, None, "recount", at("2017-03-02")),
        (2, "A", "201610", "Car", 999, Decimal(1), None, "older", at("2017-03-01")),
        (3, "G", "201701", "Car", 0, None, None, "refund", at("2017-03-01")),
        (4, "X", "201610", "Car", 7, None, None, "no such row", at("2017-03-01")),
    ]
    schema = "restatement_id long, Tag_ID string, Month string, Vehicle_Type string, Txn_Count long, Txn_Cost decimal(18,2), Peak_Txn_Count long, reason string, received_at timestamp"
    folder = store(spark.createDataFrame(fixes, schema), tmp_path, "usage_restatements").rstrip("/")
    got = {r["Tag_ID"]: r for r in corrections.restatement_impact(spark, folder).collect()}
    assert set(got) == {"A", "G"}
    assert (got["A"]["Total_Txn_Before"], got["A"]["Total_Txn_After"]) == (120, 220)
    assert got["A"]["Total_Cost_Before"] == got["A"]["Total_Cost_After"] == 100.0
    assert (got["G"]["Future_Txns_Before"], got["G"]["Future_Txns_After"]) == (5, 0)

    merged = corrections.restatement_merge(spark, folder)
    streamed = streams.streaming_restatement_upserts(spark, folder, str(tmp_path / "run"))
    assert streamed.exceptAll(merged).count() == merged.exceptAll(streamed).count() == 0
    assert {(r["Tag_ID"], r["Restatement_Id"]) for r in streamed.where("Restated").collect()} == {("A", 1), ("G", 3)}


def test_months_loaded_one_by_one(spark, golden):
    loaded = corrections.month_increment_load(spark, golden)
    panel = retention.monthly_panel_load(spark, golden).select(*loaded.columns)
    assert loaded.count() == len(golden_rows())
    assert loaded.exceptAll(panel).count() == 0


# ------------------------------------------------------ streams


def test_streams_go_on_with_a_later_file(spark, tmp_path):
    limit = at("2016-11-15")  # 45 days after the end of September
    first = [
        usage_row("1", "201609", "Car", 5, 0, 1, received_at=limit),
        usage_row("1", "201610", "Car", 5, 0, 1, received_at=at("2016-11-15 10:00:00")),
        usage_row(PLACEHOLDER, "201609", "Car", None, 0, 1, received_at=limit),
    ]
    later = [
        usage_row("1", "201609", "Car", 7, 0, 1, received_at=limit + dt.timedelta(microseconds=1)),
        usage_row("2", "201610", "Car", 1, 0, 1, received_at=at("2016-11-20")),
        usage_row(PLACEHOLDER, "201609", "Car", 3, 0, 1, received_at=at("2016-11-15 23:59:59")),
        usage_row(None, "201610", "Car", 1, 0, 1, received_at=at("2016-11-20")),
    ]
    log = [(month_file("201609"), "201609", "regular", limit, [], 5), (month_file("201608"), "201608", "regular", limit, [], 3)]
    store(spark.createDataFrame(log, LOG_SCHEMA), tmp_path, "extract_files")
    folder = store(usage_df(spark, first).coalesce(1), tmp_path)
    jobs = {
        "on-time": streams.streaming_on_time_totals,
        "placeholder": streams.streaming_placeholder_monitor,
        "arrivals": streams.streaming_first_arrivals,
        "files": streams.streaming_file_arrivals,
    }

    def results():
        return {name: {tuple(r) for r in job(spark, folder, str(tmp_path / name)).collect()} for name, job in jobs.items()}

    assert results()["on-time"] == {("201609", 2, 0, 5), ("201610", 1, 0, 5)}
    usage_df(spark, later).coalesce(1).write.parquet(str(tmp_path / "later"))
    for part in (tmp_path / "later").glob("part-*"):
        shutil.copy(part, tmp_path / "tag_month_usage.parquet" / f"later-{part.name}")
    got = results()
    assert got["on-time"] == {("201609", 2, 2, 5), ("201610", 3, 0, 7)}
    day, other = dt.date(2016, 11, 15), dt.date(2016, 11, 20)
    assert got["placeholder"] == {("201609", day, 4, 2, 3), ("201610", day, 1, 0, 0), ("201610", other, 2, 0, 0)}
    assert {(tag, month, n) for tag, month, _, n in got["arrivals"]} == {("1", "201609", 3), ("2", "201610", 1), (PLACEHOLDER, "201609", 2)}
    assert {(name, n, declared, gap) for name, n, _, _, declared, gap in got["files"]} == {(month_file("201609"), 4, 5, 1), (month_file("201608"), 0, 3, 3)}


# ------------------------------------------------------ approximate views


def test_quantiles(spark, golden):
    bands = {r["Avg_Monthly_Txn_Bin"][0]: tuple(r)[1:] for r in approx.approx_toll_quantiles_by_band(spark, golden).collect()}
    assert bands["5"] == (2, 100.0, 200.0) and bands["1"] == (1, 0.0, 0.0)
    got = {r["Vehicle_Type"]: tuple(r)[1:] for r in approx.approx_avg_txns_quantiles_by_vehicle(spark, golden).collect()}
    assert got["Car"] == pytest.approx((44 / 3, 25, 30), abs=0.01)
    assert got["Truck"] == (10, 10, 70)


def test_distinct_tags(spark, golden):
    got = {(r["Month"], r["Vehicle_Type"]): r["Approx_Tags"] for r in approx.approx_distinct_tags_per_month(spark, golden).collect()}
    assert got[("201609", "Car")] == 5 and got[("201610", "Truck")] == 1 and got[("201611", None)] == 1


def test_sampled_tags_keep_all_rows(spark, golden):
    panel = retention.monthly_panel_load(spark, golden)
    sample = approx.sampled_customer_panel(spark, golden, fraction=0.5)
    again = approx.sample_tags(panel.repartition(7), 0.5)
    tags = {r["Tag_ID"] for r in sample.collect()}
    assert 0 < len(tags) < 9 and tags == {r["Tag_ID"] for r in again.collect()}
    assert sample.count() == panel.where(panel["Tag_ID"].isin(*tags)).count()


# ------------------------------------------------------ saved tables, scores, headers
