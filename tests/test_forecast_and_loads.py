"""Forecasts, heavy tags and month loads on small tables worked by hand."""

import tempfile

import pytest

from tagflow.jobs.approx import heavy_tags
from tagflow.jobs.corrections import load_month, read_panel_table
from usage_rows import usage_df, usage_row


def test_heavy_tags(spark):
    rows = [("201609", f"t{i}", 1) for i in range(990)] + [("201609", "big", 6), ("201609", "big", 4), ("201609", None, 0), ("201610", "idle", 0)]
    out = heavy_tags(spark.createDataFrame(rows, "Month string, Tag_ID string, Txn_Count long")).collect()
    assert [tuple(r) for r in out] == [("201609", "big", 10)]


def test_month_delivered_again_without_rows(spark):
    usage = usage_df(spark, [usage_row("1", m, "Car", 1, 0, 1) for m in ("201609", "201610", "201611")])
    table = f"{tempfile.mkdtemp()}/panel"
    for month in ("201611", "201609", "201610", "201609"):
        load_month(spark, usage, month, table)
    assert read_panel_table(spark, table).count() == 3
    load_month(spark, usage.where("false"), "201609", table)
    assert {(r["Month"], r["Month_Idx"]) for r in read_panel_table(spark, table).collect()} == {("201610", 0), ("201611", 1)}
