"""Text outputs, dates and streams on rows that are easy to get wrong."""

import shutil

from pyspark.sql import functions as F

from tagflow.functions.dates import try_parse_first_seen
from tagflow.jobs import streams
from tagflow.jobs.common import write_and_read_csv
from tagflow.operators import panel as P
from tagflow.sources.tables import USAGE_TABLE
from usage_rows import usage_df, usage_row


def test_csv_keeps_line_breaks(spark, tmp_path):
    rows = [('a\nb "c", d', 1), ("x\r\ny", 2), ("", 3), (None, 4), (" 007 ", 5)]
    df = spark.createDataFrame(rows, "t string, n int")
    assert sorted(map(tuple, write_and_read_csv(spark, df, str(tmp_path / "out")).collect()), key=lambda r: r[1]) == rows


def test_second_sixty_is_no_time(spark):
    texts = spark.createDataFrame([("2016-07-01 02:30:59",), ("2016-07-01 02:30:60",)], "t string")
    assert [r[0] is None for r in texts.select(try_parse_first_seen(F.col("t"))).collect()] == [False, True]


def test_dates_and_file_names_are_matched_a_few_times_a_row(spark, capsys):
    usage = usage_df(spark, [usage_row("1", "201607", "Car", 1, 0, 1)])
    months = P.MonthCatalog(("201607",), require_history=False)
    P.stamp_panel(usage, months).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract") <= 2 and plan.lower().count("rlike") <= 6


def test_stream_takes_up_new_files(spark, tmp_path):
    table, run = tmp_path / f"{USAGE_TABLE}.parquet", str(tmp_path / "run")
    rows = [usage_row(str(i), m, "Car", i, 0, 1) for i in range(4) for m in ("201607", "201608")]
    totals = lambda: {r.Month: (r.Rows, r.Txns) for r in streams.streaming_monthly_totals(spark, str(tmp_path), run).collect()}
    usage_df(spark, rows[:5]).coalesce(1).write.parquet(str(table))
    assert totals() == {"201607": (3, 3), "201608": (2, 1)}
    usage_df(spark, rows[5:]).coalesce(1).write.parquet(str(tmp_path / "later"))
    for part in (tmp_path / "later").glob("part-*"):
        shutil.copy(part, table / f"later-{part.name}")
    assert totals() == totals() == {"201607": (4, 6), "201608": (4, 6)}
