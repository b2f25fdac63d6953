"""Streaming jobs over files arriving in several batches, with a restart:
the final results equal the batch results, with nothing counted twice."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from usage_rows import usage_df, usage_row
from tagflow.streaming import usage as SU
from tagflow.jobs.corrections import latest_rows
from tagflow.streaming.changelog import changelog_sink, compacted_sink, read_latest, read_log, run_available


def _landing(spark):
    rows = []
    for i, m in enumerate(["201609", "201610", "201611"]):
        for t in range(6):
            # every tag first seen in the first month: only those rows are new
            rows.append(usage_row(f"T{t}", m, "Car", t + i, 1, t, first_seen="2016-09-03 08:00:00"))
    rows.append(dict(rows[0]))  # a row delivered twice
    df = usage_df(spark, rows)
    folder = tempfile.mkdtemp()
    for i, part in enumerate(df.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.coalesce(1).write.parquet(os.path.join(folder, f"p{i}"))
    landing = tempfile.mkdtemp()
    n = 0
    for i in range(3):
        for f in sorted(os.listdir(os.path.join(folder, f"p{i}"))):
            if f.endswith(".parquet"):
                os.rename(os.path.join(folder, f"p{i}", f), os.path.join(landing, f"b{n}_tag_month_usage.parquet"))
                n += 1
    return df, landing


def _stream(spark, landing):
    schema = spark.read.parquet(landing).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)


def test_monthly_totals_survive_restart(spark):
    df, landing = _landing(spark)
    run = tempfile.mkdtemp()
    ckpt, table = f"{run}/ck", f"{run}/result"
    # First run, then a second run on the same checkpoint: the second finds
    # nothing new and must not change the totals.
    for _ in range(2):
        run_available(SU.monthly_totals(_stream(spark, landing)), ckpt, sink=changelog_sink(table))
    got = {r["Month"]: (r["Rows"], r["Txns"]) for r in read_latest(spark, table, ["Month"]).collect()}
    exp = {r["Month"]: (r["Rows"], r["Txns"]) for r in SU.monthly_totals(df).collect()}
    assert got == exp


def test_duplicate_filter_and_ingest(spark):
    df, landing = _landing(spark)
    run = tempfile.mkdtemp()
    run_available(SU.distinct_rows(_stream(spark, landing)), f"{run}/ck", path=f"{run}/rows")
    run_available(SU.distinct_rows(_stream(spark, landing)), f"{run}/ck", path=f"{run}/rows")
    assert spark.read.parquet(f"{run}/rows").count() == df.distinct().count()
    run_available(SU.stamp_rows(_stream(spark, landing)), f"{run}/ck2", path=f"{run}/panel", partition_by=["Month"])
    assert spark.read.parquet(f"{run}/panel").count() == df.count()


def test_new_tag_counts_match_batch(spark):
    df, landing = _landing(spark)
    run = tempfile.mkdtemp()
    run_available(SU.tag_month_flags(_stream(spark, landing)), f"{run}/ck", sink=changelog_sink(f"{run}/t"))
    flags = read_latest(spark, f"{run}/t", ["Month", "Tag_ID"])
    got = {r["Month"]: (r["New_Tags"], r["Active_Tags"]) for r in SU.new_tag_counts(flags).collect()}
    exp = {r["Month"]: (r["New_Tags"], r["Active_Tags"]) for r in SU.new_tag_counts(SU.tag_month_flags(df)).collect()}
    assert got == exp
    assert sum(v[0] for v in got.values()) == 6
    assert F is not None


def test_log_of_corrections_is_summed_up(spark, tmp_path):
    """A later batch may bring an older correction, and a batch may be replayed."""
    log, schema = str(tmp_path), "restatement_id long, Tag_ID string, Month string, Vehicle_Type string, Txn_Count long, Txn_Cost decimal(18,2), Peak_Txn_Count long, received_at timestamp"
    at = lambda day: dt.datetime(2017, 1, day)
    rows = [(i, f"t{i % 3}", "201609", "Car", i, None, None, at(20 - i)) for i in range(8)]
    assert read_log(spark, log) is None
    add = compacted_sink(log, latest_rows, every=3)
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 5, 6, 7):
        add(spark.createDataFrame(rows[batch_id : batch_id + 1], schema), batch_id)
    assert read_log(spark, log).count() == 5  # a summary of three tags, and two batches
    assert {(r.Tag_ID, r.restatement_id) for r in latest_rows(read_log(spark, log)).collect()} == {("t0", 0), ("t1", 1), ("t2", 2)}
