"""Streaming jobs: the stored extract rows (or corrections) read as a stream,
run to completion with a checkpoint, and the final result table returned.

Progress and results are kept in `run_dir`: a rerun with the same folder takes
up where the last one stopped. Without one, each call starts anew.
results are written exactly once (see `tagflow.streaming.changelog`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.jobs.corrections import apply_corrections, latest_rows
from tagflow.jobs.transactions import TRANSACTION_TABLE, TRIP_GAP_MINUTES
from tagflow.sources import sinks
from tagflow.sources.panel_store import staged_panel
from tagflow.sources.tables import RESTATEMENT_TABLE, read_extract_log, read_restatements, read_table
from tagflow.streaming import usage as SU
from tagflow.streaming.changelog import changelog_sink, compacted_sink, read_latest, read_log, run_available
from tagflow.streaming.trips import TRIP_COLUMNS, closed_trips, join_trips, single_reads


def _aggregate_stream(spark: SparkSession, data_dir: str, run_dir: str | None, name: str, build, keys: list[str]) -> DataFrame:
    run = run_dir or sinks.new_run_dir(spark, name)
    stream = build(SU.read_stream(spark, data_dir, "tag_month_usage"))
    run_available(stream, f"{run}/checkpoint", sink=changelog_sink(f"{run}/result"))
    return read_latest(spark, f"{run}/result", keys)


def streaming_monthly_totals(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running per-month rows, transactions, tolls and last receipt."""
    out = _aggregate_stream(spark, data_dir, run_dir, "stream-monthly-totals", SU.monthly_totals, ["Month"])
    return out.select("Month", "Rows", "Txns", "Tolls", "Last_Received")


def streaming_new_tag_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Live counts of brand-new and active tags per month."""
    flags = _aggregate_stream(spark, data_dir, run_dir, "stream-new-tags", SU.tag_month_flags, ["Month", "Tag_ID"])
    return SU.new_tag_counts(flags).select("Month", "New_Tags", "Active_Tags")


def streaming_placeholder_monitor(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Placeholder-tag rows per usage month and day of receipt."""
    out = _aggregate_stream(
        spark, data_dir, run_dir, "stream-placeholder", SU.placeholder_monitor, ["Month", "Received_Date"]
    )
    return out.select("Month", "Received_Date", "Rows", "Placeholder_Rows", "Placeholder_Txns")


def streaming_file_arrivals(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rows received so far per delivered file against the declared count."""
    arrivals = _aggregate_stream(spark, data_dir, run_dir, "stream-file-arrivals", SU.file_arrivals, ["file_name"])
    return SU.with_log(arrivals, read_extract_log(spark, data_dir))


def streaming_first_arrivals(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """First month each tag was reported and when that report came in."""
    out = _aggregate_stream(spark, data_dir, run_dir, "stream-first-arrivals", SU.first_arrivals, ["Tag_ID"])
    return out.select("Tag_ID", "First_Month", "First_Received", "Rows")


def streaming_on_time_totals(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per-month totals closed 45 days after month end; later rows are
    counted as late only."""
    out = _aggregate_stream(spark, data_dir, run_dir, "stream-on-time", SU.on_time_totals, ["Month"])
    return out.select("Month", "On_Time_Rows", "Late_Rows", "On_Time_Txns")


def streaming_duplicate_filter(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Arriving rows passed on with exact repeats removed across batches."""
    run = run_dir or sinks.new_run_dir(spark, "stream-dedup")
    stream = SU.distinct_rows(SU.read_stream(spark, data_dir, "tag_month_usage"))
    run_available(stream, f"{run}/checkpoint", path=f"{run}/rows")
    return spark.read.schema(stream.schema).parquet(f"{run}/rows")


def streaming_panel_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Arriving rows appended to a panel table partitioned by Month,
    exactly once."""
    run = run_dir or sinks.new_run_dir(spark, "stream-panel")
    stream = SU.stamp_rows(SU.read_stream(spark, data_dir, "tag_month_usage"))
    run_available(stream, f"{run}/checkpoint", path=f"{run}/panel", partition_by=["Month"])
    out = spark.read.parquet(f"{run}/panel").withColumn("Month", F.col("Month").cast("string"))
    return out.select(*SU.STREAM_PANEL_COLUMNS)


def streaming_restatement_upserts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Corrections read as a stream and upserted into the stored panel.

    Each batch goes to a change log beside the panel, whose rows stay as they are;
    reading the panel applies the latest correction of each key. So a batch costs
    what it holds, not the months it touches."""
    panel, _ = staged_panel(spark, data_dir)
    run = run_dir or sinks.new_run_dir(spark, "stream-restatements")
    stream = SU.read_stream(spark, data_dir, RESTATEMENT_TABLE)
    run_available(stream, f"{run}/checkpoint", sink=compacted_sink(f"{run}/corrections", latest_rows), output_mode="append")
    log = read_log(spark, f"{run}/corrections")
    return apply_corrections(panel, read_restatements(spark, data_dir).limit(0) if log is None else log)


def trip_log_sink(run: str, gap_minutes: int):
    """foreachBatch function that adds a batch's trips to the log of `run`, and
    writes the trips that have closed since to its table."""
    join = lambda trips: join_trips(trips, gap_minutes)
    add = compacted_sink(f"{run}/log", join)

    def write(batch: DataFrame, batch_id: int) -> None:
        add(join(single_reads(batch)), batch_id)
        so_far = join(read_log(batch.sparkSession, f"{run}/log"))
        closed_trips(so_far, gap_minutes).select(*TRIP_COLUMNS).write.parquet(sinks.new_version(f"{run}/closed"))

    return write


def streaming_toll_trips(spark: SparkSession, data_dir: str, run_dir: str | None = None, gap_minutes: int = TRIP_GAP_MINUTES, files_per_batch: int | None = None) -> DataFrame:
    """Toll reads grouped into trips as they stream in. After every batch the trips
    closed by then are written, late reads included; returns all trips once the
    available reads are used up."""
    run = run_dir or sinks.new_run_dir(spark, "stream-trips")
    stream = SU.read_stream(spark, data_dir, TRANSACTION_TABLE, files_per_batch)
    run_available(stream, f"{run}/checkpoint", sink=trip_log_sink(run, gap_minutes), output_mode="append")
    log = read_log(spark, f"{run}/log")
    log = single_reads(read_table(spark, data_dir, TRANSACTION_TABLE).limit(0)) if log is None else log
    return join_trips(log, gap_minutes).select(*TRIP_COLUMNS)
