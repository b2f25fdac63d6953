"""Jobs over single toll transactions: the monthly usage extract built from
them, unassigned reads shared out over vehicle classes, and a check of the
extracts' peak shares. All times are UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.config import PLACEHOLDER_TAG, USAGE_COLUMNS
from tagflow.functions.bins import peak_bin
from tagflow.functions.dates import utc_time, year_month
from tagflow.jobs.common import retention_plan, write_and_read_parquet
from tagflow.operators.replacements import with_charged_tag
from tagflow.sources import sinks
from tagflow.sources.tables import read_table

TRANSACTION_TABLE = "toll_transactions"
PEAK_HOURS = (6, 7, 8, 15, 16, 17)
TRIP_GAP_MINUTES = 30
ROW_KEY = ("Tag_ID", "Vehicle_Type", "Month")


def with_times(transactions: DataFrame) -> DataFrame:
    """Add `Month` (yyyyMM text), `Hour`, `peak` and `workday` of each read."""
    timed = transactions.withColumn("read_utc", utc_time(F.col("read_at")))
    return timed.withColumns(
        {
            "Month": year_month(F.col("read_utc")),
            "Hour": F.hour("read_utc"),
            "peak": F.hour("read_utc").isin(*PEAK_HOURS),
            "workday": F.weekday("read_utc") < 5,
        }
    )


def with_trips(reads: DataFrame, gap_minutes: int = TRIP_GAP_MINUTES) -> DataFrame:
    """Add `starts` (whether a read starts a trip) and `trip_peak` and
    `trip_workday`, those of the first read of its trip."""
    key = Window.partitionBy(*ROW_KEY).orderBy("read_at", "txn_id")
    so_far = key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pause = F.unix_micros("read_at") - F.lag(F.unix_micros("read_at")).over(key)
    started = reads.withColumn("starts", F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)))
    return started.withColumns(
        {f"trip_{c}": F.last(F.when(F.col("starts"), F.col(c)), ignorenulls=True).over(so_far) for c in ("peak", "workday")}
    )


def _tolls(when: Column) -> Column:
    total = F.sum(F.when(when, F.col("toll")))
    return F.coalesce(total, F.lit(0)).cast("decimal(18,2)")


def _extract_rows(reads: DataFrame) -> DataFrame:
    every, starts = F.lit(True), F.col("starts")
    measures = {
        "Txn": (every, every),
        "Workday_Txn": (F.col("workday"), F.col("workday")),
        "Peak_Txn": (F.col("peak"), F.col("peak")),
        "Trip": (starts, every),
        "Workday_Trip": (starts & F.col("trip_workday"), F.col("trip_workday")),
        "Peak_Trip": (starts & F.col("trip_peak"), F.col("trip_peak")),
    }
    return reads.groupBy(*ROW_KEY).agg(
        F.min("read_utc").alias("first_read"),
        F.max("read_utc").cast("string").alias("Last_Seen"),
        *[F.count_if(counted).alias(f"{name}_Count") for name, (counted, _) in measures.items()],
        *[_tolls(paid).alias(f"{name}_Cost") for name, (_, paid) in measures.items()],
    )


def usage_extract(transactions: DataFrame, placeholder: str = PLACEHOLDER_TAG) -> DataFrame:
    """One usage row per tag, vehicle class and month.

    Reads without a known tag are trips of their own, so the placeholder tag,
    which can hold most reads, is summed without being sorted by time."""
    reads = with_times(transactions)
    known = F.coalesce(F.col("Tag_ID") != placeholder, F.lit(False))
    single = reads.where(~known).withColumns(
        {"starts": F.lit(True), "trip_peak": F.col("peak"), "trip_workday": F.col("workday")}
    )
    rows = _extract_rows(with_trips(reads.where(known))).unionByName(_extract_rows(single))
    # Few rows per tag are left here: one for each month and vehicle class.
    first = F.min("first_read").over(Window.partitionBy("Tag_ID"))
    return rows.withColumn("First_Seen", first.cast("string")).select("Month", *USAGE_COLUMNS)


def usage_extract_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly usage extracts from toll transactions. Each month is
    written as text under an extract's name, ready to be loaded into the panel;
    returns the rows of all months."""
    extract = usage_extract(read_table(spark, data_dir, TRANSACTION_TABLE))
    # By month, so that each month's text reads its own rows only.
    rows = write_and_read_parquet(spark, extract, sinks.new_run_dir(spark, "usage-extract"), partition_by=["Month"])
    folder = sinks.new_run_dir(spark, "extracts")
    for (month,) in rows.select("Month").distinct().orderBy("Month").collect():
        extract = rows.where(F.col("Month") == month).select(*USAGE_COLUMNS)
        sinks.write_csv(extract, f"{folder}/cust_month_summary_{month[:4]}-{month[4:]}_transactions.csv")
    return rows


def share_out_unassigned(transactions: DataFrame, placeholder: str = PLACEHOLDER_TAG) -> DataFrame:
    """Unassigned reads of each plaza, month and hour, shared out over the
    vehicle classes in proportion to their known reads there.

    Reads are summed per class first, so the window sees a handful of rows for
    each plaza and hour."""
    unassigned = F.col("Tag_ID") == placeholder
    cell = ("Month", "plaza_id", "Hour")
    sums = (
        with_times(transactions)
        .where(unassigned | (F.col("Tag_ID").isNotNull() & F.col("Vehicle_Type").isNotNull()))
        .withColumn("Vehicle_Type", F.when(~unassigned, F.col("Vehicle_Type")))
        .groupBy(*cell, "Vehicle_Type")
        .agg(F.count(F.lit(1)).alias("reads"), F.coalesce(F.sum("toll"), F.lit(0)).cast("double").alias("tolls"))
    )
    here = Window.partitionBy(*cell)
    is_known = F.col("Vehicle_Type").isNotNull()

    def total(col: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(col)).otherwise(0)).over(here)

    totals = sums.withColumns(
        {"known": total("reads", is_known), "open": total("reads", ~is_known), "open_tolls": total("tolls", ~is_known)}
    )
    part = F.when(is_known, F.col("reads") / F.col("known")).otherwise(1.0)
    return totals.where(is_known | (F.col("known") == 0)).select(
        *cell,
        "Vehicle_Type",
        F.when(is_known, F.col("reads")).otherwise(0).alias("Known_Txns"),
        (part * F.col("open")).alias("Attributed_Txns"),
        (part * F.col("open_tolls")).alias("Attributed_Tolls"),
        (F.col("open") / (F.col("open") + F.col("known"))).alias("Placeholder_Share"),
    )


def placeholder_tag_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much usage of each vehicle class the placeholder tag hides."""
    return share_out_unassigned(read_table(spark, data_dir, TRANSACTION_TABLE))


def compare_peak_bands(history: DataFrame, transactions: DataFrame, months: tuple) -> DataFrame:
    """Peak band of each tag with transactions in `months`, by its extract rows
    and by the time of day of its transactions."""
    extract = history.where(F.col("Tag_ID").isNotNull()).groupBy("Tag_ID").agg(
        F.sum("Txn_Count").alias("txns"), F.sum("Peak_Txn_Count").alias("peak_txns")
    )
    reads = (
        with_times(transactions)
        .where(F.col("Tag_ID").isNotNull() & F.col("Month").isin(*months))
        .groupBy("Tag_ID")
        .agg(F.count(F.lit(1)).alias("Read_Txns"), F.count_if("peak").alias("Read_Peak_Txns"))
    )
    both = reads.join(extract, "Tag_ID", "left").withColumns(
        {"Extract_Txns": F.coalesce("txns", F.lit(0)), "Extract_Peak_Txns": F.coalesce("peak_txns", F.lit(0))}
    )
    bands = {
        f"{side}_Peak_Bin": peak_bin(F.try_divide(F.col(f"{side}_Peak_Txns").cast("double"), F.col(f"{side}_Txns").cast("double")))
        for side in ("Extract", "Read")
    }
    return both.withColumns(bands).select(
        "Tag_ID",
        "Extract_Txns",
        "Extract_Peak_Txns",
        "Read_Txns",
        "Read_Peak_Txns",
        *bands,
        F.col("Extract_Peak_Bin").eqNullSafe(F.col("Read_Peak_Bin")).alias("Same_Bin"),
    )


def peak_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags whose extracts report another peak band than their transactions."""
    plan = retention_plan(spark, data_dir)
    return compare_peak_bands(plan.history, read_table(spark, data_dir, TRANSACTION_TABLE), plan.months.history)


def toll_statements(transactions: DataFrame, replacements: DataFrame) -> DataFrame:
    """Reads and tolls per charged tag and month; `Moved_Txns` were made on a tag
    that had been replaced. Every read is charged once."""
    charged = with_charged_tag(with_times(transactions).select("Tag_ID", "Month", "read_at", "toll"), replacements)
    return charged.groupBy("Charged_Tag_ID", "Month").agg(
        F.count(F.lit(1)).alias("Txn_Count"),
        _tolls(F.lit(True)).alias("Tolls"),
        F.count_if(F.col("Charged_Tag_ID") != F.col("Tag_ID")).alias("Moved_Txns"),
    )


def monthly_toll_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolls to bill per month, charged to the tag that was valid at each read."""
    return toll_statements(read_table(spark, data_dir, TRANSACTION_TABLE), read_table(spark, data_dir, "tag_replacements"))
