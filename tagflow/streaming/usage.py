"""Streaming transformations of arriving extract rows and corrections.

Each function takes a streaming (or batch) DataFrame of raw extract rows
and returns the transformed stream; the same code runs on a batch table,
which is how the results are checked against the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.config import PANEL_COLUMNS, PLACEHOLDER_TAG
from tagflow.functions.dates import new_customer_flag, parse_first_seen, utc_date, year_month
from tagflow.functions.periods import month_start
from tagflow.operators import panel as P
from tagflow.sources.tables import table_path

STREAM_PANEL_COLUMNS = tuple(c for c in PANEL_COLUMNS if c != "Month_Idx")


def read_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of `table` in `folder`, stored as one file or as
    a folder of files; files that land there later are picked up. The schema is
    taken from the files present."""
    path = table_path(folder, table)
    r = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern the path may be a single file, which a plain one may not.
    return r.parquet(path.removesuffix("parquet") + "{parquet}")


def stamp_rows(rows: DataFrame) -> DataFrame:
    """Panel columns of arriving rows, without Month_Idx (which needs every
    month); bad file names and dates fail the stream."""
    df = P.with_month(rows).withColumn("First_Seen", parse_first_seen(F.col("First_Seen")))
    df = df.withColumn("First_Seen_Month", year_month(F.col("First_Seen")))
    df = df.withColumn("New_Cust_Flag", new_customer_flag(F.col("Month"), F.col("First_Seen_Month")))
    return df.select(*STREAM_PANEL_COLUMNS)


def monthly_totals(rows: DataFrame) -> DataFrame:
    """Running rows, transactions, tolls and last receipt per month."""
    return P.with_month(rows).groupBy("Month").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.coalesce(F.sum("Txn_Count"), F.lit(0)).cast("long").alias("Txns"),
        F.coalesce(F.sum("Txn_Cost").cast("double"), F.lit(0.0)).alias("Tolls"),
        F.max("received_at").alias("Last_Received"),
    )


def tag_month_flags(rows: DataFrame) -> DataFrame:
    """Per (Month, Tag_ID): whether any row of the tag is brand new."""
    stamped = stamp_rows(rows)
    return stamped.groupBy("Month", "Tag_ID").agg(
        F.max((F.col("New_Cust_Flag") == "Brand New").cast("int")).alias("is_new")
    )


def new_tag_counts(flags: DataFrame) -> DataFrame:
    """New and active tags per month from per (Month, Tag_ID) flags."""
    return flags.groupBy("Month").agg(
        F.count_if(F.col("Tag_ID").isNotNull() & (F.col("is_new") == 1)).alias("New_Tags"),
        F.count("Tag_ID").alias("Active_Tags"),
    )


def placeholder_monitor(rows: DataFrame, placeholder: str = PLACEHOLDER_TAG) -> DataFrame:
    """Per usage month and UTC day of receipt: rows, placeholder rows and
    placeholder transactions."""
    hot = F.col("Tag_ID") == F.lit(placeholder)
    return (
        P.with_month(rows)
        .withColumn("Received_Date", utc_date(F.col("received_at")))
        .groupBy("Month", "Received_Date")
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            F.count_if(hot).alias("Placeholder_Rows"),
            F.coalesce(F.sum(F.when(hot, F.col("Txn_Count"))), F.lit(0)).cast("long").alias("Placeholder_Txns"),
        )
    )


def file_arrivals(rows: DataFrame) -> DataFrame:
    """Per source file: rows so far, first and last receipt."""
    return rows.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("Rows_Received"),
        F.min("received_at").alias("First_Received"),
        F.max("received_at").alias("Last_Received"),
    )


def with_log(arrivals: DataFrame, log: DataFrame) -> DataFrame:
    """Arrivals per delivered file, including files that sent nothing."""
    df = log.select("file_name", F.col("declared_rows").alias("Declared_Rows")).join(arrivals, "file_name", "left")
    rows = F.coalesce(F.col("Rows_Received"), F.lit(0)).cast("long")
    return df.select(
        "file_name",
        rows.alias("Rows_Received"),
        "First_Received",
        "Last_Received",
        "Declared_Rows",
        (F.col("Declared_Rows") - rows).alias("Shortfall"),
    )


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Per tag: the earliest month reported, when that month was first
    received, and all rows so far."""
    first = F.min(F.struct("Month", "received_at"))
    return (
        P.with_month(rows)
        .where(F.col("Tag_ID").isNotNull())
        .groupBy("Tag_ID")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("Rows"))
        .select(
            "Tag_ID",
            F.col("f.Month").alias("First_Month"),
            F.col("f.received_at").alias("First_Received"),
            "Rows",
        )
    )


def on_time_totals(rows: DataFrame, grace_days: int = 45) -> DataFrame:
    """Per month: rows received within `grace_days` of month end (and their
    transactions) and rows received later, counted as late only."""
    df = P.with_month(rows)
    close = F.unix_date(F.date_add(F.add_months(month_start(F.col("Month")), 1), grace_days)).cast("long") * 86_400_000_000
    on_time = F.unix_micros(F.col("received_at")) <= close
    return df.groupBy("Month").agg(
        F.count_if(on_time).alias("On_Time_Rows"),
        F.count_if(~on_time).alias("Late_Rows"),
        F.coalesce(F.sum(F.when(on_time, F.col("Txn_Count"))), F.lit(0)).cast("long").alias("On_Time_Txns"),
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Rows with exact repeats removed, across batches (state keyed by the
    whole row)."""
    return rows.dropDuplicates()
