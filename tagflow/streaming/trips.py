"""Trips put together from toll reads as they arrive, in any order.

A read is a trip of one. Two trips of a customer that are no more than the allowed
pause apart are one trip, and joining is the same in whatever order it happens. So
each batch is reduced to its trips and added to a log; reading the log joins what
belongs together. A late read extends a trip, or makes one of two, also if they
were long closed, and open trips outlast a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.config import PLACEHOLDER_TAG
from tagflow.functions.dates import utc_time, year_month

TRIP_COLUMNS = ("Trip_ID", "Tag_ID", "Vehicle_Type", "Month", "Started_At", "Ended_At", "Txn_Count", "Trip_Cost")


def single_reads(reads: DataFrame, placeholder: str = PLACEHOLDER_TAG) -> DataFrame:
    """Each read as a trip of its own. Reads without a known tag stay apart: their
    `alone` is their id, which also spreads the placeholder tag over all tasks."""
    unknown = F.col("Tag_ID").isNull() | (F.col("Tag_ID") == placeholder)
    return reads.select(
        F.col("txn_id").alias("Trip_ID"),
        "Tag_ID",
        "Vehicle_Type",
        year_month(utc_time(F.col("read_at"))).alias("Month"),
        F.col("read_at").alias("Started_At"),
        F.col("read_at").alias("Ended_At"),
        F.lit(1).cast("long").alias("Txn_Count"),
        F.coalesce("toll", F.lit(0)).cast("decimal(18,2)").alias("Trip_Cost"),
        F.when(unknown, F.col("txn_id")).alias("alone"),
    )


def join_trips(trips: DataFrame, gap_minutes: int) -> DataFrame:
    """Trips no more than `gap_minutes` apart as one, per tag, vehicle class and
    month."""
    customer = ["Tag_ID", "Vehicle_Type", "Month", "alone"]
    in_order = Window.partitionBy(*customer).orderBy("Started_At", "Trip_ID")
    reached = F.max(F.unix_micros("Ended_At")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros("Started_At") - reached > gap_minutes * 60_000_000, F.lit(True))
    numbered = trips.withColumn("begins", begins.cast("int")).withColumn("trip", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*customer, "trip").agg(
        F.min("Trip_ID").alias("Trip_ID"),
        F.min("Started_At").alias("Started_At"),
        F.max("Ended_At").alias("Ended_At"),
        F.sum("Txn_Count").alias("Txn_Count"),
        F.sum("Trip_Cost").cast("decimal(18,2)").alias("Trip_Cost"),
    ).select(*TRIP_COLUMNS, "alone")


def closed_trips(trips: DataFrame, gap_minutes: int) -> DataFrame:
    """The trips that the latest read seen so far has left behind."""
    latest = trips.agg(F.max(F.unix_micros("Ended_At"))).first()[0] or 0
    return trips.where(F.unix_micros("Ended_At") < latest - gap_minutes * 60_000_000)
