"""Where trips enter and leave the road, and how long they take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.config import PLACEHOLDER_TAG
from tagflow.jobs.transactions import ROW_KEY, TRANSACTION_TABLE, with_times, with_trips
from tagflow.operators.quantiles import exact_quantiles
from tagflow.sources.sinks import stage
from tagflow.sources.tables import read_table

ROUTE = ["Month", "Entry_Plaza", "Exit_Plaza", "At_Peak"]
MINUTE = 60_000_000


def trip_ends(transactions: DataFrame, placeholder: str = PLACEHOLDER_TAG) -> DataFrame:
    """One row per trip of a known tag: its route, tag, tolls and duration in
    microseconds. A trip is at peak if its first read is."""
    reads = with_trips(with_times(transactions).where(F.col("Tag_ID") != placeholder))
    so_far = Window.partitionBy(*ROW_KEY).orderBy("read_at", "txn_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    read = F.struct("read_at", "txn_id", "plaza_id", "peak")
    trips = reads.withColumn("trip", F.count_if("starts").over(so_far)).groupBy(*ROW_KEY, "trip").agg(
        F.min(read).alias("first"), F.max(read).alias("last"), F.sum("toll").alias("tolls")
    )
    return trips.select(
        "Month",
        F.col("first.plaza_id").alias("Entry_Plaza"),
        F.col("last.plaza_id").alias("Exit_Plaza"),
        F.col("first.peak").alias("At_Peak"),
        "Tag_ID",
        "tolls",
        (F.unix_micros("last.read_at") - F.unix_micros("first.read_at")).alias("micros"),
    )


def route_times(trips: DataFrame) -> DataFrame:
    """Trips, tags, tolls and exact quantiles of the duration per route."""
    sums = trips.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("Trips"),
        F.count_distinct("Tag_ID").alias("Tags"),
        F.coalesce(F.sum("tolls"), F.lit(0)).cast("decimal(18,2)").alias("Trip_Cost"),
    )
    times = exact_quantiles(trips, ROUTE, "micros", {"Median_Minutes": 50, "P90_Minutes": 90}, MINUTE)
    return sums.join(times, ROUTE).withColumns({c: F.col(c) / MINUTE for c in ("Median_Minutes", "P90_Minutes")})


def plaza_route_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly table of routes, at peak and at other times."""
    return route_times(stage(trip_ends(read_table(spark, data_dir, TRANSACTION_TABLE)), spark, "trips"))
