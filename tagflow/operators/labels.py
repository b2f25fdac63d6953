"""Next-month outcome of each customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.operators.skew import COPIES, spread_left_join


def retention_label(future_count: Column) -> Column:
    """'NO' when the filled future transaction count is at most 0."""
    return F.when(F.coalesce(future_count, F.lit(0)) <= 0, F.lit("NO")).otherwise(F.lit("YES"))


def attach_month(customers: DataFrame, month_rows: DataFrame, suffix: str) -> DataFrame:
    """Left-join a month slice on Tag_ID alone: one output row per matching row
    of that month, one row with zeros when none. Equal rows come as one with
    their number in `copies`; customers may have such a column already. Costs
    come out as double, missing counts and costs as 0."""
    cost, count = f"Txn_Cost_{suffix}", f"Txn_Count_{suffix}"
    filled = {cost: F.coalesce(F.col(cost).cast("double"), F.lit(0.0)), count: F.coalesce(F.col(count), F.lit(0).cast("long"))}
    rows = month_rows.withColumns(filled).groupBy("Tag_ID", cost, count).agg(F.count(F.lit(1)).alias("__n"))
    if COPIES not in customers.columns:
        customers = customers.withColumn(COPIES, F.lit(1).cast("long"))
    joined = spread_left_join(customers, rows, "Tag_ID", right_copies="__n").withColumns(filled)
    return joined.withColumn(COPIES, F.col(COPIES) * F.coalesce("__n", F.lit(1))).drop("__n")


def attach_future(customers: DataFrame, future: DataFrame) -> DataFrame:
    """Future-month outcome and the Retained label."""
    out = attach_month(customers, future, "Future")
    return out.withColumn("Retained", retention_label(F.col("Txn_Count_Future")))


def attach_recent(customers: DataFrame, recent: DataFrame) -> DataFrame:
    """Recent-month transactions and tolls."""
    return attach_month(customers, recent, "Recent")
