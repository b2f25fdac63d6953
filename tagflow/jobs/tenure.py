"""How long customers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.functions.bins import usage_bin
from tagflow.operators.panel import MonthCatalog
from tagflow.sources.panel_store import staged_panel

START = ["Customer_Kind", "First_Usage_Bin"]


def tenures(panel: DataFrame, months: MonthCatalog) -> DataFrame:
    """One row per tag that was ever active: how it started, the months from its first
    active one to its last, and whether it is lost, that is, idle in the newest month."""
    by_month = panel.where(F.col("Tag_ID").isNotNull()).groupBy("Tag_ID", "Month_Idx").agg(
        F.sum("Txn_Count").alias("txns"), F.bool_or(F.col("New_Cust_Flag") == "Brand New").alias("new")
    )
    tags = by_month.where("txns > 0").groupBy("Tag_ID").agg(F.min(F.struct("Month_Idx", "txns", "new")).alias("first"), F.max("Month_Idx").alias("last"))
    return tags.select(
        "Tag_ID",
        F.when(F.col("first.new"), "Brand New").otherwise("Existing").alias("Customer_Kind"),
        usage_bin(F.col("first.txns")).alias("First_Usage_Bin"),
        (F.col("last") - F.col("first.Month_Idx") + 1).alias("Tenure"),
        (F.col("last") < months.n - 1).alias("lost"),
    )


def survival_curves(customers: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share that stays longer than each tenure, for
    customers who started alike. Those still active count as long as they were seen."""
    ended = customers.groupBy(*START, "Tenure").agg(F.count(F.lit(1)).alias("ended"), F.count_if("lost").alias("lost"))
    # A few rows per group from here on, one for each month.
    longest = ended.groupBy(*START).agg(F.max("Tenure").alias("longest"))
    every = longest.select(*START, F.explode(F.sequence(F.lit(1), "longest")).alias("Tenure"), F.lit(0).alias("ended"), F.lit(0).alias("lost"))
    full = ended.unionByName(every).groupBy(*START, "Tenure").agg(F.sum("ended").alias("ended"), F.sum("lost").alias("Lost"))
    order = Window.partitionBy(*START).orderBy("Tenure")
    at_risk = F.sum("ended").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stay = F.product(1 - F.col("Lost") / F.col("At_Risk")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return full.withColumn("At_Risk", at_risk).select(*START, "Tenure", "At_Risk", "Lost", stay.alias("Survival"))


def customer_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still on the road after each number of months."""
    return survival_curves(tenures(*staged_panel(spark, data_dir)))
