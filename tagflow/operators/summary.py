"""Per-customer history summary and usage/peak bands.

A customer is a (Tag_ID, Vehicle_Type) pair. The summary is one grouped
aggregation; Spark aggregates partially before the shuffle, so a tag with a
huge number of rows (the placeholder tag of unassigned reads) is reduced on
the map side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.config import DEFAULT_CONFIG, RetentionConfig
from tagflow.functions.bins import peak_bin, usage_bin

# Output name and input column of each summed measure, in output order.
SUMMARY_SUMS = (
    ("Total_Txn", "Txn_Count"),
    ("Total_Cost", "Txn_Cost"),
    ("Total_Peak_Txns", "Peak_Txn_Count"),
    ("Total_Workday_Txns", "Workday_Txn_Count"),
    ("Total_Trip_Count", "Trip_Count"),
    ("Total_Trip_Cost", "Trip_Cost"),
    ("Total_Peak_Trips", "Peak_Trip_Count"),
    ("Total_Workday_Trips", "Workday_Trip_Count"),
)

SUMMARY_COLUMNS = (
    "Tag_ID",
    "Vehicle_Type",
    "Total_Txn",
    "Months_Showed_Up",
    "Total_Cost",
    "Total_Peak_Txns",
    "Total_Workday_Txns",
    "Total_Trip_Count",
    "Total_Trip_Cost",
    "Total_Peak_Trips",
    "Total_Workday_Trips",
)


def _zero_sum(col: str):
    # A sum over only nulls is 0, not null.
    s = F.sum(col)
    zero = F.lit(0).cast("decimal(18,2)") if col.endswith("Cost") else F.lit(0).cast("long")
    return F.coalesce(s, zero)


def customer_summary(history: DataFrame) -> DataFrame:
    """Totals and row count per (Tag_ID, Vehicle_Type), keys non-null.

    Costs stay decimal, so the sums do not depend on row order; callers cast
    to double for output. `Months_Showed_Up` counts rows, not distinct months.
    """
    return (
        history.where(F.col("Tag_ID").isNotNull() & F.col("Vehicle_Type").isNotNull())
        .groupBy("Tag_ID", "Vehicle_Type")
        .agg(
            *[_zero_sum(src).alias(name) for name, src in SUMMARY_SUMS],
            F.count(F.lit(1)).alias("Months_Showed_Up"),
        )
        .select(*SUMMARY_COLUMNS)
    )


def with_bands(summary: DataFrame, config: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Average monthly transactions, peak share and their bands."""
    avg = F.try_divide(F.col("Total_Txn").cast("double"), F.col("Months_Showed_Up").cast("double"))
    perc = F.try_divide(F.col("Total_Peak_Txns").cast("double"), F.col("Total_Txn").cast("double"))
    return summary.withColumns({"Avg_Txns": avg, "Perc_Peak": perc}).withColumns(
        {
            "Avg_Monthly_Txn_Bin": usage_bin(F.col("Avg_Txns"), config),
            "Perc_Peak_Bin": peak_bin(F.col("Perc_Peak"), config),
        }
    )


def money(col: str):
    """Decimal money as double for output."""
    return F.col(col).cast("double")
