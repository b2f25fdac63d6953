"""Training rows for the retention model as each past month would have seen them.

Rows and corrections keep arriving for months. A model trained on features that
include them looks better than it is, since they are missing when scores are due.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.config import DEFAULT_CONFIG, RetentionConfig
from tagflow.jobs.corrections import KEY, apply_corrections
from tagflow.operators import panel as P
from tagflow.operators.summary import SUMMARY_SUMS
from tagflow.plans.retention import RetentionPlan
from tagflow.sources import sinks
from tagflow.sources.tables import read_restatements, read_usage

DAYS_TO_SCORES = 15
# The panel columns that features and labels are made of.
ROW_COLUMNS = (*KEY, *[source for _, source in SUMMARY_SUMS])
COLUMNS = (
    "Tag_ID string, Vehicle_Type string, Months_Showed_Up bigint, Total_Txn bigint, Total_Cost double, Avg_Monthly_Txn_Bin string, "
    "Perc_Peak_Bin string, Txn_Growth_Slope double, Txn_Growth_Bin string, Retained string"
)


def scores_due(month: str, days: int = DAYS_TO_SCORES) -> dt.datetime:
    """The instant some days after the end of a `yyyyMM` month, in UTC."""
    year, number = int(month[:4]), int(month[4:])
    return dt.datetime(year + number // 12, number % 12 + 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=days)


def split_by_correction(panel: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The panel rows that no correction names, and those that one does.

    Each month to predict knows other corrections. Only the second part has to be
    joined with them every time, and it is small."""
    named = corrections.select(*KEY).distinct().withColumn("named", F.lit(1))
    rows = panel.select(*ROW_COLUMNS, "received_at").join(named, KEY, "left").fillna(0, "named")
    rows = sinks.stage(rows, panel.sparkSession, "panel-by-correction", partition_by=["named", "Month"])
    rows = rows.withColumn("Month", F.col("Month").cast("string"))
    return rows.where("named = 0"), rows.where("named = 1")


def write_training_set(
    usage: DataFrame, corrections: DataFrame, table: str, days: int = DAYS_TO_SCORES, config: RetentionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write the training rows of each month but the first to a partition of `table`.

    A month's features come from the rows of earlier months and the corrections that
    had arrived when its scores were due; its labels from all that is known by now."""
    spark = usage.sparkSession
    months = P.month_catalog(usage)
    panel = sinks.stage(P.stamp_panel(usage, months, config, keep=("received_at",)), spark, "received-panel", partition_by=["Month"])
    panel = panel.withColumn("Month", F.col("Month").cast("string"))
    settled, named = split_by_correction(panel, corrections)

    def corrected(rows: Column, by: DataFrame) -> DataFrame:
        """The panel rows that meet a condition, with some corrections applied."""
        return settled.where(rows).select(*ROW_COLUMNS).unionByName(apply_corrections(named.where(rows), by).select(*ROW_COLUMNS))

    for k in range(1, months.n):
        known = F.col("received_at") <= F.lit(scores_due(months.months[k - 1], days))
        seen = corrected(F.col("Month").isin(*months.months[:k]) & known, corrections.where(known))
        customers = RetentionPlan(seen, months.upto(k), config).attribute_base
        active = corrected(F.col("Month") == months.months[k], corrections).where("Tag_ID IS NOT NULL AND Txn_Count > 0")
        came_back = active.select("Tag_ID", F.lit("YES").alias("back")).distinct()
        rows = customers.join(came_back, "Tag_ID", "left").withColumns(
            {"Retained": F.coalesce("back", F.lit("NO")), "Total_Cost": F.col("Total_Cost").cast("double")}
        )
        rows.select(*[c.split()[0] for c in COLUMNS.split(", ")]).write.mode("overwrite").parquet(f"{table}/As_Of_Month={months.months[k]}")
    return spark.read.schema(f"As_Of_Month string, {COLUMNS}").parquet(table)


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and labels of every past month, without later knowledge."""
    table = f"{sinks.new_run_dir(spark, 'training-set')}/rows"
    with sinks.passing_stages(spark):
        rows = write_training_set(read_usage(spark, data_dir), read_restatements(spark, data_dir), table)
    return rows.select("As_Of_Month", *[c for c in rows.columns if c != "As_Of_Month"])
