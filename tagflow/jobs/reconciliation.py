"""Tolls that the monthly extracts report against the single reads behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.rows import row_digest
from tagflow.jobs.corrections import KEY, latest_corrections
from tagflow.jobs.transactions import TRANSACTION_TABLE, with_times
from tagflow.operators.panel import with_month
from tagflow.sources.tables import read_restatements, read_table, read_usage

PARTS = ("Delivered_Tolls", "Repeated_Tolls", "Correction_Tolls", "Read_Tolls")


def reported_tolls(usage: DataFrame, corrections: DataFrame) -> DataFrame:
    """Tolls per tag, month and vehicle class: as delivered, the part that comes from
    rows delivered again, and the change that corrections make to the other rows."""
    rows = with_month(usage).where(F.col("Tag_ID").isNotNull())
    once = rows.groupBy(*KEY, row_digest(usage.columns).alias("row")).agg(F.count(F.lit(1)).alias("n"), F.first("Txn_Cost").alias("cost"))
    sums = once.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("cost") * F.col("n")).alias("Delivered_Tolls"),
        F.sum(F.col("cost") * (F.col("n") - 1)).alias("Repeated_Tolls"),
        F.coalesce(F.sum("cost"), F.lit(0)).alias("single"),
    )
    # A correction sets the toll of every row with its key.
    corrected = sums.join(latest_corrections(corrections).select(*KEY, "new_Txn_Cost"), KEY, "left")
    change = F.col("new_Txn_Cost") * F.col("rows") - F.col("single")
    return corrected.select(*KEY, "Delivered_Tolls", "Repeated_Tolls", change.alias("Correction_Tolls"))


def reconcile_tolls(usage: DataFrame, corrections: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per month and tag that has reads: the reported tolls, those of the reads, and
    the gap between the two once repeats and corrections are accounted for."""
    read = with_times(transactions).where(F.col("Tag_ID").isNotNull()).groupBy("Tag_ID", "Month").agg(F.sum("toll").alias("Read_Tolls"))
    both = reported_tolls(usage, corrections).drop("Vehicle_Type").unionByName(read, allowMissingColumns=True)
    sums = both.groupBy("Tag_ID", "Month").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)").alias(c) for c in PARTS])
    delivered, repeated, correction, reads = map(F.col, PARTS)
    gap = (reads - (delivered - repeated + correction)).cast("decimal(18,2)")
    return sums.join(read.select("Tag_ID").distinct(), "Tag_ID", "left_semi").withColumn("Gap", gap)


def toll_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue lost or billed twice, per tag and month."""
    return reconcile_tolls(read_usage(spark, data_dir), read_restatements(spark, data_dir), read_table(spark, data_dir, TRANSACTION_TABLE))
