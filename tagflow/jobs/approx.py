"""Approximate and sampled views of the usage: distinct tags, quantiles,
heavy tags and a customer sample.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) merge partially on the map side, so their cost does not grow
with the size of any one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.jobs.common import retention_plan
from tagflow.operators import panel as P
from tagflow.sources import sinks
from tagflow.sources.tables import read_usage

# Relative error target of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000
# Hash buckets in which heavy tags are looked for.
HEAVY_BUCKETS = 4096


def approx_distinct_tags_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active tags per month and vehicle type."""
    df = P.with_month(read_usage(spark, data_dir))
    return df.groupBy("Month", "Vehicle_Type").agg(
        F.approx_count_distinct("Tag_ID", DISTINCT_RSD).cast("long").alias("Approx_Tags")
    )


def approx_avg_txns_quantiles_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartiles of customers' average monthly transactions per
    vehicle class."""
    banded = retention_plan(spark, data_dir).banded
    q = F.percentile_approx("Avg_Txns", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return banded.groupBy("Vehicle_Type").agg(q.alias("q")).select(
        "Vehicle_Type",
        F.col("q")[0].alias("Q25"),
        F.col("q")[1].alias("Q50"),
        F.col("q")[2].alias("Q75"),
    )


def approx_toll_quantiles_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and estimated median and 90th percentile of history tolls
    per usage band."""
    banded = retention_plan(spark, data_dir).banded
    q = F.percentile_approx(F.col("Total_Cost").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return banded.groupBy("Avg_Monthly_Txn_Bin").agg(
        F.count(F.lit(1)).alias("Customers"), q.alias("q")
    ).select("Avg_Monthly_Txn_Bin", "Customers", F.col("q")[0].alias("P50"), F.col("q")[1].alias("P90"))


def heavy_tags(usage: DataFrame, must_report: float = 0.005, report: float = 0.00375) -> DataFrame:
    """Tags carrying an outsized share of a month's transactions, from rows with
    Month, Tag_ID and Txn_Count.

    Transactions are first summed in hash buckets of tags. A tag with a share of
    `must_report` makes its bucket at least that heavy, so only the tags of such
    buckets, a few in a hundred, are counted one by one. Of these, tags with a
    share of `report` or more are returned."""
    rows = usage.withColumn("bucket", F.pmod(F.xxhash64("Tag_ID"), F.lit(HEAVY_BUCKETS)))
    # Refunded counts must not hide a heavy tag in its bucket.
    positive = F.sum(F.when(F.col("Tag_ID").isNotNull() & (F.col("Txn_Count") > 0), F.col("Txn_Count")))
    buckets = rows.groupBy("Month", "bucket").agg(F.sum("Txn_Count").alias("all"), positive.alias("positive"))
    total = F.sum("all").over(Window.partitionBy("Month"))
    heavy = buckets.withColumn("T", total).where((F.col("T") > 0) & (F.col("positive") >= must_report * F.col("T")))
    # At most HEAVY_BUCKETS rows a month.
    return (
        rows.where(F.col("Tag_ID").isNotNull())
        .join(F.broadcast(heavy.select("Month", "bucket", "T")), ["Month", "bucket"])
        .groupBy("Month", "Tag_ID", "T")
        .agg(F.sum("Txn_Count").alias("Approx_Txns"))
        .where(F.col("Approx_Txns") >= report * F.col("T"))
        .select("Month", "Tag_ID", "Approx_Txns")
    )


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags carrying an outsized share of each month's transactions."""
    return heavy_tags(P.with_month(read_usage(spark, data_dir)))


def sample_tags(panel: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """All panel rows of a Bernoulli(fraction) sample of tags.

    Each tag's draw is a seeded hash of the tag, so it is independent of
    partitioning and the same on every run, and a chosen tag keeps all rows."""
    u = (F.abs(F.xxhash64(F.lit(seed), F.col("Tag_ID"))) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return panel.where(F.col("Tag_ID").isNotNull() & (u < F.lit(fraction)))


def sampled_customer_panel(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of customers with all their rows."""
    return sample_tags(retention_plan(spark, data_dir).panel, fraction, seed)


# Registers of a tag sketch, as a power of two: an error of about 0.8 %.
SKETCH_SIZE = 14


def add_tag_sketches(usage: DataFrame, table: str) -> None:
    """Add a small summary of the tags of each month in `usage` to those stored at
    `table`. Summaries are united when read, so a delivery needs only its own rows,
    and rows that are delivered again change nothing."""
    rows = P.with_month(usage).groupBy("Month").agg(F.hll_sketch_agg("Tag_ID", SKETCH_SIZE).alias("tags"))
    rows.write.mode("append").parquet(table)


def tags_by_month_range(sketches: DataFrame) -> DataFrame:
    """Estimated distinct tags of every range of months, from stored summaries."""
    months = sketches.groupBy("Month").agg(F.hll_union_agg("tags").alias("tags"))
    # Each month goes to the ranges that begin with it or earlier, then the
    # summaries are united along the way: no range reads another's months again.
    begins = months.agg(F.array_sort(F.collect_list("Month"))).first()[0]
    spread = months.select(F.explode(F.filter(F.lit(begins).cast("array<string>"), lambda m: m <= F.col("Month"))).alias("From_Month"), F.col("Month").alias("To_Month"), "tags")
    along = Window.partitionBy("From_Month").orderBy("To_Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spread.select("From_Month", "To_Month", F.hll_sketch_estimate(F.hll_union_agg("tags").over(along)).alias("Approx_Tags"))


def active_tags_by_month_range(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Distinct tags seen over any range of months, from summaries kept at `table`;
    without one, in a folder of this run."""
    table = table or sinks.new_run_dir(spark, "tag-sketches")
    add_tag_sketches(read_usage(spark, data_dir), table)
    return tags_by_month_range(spark.read.parquet(table))
