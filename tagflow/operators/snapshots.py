"""Customers as of every past month, from one pass over the panel.

Each month in turn takes the role of the future month, with the months before it
as the history. A customer's history sums only grow from month to month, so they
are running totals; what holds after one of their months holds until their next.
The growth trend is a least-squares slope, which follows from running totals as
well: a month's ranks do not change when later months are added, and its
seasonality changes by a factor that cancels in a tag's shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.config import DEFAULT_CONFIG, SEGMENT_COLUMNS, RetentionConfig
from tagflow.functions.bins import growth_bin
from tagflow.operators.panel import MonthCatalog
from tagflow.operators.summary import with_bands
from tagflow.sources.sinks import stage


def _as_of(states: DataFrame, keys: list[str], last: int) -> DataFrame:
    """Each state for every month `k` up to `until`, the last for which nothing newer is known."""
    following = F.lead("Month_Idx").over(Window.partitionBy(*keys).orderBy("Month_Idx"))
    held = states.withColumn("until", F.coalesce(following, F.lit(last))).where(F.col("Month_Idx") < last)
    return held.withColumn("k", F.explode(F.sequence(F.col("Month_Idx") + 1, F.col("until")))).drop("Month_Idx")


def customers_by_month(panel: DataFrame, months: MonthCatalog, config: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per month index `k` from 1 and customer with history before it: the segment,
    `rows` (rows of their tag in month k, at least one) and `retained_rows` (those
    with transactions)."""
    txns = F.coalesce("Txn_Count", F.lit(0))
    cells = panel.groupBy("Tag_ID", "Vehicle_Type", "Month_Idx").agg(
        F.count(F.lit(1)).alias("c"),
        F.count("Txn_Count").alias("known"),
        F.count_if(txns > 0).alias("active"),
        F.sum(txns).alias("txns"),
        F.sum(F.coalesce("Peak_Txn_Count", F.lit(0))).alias("peak"),
    )
    # At most one row per customer and month; everything else starts from these.
    cells = stage(cells, panel.sparkSession, "customer-months")
    # Rows without a tag count towards the month's total too.
    totals = cells.groupBy("Month_Idx").agg(F.sum("txns").alias("month_txns"))
    cells = cells.where("Tag_ID IS NOT NULL")

    def running(value: Column, *keys: str) -> Column:
        return F.sum(value).over(Window.partitionBy(*keys).orderBy("Month_Idx").rowsBetween(Window.unboundedPreceding, Window.currentRow))

    pair = ["Tag_ID", "Vehicle_Type"]
    sums = {"Months_Showed_Up": "c", "Total_Txn": "txns", "Total_Peak_Txns": "peak"}
    pairs = cells.where("Vehicle_Type IS NOT NULL").select(*pair, "Month_Idx", *[running(F.col(c), *pair).alias(name) for name, c in sums.items()])
    pairs = _as_of(pairs, pair, months.n - 1).drop("until")

    # No tag has many rows by now, so its sums and running totals can share one shuffle.
    tags = cells.repartition("Tag_ID").groupBy("Tag_ID", "Month_Idx").agg(*[F.sum(c).cast("double").alias(c) for c in ("c", "known", "active", "txns")])
    tags = tags.join(F.broadcast(totals), "Month_Idx").withColumn("share", F.try_divide("txns", F.col("month_txns").cast("double")))
    # Place of a month's rows on the time axis, for a tag with one vehicle class.
    tags = tags.withColumn("x", running(F.col("c"), "Tag_ID") - F.col("c") / 2)
    c, x, y = F.col("c"), F.col("x"), F.coalesce("share", F.lit(0.0))
    terms = {"n": c, "sy": y, "sx": c * x, "sxx": c * x * x, "sxy": x * y, "months": F.lit(1), "unknown": F.when(F.col("share").isNull(), c).otherwise(c - F.col("known"))}
    # A state holds until the tag's next month, whose rows are the outcome then.
    following = Window.partitionBy("Tag_ID").orderBy("Month_Idx")
    outcome = {"rows": F.lead("c").over(following), "retained_rows": F.lead("active").over(following)}
    totals_so_far = {name: running(v, "Tag_ID") for name, v in terms.items()}
    mean = F.col("sx") / F.col("n")
    has_trend = (F.col("months") > 1) & (F.col("unknown") == 0) & (F.col("sy") != 0)
    trends = tags.select("Tag_ID", "Month_Idx", *[v.alias(name) for name, v in (totals_so_far | outcome).items()]).select(
        "Tag_ID", "Month_Idx", *outcome, "sy", F.when(has_trend, F.col("sxy") - mean * F.col("sy")).alias("rise"), (F.col("sxx") - mean * F.col("sx")).alias("spread")
    )
    trends = _as_of(trends, ["Tag_ID"], months.n - 1)
    trends = trends.withColumns({name: F.when(F.col("k") == F.col("until"), F.col(name)).cast("long") for name in outcome}).drop("until")

    tag_month = Window.partitionBy("Tag_ID", "k")
    eligible = F.count_if(F.col("Months_Showed_Up") >= config.min_trend_months)
    pairs = pairs.withColumns({"classes": F.count(F.lit(1)).over(tag_month), "eligible": eligible.over(tag_month)})
    slope = F.col("rise") / (F.col("classes") * F.col("classes") * F.col("sy") * F.col("spread"))
    fitted = F.when((F.col("eligible") > 0) & F.col("rise").isNotNull(), slope).otherwise(config.missing_slope)
    customers = with_bands(pairs.join(trends, ["Tag_ID", "k"]).withColumn("slope", fitted), config)
    return customers.withColumn("Txn_Growth_Bin", growth_bin(F.col("slope"), config)).select(
        "k", "Tag_ID", *SEGMENT_COLUMNS, F.coalesce("rows", F.lit(1)).alias("rows"), F.coalesce("retained_rows", F.lit(0)).alias("retained_rows")
    )
