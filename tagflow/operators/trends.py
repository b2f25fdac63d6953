"""Seasonality, active-month rank, shares and growth slopes.

The customer-month detail joins each history row to every summary pair of
its tag, so a tag with two vehicle types has each history row twice. All
per-tag quantities the detail needs — ranks, the adjusted total and both
slopes — depend only on per (tag, month) sums and on the tag's pairs, so they
are computed from a (tag, month) aggregate instead of from the replicated
rows:

* detail rows of a tag in month m: k * c_m, with k pairs and c_m history rows,
  so the average rank of month m is k * (rows before m) + (k * c_m + 1) / 2;
* the sum of adjusted counts over the detail rows is k times that over the
  history rows;
* a least-squares slope is unchanged when every point is repeated the same
  number of times, so the slopes follow from per-month sums.

That keeps the expensive work in partial aggregations, which the hot
placeholder tag cannot skew, and joins the raw rows only once, to a single
row of per-tag results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.config import DEFAULT_CONFIG, RetentionConfig
from tagflow.operators.summary import SUMMARY_COLUMNS

# History rows of one tag that a task joins.
PIECE_ROWS = 50_000


def monthly_totals(history: DataFrame) -> DataFrame:
    """`Total_Month_Txn` per history month, all rows counted."""
    return history.groupBy("Month").agg(
        F.coalesce(F.sum("Txn_Count"), F.lit(0).cast("long")).alias("Total_Month_Txn")
    )


def seasonality_index(totals: DataFrame) -> DataFrame:
    """Each month's share of all history transactions.

    The window spans the month table only, one row per calendar month.
    """
    grand = F.sum("Total_Month_Txn").over(Window.partitionBy())
    return totals.withColumn(
        "Seasonality",
        F.try_divide(F.col("Total_Month_Txn").cast("double"), grand.cast("double")),
    )


def month_seasonality(history: DataFrame) -> DataFrame:
    return seasonality_index(monthly_totals(history))


def _adjusted(seasonality_col: str = "Seasonality"):
    """Txn_Count / Seasonality; null when either is null or the share is 0."""
    return F.try_divide(F.col("Txn_Count").cast("double"), F.col(seasonality_col))


def tag_month_stats(history: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Per (Tag_ID, Month) of history rows with a tag: row count, sum and
    count of seasonally adjusted transactions, and summed tolls."""
    rows = history.where(F.col("Tag_ID").isNotNull()).join(
        F.broadcast(seasonality.select("Month", "Seasonality")), "Month", "left"
    )
    adj = _adjusted()
    return rows.groupBy("Tag_ID", "Month").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(adj).alias("adj_sum"),
        F.count(adj).alias("adj_n"),
        F.sum("Txn_Cost").cast("double").alias("cost_sum"),
    )


def pair_info(summary_banded: DataFrame, config: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per tag: its pairs (as an array, one entry per vehicle type), the pair
    count k, the count k_e of pairs eligible for a trend, and the sum of
    1/Total_Cost over eligible pairs with non-zero tolls."""
    eligible = F.col("Months_Showed_Up") >= config.min_trend_months
    tc = F.col("Total_Cost").cast("double")
    pair = F.struct(
        F.col("Vehicle_Type").alias("Vehicle_Type_y"),
        *[F.col(c) for c in SUMMARY_COLUMNS[2:]],
        "Avg_Txns",
        "Perc_Peak",
        "Avg_Monthly_Txn_Bin",
        "Perc_Peak_Bin",
    )
    return summary_banded.groupBy("Tag_ID").agg(
        F.count(F.lit(1)).alias("k"),
        F.count_if(eligible).alias("k_e"),
        F.coalesce(F.sum(F.when(eligible & (tc != 0), F.lit(1.0) / tc)), F.lit(0.0)).alias("inv_tc"),
        F.collect_list(pair).alias("pairs"),
    )


def tag_month_trends(tm: DataFrame, pairs: DataFrame, config: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (Tag_ID, Month) with detail rows: Rank, plus the tag's
    Total_Txn_Count_Adj, Detail_Rows and both slopes (repeated per month).

    The windows run over the (tag, month) aggregate, at most one row per
    month and tag, so no tag can skew them.
    """
    df = tm.join(pairs.select("Tag_ID", "k", "k_e", "inv_tc"), "Tag_ID", "inner")
    tag = Window.partitionBy("Tag_ID")
    upto = tag.orderBy("Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    k = F.col("k").cast("double")
    c = F.col("c").cast("double")
    df = df.withColumn("Rank", k * (F.sum(c).over(upto) - c) + (k * c + 1.0) / 2.0)
    df = df.withColumns(
        {
            "n_rows": F.sum(c).over(tag),
            "n_months": F.count(F.lit(1)).over(tag),
            "adj_total": F.sum("adj_sum").over(tag),
            "adj_nulls": F.sum(F.col("c") - F.col("adj_n")).over(tag),
            "x_mean": F.sum(c * F.col("Rank")).over(tag) / F.sum(c).over(tag),
        }
    )
    dx = F.col("Rank") - F.col("x_mean")
    df = df.withColumns(
        {
            "sxx": F.sum(c * dx * dx).over(tag),
            "sxy_txn": F.sum(dx * F.col("adj_sum")).over(tag),
            "sxy_cost": F.sum(dx * F.coalesce(F.col("cost_sum"), F.lit(0.0))).over(tag),
        }
    )
    total_adj = k * F.col("adj_total")
    has_trend = (F.col("k_e") >= 1) & (F.col("n_months") >= 2)
    txn_ok = has_trend & (F.col("adj_nulls") == 0) & total_adj.isNotNull() & (total_adj != 0)
    txn_slope = F.when(txn_ok, F.col("sxy_txn") / (total_adj * F.col("sxx")))
    rev_slope = F.when(
        has_trend, F.col("sxy_cost") * F.col("inv_tc") / (F.col("k_e").cast("double") * F.col("sxx"))
    )
    return df.select(
        "Tag_ID",
        "Month",
        "Rank",
        (F.col("k") * F.col("c")).alias("Month_Detail_Rows"),
        total_adj.alias("Total_Txn_Count_Adj"),
        (k * F.col("n_rows")).cast("long").alias("Detail_Rows"),
        F.coalesce(txn_slope, F.lit(config.missing_slope)).alias("Txn_Growth_Slope"),
        F.coalesce(rev_slope, F.lit(config.missing_slope)).alias("Rev_Growth_Slope"),
    )


def tag_trends(tmt: DataFrame) -> DataFrame:
    """One row per tag with detail rows: adjusted total, detail row count and
    both slopes."""
    return tmt.groupBy("Tag_ID").agg(
        F.first("Total_Txn_Count_Adj").alias("Total_Txn_Count_Adj"),
        F.first("Detail_Rows").alias("Detail_Rows"),
        F.first("Txn_Growth_Slope").alias("Txn_Growth_Slope"),
        F.first("Rev_Growth_Slope").alias("Rev_Growth_Slope"),
    )


def tag_info(tmt: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per tag with everything the detail rows need: a month -> rank
    map (at most one entry per month), the tag's totals and slopes, and its
    summary pairs."""
    per_tag = tmt.groupBy("Tag_ID").agg(
        F.map_from_entries(F.collect_list(F.struct("Month", "Rank"))).alias("ranks"),
        F.first("Total_Txn_Count_Adj").alias("Total_Txn_Count_Adj"),
        F.first("Txn_Growth_Slope").alias("Txn_Growth_Slope"),
        F.first("Rev_Growth_Slope").alias("Rev_Growth_Slope"),
    )
    return per_tag.join(pairs.select("Tag_ID", "pairs"), "Tag_ID", "inner")


def join_in_pieces(rows: DataFrame, info: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """`rows.join(info, "Tag_ID")` for an `info` with one row per tag, in which the
    rows of a tag with more than `piece_rows` are dealt to several tasks.

    Tags that large are few, so their numbers of pieces are broadcast."""
    pieces = F.ceil(F.count(F.lit(1)) / piece_rows).alias("__pieces")
    large = F.broadcast(rows.groupBy("Tag_ID").agg(pieces).where("__pieces > 1"))
    last = F.coalesce("__pieces", F.lit(1)) - 1
    dealt = rows.join(large, "Tag_ID", "left").withColumn("__piece", F.pmod(F.xxhash64(*rows.columns), last + 1)).drop("__pieces")
    copied = info.join(large, "Tag_ID", "left").withColumn("__piece", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop("__pieces")
    return dealt.join(copied, ["Tag_ID", "__piece"]).drop("__piece")


def detail_rows(history: DataFrame, info: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Every history row of a tag with summary pairs,
    once per pair, with rank, seasonality, shares and the tag's slopes.

    The raw rows meet the per-tag results in a single equi-join on Tag_ID
    whose other side has one row per tag. Each row is written once per pair, so
    the placeholder tag has most of the output; its rows are joined in pieces.
    """
    months = F.broadcast(seasonality.select("Month", "Total_Month_Txn", "Seasonality"))
    df = join_in_pieces(history.where(F.col("Tag_ID").isNotNull()), info).join(months, "Month", "left")
    df = df.withColumn("pair", F.explode("pairs")).drop("pairs")
    adj = _adjusted()
    df = df.withColumns(
        {
            "Rank": F.try_element_at(F.col("ranks"), F.col("Month")),
            "Txn_Count_Adj": adj,
        }
    )
    return df.withColumns(
        {
            "Perc_Txns": F.try_divide(F.col("Txn_Count_Adj"), F.col("Total_Txn_Count_Adj")),
            "Perc_Rev": F.coalesce(
                F.try_divide(
                    F.col("Txn_Cost").cast("double"), F.col("pair.Total_Cost").cast("double")
                ),
                F.lit(0.0),
            ),
        }
    )


DETAIL_TAIL = (
    "Vehicle_Type_y",
    "Total_Txn",
    "Months_Showed_Up",
    "Total_Cost",
    "Total_Peak_Txns",
    "Total_Workday_Txns",
    "Total_Trip_Count",
    "Total_Trip_Cost",
    "Total_Peak_Trips",
    "Total_Workday_Trips",
    "Avg_Txns",
    "Perc_Peak",
    "Avg_Monthly_Txn_Bin",
    "Perc_Peak_Bin",
)


def detail_columns(detail: DataFrame) -> DataFrame:
    """The 43 output columns of the customer-month detail, in order."""
    from tagflow.config import PANEL_COLUMNS

    head = [F.col(c) if c != "Vehicle_Type" else F.col(c).alias("Vehicle_Type_x") for c in PANEL_COLUMNS]
    tail = []
    for c in DETAIL_TAIL:
        col = F.col(f"pair.{c}")
        if c in ("Total_Cost", "Total_Trip_Cost"):
            col = col.cast("double")
        tail.append(col.alias(c))
    return detail.select(
        *head,
        *tail,
        "Rank",
        "Total_Month_Txn",
        "Seasonality",
        "Txn_Count_Adj",
        "Total_Txn_Count_Adj",
        "Perc_Txns",
        "Perc_Rev",
        "Rev_Growth_Slope",
        "Txn_Growth_Slope",
    )
