"""The retention pipelines: customer attributes, customer-month detail
and the segment catalog, as lazy DataFrame plans over the panel.

`RetentionPlan` holds the shared intermediate frames of one run, so the
pipelines built from it reuse one summary, one seasonality table and one set
of per-tag trends.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.config import ATTRIBUTE_COLUMNS, DEFAULT_CONFIG, RetentionConfig
from tagflow.functions.bins import growth_bin
from tagflow.operators import panel as P
from tagflow.operators import trends as TR
from tagflow.operators.labels import attach_future, attach_recent
from tagflow.operators.segments import segment_catalog
from tagflow.operators.skew import COPIES, expand_copies
from tagflow.operators.split import train_test_flag
from tagflow.operators.summary import customer_summary, with_bands
from tagflow.sources.sinks import stage


@dataclass
class RetentionPlan:
    """Lazy frames of one retention run over a panel."""

    panel: DataFrame
    months: P.MonthCatalog
    config: RetentionConfig = DEFAULT_CONFIG

    @cached_property
    def history(self) -> DataFrame:
        return P.history_slice(self.panel, self.months)

    @cached_property
    def future(self) -> DataFrame:
        return P.future_slice(self.panel, self.months)

    @cached_property
    def recent(self) -> DataFrame:
        return P.recent_slice(self.panel, self.months)

    @cached_property
    def summary(self) -> DataFrame:
        return customer_summary(self.history)

    @cached_property
    def banded(self) -> DataFrame:
        return with_bands(self.summary, self.config)

    @cached_property
    def seasonality(self) -> DataFrame:
        return TR.month_seasonality(self.history)

    @cached_property
    def pairs(self) -> DataFrame:
        return TR.pair_info(self.banded, self.config)

    @cached_property
    def tag_months(self) -> DataFrame:
        tm = TR.tag_month_stats(self.history, self.seasonality)
        return TR.tag_month_trends(tm, self.pairs, self.config)

    @cached_property
    def trends(self) -> DataFrame:
        """Per tag with detail rows: Total_Txn_Count_Adj, Detail_Rows, slopes."""
        return TR.tag_trends(self.tag_months)

    @cached_property
    def detail(self) -> DataFrame:
        """The 43-column customer-month detail."""
        info = TR.tag_info(self.tag_months, self.pairs)
        return TR.detail_columns(TR.detail_rows(self.history, info, self.seasonality))

    @cached_property
    def attribute_base(self) -> DataFrame:
        """Summary pairs with bands, the tag's transaction slope and its band."""
        slopes = self.trends.select("Tag_ID", "Txn_Growth_Slope")
        base = self.banded.join(slopes, "Tag_ID", "left").withColumn(
            "Txn_Growth_Slope",
            F.coalesce(F.col("Txn_Growth_Slope"), F.lit(self.config.missing_slope)),
        )
        return base.withColumn("Txn_Growth_Bin", growth_bin(F.col("Txn_Growth_Slope"), self.config))

    @cached_property
    def labelled_copies(self) -> DataFrame:
        """Attribute rows after the future-month join, with Retained; equal
        rows as one with their number of copies."""
        base = self.attribute_base.select(
            "Tag_ID",
            "Avg_Monthly_Txn_Bin",
            "Perc_Peak_Bin",
            "Months_Showed_Up",
            "Total_Txn",
            F.col("Total_Cost").cast("double").alias("Total_Cost"),
            "Vehicle_Type",
            "Txn_Growth_Slope",
            "Txn_Growth_Bin",
        )
        return stage(attach_future(base, self.future), base.sparkSession, "labelled")

    @cached_property
    def labelled(self) -> DataFrame:
        """The n rows the split is drawn from."""
        return expand_copies(self.labelled_copies)

    @cached_property
    def flagged_copies(self) -> DataFrame:
        """The 13-column attribute table with Train_Test_Flag, and copies."""
        return train_test_flag(
            self.labelled_copies,
            ["Tag_ID", "Vehicle_Type", "Txn_Count_Future", "Txn_Cost_Future"],
            self.config.test_share,
            self.config.seed,
            self.config.split_buckets,
        )

    @cached_property
    def flagged(self) -> DataFrame:
        """The 13-column attribute table with Train_Test_Flag."""
        return expand_copies(self.flagged_copies)

    def attributes_from(self, flagged: DataFrame) -> DataFrame:
        """Add the recent-month columns to a flagged 13-column table."""
        if COPIES not in flagged.columns:
            flagged = flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias(COPIES))
        return expand_copies(attach_recent(flagged, self.recent)).select(*ATTRIBUTE_COLUMNS)

    @cached_property
    def attribute_copies(self) -> DataFrame:
        """The 15-column customer table, equal rows as one with their number of
        copies (large numbers as several rows)."""
        return attach_recent(self.flagged_copies, self.recent).select(*ATTRIBUTE_COLUMNS, COPIES)

    @cached_property
    def attributes(self) -> DataFrame:
        """The 15-column customer table."""
        return expand_copies(self.attribute_copies)

    @cached_property
    def segments(self) -> DataFrame:
        """Distinct segments. The future and recent joins only repeat
        attribute rows, so the segments come from the pairs before them."""
        return segment_catalog(self.attribute_base)
