"""Right-closed banding of numeric columns.

Each band is a half-open interval (lower, upper]; values outside every band
get a null label. Spark's Bucketizer closes intervals on the left, so the
bands are written as a `CASE WHEN` chain instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagflow.config import DEFAULT_CONFIG, RetentionConfig


def right_closed_bin(value: Column, bands) -> Column:
    """Label of the (lower, upper] band holding `value`, else null."""
    expr = None
    for lower, upper, label in bands:
        cond = (value > F.lit(float(lower))) & (value <= F.lit(float(upper)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def usage_bin(avg_txns: Column, config: RetentionConfig = DEFAULT_CONFIG) -> Column:
    """Avg_Monthly_Txn_Bin: band of average monthly transactions."""
    return right_closed_bin(avg_txns, config.usage_bands)


def peak_bin(perc_peak: Column, config: RetentionConfig = DEFAULT_CONFIG) -> Column:
    """Perc_Peak_Bin: band of the share of transactions at peak times."""
    return right_closed_bin(perc_peak, config.peak_bands)


def growth_bin(slope: Column, config: RetentionConfig = DEFAULT_CONFIG) -> Column:
    """Txn_Growth_Bin of a filled slope, rounded before banding."""
    banded = right_closed_bin(F.round(slope, config.slope_round), config.growth_bands)
    if config.no_trend_label is None:
        return banded
    return F.when(slope == F.lit(config.missing_slope), F.lit(config.no_trend_label)).otherwise(
        banded
    )
