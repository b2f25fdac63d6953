"""Column names, band edges and the tunable settings of the retention jobs.

Everything the jobs would otherwise hard-code lives here, with the values the
retention model expects as defaults, so a run can be re-parameterised without
touching the plans.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 16 columns every monthly extract must carry, in canonical order.
USAGE_COLUMNS = (
    "Tag_ID",
    "First_Seen",
    "Last_Seen",
    "Txn_Count",
    "Txn_Cost",
    "Workday_Txn_Count",
    "Workday_Txn_Cost",
    "Peak_Txn_Count",
    "Peak_Txn_Cost",
    "Trip_Count",
    "Trip_Cost",
    "Workday_Trip_Count",
    "Workday_Trip_Cost",
    "Peak_Trip_Count",
    "Peak_Trip_Cost",
    "Vehicle_Type",
)

# The twelve measures, counts and tolls.
COUNT_COLUMNS = (
    "Txn_Count",
    "Workday_Txn_Count",
    "Peak_Txn_Count",
    "Trip_Count",
    "Workday_Trip_Count",
    "Peak_Trip_Count",
)
COST_COLUMNS = (
    "Txn_Cost",
    "Workday_Txn_Cost",
    "Peak_Txn_Cost",
    "Trip_Cost",
    "Workday_Trip_Cost",
    "Peak_Trip_Cost",
)
MEASURE_COLUMNS = (
    "Txn_Count",
    "Txn_Cost",
    "Workday_Txn_Count",
    "Workday_Txn_Cost",
    "Peak_Txn_Count",
    "Peak_Txn_Cost",
    "Trip_Count",
    "Trip_Cost",
    "Workday_Trip_Count",
    "Workday_Trip_Cost",
    "Peak_Trip_Count",
    "Peak_Trip_Cost",
)

# Columns the loader adds to make the 20-column customer-month panel.
PANEL_EXTRA_COLUMNS = ("Month", "Month_Idx", "First_Seen_Month", "New_Cust_Flag")
PANEL_COLUMNS = USAGE_COLUMNS + PANEL_EXTRA_COLUMNS

# Tag the back office uses for reads it could not assign to an account.
PLACEHOLDER_TAG = "0000000000000"

# Canonical spellings of the vehicle classes.
VEHICLE_CLASSES = ("Car", "Pickup", "Truck", "Motorcycle", "Bus")

# Accepted First_Seen text formats (Spark datetime pattern notation).
FIRST_SEEN_FORMATS = ("yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm", "M/d/yyyy")

# Usage bands of average monthly transactions: (lower, upper] and label.
USAGE_BANDS = (
    (0.0, 5.0, "1: Very Low"),
    (5.0, 10.0, "2: Low"),
    (10.0, 15.0, "3: Medium"),
    (15.0, 25.0, "4: High"),
    (25.0, 50.0, "5: Very High"),
    (50.0, 10000.0, "6: Ext High"),
)

# Peak bands of the share of transactions at peak times: (lower, upper] and label.
PEAK_BANDS = (
    (-1.0, 0.0, "1: Peak = 0%"),
    (0.0, 0.25, "2: Peak <= 25%"),
    (0.25, 0.5, "3: Peak <= 50%"),
    (0.5, 0.75, "4: Peak <= 75%"),
    (0.75, 0.999999, "5: Peak < 99.99%"),
    (0.999999, 1.0, "6: Peak = 100%"),
)

# Growth bands of the transaction-share slope: (lower, upper] and label.
GROWTH_BANDS = (
    (-99999.0, -0.04, "1:Fast Decline"),
    (-0.04, -0.01, "2:Slow Decline"),
    (-0.01, 0.01, "3: Stable"),
    (0.01, 0.04, "4: Slow Growth"),
    (0.04, 999999.0, "5: Fast Growth"),
)

# The five attributes that define a customer segment, in catalog order.
SEGMENT_COLUMNS = (
    "Avg_Monthly_Txn_Bin",
    "Perc_Peak_Bin",
    "Months_Showed_Up",
    "Vehicle_Type",
    "Txn_Growth_Bin",
)

ATTRIBUTE_COLUMNS = (
    "Tag_ID",
    "Avg_Monthly_Txn_Bin",
    "Perc_Peak_Bin",
    "Months_Showed_Up",
    "Total_Txn",
    "Total_Cost",
    "Vehicle_Type",
    "Txn_Growth_Slope",
    "Txn_Growth_Bin",
    "Txn_Cost_Future",
    "Txn_Count_Future",
    "Retained",
    "Train_Test_Flag",
    "Txn_Cost_Recent",
    "Txn_Count_Recent",
)


@dataclass(frozen=True)
class RetentionConfig:
    """Settings of one retention run.

    The defaults reproduce the customer table the retention model is trained
    on; every field can be overridden per run.
    """

    usage_bands: tuple = USAGE_BANDS
    peak_bands: tuple = PEAK_BANDS
    growth_bands: tuple = GROWTH_BANDS
    # A customer needs this many monthly rows before a trend is fitted.
    min_trend_months: int = 3
    # Slope given to customers without a trend.
    missing_slope: float = -999.0
    # Optional label for customers without a trend; None keeps them in the
    # band their missing slope falls into.
    no_trend_label: str | None = None
    # Slopes are rounded to this many places before banding, so the order of
    # floating point summation cannot move a slope across a band edge.
    slope_round: int = 12
    test_share: float = 0.2
    seed: int = 42
    # Hash buckets used to number rows for the exact train/test split.
    split_buckets: int = 4096
    placeholder_tag: str = PLACEHOLDER_TAG
    first_seen_formats: tuple = FIRST_SEEN_FORMATS


DEFAULT_CONFIG = RetentionConfig()
