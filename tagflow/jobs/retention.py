"""Retention jobs over the stored extract rows.

Each job takes a SparkSession and the folder holding the stored tables, and
returns a DataFrame. Jobs whose outputs are files (CSV extracts, the panel
table) write them into a fresh run folder under the session's shared folder
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.config import ATTRIBUTE_COLUMNS, DEFAULT_CONFIG, PANEL_COLUMNS, SEGMENT_COLUMNS, RetentionConfig
from tagflow.functions.bins import growth_bin
from tagflow.jobs.common import retention_plan, write_and_read_csv, write_and_read_parquet
from tagflow.operators import panel as P
from tagflow.operators.summary import SUMMARY_COLUMNS, money
from tagflow.plans.retention import RetentionPlan
from tagflow.sources import sinks
from tagflow.sources.panel_store import staged_panel


# ---------------------------------------------------------------- panel

def monthly_panel_load(spark: SparkSession, data_dir: str, config: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The customer-month panel: extract rows bound by column name, stamped
    with month, month index, first-seen month and new-customer flag, and
    written as a Parquet table partitioned by Month (see
    `tagflow.sources.panel_store`), which is returned."""
    panel, _ = staged_panel(spark, data_dir, config)
    return panel


def history_panel_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of every month but the last."""
    return retention_plan(spark, data_dir).history


def future_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future-month rows as written for the retention label (CSV)."""
    plan = retention_plan(spark, data_dir)
    return write_and_read_csv(spark, plan.future, sinks.new_run_dir(spark, "future"))


def recent_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent-month rows (CSV)."""
    plan = retention_plan(spark, data_dir)
    return write_and_read_csv(spark, plan.recent, sinks.new_run_dir(spark, "recent"))


def first_rows_per_customer(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each customer's first k history rows in month order."""
    plan = retention_plan(spark, data_dir)
    return P.first_rows_per_customer(plan.history, k).withColumn(
        "Rank_In_Group", F.col("Rank_In_Group").cast("int")
    )


# -------------------------------------------------------------- summary

def _summary_out(plan: RetentionPlan) -> DataFrame:
    return plan.summary.withColumns(
        {"Total_Cost": money("Total_Cost"), "Total_Trip_Cost": money("Total_Trip_Cost")}
    ).select(*SUMMARY_COLUMNS)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer (tag, vehicle type): history totals and row count."""
    return _summary_out(retention_plan(spark, data_dir))


def customer_usage_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: average monthly transactions, peak share and bands."""
    return retention_plan(spark, data_dir).banded.select(
        "Tag_ID", "Vehicle_Type", "Avg_Txns", "Perc_Peak", "Avg_Monthly_Txn_Bin", "Perc_Peak_Bin"
    )


def usage_peak_band_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and history transactions per usage band and peak band."""
    return (
        retention_plan(spark, data_dir)
        .banded.groupBy("Avg_Monthly_Txn_Bin", "Perc_Peak_Bin")
        .agg(F.count(F.lit(1)).alias("Customers"), F.sum("Total_Txn").cast("long").alias("Txns"))
    )


def trend_eligible_customers(spark: SparkSession, data_dir: str, min_months: int = 3) -> DataFrame:
    """Customers with enough history rows for a trend, with their number of
    distinct history months."""
    plan = retention_plan(spark, data_dir)
    return (
        plan.history.where(F.col("Tag_ID").isNotNull() & F.col("Vehicle_Type").isNotNull())
        .groupBy("Tag_ID", "Vehicle_Type")
        .agg(
            F.count(F.lit(1)).alias("Months_Showed_Up"),
            F.count_distinct("Month").alias("Distinct_Months"),
        )
        .where(F.col("Months_Showed_Up") >= min_months)
    )


def top_toll_customers_per_vehicle(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the highest history tolls in each vehicle class.

    The filtered row_number becomes a per-group limit that Spark applies
    before the shuffle as well, so a class with millions of customers sends
    at most k rows per partition."""
    plan = retention_plan(spark, data_dir)
    w = Window.partitionBy("Vehicle_Type").orderBy(F.col("Total_Cost").desc(), F.col("Tag_ID").asc())
    return (
        plan.summary.withColumn("Rank", F.row_number().over(w))
        .where(F.col("Rank") <= k)
        .select(
            "Vehicle_Type",
            F.col("Rank").cast("int").alias("Rank"),
            "Tag_ID",
            money("Total_Cost").alias("Total_Cost"),
            "Total_Txn",
        )
    )


def vehicle_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags seen with more than one vehicle type in the history."""
    plan = retention_plan(spark, data_dir)
    return (
        plan.history.where(F.col("Tag_ID").isNotNull() & F.col("Vehicle_Type").isNotNull())
        .groupBy("Tag_ID")
        .agg(
            F.array_sort(F.collect_set("Vehicle_Type")).alias("Vehicle_Types"),
            F.min("Month").alias("First_Month"),
            F.max("Month").alias("Last_Month"),
        )
        .where(F.size("Vehicle_Types") >= 2)
    )


def repeated_tag_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag-months carrying more than one extract row.

    Identity of rows is checked by comparing the smallest and largest whole
    row of the group, which aggregates partially like any min/max."""
    from tagflow.sources.tables import read_usage

    usage = read_usage(spark, data_dir)
    raw_cols = usage.columns
    df = P.with_month(usage).where(F.col("Tag_ID").isNotNull())
    row = F.struct(*[F.col(c) for c in raw_cols])
    return (
        df.groupBy("Tag_ID", "Month")
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            F.count_distinct("Vehicle_Type").alias("Vehicle_Types"),
            F.min(row).alias("lo"),
            F.max(row).alias("hi"),
        )
        .where(F.col("Rows") >= 2)
        .select("Tag_ID", "Month", "Rows", "Vehicle_Types", F.col("lo").eqNullSafe(F.col("hi")).alias("Identical_Rows"))
    )


# ---------------------------------------------------------- seasonality

def month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history month: total transactions and share of all history."""
    return retention_plan(spark, data_dir).seasonality.select("Month", "Total_Month_Txn", "Seasonality")


def _detail(plan: RetentionPlan) -> DataFrame:
    return plan.detail


def active_month_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows numbered by month per tag, ties averaged."""
    return _detail(retention_plan(spark, data_dir)).select(
        "Tag_ID", "Month", "Vehicle_Type_x", "Vehicle_Type_y", "Txn_Count", "Rank"
    )


def seasonal_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjusted transactions and transaction/revenue shares per
    detail row."""
    return _detail(retention_plan(spark, data_dir)).select(
        "Tag_ID",
        "Month",
        "Vehicle_Type_x",
        "Vehicle_Type_y",
        "Txn_Count",
        "Txn_Cost",
        "Seasonality",
        "Txn_Count_Adj",
        "Total_Txn_Count_Adj",
        "Perc_Txns",
        "Perc_Rev",
    )


def adjusted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: seasonally adjusted transaction total and detail row count."""
    return retention_plan(spark, data_dir).trends.select("Tag_ID", "Total_Txn_Count_Adj", "Detail_Rows")


def customer_growth_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: transaction and revenue growth slopes."""
    return retention_plan(spark, data_dir).trends.select("Tag_ID", "Txn_Growth_Slope", "Rev_Growth_Slope")


def growth_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per growth band, separating those without a trend."""
    plan = retention_plan(spark, data_dir)
    return (
        plan.attribute_base.withColumn(
            "Has_Trend", F.col("Txn_Growth_Slope") != F.lit(plan.config.missing_slope)
        )
        .groupBy("Txn_Growth_Bin", "Has_Trend")
        .agg(F.count(F.lit(1)).alias("Customers"))
    )


def revenue_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags per (transaction growth band, revenue growth band)."""
    plan = retention_plan(spark, data_dir)
    return (
        plan.trends.select(
            growth_bin(F.col("Txn_Growth_Slope"), plan.config).alias("Txn_Growth_Bin"),
            growth_bin(F.col("Rev_Growth_Slope"), plan.config).alias("Rev_Growth_Bin"),
        )
        .groupBy("Txn_Growth_Bin", "Rev_Growth_Bin")
        .agg(F.count(F.lit(1)).alias("Tags"))
    )


def in_customer_order(detail: DataFrame) -> DataFrame:
    """Detail rows in Tag_ID, Month order. The order of rows equal in both is
    open; sorting them further lets a tag with many rows in a month fill more
    than one task."""
    return detail.orderBy("Tag_ID", "Month", F.xxhash64(*detail.columns))


def customer_month_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 43-column customer-month detail, written as CSV in Tag_ID, Month
    order and read back."""
    plan = retention_plan(spark, data_dir)
    out = in_customer_order(plan.detail)
    return write_and_read_csv(spark, out, sinks.new_run_dir(spark, "detail"))


def detail_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detail in Tag_ID, Month order and number the written lines.

    The sort is a range-partitioned global sort; the line numbers come from
    the order of part files and rows within them, using per-file counts (one
    row per file) instead of a single-partition window."""
    plan = retention_plan(spark, data_dir)
    path = sinks.new_run_dir(spark, "detail-sorted")
    sinks.write_csv(in_customer_order(plan.detail), path)
    schema = plan.detail.schema
    back = sinks.read_csv(spark, path, schema)
    return number_lines(back).select("Line_No", "Tag_ID", "Month", "Vehicle_Type_x", "Vehicle_Type_y", "Rank")


def number_lines(df: DataFrame) -> DataFrame:
    """Line_No: 1-based position of each row across the part files of a
    written output, files in order of their part number, rows in file order.

    Rows are numbered inside each file (ordered by split start, then read
    order); per-file counts, one row per file, give each file's offset."""
    files = df.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__pos"),
    )
    w_file = Window.partitionBy("__file").orderBy("__block", "__pos")
    files = files.withColumn("__row", F.row_number().over(w_file))
    counts = files.groupBy("__file").agg(F.count(F.lit(1)).alias("__cnt"))
    part = F.regexp_extract("__file", r"part-([0-9]+)", 1).cast("long")
    order = Window.orderBy(part, "__file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.withColumn("__off", F.sum("__cnt").over(order) - F.col("__cnt"))
    return (
        files.join(F.broadcast(offsets), "__file")
        .withColumn("Line_No", (F.col("__off") + F.col("__row")).cast("long"))
        .drop("__file", "__block", "__pos", "__row", "__cnt", "__off")
    )


# ------------------------------------------------------------ retention

def future_by_tag(plan: RetentionPlan) -> DataFrame:
    """Per tag with future rows: row count, rows with transactions, summed
    transactions and tolls. Lets label statistics weight each customer by
    its number of future rows instead of materialising the join."""
    return (
        plan.future.where(F.col("Tag_ID").isNotNull())
        .groupBy("Tag_ID")
        .agg(
            F.count(F.lit(1)).alias("f_rows"),
            F.count_if(F.coalesce(F.col("Txn_Count_Future"), F.lit(0)) > 0).alias("f_pos"),
            F.sum("Txn_Count_Future").alias("f_txns"),
            F.sum("Txn_Cost_Future").cast("double").alias("f_tolls"),
        )
    )


def weighted_pairs(plan: RetentionPlan, customers: DataFrame | None = None) -> DataFrame:
    """Summary pairs, or the `customers` given, with `rows` (attribute rows after the
    future join) and `retained` (those with future transactions)."""
    customers = plan.banded if customers is None else customers
    return customers.join(future_by_tag(plan), "Tag_ID", "left").withColumns(
        {
            "rows": F.greatest(F.coalesce(F.col("f_rows"), F.lit(0)), F.lit(1)).cast("long"),
            "retained": F.coalesce(F.col("f_pos"), F.lit(0)).cast("long"),
        }
    )


def retention_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and matching future row: future transactions, tolls and
    the Retained label."""
    plan = retention_plan(spark, data_dir)
    return plan.labelled.select("Tag_ID", "Vehicle_Type", "Txn_Count_Future", "Txn_Cost_Future", "Retained")


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with an exact, reproducible 80/20 train/test flag."""
    plan = retention_plan(spark, data_dir)
    return plan.flagged.select(
        "Tag_ID", "Vehicle_Type", "Txn_Count_Future", "Txn_Cost_Future", "Retained", "Train_Test_Flag"
    )


def retention_by_usage_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and retained customers per usage band."""
    plan = retention_plan(spark, data_dir)
    return (
        weighted_pairs(plan)
        .groupBy("Avg_Monthly_Txn_Bin")
        .agg(F.sum("rows").alias("Customers"), F.sum("retained").alias("Retained"))
        .withColumn("Retention_Rate", F.col("Retained") / F.col("Customers"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention by the month customers were first seen."""
    plan = retention_plan(spark, data_dir)
    first = plan.months.months[0]
    cohorts = (
        plan.history.where(F.col("Tag_ID").isNotNull())
        .groupBy("Tag_ID")
        .agg(F.min("First_Seen_Month").alias("fsm"))
        .withColumn("Cohort", F.when(F.col("fsm") < F.lit(first), F.lit("before")).otherwise(F.col("fsm")))
    )
    return (
        weighted_pairs(plan)
        .join(cohorts.select("Tag_ID", "Cohort"), "Tag_ID", "left")
        .groupBy("Cohort")
        .agg(F.sum("rows").alias("Customers"), F.sum("retained").alias("Retained"))
        .withColumn("Retention_Rate", F.col("Retained") / F.col("Customers"))
    )


def retention_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention rate per value of each of the five segment attributes."""
    plan = retention_plan(spark, data_dir)
    stacked = weighted_pairs(plan, plan.attribute_base).select(
        "rows",
        "retained",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("Attribute"), F.col(c).cast("string").alias("Value"))
                    for c in SEGMENT_COLUMNS
                ]
            )
        ).alias("a"),
    )
    return (
        stacked.groupBy(F.col("a.Attribute").alias("Attribute"), F.col("a.Value").alias("Value"))
        .agg(F.sum("rows").alias("Customers"), F.sum("retained").alias("Retained"))
        .withColumn("Retention_Rate", F.col("Retained") / F.col("Customers"))
    )


def _last_months(plan: RetentionPlan) -> DataFrame:
    return (
        plan.history.where(F.col("Tag_ID").isNotNull() & F.col("Vehicle_Type").isNotNull())
        .groupBy("Tag_ID", "Vehicle_Type")
        .agg(
            F.max("Month").alias("Last_Month"),
            F.max(F.when(F.col("Txn_Count") > 0, F.col("Month"))).alias("Last_Active_Month"),
        )
    )


def churned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with history and no future transactions, with their bands."""
    plan = retention_plan(spark, data_dir)
    fut = future_by_tag(plan)
    return (
        plan.attribute_base.join(fut, "Tag_ID", "left")
        .where(F.coalesce(F.col("f_pos"), F.lit(0)) == 0)
        .join(_last_months(plan), ["Tag_ID", "Vehicle_Type"])
        .select(
            "Tag_ID",
            "Vehicle_Type",
            "Last_Month",
            "Months_Showed_Up",
            "Total_Txn",
            money("Total_Cost").alias("Total_Cost"),
            "Avg_Monthly_Txn_Bin",
            "Txn_Growth_Bin",
        )
    )


def reactivated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers idle in the recent month who transacted in the future month."""
    plan = retention_plan(spark, data_dir)
    fut = future_by_tag(plan)
    rec = (
        plan.recent.where(F.col("Tag_ID").isNotNull())
        .groupBy("Tag_ID")
        .agg(F.count_if(F.col("Txn_Count_Recent") > 0).alias("r_pos"))
    )
    return (
        plan.summary.select("Tag_ID", "Vehicle_Type")
        .join(fut, "Tag_ID", "inner")
        .join(rec, "Tag_ID", "left")
        .where((F.col("f_pos") > 0) & (F.coalesce(F.col("r_pos"), F.lit(0)) == 0))
        .join(_last_months(plan), ["Tag_ID", "Vehicle_Type"])
        .select("Tag_ID", "Vehicle_Type", "Last_Active_Month", F.col("f_txns").alias("Future_Txns"))
    )


def revenue_at_risk_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usage band: customers, churned customers and their history and
    recent-month tolls."""
    plan = retention_plan(spark, data_dir)
    fut = future_by_tag(plan)
    recent_pair = (
        plan.history.where(F.col("Month") == plan.months.recent)
        .where(F.col("Tag_ID").isNotNull() & F.col("Vehicle_Type").isNotNull())
        .groupBy("Tag_ID", "Vehicle_Type")
        .agg(F.sum("Txn_Cost").alias("recent_tolls"))
    )
    df = (
        plan.banded.join(fut.select("Tag_ID", "f_pos"), "Tag_ID", "left")
        .join(recent_pair, ["Tag_ID", "Vehicle_Type"], "left")
        .withColumn("churned", F.coalesce(F.col("f_pos"), F.lit(0)) == 0)
    )
    return df.groupBy("Avg_Monthly_Txn_Bin").agg(
        F.count(F.lit(1)).alias("Pairs"),
        F.count_if("churned").alias("Churned_Pairs"),
        F.coalesce(F.sum(F.when(F.col("churned"), F.col("Total_Cost"))).cast("double"), F.lit(0.0)).alias(
            "Churned_History_Tolls"
        ),
        F.coalesce(F.sum(F.when(F.col("churned"), F.col("recent_tolls"))).cast("double"), F.lit(0.0)).alias(
            "Churned_Recent_Tolls"
        ),
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and retention rates of the train and test rows."""
    plan = retention_plan(spark, data_dir)
    return (
        plan.flagged.groupBy("Train_Test_Flag")
        .agg(F.count(F.lit(1)).alias("Rows"), F.count_if(F.col("Retained") == "YES").alias("Retained"))
        .withColumn("Retention_Rate", F.col("Retained") / F.col("Rows"))
    )


def _recent_weights(plan: RetentionPlan) -> DataFrame:
    return (
        plan.recent.where(F.col("Tag_ID").isNotNull())
        .groupBy("Tag_ID")
        .agg(F.count(F.lit(1)).alias("r_rows"))
    )


def weighted_attributes(plan: RetentionPlan) -> DataFrame:
    """Segment, label and flag of the flagged rows with `w`, the number of attribute
    rows they stand for after the recent-month join (one per recent row of the tag,
    at least one). A tag's equal rows are summed before they are joined by tag, so
    the placeholder tag sends a few rows only."""
    columns = ["Tag_ID", *SEGMENT_COLUMNS, "Retained", "Train_Test_Flag"]
    summed = plan.flagged_copies.groupBy(*columns).agg(F.sum("copies").alias("copies"))
    return summed.join(_recent_weights(plan), "Tag_ID", "left").withColumn(
        "w", (F.col("copies") * F.greatest(F.coalesce(F.col("r_rows"), F.lit(0)), F.lit(1))).cast("long")
    )


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute rows, retained rows and rows per split, per segment."""
    plan = retention_plan(spark, data_dir)
    w = F.col("w")
    return weighted_attributes(plan).groupBy(*SEGMENT_COLUMNS).agg(
        F.sum(w).alias("Rows"),
        F.coalesce(F.sum(F.when(F.col("Retained") == "YES", w)), F.lit(0)).cast("long").alias("Retained"),
        F.coalesce(F.sum(F.when(F.col("Train_Test_Flag") == "TRAIN", w)), F.lit(0)).cast("long").alias("Train_Rows"),
        F.coalesce(F.sum(F.when(F.col("Train_Test_Flag") == "TEST", w)), F.lit(0)).cast("long").alias("Test_Rows"),
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: active and new tags, transactions, trips, tolls, peak share."""
    plan = retention_plan(spark, data_dir)
    return (
        plan.panel.groupBy("Month", "Month_Idx")
        .agg(
            F.count_distinct("Tag_ID").alias("Active_Tags"),
            F.count_distinct(F.when(F.col("New_Cust_Flag") == "Brand New", F.col("Tag_ID"))).alias("New_Tags"),
            F.coalesce(F.sum("Txn_Count"), F.lit(0)).cast("long").alias("Txns"),
            F.coalesce(F.sum("Trip_Count"), F.lit(0)).cast("long").alias("Trips"),
            F.coalesce(F.sum("Txn_Cost").cast("double"), F.lit(0.0)).alias("Tolls"),
            F.sum("Peak_Txn_Count").alias("peak"),
        )
        .withColumn("Peak_Share", F.try_divide(F.col("peak").cast("double"), F.col("Txns").cast("double")))
        .drop("peak")
    )


def new_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct tags and transactions per month, vehicle and new/existing."""
    plan = retention_plan(spark, data_dir)
    return plan.panel.groupBy("Month", "Vehicle_Type", "New_Cust_Flag").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_distinct("Tag_ID").alias("Tags"),
        F.coalesce(F.sum("Txn_Count"), F.lit(0)).cast("long").alias("Txns"),
    )


# ------------------------------------------------------ full pipelines

# The part of a run's outputs that is written last.
REPORT = "report"
# The column of each output whose sum the report gives, to be compared with what
# the next system has loaded.
CONTROL_COLUMNS = {
    "future": "Txn_Count_Future",
    "recent": "Txn_Count_Recent",
    "attributes": "Total_Txn",
    "segments": "Months_Showed_Up",
    "detail": "Txn_Count",
}


def customer_attributes(spark: SparkSession, data_dir: str, config: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 15-column customer table. Writes the future and recent extracts and
    the table as CSV into a fresh run folder; returns the table read back."""
    plan = retention_plan(spark, data_dir, config)
    out = sinks.new_run_dir(spark, "attributes")
    sinks.write_csv(plan.future, f"{out}/future")
    sinks.write_csv(plan.recent, f"{out}/recent")
    return write_and_read_csv(spark, plan.attributes, f"{out}/attributes")


def segment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct customer segments with ids, written as CSV."""
    plan = retention_plan(spark, data_dir)
    return write_and_read_csv(spark, plan.segments, sinks.new_run_dir(spark, "segments"))


def write_outputs(plan: RetentionPlan, out_dir: str) -> DataFrame:
    """Write the five outputs of a monthly run as CSV, kept at `out_dir`; returns
    the rows, columns and control total (see `CONTROL_COLUMNS`) of each.

    A run writes into a folder of its own there and its report last. Readers ask
    `latest_outputs` for the newest complete run, so the five outputs replace
    earlier ones together, and a run that stops halfway changes nothing."""
    spark = plan.panel.sparkSession
    outputs = {
        "future": plan.future,
        "recent": plan.recent,
        "attributes": plan.attributes,
        "segments": plan.segments,
        "detail": in_customer_order(plan.detail),
    }
    run = sinks.new_version(out_dir)
    rows = []
    for name, df in outputs.items():
        sinks.write_csv(df, f"{run}/{name}")
        # The sums run on the executors; two numbers per output return.
        written = spark.read.options(**sinks.CSV_OPTIONS).csv(f"{run}/{name}")
        total = F.coalesce(F.sum(F.col(CONTROL_COLUMNS[name]).cast("long")), F.lit(0))
        rows.append((name, *written.agg(F.count(F.lit(1)), F.lit(len(written.columns)), total).first()))
    report = spark.createDataFrame(rows, "Output string, Rows bigint, Columns int, Control_Total bigint")
    report.coalesce(1).write.parquet(f"{run}/{REPORT}")
    return spark.read.parquet(f"{run}/{REPORT}")


def run_pipeline(spark: SparkSession, data_dir: str, out_dir: str, config: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole monthly job, from the stacked extracts in `data_dir` to the five
    outputs of `write_outputs`."""
    return write_outputs(retention_plan(spark, data_dir, config), out_dir)


def latest_outputs(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest complete run of `run_pipeline`, if any."""
    return sinks.latest_version(spark, out_dir, last_part=REPORT)


def retention_outputs_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole job and report each written output's rows and columns.
    Without `out_dir`, the outputs go to a folder of this run."""
    return run_pipeline(spark, data_dir, out_dir or sinks.new_run_dir(spark, "outputs")).drop("Control_Total")


def resume_from_saved_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish a run from the 13-column attribute table an earlier run saved:
    read it back with a declared schema, keep its train/test flags, add the
    recent-month columns, write the final table and the segment list."""
    plan = retention_plan(spark, data_dir)
    run = sinks.new_run_dir(spark, "resume")
    saved_path = f"{run}/saved-attributes"
    sinks.write_csv(plan.flagged.select(*ATTRIBUTE_COLUMNS[:13]), saved_path)
    return resume_attributes(spark, plan, saved_path, f"{run}/final")


def resume_attributes(spark: SparkSession, plan: RetentionPlan, saved_path: str, out_dir: str) -> DataFrame:
    from tagflow.operators.segments import segment_catalog as catalog

    schema = plan.flagged.select(*ATTRIBUTE_COLUMNS[:13]).schema
    saved = sinks.read_csv(spark, saved_path, schema)
    final = plan.attributes_from(saved)
    out = write_and_read_csv(spark, final, f"{out_dir}/attributes")
    sinks.write_csv(catalog(out), f"{out_dir}/segments")
    return out


def attributes_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer attributes written as text and read back unchanged."""
    plan = retention_plan(spark, data_dir)
    return write_and_read_csv(spark, plan.attributes, sinks.new_run_dir(spark, "roundtrip"))
