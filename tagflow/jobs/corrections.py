"""Late corrections and incremental loading of the panel.

Corrections are keyed by (Tag_ID, Month, Vehicle_Type); the latest one of a
key (by receipt time, then id) overrides the measures it carries. The panel
side of the join is large and, for the placeholder tag, skewed; the
correction side has one row per key after the dedup, so adaptive execution
either broadcasts it (when small) or splits the skewed panel partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.config import DEFAULT_CONFIG, PANEL_COLUMNS, RetentionConfig
from tagflow.functions.periods import FILE_MONTH_PATTERN
from tagflow.jobs.common import write_and_read_parquet
from tagflow.operators import panel as P
from tagflow.operators.summary import customer_summary as summarise
from tagflow.operators.summary import with_bands
from tagflow.sources import sinks
from tagflow.sources.panel_store import staged_panel
from tagflow.sources.tables import read_restatements, read_usage

KEY = ["Tag_ID", "Month", "Vehicle_Type"]
CORRECTED = ("Txn_Count", "Txn_Cost", "Peak_Txn_Count")


def latest_rows(restatements: DataFrame) -> DataFrame:
    """One correction per key: the latest received, ties to the larger id."""
    best = F.max(F.struct("received_at", "restatement_id", *CORRECTED)).alias("c")
    return restatements.groupBy(*KEY).agg(best).select(*KEY, "c.*")


def latest_corrections(restatements: DataFrame) -> DataFrame:
    """The latest correction of each key, its measures named `new_...`."""
    return latest_rows(restatements).select(*KEY, "restatement_id", *[F.col(m).alias(f"new_{m}") for m in CORRECTED])


def apply_corrections(panel: DataFrame, corrections: DataFrame) -> DataFrame:
    """Panel rows with the matching latest correction applied; adds
    `Restated` and `Restatement_Id`. Row count is unchanged. Panel columns that
    the rows lack are left out."""
    joined = panel.join(latest_corrections(corrections), KEY, "left")
    out = joined.withColumns(
        {m: F.coalesce(F.col(f"new_{m}"), F.col(m)) for m in CORRECTED}
    ).withColumns(
        {
            "Restated": F.col("restatement_id").isNotNull(),
            "Restatement_Id": F.col("restatement_id"),
        }
    )
    return out.select(*[c for c in PANEL_COLUMNS if c in panel.columns], "Restated", "Restatement_Id")


def unmatched_corrections(panel: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections whose key matches no panel row."""
    return corrections.join(panel.select(*KEY).distinct(), KEY, "left_anti")


def restatement_merge(spark: SparkSession, data_dir: str, config: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the corrected panel as a new table version, with a list of
    corrections that matched nothing; return the corrected panel."""
    panel, months = staged_panel(spark, data_dir, config)
    corrections = read_restatements(spark, data_dir)
    run = sinks.new_run_dir(spark, "restated")
    unmatched_corrections(panel, corrections).write.mode("overwrite").parquet(f"{run}/unmatched")
    merged = apply_corrections(panel, corrections)
    return write_and_read_parquet(spark, merged, f"{run}/panel", partition_by=["Month"])


def _impact_side(panel: DataFrame, months: P.MonthCatalog, suffix: str) -> DataFrame:
    s = with_bands(summarise(P.history_slice(panel, months)))
    future = (
        P.future_slice(panel, months)
        .where(F.col("Tag_ID").isNotNull())
        .groupBy("Tag_ID")
        .agg(F.sum("Txn_Count_Future").alias("ft"))
    )
    return s.join(future, "Tag_ID", "left").select(
        "Tag_ID",
        "Vehicle_Type",
        F.col("Total_Txn").alias(f"Total_Txn_{suffix}"),
        F.col("Total_Cost").cast("double").alias(f"Total_Cost_{suffix}"),
        F.col("Avg_Monthly_Txn_Bin").alias(f"Avg_Monthly_Txn_Bin_{suffix}"),
        F.coalesce(F.col("ft"), F.lit(0)).cast("long").alias(f"Future_Txns_{suffix}"),
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose history totals, usage band or future transactions
    change when the corrections are applied."""
    before, months = staged_panel(spark, data_dir)
    after = apply_corrections(before, read_restatements(spark, data_dir))
    df = _impact_side(before, months, "Before").join(
        _impact_side(after, months, "After"), ["Tag_ID", "Vehicle_Type"], "full"
    )
    differs = None
    for c in ("Total_Txn", "Total_Cost", "Avg_Monthly_Txn_Bin", "Future_Txns"):
        e = ~F.col(f"{c}_Before").eqNullSafe(F.col(f"{c}_After"))
        differs = e if differs is None else differs | e
    return df.where(differs).select(
        "Tag_ID",
        "Vehicle_Type",
        "Total_Txn_Before",
        "Total_Txn_After",
        "Total_Cost_Before",
        "Total_Cost_After",
        "Avg_Monthly_Txn_Bin_Before",
        "Avg_Monthly_Txn_Bin_After",
        "Future_Txns_Before",
        "Future_Txns_After",
    )


# ------------------------------------------------------ incremental load

STORED_COLUMNS = tuple(c for c in PANEL_COLUMNS if c != "Month_Idx")


def load_month(spark: SparkSession, usage: DataFrame, month: str, table: str, config: RetentionConfig = DEFAULT_CONFIG) -> None:
    """Replace the `month` partition of the panel table at `table` with the
    panel rows of that month's extract rows. Other months are untouched, so
    a rerun of the same month leaves the table as it was.

    The stored rows carry no Month_Idx; it depends on which months are in
    the table and is added when the table is read (`read_panel_table`)."""
    rows = P.with_month(usage).where(F.col("Month") == F.lit(month)).drop("Month")
    one = P.MonthCatalog((month,), require_history=False)
    panel = P.stamp_panel(rows, one, config).select(*STORED_COLUMNS).drop("Month")
    # Written into the month's own folder, so a month delivered again without
    # rows loses its earlier ones.
    panel.write.mode("overwrite").parquet(f"{table}/Month={month}")


def read_panel_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored panel with Month_Idx over the months present."""
    df = spark.read.parquet(table).withColumn("Month", F.col("Month").cast("string"))
    months = P.month_catalog_from_months(df)
    return df.withColumn("Month_Idx", months.index(F.col("Month"))).select(*PANEL_COLUMNS)


def rows_of_months(usage: DataFrame) -> dict[str, DataFrame]:
    """The extract rows of each month, by how the names of its files begin.

    There are a few beginnings for each month, and a filter on them reaches the scan,
    which then skips other months."""
    start = F.regexp_extract("source_file", FILE_MONTH_PATTERN, 0).alias("start")
    starts: dict[str, Column] = {}
    for month, name in P.with_month(usage).select("Month", start).distinct().orderBy("Month", "start").collect():
        begins = F.col("source_file").startswith(name)
        starts[month] = starts[month] | begins if month in starts else begins
    return {month: usage.where(begins) for month, begins in starts.items()}


def month_increment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered month into a fresh panel table one month at a
    time, newest first, loading one month twice to show a rerun adds
    nothing; return the resulting panel."""
    usage = read_usage(spark, data_dir)
    months = P.month_catalog(usage)
    table = f"{sinks.new_run_dir(spark, 'panel-table')}/panel"
    order = list(reversed(months.months)) + [months.months[0]]
    rows = rows_of_months(usage)
    for m in order:
        load_month(spark, rows[m], m, table)
    return read_panel_table(spark, table)
