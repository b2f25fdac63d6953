"""The customer-month panel: extract rows stamped with their month.

The month of a row comes from its extract's file name. The list of months is
small (one entry per calendar month delivered), so it is computed once with
a single aggregation over the file-name column and then travels inside the
plan as literals: the month index becomes a map lookup and the history,
recent and future slices become month filters, with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.config import DEFAULT_CONFIG, PANEL_COLUMNS, USAGE_COLUMNS, RetentionConfig
from tagflow.functions.dates import new_customer_flag, parse_first_seen, year_month
from tagflow.functions.periods import lookup, month_from_file_name


@dataclass(frozen=True)
class MonthCatalog:
    """The delivered months in calendar order; index 0 is the earliest."""

    months: tuple
    # A catalog used only to stamp rows may hold a single month.
    require_history: bool = True

    def __post_init__(self):
        if self.require_history and len(self.months) < 2:
            raise ValueError(
                f"at least two months are needed (history and future); got {list(self.months)}"
            )

    @property
    def n(self) -> int:
        return len(self.months)

    @property
    def future(self) -> str:
        return self.months[-1]

    @property
    def recent(self) -> str:
        return self.months[-2]

    @property
    def history(self) -> tuple:
        return self.months[:-1]

    def index(self, month: Column) -> Column:
        return lookup({m: i for i, m in enumerate(self.months)}, month).cast("int")

    def upto(self, k: int) -> "MonthCatalog":
        """The catalog as of month index k (months 0..k)."""
        return MonthCatalog(self.months[: k + 1])


def month_catalog_from_names(names: DataFrame, name_col: str = "source_file") -> MonthCatalog:
    """Months denoted by the file names in `names`; fails on a name that does
    not parse or when fewer than two months are present.

    Runs one aggregation; only the distinct months and at most a few bad
    names reach the driver.
    """
    # A row per month, plus one (Month null) carrying an example of a name that
    # does not parse. Names repeat on every row of a file, so each is parsed once;
    # the number of files keeps them distinct, which the other columns do not need.
    rows = (
        names.select(F.col(name_col).alias("name"))
        .distinct()
        .groupBy(month_from_file_name(F.col("name")).alias("Month"))
        .agg(F.min("name").alias("example"), F.count("name").alias("files"))
        .collect()
    )
    bad = [r["example"] for r in rows if r["Month"] is None]
    if bad:
        raise ValueError(f"extract file name without a year-month token: {bad[0]}")
    return MonthCatalog(tuple(sorted(r["Month"] for r in rows)))


def month_catalog_from_months(df: DataFrame, col: str = "Month") -> MonthCatalog:
    """Catalog of the distinct values of a `yyyyMM` column."""
    months = sorted(r[0] for r in df.select(F.col(col).cast("string")).distinct().collect())
    return MonthCatalog(tuple(months))


def month_catalog(usage: DataFrame, extra_names: DataFrame | None = None) -> MonthCatalog:
    """Month catalog of the extract rows, optionally also counting the files of
    a delivery log (`file_name`), so a month delivered only as header-only
    files still takes an index."""
    names = usage.select(F.col("source_file").alias("name"))
    if extra_names is not None:
        names = names.unionByName(extra_names.select(F.col("file_name").alias("name")))
    return month_catalog_from_names(names, "name")


def with_month(usage: DataFrame) -> DataFrame:
    """Add `Month` (yyyyMM text) from the row's `source_file`; a name that
    does not parse fails the query."""
    m = month_from_file_name(F.col("source_file"))
    return usage.withColumn("Month", F.coalesce(m, F.raise_error(F.concat(F.lit("bad extract file name: "), F.col("source_file")))))


def stamp_panel(
    usage: DataFrame,
    months: MonthCatalog,
    config: RetentionConfig = DEFAULT_CONFIG,
    keep: tuple = (),
) -> DataFrame:
    """The 20-column panel from raw extract rows.

    Repeated rows stay. `keep` names extra raw columns to carry along after
    the panel columns (for example `source_file`).
    """
    first_seen = parse_first_seen(F.col("First_Seen"), config.first_seen_formats)
    df = with_month(usage)
    df = df.select(
        *[c for c in USAGE_COLUMNS if c != "First_Seen"],
        first_seen.alias("First_Seen"),
        "Month",
        *keep,
    )
    df = df.withColumns(
        {
            "Month_Idx": months.index(F.col("Month")),
            "First_Seen_Month": year_month(F.col("First_Seen")),
        }
    ).withColumn("New_Cust_Flag", new_customer_flag(F.col("Month"), F.col("First_Seen_Month")))
    return df.select(*PANEL_COLUMNS, *keep)


def history_slice(panel: DataFrame, months: MonthCatalog) -> DataFrame:
    """Every month but the last."""
    return panel.where(F.col("Month").isin(list(months.history)))


def month_slice(panel: DataFrame, month: str, suffix: str, keep_null_tag: bool = True) -> DataFrame:
    """Rows of one month as `Tag_ID, Month_Idx, Txn_Cost_<suffix>,
    Txn_Count_<suffix>`; not aggregated, repeats kept."""
    df = panel.where(F.col("Month") == F.lit(month))
    if not keep_null_tag:
        df = df.where(F.col("Tag_ID").isNotNull())
    return df.select(
        "Tag_ID",
        "Month_Idx",
        F.col("Txn_Cost").alias(f"Txn_Cost_{suffix}"),
        F.col("Txn_Count").alias(f"Txn_Count_{suffix}"),
    )


def future_slice(panel: DataFrame, months: MonthCatalog) -> DataFrame:
    """The last month's rows."""
    return month_slice(panel, months.future, "Future")


def recent_slice(panel: DataFrame, months: MonthCatalog) -> DataFrame:
    """The next-to-last month's rows."""
    return month_slice(panel, months.recent, "Recent")


def first_rows_per_customer(history: DataFrame, k: int = 3) -> DataFrame:
    """Each (Tag_ID, Vehicle_Type) pair's first k history rows by month.

    Spark plans this as a per-group limit before the window, so a customer
    with many rows never has more than k of them sorted.
    """
    w = Window.partitionBy("Tag_ID", "Vehicle_Type").orderBy("Month_Idx")
    return (
        history.where(F.col("Tag_ID").isNotNull() & F.col("Vehicle_Type").isNotNull())
        .withColumn("Rank_In_Group", F.row_number().over(w))
        .where(F.col("Rank_In_Group") <= k)
    )
