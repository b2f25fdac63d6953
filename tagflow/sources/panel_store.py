"""The customer-month panel staged as a Parquet table, once per input.

Parsing the extract rows (file names, First_Seen text) is the row-level
work every job starts with. The panel is written once, partitioned by
Month, into the session's shared folder, under a key made of the input's
path, size and modification time; later jobs over the same input read it
with column and partition pruning (a history-only job reads only history
partitions, a future-month slice reads one). A changed input gets a new key.
Every writer has a folder of its own under that key, and readers take the first
one that is complete, so they never see part of a panel and jobs that stage the
same input at once do not disturb each other. The list of months is stored with
the panel.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tagflow.config import COST_COLUMNS, COUNT_COLUMNS, DEFAULT_CONFIG, PANEL_COLUMNS, RetentionConfig
from tagflow.operators import panel as P
from tagflow.sources.sinks import shared_dir
from tagflow.sources.tables import USAGE_TABLE, read_usage, table_path

# A stored panel has its rows and its list of months side by side.
PANEL, MONTHS = "panel", "months"
PANEL_TYPES = {"First_Seen": "timestamp_ntz", "Month_Idx": "int"} | dict.fromkeys(COUNT_COLUMNS, "bigint") | dict.fromkeys(COST_COLUMNS, "decimal(18,2)")
PANEL_SCHEMA = ", ".join(f"{c} {PANEL_TYPES.get(c, 'string')}" for c in PANEL_COLUMNS)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def input_signature(spark: SparkSession, path: str) -> str:
    """Qualified path, total size and latest modification time of a file or
    folder."""
    fs, p, _ = _fs(spark, path)
    status = fs.getFileStatus(p)
    if status.isDirectory():
        summary = fs.getContentSummary(p)
        size = summary.getLength()
        files = fs.listFiles(p, True)
        mtime = 0
        while files.hasNext():
            mtime = max(mtime, files.next().getModificationTime())
    else:
        size, mtime = status.getLen(), status.getModificationTime()
    return f"{fs.makeQualified(p).toString()}|{size}|{mtime}"


def _complete_copy(spark: SparkSession, store: str) -> str | None:
    """The first copy in `store` that was written to its end."""
    fs, p, jvm = _fs(spark, store)
    if not fs.exists(p):
        return None
    copies = sorted(st.getPath().toString() for st in fs.listStatus(p))
    return next((c for c in copies if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{c}/{PANEL}/_SUCCESS"))), None)


def write_panel(panel: DataFrame, months: P.MonthCatalog, path: str) -> None:
    """Store a panel with its list of months at `path`, the rows last.

    The list also has months that no row belongs to, such as that of a file with
    only a header. Each task writes the rows it has read, a file for each of their
    months: a panel is too large to be shuffled only for fewer files."""
    spark = panel.sparkSession
    spark.createDataFrame([(m,) for m in months.months], "Month string").coalesce(1).write.mode("error").parquet(f"{path}/{MONTHS}")
    panel.write.mode("error").partitionBy("Month").parquet(f"{path}/{PANEL}")


def read_panel(spark: SparkSession, path: str) -> tuple[DataFrame, P.MonthCatalog]:
    """The panel and the months that `write_panel` stored."""
    panel = spark.read.schema(PANEL_SCHEMA).parquet(f"{path}/{PANEL}").select(*PANEL_COLUMNS)
    return panel, P.month_catalog_from_months(spark.read.parquet(f"{path}/{MONTHS}"))


def staged_panel(
    spark: SparkSession, data_dir: str, config: RetentionConfig = DEFAULT_CONFIG
) -> tuple[DataFrame, P.MonthCatalog]:
    """(panel, month catalog) of the extract rows in `data_dir`, staged once.

    Fails like the loader on a malformed file name, fewer than two months or
    First_Seen text in no accepted format."""
    src = table_path(data_dir, USAGE_TABLE)
    sig = input_signature(spark, src) + "|" + "|".join(config.first_seen_formats)
    key = hashlib.sha1(sig.encode()).hexdigest()[:20]
    store = f"{shared_dir(spark).rstrip('/')}/tagflow-panels/{key}"
    root = _complete_copy(spark, store)
    if root is None:
        usage = read_usage(spark, data_dir)
        months = P.month_catalog(usage)
        write_panel(P.stamp_panel(usage, months, config), months, f"{store}/{uuid.uuid4().hex}")
        root = _complete_copy(spark, store)
    return read_panel(spark, root)
