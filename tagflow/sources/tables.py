"""Readers for the stored tables the jobs start from.

`tag_month_usage` holds the monthly extracts stacked, one row per delivered
row, with the extract's base name in `source_file`; `extract_files` is the
delivery log; `usage_restatements` the corrections sent later. All three are
Parquet, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

USAGE_TABLE = "tag_month_usage"
EXTRACT_LOG_TABLE = "extract_files"
RESTATEMENT_TABLE = "usage_restatements"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked monthly extract rows."""
    return read_table(spark, data_dir, USAGE_TABLE)


def read_extract_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery log, one row per extract file received."""
    return read_table(spark, data_dir, EXTRACT_LOG_TABLE)


def read_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections of delivered usage rows."""
    return read_table(spark, data_dir, RESTATEMENT_TABLE)
