"""Shared plumbing of the jobs: loading a run's plan and writing outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tagflow.config import DEFAULT_CONFIG, RetentionConfig
from tagflow.plans.retention import RetentionPlan
from tagflow.sources import sinks
from tagflow.sources.panel_store import staged_panel


def retention_plan(spark: SparkSession, data_dir: str, config: RetentionConfig = DEFAULT_CONFIG) -> RetentionPlan:
    """Plan of one retention run over the stored extract rows in `data_dir`,
    reading the staged panel."""
    panel, months = staged_panel(spark, data_dir, config)
    return RetentionPlan(panel, months, config)


def write_and_read_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write `df` as text with a header and return it read back with the same
    schema."""
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    sinks.write_csv(df, path)
    return sinks.read_csv(spark, path, schema)


def write_and_read_parquet(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    # The declared schema keeps partition columns at their written type.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
