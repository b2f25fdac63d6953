"""Writing and removal of staged tables, and the retention classifier, which uses it."""

import pytest
from pyspark.sql import functions as F
from tagflow.operators.panel import MonthCatalog
from tagflow.sources.panel_store import PANEL, write_panel
from tagflow.sources.sinks import folder_names, new_run_dir, passing_stages, shared_dir, stage, stage_last


def test_only_results_outlive_their_block(spark):
    runs = lambda: {n.rsplit("-", 1)[0] for n in folder_names(spark, f"{shared_dir(spark)}/tagflow-runs") if n.startswith("passing")}
    with passing_stages(spark):
        with passing_stages(spark):
            inner = stage_last(stage(spark.range(5), spark, "passing-step"), spark, "passing-inner")
        assert runs() == {"passing-inner"} and inner.count() == 5
        result = stage_last(inner.selectExpr("id + 1 AS id"), spark, "passing-result")
    assert runs() == {"passing-result"} and result.count() == 5
    with pytest.raises(ZeroDivisionError), passing_stages(spark):
        stage(result, spark, "passing-failed")
        1 / 0
    assert runs() == {"passing-result"}


def test_panel_rows_are_written_by_the_task_that_read_them(spark):
    rows = spark.range(0, 400, 1, 4).select("id", F.spark_partition_id().alias("task"), F.concat(F.lit("20160"), F.col("id") % 2 + 1).alias("Month"))
    path = new_run_dir(spark, "panel")
    write_panel(rows, MonthCatalog(("201601", "201602")), path)
    files = spark.read.parquet(f"{path}/{PANEL}").groupBy("_metadata.file_path").agg(F.count_distinct("task").alias("tasks"), F.count("id").alias("n"))
    assert [(r.tasks, r.n) for r in files.collect()] == [(1, 50)] * 8
