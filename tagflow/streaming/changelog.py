"""Exactly-once result tables for streaming aggregations.

A streaming aggregation in update mode emits, per micro-batch, the new
value of every key that changed. `changelog_sink` appends those rows to a
table under a folder named by the batch id, overwriting that folder if the
batch is replayed after a restart, so a replay never adds rows twice.
`read_latest` resolves the table to the newest value of each key. State
lives in Spark's checkpointed state store; the table only holds results.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.sources.sinks import folder_names, path_exists

BATCH_COL = "__batch"
# Batches after which a compacted log is summed up again.
COMPACT_EVERY = 20


def changelog_sink(table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending a batch's rows to `table`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/{BATCH_COL}={batch_id:012d}")

    return write


def read_latest(spark: SparkSession, table: str, keys: list[str], schema=None) -> DataFrame:
    """The newest row of each key in a changelog table."""
    df = spark.read.option("basePath", table).parquet(table)
    values = [c for c in df.columns if c not in keys and c != BATCH_COL]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("v")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compacted_sink(log: str, reduce_rows: Callable[[DataFrame], DataFrame], every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that adds a batch's rows to the change log at `log`.

    `reduce_rows` leaves the rows that still matter, such as the latest of each
    key. After every few batches the whole log is summed up in that way, so readers
    need the last summary and the batches since. A batch that is replayed writes
    the same folders again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batches/{BATCH_COL}={batch_id:012d}")
        if (batch_id + 1) % every == 0:
            so_far = read_log(batch.sparkSession, log, batch_id)
            reduce_rows(so_far).write.mode("overwrite").parquet(f"{log}/summaries/{batch_id:012d}")

    return write


def read_log(spark: SparkSession, log: str, before: int | None = None) -> DataFrame | None:
    """What a log of `compacted_sink` holds: its newest complete summary and the
    batches since; None for a log without batches. With `before`, only summaries of
    earlier batches count."""
    batches = folder_names(spark, f"{log}/batches")
    summaries = [s for s in folder_names(spark, f"{log}/summaries") if path_exists(spark, f"{log}/summaries/{s}/_SUCCESS")]
    summaries = [s for s in summaries if before is None or int(s) < before]
    last = max(summaries, default="")
    paths = [f"{log}/batches/{b}" for b in batches if b.split("=")[1] > last] + [f"{log}/summaries/{last}"] * bool(last)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(spark.read.parquet, paths)) if paths else None


def run_available(query, checkpoint: str, sink: Callable | None = None, output_mode: str = "update", path: str | None = None, partition_by=None):
    """Run a streaming DataFrame over all data available now and stop.

    With `sink`, batches go to that foreachBatch function; otherwise rows
    are appended to Parquet files at `path` (Spark's file sink, which is
    exactly-once through its own commit log).
    """
    w = query.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if sink is not None:
        w = w.outputMode(output_mode).foreachBatch(sink)
    else:
        w = w.outputMode("append").format("parquet").option("path", path)
        if partition_by:
            w = w.partitionBy(*partition_by)
    q = w.start()
    q.awaitTermination()
    return q
