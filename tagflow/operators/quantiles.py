"""Exact quantiles per key, also for keys with very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, percents: dict[str, int], width: int) -> DataFrame:
    """One row per key with a column for each entry of `percents`: the smallest
    value that at least that many percent of the key's rows do not exceed.

    Values are whole numbers; keys and values are not null. Rows are counted in
    steps of `width` first, which tells the step that holds the quantile. Only the
    distinct values of that step are put in order, so no task sorts all rows of a key.
    """
    values = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")).withColumn("step", F.floor(F.col(value) / width))
    of_key = Window.partitionBy(*keys)
    up_to = of_key.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = values.groupBy(*keys, "step").agg(F.sum("n").alias("in_step"))
    steps = steps.withColumns({"reached": F.sum("in_step").over(up_to), "total": F.sum("in_step").over(of_key)})
    ranks = [F.struct(F.lit(name).alias("name"), F.ceil(F.col("total") * percent / 100).alias("rank")) for name, percent in percents.items()]
    wanted = steps.withColumn("q", F.explode(F.array(*ranks))).where("q.rank <= reached AND q.rank > reached - in_step")
    wanted = wanted.select(*keys, "step", "q.name", (F.col("q.rank") - F.col("reached") + F.col("in_step")).alias("rank"))

    within = Window.partitionBy(*keys, "step", "name").orderBy(value)
    found = values.join(wanted, [*keys, "step"]).withColumn("at", F.sum("n").over(within)).where("at >= rank")
    return found.groupBy(*keys).agg(*[F.min(F.when(F.col("name") == name, F.col(value))).alias(name) for name in percents])
