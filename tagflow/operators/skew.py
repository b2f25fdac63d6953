"""Equi-joins whose output for a few keys is the product of many rows on both
sides.

The retention table joins each customer to every row of its tag in the future
month and then in the recent month. For an ordinary tag that is one row; for the
placeholder tag of unassigned reads it is a large product. Rows that are equal
are carried as one row with a number of copies and written out again at the end.
A key with many rows on either side is cut into cells: its left rows are dealt
into pieces, its right rows too, and every pair of pieces is joined by itself. The
cells go to as many tasks as the output needs, which is worked out from the row
counts: the input of such a join says little about what it writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.sources.sinks import stage

COPIES, PART = "copies", "__part"
# Copies of one key in a piece of either side; a cell has the square of it at most.
PIECE_ROWS = 400
# Output rows that a task should write, copies counted.
TASK_ROWS = 1_000_000


def cut_copies(df: DataFrame, copies: str, most: int) -> DataFrame:
    """Rows that stand for more than `most` copies as several, numbered in PART."""
    parts = F.sequence(F.lit(0).cast("long"), F.floor((F.col(copies) - 1) / most))
    return df.withColumn(PART, F.explode(parts)).withColumn(copies, F.least(F.lit(most).cast("long"), F.col(copies) - F.col(PART) * most))


def spread_left_join(left: DataFrame, right: DataFrame, key: str, right_copies: str, piece_rows: int = PIECE_ROWS, task_rows: int = TASK_ROWS) -> DataFrame:
    """`left.join(right, key, "left")` in which no task writes many more than
    `task_rows` rows, whatever their keys. Left rows count as often as `COPIES`
    says, right ones as often as `right_copies`; a row of many copies may come out
    as several.

    Both inputs are written to the shared folder first: each is computed once,
    and the pieces are dealt from stored values, so a repeated task deals them
    the same way.
    """
    spark, columns = left.sparkSession, [*left.columns, *[c for c in right.columns if c != key]]
    left = stage(cut_copies(left, COPIES, piece_rows), spark, "join-left")
    right = stage(cut_copies(right.where(F.col(key).isNotNull()), right_copies, piece_rows), spark, "join-right")

    def weights(df: DataFrame, copies: str, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.sum(copies).alias(name))

    def pieces(weight: str) -> Column:
        return F.ceil(F.col(weight) / piece_rows)

    # Keys without a right row have no right weight.
    shape = stage(weights(left, COPIES, "__lw").join(weights(right, right_copies, "__rw"), key, "left"), spark, "join-shape")
    rows = shape.agg(F.sum(F.col("__lw").cast("double") * F.coalesce("__rw", F.lit(1)))).first()[0] or 0
    cell, tasks = [key, "__l", "__r"], int(rows // task_rows) + 1

    def numbers(weight: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.greatest(pieces(weight), F.lit(1)) - 1)

    # Each row goes to its own piece, once for every piece of the other side. A
    # null key has no weights; its rows are dealt like those without a match.
    left_cells = left.join(shape, key, "left").select(
        *left.columns,
        F.col("__rw").isNull().alias("__alone"),
        F.pmod(F.xxhash64(*left.columns), F.coalesce(pieces("__lw"), F.lit(tasks))).alias("__l"),
        F.explode(F.coalesce(numbers("__rw"), F.array(F.lit(0).cast("long")))).alias("__r"),
    )
    right_cells = right.join(shape, key).select(
        *right.columns, F.pmod(F.xxhash64(*right.columns), pieces("__rw")).alias("__r"), F.explode(numbers("__lw")).alias("__l"), F.lit(True).alias("__hit")
    ).drop(PART)
    # A number of tasks that is asked for is not reduced again for its small input.
    joined = left_cells.repartition(tasks, *cell).join(right_cells.repartition(tasks, *cell), cell, "left")
    return joined.where("__alone OR __hit").select(*columns)


def expand_copies(df: DataFrame) -> DataFrame:
    """Each row as often as its number of copies says."""
    return df.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col(COPIES)))).drop("__copy", COPIES)


def expand_evenly(df: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """`expand_copies` for rows whose copies nothing has dealt yet: a row of very
    many copies is written out by several tasks."""
    cut = cut_copies(df, COPIES, task_rows // 10)
    rows = df.agg(F.sum(COPIES)).first()[0] or 0
    return expand_copies(cut.repartition(int(rows // task_rows) + 1, *cut.columns).drop(PART))
