"""Exact, reproducible train/test split.

Exactly ceil(share * n) rows are flagged TEST, where a row with a number of
copies counts as that many. Each row gets a seeded 64-bit hash of its content;
copies are ordered by (bucket of the hash, hash, content) and the first
ceil(share * n) in that order are TEST. Instead of one global window, copies are
counted inside hash buckets, and the sizes of the buckets before (a table of at
most `buckets` rows, broadcast) give each row its place. The result depends only
on the seed and the row contents: not on partitioning, row order or reruns.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.operators.skew import COPIES


def train_test_flag(
    df: DataFrame,
    keys: list[str],
    test_share: float = 0.2,
    seed: int = 42,
    buckets: int = 4096,
    flag_col: str = "Train_Test_Flag",
) -> DataFrame:
    """Add `flag_col`: 'TEST' for exactly ceil(test_share * n) copies, else
    'TRAIN'. A row whose copies fall on both sides becomes two rows. Without a
    column of copies every row counts once.

    `keys` should cover every column that distinguishes rows in the output.
    """
    if COPIES not in df.columns:
        once = df.withColumn(COPIES, F.lit(1).cast("long"))
        return train_test_flag(once, keys, test_share, seed, buckets, flag_col).drop(COPIES)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    hashed = df.withColumn("__h", h).withColumn("__b", F.pmod(F.col("__h"), F.lit(buckets)))
    sizes = hashed.groupBy("__b").agg(F.sum(COPIES).alias("__cnt"))
    order_all = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = sizes.withColumns(
        {
            "__before": F.sum("__cnt").over(order_all) - F.col("__cnt"),
            "__n": F.sum("__cnt").over(Window.partitionBy()),
        }
    )
    # ceil(share * n) without floating error for shares like 0.2.
    num, den = _fraction(test_share)
    sizes = sizes.select("__b", "__before", F.floor((F.col("__n") * num + (den - 1)) / den).alias("__t"))
    order = Window.partitionBy("__b").orderBy("__h", *[F.col(k).asc_nulls_first() for k in keys])
    before = F.col("__before") + F.sum(COPIES).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col(COPIES)
    test = F.greatest(F.lit(0), F.least(F.col(COPIES), F.col("__t") - F.col("__before")))
    parts = F.array(F.struct(F.lit("TEST").alias("f"), test.alias("n")), F.struct(F.lit("TRAIN").alias("f"), (F.col(COPIES) - test).alias("n")))
    placed = hashed.join(F.broadcast(sizes), "__b").withColumn("__before", before).withColumn("__part", F.explode(parts))
    return placed.where("__part.n > 0").select(
        *[c for c in df.columns if c != COPIES], F.col("__part.f").alias(flag_col), F.col("__part.n").cast("long").alias(COPIES)
    )


def _fraction(x: float, max_den: int = 1_000_000) -> tuple[int, int]:
    f = Fraction(x).limit_denominator(max_den)
    return f.numerator, f.denominator


def test_rows(n: int, test_share: float = 0.2) -> int:
    """ceil(test_share * n), the number of TEST rows of n."""
    num, den = _fraction(test_share)
    return -(-n * num // den) if n else 0
