"""The spread join and the split by copies against their plain versions."""

from collections import Counter

from pyspark.sql import functions as F

from tagflow.operators.skew import expand_copies, spread_left_join
from tagflow.operators.split import test_rows as expected_test_rows
from tagflow.operators.split import train_test_flag


def joined_rows(df):
    """Each pair as often as both sides' copies say."""
    counts = Counter()
    for r in df.collect():
        counts[r.k, r.l, r.r] += r.copies * (r.n or 1)
    return counts


def test_spread_join_equals_join(spark):
    left = spark.createDataFrame([("hot", i, i % 3 * 20 + 1) for i in range(40)] + [("a", 1, 1), ("b", 2, 90), (None, 3, 2)], "k string, l int, copies long")
    right = spark.createDataFrame([("hot", i, i % 4 * 9 + 1) for i in range(30)] + [("a", 10, 1), ("a", 11, 50), (None, 9, 1)], "k string, r int, n long")
    joined = spread_left_join(left, right, "k", "n", piece_rows=7, task_rows=500)
    assert joined.columns == ["k", "l", "copies", "r", "n"]
    assert joined_rows(joined) == joined_rows(left.join(right, "k", "left"))
    assert spread_left_join(left.limit(0), right, "k", "n").count() == 0
    assert joined_rows(spread_left_join(left, right.limit(0), "k", "n")) == joined_rows(left.join(right.limit(0), "k", "left"))


def test_hot_key_is_written_by_many_tasks(spark):
    """With the session's own settings, which merge small inputs into few tasks."""
    left = spark.createDataFrame([("hot", i, 1) for i in range(60)] + [("hot", 99, 440)], "k string, l int, copies long")
    right = spark.createDataFrame([("hot", i, 2) for i in range(200)], "k string, r int, n long")
    joined = spread_left_join(left, right, "k", "n", piece_rows=20, task_rows=10_000)
    written = expand_copies(joined.withColumn("copies", F.col("copies") * F.col("n")))
    tasks = [r["count"] for r in written.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 500 * 400 and len(tasks) >= 15 and max(tasks) < 25_000


def test_split_counts_copies(spark):
    rows = [(i, i % 7 + 1) for i in range(50)] + [(99, 500), (None, 3)]
    df = spark.createDataFrame(rows, "x int, copies long")
    flagged = expand_copies(train_test_flag(df, ["x"], buckets=8))
    n = sum(c for _, c in rows)
    assert Counter(r.x for r in flagged.collect()) == Counter({x: c for x, c in rows})
    assert flagged.where("Train_Test_Flag = 'TEST'").count() == expected_test_rows(n)
    again = expand_copies(train_test_flag(df.repartition(7), ["x"], buckets=8))
    assert flagged.exceptAll(again).count() == 0
