"""Exact token-length histogram of a corpus, and what follows from it for every
context limit."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagflow.llm.arrow import with_text_columns
from tagflow.llm.bpe import read_ranks, vocabulary_path, worker_encoder
from tagflow.sources.sinks import stage
from tagflow.sources.tables import read_table

# Lengths summed in one window before the sums of such ranges are added up.
RANGE = 4096


def with_token_count(docs: DataFrame, vocabulary: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with n_tokens, the encoded length of the whole text (0 for null
    and empty texts). A column of that name is replaced."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def open_task():
        encoder = worker_encoder(ranks.value)
        return lambda texts: [pa.array([len(encoder.encode(t or "")) for t in texts.to_pylist()], pa.int64())]

    return with_text_columns(docs, text_col, T.StructType([T.StructField("n_tokens", T.LongType())]), open_task, keep)


def length_histogram(counted: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """One row per length that occurs: n_tokens, n_docs, and the sums from that
    length on, docs_from and tokens_from; all_docs and all_tokens are the totals.

    An empty table has no rows; a null length counts as 0. The suffix sums run
    over ranges of lengths first and then over the ranges, so no task holds the
    whole histogram.
    """
    counts = counted.groupBy(F.coalesce(length_col, F.lit(0)).cast("long").alias("n_tokens")).agg(F.count(F.lit(1)).alias("n_docs"))
    # Written first, as it is used twice and the texts should be encoded once.
    counts = stage(counts, counted.sparkSession, "token-lengths").withColumn("range", F.floor(F.col("n_tokens") / RANGE))
    tokens = F.col("n_docs") * F.col("n_tokens")
    ranges = counts.groupBy("range").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    longest_first = Window.orderBy(F.desc("range"))
    above = longest_first.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = longest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    zero = F.lit(0).cast("long")
    ranges = ranges.select(
        "range",
        *[F.coalesce(F.sum(c).over(above), zero).alias(c) for c in ("docs", "tokens")],
        *[F.sum(c).over(everywhere).alias(f"all_{c}") for c in ("docs", "tokens")],
    )
    within = Window.partitionBy("range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.join(ranges, "range").select(
        "n_tokens", "n_docs", (F.col("docs") + F.sum("n_docs").over(within)).alias("docs_from"), (F.col("tokens") + F.sum(tokens).over(within)).alias("tokens_from"), "all_docs", "all_tokens"
    )


def limit_report(histogram: DataFrame) -> DataFrame:
    """The histogram with, for each length as the context limit: share_within
    (documents that fit whole) and tokens_within (tokens left when longer
    documents are cut at the limit)."""
    longer_docs, longer_tokens = F.col("docs_from") - F.col("n_docs"), F.col("tokens_from") - F.col("n_docs") * F.col("n_tokens")
    return histogram.select(
        *histogram.columns,
        (1 - longer_docs / F.col("all_docs")).alias("share_within"),
        (F.col("all_tokens") - longer_tokens + longer_docs * F.col("n_tokens")).alias("tokens_within"),
    )


def answer_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Per limit: documents cut, and tokens left after cutting."""
    asked = histogram.withColumn("context_limit", F.explode(F.lit(limits).cast("array<long>")))
    cut = F.when(F.col("n_tokens") > F.col("context_limit"), F.col("n_docs")).otherwise(0)
    kept = F.col("n_docs") * F.least("n_tokens", "context_limit")
    return asked.groupBy("context_limit").agg(F.sum(cut).alias("docs_cut"), F.sum(kept).alias("tokens_within"))


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """Per share q: the smallest length that at least q of the documents do not
    exceed, exactly."""
    asked = histogram.withColumn("share", F.explode(F.lit(shares).cast("array<double>")))
    within = F.col("all_docs") - F.col("docs_from") + F.col("n_docs")
    return asked.where(within >= F.col("share") * F.col("all_docs")).groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents have each encoded length, with totals, shares and
    truncated totals for that length as the context limit."""
    docs = read_table(spark, data_dir, "documents")
    return limit_report(length_histogram(with_token_count(docs, vocabulary_path(), keep=[])))
