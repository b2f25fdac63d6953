"""How filters of a corpus act on each other when applied one after another.

For each part of the corpus and each filter, the rows that fail it are kept as a
sorted list of row numbers, cut into ranges of numbers so that no list outgrows a
task. What a filter removes after some others is the growth of a union of lists.
The unions of every set of filters are merged within each range: the shorter list
is searched in the longer one, each search going on from where the last one
ended. Sizes of ranges add up, and answer every order of the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagflow.llm.arrow import fold_table, text_buffer, with_text_columns, word_hashes
from tagflow.sources.sinks import stage
from tagflow.sources.tables import read_table

# A range has the numbers that agree above this many bits.
RANGE_BITS = 16
WORD_BREAKS = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#$%&*|"


def _merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of two sorted lists without repeats."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    at = np.searchsorted(long, short)
    new = at == len(long)
    new[~new] = long[at[~new]] != short[~new]
    return np.insert(long, at[new], short[new])


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many numbers two such lists have in common."""
    return len(a) + len(b) - len(_merge(a, b))


def _union_sizes(failing: list[np.ndarray], marked: list[np.ndarray]) -> Iterator[tuple[int, ...]]:
    """For every set of filters, as a bit mask: the size of their lists' union,
    and how much of it each marked list holds."""
    unions = [np.zeros(0, np.int64)]
    for mask in range(1, 1 << len(failing)):
        last = mask.bit_length() - 1
        unions.append(_merge(unions[mask ^ (1 << last)], failing[last]))
    for mask, union in enumerate(unions):
        yield mask, len(union), *(_shared(union, m) for m in marked)


def union_sizes(rows: DataFrame, part_col: str, filters: list[str], marks: list[str], id_col: str = "row_id") -> DataFrame:
    """Per part and set of filters (`mask`; the first filter is its lowest bit):
    `failing`, the rows that fail any of them, how many of those have each mark,
    and `docs`, all rows of the part.

    `id_col` numbers the rows, without repeats. Filters and marks are boolean
    columns; null is false."""
    ranges = rows.groupBy(F.col(part_col).alias("part"), F.shiftright(id_col, RANGE_BITS).alias("range"))
    lists = ranges.agg(
        F.count(F.lit(1)).alias("docs"), *[F.array_sort(F.collect_list(F.when(F.col(c), F.col(id_col)))).alias(f"ids_{i}") for i, c in enumerate((*filters, *marks))]
    ).drop("range")
    sums = ["docs", "failing", *marks]
    schema = T.StructType([lists.schema["part"], T.StructField("mask", T.IntegerType()), *[T.StructField(c, T.LongType()) for c in sums]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, docs, *ids = [batch.column(k)[i] for k in range(batch.num_columns)]
                ids = [x.values.to_numpy(zero_copy_only=False) for x in ids]
                columns = list(zip(*_union_sizes(ids[: len(filters)], ids[len(filters) :]), strict=True))
                n = len(columns[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * n, part.type), pa.array(columns[0], pa.int32()), pa.array([docs.as_py()] * n), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                    names=schema.names,
                )

    return lists.mapInArrow(run, schema).groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in sums])


def every_order(sizes: DataFrame, letters: str, marks: list[str]) -> DataFrame:
    """One row per part, order of the filters (each named by its letter, in the
    order in which `union_sizes` had them) and step:

    kept and removed by that step; redundant, rows that fail its filter but were
    removed earlier; unique_fails, rows that fail no other filter; <mark>_lost,
    marked rows that the step removes; and shapley, what its filter removes in all
    orders together."""
    counted = F.struct("failing", *marks)
    parts = sizes.groupBy("part").agg(F.max("docs").alias("docs"), F.map_from_entries(F.collect_list(F.struct("mask", counted))).alias("of"))
    orders = F.lit(["".join(p) for p in permutations(letters)])
    steps = parts.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))

    def bit(letter: Column) -> Column:
        return F.pow(F.lit(2), F.position(letter, F.lit(letters)) - 1).cast("int")

    earlier = F.transform(F.sequence(F.lit(1), F.col("step")), lambda i: F.when(i < F.col("step"), bit(F.substring("filter_order", i, F.lit(1)))).otherwise(0))
    steps = steps.withColumns({"before": F.aggregate(earlier, F.lit(0), lambda a, b: a + b), "own": bit(F.substring("filter_order", F.col("step"), F.lit(1)))})
    of = lambda mask: F.element_at("of", mask)
    after, before, own, everything = of(F.col("before") + F.col("own")), of(F.col("before")), F.col("own"), F.lit((1 << len(letters)) - 1)
    steps = steps.withColumn("removed", after["failing"] - before["failing"])
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("docs") - after["failing"]).alias("kept"),
        "removed",
        (of(own)["failing"] - F.col("removed")).alias("redundant"),
        (of(everything)["failing"] - of(everything - own)["failing"]).alias("unique_fails"),
        *[(after[m] - before[m]).alias(f"{m}_lost") for m in marks],
        F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley"),
    )


def _per_text(counts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the values that belong to each text."""
    return np.diff(np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))[at])


def text_filters(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` without the text but with whether it fails each of these filters
    (a null text is an empty one):

    short: under 50 words; repetitive: fewer than 65 different words in 100;
    shouting: more than 5 capitals A-Z in 100 characters; symbols: any of #$%&*|."""
    names = ("short", "repetitive", "shouting", "symbols")
    fold = fold_table(WORD_BREAKS, lower=False)
    fold[0] = 255  # part of a word; no text has this byte
    symbols = np.zeros(256, bool)
    symbols[list(SYMBOLS)] = True

    def compute(texts: pa.Array) -> list[pa.Array]:
        data, at = text_buffer(texts)
        hashes, first = word_hashes(data, at, fold)
        words = np.diff(first)
        text_no = np.repeat(np.arange(len(words)), words)
        order = np.lexsort((hashes, text_no))
        changes = np.ones(len(order), bool)
        changes[1:] = (np.diff(hashes[order]) != 0) | (np.diff(text_no[order]) != 0)
        distinct = _per_text(changes, first)
        capitals, chars = _per_text((data >= 65) & (data <= 90), at), _per_text((data & 0xC0) != 0x80, at)
        failed = words < 50, 100 * distinct < 65 * words, 100 * capitals > 5 * chars, _per_text(symbols[data], at) > 0
        return [pa.array(f) for f in failed]

    fields = T.StructType([T.StructField(n, T.BooleanType()) for n in names])
    return with_text_columns(docs, text_col, fields, lambda: compute, [c for c in docs.columns if c != text_col])


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every order of five filters on every source: A short, B repetitive, C
    shouting, D symbols (see `text_filters`), and E copy: the text is that of a
    document with a smaller id, wherever that is.

    A null source counts as an empty name and a null text as an empty text. A null
    id is neither smaller nor greater than others, and rows that repeat an id are
    not copies of each other. Documents without a label are neither good nor toxic.
    Filters remove rows, not ids; an empty table has no parts."""
    text = F.coalesce("text", F.lit(""))
    rows = text_filters(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.md5(text).alias("text_key"), text.alias("text")))
    rows = stage(rows.withColumn("row_id", F.monotonically_increasing_id()), docs.sparkSession, "failed-filters")
    # Joined by text and id, so a text with many copies is no hot key.
    first = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(first, ["text_key", "doc_id"], "left").join(marks, "doc_id", "left")
    rows = rows.withColumn("copy", F.col("first").isNull() & F.col("doc_id").isNotNull())
    sizes = union_sizes(rows, "part", ["short", "repetitive", "shouting", "symbols", "copy"], ["good", "toxic"])
    return every_order(sizes, "ABCDE", ["good", "toxic"])


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filter removes from each source in every order of the filters."""
    return audit_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
