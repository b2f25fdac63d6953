"""Benchmark decontamination by winnowing.

Every run of ten consecutive words is represented by the smallest hash among
its six 5-word grams. Equal runs have equal representatives, so a document run
whose representative no benchmark run has cannot be shared, and neighbouring
runs mostly have the same one: few lookups remain. Runs that pass are compared
by a hash of all their words and extended to the words they cover, so every
shared run of ten words is found. A benchmark text of fewer words is one run
of its own length, compared directly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagflow.llm.arrow import fold_table, text_buffer, window_hashes, with_text_columns, word_hashes
from tagflow.sources.sinks import stage
from tagflow.sources.tables import read_table

WINDOW = 10
GRAM = 5
# Words are lower-case runs of letters, digits and all non-ASCII characters.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
# Benchmark runs that are sent to every task at once (about 24 bytes each).
MAX_BLOCK_WINDOWS = 2_000_000

_RUNS = T.StructType(
    [T.StructField("length", T.IntegerType()), T.StructField("run", T.LongType()), T.StructField("gram", T.LongType())]
)
_FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_runs", T.ArrayType(T.LongType(), False)),
        T.StructField("items", T.ArrayType(T.StringType(), False)),
    ]
)


def _smallest_grams(words: np.ndarray) -> np.ndarray:
    """For each run of WINDOW words, the smallest hash of its grams."""
    grams = window_hashes(words, GRAM)
    n = max(0, len(words) - WINDOW + 1)
    return np.minimum.reduce([grams[j : j + n] for j in range(WINDOW - GRAM + 1)]) if n else grams[:0]


def benchmark_runs(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct (item, length, run, gram) of all benchmark texts; texts without
    words have none. Rows without an item id are left out."""

    def open_task():
        fold = fold_table(SEPARATORS)

        def compute(texts: pa.Array) -> list[pa.Array]:
            words, first = word_hashes(*text_buffer(texts), fold)
            rows = []
            for a, b in zip(first[:-1], first[1:], strict=True):
                own = words[a:b]
                size = min(WINDOW, len(own))
                runs = window_hashes(own, size) if size else own
                grams = _smallest_grams(own) if size == WINDOW else runs
                rows.append([{"length": size, "run": r, "gram": g} for r, g in zip(runs.view(np.int64).tolist(), grams.view(np.int64).tolist(), strict=True)])
            return [pa.array(rows, pa.list_(pa.struct([("length", pa.int32()), ("run", pa.int64()), ("gram", pa.int64())])))]

        return compute

    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("item IS NOT NULL")
    found = with_text_columns(items, "text", T.StructType([T.StructField("runs", T.ArrayType(_RUNS))]), open_task, keep=["item"])
    return found.select("item", F.inline("runs")).distinct()


class _Block:
    """Some benchmark runs, sorted for lookup."""

    def __init__(self, rows: pa.Table):
        self.items = np.array(rows.column("item").to_pylist(), object)
        length = rows.column("length").to_numpy()
        run = rows.column("run").to_numpy().view(np.uint64)
        gram = rows.column("gram").to_numpy().view(np.uint64)
        self.grams = np.unique(gram[length == WINDOW])
        self.by_length = {}
        for size in np.unique(length).tolist():
            at = np.flatnonzero(length == size)
            at = at[np.argsort(run[at], kind="stable")]
            self.by_length[size] = (run[at], at)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _shared_starts(words: np.ndarray, size: int, block: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of `size` words that the block has too."""
    if size < WINDOW:
        runs = window_hashes(words, size)
        starts = np.flatnonzero(_among(runs, block.by_length[size][0]))
        return starts, runs[starts]
    smallest = _smallest_grams(words)
    if not len(smallest):
        return np.zeros(0, np.int64), words[:0]
    # Neighbouring runs mostly have the same smallest gram: look it up once.
    heads = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
    passed = _among(smallest[heads], block.grams)
    starts = np.flatnonzero(np.repeat(passed, np.diff(np.append(heads, len(smallest)))))
    picked = words[starts[:, None] + np.arange(WINDOW)] if len(starts) else words[:0].reshape(0, WINDOW)
    hashes = window_hashes(picked.ravel(), WINDOW)[::WINDOW]
    same = _among(hashes, block.by_length[WINDOW][0])
    return starts[same], hashes[same]


def _scan(texts: pa.Array, block: _Block, fold: np.ndarray) -> list[pa.Array]:
    words, first = word_hashes(*text_buffer(texts), fold)
    n = len(texts)
    spans: list[list] = [[] for _ in range(n)]
    items: list[set] = [set() for _ in range(n)]
    for size, (runs, rows) in block.by_length.items():
        starts, hashes = _shared_starts(words, size, block)
        doc = np.searchsorted(first, starts, "right") - 1
        within = starts + size <= first[doc + 1]
        for d, start, value in zip(doc[within].tolist(), starts[within].tolist(), hashes[within], strict=True):
            low, high = np.searchsorted(runs, value, "left"), np.searchsorted(runs, value, "right")
            items[d].update(block.items[rows[low:high]])
            spans[d].append((start - int(first[d]), start - int(first[d]) + size))
    return [
        pa.array(np.diff(first)),
        pa.array([merged(s) for s in spans], pa.list_(pa.int64())),
        pa.array([sorted(s) for s in items], pa.list_(pa.string())),
    ]


def merged(spans: list[tuple[int, int]]) -> list[int]:
    """Begin, end, begin, end... of the words that the spans cover."""
    out: list[int] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    keep: list[str] | None = None,
    max_block_windows: int = MAX_BLOCK_WINDOWS,
) -> DataFrame:
    """`docs` with n_words, hit_runs (begin, end, begin, end... of the covered
    words, ends exclusive) and items (sorted ids of the benchmark texts that
    share a run).

    Null and wordless texts have no hits. Every row is judged by itself, so
    repeated rows and null ids are kept as they are; a column with the name of
    a new one is replaced. The benchmark is sent to the tasks in blocks of at
    most about `max_block_windows` runs; one block is the usual case, and with
    more the documents are written between the blocks.
    """
    spark = docs.sparkSession
    runs = benchmark_runs(benchmark)
    total = runs.count()
    blocks = max(1, math.ceil(total / max_block_windows))
    if blocks > 1:
        runs = stage(runs, spark, "benchmark-runs")
    names = list(docs.columns) if keep is None else keep
    names = [c for c in names if c not in _FOUND.names]
    out = docs
    for b in range(blocks):
        own = runs if blocks == 1 else runs.where(F.pmod(F.xxhash64("item", "run"), F.lit(blocks)) == b)
        rows = spark.sparkContext.broadcast(own.toArrow())

        def open_task(rows=rows):
            block, fold = _Block(rows.value), fold_table(SEPARATORS)
            return lambda texts: _scan(texts, block, fold)

        last = b == blocks - 1
        carried = names if last else list(dict.fromkeys([*names, text_col]))
        if b:
            out = out.withColumnsRenamed({"hit_runs": "__runs", "items": "__items"})
            carried = [*carried, "__runs", "__items"]
        out = with_text_columns(out, text_col, _FOUND, open_task, keep=carried)
        if b:
            union = F.udf(_union_runs, T.ArrayType(T.LongType(), False))
            out = out.withColumns(
                {"hit_runs": union("__runs", "hit_runs"), "items": F.array_sort(F.array_union("__items", "items"))}
            ).drop("__runs", "__items")
        if not last:
            out = stage(out, spark, "benchmark-overlap")
    return out


def _union_runs(a, b):
    return merged([*zip(a[::2], a[1::2], strict=True), *zip(b[::2], b[1::2], strict=True)])


def words_hit(runs: str = "hit_runs"):
    """Words that hit_runs covers: ends less begins."""
    return F.aggregate(F.transform(runs, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda a, x: a + x)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no run with a benchmark text, unchanged."""
    row = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs["text"].alias("text"))
    return find_overlap(row, benchmark, keep=["row"]).where(F.size("hit_runs") == 0).select("row.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in runs of ten words that a
    benchmark text has too, and which texts those are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_overlap(docs, read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        words_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_runs") > 0).alias("contaminated"),
    )
