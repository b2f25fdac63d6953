"""Near-duplicate join of documents by the Jaccard similarity of their word
shingles.

Minimum hashes propose candidates: each of several trees labels a text with a
sequence of them, and texts whose labels begin alike share a node. One level of
each tree is used, the longest beginning with which a pair at the threshold shares
a node in some tree with the target probability; stopping at longer ones for texts
that have closer matches would lose their links at the threshold. Texts that share
nodes form candidate sets, dealt into blocks of bounded size. Blocks with a node in
common are compared exactly, so no pair is written out and none is skipped, however
large a family of copies is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagflow.llm.arrow import fold_table, mix, text_buffer, window_hashes, with_text_columns, word_hashes
from tagflow.operators.links import connected_classes
from tagflow.sources.sinks import passing_stages, stage, stage_last
from tagflow.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
TREES = 32
LABEL = 12
RECALL = 0.999
# Texts of one block, and shingles in them; larger sets take several blocks.
BLOCK_TEXTS = 2048
BLOCK_SHINGLES = 2_000_000
# A text with more than one in this many of all rows as copies is a hot one; there
# are fewer of them than this number.
HOT_SHARE = 1000
WHITE_SPACE = b"\x09\x0a\x0b\x0c\x0d\x20"


def prefix_length(threshold: float = THRESHOLD, trees: int = TREES, label: int = LABEL, recall: float = RECALL) -> int:
    """The longest label prefix with which texts at the threshold meet in some
    tree with probability `recall` or more."""
    for length in range(label, 1, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    return 1


def shingles_of(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles, where each text's begin, and a key of each text's
    word sequence. A text of fewer words than a shingle, but not none, is one
    shingle; words are runs of non-space characters in lower case."""
    words, first = word_hashes(*text_buffer(texts), fold_table(WHITE_SPACE))
    n = np.diff(first)
    place = np.arange(len(words)) - np.repeat(first[:-1], n)
    keys = np.zeros(len(n), np.uint64)
    filled = n > 0
    if filled.any():
        keys[filled] = mix(np.add.reduceat(mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C55)), first[:-1][filled]))
    runs = window_hashes(np.concatenate((words, np.zeros(size - 1, np.uint64))), size)
    whole = place + size <= np.repeat(n, n)
    short = (place == 0) & np.repeat(n < size, n)
    runs[short] = np.repeat(keys, n)[short]
    used = whole | short
    return runs[used], np.concatenate(([0], np.cumsum(used)))[first], keys


def _forest_nodes(shingles: np.ndarray, begins: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """One node id per text and tree: the hash of its label prefix."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 63, (trees, depth), np.uint64) * np.uint64(2) + np.uint64(1)
    filled = np.diff(begins) > 0
    at = begins[:-1][filled]
    out = np.zeros((len(filled), trees), np.uint64)
    for tree in range(trees):
        node = np.full(len(at), tree + 1, np.uint64)
        for level in range(depth):
            low = np.minimum.reduceat(shingles * factors[tree, level], at)
            node = mix(node * np.uint64(0x9E3779B97F4A7C55) + low)
        out[filled, tree] = node
    return out


def forest(docs: DataFrame, id_cols: list[str], text_col: str, threshold: float, trees: int, recall: float) -> DataFrame:
    """Per document: its id columns, a key of its words (null without words), its
    nodes, one for each tree, and its number of shingles."""
    depth = prefix_length(threshold, trees, LABEL, recall)
    fields = T.StructType([T.StructField("text_key", T.LongType()), T.StructField("nodes", T.ArrayType(T.LongType(), False)), T.StructField("size", T.LongType())])

    def open_task():
        def compute(texts: pa.Array) -> list[pa.Array]:
            shingles, begins, keys = shingles_of(texts)
            sizes = np.diff(begins)
            wordless = sizes == 0
            if wordless.all():
                return [pa.nulls(len(texts), pa.int64()), pa.array([[]] * len(texts), pa.list_(pa.int64())), pa.array(sizes)]
            nodes = _forest_nodes(shingles, begins, trees, depth)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * trees), pa.array(nodes.ravel().view(np.int64)))
            return [pa.array(keys.view(np.int64), mask=wordless), lists, pa.array(sizes)]

        return compute

    return with_text_columns(docs, text_col, fields, open_task, keep=id_cols)


def _row_blocks(texts: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    begins_all, parts = [0], []
    shingles, begins, _ = shingles_of(pa.array(texts["text"], pa.large_string()))
    for a, b in zip(begins[:-1], begins[1:], strict=True):
        parts.append(np.unique(shingles[a:b]))
        begins_all.append(begins_all[-1] + len(parts[-1]))
    return parts, np.diff(begins_all)


def _common(parts: list[np.ndarray], split: int) -> np.ndarray:
    """Number of shared shingles of each text before `split` with each from it
    on (of each with each when `split` is 0)."""
    n = len(parts)
    rows = np.repeat(np.arange(n), [len(p) for p in parts])
    order = np.argsort(np.concatenate(parts), kind="stable")
    values, rows = np.concatenate(parts)[order], rows[order]
    begin = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    size = np.diff(np.append(begin, len(values)))
    left, right = (np.arange(n), np.arange(n)) if not split else (np.arange(split), np.arange(split, n))
    common = np.zeros((len(left), len(right)), np.float32)
    keep = np.flatnonzero(size > 1)
    # Shingles of many texts: products of 0/1 matrices, some columns at a time.
    frequent = keep[size[keep] > 16]
    for k in range(0, len(frequent), 2048):
        some = frequent[k : k + 2048]
        column = np.repeat(np.arange(len(some)), size[some])
        has = np.zeros((n, len(some)), np.float32)
        has[rows[np.repeat(begin[some], size[some]) + _ramp(size[some])], column] = 1
        common += has[left] @ has[right].T
    # Shingles of few texts: count their pairs one by one.
    for s in np.unique(size[keep[size[keep] <= 16]]).tolist():
        group = rows[begin[keep[size[keep] == s]][:, None] + np.arange(s)]
        for i in range(s):
            for j in range(s):
                a, b = group[:, i], group[:, j]
                if split:
                    cross = (a < split) & (b >= split)
                    a, b = a[cross], b[cross] - split
                np.add.at(common, (a, b), 1)
    return common


def _ramp(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)


def _verify(texts: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links inside one block of texts, or between two blocks: per text, the
    number of documents it is linked to there and the smallest id it reaches."""
    first, second = int(texts["block_a"].iloc[0]), int(texts["block_b"].iloc[0])
    texts = texts.sort_values(["block", "text_id"], kind="stable", ignore_index=True)
    split = 0 if first == second else int((texts["block"] == first).sum())
    ids, copies = texts["text_id"].to_numpy(), texts["copies"].to_numpy().astype(np.float64)
    parts, sizes = _row_blocks(texts)
    common = _common(parts, split)
    left, right = (slice(None), slice(None)) if not split else (slice(0, split), slice(split, None))
    similar = common >= threshold * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-4
    if split:
        links = np.concatenate((similar @ copies[right], similar.T @ copies[left]))
        similar = np.block([[np.eye(split, dtype=bool), similar], [similar.T, np.eye(len(ids) - split, dtype=bool)]])
    else:
        np.fill_diagonal(similar, True)
        links = similar @ copies - copies
    root = np.arange(len(ids))
    while True:  # smallest position reachable; ids are in order within a block
        lowest = np.array([root[row].min() for row in similar])
        lowest = np.minimum(lowest, lowest[lowest])
        if (lowest == root).all():
            break
        root = lowest
    return pd.DataFrame({"text_id": ids, "links": links.astype(np.int64), "root": ids[root]})


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    trees: int = TREES,
    recall: float = RECALL,
) -> DataFrame:
    """One row per document: its id, class_id and n_links.

    Documents are linked when the Jaccard similarity of their five-word
    shingles reaches the threshold; n_links is the number of other documents a
    document is linked to, exact copies included. Documents joined by links
    have one class_id, the smallest id among them. A document without words has
    no links and is its own class. Ids are integers; rows with a null id are
    left out, and rows that repeat an id with other texts are documents of their
    own.
    """
    return _classified(docs, id_col, text_col, threshold, trees, recall).select(F.col("doc").alias(id_col), F.col("first.doc").alias("class_id"), "n_links")


def _join_hot(rows: DataFrame, groups: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Inner join of rows with the table of their groups, which has the number of rows
    of each. Groups with a large share of all rows are few and go to every task."""
    hot = groups.where(F.col(count) * HOT_SHARE > total)
    cold = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups.where(F.col(count) * HOT_SHARE <= total), key)
    return rows.join(F.broadcast(hot), key).unionByName(cold)


def _blocks_to_compare(sets: DataFrame, distinct: DataFrame) -> DataFrame:
    """Per text of a candidate set (text_id): its block and each block to compare it
    with (other), its own among them.

    Texts with one node in the first tree are mostly similar, so they share a block, or
    take blocks of their own if they are too many for one; the remaining blocks hold
    several such groups. Two blocks are compared if a node has texts in both.
    """
    spark = sets.sparkSession
    count = F.count(F.lit(1))
    blocks = F.ceil(F.greatest(count / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("long")
    texts = sets.withColumnRenamed("node", "text_id").join(distinct.select("text_id", "size", F.get("nodes", F.lit(0)).alias("first_node")), "text_id")
    texts = stage(texts, spark, "candidates")
    total = texts.count()
    per_set = stage(texts.groupBy("root").agg(count.alias("n"), blocks.alias("blocks")), spark, "set-sizes")
    whole = _join_hot(texts.select("text_id", "root"), per_set.where("blocks <= 1"), "root", "n", total).select("text_id", F.col("root").alias("block"), F.col("root").alias("other"))
    large = per_set.where("blocks > 1")
    if large.isEmpty():
        return whole

    texts = _join_hot(texts, large, "root", "n", total).drop("n")
    per_node = stage(texts.groupBy("first_node").agg(count.alias("n"), blocks.alias("own_blocks")), spark, "node-sizes")
    own = F.xxhash64("first_node", F.pmod(F.xxhash64("text_id"), "own_blocks"))
    shared = F.xxhash64("root", F.pmod("first_node", "blocks"))
    dealt = _join_hot(texts, per_node, "first_node", "n", total).select("text_id", F.when(F.col("own_blocks") > 1, own).otherwise(shared).alias("block"))
    dealt = stage(dealt, spark, "blocks")
    present = dealt.join(distinct.select("text_id", "nodes"), "text_id").select("block", F.explode("nodes").alias("node")).distinct()
    present = stage(present, spark, "blocks-of-nodes")
    pairs = present.join(present.select("node", F.col("block").alias("other")), "node").select("block", "other").distinct()
    return whole.unionByName(dealt.join(pairs, "block").select("text_id", "block", "other"))


def _text_classes(texts: DataFrame, keyed: DataFrame, threshold: float) -> DataFrame:
    """Per distinct text: its number of copies and of links, and the first document of
    its class."""
    spark = texts.sparkSession
    # Exact copies count once from here on; the first of them stands for all.
    distinct = keyed.where("text_key IS NOT NULL").groupBy(F.col("text_key").alias("text_id")).agg(
        F.min(F.struct("doc", "body")).alias("first"), F.count(F.lit(1)).alias("copies"), F.min_by("nodes", "doc").alias("nodes"), F.min("size").alias("size")
    )
    distinct = stage(distinct, spark, "distinct-texts")

    placed = distinct.select("text_id", F.explode("nodes").alias("node"))
    heads = placed.groupBy("node").agg(F.min("text_id").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    proposed = placed.join(heads, "node").select(F.col("text_id").alias("a"), F.col("head").alias("b"))
    sets = stage(connected_classes(proposed), spark, "candidate-sets")

    dealt = _blocks_to_compare(sets, distinct).join(distinct.select("text_id", "copies", "first.doc", "first.body"), "text_id")
    bodies = texts.join(dealt, ["doc", "body"]).dropDuplicates(["text_id", "other"])
    pairs = bodies.select(F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"), "block", "text_id", "copies", "text")
    verified = pairs.groupBy("block_a", "block_b").applyInPandas(
        lambda pdf: _verify(pdf, threshold), "text_id long, links long, root long"
    )
    verified = stage(verified, spark, "verified")
    counts = verified.groupBy("text_id").agg(F.sum("links").alias("links"))
    found = connected_classes(verified.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    found = found.withColumnRenamed("node", "text_id")
    heads = found.join(distinct.select("text_id", "first"), "text_id").groupBy("root").agg(F.min("first").alias("head"))
    return (
        distinct.select("text_id", "first", "copies")
        .join(counts, "text_id", "left")
        .join(found.join(heads, "root"), "text_id", "left")
        .select(F.col("text_id").alias("text_key"), F.coalesce("head", "first").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "copies")
    )


def _classified(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD, trees: int = TREES, recall: float = RECALL
) -> DataFrame:
    """Per row: doc and body (its id and a hash of its text), first (doc and body
    of the first document of its class) and n_links."""
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("body"), F.col(text_col).alias("text"))
    keyed = stage(forest(texts, ["doc", "body"], "text", threshold, trees, recall), spark, "forest")
    with passing_stages(spark):
        classes = stage_last(_text_classes(texts, keyed, threshold), spark, "classes")
    rows = keyed.select("doc", "body", "text_key")
    worded = _join_hot(rows.where("text_key IS NOT NULL"), classes, "text_key", "copies", keyed.count()).select("doc", "body", "first", "n_links")
    alone = rows.where("text_key IS NULL").select("doc", "body", F.struct("doc", "body").alias("first"), F.lit(0).cast("long").alias("n_links"))
    return worded.unionByName(alone)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without their near-duplicates: of each class the document
    with the smallest id stays, unchanged, and once if its row is repeated. Rows
    with a null id stay too."""
    rows = _classified(docs).groupBy(F.col("doc").alias("__doc"), F.col("body").alias("__body")).agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("n"))
    later = (F.col("first.doc") != F.col("__doc")) | (F.col("first.body") != F.col("__body"))
    marked = stage(rows.select("__doc", "__body", later.alias("later"), "n").where("later OR n > 1"), docs.sparkSession, "copies")
    same = (docs["doc_id"] == F.col("__doc")) & (F.xxhash64(docs["text"]) == F.col("__body"))
    kept, repeated = docs.join(marked, same, "left_anti"), marked.where("NOT later")
    return kept if repeated.isEmpty() else kept.union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near-duplicates and its number of links."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
