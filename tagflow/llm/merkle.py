"""Merkle manifest of a dataset: hashes by which every single row can be checked.

Each row has a digest, its leaf. The leaves of one group stand in order; runs of
`WIDTH` neighbours are hashed to a parent, parents likewise, until one node is
left, the group's subroot. The subroots are the leaves of a last tree, whose top
is the root. A row's proof holds its siblings on the way up: hashing the row and
its proof again gives the root only if the row has not changed.

A node finds its siblings with lag and lead columns at fixed offsets, masked by
its slot in the run and the run's length, and the first child of a run hashes the
parent. Runs are small, so a group of any size is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.sources.sinks import stage
from tagflow.sources.tables import read_table

WIDTH = 16
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<left:string,right:string>>"
# Monotonic row numbers hold the task's number above this many bits.
_TASK_BITS = 33


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values. Each goes in with its length, so no two
    different rows look alike; a null goes in as a dash."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _with_places(nodes: DataFrame, order: list[str], name: str) -> DataFrame:
    """`nodes` (with `tree`) with their place in the tree from 0, and its size.

    Rows are dealt out by range and numbered where they lie; what remains to add
    up is one count for each task and tree."""
    sort = ["tree", *order]
    dealt = nodes.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("at", F.monotonically_increasing_id())
    dealt = stage(dealt, nodes.sparkSession, name).withColumn("task", F.shiftright("at", _TASK_BITS))
    lots = dealt.groupBy("tree", "task").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    lots = lots.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return dealt.join(lots, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """`nodes` with the place of their parent, and the digests of the siblings
    to their left and right, end to end."""
    slot = F.col("place") % WIDTH
    length = F.least(F.lit(WIDTH), F.col("size") - F.col("place") + slot)
    run = Window.partitionBy("tree", "parent").orderBy("place")
    left = [F.when(slot >= k, F.lag("digest", k).over(run)) for k in range(WIDTH - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(run)) for k in range(1, WIDTH)]
    placed = nodes.withColumn("parent", F.floor(F.col("place") / WIDTH))
    return placed.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees by level, leaves first. A tree ends at the level
    where it has one node."""
    levels = [leaves]
    size = leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        first = _with_siblings(levels[-1].where("size > 1")).where(F.col("place") % WIDTH == 0)
        parents = first.select(
            "tree",
            F.col("parent").alias("place"),
            F.ceil(F.col("size") / WIDTH).alias("size"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"),
        )
        levels.append(stage(parents, leaves.sparkSession, "merkle-level"))
        size = -(-size // WIDTH)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree."""
    tops = [nodes.where("size = 1").select("tree", "digest") for nodes in levels]
    top = tops[0]
    for more in tops[1:]:
        top = top.unionByName(more)
    return top


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the columns of `tops`, which has one row for each tree and
    the proof of its top; that of a leaf begins with its own siblings."""
    carried = [c for c in tops.columns if c not in ("tree", "proof")]
    above = None
    for nodes in reversed(levels):
        proved = nodes.where("size = 1").join(tops, "tree")
        if above is not None:
            parents = above.select("tree", F.col("place").alias("parent"), F.col("proof").alias("onward"), *carried)
            own = F.array(F.struct("left", "right")).cast(PROOF)
            under = _with_siblings(nodes.where("size > 1")).join(parents, ["tree", "parent"])
            proved = proved.unionByName(under.withColumn("proof", F.concat(own, "onward")).select(*proved.columns))
        above = proved
    return above


def with_proofs(rows: DataFrame, group_col: str, order_col: str, leaf_col: str = "leaf") -> DataFrame:
    """`rows` with subroot, root and proof: the siblings of each level on the way
    up, as the digests to the left and to the right of the node.

    Groups are ordered by their text, null first, rows by `order_col`, null first;
    rows equal in it by their leaf, so repeated rows are leaves of their own. A
    lone row's leaf is its group's subroot. Columns named like the new ones are
    replaced; an empty table has no rows."""
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    # The mark before its name keeps a group apart from the null one.
    tree = F.coalesce(F.concat(F.lit("="), rows[f"`{group_col}`"].cast("string")), F.lit(""))
    leaves = rows.select(
        F.struct(*[rows[f"`{c}`"] for c in kept]).alias("row"),
        tree.alias("tree"),
        rows[f"`{order_col}`"].alias("order"),
        rows[f"`{leaf_col}`"].alias("digest"),
    )
    # Written first: dealing by range reads its input twice, and rows are hashed once.
    leaves = stage(leaves, rows.sparkSession, "merkle-digests")
    levels = _levels(_with_places(leaves, ["order", "digest"], "merkle-leaves"))
    subroots = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    upper = _levels(_with_places(subroots, ["group"], "merkle-subroots"))
    root = _tops(upper).select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = _with_proofs(upper, root).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _with_proofs(levels, stage(tops, rows.sparkSession, "merkle-tops")).select("row.*", "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, proof, subroot and root of every document, a tree for each source."""
    docs = read_table(spark, data_dir, "documents")
    return with_proofs(docs.select("doc_id", "source", row_digest(*[docs[c] for c in DOCUMENT_COLUMNS]).alias("leaf")), "source", "doc_id")
