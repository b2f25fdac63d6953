"""The manifest against one built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tagflow.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The top of a list of digests, and for each its siblings by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            begin = i - i % 16
            proof.append(("".join(nodes[begin:i]), "".join(nodes[i + 1 : begin + 16])))
        nodes = [digest("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], proofs


def manifest(rows):
    groups = {}
    for doc_id, source, text in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(*r))):
        groups.setdefault(source, []).append((doc_id, leaf(doc_id, source, text)))
    trees = {g: climb([x for _, x in own]) for g, own in groups.items()}
    root, upper = climb([top for top, _ in trees.values()])
    return [
        (i, x, trees[g][0], root, tuple(own + over))
        for (g, leaves), over in zip(groups.items(), upper)
        for (i, x), own in zip(leaves, trees[g][1])
    ]


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def rows_of(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return docs.select("*", merkle.row_digest(*map(F.col, docs.columns)).alias("leaf"))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17, None: 1}, {"a": 300, "é": 33, "": 2, None: 5}, {f"s{k}": 2 for k in range(18)}])
def test_like_plain_python(spark, sizes):
    rng = random.Random(5)
    rows = [(rng.randint(0, 10**6), g, rng.choice(("x", "é" * 9, None, ""))) for g, n in sizes.items() for _ in range(n)]
    rows += rows[:1] + [(None, "a", None)] if len(sizes) > 1 else []
    out = merkle.with_proofs(rows_of(spark, rows), "source", "doc_id").withColumn("back", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    found = [(r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in out]
    assert sorted(found, key=repr) == sorted(manifest(rows), key=repr)
    assert all(r.back == r.root for r in out)


def test_changed_rows_are_found(spark):
    rows = [(i, "a" if i % 3 else "b", f"Text {i}") for i in range(60)]
    proved = merkle.with_proofs(rows_of(spark, rows), "source", "doc_id")
    now = merkle.row_digest(F.col("doc_id"), F.col("source"), F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text")))
    wrong = proved.where(merkle.folded(now, F.col("proof")) != F.col("root")).collect()
    assert [r.doc_id for r in wrong] == [7]
    assert merkle.with_proofs(rows_of(spark, rows).limit(0), "source", "doc_id").count() == 0


def test_clashing_names(spark):
    rows = rows_of(spark, [(i, "a", "t") for i in range(20)]).withColumns({c: F.lit(1) for c in ("tree", "place", "root", "digest", "row")})
    out = merkle.with_proofs(rows, "source", "doc_id")
    assert out.columns == [c for c in rows.columns if c != "root"] + ["subroot", "root", "proof"] and out.count() == 20
