"""Benchmark overlap against a direct search for every run of words."""

import random

from tagflow.llm import decontamination as D

SCHEMA = "doc_id long, text string, items string, n_words int"


def by_hand(text, benchmark):
    """Covered words and benchmark ids, comparing all runs one by one."""
    split = lambda t: "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (t or "").lower()).split()
    words, hit, items = split(text), set(), set()
    for item, own in benchmark:
        own = split(own)
        size = min(10, len(own))
        runs = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in runs:
                hit.update(range(i, i + size))
                items.add(str(item))
    return len(words), len(hit), sorted(items)


def test_every_shared_run_is_found(spark):
    rng = random.Random(3)
    draw = lambda n: " ".join(rng.choice("abcdefghij") + rng.choice("xyz") for _ in range(n))
    benchmark = [(1, draw(30)), (2, draw(14)), (3, "Two Words"), (4, None), (5, "..."), (11, draw(10)), (11, draw(12))]
    texts = [None, "", "!!", draw(9), "x two, words y", "tail two"]
    for _, b in benchmark[:2]:
        for cut in (8, 9, 10, 11, 14):
            texts.append(f"{draw(7)} {' '.join((b or '').upper().split()[2 : 2 + cut])}. {draw(5)}")
    texts += texts[-2:] + [benchmark[5][1] + " " + draw(3000) + " " + benchmark[0][1]]
    docs = spark.createDataFrame([(i, t, "old", 0) for i, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame(benchmark, "item_id int, text string")
    for block in (D.MAX_BLOCK_WINDOWS, 10):
        found = {r.doc_id: r for r in D.find_overlap(docs, bench, max_block_windows=block).withColumn("hit", D.words_hit()).collect()}
        assert [(found[i].n_words, found[i].hit, found[i]["items"]) for i in range(len(texts))] == [by_hand(t, benchmark) for t in texts]


def test_only_overlapping_documents_go(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "so " + text, "a", 1), (2, "clean", "a", 1), (2, "clean", "a", 1), (None, None, None, None)], SCHEMA)
    kept = D.remove_contaminated(docs, spark.createDataFrame([(1, text)], "item_id int, text string"))
    assert kept.schema == docs.schema and sorted(map(str, kept.collect())) == sorted(map(str, docs.where("coalesce(doc_id, 0) != 1").collect()))
    assert D.remove_contaminated(docs.limit(0), docs.limit(0).withColumnRenamed("doc_id", "item_id")).count() == 0
