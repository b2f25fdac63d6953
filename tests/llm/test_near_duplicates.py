"""Near-duplicate classes against a comparison of every pair."""

import random

from tagflow.llm import near_duplicates as N


def by_hand(rows):
    """Class and number of links of each document, from all pairs."""
    shingles = {}
    for i, text in rows:
        words = (text or "").lower().split()
        shingles[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root, links = {i: i for i in shingles}, dict.fromkeys(shingles, 0)
    for a in shingles:
        for b in shingles:
            if a < b and shingles[a] and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (root[i], links[i]) for i in shingles}


def test_classes_and_links(spark, monkeypatch):
    rng = random.Random(5)
    draw = lambda n: [rng.choice("bcdfgh") + rng.choice("aeiou") + rng.choice("klmnp") for _ in range(n)]
    texts = [None, "", "  \n", "Two words", "two  WORDS", "other words"]
    for _ in range(12):
        base = draw(rng.choice((40, 120, 400)))
        for _ in range(rng.choice((1, 2, 9))):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    texts += texts[8:12]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    expected = by_hand(rows)
    assert {r.doc_id: (r.class_id, r.n_links) for r in N.near_duplicate_classes(docs).collect()} == expected
    # A family larger than a block is compared block by block, also where no group
    # is large enough to go to every task.
    for name, value in (("BLOCK_TEXTS", 3), ("HOT_SHARE", 2), ("BLOCK_SHINGLES", 300)):
        monkeypatch.setattr(N, name, value)
    assert {r.doc_id: (r.class_id, r.n_links) for r in N.near_duplicate_classes(docs).collect()} == expected


def test_only_blocks_with_a_common_node_are_compared(spark, monkeypatch):
    """Six texts in one candidate set: 1 to 3 meet in node 10, 4 to 6 in node 20, and
    3 and 4 in node 30."""
    monkeypatch.setattr(N, "BLOCK_TEXTS", 3)
    nodes = {1: [10, 1], 2: [10, 2], 3: [10, 30], 4: [20, 30], 5: [20, 5], 6: [20, 6], 7: [40, 7], 8: [40, 6]}
    sets = spark.createDataFrame([(i, 1) for i in nodes], "node long, root long")
    found = N._blocks_to_compare(sets, spark.createDataFrame([(i, n, 9) for i, n in nodes.items()], "text_id long, nodes array<long>, size long")).collect()
    block = {r.text_id: r.block for r in found}
    met = {(r.text_id, r.other) for r in found}
    assert len(met) == len(found)
    for i, own in nodes.items():
        expected = {block[j] for j in nodes if any(set(nodes[a]) & set(nodes[b]) for a in nodes for b in nodes if block[a] == block[i] and block[b] == block[j])}
        assert {other for text, other in met if text == i} == expected and block[i] in expected


def test_one_of_each_class_stays(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(3, text, 1), (2, text, 2), (7, "alone here", 3), (None, text, 4), (8, None, 5), (9, None, 6)], "doc_id int, text string, links int")
    kept = N.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.links for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert N.near_duplicate_classes(docs.limit(0)).count() == 0
    # Ids that occur twice: with the same text, with a copy and a text of its own.
    rows = [(2, text), (2, text), (5, text), (5, "a text of its own"), (6, "twice"), (6, "twice"), (7, None), (7, None)]
    kept = N.keep_one_of_each(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, kept)) == [(2, text), (5, "a text of its own"), (6, "twice"), (7, None)]
    assert N.prefix_length(0.8, 32, 12, 0.999) == 7
