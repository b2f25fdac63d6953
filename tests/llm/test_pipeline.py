"""The whole corpus pipeline on documents whose fate is known."""

import random

import corpus_pipeline
from tagflow.llm import bpe

WORDS = "river mill field town quiet old bridge walk morning letter garden window story winter friend market paper road house evening".split()


def prose(rng, n=90):
    """Sentences of common words; no two texts have many runs of words in common."""
    sentences = []
    while n > 0:
        words = [rng.choice(WORDS) + rng.choice(("", "s", "ing", "ly")) for _ in range(rng.randint(7, 14))]
        sentences.append(" ".join(words).capitalize() + ".")
        n -= len(words)
    return " ".join(sentences)


def test_rows_and_texts_at_the_end(spark, tmp_path):
    """The password, the benchmark item and the junk are made up for this test."""
    rng = random.Random(8)
    texts = {i: prose(rng) for i in range(100)}
    item = prose(rng, 30)
    texts |= {200: texts[3], 201: texts[4] + " Added later."}  # an exact and a near copy
    texts |= {210: f"{prose(rng)} {item} {prose(rng)}"}
    texts |= {220: f"{prose(rng)} password = hunter2hunter2 {prose(rng)}"}
    texts |= {300 + i: "$$$ BUY NOW!!! *** " * 20 + f"<<{i}>> ### | {{}} @@@" for i in range(30)}
    rows = [(i, t, "en", None if i % 7 == 0 else "web", len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    found = corpus_pipeline.run(spark, str(tmp_path))
    rows = {r.doc_id: r for r in found.collect()}
    assert found.columns[: len(docs.columns)] == docs.columns and found.count() == len(rows)
    assert set(rows) == {*range(100), 220}
    masked = texts[220].replace("password = hunter2hunter2", "[SECRET]")
    assert {i: r.text for i, r in rows.items()} == {**{i: texts[i] for i in range(100)}, 220: masked}
    tokens = {rank: token for token, rank in bpe.parse_ranks(bpe.read_ranks(bpe.vocabulary_path())).items()}
    assert all(b"".join(tokens[t] for t in r[found.columns[-1]]).decode() == r.text for r in rows.values())
