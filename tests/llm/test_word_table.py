"""The word table against the tokenizer library, and exact round trips."""

import random

import pytest

from tagflow.llm import word_table

TEXTS = ["", " ", None, "a" * 5000, " " * 3000, "x <|endoftext|>  <|endoftext|>y", "<|endoftext|>", "<|endoftext|", "don't 'LL  \t\n b", " \u2003\u3000a\x85"]


def vocabulary():
    return word_table.read_vocabulary(word_table.vocabulary_path())


@pytest.mark.parametrize("size", [0, 20, 10_000])
def test_same_ids_as_library(spark, size):
    rng = random.Random(3)
    parts = ["the", "tion", " ", "  ", "\n", "\t", "'s", "é", "猫", "🙂", "0", "½", "!!", "\x00", "\x1c", "\xa0", "aaaa", "<|endoftext|>"]
    texts = TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(800)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "the", 1, "x")] * 2, "doc_id int, text string, token_ids int, word string")
    encoded = word_table.with_token_ids(docs, vocabulary(), size=size)
    assert encoded.columns == ["doc_id", "text", "word", "token_ids"]
    library = word_table.open_tokenizer(vocabulary())
    rows = word_table.with_decoded_text(encoded.withColumn("ids", encoded.token_ids), vocabulary()).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        expected = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == expected, r.text
        assert r.decoded == (r.text or "") == library.decode(expected, skip_special_tokens=False)


def test_words_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(word_table, "COUNTED_WORDS", 2)
    docs = spark.createDataFrame([("a b b",), ("a b",), (None,), ("",), ("c" * 49,)], "text string").repartition(2)
    assert {r.word: r.n for r in word_table.count_words(docs, vocabulary()).collect()} == {"a": 2, " b": 3}
    assert word_table.with_token_ids(docs.limit(0), vocabulary()).count() == 0


def test_incomplete_characters(spark):
    cat = word_table.open_tokenizer(vocabulary()).encode("🙂").ids
    rows = spark.createDataFrame([(0, cat), (1, cat[:1]), (2, []), (3, None)], "k int, token_ids array<int>")
    assert [r.decoded for r in word_table.with_decoded_text(rows, vocabulary()).orderBy("k").collect()] == ["🙂", "�", "", ""]
