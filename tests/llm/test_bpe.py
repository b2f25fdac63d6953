"""The transducer against the tokenizer library, and exact round trips."""

import random

import tiktoken
from pyspark.sql import functions as F

from tagflow.llm import bpe, token_counts


def ranks():
    return bpe.parse_ranks(bpe.read_ranks(bpe.vocabulary_path()))


def test_same_ids_as_library_and_round_trip():
    by_bytes = ranks()
    library = tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=by_bytes, special_tokens={})
    encoder, tokens = bpe.Encoder(by_bytes), {i: t for t, i in by_bytes.items()}
    rng = random.Random(2)
    parts = ["the", "tion", " ", "  ", "\n", "\t", "'s", "'LL", "é", "ß", "猫", "🙂", "0", "½", "!!", "\x00", "\x1c", "\xa0", "　", "aaaa", "<|endoftext|>"]
    texts = ["", " ", "a" * 5000, " " * 3000, *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000))]
    texts += ["".join(chr(rng.choice((rng.randint(97, 122), rng.randint(0x370, 0x4FF)))) for _ in range(30)) for _ in range(1000)]
    for text in texts:
        ids = encoder.encode(text).tolist()
        assert ids == library.encode_ordinary(text)
        assert "".join(bpe.decode_stream(ids, tokens, run=1)) == text


def test_long_pieces_are_settled_on_the_way():
    by_bytes = ranks()
    library = tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=by_bytes, special_tokens={})
    encoder = bpe.Encoder(by_bytes)
    rng = random.Random(6)
    for letters in ("ab", "aeinrst", "abcdefghijklmnopqrstuvwxyz", "éüß", "the"):
        word = "".join(rng.choices(letters, k=3000))
        assert encoder.encode(word).tolist() == library.encode_ordinary(word)
        # Tokens far from the end stay, whatever follows.
        one, other = (b"".join(encoder.transducer.stream((word + tail).encode())) for tail in ("x", "ing"))
        assert one[:-1] == other[:-3] == word.encode()
        first = next(encoder.transducer.stream((word + "zz").encode()))
        assert by_bytes[first] == library.encode_ordinary(word)[0]


def test_frequent_words_are_kept(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_KEPT", 3)
    encoder = bpe.Encoder(ranks())
    texts = ["a b c d e f a b", "g a h", "a i j k a", ""] * 2
    assert [encoder.encode(t).tolist() for t in texts] == [bpe.Encoder(ranks()).encode(t).tolist() for t in texts]
    assert len(encoder) <= 3 and len(encoder.met_before) <= 3


def test_decoder_keeps_incomplete_characters():
    assert list(bpe.decode_stream([0, 1, 2], {0: b"a\xf0\x9f", 1: b"\x99", 2: b"\x82b"}, run=1)) == ["a", "", "🙂b", ""]
    assert "".join(bpe.decode_stream([0], {0: b"\xe7\x8c"})) == "�"


def test_columns(spark):
    docs = spark.createDataFrame([(1, "Hello there", 5), (1, "Hello there", 5), (None, None, 5), (2, "", 5)], "doc_id int, text string, n_tokens int")
    digests = bpe.encoding_digests(docs, bpe.vocabulary_path()).join(docs.select("doc_id", "text").distinct(), "doc_id")
    assert digests.where(F.col("decoded_sha256") != F.sha2(F.col("text").cast("binary"), 256)).count() == 0
    ids = bpe.with_token_ids(docs, bpe.vocabulary_path())
    assert ids.columns == [*docs.columns, "token_ids"] and ids.where("text IS NULL OR text = ''").select(F.max(F.size("token_ids"))).first()[0] == 0
    counted = token_counts.with_token_count(docs, bpe.vocabulary_path())
    assert sorted(r.n_tokens for r in counted.collect()) == [0, 0, 2, 2]


def test_histogram_answers_every_limit(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "RANGE", 4)
    lengths = [0, 3, 3, 4, 9, 9, 9, 30, None]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens int"))
    lengths = sorted(n or 0 for n in lengths)
    for r in token_counts.limit_report(histogram).collect():
        longer = [n for n in lengths if n >= r.n_tokens]
        assert (r.docs_from, r.tokens_from, r.tokens_within) == (len(longer), sum(longer), sum(min(n, r.n_tokens) for n in lengths))
    for r in token_counts.answer_limits(histogram, [0, 5, 9, 100]).collect():
        assert (r.docs_cut, r.tokens_within) == (sum(n > r.context_limit for n in lengths), sum(min(n, r.context_limit) for n in lengths))
    assert {r.share: r.n_tokens for r in token_counts.length_quantiles(histogram, [0.0, 0.5, 1.0]).collect()} == {0.0: 0, 0.5: 4, 1.0: 30}
    assert token_counts.limit_report(token_counts.length_histogram(histogram.limit(0))).count() == 0
