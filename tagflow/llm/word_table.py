"""BPE encoding through a table of distinct words, for tokenizer files in JSON.

A text's tokens never reach beyond a word with the space before it, so each word
has the same ids wherever it stands. All texts are split into words, which are
counted over the corpus, and each is encoded once. The ids then come back by the
word at each position. The table that the tasks get is bounded: it holds the most
frequent words, up to `TABLE_WORDS`. The rest, mostly words that occur once or
twice, are encoded where they stand, which spares a shuffle of all texts.

Decoding joins ids with the table of pieces, which has a row for each id.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tagflow.llm.arrow import runs_of_rows, with_text_columns
from tagflow.sources.sinks import stage
from tagflow.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
# Words in the table, and the longest of them in characters.
TABLE_WORDS = 200_000
TABLE_WORD_LENGTH = 48
# Words that a task counts before it passes the counts on.
COUNTED_WORDS = 200_000
# Unicode white space, as a character class.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")


def read_vocabulary(path: str) -> str:
    """The tokenizer file's content; it is read where the job is started and sent
    to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def special_tokens(vocabulary: str) -> dict[str, int]:
    """Tokens that are taken out of a text before it is split."""
    return {t["content"]: t["id"] for t in json.loads(vocabulary)["added_tokens"]}


class Splitter:
    """Splits a text into words and special tokens; end to end they are the text."""

    def __init__(self, special: dict[str, int]):
        self.special = special
        longest_first = sorted(special, key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if special else lambda text: [text]

    def __call__(self, text: str) -> list[str]:
        if not any(token in text for token in self.special):
            return _WORDS.findall(text)
        return [word for k, part in enumerate(self.cut(text)) for word in ([part] if k % 2 else _WORDS.findall(part))]


@lru_cache(maxsize=1)
def open_tokenizer(vocabulary: str) -> Tokenizer:
    """The tokenizer of a file's content; a worker opens it once for all its tasks."""
    # Tasks are the parallel part; one thread each.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_words(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Distinct words of all texts, up to `TABLE_WORD_LENGTH` characters, and how
    often each occurs. Null texts have none."""
    special = special_tokens(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts = Splitter(special), Counter()

        def counted() -> pa.RecordBatch:
            short = {w: n for w, n in counts.items() if len(w) <= TABLE_WORD_LENGTH}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(short.keys(), pa.string()), pa.array(short.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for part in runs_of_rows(batch, 0):
                for text in part.column(0).to_pylist():
                    counts.update(split(text or ""))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    found = docs.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def encode_words(words: DataFrame, vocabulary: str) -> DataFrame:
    """`words` with the ids of each word, as unsigned 32-bit integers."""
    shared = words.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = open_tokenizer(shared.value)
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([array("I", e.ids).tobytes() for e in found], pa.binary())], names=["word", "ids"])

    return words.select("word").mapInArrow(run, "word string, ids binary")


def word_table(docs: DataFrame, vocabulary: str, text_col: str = "text", size: int = TABLE_WORDS) -> dict[str, bytes]:
    """The most frequent words of the corpus with their ids: all that occur more
    often than some limit, set so that there are at most `size`. A word that occurs
    once is never among them."""
    words = stage(count_words(docs, vocabulary, text_col).where("n > 1"), docs.sparkSession, "word-counts")
    most_first = Window.orderBy(F.desc("n"))  # over frequencies, of which there are few
    limits = words.groupBy("n").agg(F.count(F.lit(1)).alias("words")).withColumn("table", F.sum("words").over(most_first))
    limit = limits.where(F.col("table") <= size).agg(F.min("n")).first()[0]
    table = encode_words(words.where(F.col("n") >= F.lit(limit)), vocabulary).toArrow()
    return dict(zip(table["word"].to_pylist(), table["ids"].to_pylist(), strict=True))


def with_token_ids(docs: DataFrame, vocabulary: str, text_col: str = "text", keep: list[str] | None = None, size: int = TABLE_WORDS) -> DataFrame:
    """`docs` with token_ids, the ids of the whole text, special tokens in it
    included; null and empty texts have none. A column of that name is replaced.
    `vocabulary` is the content of a tokenizer file."""
    special = special_tokens(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, word_table(docs, vocabulary, text_col, size)))

    def open_task():
        vocabulary, table = shared.value
        split, tokenizer = Splitter(special), open_tokenizer(vocabulary)

        def compute(texts: pa.Array) -> list[pa.Array]:
            texts = [split(text or "") for text in texts.to_pylist()]
            rest = list({word for words in texts for word in words if word not in table})
            ids = {word: array("I", e.ids).tobytes() for word, e in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True)}
            found = [b"".join([table.get(word) or ids[word] for word in words]) for words in texts]
            ends = np.cumsum([0, *map(len, found)]) // 4
            return [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(found), np.int32)))]

        return compute

    fields = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType(), False))])
    return with_text_columns(docs, text_col, fields, open_task, keep)


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a vocabulary piece stands for: printable
    Latin-1 characters for themselves, those from U+0100 for the other bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(other)}


def pieces(vocabulary: str) -> list[bytes]:
    """The bytes of every id in turn; empty for ids that do not exist."""
    of = _byte_of_character()
    tokens = json.loads(vocabulary)["model"]["vocab"] | special_tokens(vocabulary)
    table = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        table[i] = bytes(map(of.__getitem__, token)) if all(c in of for c in token) else token.encode()
    return table


def with_decoded_text(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """`encoded` with decoded, the text of the ids, in their place. Bytes that are
    not UTF-8 become U+FFFD; no ids, or null, give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces(vocabulary))
    kept = [c for c in encoded.columns if c not in (ids_col, "decoded")]
    source = encoded.select(*[encoded[f"`{c}`"] for c in kept], F.coalesce(encoded[f"`{ids_col}`"], F.array().cast("array<int>")).alias("__ids"))
    schema = T.StructType([*source.schema[: len(kept)], T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                ids = part.column(len(kept))
                ends = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))))
                joined = table.take(ids.flatten())
                _, offsets, data = joined.buffers()
                at = np.frombuffer(offsets, np.int64)[ends] if len(joined) else ends
                found = [bytes(data[a:b]).decode("utf-8", "replace") if b > a else "" for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, pa.string())], names=schema.names)

    return source.mapInArrow(run, schema)


def word_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; equal digests of text and decoded text
    show that nothing was lost."""
    vocabulary = read_vocabulary(vocabulary_path())
    ids = with_token_ids(read_table(spark, data_dir, "documents"), vocabulary, keep=["doc_id"])
    digests = ids.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "token_ids"
    )
    decoded = with_decoded_text(digests, vocabulary)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
