"""Language identification: multinomial naive Bayes over hashed character
n-grams.

Counting and scoring use the same sparse n-gram counts. The model is one row of
log-probabilities per language over a fixed number of buckets, so its size does
not depend on the corpus and it can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagflow.llm.arrow import mix, runs_of_rows, text_buffer, with_text_columns
from tagflow.sources.tables import read_table

BUCKETS = 1 << 14
SIZES = (1, 2, 3)
UNDETERMINED = "und"
# Languages a model may have; their number bounds the broadcast matrix.
MAX_LANGUAGES = 1000


def _letters() -> np.ndarray:
    """True for every code point that is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_buckets(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of the texts in order, and where each text's
    begin. N-grams are runs of 1 to 3 lower-case characters, where a run of
    non-letters counts as one space, and every text has one at each end; n-grams of
    spaces only are left out."""
    lowered = [t.lower() if t else "" for t in texts.to_pylist()]
    codes = np.frombuffer("".join([f" {t} " for t in lowered]).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(lowered)), [len(t) + 2 for t in lowered])
    codes = np.where(letters[codes], codes, 0)
    used = np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0) | (text[1:] != text[:-1])))
    codes, text = codes[used].astype(np.uint64), text[used]
    grams, owners = [], []
    key = np.zeros(len(codes), np.uint64)
    for size in range(1, max(SIZES) + 1):
        n = len(codes) - size + 1
        if n <= 0:
            break
        key = key[:n] * np.uint64(0x110001) + codes[size - 1 :] + np.uint64(1)
        whole = (text[:n] == text[size - 1 :]) & ((codes[:n] != 0) | (size > 1))
        if size in SIZES:
            grams.append((mix(key[whole]) >> np.uint64(20)) % np.uint64(BUCKETS))
            owners.append(text[:n][whole])
    grams, owners = np.concatenate(grams).astype(np.int64), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return grams[order], np.searchsorted(owners[order], np.arange(len(lowered) + 1))


@dataclass
class LanguageModel:
    languages: list[str]
    # Log-probability of each bucket (row) in each language (column).
    log_grams: np.ndarray
    log_priors: np.ndarray


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row with a text and a language. The tasks add up their
    n-gram counts per language before anything is shuffled."""
    source = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums, docs = _letters(), {}, {}
        for batch in batches:
            for part in runs_of_rows(batch, 1):
                grams, begins = ngram_buckets(part.column(1), letters)
                langs = np.array(part.column(0).to_pylist(), object)
                for lang in set(langs):
                    own = np.repeat(langs == lang, np.diff(begins))
                    sums[lang] = sums.get(lang, 0) + np.bincount(grams[own], minlength=BUCKETS)
                    docs[lang] = docs.get(lang, 0) + int((langs == lang).sum())
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "docs": [docs[lang]], "counts": [total.tolist()]})

    parts = source.mapInArrow(count, "lang string, docs long, counts array<long>")
    grams = parts.select("lang", F.posexplode("counts").alias("bucket", "n")).where("n > 0").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = grams.groupBy("lang").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("ns"))
    docs = parts.groupBy("lang").agg(F.sum("docs").alias("docs"))
    table = docs.join(rows, "lang", "left").orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow().to_pydict()
    if len(table["lang"]) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    counts = np.zeros((BUCKETS, len(table["lang"])))
    for k, (buckets, ns) in enumerate(zip(table["buckets"], table["ns"], strict=True)):
        counts[buckets or [], k] = ns or []
    # Additive smoothing of half a count.
    log_grams = np.log(counts + 0.5) - np.log(counts.sum(0) + 0.5 * BUCKETS)
    priors = np.array(table["docs"], float)
    return LanguageModel(table["lang"], log_grams.astype(np.float32), np.log(priors / max(priors.sum(), 1)))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with lang_pred and score, the probability of that language.

    Texts that are null or have no letter, and all texts if nothing was
    learned, get `und` and 0. Columns of these names are replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    fields = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def open_task():
        letters, m = _letters(), sent.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            grams, begins = ngram_buckets(texts, letters)
            n = np.diff(begins)
            known = (n > 0) & (len(m.languages) > 0)
            if not known.any():
                return [pa.array([UNDETERMINED] * len(n)), pa.array(np.zeros(len(n)))]
            sums = np.stack([np.add.reduceat(column[grams], begins[:-1][known], dtype=np.float64) for column in np.ascontiguousarray(m.log_grams.T)], 1)
            sums += m.log_priors
            best = sums.argmax(1)
            score = np.zeros(len(n))
            score[known] = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
            lang = np.full(len(n), UNDETERMINED, object)
            lang[known] = np.array(m.languages, object)[best]
            return [pa.array(lang, pa.string()), pa.array(score)]

        return compute

    return with_text_columns(docs, text_col, fields, open_task, keep)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out())
    return predict(docs, fit(docs.where("NOT held_out")), keep=["doc_id", "held_out"])
