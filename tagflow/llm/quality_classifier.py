"""Quality classifier without hand labels.

Simple heuristics vote on each text: good, bad, or no opinion. They overlap and
err, so expectation-maximisation estimates how often each is right from how they
agree, and gives every pattern of votes a probability of good text. These
probabilities are the labels from which a linear scorer over hashed features
learns; the scorer then judges every document, also where no heuristic votes.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagflow.llm.arrow import with_text_columns
from tagflow.sources.sinks import stage
from tagflow.sources.tables import read_table

FEATURES = 1 << 12
# Documents the linear scorer learns from, at most; picked by a hash of the row.
TRAINING_DOCUMENTS = 20_000

# Measures of a text, each with the limit above which it votes "bad" and the one
# up to which it votes "good"; in between it has no opinion.
HEURISTICS = {
    "symbols": (0.04, 0.01),  # characters that prose rarely has, per character
    "capitals": (0.4, 0.1),  # words all in capitals, per word
    "repeated_words": (0.3, 0.03),  # words equal to the word before, per word
    "repeated_runs": (0.3, 0.05),  # 4-word runs seen before, per word
    "marks": (0.2, 0.05),  # words without a letter or digit, per word
    "ended_words": (0.5, 0.25),  # words that end in a mark, per word
}
_SYMBOLS = "#*$%&|<>{}[]~^_=+@!\\"
_LOWER, _UPPER, _DIGITS = re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+"), re.compile("[A-ZÀ-ÖØ-Þ]+"), re.compile(r"\d+")


def measures(text: str) -> tuple[dict[str, float], dict[str, float]]:
    """The heuristics' measures of a whole text, and the share of each word
    shape: letters as a or A, digits as 0, marks as they are."""
    words = text.split()
    n = max(1, len(words))
    shapes = Counter(_DIGITS.sub("0", _UPPER.sub("A", _LOWER.sub("a", text))).split())
    runs = list(zip(words, words[1:], words[2:], words[3:], strict=False))
    found = {
        "symbols": sum(map(text.count, _SYMBOLS)) / max(1, len(text)),
        "capitals": sum(map(str.isupper, words)) / n,
        "repeated_words": sum(map(str.__eq__, words, words[1:])) / n,
        "repeated_runs": (len(runs) - len(set(runs))) / n,
        "marks": sum(c for s, c in shapes.items() if not any(map(str.isalnum, s))) / n,
        "ended_words": sum(c for s, c in shapes.items() if not s[-1].isalnum()) / max(10, n),
    }
    return found, {s: c / n for s, c in shapes.items()}


def votes(found: dict[str, float]) -> str:
    """One character per heuristic: + good, - bad, 0 no opinion."""
    return "".join("-" if found[k] > bad else "+" if found[k] <= good else "0" for k, (bad, good) in HEURISTICS.items())


def hashed(found: dict[str, float], shapes: dict[str, float], n_chars: int) -> dict[int, float]:
    """Features of a text by bucket: shares of word shapes, and the measures
    and the length in steps."""
    steps = {f"{name} {min(10, int(value * 20))}": 1.0 for name, value in found.items()}
    row: dict[int, float] = {}
    for name, value in {"any": 1.0, f"length {n_chars.bit_length()}": 1.0, **steps, **{f"shape {s}": v for s, v in shapes.items()}}.items():
        k = zlib.crc32(name.encode()) % FEATURES
        row[k] = row.get(k, 0.0) + value
    return row


@dataclass
class LabelModel:
    """P(vote | quality) for each heuristic, and the share of good texts."""

    rates: np.ndarray  # heuristic, quality (bad, good), vote (-, 0, +)
    good: float

    def posterior(self, patterns: list[str]) -> np.ndarray:
        """Probability of good text for each pattern of votes."""
        codes = _codes(patterns)
        log = np.log([1 - self.good, self.good]) + sum(np.log(self.rates[k][:, codes[:, k]]).T for k in range(len(self.rates)))
        return 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))


def _codes(patterns: list[str]) -> np.ndarray:
    return np.array([["-0+".index(v) for v in p] for p in patterns], int).reshape(-1, len(HEURISTICS))


def fit_labels(patterns: dict[str, int], rounds: int = 200) -> LabelModel:
    """Expectation-maximisation over counted vote patterns. It starts from the
    belief that heuristics are right more often than not, which settles which
    class is the good one."""
    names, counts = list(patterns), np.array(list(patterns.values()), float)
    codes = _codes(names)
    model = LabelModel(np.tile(np.array([[0.4, 0.2, 0.4], [0.03, 0.17, 0.8]]), (len(HEURISTICS), 1, 1)), 0.8)
    for _ in range(rounds if names else 0):
        good = model.posterior(names)
        weights = np.stack([(1 - good) * counts, good * counts])
        rates = np.array([[np.bincount(codes[:, k], w, 3) + 0.5 for w in weights] for k in range(len(HEURISTICS))])
        before, model = model, LabelModel(rates / rates.sum(2, keepdims=True), float(np.clip(weights[1].sum() / counts.sum(), 0.01, 0.99)))
        if np.abs(before.rates - model.rates).max() < 1e-6:
            break
    return model


def fit_scorer(buckets: list[list[int]], values: list[list[float]], labels: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by accelerated gradient
    steps with a small penalty."""
    weights = ahead = np.zeros(FEATURES)
    if not buckets:
        return weights
    row = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    column, value = np.concatenate(buckets).astype(int), np.concatenate(values)
    step = 4 / np.bincount(row, value**2).max()
    for k in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * ahead[column], len(buckets)), -50, 50)))
        after = ahead - step * (np.bincount(column, value * (p - labels)[row], FEATURES) / len(buckets) + 1e-4 * ahead)
        ahead, weights = after + k / (k + 3) * (after - weights), after
    return weights


def describe(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with what the classifier sees of each text: votes, and the hashed
    features as buckets and values. Null texts count as empty."""
    fields = T.StructType(
        [T.StructField("votes", T.StringType()), T.StructField("buckets", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.DoubleType()))]
    )

    def open_task():
        def compute(texts: pa.Array) -> list[pa.Array]:
            said, rows = [], []
            for text in texts.to_pylist():
                found, shapes = measures(text or "")
                said.append(votes(found))
                rows.append(hashed(found, shapes, len(text or "")))
            return [pa.array(said), pa.array([list(r) for r in rows], pa.list_(pa.int32())), pa.array([list(r.values()) for r in rows], pa.list_(pa.float64()))]

        return compute

    return with_text_columns(docs, text_col, fields, open_task, keep)


def fit(described: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights of the scorer. The label model counts the votes of all documents;
    the scorer learns from at most `training_documents` of them."""
    patterns = {r.votes: r["count"] for r in described.groupBy("votes").count().orderBy("votes").collect()}
    labels = fit_labels(patterns)
    sample = described.select("votes", "buckets", "values").orderBy(F.xxhash64(*described.columns)).limit(training_documents).toArrow().to_pydict()
    return fit_scorer(sample["buckets"], sample["values"], labels.posterior(sample["votes"]))


def score(described: DataFrame, weights: np.ndarray) -> DataFrame:
    """`described` with score, the probability of good text, in place of what
    the classifier saw."""
    table = F.lit([float(w) for w in weights])
    terms = F.zip_with("buckets", "values", lambda b, v: F.get(table, b) * v)
    logit = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    return described.withColumn("score", 1 / (1 + F.exp(-logit))).drop("votes", "buckets", "values")


def classify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, score and kept (score of 0.5 or more).

    Learned from these documents themselves. Null texts are judged as empty
    ones; repeated rows and null ids are documents like any other."""
    described = stage(describe(docs, text_col, keep=[id_col]), docs.sparkSession, "described")
    return score(described, fit(described)).withColumn("kept", F.col("score") >= 0.5)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, unchanged."""
    # With their ids, copies of a text are sampled like other documents.
    weights = fit(stage(describe(docs, keep=["doc_id"]), docs.sparkSession, "described"))
    row = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs["text"].alias("text"))
    return score(describe(row, keep=["row"]), weights).where("score >= 0.5").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is kept."""
    return classify(read_table(spark, data_dir, "documents"))
