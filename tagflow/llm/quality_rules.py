"""Rules on the words and lines of a document, and on lines that many documents
of a host share.

Lines are compared after lower-casing, with white space and digits made alike,
by a hash. A line found in more than a set number of documents of one host is
boilerplate; a document of which such lines make up most of the words has little
text of its own and is rejected. Copies of a document count as one document, or
every line of a much copied text would pass for boilerplate: documents are told
apart by all their lines together, compared in the same way. A text of which a
host has many versions, each with other words, does count as many documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm.columns import let
from tagflow.sources.sinks import stage
from tagflow.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
RUN = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A line in more documents of a host than this is boilerplate.
MAX_DOCUMENTS = 16
# A document must have this share of its words outside boilerplate lines.
MIN_OWN_SHARE = 0.3
# Boilerplate lines that are sent to every task (16 bytes each); more are joined by a shuffle.
MAX_BROADCAST_LINES = 1_000_000


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def repeated_words(words: Column, run: int = RUN) -> Column:
    """Words inside any run of `run` words that occurs twice or more."""

    def covered(runs: Column) -> Column:
        # Runs by hash, then place: repeated ones are neighbours.
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            twice = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        def total(at: Column) -> Column:
            steps = F.transform(at, lambda x, k: F.least(F.lit(run), F.coalesce(F.get(at, k + 1) - x, F.lit(run))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

        return let(let(ordered, places), total)

    def of(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(w) - (run - 1)), lambda i: F.xxhash64(F.slice(w, i, run)))
        some = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(covered(r)))
        return F.when(F.size(w) > run, some).otherwise(F.lit(0).cast("long"))

    return let(words, of)


def text_measures(text: Column) -> dict[str, Column]:
    """Whole-text measures of a text that is not null."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(F.translate(x, "\t\x0b\x0c\r", "    ")) != "")
    bare = F.regexp_replace(text, SPACE + "+", "")
    return {
        "word_chars": F.length(bare).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def _lines(docs: DataFrame) -> DataFrame:
    """Lines of each document: doc, place among its lines, line (hash of host and
    normalised line), words and version, what tells documents apart."""
    alike = F.regexp_replace(F.regexp_replace(F.lower("text"), r"[\x20\x09\x0B-\x0D]+", " "), r"\d+", "0")

    def hashed(line: Column, place: Column) -> Column:
        bare = F.trim(line)
        return F.struct(place.alias("place"), F.xxhash64("host", bare).alias("line"), (F.length(bare) - F.length(F.replace(bare, F.lit(" "), F.lit(""))) + 1).alias("words"))

    kept = F.transform(F.filter(F.split(alike, "\n"), lambda x: F.trim(x) != ""), hashed)
    return docs.select("doc", kept.alias("lines")).select("doc", F.xxhash64("lines.line").alias("version"), F.inline("lines"))


def _common_lines(lines: DataFrame, max_documents: int) -> DataFrame:
    common = lines.groupBy("line").agg(F.count_distinct("version").alias("documents")).where(F.col("documents") > max_documents).select("line")
    common = stage(common, lines.sparkSession, "common-lines")
    return F.broadcast(common) if common.count() <= MAX_BROADCAST_LINES else common


def without_boilerplate(docs: DataFrame, text_col: str = "text", host_col: str = "source", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """`docs` with texts rebuilt from the lines that are not common on their
    host; all else stays."""
    text, host = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    doc = F.struct(F.xxhash64(text, host).alias("a"), F.xxhash64(host, text).alias("b"))
    lines = _lines(docs.select(doc.alias("doc"), text.alias("text"), host.alias("host")))
    common = lines.join(_common_lines(lines, max_documents), "line").groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("place").alias("__places"))

    def rest(own: Column) -> Column:
        every = F.sequence(F.lit(0), F.size(own) - 1)
        # Places are counted without blank lines.
        filled = F.filter(every, lambda i: F.get(own, i).rlike(r"[^\x20\x09\x0B-\x0D]"))
        dropped = let(filled, lambda f: F.transform("__places", lambda p: F.get(f, p)))
        return F.array_join(F.transform(F.array_except(every, dropped), lambda i: F.get(own, i)), "\n")

    cleaned = F.when(F.col("__places").isNull(), F.col(text_col)).otherwise(let(F.split(text_col, "\n"), rest))
    return docs.join(common, doc == F.col("__doc"), "left").withColumn(text_col, cleaned).drop("__doc", "__places")


def judge(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    min_own_share: float = MIN_OWN_SHARE,
) -> DataFrame:
    """One row per document: its id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, boilerplate_share and kept.

    Null texts count as empty and fail for lack of words; documents without a
    host share one; repeated rows and null ids are documents like any other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"))
    source = source.withColumn("doc", F.struct(F.coalesce(F.xxhash64("id"), F.lit(0)).alias("a"), F.xxhash64("text", "host").alias("b")))

    lines = _lines(source)
    # A repeated row repeats its lines: each place counts once per document.
    removed = lines.join(_common_lines(lines, max_documents), "line").groupBy("doc").agg(F.collect_set(F.struct("place", "words")).alias("lines"))
    removed = removed.select("doc", F.aggregate("lines.words", F.lit(0).cast("long"), lambda a, x: a + x).alias("removed"))

    words = source.select("id", "doc", "text", words_of(F.col("text")).alias("words"))
    measured = words.select("id", "doc", F.size("words").cast("long").alias("n_words"), repeated_words(F.col("words")).alias("n_repeat_words"), *[c.alias(n) for n, c in text_measures(F.col("text")).items()])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    share = F.coalesce(F.col("removed") / F.col("n_words"), F.lit(0.0))
    return (
        measured.join(removed, "doc", "left")
        .withColumns({"base_failed": failed, "boilerplate_share": share})
        .select(
            F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "boilerplate_share",
            (~F.col("base_failed") & (F.col("boilerplate_share") <= 1 - min_own_share)).alias("kept"),
        )
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line measures of every document, and whether it is kept."""
    return judge(read_table(spark, data_dir, "documents"))
