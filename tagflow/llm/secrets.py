"""Secrets in texts: known forms by pattern, unknown ones by tests of randomness.

Machine-made keys look like random draws from the alphabet of their encoding;
names, paths and numbers do not. For every long run of key characters the
encoding is inferred, and three tests ask whether random draws would look like
it: are all symbols about equally frequent (chi-squared), do the upper and lower
halves of the alphabet alternate as often as they should (runs), and are
neighbours unrelated (serial correlation). Short strings say less, so strings
are compared with others of about their length: in each length class the
Benjamini-Hochberg procedure bounds the share of random strings among those that
are dismissed as not random. What is not dismissed is reported. A run that fits
no encoding, such as a key in a path, is tested by the parts between separators
and reported whole if one of them is not dismissed.

Everything is built from column functions; positions count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.llm.columns import let, running_totals
from tagflow.sources.tables import read_table

# Kinds in the order in which equal starts are listed, with their patterns.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
KINDS = (*PATTERNS, "random")
MIN_ASSIGNED = 6
# Runs of key characters, with a digit and a letter, that may be unknown keys.
MIN_KEY = 24
CANDIDATE = f"[A-Za-z0-9+/_-]{{{MIN_KEY},}}"
# Encodings from the narrowest, with their symbols in order of value.
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+$", LOWER.upper() + "234567"),
    ("^[0-9a-z]+$", DIGITS + LOWER),
    ("^[0-9A-Z]+$", DIGITS + LOWER.upper()),
    ("^[0-9A-Za-z+/]+$", LOWER.upper() + LOWER + DIGITS + "+/"),
    ("^[0-9A-Za-z_-]+$", LOWER.upper() + LOWER + DIGITS + "-_"),
)
FALSE_DISMISSALS = 0.05


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, to about 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def randomness(key: Column) -> Column:
    """Probability that random draws from the key's encoding look as uneven as
    the key does; null if no encoding fits or a digit or a letter is missing."""
    alphabet = F.lit(None).cast("string")
    for pattern, symbols in reversed(ENCODINGS):
        alphabet = F.when(key.rlike(pattern), F.lit(symbols)).otherwise(alphabet)
    alphabet = F.when(key.rlike("[0-9]") & key.rlike("[A-Za-z]"), alphabet)

    def tests(s: Column) -> Column:
        n, k, values = F.length(key).cast("double"), s["k"].cast("double"), s["values"]
        squares = F.aggregate(F.array_distinct(F.split(key, "")), F.lit(0.0), lambda a, c: a + F.pow(n - F.length(F.replace(key, c, F.lit(""))), F.lit(2)))
        uneven = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        high = F.size(F.filter(values, lambda v: v * 2 >= k)).cast("double")
        pairs = F.transform(F.slice(values, 2, F.size(values)), lambda v, i: F.struct(v.alias("b"), F.get(values, i).alias("a")))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] * 2 >= k) != (p["b"] * 2 >= k)))
        mean = 2 * high * (n - high) / n
        runs = F.when((high > 1) & (high < n - 1), F.abs(changes - mean) / F.sqrt(mean * (mean - 1) / (n - 1))).otherwise(10.0)
        middle = (k - 1) / 2
        related = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["a"] - middle) * (p["b"] - middle)) / ((k * k - 1) / 12) / F.sqrt(n - 1)
        least = F.least(_tail(uneven), 2 * _tail(runs), 2 * _tail(F.abs(related)))
        return F.least(F.lit(1.0), F.greatest(F.lit(1e-12), 3 * least))

    values = F.transform(F.split(key, ""), lambda c: F.position(c, alphabet) - 1)
    return F.when(alphabet.isNotNull(), let(F.struct(F.length(alphabet).alias("k"), values.alias("values")), tests))


def _tested(run: Column) -> Column:
    """What is tested of a run of key characters: all of it, or its long parts
    if it mixes the marks of two encodings. Either pair of marks may separate."""
    parts = F.array_distinct(F.concat(F.split(run, "[+/]"), F.split(run, "[_-]")))
    return F.when(run.rlike("[+/]") & run.rlike("[_-]"), F.filter(parts, lambda p: F.length(p) >= MIN_KEY)).otherwise(F.array(run))


def _length_class(key: Column) -> Column:
    return F.floor(F.log2(F.length(key)) * 2).cast("int")


def dismissal_limits(docs: DataFrame, text_col: str = "text", false_dismissals: float = FALSE_DISMISSALS) -> dict[int, float]:
    """Per length class, the probability up to which a string is dismissed as
    not random. Probabilities are counted in steps of a hundredth of a power of
    ten, so the table behind the procedure does not grow with the corpus."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(CANDIDATE), 0)).alias("run"))
    keys = runs.select(F.explode(_tested(F.col("run"))).alias("key"))
    tested = keys.select(_length_class(F.col("key")).alias("class"), F.ceil(F.log10(randomness(F.col("key"))) * 100).alias("step"))
    counts = tested.where("step IS NOT NULL").groupBy("class", "step").agg(F.count(F.lit(1)).alias("n"))
    lowest = Window.partitionBy("class").orderBy("step")
    rank, all_of = F.sum("n").over(lowest), F.sum("n").over(Window.partitionBy("class"))
    limits = counts.withColumns({"p": F.pow(F.lit(10.0), F.col("step") / 100), "allowed": rank / all_of * false_dismissals})
    return {r["class"]: r.p for r in limits.where("p <= allowed").groupBy("class").agg(F.max("p").alias("p")).orderBy("class").collect()}


def _is_random(key: Column, limits: dict[int, float]) -> Column:
    limit = F.lit(0.0)
    for length_class, p in limits.items():
        limit = F.when(_length_class(key) == length_class, F.lit(p)).otherwise(limit)
    # Half a step of room, as limits are counted in steps.
    return F.coalesce(randomness(key) > limit * 1.0001, F.lit(False))


def _pattern(kind: str) -> str:
    return PATTERNS.get(kind, CANDIDATE)


def _fits(kind: str, limits: dict[int, float]):
    """Whether a match (struct of text and value) of a kind is a secret."""
    if kind == "assign":
        return lambda m: F.length(m["value"]) >= MIN_ASSIGNED
    if kind == "random":
        return lambda m: F.exists(_tested(m["text"]), lambda key: ~key.rlike("^([0-9a-f]+|AKIA[A-Z0-9]+)$") & _is_random(key, limits))
    return lambda m: F.lit(True)


def _matches(text: Column, kind: str) -> Column:
    """All matches in order, with the text before each."""
    pattern = _pattern(kind)
    parts = F.struct(
        F.split(text, pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, F.lit(pattern), 0).alias("texts"),
        F.regexp_extract_all(text, F.lit(pattern), 2 if kind == "assign" else 0).alias("values"),
    )
    return let(parts, lambda p: F.transform(p["texts"], lambda t, i: F.struct(F.get(p["gaps"], i).alias("gap"), t.alias("text"), F.get(p["values"], i).alias("value"))))


def _spans_of(text: Column, kind: str, limits: dict[int, float]) -> Column:
    fits = _fits(kind, limits)

    def placed(matches: Column) -> Column:
        ends = running_totals(F.transform(matches, lambda m: F.length(m["gap"]) + F.length(m["text"])))

        def span(m: Column, i: Column, at: Column) -> Column:
            end = F.get(at, i)
            return F.struct(
                (end - F.length(m["text"])).alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), fits(m).alias("fits")
            )

        return let(ends, lambda at: F.filter(F.transform(matches, lambda m, i: span(m, i, at)), lambda s: s["fits"]))

    none = "array<struct<start:int,order:int,end:int,kind:string,fits:boolean>>"
    return F.when(text.rlike(_pattern(kind)), let(_matches(text, kind), placed).cast(none)).otherwise(F.array().cast(none))


def _spans(text: Column, limits: dict[int, float]) -> Column:
    """Spans of all kinds, by start and then by kind."""
    return F.array_sort(F.concat(*[_spans_of(text, kind, limits) for kind in KINDS]))


def find_secrets(docs: DataFrame, text_col: str = "text", limits: dict[int, float] | None = None) -> DataFrame:
    """`docs` with secrets: structs of kind, start and end (exclusive), by start
    and then by kind.

    A null text has none. Matches of one kind never overlap; those of different
    kinds may. `limits` are those of `dismissal_limits`, worked out from the
    documents when not given. A column named secrets is replaced.
    """
    limits = dismissal_limits(docs, text_col) if limits is None else limits
    spans = _spans(F.coalesce(F.col(text_col), F.lit("")), limits)
    return docs.withColumn("secrets", F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))


def redact(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """`docs` with every secret in the text replaced by `mask`; all else stays.
    Secrets that overlap are masked as one, from the first start to the last end."""
    limits, text = dismissal_limits(docs, text_col), F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] < done["at"], done["parts"]).otherwise(F.concat(done["parts"], F.array(before, F.lit(mask))))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    def masked(spans: Column) -> Column:
        joined = F.aggregate(spans, start, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
        return F.when(F.size(spans) > 0, joined).otherwise(text)

    return docs.withColumn(text_col, let(_spans(text, limits), masked))


def _of_kind(kind: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"] == kind)


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each known form every document holds, and where all
    secrets are."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
