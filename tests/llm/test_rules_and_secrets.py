"""Quality rules, secret scans, main text and shards against plain Python."""

import collections
import random
import re

from pyspark.sql import functions as F

from tagflow.llm import quality_rules, secrets, sharding

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def test_measures_of_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "\n\n", "a b\na b\n\t\na b", "# $ x|y", "w " * 40]
    texts += [" ".join(rng.choices(("la", "li", "lo", "é\n", "\xa0"), k=rng.randint(5, 60))) for _ in range(40)] + ["one two three four five six seven eight nine " * 3]
    found = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id int, text string, source string, kept int")).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(f"[^{SPACE}]+", text)
        places = collections.defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k : k + 8])].append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(8)}
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text)), text
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated)), text
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_lines_shared_within_a_host(spark):
    words = lambda k, n: " ".join(f"w{chr(97 + k % 26)}{chr(97 + k // 26)}{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(n))
    notice = "All rights reserved by the owners of this site and nobody else may copy any of it at all"
    rows = [(i, f"{notice}\n{words(i, 8)}", "a") for i in range(30)]  # mostly the notice
    rows += [(100 + i, f"{notice}\n{words(40 + i, 60)}", "a") for i in range(5)]  # mostly own text
    rows += [(200, f"{notice}\n{words(60, 8)}", "b")]  # the only one on its host
    rows += [(300 + i, words(70, 40) + "\n" + words(71, 40), "a") for i in range(40)]  # copies of one text
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert all(k == (i >= 100) for i, k in kept.items())
    assert quality_rules.judge(spark.createDataFrame([], "doc_id int, text string, source string")).count() == 0


def test_every_notice_of_a_host_is_found(spark):
    """Whatever a notice says, it is boilerplate on more than 16 documents."""
    letters = lambda k: chr(97 + k // 26) + chr(97 + k % 26)
    notice = lambda k: " ".join(f"notice{letters(k)}{letters(j)}" for j in range(24))
    rows = [(100 * k + i, f"{notice(k)}\nown{letters(k)} {letters(i)}", f"host{k}") for k in range(40) for i in range(17 if k % 2 else 16)]
    found = quality_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert all(r.kept == (r.doc_id // 100 % 2 == 0) for r in found) and len(found) == len(rows)


def test_boilerplate_counts_as_often_as_it_occurs(spark):
    """The replies are made up for this test."""
    replies = lambda i: "\n".join(f"Reply {1000 * i + k} by user {7 * k} on {k} May" for k in range(50))
    rows = [(i, f"{replies(i)}\nabout {chr(97 + i)} thing", "a") for i in range(20)]
    found = quality_rules.judge(spark.createDataFrame(rows + rows[:1], "doc_id int, text string, source string")).collect()
    assert len(found) == 21 and {(r.kept, r.base_failed, r.boilerplate_share) for r in found} == {(False, False, 400 / 403)}


def test_texts_without_shared_lines(spark):
    own = lambda i: f"Own {chr(97 + i)}"
    rows = [(i, f"\n{own(i)}\n \nAll  rights {i}\n\nend {own(i)}\nAll rights 7", "a") for i in range(20)] + [(50, "All rights 7", "b"), (51, None, "a")]
    found = quality_rules.without_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    expected = {i: f"\n{own(i)}\n \n\nend {own(i)}" for i in range(20)} | {50: "All rights 7", 51: None}
    assert {r.doc_id: r.text for r in found.collect()} == expected and found.columns == ["doc_id", "text", "source"]


def test_secrets(spark):
    """The keys below are made up for this test."""
    key = "a8Fk29xLq0ZpW7nB3vTy6RcM1dHs5JgE"
    rows = [(1, f"é API_key: '{key}' or password=abc, Token = abcdef"), (2, "AKIAABCDEFGH1234567 AKIA" + "Q7" * 8), (3, "🙂" + "0f" * 12 + "g"), (4, None), (5, ""), (6, f"see {key}."), (7, "no_secret_here_but_a_long_name_2_read " + "a1" * 14), (8, "token=abcdef " * 300)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(docs, limits={10: 0.01, 9: 0.01}).collect()}
    known = {i: [s for s in spans if s[0] != "random"] for i, spans in found.items()}
    assert known[1] == [("assign", 2, 2 + 10 + 32), ("assign", 63, 77)]
    assert known[2] == [("access", 20, 40)] and known[3] == [("hex", 1, 25)] and found[4] == found[5] == []
    assert found[6] == [("random", 4, 36)] and found[7] == [("hex", 38, 66)]
    assert known[8] == [("assign", 13 * k, 13 * k + 12) for k in range(300)]
    masked = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert masked[1] == "é [SECRET]' or password=abc, [SECRET]" and masked[3] == "🙂[SECRET]g" and masked[4] is None
    assert secrets.redact(docs.limit(0)).count() == 0


def test_overlapping_secrets_are_masked_whole(spark):
    """The key and the token are made up for this test."""
    rows = [("x a8Fk29xLq0ZpW7nB3vTytoken=abcdef1 y", 1), ("é token=abcdefg" + "0f" * 12, 2), ("token=abcdef;AKIA" + "Q7" * 8, 3), (None, 4), ("", 5)]
    docs = spark.createDataFrame(rows, "text string, secrets int")
    assert [tuple(r) for r in secrets.redact(docs).collect()] == [("x [SECRET] y", 1), ("é [SECRET]", 2), ("[SECRET];[SECRET]", 3), (None, 4), ("", 5)]


def test_random_keys_in_paths_and_in_capitals(spark):
    """The keys below are drawn at random for this test."""
    rng = random.Random(3)
    draw = lambda symbols, n: "".join(rng.choices(symbols, k=n))
    digits, capitals = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    both = capitals + capitals.lower() + digits
    keys = [f"my-files/{draw(both, 40)}" for _ in range(20)] + [f"old_key-{draw(both, 20)}+/{draw(both, 20)}" for _ in range(20)]
    keys += [draw(digits + capitals, 60) for _ in range(20)]
    names = ["my-files/reports/of_the_year_2023/all_of_them", "a-b/c-d/e-f/g-h/i-j/k-l/m-n/1"]
    docs = spark.createDataFrame([(i, f"see {k} there") for i, k in enumerate(keys + names)], "doc_id int, text string")
    limits = dict.fromkeys(range(9, 13), 0.001)
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(docs, limits=limits).collect()}
    assert found == {i: [("random", 4, 4 + len(k))] for i, k in enumerate(keys)} | {len(keys): [], len(keys) + 1: []}


def test_shards(spark):
    rng = random.Random(1)
    rows = [(i, "x" * rng.randint(0, 300) + str(rng.randint(0, 400))) for i in range(1500)] + [(5, None), (None, "é")]
    shards = sharding.assign_shards(spark.createDataFrame(rows, "doc_id int, text string"), 8).toPandas()
    assert len(shards) == len(rows) and shards["size"].sum() == sum(len((t or "").encode()) + 1 for _, t in rows)
    size = shards.groupby("shard")["size"].sum()
    assert len(size) == 8 and size.max() - size.min() < 10
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in shards.groupby("shard"))
    assert (shards.groupby(["text_crc32", "size"]).shard.nunique() == 1).all()
    # One text that outweighs a shard is spread; the bytes stay even.
    heavy = sharding.assign_shards(spark.createDataFrame([(i, "y" * 99 if i % 3 else str(i)) for i in range(3000)], "doc_id int, text string"), 8)
    size = heavy.groupBy("shard").agg(F.sum("size").alias("n")).toPandas().n
    assert size.max() < 1.1 * size.min()
    assert sharding.assign_shards(heavy.select("doc_id", F.lit("").alias("text")).limit(0)).count() == 0
