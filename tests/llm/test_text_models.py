"""Language identification and the quality classifier, by accuracy on
documents they did not learn from and by hand-made cases."""

import pyarrow as pa
from pyspark.sql import functions as F

from tagflow.llm import language_id, quality_classifier
from tagflow.sources.tables import read_table


def test_held_out_languages(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    found = language_id.document_languages(spark, f"{data_root}/sf0.01")
    share = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.98


def test_language_of_odd_texts(spark):
    learn = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("lost", None)], "text string, lang string")
    asked = spark.createDataFrame([(1, "THE DOG!", "x"), (2, "die Katze", "x"), (3, None, "x"), (4, "12 !?", "x"), (5, "", "x")], "doc_id int, text string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(asked, language_id.fit(learn)).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["en", "de", "und", "und", "und"] and all(0 <= s <= 1 for _, s in found.values())
    untaught = language_id.predict(asked, language_id.fit(learn.limit(0)))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_quality_agrees_with_labels(spark, data_root):
    """The labels are for this comparison only; the classifier never sees them."""
    found = quality_classifier.document_quality(spark, f"{data_root}/sf0.01")
    labels = read_table(spark, f"{data_root}/sf0.01", "labels")
    share = found.join(labels, "doc_id").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert share > 0.95


def test_label_model_learns_who_is_right():
    good, bad = "+" * 6, "-" * 6
    model = quality_classifier.fit_labels({good: 800, bad: 100, "+++++-": 60, "0" * 6: 40})
    assert model.posterior([good])[0] > 0.9 > 0.1 > model.posterior([bad])[0]


def test_copies_are_sampled_like_other_documents(spark, monkeypatch):
    seen, fit = [], quality_classifier.fit
    monkeypatch.setattr(quality_classifier, "fit", lambda described: seen.append(described) or fit(described))
    docs = spark.createDataFrame([(i, "one text in many copies" if i % 2 else f"text {'x' * i}") for i in range(200)], "doc_id int, text string")
    quality_classifier.keep_good(docs)
    order = seen[0].orderBy(F.xxhash64(*seen[0].columns)).limit(100)
    copies = order.join(seen[0].groupBy("buckets", "values").count().where("count > 50"), ["buckets", "values"]).count()
    assert 30 < copies < 70


def test_quality_of_odd_rows(spark):
    prose = "The river runs past the old mill and on through the quiet fields below the town. "
    docs = spark.createDataFrame([(1, prose * 2, 0.0), (1, prose * 2, 0.0), (None, prose, 0.0), (2, None, 0.0)], "doc_id int, text string, score double")
    assert quality_classifier.classify(docs).count() == 4 and quality_classifier.classify(docs.limit(0)).count() == 0
    assert quality_classifier.keep_good(docs).columns == docs.columns


def test_all_word_shapes_count():
    """Two addresses, made up for this test, that begin alike."""
    _, shapes = quality_classifier.measures("https://a.example.org/one-1 https://a.example.org/Two word 7")
    assert sum(shapes.values()) == 1 and len(shapes) == 4


def test_ngrams_do_not_depend_on_the_batch():
    letters, texts = language_id._letters(), [" the dog", "the dog", "", None, " ", "é!", "!é "]
    grams, at = language_id.ngram_buckets(pa.array(texts), letters)
    together = [grams[a:b].tolist() for a, b in zip(at, at[1:])]
    assert together == [language_id.ngram_buckets(pa.array([t], pa.string()), letters)[0].tolist() for t in texts]
    assert together[0] == together[1] and together[5] == together[6] and together[2:5] == [[], [], []]
