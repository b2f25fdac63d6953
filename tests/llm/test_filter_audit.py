"""The audit against filters applied one by one in plain Python."""

import random
import re
from itertools import permutations

from tagflow.llm import filter_audit

DOCS = "doc_id long, text string, source string, part int"
LABELS = "doc_id long, quality int, toxic int"


def failed(docs):
    """The filters that each row fails."""
    out = []
    for i, text, *_ in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in docs),
        }
        out.append({f for f, bad in fails.items() if bad})
    return out


def audit(docs, labels):
    fails, marks = failed(docs), {i: (q, t) for i, q, t in labels}
    rows, removed_in_all = {}, {}
    for part in {d[2] or "" for d in docs}:
        own = [(f, marks.get(d[0], (None, None))) for f, d in zip(fails, docs) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[0]], [x for x in left if name not in x[0]]
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(gone)
                redundant = sum(name in f for f, _ in own) - len(gone)
                unique = sum(f == {name} for f, _ in own)
                rows[part, "".join(order), step] = [len(left), len(gone), redundant, unique, sum(m[0] == 1 for _, m in gone), sum(m[1] == 1 for _, m in gone)]
    return {k: (*v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_like_plain_python(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BITS", 3)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(90)] + ["Big", "CAPS", "a\x00b", "é", "É\xa0x"]
    texts = [None, "", " \n", "$", "\x00 \x00", *(" ".join(rng.choices(words, k=rng.choice((5, 49, 50, 60, 90)))) for _ in range(60)), " ".join(words), "CAPS " * 3000]
    docs = [(i, t, rng.choice(("a", "a", "b", "", None)), 1) for i, t in enumerate(texts + rng.choices(texts, k=40))]
    docs += [docs[70], docs[3], (None, None, "a", 1), (None, texts[9], "a", 1), (7, "another text", "b", None)]
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 100, 2)]
    found = filter_audit.audit_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, LABELS)).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == audit(docs, labels)
    assert len(found) == 600 * 3


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([(1, "a b", "x", 0)], DOCS), spark.createDataFrame([], LABELS)
    assert filter_audit.audit_documents(docs.limit(0), labels).count() == 0
    # The only document is short: nothing is left for the filters after that one.
    expected = sum(order.index("A") < k for order in permutations("ABCDE") for k in range(5))
    assert filter_audit.audit_documents(docs, labels).where("kept = 0 AND removed = 0").count() == expected
