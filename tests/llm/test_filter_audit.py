"""The filter audit against applying the filters one after the other."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from paysight.llm import filter_audit
from paysight.llm.tables import WORD_GAP


def fails(doc, docs):
    text = doc["text"] or ""
    words = [w for w in re.split(WORD_GAP, text) if w]
    return {name for name, bad in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(set(text) & set("#$%&*|")),
        "E": doc["doc_id"] is not None and any(
            d["doc_id"] is not None and d["doc_id"] < doc["doc_id"] and (d["text"] or "") == text for d in docs),
    }.items() if bad}


def test_every_step_of_every_order(spark, odd_documents, documents, prose):
    long = prose(250)
    more = documents([(20, long), (21, long), (22, long + " #"), (23, long.upper()), (24, "ha " * 300), (25, "Ab " * 250)])
    docs = odd_documents.union(more).withColumn("lang", F.when(F.col("doc_id") % 3 != 0, F.col("lang")))
    labels = spark.createDataFrame([(20, 1, 0), (21, 1, 0), (22, 0, 1), (4, 1, 1), (4, 1, 1), (9, 1, 1), (5, None, 1)], "doc_id long, quality int, toxic int")
    rows = docs.collect()
    marks = {i: {r["doc_id"] for r in labels.collect() if r[i] == 1} for i in ("quality", "toxic")}
    expected, removed_in_all = {}, {}
    for part in {r["lang"] or "" for r in rows}:
        own = [(r["doc_id"], fails(r, rows)) for r in rows if (r["lang"] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                failing = sum(name in d[1] for d in own)
                expected[part, order, step] = (
                    len(left), len(gone), failing - len(gone), sum(d[1] == {name} for d in own),
                    sum(d[0] in marks["quality"] for d in gone), sum(d[0] in marks["toxic"] for d in gone))
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(gone)
    found = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit(filter_audit.judge(docs, labels)).collect()}
    assert found == {k: (*v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_no_documents_give_no_rows(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.judge(odd_documents.limit(0), labels)).count() == 0
