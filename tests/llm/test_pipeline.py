"""The corpus pipeline on a small folder of made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["score", "_hash", "pii_spans", "others", "_id", "_text", "_salt", "a.b"]


def test_stages_act_and_leave_other_columns_alone(spark, prose, tmp_path):
    nice, leak = prose(60), prose(40)
    texts = {i: prose(60) for i in range(60)}
    texts |= {i: f"{prose(30)} awful swine {prose(30)}" for i in range(60, 100)}
    texts |= {100: nice, 101: nice, 102: f"{prose(20)} {leak}", 103: f"{prose(50)} mail a.b@c.example", 104: None}
    rows = [(i, t, "en", f"s{i % 2}", *[f"{c}{i}" for c in CLASHING]) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not out.keys() & {*range(60, 100), 101, 102}
    # The mix takes part of the larger source only.
    assert len(out.keys() & set(range(60))) >= 40
    for i, row in out.items():
        assert [row[c] for c in CLASHING] == [f"{c}{i}" for c in CLASHING]
    assert 103 not in out or out[103]["text"].endswith("mail <EMAIL>")


def test_stages_keep_an_empty_table_empty(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "x y")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.range(0).select(*[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in schema.split(", ")]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
