"""Search over merchant feedback and support cases, as Spark jobs.

The index is a postings table ``(corpus, doc_id, term, tf, doc_length)`` plus
per-document attributes for filtering. Keyword relevance is BM25 (Robertson
and Zaragoza, 2009): query terms are joined to postings and the per-term
scores summed per document. Search by meaning compares vectors learned from the
texts themselves by latent semantic analysis (Deerwester et al., 1990). Hybrid
ranking fuses the two rank lists with reciprocal rank fusion (Cormack et al., 2009).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.ml.feature import IDF, CountVectorizer, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.operators.relational import positions
from paysight.sources import files

K1, B = 1.2, 0.75
RRF_K = 60
_SEPARATORS = r"[^\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.filter(F.split(F.lower(text), _SEPARATORS), lambda t: t != F.lit(""))


def corpus_documents(feedback: DataFrame, cases: DataFrame) -> DataFrame:
    """``(corpus, doc_id, text, merchant_id, doc_date, rating, theme)`` for both corpora."""
    fb = feedback.dropDuplicates(["feedback_id"]).select(
        F.lit("feedback").alias("corpus"), F.col("feedback_id").alias("doc_id"), F.col("feedback_text").alias("text"),
        "merchant_id", F.col("feedback_date").alias("doc_date"), "rating", F.col("feedback_theme").alias("theme"),
        F.lit(None).cast("string").alias("priority"),
    )
    cs = cases.select(
        F.lit("cases").alias("corpus"), F.col("case_id").alias("doc_id"), F.col("case_text").alias("text"),
        "merchant_id", F.col("opened_date").alias("doc_date"), F.lit(None).cast("int").alias("rating"),
        F.col("case_theme").alias("theme"), "priority",
    )
    return fb.unionByName(cs)


def postings(docs: DataFrame) -> DataFrame:
    """One row per (corpus, doc_id, term) with tf and the document's token count."""
    toks = docs.select("corpus", "doc_id", tokens(F.col("text")).alias("toks")).filter(F.size("toks") > 0)
    return (
        toks.select("corpus", "doc_id", F.size("toks").cast("int").alias("doc_length"), F.explode("toks").alias("term"))
        .groupBy("corpus", "doc_id", "term")
        .agg(F.count(F.lit(1)).cast("int").alias("tf"), F.first("doc_length").alias("doc_length"))
        .select("corpus", "doc_id", "term", "tf", "doc_length")
    )


# Filterable attributes of each corpus: feedback has ratings, cases have priorities.
CORPUS_ATTRIBUTES = {
    "feedback": ("merchant_id", "doc_date", "rating", "theme", "merchant_segment", "acquiring_region"),
    "cases": ("merchant_id", "doc_date", "priority", "theme", "merchant_segment", "acquiring_region"),
}


def attributes(docs: DataFrame, merchants: DataFrame, corpus: str | None = None) -> DataFrame:
    """Per-document filter attributes, with the merchant's segment and region.

    With ``corpus`` given, only that corpus's documents and attributes are kept.
    """
    m = merchants.select("merchant_id", "merchant_segment", "acquiring_region")
    out = docs.drop("text").join(m, "merchant_id", "left")
    if corpus is None:
        return out
    return out.filter(F.col("corpus") == F.lit(corpus)).select("corpus", "doc_id", *CORPUS_ATTRIBUTES[corpus])


def corpus_stats(post: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per corpus N and average length; per (corpus, term) document frequency."""
    per_doc = post.select("corpus", "doc_id", "doc_length").distinct()
    n = per_doc.groupBy("corpus").agg(F.count(F.lit(1)).alias("N"), F.avg("doc_length").alias("avgdl"))
    df = post.groupBy("corpus", "term").agg(F.count(F.lit(1)).alias("df"))
    return n, df


def query_terms(queries: DataFrame, id_col: str = "question_id", text_col: str = "question") -> DataFrame:
    return queries.select(F.col(id_col).alias("query_id"), F.explode(F.array_distinct(tokens(F.col(text_col)))).alias("term"))


def bm25(post: DataFrame, terms: DataFrame, stats: tuple[DataFrame, DataFrame] | None = None,
         candidates: DataFrame | None = None) -> DataFrame:
    """BM25 score per (query_id, corpus, doc_id) over documents sharing a term with the query.

    ``stats`` are the corpus statistics (from all documents, even when
    ``candidates`` restricts which documents may be returned).
    """
    n, df = stats or corpus_stats(post)
    p = post if candidates is None else post.join(candidates, ["corpus", "doc_id"], "left_semi")
    j = terms.join(p, "term").join(df, ["corpus", "term"]).join(F.broadcast(n), "corpus")
    idf = F.log(1.0 + (F.col("N") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    tf = F.col("tf").cast("double")
    part = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * F.col("doc_length") / F.col("avgdl")))
    return j.groupBy("query_id", "corpus", "doc_id").agg(F.sum(part).alias("score"))


def top_k(scored: DataFrame, k: int | None, by: Sequence[str] = ("query_id", "corpus")) -> DataFrame:
    """Per group, the k highest scores above zero (all with None), ties by doc_id."""
    w = Window.partitionBy(*by).orderBy(F.col("score").desc(), F.col("doc_id").asc())
    ranked = scored.filter(F.col("score") > 0).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked if k is None else ranked.filter(F.col("rank") <= k)


def keyword_search(post: DataFrame, queries: DataFrame, k: int | None = 15) -> DataFrame:
    hits = top_k(bm25(post, query_terms(queries)), k)
    return hits.select(F.col("query_id").alias("question_id"), "corpus", "rank", "doc_id", "score")


_OPS = {"<": lambda c, v: c < v, "<=": lambda c, v: c <= v, ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
        "=": lambda c, v: c == v, "!=": lambda c, v: c != v}


def attribute_filter(attrs: DataFrame, column: str, op: str, value) -> Column:
    """A filter on a document attribute; an attribute the corpus lacks is an error."""
    if column not in attrs.columns or column in ("corpus", "doc_id"):
        raise ValueError(f"unknown search attribute {column!r}; available: {sorted(attrs.columns)}")
    if op not in _OPS:
        raise ValueError(f"unsupported filter operator {op!r}")
    return F.coalesce(_OPS[op](F.col(column), F.lit(value)), F.lit(False))


def filtered_search(post: DataFrame, attrs: DataFrame, query: str, flt: tuple[str, str, object], k: int = 15) -> DataFrame:
    """Keyword search restricted by an attribute filter applied before ranking."""
    spark = post.sparkSession
    q = spark.createDataFrame([("q", query)], "question_id STRING, question STRING")
    candidates = attrs.filter(attribute_filter(attrs, *flt)).select("corpus", "doc_id")
    scored = bm25(post, query_terms(q), corpus_stats(post), candidates)
    hits = top_k(scored, k)
    return hits.join(attrs.select("corpus", "doc_id", "rating"), ["corpus", "doc_id"], "left").select(
        "rank", "doc_id", "score", "rating"
    ).orderBy("rank")


def facets(hits: DataFrame, attrs: DataFrame) -> DataFrame:
    a = attrs.select("corpus", "doc_id", "merchant_segment", "acquiring_region")
    return hits.join(a, ["corpus", "doc_id"], "left").groupBy(
        "question_id", "corpus", "merchant_segment", "acquiring_region"
    ).agg(F.count(F.lit(1)).alias("hits"))


# -- search by meaning --------------------------------------------------------

class MeaningSpace:
    """Vectors of terms, learned from which terms stand together in texts (latent semantic analysis).

    The vector of a text is the sum of its terms' vectors, scaled to length 1, so texts
    that share no word are close when their words keep the same company.
    """

    def __init__(self, terms: Sequence[str], vectors: np.ndarray):
        self.index = {t: i for i, t in enumerate(terms)}
        self.vectors = vectors

    def embed(self, texts: Iterable[Sequence[str]]) -> np.ndarray:
        """One row per tokenised text; all zero if it has no known term."""
        rows = [self.vectors[[self.index[t] for t in toks if t in self.index]].sum(axis=0) for toks in texts]
        out = np.array(rows).reshape(len(rows), self.vectors.shape[1])
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def _worded(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("toks", tokens(F.col(text_col))).filter(F.size("toks") > 0)


def learn_meaning(docs: DataFrame, dims: int = 32, most_terms: int = 1 << 16) -> MeaningSpace:
    """Learn from every text of ``docs``; the ``most_terms`` most frequent terms get a vector.

    The decomposition runs over the distributed term weights; only the term
    vectors, ``most_terms`` times ``dims`` numbers at most, reach the driver.
    """
    worded = _worded(docs, "text").select("toks")
    if worded.isEmpty():
        return MeaningSpace([], np.zeros((0, dims)))
    counter = CountVectorizer(inputCol="toks", outputCol="tf", vocabSize=most_terms).fit(worded)
    counted = counter.transform(worded)
    seen = IDF(inputCol="tf").fit(counted)
    # Above 0 also for a term that every text has.
    rarity = np.log1p(seen.numDocs / np.array(seen.docFreq))
    weighted = ElementwiseProduct(scalingVec=Vectors.dense(rarity), inputCol="tf", outputCol="weighted").transform(counted)
    scaled = Normalizer(inputCol="weighted", outputCol="v").transform(weighted).select("v")
    rows = MLUtils.convertVectorColumnsFromML(scaled, "v").persist()
    found = RowMatrix(rows).computeSVD(min(dims, len(counter.vocabulary)))
    rows.unpersist()
    return MeaningSpace(counter.vocabulary, rarity[:, None] * found.V.toArray() * found.s.toArray())


def embedded(docs: DataFrame, space: MeaningSpace) -> DataFrame:
    """``corpus, doc_id, vector`` of every document that has a token."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["corpus", "doc_id"]].assign(vector=list(space.embed(batch["toks"])))

    return _worded(docs, "text").select("corpus", "doc_id", "toks").mapInPandas(
        run, "corpus string, doc_id string, vector array<double>")


def stored_meaning(docs: DataFrame, root: str) -> tuple[MeaningSpace, DataFrame]:
    """The term and document vectors kept under ``root``, a folder that all executors share.

    Terms are learned by the first call. Later calls read them back and only add the
    vectors of documents that are not stored yet.
    """
    spark = docs.sparkSession
    terms, known = files.stored_table(spark, f"{root}/terms"), files.stored_table(spark, f"{root}/documents")
    if terms is None:
        space = learn_meaning(docs)
        spark.createDataFrame([(t, space.vectors[i].tolist()) for t, i in space.index.items()],
                              "term string, vector array<double>").write.parquet(f"{root}/terms")
    else:
        # As many rows as learn_meaning gives terms a vector.
        rows = terms.toPandas()
        space = MeaningSpace(rows["term"], np.array(rows["vector"].tolist()).reshape(len(rows), -1) if len(rows) else np.zeros((0, 1)))
    new = docs if known is None else docs.join(known.select("corpus", "doc_id"), ["corpus", "doc_id"], "left_anti")
    return space, files.save_table(embedded(new, space), f"{root}/documents", mode="append")


QUESTION_BLOCK = 1024


def _similar(vectors: DataFrame, ids: list[str], asked: np.ndarray, k: int | None) -> DataFrame:
    """Documents similar to each question: all, or those that can be among its k best."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Rounded, so that equal texts tie wherever they stand.
            cosine = np.round(np.array(batch["vector"].tolist()).reshape(len(batch), asked.shape[1]) @ asked.T, 9)
            for corpus, at in batch.groupby("corpus").indices.items():
                near = cosine[at]
                least = np.partition(near, -k, axis=0)[-k] if k and len(at) > k else -1.0
                d, q = np.nonzero((near > 0) & (near >= least))
                yield pd.DataFrame({"query_id": np.array(ids, object)[q], "corpus": corpus,
                                    "doc_id": batch["doc_id"].to_numpy()[at[d]], "score": near[d, q]})

    return vectors.mapInPandas(score, "query_id string, corpus string, doc_id string, score double")


def meaning_scores(docs: DataFrame, queries: DataFrame, k: int | None = None, root: str | None = None) -> DataFrame:
    """Cosine similarity above 0 of documents and questions, as ``query_id, corpus, doc_id, score``.

    With ``k``, documents that can't be among a question's k best are left out
    where they are read. Questions are taken in blocks of bounded size. With ``root``,
    vectors are kept there for later searches.
    """
    if root is None:
        space = learn_meaning(docs)
        vectors = embedded(docs, space)
    else:
        space, vectors = stored_meaning(docs, root)
    questions = _worded(queries.dropDuplicates(["question_id"]), "question").select("question_id", "toks").toLocalIterator()
    out = docs.sparkSession.createDataFrame([], "query_id string, corpus string, doc_id string, score double")
    while block := list(islice(questions, QUESTION_BLOCK)):
        out = out.unionByName(_similar(vectors, [r[0] for r in block], space.embed(r[1] for r in block), k))
    return out


def vector_search(docs: DataFrame, queries: DataFrame, k: int | None = 15, root: str | None = None) -> DataFrame:
    """The k documents of each corpus closest in meaning to each question."""
    hits = top_k(meaning_scores(docs, queries, k, root), k)
    return hits.select(F.col("query_id").alias("question_id"), "corpus", "rank", "doc_id", "score")


def ranks_of(wanted: DataFrame, scored: DataFrame) -> DataFrame:
    """``query_id, corpus, doc_id, rank`` of the ``wanted`` documents among all ``scored`` ones.

    The scored documents are not sorted: each is counted behind the last wanted one
    that it doesn't precede, and the counts add up to ranks.
    """
    group = ["query_id", "corpus"]
    placed = scored.withColumn("at", F.struct((-F.col("score")).alias("down"), "doc_id"))
    marks = placed.join(wanted, [*group, "doc_id"], "left_semi").groupBy(*group).agg(F.sort_array(F.collect_list("at")).alias("marks"))
    stretch = F.size(F.filter("marks", lambda m: m <= F.col("at")))
    counted = (
        placed.join(marks, group).filter(F.col("at") <= F.element_at("marks", -1))
        .groupBy(*group, stretch.alias("stretch")).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    )
    ahead = F.sum("n").over(Window.partitionBy(*group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    return counted.withColumn("rank", F.coalesce(ahead, F.lit(0)) + 1).filter(F.col("stretch") > 0).select(
        *group, F.col("first.doc_id").alias("doc_id"), "rank")


def fuse(scores: Sequence[DataFrame], k: int) -> DataFrame:
    """The k best documents by reciprocal rank fusion of two scorings, as if both were ranked in full.

    The k-th best has at least ``1 / (RRF_K + k)``, the share of rank k in one ranking. A
    document below rank ``RRF_K + 2 * k`` in both has less than that, so only the
    documents above it in either are candidates.
    """
    # Rounded, so that the order in which parts of a score are added doesn't change a rank.
    scores = [s.withColumn("score", F.round("score", 9)).filter(F.col("score") > 0) for s in scores]
    heads = [top_k(s, RRF_K + 2 * k).select("query_id", "corpus", "doc_id") for s in scores]
    candidates = heads[0].unionByName(heads[1]).distinct()
    shares = [ranks_of(candidates, s).withColumn("score", 1.0 / (RRF_K + F.col("rank"))) for s in scores]
    fused = shares[0].unionByName(shares[1]).groupBy("query_id", "corpus", "doc_id").agg(F.sum("score").alias("score"))
    return top_k(fused, k)


def hybrid_search(post: DataFrame, docs: DataFrame, queries: DataFrame, k: int = 15, root: str | None = None) -> DataFrame:
    """The k documents of each corpus that are best by keywords and meaning together."""
    hits = fuse([bm25(post, query_terms(queries)), meaning_scores(docs, queries, root=root)], k)
    return hits.select(F.col("query_id").alias("question_id"), "corpus", "rank", "doc_id", "score")


def theme_questions(docs: DataFrame) -> DataFrame:
    """Every recorded theme as a question that asks for its name."""
    return docs.filter(F.col("theme").isNotNull()).select(F.col("theme").alias("question_id"), F.col("theme").alias("question")).distinct()


def found_by_theme(scored: DataFrame, docs: DataFrame, relevant: DataFrame, out: str) -> DataFrame:
    """Of the first ``relevant`` documents that a search finds for a theme's name, how many have that theme.

    Results are numbered over a global sort, since one theme may have most of the documents.
    """
    hits = scored.filter(F.col("score") > 0).withColumnRenamed("query_id", "theme").join(relevant, ["corpus", "theme"])
    # Rounded, so that the order in which parts of a score are added doesn't break ties.
    best = [F.col("corpus"), F.col("theme"), F.round("score", 9).desc(), F.col("doc_id")]
    placed = positions(hits, best, "place")
    start = placed.groupBy("corpus", "theme").agg(F.min("place").alias("start"))
    first = placed.join(start, ["corpus", "theme"]).filter(F.col("place") - F.col("start") < F.col("relevant"))
    return first.join(docs.select("corpus", "theme", "doc_id"), ["corpus", "theme", "doc_id"]).groupBy("corpus", "theme").agg(
        F.count(F.lit(1)).alias(out))


def search_quality(docs: DataFrame) -> DataFrame:
    """Per theme the relevant documents, and how many of them each kind of search finds."""
    known = _worded(docs.dropDuplicates(["corpus", "doc_id"]), "text").drop("toks")
    relevant = known.filter(F.col("theme").isNotNull()).groupBy("corpus", "theme").agg(F.count(F.lit(1)).alias("relevant"))
    asked = theme_questions(known)
    keyword = found_by_theme(bm25(postings(known), query_terms(asked)), known, relevant, "keyword_found")
    meaning = found_by_theme(meaning_scores(known, asked), known, relevant, "meaning_found")
    return relevant.join(keyword, ["corpus", "theme"], "left").join(meaning, ["corpus", "theme"], "left").na.fill(
        0, ["keyword_found", "meaning_found"]).select("corpus", "theme", "relevant", "keyword_found", "meaning_found")
