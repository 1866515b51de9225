"""The operators applied to whole tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm import (
    chat, decontamination, filter_audit, language_id, licenses, mixing, page_text, personal_data, simhash, toxicity,
)
from paysight.llm.quality_rules import judge_quality
from paysight.llm.tables import read_table


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the base rules and the thresholds of their language and source."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    names = [k.name for k in personal_data.BASE_KINDS]

    def of_kind(name: str) -> Column:
        return F.size(F.filter("pii_spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    base = F.filter("pii_spans", lambda s: s["kind"].isin(names))
    return found.select(
        "doc_id", *[of_kind(n) for n in names],
        F.sha2(personal_data.span_digest(base), 256).alias("base_sha256"),
        personal_data.span_digest(F.col("pii_spans")).alias("spans"),
    )


def format_chats(events: DataFrame) -> DataFrame:
    """Conversations rebuilt from ``events`` and rendered, with digests of what reads back."""
    rendered = chat.render(chat.final_messages(events)).select(
        "conv_id", chat.formatted(F.col("segments")).alias("_text"), chat.trained_text(F.col("segments")).alias("_loss")
    ).withColumn("_turns", chat.parse(F.col("_text")))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rendered.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("_text").cast("long").alias("formatted_chars"),
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )


def fold_of(folds: int) -> Column:
    """A fixed fold for each document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    held_out = F.coalesce(fold_of(4) == 2, F.lit(False))
    parser = language_id.fit(docs.filter(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), parser)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of 3-word shingles within 3 bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, distance=3)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four of five folds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold_of(5) == 0, F.lit(False))
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.scan_licenses(read_table(spark, tables_dir, "documents"))
    base = F.transform("places", lambda p: p["label"])
    notices = F.transform("spans", lambda s: s["label"])
    covered = F.array_max(F.transform("spans", lambda s: s["coverage"]))
    starts = F.transform("places", lambda p: p["word"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, notices)), ",").alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce(covered, F.lit(0.0))).alias("score"),
        "spans",
    )


def find_contaminated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold at least half of a benchmark item, with the items."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return decontamination.contaminated(docs, benchmark).select("doc_id", "item_id", "coverage", "tiles")


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, at each place of each order."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return filter_audit.audit(filter_audit.judge(docs, labels))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract(read_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
