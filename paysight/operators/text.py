"""Merchant text jobs: normalisation, generation prompts, yield reports,
rating and sentiment by theme, extractive theme summaries, and a theme
classifier trained with Spark MLlib.

Labelling defaults are deterministic baselines (a word lexicon, term
statistics, a Naive Bayes model) that run as ordinary Spark jobs; they do not
reproduce a hosted language model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions import exprs as X
from paysight.operators.search import tokens

THEMES = (
    "settlement_delay", "terminal_reliability", "fees_transparency", "onboarding",
    "support_responsiveness", "reporting", "general_positive",
)

# Eight style hints cycled over generation batches.
STYLE_HINTS = (
    "short and factual", "frustrated and urgent", "polite but firm", "detailed with numbers",
    "mixed languages", "informal", "formal complaint", "positive with a suggestion",
)

# Sentiment lexicon: words that lean positive or negative, in the languages
# the merchant text mixes (English, German, French, Italian, Spanish).
POSITIVE_WORDS = (
    "good great excellent fast quick easy helpful smooth thanks thank happy reliable clear resolved "
    "works love perfect satisfied friendly gut schnell danke zufrieden super bien merci rapide parfait "
    "bene grazie ottimo veloce bueno gracias rapido excelente"
).split()
NEGATIVE_WORDS = (
    "late delay delayed slow never missing unclear confusing broken fails failed failure error errors "
    "jam jams drops crash crashes unacceptable poor bad worse worst frustrated angry problem problems "
    "issue issues refused declined wrong hidden expensive spät langsam fehler problem lent retard "
    "erreur problème lento ritardo errore problema tarde error"
).split()


def normalise(text: Column, rules: Sequence[tuple[str, str]] = ()) -> Column:
    """Apply literal (find, replace) rules in order, then collapse white space and strip."""
    out = text
    for find, repl in rules:
        out = F.replace(out, F.lit(find), F.lit(repl))
    return F.trim(F.regexp_replace(out, r"(?U)\s+", " "))


def prompt_batches(themes: DataFrame, targets: DataFrame, batch_size: int = 25, max_batches: int = 12,
                   hints: Sequence[str] = STYLE_HINTS) -> DataFrame:
    """``min(max_batches, ceil(target/batch_size))`` numbered prompts per (corpus, theme) with a target."""
    t = themes.join(targets, ["corpus", "theme"])
    batches = F.least(F.lit(max_batches), F.ceil(F.col("target_count") / F.lit(batch_size))).cast("int")
    hint_no = ((F.col("batch_no") - 1) % len(hints) + 1).cast("int")
    hint_text = F.element_at(F.array(*[F.lit(h) for h in hints]), hint_no)
    return (
        t.select("corpus", "theme", "target_count", F.explode(F.sequence(F.lit(1), batches)).alias("batch_no"))
        .withColumn("batch_no", F.col("batch_no").cast("int"))
        .withColumn("style_hint", hint_no)
        .withColumn("prompt", F.concat(
            F.lit(f"Write {batch_size} distinct, realistic "), F.when(F.col("corpus") == "FEEDBACK", F.lit("merchant feedback comments"))
            .otherwise(F.lit("merchant support case descriptions")),
            F.lit(" about '"), F.col("theme"), F.lit("' for a card acquirer, in a "), hint_text,
            F.lit(" style. Batch "), F.col("batch_no").cast("string"), F.lit(". One item per line."),
        ))
        .select("corpus", "theme", F.col("target_count").cast("int").alias("target_count"), "batch_no", "style_hint", "prompt")
    )


def yield_report(items: DataFrame, targets: DataFrame) -> DataFrame:
    """Items per (corpus, theme) against targets, with status, mean length and distinct texts."""
    got = items.groupBy("corpus", "theme").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg(F.length("text")).alias("_len"),
        F.count_distinct("text").alias("distinct_texts"),
        F.sum(F.length("text")).alias("_lsum"),
        F.count("text").alias("_ln"),
    )
    j = got.join(targets, ["corpus", "theme"], "full")
    items_col = F.coalesce(F.col("items"), F.lit(0)).cast("bigint")
    return j.select(
        "corpus",
        "theme",
        items_col.alias("items"),
        F.col("target_count").cast("int").alias("target_count"),
        F.when(F.col("target_count").isNull(), F.lit(None).cast("string"))
        .when(items_col >= F.col("target_count"), F.lit("OK")).otherwise(F.lit("SHORT")).alias("status"),
        X.round_decimal_ratio("_lsum", "_ln", 1, 12).alias("avg_length"),
        F.coalesce(F.col("distinct_texts"), F.lit(0)).cast("bigint").alias("distinct_texts"),
    )


def rating_by_theme(feedback: DataFrame) -> DataFrame:
    fb = feedback.dropDuplicates(["feedback_id"])
    return fb.groupBy("feedback_theme").agg(
        F.count(F.lit(1)).alias("feedback_count"),
        F.count("rating").alias("rated_count"),
        X.round_decimal_ratio(F.sum("rating"), F.count("rating"), 2, 6).alias("avg_rating"),
    ).orderBy(F.col("avg_rating").asc_nulls_last(), "feedback_theme")


def sentiment(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lexicon sentiment: (positive - negative) / (positive + negative) words, and a label."""
    spark = df.sparkSession
    lex = spark.createDataFrame(
        [(w, 1) for w in POSITIVE_WORDS] + [(w, -1) for w in NEGATIVE_WORDS], "term STRING, polarity INT"
    ).dropDuplicates(["term"])
    words = df.select(id_col, F.explode_outer(tokens(F.col(text_col))).alias("term"))
    scored = words.join(F.broadcast(lex), "term", "left").groupBy(id_col).agg(
        F.count_if(F.col("polarity") == 1).alias("positive_words"),
        F.count_if(F.col("polarity") == -1).alias("negative_words"),
    )
    total = F.col("positive_words") + F.col("negative_words")
    score = F.when(total > 0, (F.col("positive_words") - F.col("negative_words")) / total).otherwise(F.lit(0.0))
    label = (
        F.when(total == 0, F.lit("neutral"))
        .when((F.col("positive_words") > 0) & (F.col("negative_words") > 0) & (F.abs(score) < 0.34), F.lit("mixed"))
        .when(score > 0, F.lit("positive"))
        .otherwise(F.lit("negative"))
    )
    return scored.select(id_col, "positive_words", "negative_words", F.round(score, 3).alias("sentiment_score"), label.alias("sentiment_label"))


def label_vs_rating(labelled: DataFrame, label: str, rating: str = "rating") -> DataFrame:
    """Texts, rated texts and mean rating per label, lowest rating first."""
    return labelled.groupBy(label).agg(
        F.count(F.lit(1)).alias("feedback_count"), F.count(rating).alias("rated_count"),
        X.round_decimal_ratio(F.sum(rating), F.count(rating), 2, 6).alias("avg_rating"),
    ).orderBy(F.col("avg_rating").asc_nulls_last(), label)


STOP_WORDS = tuple(
    "the and for with our are was not this that have has but you your from they them their when then than "
    "again month very still just what which about into been were will would could should there here more "
    "also only some such please a an as at be by can did do had he if in is it its me my no of on or out so to up us we".split()
)


def summarise_by_group(df: DataFrame, group: str, id_col: str, text_col: str, n_terms: int = 5) -> DataFrame:
    """An extractive summary per group: its most distinctive words and its most typical text.

    Term weight is the group's term frequency times the inverse group
    frequency; the typical text is the one whose words carry the most weight
    (shorter first on ties). Every text of the group contributes.
    """
    spark = df.sparkSession
    stop = spark.createDataFrame([(w,) for w in STOP_WORDS], "term STRING")
    words = (
        df.filter(F.col(text_col).isNotNull())
        .select(group, id_col, F.explode(F.array_distinct(tokens(F.col(text_col)))).alias("term"))
        .join(F.broadcast(stop), "term", "left_anti")
    )
    groups = df.select(group).distinct().count()
    tf = words.groupBy(group, "term").agg(F.count(F.lit(1)).alias("tf"))
    gf = tf.groupBy("term").agg(F.count(F.lit(1)).alias("gf"))
    weighted = tf.join(gf, "term").withColumn("weight", F.col("tf") * F.log(F.lit(1.0 + groups) / F.col("gf")))
    top = weighted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(group).orderBy(F.col("weight").desc(), "term"))
    ).filter(F.col("_r") <= n_terms)
    top_terms = top.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("_r", "term"))).alias("_t")).select(
        group, F.transform("_t", lambda s: s["term"]).alias("top_terms")
    )
    doc_weight = words.join(weighted.select(group, "term", "weight"), [group, "term"]).groupBy(group, id_col).agg(
        F.sum("weight").alias("w")
    )
    lengths = df.select(id_col, F.length(text_col).alias("_len"), F.col(text_col).alias("_text"))
    best = doc_weight.join(lengths, id_col).groupBy(group).agg(
        F.max_by(F.struct("_text", id_col), F.struct(F.col("w"), -F.col("_len"), F.col(id_col))).alias("_best")
    )
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("texts"))
    out = counts.join(top_terms, group, "left").join(best, group, "left")
    return out.select(
        group,
        "texts",
        "top_terms",
        F.col(f"_best.{id_col}").alias("example_id"),
        F.concat(
            F.lit("Merchants mostly mention "), F.array_join("top_terms", ", "), F.lit(". Typical comment: \""),
            F.regexp_replace(F.col("_best._text"), r"(?U)\s+", " "), F.lit("\""),
        ).alias("summary"),
    )
