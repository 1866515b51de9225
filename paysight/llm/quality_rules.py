"""Quality rules whose thresholds adapt to each language and source.

Every document gets a few counts. Documents that pass the base rules feed one
KLL quantile sketch per signal, language and source. The sketches merge, so a
source too small to speak for itself takes the thresholds of its language. A
document is rejected when a signal lies far outside the bulk of its own group.

Defined results: a null text counts as empty and fails the base rules; null
languages and sources form groups of their own; repeated rows are judged one by
one; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.llm.tables import stored, whole_text, words_of

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Signal -> (its value, smallest spread that counts as a difference).
SIGNALS: dict[str, tuple[Column | str, float]] = {
    "symbol_share": ("n_symbols / word_chars", 0.02),
    "repeat_share": ("n_repeat_words / n_words", 0.05),
    "dup_line_share": ("n_dup_lines / n_words", 0.01),
    "word_length": ("word_chars / n_words", 0.5),
}


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    ``n_repeat_words`` counts the words inside 5-word windows that occur at
    least twice in the text. Windows are compared by 64-bit hashes; only texts
    where two hashes agree sort them to find where they are.
    """
    text = whole_text()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", "lang", "source", text.alias("_text"), words_of(text).alias("_words"), lines.alias("_lines"))
    counted = split.select(
        "doc_id", "lang", "source",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    starts = F.sequence(F.lit(0), F.size("_hashes") - WINDOW)
    windows = F.when(
        F.size("_hashes") > WINDOW,
        F.transform(starts, lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)])),
    )
    hashed = counted.withColumn("_windows", windows).drop("_hashes")
    in_order = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_windows = hashed.withColumn(
        "_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), in_order)
    ).drop("_windows")

    def same(x: Column, j: Column) -> Column:
        return F.coalesce(F.get("_sorted", j)["h"] == x["h"], F.lit(False))

    repeated = F.filter("_sorted", lambda x, j: same(x, j - 1) | same(x, j + 1))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda a, i: F.struct(i.alias("last"), (a["words"] + F.least(F.lit(WINDOW), i - a["last"])).alias("words")),
        lambda a: a["words"],
    )
    return sorted_windows.withColumn(
        "n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")
    ).drop("_sorted")


def _ranges(sketches: DataFrame, width: float, tag: str) -> DataFrame:
    """The accepted range of each signal, from the quantiles of one sketch per row.

    The range reaches ``width`` times the distance from the median to the lower
    and upper quartile beyond those quartiles, so it holds while up to a quarter
    of a group is junk.
    """
    out = []
    for name, (_, least) in SIGNALS.items():
        low, mid, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.5, 0.75))
        out += [
            (low - width * F.greatest(mid - low, F.lit(least))).alias(f"{name}_min{tag}"),
            (high + width * F.greatest(high - mid, F.lit(least))).alias(f"{name}_max{tag}"),
        ]
    return sketches.select(*[c for c in ("lang", "source") if c in sketches.columns], F.col("n").alias(f"n{tag}"), *out)


def adaptive_ranges(counts: DataFrame, width: float = 3.0, min_docs: int = 200) -> DataFrame:
    """One row per language and source: the accepted range of each signal."""
    values = counts.filter(~F.col("base_failed")).select("lang", "source", *SIGNALS)
    by_source = stored(
        values.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(s).alias(s) for s in SIGNALS]
        ),
        "quality_sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(s).alias(s) for s in SIGNALS]]
    own = _ranges(by_source, width, "")
    of_lang = _ranges(by_source.groupBy("lang").agg(*merged), width, "_lang").withColumnRenamed("lang", "_lang")
    joined = own.join(of_lang, F.col("lang").eqNullSafe(F.col("_lang")))

    def chosen(c: str) -> Column:
        return F.when(F.col("n") >= min_docs, F.col(c)).otherwise(F.col(f"{c}_lang")).alias(c)

    return joined.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        *[chosen(f"{s}_{end}") for s in SIGNALS for end in ("min", "max")],
    )


def judge_quality(docs: DataFrame, width: float = 3.0, min_docs: int = 200) -> DataFrame:
    """All counts, ``base_failed``, ``kept`` and the signals that rejected the document."""
    n, repeats = F.col("n_words"), F.col("n_repeat_words")
    counts = text_counts(docs).withColumn(
        "base_failed", (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n)
    )
    counts = stored(
        counts.withColumns({s: F.coalesce(F.expr(f"try_divide({e.replace(' /', ',')})"), F.lit(0.0)) for s, (e, _) in SIGNALS.items()}),
        "quality_counts",
    )
    ranges = adaptive_ranges(counts, width, min_docs)
    judged = counts.join(
        ranges, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    outside = [
        F.when(~F.col(s).between(F.col(f"{s}_min"), F.col(f"{s}_max")), F.lit(s)) for s in SIGNALS
    ]
    return judged.withColumn("rejected_by", F.array_compact(F.array(*outside))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept"),
        "rejected_by",
    )
