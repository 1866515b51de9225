"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words. Among all ways to reach it, the
document rates stay as close as possible (in relative entropy) to taking each
document once, and never exceed ``cap`` copies. The solution tilts the rates
exponentially, ``min(cap, exp(theta * size / mean size))``, with one dual
variable ``theta`` per source, found by Newton steps. Rates depend on source and
size only, so the steps run over a table of distinct sizes, not of documents.

Null sources form one source, ordered last. Null and empty texts have size 0
and are taken once. Repeated rows are documents of their own. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.tables import put_back, set_aside, stored, whole_text, words_of

CAP = 3
SALTS = 256
_STEPS, _CLOSE = 40, 1e-4


def _same_source(other: str) -> Column:
    return F.col("source").eqNullSafe(F.col(other))


def source_targets(bins: DataFrame, weights: Sequence[int] = (1, 2, 3), cap: int = CAP) -> DataFrame:
    """One row per source: its words and its target.

    Targets share all words by weight, stop at ``cap`` times the source, and
    the excess is shared again. That is ``min(cap * words, level * weight)``
    with the level at which the targets use up all words: the largest one found
    when sources are taken out in the order in which they reach their caps.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    repeated = F.array(*[F.lit(w) for w in weights])
    sources = bins.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("docs")
    ).withColumn("_weight", F.get(repeated, (F.row_number().over(in_order) - 1) % len(weights)))
    full = cap * F.col("source_size")
    by_cap = Window.orderBy(full / F.col("_weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(full).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("_weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sources.withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_level", (F.col("_total") - before) / left)
        .withColumn("_level", F.max("_level").over(everything))
        .select(
            "source", "source_size", "docs",
            F.least(full.cast("double"), F.col("_level") * F.col("_weight")).alias("target"),
        )
    )


def _rate(cap: int) -> Column:
    # The exponent is bounded before exp, so that no rate overflows.
    return F.exp(F.least(F.col("theta") * F.col("size") / F.col("mean"), F.log(F.lit(float(cap)))))


def dual_solution(bins: DataFrame, targets: DataFrame, cap: int = CAP) -> DataFrame:
    """``targets`` with ``theta`` and ``mean``, by Newton steps kept inside a shrinking bracket."""
    gap = F.log(F.col("target") / F.col("source_size"))
    mean = F.greatest(F.col("source_size") / F.col("docs"), F.lit(1e-9))
    # A rate for the smallest possible size of one word bounds theta on both sides.
    state = stored(
        targets.withColumn("mean", mean)
        .withColumn("low", F.when(F.col("source_size") > 0, F.least(gap, F.lit(0.0)) * mean).otherwise(0.0))
        .withColumn("high", F.when(gap > 0, F.log(F.lit(float(cap))) * mean).otherwise(0.0))
        # A source that needs every document at the cap has its solution at the bound.
        .withColumn("theta", F.when(F.col("target") >= cap * F.col("source_size") * (1 - _CLOSE), F.col("high")).otherwise(0.0))
        .withColumn("error", F.lit(None).cast("double")),
        "mixing_dual",
    )
    names = state.columns
    for _ in range(_STEPS):
        x, rate, words = F.col("size") / F.col("mean"), _rate(cap), F.col("size") * F.col("n")
        sums = (
            bins.filter("size > 0").withColumnRenamed("source", "_source")
            .join(state.select("source", "theta", "mean"), _same_source("_source"))
            .groupBy("_source").agg(
                F.sum(words * rate).alias("taken"),
                F.sum(F.when(rate < cap, words * rate * x).otherwise(0.0)).alias("slope"),
            )
        )
        over = F.log(F.col("taken") / F.col("target"))
        low = F.when(over < 0, F.col("theta")).otherwise(F.col("low"))
        high = F.when(over > 0, F.col("theta")).otherwise(F.col("high"))
        newton = F.col("theta") - F.try_divide(over * F.col("taken"), F.col("slope"))
        stepped = state.join(sums, _same_source("_source"), "left").withColumns({"low": low, "high": high, "_next": newton})
        inside = (F.col("_next") > F.col("low")) & (F.col("_next") < F.col("high"))
        state = stored(
            stepped.withColumn("error", F.abs(over)).withColumn(
                "theta",
                F.when(F.col("error").isNull() | (F.col("error") < _CLOSE), F.col("theta"))
                .when(inside, F.col("_next")).otherwise((F.col("low") + F.col("high")) / 2),
            ).select(*names),
            "mixing_dual",
        )
        if (state.agg(F.max("error")).first()[0] or 0.0) < _CLOSE:
            break
    return state


def copies_per_size(bins: DataFrame, solved: DataFrame, cap: int = CAP) -> DataFrame:
    """Whole copies for each source and size.

    Rates are summed from the largest size down and the sum is rounded, so a
    source is off by about one long document at most. Then up to three single
    copies, each of the size closest to what is still missing or too much,
    settle the rest.
    """
    of_source = Window.partitionBy("source")
    down = of_source.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    upto = F.round(F.sum(F.col("n") * _rate(cap)).over(down), 6)
    out = (
        bins.withColumnRenamed("source", "_source").join(solved, _same_source("_source")).drop("_source")
        .withColumn("_upto", F.round(upto).cast("long"))
        .withColumn("copies", F.col("_upto") - F.coalesce(F.lag("_upto").over(of_source.orderBy(F.desc("size"))), F.lit(0)))
    )
    for _ in range(3):
        missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(of_source)
        free = F.when(F.col("_missing") > 0, F.col("copies") < cap * F.col("n")).otherwise(F.col("copies") > 0)
        usable = free & (F.col("size") > 0) & (F.col("size") <= F.abs("_missing"))
        out = (
            out.withColumn("_missing", missing)
            .withColumn("_best", F.max(F.when(usable, F.col("size"))).over(of_source))
            .withColumn("copies", F.col("copies") + F.when(
                F.col("size") == F.col("_best"), F.signum("_missing").cast("long")).otherwise(F.lit(0)))
        )
    return out.select("source", "size", "n", "copies", "source_size", "target")


def mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), cap: int = CAP) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    Copies of one size are dealt to its documents in the order of a hash. Sizes
    that very many documents share are ranked in salted groups, joined by the
    counts of the groups before them. Columns of ``docs`` with the new names are
    replaced.
    """
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    sized = set_aside(docs).withColumn("source", F.col("others")["source"]).withColumn("size", F.size(words_of(whole_text())).cast("long")).withColumn(
        "_salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))
    )
    groups = stored(sized.groupBy("source", "size", "_salt").agg(F.count(F.lit(1)).alias("n")), "mixing_sizes")
    bins = stored(groups.groupBy("source", "size").agg(F.sum("n").alias("n")), "mixing_bins")
    solved = dual_solution(bins, source_targets(bins, weights, cap), cap)
    dealt = copies_per_size(bins, solved, cap)
    earlier = Window.partitionBy("source", "size").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        groups.withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
        .withColumnsRenamed({"source": "_source", "size": "_size"})
        .join(dealt, _same_source("_source") & (F.col("size") == F.col("_size")))
        .select("_source", "_size", F.col("_salt").alias("_salt_"), "_before", F.col("n").alias("_n"), F.col("copies").alias("_copies"), "source_size", "target")
    )
    in_group = Window.partitionBy("source", "size", "_salt").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    ranked = sized.withColumn("_rank", F.row_number().over(in_group)).join(
        offsets,
        _same_source("_source") & (F.col("size") == F.col("_size")) & (F.col("_salt") == F.col("_salt_")),
    )
    share = F.expr("_copies div _n") + F.when(
        F.col("_before") + F.col("_rank") <= F.col("_copies") % F.col("_n"), F.lit(1)).otherwise(F.lit(0))
    return put_back(ranked.withColumn("copies", share), kept, "size", "source_size", "target", "copies")
