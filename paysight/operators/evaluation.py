"""Scoring of recorded assistant runs: ground truth, tool selection, answer
grading, run comparison, trace summaries and lookup load-test statistics.

All scoring is relational: expected and actual tool calls are counted per
tool and matched with ``least``; answers are graded with array functions over
the figures and words they contain, so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions import exprs as X
from paysight.operators.text import STOP_WORDS

_NUMBER = r"\d[\d,]*(?:\.\d+)?"
_WORD = r"[^\p{L}\p{N}]+"


def ground_truth(questions: DataFrame) -> DataFrame:
    """Question, expected answer, trap and the list of expected tool invocations."""
    pieces = F.transform(F.split(F.col("expected_tools"), ","), lambda x: F.trim(x))
    tools = F.filter(pieces, lambda x: x != F.lit(""))
    return questions.select(
        "question_id",
        F.col("question").alias("input_query"),
        F.col("expected_answer").alias("expected_output"),
        "trap",
        F.coalesce(tools, F.array().cast("array<string>")).alias("expected_tools"),
    ).withColumn("tool_count", F.size("expected_tools").cast("int"))


def questions_with_tools(truth: DataFrame) -> DataFrame:
    """How many questions expect at least one tool call."""
    return truth.agg(F.count_if(F.col("tool_count") > 0).alias("questions_with_tools"), F.count(F.lit(1)).alias("questions"))


def tool_selection(spans: DataFrame, truth: DataFrame) -> DataFrame:
    """Per (run_id, question_id): matched calls over the larger of expected and actual calls."""
    asked = spans.filter(F.col("question_id").isNotNull())
    runs = asked.select("run_id", "question_id").distinct()
    actual = (
        asked.filter(F.col("span_kind") == F.lit("TOOL"))
        .groupBy("run_id", "question_id", F.col("tool_name").alias("tool"))
        .agg(F.count(F.lit(1)).alias("n_actual"))
    )
    expected = truth.select("question_id", F.explode("expected_tools").alias("tool")).groupBy("question_id", "tool").agg(
        F.count(F.lit(1)).alias("n_expected")
    )
    per_tool = actual.join(expected, ["question_id", "tool"], "left").groupBy("run_id", "question_id").agg(
        F.sum("n_actual").alias("actual_calls"),
        F.sum(F.least(F.col("n_actual"), F.coalesce(F.col("n_expected"), F.lit(0)))).alias("matched"),
    )
    exp_calls = truth.select("question_id", F.col("tool_count").alias("expected_calls"))
    out = runs.join(per_tool, ["run_id", "question_id"], "left").join(exp_calls, "question_id", "left")
    e = F.coalesce(F.col("expected_calls"), F.lit(0)).cast("int")
    a = F.coalesce(F.col("actual_calls"), F.lit(0)).cast("int")
    m = F.coalesce(F.col("matched"), F.lit(0)).cast("int")
    return out.select(
        "run_id",
        "question_id",
        e.alias("expected_calls"),
        a.alias("actual_calls"),
        m.alias("matched"),
        F.when(e == 0, F.lit(0.0)).otherwise(m.cast("double") / F.greatest(e, a).cast("double")).alias("score"),
    )


def compare_runs(scores: DataFrame, run_a: str, run_b: str) -> DataFrame:
    a = scores.filter(F.col("run_id") == run_a).select("question_id", F.col("score").alias("score_a"))
    b = scores.filter(F.col("run_id") == run_b).select("question_id", F.col("score").alias("score_b"))
    j = a.join(b, "question_id", "full")
    return j.select(
        "question_id",
        "score_a",
        "score_b",
        (F.col("score_a") < 1.0).alias("failing_a"),
        (F.col("score_b") < 1.0).alias("failing_b"),
        (F.col("score_b") - F.col("score_a")).alias("change"),
    ).orderBy("question_id")


def _figures(c: Column) -> Column:
    found = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(_NUMBER), 0)
    return F.array_distinct(F.transform(found, lambda x: F.regexp_replace(x, ",", "")))


def _words(c: Column) -> Column:
    toks = F.split(F.lower(F.coalesce(c, F.lit(""))), _WORD)
    return F.array_distinct(F.filter(toks, lambda x: (x != "") & ~x.isin(*STOP_WORDS)))


def _overlap(a: Column, b: Column) -> Column:
    """Share of ``a``'s elements found in ``b`` (NULL when ``a`` is empty)."""
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a))


def score_answers(spans: DataFrame, truth: DataFrame) -> DataFrame:
    """Answer correctness and logical consistency of each run's latest answer per question.

    Correctness: share of the expected answer's figures present in the answer;
    without figures, share of its content words. Consistency: 0 when the
    answer carries a figure or wording of the question's trap and not the
    expected one, else 1. A deterministic baseline, not a model judge.
    """
    answers = (
        spans.filter((F.col("span_kind") == F.lit("ANSWER")) & F.col("question_id").isNotNull())
        .groupBy("run_id", "question_id")
        .agg(F.max_by("content", "started_at").alias("answer"))
    )
    t = truth.select("question_id", "expected_output", "trap")
    j = answers.join(t, "question_id", "left")
    exp_f, ans_f, trap_f = _figures(F.col("expected_output")), _figures(F.col("answer")), _figures(F.col("trap"))
    exp_w, ans_w, trap_w = _words(F.col("expected_output")), _words(F.col("answer")), _words(F.col("trap"))
    trap_only_f = F.array_except(trap_f, exp_f)
    correctness = F.coalesce(
        F.when(F.size(exp_f) > 0, _overlap(exp_f, ans_f)), _overlap(exp_w, ans_w), F.lit(0.0)
    )
    trap_hit = (F.size(F.array_intersect(trap_only_f, ans_f)) > 0) | (
        F.coalesce(_overlap(trap_w, ans_w), F.lit(0.0)) > F.coalesce(_overlap(exp_w, ans_w), F.lit(0.0))
    )
    scored = j.select(
        "run_id",
        "question_id",
        "answer",
        F.round(correctness.cast("double"), 3).alias("answer_correctness"),
        F.when(trap_hit, F.lit(0.0)).otherwise(F.lit(1.0)).alias("logical_consistency"),
    )
    return scored.withColumn(
        "passed", (F.col("answer_correctness") >= 0.5) & (F.col("logical_consistency") == 1.0)
    )


def score_sheet(spans: DataFrame, truth: DataFrame) -> DataFrame:
    """Per run and metric: number of scores, their mean and the questions scored below one half.

    Tool selection counts only for questions that expect a tool, as no run can
    match the others.
    """
    answers = score_answers(spans, truth).select("run_id", "question_id", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("score")) for m in ("answer_correctness", "logical_consistency")])))
    with_tools = truth.filter(F.col("tool_count") > 0).select("question_id")
    tools = tool_selection(spans, truth).join(with_tools, "question_id", "left_semi").select(
        "run_id", "question_id", F.lit("tool_selection_accuracy").alias("metric"), "score")
    failed = F.col("score") < 0.5
    return answers.unionByName(tools).groupBy("run_id", "metric").agg(
        F.count("score").alias("questions"), F.avg("score").alias("mean_score"), F.count_if(failed).alias("failing"),
        F.array_sort(F.collect_list(F.when(failed, F.col("question_id")))).alias("failing_questions"),
    )


def trace_summary(spans: DataFrame) -> DataFrame:
    """Per (run, thread, turn): spans, tool calls, tools used, time and tokens."""
    return spans.groupBy("run_id", "thread_id", "turn").agg(
        F.max("question_id").alias("question_id"),
        F.count(F.lit(1)).alias("spans"),
        X.count_where(F.col("span_kind") == F.lit("TOOL")).alias("tool_calls"),
        F.array_sort(F.collect_set("tool_name")).alias("tools"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("bigint").alias("total_duration_ms"),
        F.sum("input_tokens").cast("bigint").alias("input_tokens"),
        F.sum("output_tokens").cast("bigint").alias("output_tokens"),
        F.min("started_at").alias("started_at"),
    )


def _value_at_rank(counts: DataFrame, keys: list[str], value: str, rank_col: str, out: str) -> DataFrame:
    """The value at a 1-based rank per group, from per-value counts.

    ``counts`` holds one row per (group, distinct value) with its count ``_c``
    and the wanted rank; a running count over the distinct values finds the
    first value whose running count reaches the rank. Groups are never
    sorted row by row, only by distinct value.
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(w))
    return cum.filter(F.col("_cum") >= F.col(rank_col)).groupBy(*keys).agg(F.min(value).alias(out))


def latency_summary(log: DataFrame) -> DataFrame:
    """Per (test_run, variant): count, median and p95 execution, queueing and the median ratio.

    The median averages the two middle values when the count is even; p95 is
    the value at 1-based rank ``max(1, floor(0.95 n))``. Both come from
    per-value counts, so no group is ever sorted whole in one task.
    """
    keys = ["test_run", "warehouse_variant"]
    stats = log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("queries"),
        F.max("execution_time").cast("bigint").alias("max_execution_ms"),
        F.sum("queued_overload_time").cast("bigint").alias("total_queued_ms"),
        F.max("queued_overload_time").cast("bigint").alias("max_queued_ms"),
    )
    counts = log.groupBy(*keys, "execution_time").agg(F.count(F.lit(1)).alias("_c")).join(
        stats.select(*keys, "queries"), keys
    ).withColumn("_lo", F.floor((F.col("queries") + 1) / 2)).withColumn(
        "_hi", F.ceil((F.col("queries") + 1) / 2)
    ).withColumn("_p95", F.greatest(F.lit(1), F.floor(F.col("queries") * 0.95)))
    lo = _value_at_rank(counts, keys, "execution_time", "_lo", "_lo_v")
    hi = _value_at_rank(counts, keys, "execution_time", "_hi", "_hi_v")
    p95 = _value_at_rank(counts, keys, "execution_time", "_p95", "p95_execution_ms")
    g = (
        stats.join(lo, keys).join(hi, keys).join(p95, keys)
        .withColumn("p50_execution_ms", (F.col("_lo_v") + F.col("_hi_v")) / 2.0)
        .select("test_run", "warehouse_variant", "queries", "p50_execution_ms",
                F.col("p95_execution_ms").cast("bigint").alias("p95_execution_ms"),
                "max_execution_ms", "total_queued_ms", "max_queued_ms")
    )
    run = Window.partitionBy("test_run")
    other = F.when(F.count(F.lit(1)).over(run) == 2, F.sum("p50_execution_ms").over(run) - F.col("p50_execution_ms"))
    return g.withColumn("p50_ratio", F.try_divide(F.col("p50_execution_ms"), F.when(other != 0, other)))
