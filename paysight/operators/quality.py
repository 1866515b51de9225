"""Data-quality operators: profiles, monitors, row tests, fan-out audits,
NULL tracing and repair, and a bundled verification report.

Row tests return their violating rows (empty means pass); the report
functions turn them into one count per test. Every count is computed by an
aggregation on the executors; only the small result reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions import exprs as X


# ---------------------------------------------------------------------------
# Profiles and monitors
# ---------------------------------------------------------------------------

def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and NULL count of every column, in one aggregation pass."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(cols)])
    return wide.select(
        F.lit(table_name).alias("table_name"), F.col("__rows").alias("row_count"), F.inline(pairs)
    ).select("table_name", "column_name", "row_count", "null_count")


def null_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        p = null_profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out


@dataclass(frozen=True)
class MonitorRule:
    table_name: str
    column_name: str
    metric_name: str = "NULL_COUNT"


DEFAULT_NULL_RULES: tuple[MonitorRule, ...] = (
    MonitorRule("authorisations", "auth_amount"),
    MonitorRule("fee_lines", "fee_amount_eur"),
    MonitorRule("fee_lines", "fee_category"),
)


def measure_null_counts(tables: dict[str, DataFrame], rules: Sequence[MonitorRule], measured_at: str) -> DataFrame:
    """One row per NULL_COUNT rule, one aggregation per monitored table."""
    ts = F.lit(measured_at).cast("timestamp_ntz")
    out = None
    by_table: dict[str, list[MonitorRule]] = {}
    for r in rules:
        by_table.setdefault(r.table_name, []).append(r)
    for table, rs in by_table.items():
        df = tables[table]
        wide = df.agg(*[F.count_if(F.col(r.column_name).isNull()).alias(f"m{i}") for i, r in enumerate(rs)])
        rows = F.array(*[
            F.struct(
                F.lit(r.table_name).alias("table_name"),
                F.lit(r.column_name).alias("column_name"),
                F.lit(r.metric_name).alias("metric_name"),
                F.col(f"m{i}").cast("bigint").alias("value"),
            )
            for i, r in enumerate(rs)
        ])
        part = wide.select(F.inline(rows)).withColumn("measured_at", ts)
        out = part if out is None else out.unionByName(part)
    return out


def null_history(df: DataFrame, table_name: str, columns: Sequence[str], landed: str = "loaded_at") -> DataFrame:
    """Rows and NULLs per column at the end of every day since the first row landed.

    The table is reduced to one row per day first; running totals then fill the
    days on which nothing landed.
    """
    per_day = df.groupBy(F.to_date(landed).alias("measured_on")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    days = per_day.agg(F.explode(F.sequence(F.min("measured_on"), F.max("measured_on"))).alias("measured_on"))
    by_column = days.join(per_day, "measured_on", "left").select("measured_on", "_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(f"_n{i}", F.lit(0)).alias("new_nulls")) for i, c in enumerate(columns)])))
    until = Window.partitionBy("column_name").orderBy("measured_on")
    return by_column.select(
        F.lit(table_name).alias("table_name"), "column_name", "measured_on", F.sum("_rows").over(until).alias("row_count"),
        F.sum("new_nulls").over(until).alias("null_count"), "new_nulls",
    )


def column_metrics(df: DataFrame, table_name: str, key_columns: Iterable[str], fresh_columns: Iterable[str], as_of: str) -> DataFrame:
    """DUPLICATE_COUNT and UNIQUE_COUNT of key columns; FRESHNESS of load-time columns."""
    keys, fresh = list(key_columns), list(fresh_columns)
    aggs = []
    for i, c in enumerate(keys):
        aggs += [F.count(c).alias(f"k{i}_n"), F.count_distinct(c).alias(f"k{i}_d")]
    for i, c in enumerate(fresh):
        aggs.append(F.max(c).alias(f"f{i}_max"))
    wide = df.agg(*aggs)
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    structs = []
    for i, c in enumerate(keys):
        structs.append(F.struct(F.lit(c).alias("column_name"), F.lit("DUPLICATE_COUNT").alias("metric_name"),
                                (F.col(f"k{i}_n") - F.col(f"k{i}_d")).cast("bigint").alias("value")))
        structs.append(F.struct(F.lit(c).alias("column_name"), F.lit("UNIQUE_COUNT").alias("metric_name"),
                                F.col(f"k{i}_d").cast("bigint").alias("value")))
    for i, c in enumerate(fresh):
        structs.append(F.struct(F.lit(c).alias("column_name"), F.lit("FRESHNESS").alias("metric_name"),
                                F.timestamp_diff("SECOND", F.col(f"f{i}_max"), as_of_ts).cast("bigint").alias("value")))
    return wide.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*structs)))


def coverage_gaps(profile: DataFrame, rules: Sequence[MonitorRule]) -> DataFrame:
    """Columns holding NULLs with no NULL_COUNT monitor attached."""
    spark = profile.sparkSession
    monitored = spark.createDataFrame(
        [(r.table_name, r.column_name) for r in rules if r.metric_name == "NULL_COUNT"],
        "table_name STRING, column_name STRING",
    )
    return (
        profile.filter(F.col("null_count") > 0)
        .join(F.broadcast(monitored), ["table_name", "column_name"], "left_anti")
        .select("table_name", "column_name", "null_count")
        .orderBy(F.col("null_count").desc(), "table_name", "column_name")
    )


# ---------------------------------------------------------------------------
# Row tests
# ---------------------------------------------------------------------------

def not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key values occurring more than once (NULL keys are not checked)."""
    cols = list(columns)
    nonnull = df
    for c in cols:
        nonnull = nonnull.filter(F.col(c).isNotNull())
    return nonnull.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    p = parent.select(F.col(parent_column).alias("__k")).distinct()
    return child.filter(F.col(column).isNotNull()).join(p, F.col(column) == F.col("__k"), "left_anti")


def in_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    return df.filter((F.col(column) < lo) | (F.col(column) > hi))


def group_invariant(df: DataFrame, by: Sequence[str], lhs: str, rhs: str) -> DataFrame:
    """Groups where ``sum(lhs) > sum(rhs)``."""
    return df.groupBy(*by).agg(F.sum(lhs).alias(lhs), F.sum(rhs).alias(rhs)).filter(F.col(lhs) > F.col(rhs))


def reconcile(left_total: DataFrame, right_total: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """One row when two totals (column ``v``) differ by more than ``tolerance`` or only one is NULL.

    Both totals are stacked and folded in one aggregation, so no join is needed.
    """
    stacked = left_total.select(F.col("v").cast("decimal(38,4)").alias("v"), F.lit("l").alias("_side")).unionByName(
        right_total.select(F.col("v").cast("decimal(38,4)").alias("v"), F.lit("r").alias("_side"))
    )
    both = stacked.agg(
        F.sum(F.when(F.col("_side") == "l", F.col("v"))).alias("left_total"),
        F.sum(F.when(F.col("_side") == "r", F.col("v"))).alias("right_total"),
    )
    return both.withColumn("difference", F.abs(F.col("left_total") - F.col("right_total"))).filter(
        (F.col("difference") > F.lit(tolerance)) | (F.col("left_total").isNull() != F.col("right_total").isNull())
    )


def count_violations(df: DataFrame, tests: dict[str, Column]) -> DataFrame:
    """``(test_name, failing_rows)`` for tests of single rows, counted in one pass over the table."""
    counts = df.agg(*[F.count_if(violated).alias(f"_{i}") for i, violated in enumerate(tests.values())])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("test_name"), F.col(f"_{i}").alias("failing_rows")) for i, name in enumerate(tests)])))


def test_report(tests: dict[str, DataFrame], counted: Sequence[DataFrame] = ()) -> DataFrame:
    """``(test_name, failing_rows, status)``, failures first.

    ``tests`` are named violation queries, ``counted`` results of ``count_violations``.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("failing_rows")).select(F.lit(name).alias("test_name"), "failing_rows")
             for name, df in tests.items()]
    parts += counted
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "test_name",
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
        F.when(F.col("failing_rows") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    ).orderBy(F.col("status").asc(), "test_name")


# ---------------------------------------------------------------------------
# Fan-out, NULL tracing and repair
# ---------------------------------------------------------------------------

def fanout_audit(parent: DataFrame, child: DataFrame, key: str, measure: str) -> DataFrame:
    """True sum of a parent measure against the sum after joining the child.

    The child is counted per key first, so the audit never materialises the
    fanned-out join: the joined sum is ``sum(measure * lines)``.
    """
    lines = child.groupBy(key).agg(F.count(F.lit(1)).alias("_lines"))
    sums = parent.join(lines, key, "left").agg(
        F.sum(measure).alias("true_volume_eur"),
        F.sum(F.col(measure) * F.col("_lines").cast("decimal(20,0)")).alias("joined_volume_eur"),
    )
    return sums.select(
        F.col("true_volume_eur").cast("decimal(28,2)").alias("true_volume_eur"),
        F.col("joined_volume_eur").cast("decimal(28,2)").alias("joined_volume_eur"),
        X.ratio("joined_volume_eur", "true_volume_eur").alias("inflation_factor"),
    )


def trace_null_groups(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Rows of the groups whose ``SUM(value)`` is NULL because every input is NULL."""
    broken = df.groupBy(*by).agg(F.count(value).alias("_n")).filter(F.col("_n") == 0).drop("_n")
    return df.join(broken, list(by), "left_semi")


def repair_nulls(df: DataFrame, amount: str = "auth_amount") -> DataFrame:
    """Effect of zero-fill, exclusion and a visible unknown bucket on count, volume and ticket."""
    s = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(amount).isNull()).alias("nulls"),
        F.sum(amount).alias("vol"),
        F.sum(F.coalesce(F.col(amount), F.lit(0).cast("decimal(18,2)"))).alias("vol0"),
    )
    rows = F.array(
        F.struct(F.lit("zero_fill").alias("strategy"), F.col("n").alias("approved_count"), F.col("vol0").alias("v"), F.lit(0).cast("bigint").alias("unknown_rows")),
        F.struct(F.lit("exclude").alias("strategy"), (F.col("n") - F.col("nulls")).alias("approved_count"), F.col("vol").alias("v"), F.lit(0).cast("bigint").alias("unknown_rows")),
        F.struct(F.lit("unknown_bucket").alias("strategy"), F.col("n").alias("approved_count"), F.col("vol").alias("v"), F.col("nulls").cast("bigint").alias("unknown_rows")),
    )
    return s.select("nulls", F.inline(rows)).select(
        "strategy",
        F.col("nulls").cast("bigint").alias("null_rows"),
        F.col("approved_count").cast("bigint").alias("approved_count"),
        F.col("v").cast("decimal(28,2)").alias("processed_volume_eur"),
        X.ratio("v", "approved_count").alias("average_ticket_eur"),
        "unknown_rows",
    )


# ---------------------------------------------------------------------------
# Verification report
# ---------------------------------------------------------------------------

def check_row(name: str, actual: Column, expected: str) -> Column:
    """A check as a struct; ``expected`` is '> 0', '<= x' or an exact number."""
    a = actual.cast("decimal(38,6)")
    if expected.startswith("> "):
        ok = a > F.lit(expected[2:]).cast("decimal(38,6)")
    elif expected.startswith("<= "):
        ok = a <= F.lit(expected[3:]).cast("decimal(38,6)")
    else:
        ok = a == F.lit(expected).cast("decimal(38,6)")
    text = F.regexp_replace(F.regexp_replace(actual.cast("string"), r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.struct(
        F.lit(name).alias("check_name"),
        text.alias("actual"),
        F.lit(expected).alias("expected"),
        F.when(F.coalesce(ok, F.lit(False)), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def check_report(one_row: DataFrame, checks: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row frame of measured values into a PASS/FAIL table, failures first.

    ``checks`` holds (check_name, value column, expected).
    """
    rows = F.array(*[check_row(n, F.col(c), e) for n, c, e in checks])
    return one_row.select(F.inline(rows)).orderBy(F.col("status").asc(), "check_name")


def inject_nulls(df: DataFrame, column: str, condition: Column, n: int, key: str, salt: str) -> DataFrame:
    """Set ``column`` to NULL in exactly ``min(n, matching rows)`` rows, repeatably.

    The rows are those matching ``condition`` with the smallest
    ``hash(salt:key)``; every other row and column is unchanged.
    """
    from paysight.operators.relational import first_n_by_hash

    chosen = first_n_by_hash(df.filter(F.coalesce(condition, F.lit(False))).select(key), key, salt, n).select(
        F.col(key).alias("_chosen")
    ).distinct()
    marked = df.join(chosen, F.col(key) == F.col("_chosen"), "left")
    dtype = df.schema[column].dataType
    return marked.select(*[
        (F.when(F.col("_chosen").isNotNull(), F.lit(None).cast(dtype)).otherwise(F.col(c)).alias(c) if c == column else F.col(c))
        for c in df.columns
    ])
