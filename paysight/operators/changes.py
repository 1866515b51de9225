"""Merchant change feed: merge into the current dimension, rebuild the table as
of a version, and delete-then-restore from a saved copy.

Per merchant, changes apply in order of (commit_version, changed_at,
change_id). The fold is expressed with aggregates rather than a sequential
loop: the last INSERT or DELETE per merchant resets the row, and every field
then takes the latest non-NULL UPDATE value after that reset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.sources import files

MERCHANT_COLUMNS = [
    "merchant_id", "dba_name", "mcc", "mcc_description", "merchant_segment", "risk_tier", "country_code",
    "acquiring_region", "onboarded_date", "terminal_count", "contact_email",
]
# Fields the change feed carries; the others are NULL after an INSERT.
FEED_FIELDS = ["dba_name", "merchant_segment", "risk_tier", "country_code", "acquiring_region", "terminal_count"]


def _order() -> F.Column:
    return F.struct("commit_version", "changed_at", "change_id")


def apply_changes(merchants: DataFrame, changes: DataFrame) -> DataFrame:
    """The merchant table after applying ``changes`` (re-sent change_ids once)."""
    ch = changes.dropDuplicates(["change_id"]).withColumn("_ord", _order())
    resets = (
        ch.filter(F.col("change_type").isin("INSERT", "DELETE"))
        .groupBy("merchant_id")
        .agg(F.max(F.struct(F.col("_ord"), F.col("change_type"), *[F.col(f) for f in FEED_FIELDS])).alias("_reset"))
    )
    updates = (
        ch.filter(F.col("change_type") == "UPDATE")
        .join(resets.select("merchant_id", F.col("_reset._ord").alias("_reset_ord")), "merchant_id", "left")
        .filter(F.col("_reset_ord").isNull() | (F.col("_ord") > F.col("_reset_ord")))
        .groupBy("merchant_id")
        .agg(*[F.max(F.when(F.col(f).isNotNull(), F.struct(F.col("_ord"), F.col(f).alias("v")))).alias(f"_u_{f}") for f in FEED_FIELDS])
    )
    base = merchants.select(*MERCHANT_COLUMNS).withColumn("_present", F.lit(True))
    j = base.join(resets, "merchant_id", "full").join(updates, "merchant_id", "left")
    kind = F.col("_reset.change_type")
    inserted = kind == F.lit("INSERT")
    alive = F.when(kind == F.lit("DELETE"), F.lit(False)).when(inserted, F.lit(True)).otherwise(
        F.coalesce(F.col("_present"), F.lit(False))
    )

    def start(col: str):
        if col in FEED_FIELDS:
            return F.when(inserted, F.col(f"_reset.{col}")).otherwise(F.col(col))
        return F.when(inserted, F.lit(None)).otherwise(F.col(col))

    out = []
    for c in MERCHANT_COLUMNS:
        if c == "merchant_id":
            out.append(F.col(c))
        elif c in FEED_FIELDS:
            out.append(F.coalesce(F.col(f"_u_{c}.v"), start(c)).alias(c))
        else:
            out.append(start(c).alias(c))
    typed = merchants.select(*MERCHANT_COLUMNS).schema
    result = j.filter(alive).select(*out)
    return result.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in typed.fields])


def as_of(merchants: DataFrame, changes: DataFrame, version: int) -> DataFrame:
    """The merchant table as it stood at ``version`` (0 gives the snapshot unchanged)."""
    return apply_changes(merchants, changes.filter(F.col("commit_version") <= F.lit(version)))


def merchant_history(merchants: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per merchant and period of validity: ``valid_from`` to before ``valid_to``.

    ``merchants`` is the state before the first change, so its rows have no
    ``valid_from``; the latest rows have no ``valid_to``. Periods in which a
    merchant doesn't exist are left out. At each moment the changes made until
    then apply in their usual order, which running maxima over time give without
    replaying them one by one.
    """
    until = Window.partitionBy("merchant_id").orderBy("changed_at").rangeBetween(Window.unboundedPreceding, 0)
    ch = changes.filter(F.col("changed_at").isNotNull()).dropDuplicates(["change_id"]).withColumn("_ord", _order())
    before = merchants.select("merchant_id", F.struct(*FEED_FIELDS).alias("_base")).dropDuplicates(["merchant_id"])
    kind = F.col("change_type")
    running = ch.select(
        "merchant_id", "changed_at", "change_id",
        F.max(F.when(kind.isin("INSERT", "DELETE"), F.struct("_ord", "change_type", *FEED_FIELDS))).over(until).alias("_reset"),
        *[F.max(F.when((kind == "UPDATE") & F.col(f).isNotNull(), F.struct("_ord", F.col(f).alias("v")))).over(until).alias(f"_u_{f}")
          for f in FEED_FIELDS],
    )
    in_time = Window.partitionBy("merchant_id").orderBy("changed_at", "change_id")
    # Of changes at the same moment the last row stands for all.
    periods = running.withColumn("valid_to", F.lead("changed_at").over(in_time)).filter(
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("changed_at")))
    inserted, reset = F.col("_reset.change_type") == "INSERT", F.col("_reset._ord")

    def value(f: str) -> F.Column:
        updated = F.when(reset.isNull() | (F.col(f"_u_{f}._ord") > reset), F.col(f"_u_{f}.v"))
        return F.coalesce(updated, F.when(inserted, F.col(f"_reset.{f}")).otherwise(F.col(f"_base.{f}"))).alias(f)

    changed = periods.join(before, "merchant_id", "left").filter(
        F.coalesce(inserted, F.col("_base").isNotNull())
    ).select("merchant_id", F.col("changed_at").alias("valid_from"), "valid_to", *[value(f) for f in FEED_FIELDS])
    first = ch.groupBy("merchant_id").agg(F.min("changed_at").alias("valid_to"))
    unchanged = before.join(first, "merchant_id", "left").select(
        "merchant_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to", "_base.*")
    return unchanged.unionByName(changed)


def enrich_at(attempts: DataFrame, history: DataFrame) -> DataFrame:
    """Each attempt with its merchant as it stood at ``auth_timestamp``.

    Periods are split by month and joined on merchant and month, so an attempt
    meets only the periods of its own month, however long a merchant's history.
    """
    month = F.trunc(F.to_date("auth_timestamp"), "month")
    a = attempts.withColumn("_month", month)
    first, last = a.agg(F.min("_month"), F.max("_month")).first()
    start = F.greatest(F.trunc(F.to_date("valid_from"), "month"), F.lit(first).cast("date"))
    end = F.least(F.trunc(F.to_date("valid_to"), "month"), F.lit(last).cast("date"))
    monthly = history.filter(start <= end).withColumn(
        "_month", F.explode(F.sequence(start, end, F.expr("interval 1 month")))
    ).select(F.col("merchant_id").alias("_merchant"), F.col("_month").alias("_in"), "valid_from", "valid_to", *FEED_FIELDS)
    at = F.col("auth_timestamp")
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    same = (F.col("merchant_id") == F.col("_merchant")) & (F.col("_month") == F.col("_in"))
    return a.join(monthly, same & valid, "left").select(
        *attempts.columns, F.col("_merchant").isNotNull().alias("merchant_present"), *FEED_FIELDS)


def last_applied(changes: DataFrame) -> DataFrame:
    """The ordering key of the latest change, as a one-row watermark."""
    return changes.agg(F.max(_order()).alias("watermark"))


class MerchantDimension:
    """The current merchant dimension kept under a folder, merged idempotently.

    Layout: ``<root>/v<n>/`` holds committed versions; ``<root>/_commits``
    appends one row per committed version with the watermark of the last
    change applied. A version without a commit row is an interrupted merge
    and is rewritten; a rerun applies only changes after the watermark.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        return files.stored_table(self.spark, f"{self.root}/_commits")

    def current(self) -> tuple[int, DataFrame | None, object]:
        commits = self._commits()
        if commits is None:
            return 0, None, None
        last = commits.orderBy(F.col("version").desc()).limit(1).collect()
        if not last:
            return 0, None, None
        v = last[0]["version"]
        return v, self.spark.read.parquet(f"{self.root}/v{v}"), last[0]["watermark"]

    def merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        version, table, mark = self.current()
        base = snapshot if table is None else table
        if mark is None:
            pending = changes
        else:
            mark_col = F.struct(
                F.lit(mark["commit_version"]).cast("bigint").alias("commit_version"),
                F.lit(mark["changed_at"]).cast("timestamp_ntz").alias("changed_at"),
                F.lit(mark["change_id"]).cast("bigint").alias("change_id"),
            )
            pending = changes.filter(_order() > mark_col)
        new_mark = last_applied(pending).collect()[0]["watermark"]
        if table is not None and new_mark is None:
            return table
        nxt = version + 1
        apply_changes(base, pending).write.mode("overwrite").parquet(f"{self.root}/v{nxt}")
        mark_value = new_mark if new_mark is not None else mark
        commit = self.spark.createDataFrame(
            [(nxt, mark_value)],
            "version INT, watermark STRUCT<commit_version: BIGINT, changed_at: TIMESTAMP_NTZ, change_id: BIGINT>",
        )
        commit.write.mode("append").parquet(f"{self.root}/_commits")
        return self.spark.read.parquet(f"{self.root}/v{nxt}")


def delete_where(df: DataFrame, predicate: F.Column) -> DataFrame:
    """Rows for which the predicate is not true (NULL keeps the row)."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def restore(df: DataFrame, backup: DataFrame, predicate: F.Column) -> DataFrame:
    """Re-insert the rows matching ``predicate`` from a saved copy, without doubling any."""
    back = backup.filter(F.coalesce(predicate, F.lit(False)))
    return df.unionByName(back.join(df.select("merchant_id"), "merchant_id", "left_anti").select(*df.columns))
