"""Relational building blocks the payments jobs share: repeatable exact-size
samples, first-n per group, per-group quotas and gap-free sequence numbers.

None of them funnels a whole table through one task: samples pick rows by a
hash threshold found from a small histogram, and sequence numbers add
per-partition offsets to local row numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions import exprs as X
from paysight.session import run_folder

_BUCKET_BITS = 16


def first_n_by_hash(df: DataFrame, key: str | Column, salt: str, n: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: those with the smallest ``hash(salt:key)``.

    The choice depends only on the key and salt, never on partitioning, and
    every row has a chance. A histogram of the top hash bits (at most 65,536
    rows) locates the bucket where the running count reaches n; rows below it
    are taken whole and only that one bucket is ranked.
    """
    h = df.withColumn("_h", X.hash_draw(key, salt)).withColumn(
        "_b", F.shiftright(F.col("_h"), 32 - _BUCKET_BITS)
    )
    hist = h.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    # The histogram has at most 2^16 rows, so one ordered window over it is cheap.
    cum = hist.withColumn("_cum", F.sum("_c").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)))
    cut = cum.filter(F.col("_cum") >= F.lit(n)).agg(
        F.min_by(F.struct("_b", (F.col("_cum") - F.col("_c")).alias("_before")), F.col("_b")).alias("cut")
    ).collect()[0]["cut"]
    # The cut is two numbers from a one-row aggregate; as literals the filters
    # below prune rows before any shuffle.
    if cut is None:
        return df
    cut_bucket, before = cut["_b"], cut["_before"]
    below = h.filter(F.col("_b") < F.lit(cut_bucket))
    edge = h.filter(F.col("_b") == F.lit(cut_bucket))
    k = key if isinstance(key, Column) else F.col(key)
    ranked = edge.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy("_h", k)))
    edge_kept = ranked.filter(F.col("_r") <= F.lit(n - before)).drop("_r")
    cols = df.columns
    return below.select(*cols).unionByName(edge_kept.select(*cols))


def stratified_first(df: DataFrame, by: Sequence[str], order: Sequence, n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows of each stratum under ``order``, with their rank from 1."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)


def quota_per_group(df: DataFrame, by: str, order: Sequence, quotas: dict[str, int]) -> DataFrame:
    """Keep a different number of rows per group; groups without a quota keep nothing.

    The largest quota is also applied as a literal bound on the row number,
    which lets Spark cut each group to that many rows before the shuffle, so
    a very large group never reaches one task whole.
    """
    spark = df.sparkSession
    q = spark.createDataFrame(list(quotas.items()), f"{by} STRING, _quota INT")
    w = Window.partitionBy(by).orderBy(*order)
    bound = max(quotas.values()) if quotas else 0
    ranked = df.join(F.broadcast(q), by).withColumn("_pos", F.row_number().over(w))
    return (
        ranked.filter(F.col("_pos") <= F.lit(bound))
        .filter(F.col("_pos") <= F.col("_quota"))
        .drop("_pos", "_quota")
    )


def positions(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Gap-free row positions 1..rows in ``order`` as a BIGINT column ``out``.

    A global sort range-partitions the rows. The sorted rows are written with
    the number of their partition, so that both uses below see the same split;
    each partition then numbers its rows from the count of all earlier ones,
    and no single task sees the whole table.
    """
    path = run_folder(df.sparkSession, "positions")
    ranked = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    ranked.write.parquet(path)
    placed = df.sparkSession.read.schema(ranked.schema).parquet(path)
    local = placed.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running total over it is tiny.
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(
        "_part", "_local", "_offset")


def sequence_ids(df: DataFrame, order: Sequence[Column], prefix: str, width: int, out: str) -> DataFrame:
    """Gap-free ordered ids such as ``CS-000001``, numbered 1..rows in ``order``.

    Numbers wider than ``width`` are not cut.
    """
    numbered = positions(df, order, "_seq")
    padded = F.when(F.length(F.col("_seq").cast("string")) >= width, F.col("_seq").cast("string")).otherwise(
        F.lpad(F.col("_seq").cast("string"), width, "0")
    )
    return numbered.withColumn(out, F.concat(F.lit(prefix), padded)).drop("_seq")
