"""The fee-grain fact, joined while fee lines and attempts stream in.

Either side may land first. Spark's state store keeps what has arrived by
``auth_id``, so a row is joined as soon as its counterpart comes, once, and a
small batch looks up its own keys only: it reads neither earlier input nor the
stored facts, however long the history is. The state lies in RocksDB on the
executors' disks with its changes in the checkpoint, from where a restart or
another executor picks it up.

An attempt may get fee lines at any time, and some lines wait for an attempt that
never comes, so the state has no time limit: it holds the narrow columns of both
sides. Merchant and product attributes are joined when the facts are read, so a
change to them needs no rebuild.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.plans.tiers import FACT_COLUMNS, product_dim

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
STORED = (
    "fee_line_id string, auth_id string, merchant_id bigint, fee_type string, fee_category string, "
    "fee_amount_eur decimal(18,4), auth_date date, attempt_merchant_id bigint, payment_product_id int, "
    "auth_result string, auth_amount decimal(18,2)"
)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply settings to the queries started within, and restore what was set before."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def join_streams(attempts: DataFrame, fee_lines: DataFrame) -> DataFrame:
    """Each fee line with its attempt, from two streams in any order, re-delivered rows once."""
    a = attempts.select(
        "auth_id", F.to_date("auth_timestamp").alias("auth_date"), F.col("merchant_id").alias("attempt_merchant_id"),
        "payment_product_id", "auth_result", "auth_amount",
    ).dropDuplicates(["auth_id"])
    f = fee_lines.select(
        "fee_line_id", "auth_id", "merchant_id", "fee_type", "fee_category", "fee_amount_eur",
    ).dropDuplicates(["fee_line_id"])
    return f.join(a, "auth_id")


def keep_joined(spark: SparkSession, attempts: DataFrame, fee_lines: DataFrame, root: str) -> list[dict]:
    """Join all that has landed since the last call and append it under ``root``; returns the batches' progress."""
    names = [field.name for field in spark.createDataFrame([], STORED).schema]
    with session_settings(spark, STATE_SETTINGS):
        query = (
            join_streams(attempts, fee_lines).select(*names).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{root}/fee_join_checkpoint").trigger(availableNow=True)
            .start(f"{root}/joined_fee_lines")
        )
        query.awaitTermination()
    return list(query.recentProgress)


def fact_transactions(spark: SparkSession, merchants: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """The joined fee lines so far, with the present attributes of merchants and products."""
    joined = spark.read.schema(STORED).parquet(f"{root}/joined_fee_lines")
    known = merchants.select("merchant_id")
    of_attempt = merchants.select(F.col("merchant_id").alias("attempt_merchant_id"), "merchant_segment", "acquiring_region")
    return joined.join(known, "merchant_id", "left_semi").join(of_attempt, "attempt_merchant_id").join(
        product_dim(products), "payment_product_id").select(*FACT_COLUMNS)
