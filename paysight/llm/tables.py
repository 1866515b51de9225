"""Reading the text tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.session import run_folder

# A gap between words: ASCII space, tab and the four line breaks.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space, as an array."""
    return F.array_remove(F.split(text, WORD_GAP), "")


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and all columns but the text in one, ``others``, where no name can clash."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"))


def put_back(df: DataFrame, columns: list[str], *more: str) -> DataFrame:
    """The given columns of a table whose other ones were set aside, and ``more`` that it has got since."""
    return df.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in columns], *more)


def first_by_hash(rows: DataFrame, group: str, count: int) -> DataFrame:
    """The ``count`` rows of each group with the smallest 64-bit hashes ``h``.

    Rows whose hash is too large to be among them are dropped where they lie, so
    a group's task gets a few times ``count`` rows, however large the group is.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    share = F.col("h").cast("double") / 2.0**64 + 0.5
    near = rows.join(sizes, group).filter(share * F.col("_rows") < 4 * count + 40).drop("_rows")
    order = Window.partitionBy(group).orderBy("h", *[c for c in rows.columns if c not in (group, "h")])
    return near.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= count).drop("_n")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in this run's shared folder and read it back.

    Later steps then start from files that survive the loss of any executor,
    instead of repeating the work above them.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Send ``value``, whose size the caller has bounded, to all executors; the result reads it there."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)
