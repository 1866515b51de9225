"""File sinks and file sources: Parquet tables, clustered serving tables,
CSV export and load, JSON-lines documents and file listings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


def writer(df: DataFrame, mode: str = "overwrite") -> DataFrameWriter:
    """A writer of tables that are kept: zstd files take a good part less room than the default's."""
    return df.write.mode(mode).option("compression", "zstd")


def save_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Iterable[str] | None = None,
) -> DataFrame:
    """Materialise a query as Parquet and return the stored table.

    ``mode`` is 'overwrite' (replace), 'ignore' (create if absent), 'append'
    or 'errorifexists'. Reading the table back cuts the lineage, so later
    stages start from stored files rather than recomputing the query.
    """
    out = writer(df, mode)
    if partition_by:
        out = out.partitionBy(*partition_by)
    out.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table stored at ``path``, or None if nothing is stored there yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append_rows(df: DataFrame, path: str, key: Iterable[str]) -> DataFrame:
    """Append the rows whose ``key`` the stored table doesn't hold yet, and return the whole table."""
    stored = stored_table(df.sparkSession, path)
    new = df if stored is None else df.join(stored.select(*key), list(key), "left_anti").select(*df.columns)
    return save_table(new, path, mode="append")


def without_copies(df: DataFrame, key: str, path: str) -> DataFrame:
    """One row per ``key``, like ``dropDuplicates``, for large tables with few copies.

    The hashes of keys that repeat are found first and kept at ``path``. Only their rows are
    then brought together and compared by key, all others stay where they are.
    """
    hashed = F.xxhash64(key)
    repeated = save_table(df.groupBy(hashed.alias("_hash")).count().filter("count > 1").select("_hash"), path)
    same = hashed == F.col("_hash")
    return df.join(repeated, same, "left_anti").unionByName(df.join(repeated, same, "left_semi").dropDuplicates([key]))


def write_clustered(df: DataFrame, path: str, key: str) -> DataFrame:
    """Lay a serving table out by its lookup key: range-partitioned and sorted.

    Each file then covers a narrow key range, so Parquet min/max statistics
    let a point or batch lookup skip nearly every file and row group. The number
    of files follows the size of the data.
    """
    writer(df.repartitionByRange(F.col(key)).sortWithinPartitions(key)).parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def export_csv(df: DataFrame, path: str, order_by: list[str] | None = None, single: bool = False) -> None:
    """Ordered, quoted, uncompressed CSV with a header row; overwrites ``path``.

    Embedded quotes are doubled. ``single`` writes one file (one task), for
    small extracts only; otherwise the global sort keeps file order.
    """
    out = df.orderBy(*order_by) if order_by else df
    if single:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("compression", "none")
        .option("emptyValue", "")
        .option("nullValue", None)
        .csv(path)
    )


def load_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Typed CSV load: header skipped, optional double-quote quoting, empty field NULL,
    multi-line quoted fields, and the first malformed row failing the load."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def export_json_lines(df: DataFrame, path: str, document_col: str) -> None:
    """Unload a JSON text column as JSON-lines files, one document per line."""
    df.select(F.col(document_col).alias("value")).write.mode("overwrite").option("compression", "none").text(path)


def read_documents(spark: SparkSession, path: str, column: str = "document") -> DataFrame:
    """Read JSON-lines files in place as one document column per line."""
    return spark.read.text(path).select(F.col("value").alias(column))
