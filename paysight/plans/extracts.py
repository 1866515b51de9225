"""A copy of the data for each acquiring region, holding nothing of the others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions import exprs as X

# Folder names start with this, so that no region's name is read back as a number or as missing.
_FOR = "for "


def _assigned(table: DataFrame, merchants: DataFrame) -> DataFrame:
    """The rows of known merchants with the name of their region's folder."""
    region = merchants.select("merchant_id", F.concat(F.lit(_FOR), "acquiring_region").alias("extract"))
    return table.join(region, "merchant_id").select(*table.columns, "extract")


def write_extracts(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write every table as ``<out>/<table>/extract=for <region>`` and count what was written.

    ``tables`` holds ``merchants`` and tables with a ``merchant_id``. Contact emails are
    masked; other columns stay as they are. A rerun replaces all extracts. The
    result has a row for each region and table, counted from the written files, and
    one without a region for each table's rows of unknown merchants.
    """
    merchants = tables["merchants"]
    spark = merchants.sparkSession
    counts = []
    for name, table in tables.items():
        rows = _assigned(table, merchants)
        has_email = "contact_email" in table.columns
        masked = rows.withColumn("contact_email", X.mask_email("contact_email")) if has_email else rows
        masked.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("extract").parquet(f"{out}/{name}")

        stored = spark.read.schema(rows.schema).parquet(f"{out}/{name}")
        counted = stored.groupBy("extract").agg(F.count(F.lit(1)).alias("row_count"))
        hidden = F.lit(None).cast("bigint")
        if has_email:
            changed = rows.groupBy("extract").agg(X.count_where(F.col("contact_email") != X.mask_email("contact_email")).alias("changed"))
            counted, hidden = counted.join(changed, "extract", "left"), F.coalesce("changed", F.lit(0))
        regions = merchants.select("acquiring_region", F.concat(F.lit(_FOR), "acquiring_region").alias("extract")).distinct()
        counts.append(regions.join(counted, "extract", "left").select(
            "acquiring_region", F.lit(name).alias("table_name"), F.coalesce("row_count", F.lit(0)).alias("row_count"),
            hidden.alias("masked_emails")))
        unknown = table.select("merchant_id").join(merchants.select("merchant_id"), "merchant_id", "left_anti")
        counts.append(unknown.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(None).cast("string").alias("acquiring_region"), F.lit(name).alias("table_name"), "row_count",
            F.lit(None).cast("bigint").alias("masked_emails")))
    return reduce(DataFrame.unionByName, counts)
