"""Restartable landing of delivered attempts and fee lines.

A Structured Streaming file source reads the delivered rows with the declared
schema; each micro-batch quarantines unusable rows with a reason, keeps one
row per key, drops keys already landed by earlier batches and writes the rest
partitioned by date. The stream checkpoint plus the batch-addressed store
make a restart neither lose nor repeat rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.sources.tables import SCHEMAS
from paysight.streaming.store import BatchStore


def read_delivered(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of delivered Parquet files with the table's declared schema.

    ``path`` is a folder, such as a table that Spark wrote, or a single file,
    which is read from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _reason(required: Sequence[str]) -> Column:
    expr = None
    for c in required:
        branch = F.col(c).isNull()
        expr = F.when(branch, F.lit(f"{c} is NULL")) if expr is None else expr.when(branch, F.lit(f"{c} is NULL"))
    return expr


class Lander:
    """Lands one keyed table: quarantine, de-duplication and date partitioning."""

    def __init__(self, store: BatchStore, table: str, key: str, required: Sequence[str], part_name: str, part_expr: Column):
        self.store = store
        self.key = key
        self.required = list(required)
        self.part_name = part_name
        self.part_expr = part_expr
        self.schema = store.spark.createDataFrame([], SCHEMAS[table]).withColumn(part_name, part_expr).schema

    def land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return its newly landed rows (not yet committed)."""
        self.store.refresh()
        reason = _reason(self.required)
        bad = batch.withColumn("reason", reason).filter(F.col("reason").isNotNull())
        self.store.write("quarantine", bad, batch_id)
        good = batch.filter(reason.isNull()).dropDuplicates([self.key]).withColumn(self.part_name, self.part_expr)
        earlier = self.store.read("landed", self.schema, before=batch_id)
        # Copies of a key share its date, so only the batch's dates are read.
        days = [r[0] for r in good.select(self.part_name).distinct().collect()]
        if days:
            seen = earlier.filter(F.col(self.part_name).isin(days)).select(self.key)
            good = good.join(seen, self.key, "left_anti")
        self.store.write("landed", good.select(*self.schema.fieldNames()), batch_id, [self.part_name])
        return self.store.written("landed", batch_id, self.schema)

    def table(self) -> DataFrame:
        return self.store.read("landed", self.schema)


def run_ingest(spark: SparkSession, stream: DataFrame, lander: Lander, checkpoint: str) -> DataFrame:
    """Drain ``stream`` through ``lander`` and return the landed table."""

    def each(batch: DataFrame, batch_id: int) -> None:
        lander.land(batch, batch_id)
        lander.store.commit(batch_id)

    q = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return lander.table()


def authorisation_lander(store: BatchStore) -> Lander:
    return Lander(store, "authorisations", "auth_id", ["auth_id", "merchant_id", "auth_timestamp"], "auth_date",
                  F.to_date("auth_timestamp"))


def fee_line_lander(store: BatchStore) -> Lander:
    return Lander(store, "fee_lines", "fee_line_id", ["fee_line_id", "auth_id", "merchant_id"], "load_date",
                  F.to_date("loaded_at"))
