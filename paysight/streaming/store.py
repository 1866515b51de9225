"""Batch-addressed tables on plain Parquet, for restartable incremental jobs.

Every micro-batch writes its output under ``<table>/batch=<id>/`` with
overwrite, and records the batch in a commit log only after all its writes
succeed. A batch replayed after a failure therefore overwrites its own
partial output instead of adding to it, and readers only see committed
batches. Mergeable state (sums, counts, min and max per key) is written as a
whole new version ``<state>/v=<id>/`` per batch, so a replay rewrites the same
version from the same previous one.

All folders live under the session's shared checkpoint folder, so they
survive the loss of any executor.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysight.sources import files


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._committed: list[int] | None = None

    # -- commit log --------------------------------------------------------
    def refresh(self) -> list[int]:
        """Re-read the commit log (one small listing) and remember it."""
        try:
            rows = self.spark.read.parquet(f"{self.root}/_commits").select("batch").distinct().collect()
            self._committed = sorted(r["batch"] for r in rows)
        except AnalysisException:
            self._committed = []
        return self._committed

    def committed(self) -> list[int]:
        """Committed batch ids (a short list, one per micro-batch)."""
        return list(self._committed) if self._committed is not None else self.refresh()

    def commit(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], "batch BIGINT").write.mode("overwrite").parquet(
            f"{self.root}/_commits/b={batch_id}"
        )
        self._committed = sorted(set(self.committed()) | {batch_id})

    # -- append-only tables ----------------------------------------------
    def write(self, name: str, df: DataFrame, batch_id: int, partition_by: list[str] | None = None,
              cluster_by: list[str] | None = None) -> None:
        """Write one batch's rows.

        ``partition_by`` makes one folder per value, with more files for
        values of many rows; ``cluster_by`` instead sorts rows within each file so Parquet
        row-group statistics prune reads on those columns without creating a
        folder per value in every batch.
        """
        path = f"{self.root}/{name}/batch={batch_id}"
        if partition_by:
            files.writer(df.hint("rebalance", *[F.col(c) for c in partition_by])).partitionBy(*partition_by).parquet(path)
        elif cluster_by:
            files.writer(df.sortWithinPartitions(*cluster_by)).parquet(path)
        else:
            files.writer(df).parquet(path)

    def read(self, name: str, schema: str | T.StructType | None = None, before: int | None = None,
             since: int | None = None) -> DataFrame | None:
        """Committed rows of a table, optionally only from batches in ``[since, before)``.

        With ``schema`` the files are read under it (and an empty table comes
        back empty rather than as None).
        """
        ids = [b for b in self.committed() if (before is None or b < before) and (since is None or b >= since)]
        struct = self.spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema

        def empty() -> DataFrame | None:
            return None if struct is None else self.spark.createDataFrame([], struct)

        if not ids:
            return empty()
        reader = self.spark.read.option("basePath", f"{self.root}/{name}")
        if struct is not None:
            reader = reader.schema(T.StructType(list(struct.fields) + [T.StructField("batch", T.LongType())]))
        try:
            df = reader.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return empty()
        return df.filter(F.col("batch").isin(ids)).drop("batch")

    def written(self, name: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """What one batch wrote to a table, read back under its schema."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/batch={batch_id}")

    # -- versioned state ---------------------------------------------------
    def state(self, name: str, before: int | None = None) -> DataFrame | None:
        """The latest committed version of a state table (before batch ``before``)."""
        ids = [b for b in self.committed() if before is None or b < before]
        for b in reversed(ids):
            try:
                return self.version(name, b)
            except AnalysisException:
                continue
        return None

    def version(self, name: str, batch_id: int) -> DataFrame:
        """The version of a state table that one batch wrote."""
        return self.spark.read.parquet(f"{self.root}/{name}/v={batch_id}")

    def write_state(self, name: str, df: DataFrame, batch_id: int) -> None:
        files.writer(df).parquet(f"{self.root}/{name}/v={batch_id}")
