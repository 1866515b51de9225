"""How tables are written and freed of copies before they are kept."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from paysight.sources import files
from paysight.streaming.store import BatchStore


def test_only_rows_with_copies_are_brought_together(spark, tmp_path):
    rows = [(i % 90 if i % 90 else None, f"row {i % 90}") for i in range(100)]
    df = spark.createDataFrame(rows, "id LONG, note STRING")
    once = files.without_copies(df, "id", str(tmp_path / "repeated"))
    assert sorted(once.collect(), key=str) == sorted(df.dropDuplicates(["id"]).collect(), key=str)
    assert spark.read.parquet(str(tmp_path / "repeated")).count() == 10


def test_kept_tables_are_packed_tightly(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    store.write("rows", spark.range(100), 0)
    store.write_state("sums", spark.range(100), 0)
    files.save_table(spark.range(100), str(tmp_path / "saved"))
    written = glob.glob(f"{tmp_path}/**/*.parquet", recursive=True)
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in written} == {"ZSTD"}


def test_keys_are_compared_by_hash_before_their_rows_move(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "id STRING, n INT")
    assert sorted(files.without_copies(df, "id", str(tmp_path / "repeated")).collect()) == [("a", 1), ("b", 2)]
    assert dict(spark.read.parquet(str(tmp_path / "repeated")).dtypes) == {"_hash": "bigint"}
