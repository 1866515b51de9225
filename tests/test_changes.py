"""Change feed semantics on a hand-built feed (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paysight.operators import changes
from paysight.sources.tables import SCHEMAS


def _m(mid, name, region="A", seg="SMB"):
    return (mid, name, "5812", "Restaurants", seg, "Low", "DE", region, dt.date(2020, 1, 1), 3, f"{mid}@x.example")


def _c(cid, mid, kind, ver, name=None, seg=None, region=None, terminals=None):
    return (cid, mid, kind, ver, dt.datetime(2025, 6, 1, 0, 0, 0) + dt.timedelta(hours=ver), name, seg, None, None, region, terminals)


def frames(spark):
    merchants = spark.createDataFrame([_m(1, "One"), _m(2, "Two"), _m(3, "Three")], SCHEMAS["merchants"])
    feed = spark.createDataFrame([
        _c(10, 1, "UPDATE", 1, name="One Renamed"),
        _c(11, 1, "UPDATE", 2, seg="Enterprise"),
        _c(11, 1, "UPDATE", 2, seg="Enterprise"),          # re-sent copy
        _c(12, 2, "DELETE", 3),
        _c(13, 2, "UPDATE", 4, name="ignored, deleted"),
        _c(14, 5, "INSERT", 5, name="Five", seg="SMB", region="B", terminals=7),
        _c(15, 5, "UPDATE", 6, terminals=9),
        _c(16, 6, "UPDATE", 6, name="never existed"),
        _c(17, 3, "DELETE", 7),
        _c(18, 3, "INSERT", 8, name="Three Again", seg="SMB", region="C"),
    ], SCHEMAS["merchant_changes"])
    return merchants, feed


def test_apply_changes(spark):
    merchants, feed = frames(spark)
    out = {r["merchant_id"]: r for r in changes.apply_changes(merchants, feed).collect()}
    assert set(out) == {1, 3, 5}
    assert out[1]["dba_name"] == "One Renamed" and out[1]["merchant_segment"] == "Enterprise"
    assert out[1]["mcc"] == "5812" and out[1]["terminal_count"] == 3
    assert out[5]["dba_name"] == "Five" and out[5]["terminal_count"] == 9 and out[5]["mcc"] is None
    assert out[3]["dba_name"] == "Three Again" and out[3]["contact_email"] is None and out[3]["acquiring_region"] == "C"


def test_as_of_versions(spark):
    merchants, feed = frames(spark)
    v0 = changes.as_of(merchants, feed, 0)
    assert sorted(r[0] for r in v0.select("merchant_id").collect()) == [1, 2, 3]
    v3 = {r["merchant_id"]: r for r in changes.as_of(merchants, feed, 3).collect()}
    assert set(v3) == {1, 3} and v3[1]["merchant_segment"] == "Enterprise"
    latest = changes.as_of(merchants, feed, 10**6)
    assert sorted(latest.collect()) == sorted(changes.apply_changes(merchants, feed).collect())


def test_merge_is_idempotent(spark, tmp_path):
    merchants, feed = frames(spark)
    dim = changes.MerchantDimension(spark, str(tmp_path / "dim"))
    first = sorted(dim.merge(merchants, feed.filter("commit_version <= 4")).collect())
    second = sorted(dim.merge(merchants, feed).collect())
    again = sorted(dim.merge(merchants, feed).collect())
    assert second == again == sorted(changes.apply_changes(merchants, feed).collect())
    assert first != second


def test_delete_and_restore(spark):
    merchants, _ = frames(spark)
    region = F.col("acquiring_region") == "A"
    deleted = changes.delete_where(merchants, region)
    assert deleted.count() == 0
    restored = changes.restore(deleted, merchants, region)
    assert sorted(restored.collect()) == sorted(merchants.collect())
