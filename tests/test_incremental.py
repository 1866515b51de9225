"""Incremental and streaming jobs equal their full rebuilds.

The delivered tables are split, in landing-time order, into several files in
a test folder; the streams then process one file per micro-batch. Runs are
stopped after part of the files and restarted on the same checkpoint.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import fixtures
from paysight import jobs
from paysight.plans import tiers
from paysight.sources.tables import read_table, table_path
from paysight.streaming import ingest, telemetry
from paysight.streaming import tiers as stream_tiers
from paysight.streaming.store import BatchStore

from conftest import normalised_rows, close


def split_into_files(src: str, dest: str, order_col: str, parts: int, first: int | None = None) -> list[str]:
    """Write ``src`` rows in ``order_col`` order as numbered files (the first ``first`` only)."""
    t = pq.read_table(src).sort_by(order_col)
    n = t.num_rows
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        if first is not None and i >= first:
            break
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def same(df_a, df_b):
    a, b = normalised_rows(df_a.collect()), normalised_rows(df_b.select(*df_a.columns).collect())
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if not close(x, y)]
    assert not bad, bad[:2]


@pytest.fixture(scope="module")
def full(spark, sf001):
    a = read_table(spark, sf001, "authorisations")
    m = read_table(spark, sf001, "merchants")
    p = read_table(spark, sf001, "payment_products")
    f = read_table(spark, sf001, "fee_lines")
    ea = tiers.enriched_authorisations(a, m, p)
    ef = tiers.enriched_fee_lines(f, a, m)
    return {
        "ea": ea, "ef": ef, "ft": tiers.fact_transactions(ef, ea), "daily": tiers.daily_metrics(ea, ef),
        "product": tiers.product_performance(ea), "merchant": tiers.merchant_summary(ea),
    }


def run_tiers(spark, sf001, root, landing_a, landing_f):
    pipe = stream_tiers.TierPipeline(spark, root, read_table(spark, sf001, "merchants"),
                                     read_table(spark, sf001, "payment_products"))
    a = ingest.read_delivered(spark, landing_a, "authorisations", files_per_batch=1)
    f = ingest.read_delivered(spark, landing_f, "fee_lines", files_per_batch=1)
    return stream_tiers.run_tiers(spark, pipe, a, f, f"{root}/_checkpoint")


def test_tiers_equal_full_rebuild_after_restart(spark, sf001, tmp_path, full):
    la, lf = str(tmp_path / "auths"), str(tmp_path / "fees")
    # Fee lines land in a different split from attempts, so some arrive before their attempt.
    split_into_files(table_path(sf001, "authorisations"), la, "loaded_at", 4, first=2)
    split_into_files(table_path(sf001, "fee_lines"), lf, "loaded_at", 3, first=1)
    root = str(tmp_path / "tiers")
    run_tiers(spark, sf001, root, la, lf)
    split_into_files(table_path(sf001, "authorisations"), la, "loaded_at", 4)
    split_into_files(table_path(sf001, "fee_lines"), lf, "loaded_at", 3)
    pipe = run_tiers(spark, sf001, root, la, lf)
    assert len(pipe.store.committed()) >= 4
    same(full["ea"], pipe.enriched_authorisations())
    same(full["ef"], pipe.enriched_fee_lines())
    same(full["ft"], pipe.fact_transactions())
    same(full["daily"], pipe.daily_metrics())
    same(full["product"], pipe.product_performance())
    same(full["merchant"], pipe.merchant_summary())
    log = pipe.refresh_log()
    assert log.filter("refresh_action = 'INCREMENTAL'").count() > 0


def test_replayed_batch_changes_nothing(spark, sf001, tmp_path, full):
    la, lf = str(tmp_path / "auths"), str(tmp_path / "fees")
    split_into_files(table_path(sf001, "authorisations"), la, "loaded_at", 2)
    split_into_files(table_path(sf001, "fee_lines"), lf, "loaded_at", 2)
    root = str(tmp_path / "tiers")
    pipe = run_tiers(spark, sf001, root, la, lf)
    batch = stream_tiers.tagged_union(
        read_table(spark, sf001, "authorisations"), read_table(spark, sf001, "fee_lines"))
    pipe.process(batch, pipe.store.committed()[0])
    same(full["daily"], pipe.daily_metrics())


def test_reference_change_rebuilds_in_full(spark, sf001, tmp_path):
    la, lf = str(tmp_path / "auths"), str(tmp_path / "fees")
    split_into_files(table_path(sf001, "authorisations"), la, "loaded_at", 2, first=1)
    split_into_files(table_path(sf001, "fee_lines"), lf, "loaded_at", 2, first=1)
    root = str(tmp_path / "tiers")
    run_tiers(spark, sf001, root, la, lf)
    split_into_files(table_path(sf001, "authorisations"), la, "loaded_at", 2)
    split_into_files(table_path(sf001, "fee_lines"), lf, "loaded_at", 2)
    merchants = read_table(spark, sf001, "merchants").filter("acquiring_region <> 'DACH'")
    products = read_table(spark, sf001, "payment_products")
    pipe = stream_tiers.TierPipeline(spark, root, merchants, products)
    stream_tiers.run_tiers(spark, pipe, ingest.read_delivered(spark, la, "authorisations", 1),
                           ingest.read_delivered(spark, lf, "fee_lines", 1), f"{root}/_checkpoint")
    assert pipe.refresh_log().filter("refresh_action = 'FULL'").count() > 0
    a = read_table(spark, sf001, "authorisations")
    ea = tiers.enriched_authorisations(a, merchants, products)
    ef = tiers.enriched_fee_lines(read_table(spark, sf001, "fee_lines"), a, merchants)
    same(tiers.daily_metrics(ea, ef), pipe.daily_metrics())
    same(ea, pipe.enriched_authorisations())


def test_ingest_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    la = str(tmp_path / "auths")
    split_into_files(table_path(sf001, "authorisations"), la, "loaded_at", 5, first=2)
    root = str(tmp_path / "landed")
    lander = ingest.authorisation_lander(BatchStore(spark, root))
    ingest.run_ingest(spark, ingest.read_delivered(spark, la, "authorisations", 1), lander, f"{root}/_checkpoint")
    split_into_files(table_path(sf001, "authorisations"), la, "loaded_at", 5)
    out = ingest.run_ingest(spark, ingest.read_delivered(spark, la, "authorisations", 1), lander, f"{root}/_checkpoint")
    expected = read_table(spark, sf001, "authorisations").select("auth_id").distinct().count()
    assert out.count() == expected
    assert out.select("auth_id").distinct().count() == expected


def test_event_summary_stream_equals_batch(spark, sf001, tmp_path):
    lr = str(tmp_path / "reports")
    split_into_files(table_path(sf001, "terminal_reports"), lr, "received_at", 4)
    root = str(tmp_path / "events")
    pipe = telemetry.EventSummaryPipeline(spark, root)
    got = telemetry.run_event_summary(spark, ingest.read_delivered(spark, lr, "terminal_reports", 1), pipe,
                                      f"{root}/_checkpoint")
    same(jobs.terminal_event_summary(spark, sf001), got)


def test_single_batch_log_counts_every_row(spark, tiny, tmp_path):
    """With everything in one batch, each table's rows changed equal its full size."""
    log = jobs.refresh_report(spark, tiny, root=str(tmp_path / "tiers"))
    changed = {r["table_name"]: r["rows_changed"] for r in log.collect()}
    assert changed["daily_metrics"] == jobs.daily_metrics(spark, tiny).count()
    assert changed["product_performance"] == jobs.product_performance(spark, tiny).count()
    assert changed["merchant_summary"] == jobs.merchant_summary(spark, tiny).count()
    assert changed["enriched_authorisations"] == jobs.enriched_authorisations(spark, tiny).count()
    assert changed["fact_transactions"] == jobs.fact_transactions(spark, tiny).count()


def test_refresh_without_new_rows(spark, tmp_path):
    """Changed merchants rebuild the tiers, and a day without an enriched attempt has no row."""
    a, m, p, f = fixtures.frames(spark)
    unknown = a.filter("auth_id = 'a1'").withColumns({
        "auth_id": F.lit("a9"), "auth_timestamp": F.lit("2025-08-09 10:00:00").cast("timestamp_ntz"), "payment_product_id": F.lit(11)})
    fee = f.filter("fee_line_id = 'f1'").withColumns({"fee_line_id": F.lit("f9"), "auth_id": F.lit("a9")})
    before, after = str(tmp_path / "before"), str(tmp_path / "after")
    for folder, merchants in ((before, m), (after, m.filter("merchant_id <> 1"))):
        for name, df in (("authorisations", a.unionByName(unknown)), ("merchants", merchants), ("payment_products", p),
                         ("fee_lines", f.unionByName(fee))):
            df.write.parquet(table_path(folder, name))
    root = str(tmp_path / "tiers")
    same(jobs.daily_metrics(spark, before), jobs.refresh_tiers(spark, before, root))
    merchants = read_table(spark, after, "merchants")
    pipe = stream_tiers.TierPipeline(spark, root, merchants, p)
    for _ in range(2):
        pipe.catch_up()
    same(jobs.daily_metrics(spark, after), pipe.daily_metrics())
    same(jobs.enriched_authorisations(spark, after), pipe.enriched_authorisations())
    log = pipe.refresh_log().filter("table_name = 'daily_metrics'").orderBy("refresh_id").collect()
    assert [r["refresh_action"] for r in log] == ["INCREMENTAL", "FULL"]
    assert log[0]["data_timestamp"] == log[1]["data_timestamp"]
