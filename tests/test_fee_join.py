"""The streaming fee join equals a full build, in any order of arrival and after a restart."""

from __future__ import annotations

import pytest

from paysight.plans import tiers
from paysight.sources.tables import read_table, table_path
from paysight.streaming import fee_join, ingest

from conftest import normalised_rows
from test_incremental import split_into_files


def rows(df):
    return normalised_rows(df.collect())


@pytest.mark.parametrize("late", ["authorisations", "fee_lines"])
def test_each_side_may_land_first_and_batches_read_only_themselves(spark, tiny, tmp_path, late):
    early = "fee_lines" if late == "authorisations" else "authorisations"
    merchants, products = (read_table(spark, tiny, t) for t in ("merchants", "payment_products"))
    landed, root = {t: str(tmp_path / t) for t in (early, late)}, str(tmp_path / "facts")

    def run():
        streams = [ingest.read_delivered(spark, landed[t], t) for t in ("authorisations", "fee_lines")]
        read = sum(p["numInputRows"] for p in fee_join.keep_joined(spark, *streams, root))
        return read, fee_join.fact_transactions(spark, merchants, products, root)

    def land(table, files):
        split_into_files(table_path(tiny, table), landed[table], "loaded_at", 4, first=files)
        return sum(spark.read.parquet(landed[t]).count() for t in landed if (tmp_path / t).exists())

    land(early, 4)
    first = land(late, 1)
    read, facts = run()
    joined = facts.count()
    assert read == first and joined > 0

    # Started anew, it goes on from the checkpoint and reads what has landed since.
    whole = land(late, 4)
    read, facts = run()
    assert read == whole - first and facts.count() > joined
    a, f = (read_table(spark, tiny, t) for t in ("authorisations", "fee_lines"))
    built = tiers.fact_transactions(tiers.enriched_fee_lines(f, a, merchants), tiers.enriched_authorisations(a, merchants, products))
    assert rows(facts) == rows(built)

    read, facts = run()
    assert read == 0 and rows(facts) == rows(built)


def test_a_changed_merchant_shows_without_a_rebuild(spark, tiny, tmp_path):
    streams = [ingest.read_delivered(spark, table_path(tiny, t), t) for t in ("authorisations", "fee_lines")]
    fee_join.keep_joined(spark, *streams, str(tmp_path))
    products = read_table(spark, tiny, "payment_products")
    merchants = read_table(spark, tiny, "merchants").replace({"DACH": "North"}, subset="acquiring_region")
    regions = fee_join.fact_transactions(spark, merchants, products, str(tmp_path)).select("acquiring_region").distinct()
    assert {r[0] for r in regions.collect()} >= {"North"} and "DACH" not in {r[0] for r in regions.collect()}
