"""Small hand-checked tables built in the tests (all rows are made up for the tests).

Merchants 1, 2 and 3 are in region A; merchant 4 is in region B and has no
attempts. Attempt a4 is approved with an unknown amount; a5 is referred.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from paysight.sources.tables import SCHEMAS


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 8, day, hour, 0, 0)


MERCHANTS = [
    (1, "One", "5812", "Restaurants", "SMB", "Low", "DE", "A", dt.date(2020, 1, 31), 2, "a@x.example"),
    (2, "Two", "5812", "Restaurants", "SMB", "Low", "DE", "A", dt.date(2020, 1, 1), 1, None),
    (3, "Three", "5411", "Grocery", "Enterprise", "High", "DE", "A", dt.date(2021, 5, 5), 4, "c@x.example"),
    (4, "Four", "5411", "Grocery", "Mid-Market", "Low", "FR", "B", dt.date(2022, 2, 2), 3, "d@x.example"),
]

PRODUCTS = [(1, "Counter", "Card present", "Terminal", 2020)]


def auth(aid, mid, day, amount, result, reason=None):
    return (aid, mid, ts(day), amount, "EUR", "Chip", result, reason, "411111", "Visa", 1, False, None, ts(day, 13))


AUTHS = [
    auth("a1", 1, 1, D("100.00"), "Approved"),
    auth("a2", 1, 1, D("50.00"), "Declined", "Do Not Honour"),
    auth("a3", 1, 2, D("200.00"), "Approved"),
    auth("a4", 2, 2, None, "Approved"),
    auth("a5", 3, 3, D("10.00"), "Referred", "Issuer Unavailable"),
]


def fee(fid, aid, mid, ftype, cat, amount, bps, on):
    return (fid, aid, mid, ftype, cat, amount, bps, on, ts(1, 14))


FEES = [
    fee("f1", "a1", 1, "Interchange", "Pass-through", D("0.2000"), 20, D("100.00")),
    fee("f2", "a1", 1, None, "Pass-through", D("0.0300"), 3, D("100.00")),
    fee("f3", "a1", 1, "Acquirer Margin", "Acquirer Revenue", D("0.4000"), 40, D("100.00")),
    fee("f4", "a3", 1, "Interchange", "Pass-through", D("0.6000"), 30, D("200.00")),
    fee("f5", "a3", 1, "Scheme Fee", "Pass-through", D("0.0400"), 2, D("200.00")),
    fee("f6", "a3", 1, "Acquirer Margin", "Acquirer Revenue", None, 35, D("200.00")),
    fee("f7", "a3", 1, "Gateway Fee", "Acquirer Revenue", D("0.0200"), None, D("200.00")),
]


def frames(spark):
    return (
        spark.createDataFrame(AUTHS, SCHEMAS["authorisations"]),
        spark.createDataFrame(MERCHANTS, SCHEMAS["merchants"]),
        spark.createDataFrame(PRODUCTS, SCHEMAS["payment_products"]),
        spark.createDataFrame(FEES, SCHEMAS["fee_lines"]),
    )


def write_tables(spark, folder: str) -> str:
    """Write the fixture as a tables folder (one Parquet per table)."""
    a, m, p, f = frames(spark)
    for name, df in (("authorisations", a), ("merchants", m), ("payment_products", p), ("fee_lines", f)):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
