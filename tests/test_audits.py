"""Fee-line audit and daily approval anomalies on hand-built rows (made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paysight.plans import analyses
from paysight.sources.tables import SCHEMAS


def _fee(i, fee_type, amount, bps, on):
    ts = dt.datetime(2025, 8, 1, 12, 0, 0)
    return (f"f{i}", f"a{i}", 1, fee_type, "Pass-through", amount, bps, on, ts)


def test_fee_audit_finds_only_wrong_lines(spark):
    rows = [
        _fee(1, "Interchange", Decimal("0.3425"), 5, Decimal("684.90")),   # half-up tie, correct
        _fee(2, "Interchange", Decimal("0.3424"), 5, Decimal("684.90")),   # rounded down: wrong by 0.0001
        _fee(3, "Interchange", Decimal("0.1000"), 20, Decimal("50.00")),   # correct
        _fee(4, "Interchange", None, 20, Decimal("50.00")),                # NULL amount: not rated
        _fee(5, "Gateway Fee", Decimal("0.0300"), None, Decimal("50.00")), # flat fee: not rated
        _fee(6, None, Decimal("0.0500"), 10, Decimal("50.00")),            # correct, NULL type
    ]
    fees = spark.createDataFrame(rows, SCHEMAS["fee_lines"])
    out = {r["fee_type"]: r for r in analyses.fee_line_audit(fees).collect()}
    ic = out["Interchange"]
    assert (ic["fee_lines"], ic["rated_lines"], ic["mismatched_lines"], ic["null_fee_amounts"]) == (4, 3, 1, 1)
    assert ic["abs_difference_eur"] == Decimal("0.0001")
    assert out["Gateway Fee"]["rated_lines"] == 0
    assert out[None]["mismatched_lines"] == 0
    assert analyses.fee_line_audit(fees).first()["fee_type"] == "Interchange"


def test_planted_bad_day_is_flagged(spark):
    rows = []
    start = dt.date(2025, 7, 1)
    for d in range(40):
        day = start + dt.timedelta(days=d)
        # 100 attempts a day; approvals wobble between 93 and 95, day 35 drops to 70.
        approved = 70 if d == 35 else 93 + d % 3
        for i in range(100):
            rows.append((f"{d}-{i}", 1, dt.datetime.combine(day, dt.time(10, 0)), Decimal("10.00"), "EUR", "Chip & PIN",
                         "Approved" if i < approved else "Declined", None, "400000", "Visa", 1, False, None,
                         dt.datetime.combine(day, dt.time(10, 1))))
    rows.append(rows[0])  # a re-delivered copy changes nothing
    auths = spark.createDataFrame(rows, SCHEMAS["authorisations"])
    out = analyses.daily_approval_anomalies(auths).collect()
    assert len(out) == 40
    flagged = [r["auth_date"] for r in out if r["is_anomaly"]]
    assert flagged == [start + dt.timedelta(days=35)]
    assert out[0]["trailing_mean_pct"] is None and out[0]["auth_attempts"] == 100
