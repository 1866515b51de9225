"""Governed payment metrics: named facts, dimensions and metrics over three
declared relationships (attempts to merchants, attempts to products, fee lines
to attempts).

``metrics(model, names, dims, where, role)`` aggregates each metric at its own
table's grain, joining only many-to-one towards the dimensions, so a fee-line
metric never inflates an attempt metric. Metrics from different tables are
aggregated separately and then stacked and folded per dimension value (a
NULL-safe merge without any join). Asking for a dimension that is finer than a
metric's table (volume by fee type, say) raises instead of answering.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.functions import exprs as X
from paysight.operators import governance

NOT_NULL = "__not_null__"

AUTHS, MERCHANTS, PRODUCTS, FEES = "auths", "merchants", "products", "fees"

# Tables reachable many-to-one from each home table.
REACHABLE = {
    AUTHS: (AUTHS, MERCHANTS, PRODUCTS),
    FEES: (FEES, AUTHS, MERCHANTS, PRODUCTS),
    MERCHANTS: (MERCHANTS,),
    PRODUCTS: (PRODUCTS,),
}


@dataclass(frozen=True)
class Dimension:
    name: str
    table: str
    source: Callable[[], Column]
    columns: tuple[str, ...]
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Metric:
    name: str
    table: str
    bases: dict[str, Callable[[], Column]]
    finish: Callable[[], Column]
    synonyms: tuple[str, ...] = ()
    dtype: str = "double"


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


DIMENSIONS: tuple[Dimension, ...] = (
    Dimension("auth_date", AUTHS, lambda: F.to_date("auth_timestamp"), ("auth_timestamp",), ("date", "day")),
    Dimension("auth_month", AUTHS, lambda: X.month_start("auth_timestamp"), ("auth_timestamp",), ("month",)),
    Dimension("auth_result", AUTHS, _c("auth_result"), ("auth_result",), ("outcome", "result")),
    Dimension("decline_reason", AUTHS, _c("decline_reason"), ("decline_reason",), ("reason",)),
    Dimension("entry_mode", AUTHS, _c("entry_mode"), ("entry_mode",)),
    Dimension("card_scheme", AUTHS, _c("card_scheme"), ("card_scheme",), ("scheme", "network")),
    Dimension("chargeback_reason", AUTHS, _c("chargeback_reason"), ("chargeback_reason",)),
    Dimension("merchant_name", MERCHANTS, _c("dba_name"), ("dba_name",), ("merchant", "dba")),
    Dimension("merchant_segment", MERCHANTS, _c("merchant_segment"), ("merchant_segment",), ("segment",)),
    Dimension("risk_tier", MERCHANTS, _c("risk_tier"), ("risk_tier",), ("risk",)),
    Dimension("acquiring_region", MERCHANTS, _c("acquiring_region"), ("acquiring_region",), ("region",)),
    Dimension("country_code", MERCHANTS, _c("country_code"), ("country_code",), ("country",)),
    Dimension("mcc", MERCHANTS, _c("mcc"), ("mcc",), ("category_code",)),
    Dimension("merchant_category", MERCHANTS, _c("mcc_description"), ("mcc_description",), ("category",)),
    Dimension("payment_product", PRODUCTS, _c("product_name"), ("product_name",), ("product",)),
    Dimension("payment_channel", PRODUCTS, _c("channel"), ("channel",), ("channel",)),
    Dimension("fee_type", FEES, _c("fee_type"), ("fee_type",)),
    Dimension("fee_category", FEES, _c("fee_category"), ("fee_category",)),
)

def _APPROVED() -> Column:
    return X.is_approved("auth_result")


METRICS: tuple[Metric, ...] = (
    Metric("processed_volume", AUTHS, {"_vol": lambda: F.sum(F.when(_APPROVED(), F.col("auth_amount")))},
           lambda: F.col("_vol").cast("decimal(28,2)"), ("volume", "revenue", "tpv"), "decimal(28,2)"),
    Metric("transaction_count", AUTHS, {"_tx": lambda: F.count_if(_APPROVED())},
           lambda: F.col("_tx").cast("bigint"), ("transactions", "approvals"), "bigint"),
    Metric("auth_attempt_count", AUTHS, {"_att": lambda: F.count("auth_id")},
           lambda: F.col("_att").cast("bigint"), ("attempts",), "bigint"),
    Metric("approval_rate", AUTHS, {"_tx": lambda: F.count_if(_APPROVED()), "_att": lambda: F.count("auth_id")},
           lambda: X.pct("_tx", "_att"), ("approval rate",)),
    Metric("average_ticket", AUTHS, {"_vol": lambda: F.sum(F.when(_APPROVED(), F.col("auth_amount"))),
                                     "_tx": lambda: F.count_if(_APPROVED())},
           lambda: X.ratio("_vol", "_tx"), ("ticket", "aov")),
    Metric("chargeback_count", AUTHS, {"_cb": lambda: X.count_where(F.col("chargeback_flag"))},
           lambda: F.col("_cb").cast("bigint"), ("chargebacks",), "bigint"),
    Metric("chargeback_rate", AUTHS, {"_cb": lambda: X.count_where(F.col("chargeback_flag")),
                                      "_tx": lambda: F.count_if(_APPROVED())},
           lambda: X.pct("_cb", "_tx"), ("chargeback rate",)),
    Metric("merchant_count", MERCHANTS, {"_mc": lambda: F.count_distinct("merchant_id")},
           lambda: F.col("_mc").cast("bigint"), ("merchants",), "bigint"),
    Metric("total_fees", FEES, {"_fees": lambda: F.sum("fee_amount_eur")},
           lambda: F.col("_fees").cast("decimal(28,4)"), ("fees", "gross fees"), "decimal(28,4)"),
    Metric("net_fee_revenue", FEES, {"_rev": lambda: F.sum(F.when(F.col("fee_category") == F.lit(X.ACQUIRER_REVENUE), F.col("fee_amount_eur")))},
           lambda: F.col("_rev").cast("decimal(28,4)"), ("our revenue", "net revenue", "acquirer revenue"), "decimal(28,4)"),
)

_BASE_COLUMNS = {
    AUTHS: ("auth_id", "merchant_id", "payment_product_id", "auth_amount", "auth_result", "chargeback_flag"),
    FEES: ("fee_line_id", "auth_id", "fee_amount_eur", "fee_category"),
    MERCHANTS: ("merchant_id",),
    PRODUCTS: ("product_id",),
}


def _lookup(items: Iterable, name: str, kind: str):
    key = name.strip().lower()
    for item in items:
        if key == item.name or key in item.synonyms:
            return item
    raise KeyError(f"unknown {kind}: {name!r}")


def metric(name: str) -> Metric:
    return _lookup(METRICS, name, "metric")


def dimension(name: str) -> Dimension:
    return _lookup(DIMENSIONS, name, "dimension")


@dataclass
class PaymentsModel:
    """The four tables the metrics are defined over (raw, as stored)."""

    auths: DataFrame
    merchants: DataFrame
    products: DataFrame
    fees: DataFrame
    frames: dict = field(init=False)

    def __post_init__(self) -> None:
        self.frames = {AUTHS: self.auths, MERCHANTS: self.merchants, PRODUCTS: self.products, FEES: self.fees}


def _filter_expr(dim: Dimension, value) -> Column:
    c = F.col(dim.name)
    if isinstance(value, str) and value == NOT_NULL:
        return c.isNotNull()
    if isinstance(value, (list, tuple, set, frozenset)):
        return c.isin(list(value))
    return c == F.lit(value)


def _with_dims(df: DataFrame, keep: Sequence[str], dims: Sequence[Dimension]) -> DataFrame:
    """Keep ``keep`` columns and add each dimension under its own name."""
    names = {d.name for d in dims}
    return df.select(*[c for c in keep if c not in names], *[d.source().alias(d.name) for d in dims])


def _base(model: PaymentsModel, home: str, dims: Sequence[Dimension], where: dict, role: str | None) -> DataFrame:
    """Rows of the home table at their own grain, with the requested dimension columns; ``where`` as in ``metrics``."""
    need = {d.table for d in dims}
    if role is not None and home in (AUTHS, FEES):
        need.add(MERCHANTS)

    def cols_of(table: str) -> list[str]:
        own = [c for d in dims if d.table == table for c in d.columns]
        return list(dict.fromkeys(list(_BASE_COLUMNS[table]) + own))

    def dims_of(table: str) -> list[Dimension]:
        return [d for d in dims if d.table == table]

    def once(df: DataFrame, table: str, key: str) -> DataFrame:
        # Copies are alike, so the metric's own table is filtered first and the filter reaches the scan.
        for d, v in where.items():
            if d.table == table == home:
                df = df.filter(_filter_expr(d, v))
        return df.dropDuplicates([key])

    def merchant_side() -> DataFrame:
        m = model.merchants if role is None else governance.row_filter(model.merchants, role)
        return _with_dims(m.select(*cols_of(MERCHANTS)), ["merchant_id"], dims_of(MERCHANTS))

    if home == MERCHANTS:
        return merchant_side()
    if home == PRODUCTS:
        return _with_dims(model.products.select(*cols_of(PRODUCTS)), ["product_id"], dims_of(PRODUCTS))

    auth_cols = cols_of(AUTHS)
    a = once(_with_dims(model.auths.select(*auth_cols), list(_BASE_COLUMNS[AUTHS]), dims_of(AUTHS)), AUTHS, "auth_id")
    if MERCHANTS in need:
        a = a.join(merchant_side(), "merchant_id", "inner" if role is not None else "left")
    if PRODUCTS in need:
        p = _with_dims(model.products.select(*cols_of(PRODUCTS)), ["product_id"], dims_of(PRODUCTS))
        a = a.join(p.withColumnRenamed("product_id", "payment_product_id"), "payment_product_id", "left")
    if home == AUTHS:
        return a
    f = once(_with_dims(model.fees.select(*cols_of(FEES)), list(_BASE_COLUMNS[FEES]), dims_of(FEES)), FEES, "fee_line_id")
    if need - {FEES}:
        keep = ["auth_id"] + [d.name for d in dims if d.table != FEES]
        f = f.join(a.select(*keep), "auth_id", "inner" if role is not None else "left")
    return f


def metrics(
    model: PaymentsModel,
    names: Sequence[str],
    dims: Sequence[str] = (),
    where: dict | None = None,
    role: str | None = None,
) -> DataFrame:
    """Named metrics by dimensions, each at its own grain, merged NULL-safely.

    ``where`` maps dimension names to a value, a list of values or
    ``NOT_NULL``. ``role`` applies the merchant row filter with an inner join,
    so hidden merchants' facts never appear under a NULL dimension value.
    """
    ms = [metric(n) for n in names]
    ds = [dimension(n) for n in dims]
    fs = {dimension(k): v for k, v in (where or {}).items()}
    homes = list(dict.fromkeys(m.table for m in ms))
    parts = []
    for home in homes:
        for d in list(ds) + list(fs):
            if d.table not in REACHABLE[home]:
                owners = [m.name for m in ms if m.table == home]
                raise ValueError(
                    f"dimension {d.name!r} is finer than metric(s) {owners} on table {home!r}; "
                    "answering would count each row more than once"
                )
        base = _base(model, home, list(dict.fromkeys(ds + list(fs))), fs, role)
        for d, v in fs.items():
            base = base.filter(_filter_expr(d, v))
        bases: dict[str, Callable[[], Column]] = {}
        for m in ms:
            if m.table == home:
                bases.update(m.bases)
        grouped = base.groupBy(*[d.name for d in ds]).agg(*[fn().alias(k) for k, fn in bases.items()])
        parts.append((home, grouped, list(bases)))
    all_bases = list(dict.fromkeys(k for _, _, ks in parts for k in ks))
    if len(parts) == 1:
        merged = parts[0][1]
    else:
        stacked = None
        for home, g, ks in parts:
            cols = [F.col(d.name) for d in ds] + [
                (F.col(k) if k in ks else F.lit(None)).alias(k) for k in all_bases
            ] + [F.lit(home).alias("_home")]
            s = g.select(*cols)
            stacked = s if stacked is None else stacked.unionByName(s, allowMissingColumns=False)
        # Each dimension value has at most one row per home table, so max()
        # picks that row's value (NULL when the home has no row for it).
        merged = stacked.groupBy(*[d.name for d in ds]).agg(*[F.max(k).alias(k) for k in all_bases])
    return merged.select(*[d.name for d in ds], *[m.finish().alias(m.name) for m in ms])


# ---------------------------------------------------------------------------
# Verified queries
# ---------------------------------------------------------------------------

def net_revenue_by_month(model: PaymentsModel) -> DataFrame:
    return (
        metrics(model, ["net_fee_revenue"], ["auth_month"])
        .withColumnRenamed("net_fee_revenue", "net_fee_revenue_eur")
        .orderBy(F.col("auth_month").asc_nulls_last())
    )


def approval_rate_by_month(model: PaymentsModel) -> DataFrame:
    return (
        metrics(model, ["auth_attempt_count", "transaction_count", "approval_rate"], ["auth_month"])
        .withColumnRenamed("approval_rate", "approval_rate_pct")
        .orderBy(F.col("auth_month").asc_nulls_last())
    )


def decline_reasons_by_month(model: PaymentsModel) -> DataFrame:
    return metrics(model, ["auth_attempt_count"], ["auth_month", "decline_reason"], where={"decline_reason": NOT_NULL}).orderBy(
        F.col("auth_month").asc_nulls_last(), F.col("auth_attempt_count").desc(), "decline_reason"
    )


def volume_by_segment(model: PaymentsModel) -> DataFrame:
    return (
        metrics(model, ["transaction_count", "processed_volume", "average_ticket"], ["merchant_segment"])
        .withColumnRenamed("processed_volume", "processed_volume_eur")
        .withColumnRenamed("average_ticket", "average_ticket_eur")
        .orderBy(F.col("processed_volume_eur").desc_nulls_last(), F.col("merchant_segment").asc_nulls_last())
    )


def volume_approval_grid(model: PaymentsModel) -> DataFrame:
    return (
        metrics(model, ["auth_attempt_count", "transaction_count", "processed_volume", "approval_rate"], ["auth_month", "acquiring_region"])
        .withColumnRenamed("processed_volume", "processed_volume_eur")
        .withColumnRenamed("approval_rate", "approval_rate_pct")
    )


def volume_and_fees_by_month(model: PaymentsModel) -> DataFrame:
    return (
        metrics(model, ["processed_volume", "total_fees", "net_fee_revenue"], ["auth_month"])
        .withColumnRenamed("processed_volume", "processed_volume_eur")
        .withColumnRenamed("total_fees", "total_fees_eur")
        .withColumnRenamed("net_fee_revenue", "net_fee_revenue_eur")
        .orderBy(F.col("auth_month").asc_nulls_last())
    )


def volume_by_region_for_role(model: PaymentsModel, role: str) -> DataFrame:
    return (
        metrics(model, ["transaction_count", "processed_volume"], ["acquiring_region"], role=role)
        .filter(F.col("transaction_count") > 0)
        .withColumnRenamed("processed_volume", "processed_volume_eur")
        .orderBy(F.col("processed_volume_eur").desc_nulls_last(), F.col("acquiring_region").asc_nulls_last())
    )


# A default ad hoc request: volume, approval and net revenue by month and region.
DEFAULT_REQUEST = {
    "names": ["processed_volume", "approval_rate", "transaction_count", "net_fee_revenue"],
    "dims": ["auth_month", "acquiring_region"],
    "where": None,
}


def metric_query(model: PaymentsModel, names: Sequence[str], dims: Sequence[str] = (), where: dict | None = None,
                 months: Sequence[str] | None = None, role: str | None = None) -> DataFrame:
    """An ad hoc request; ``months`` ('YYYY-MM') restricts attempts' months."""
    flt = dict(where or {})
    if months:
        flt["auth_month"] = [f"{m}-01" for m in months]
    return metrics(model, names, dims, flt, role)
