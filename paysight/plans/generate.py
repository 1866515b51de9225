"""Stand-in payments tables and fee derivation under the acquirer's fee schedule.

Fee pricing: each approved attempt with a known amount becomes three or four
fee lines in one pass: an array of candidate lines is built per attempt and
inlined, and the gateway line is kept only for online products. Every draw
(card funding, basis points, gateway fee) is a repeatable hash of the auth_id,
so results do not depend on partitioning.

Table generation: attempts, fee lines and terminal telemetry are drawn from a
merchant and product base at any row count. Rows come from ``spark.range``
and every random draw is a hash of the row number and a salt, so a run is
repeatable and each task makes its own rows; nothing is built on the driver.
Merchants are picked with a power-law skew toward the first merchants in
Enterprise-first order, one month carries a planted approval dip driven by
issuer-side declines, and defects are planted on purpose: re-delivered copies,
NULL amounts, NULL fee types and amounts, and truncated telemetry payloads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.functions import exprs as X
from paysight.operators import relational

GATEWAY_PRODUCTS = (5, 6, 7, 8, 10)
DEBIT_SHARE = 0.6


def _uuid_from(seed: Column) -> Column:
    h = F.md5(seed)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def price_fees(auths: DataFrame) -> DataFrame:
    """Fee lines for approved attempts with an amount (auth_id once)."""
    a = (
        auths.filter((F.col("auth_result") == F.lit(X.APPROVED)) & F.col("auth_amount").isNotNull())
        .select("auth_id", "merchant_id", "auth_amount", "payment_product_id")
        .dropDuplicates(["auth_id"])
    )
    return _fee_lines(a)


def _fee_lines(a: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fee lines for attempts already filtered to approved with an amount, one row per auth_id."""
    debit = X.hash_uniform("auth_id", "funding") < F.lit(DEBIT_SHARE)
    interchange_bps = F.when(debit, F.lit(20)).otherwise(F.lit(30))
    scheme_bps = F.lit(2) + X.hash_bucket("auth_id", "scheme", 4)
    margin_bps = F.lit(30) + X.hash_bucket("auth_id", "margin", 21)
    gateway_fee = (F.lit(2) + X.hash_bucket("auth_id", "gateway", 4)).cast("decimal(18,4)") / F.lit(100)

    def bps_line(fee_type: str, category: str, bps: Column) -> Column:
        amount = F.round(F.col("auth_amount").cast("decimal(18,2)") * bps.cast("decimal(10,0)") / F.lit(10000), 4)
        return F.struct(F.lit(fee_type).alias("fee_type"), F.lit(category).alias("fee_category"),
                        bps.cast("int").alias("fee_basis_points"), amount.cast("decimal(18,4)").alias("fee_amount_eur"))

    gateway = F.struct(F.lit("Gateway Fee").alias("fee_type"), F.lit(X.ACQUIRER_REVENUE).alias("fee_category"),
                       F.lit(None).cast("int").alias("fee_basis_points"), gateway_fee.cast("decimal(18,4)").alias("fee_amount_eur"))
    lines = F.array(
        bps_line("Interchange", X.PASS_THROUGH, interchange_bps),
        bps_line("Scheme Fee", X.PASS_THROUGH, scheme_bps),
        bps_line("Acquirer Margin", X.ACQUIRER_REVENUE, margin_bps),
    )
    with_gateway = F.when(F.col("payment_product_id").isin(*GATEWAY_PRODUCTS), F.concat(lines, F.array(gateway))).otherwise(lines)
    out = a.select("auth_id", "merchant_id", "auth_amount", *keep, F.inline(with_gateway))
    return out.select(
        _uuid_from(F.concat(F.col("auth_id"), F.lit(":"), F.col("fee_type"))).alias("fee_line_id"),
        "auth_id",
        "merchant_id",
        "fee_type",
        "fee_category",
        "fee_basis_points",
        "fee_amount_eur",
        F.col("auth_amount").alias("calculated_on_amount"),
        *keep,
    )


# ---------------------------------------------------------------------------
# Stand-in table generation
# ---------------------------------------------------------------------------

# The generated period. Attempts become more frequent day by day, up to
# TRAFFIC_GROWTH times those of the first day.
FIRST_DAY, DAYS = dt.date(2025, 6, 1), 122
TRAFFIC_GROWTH = 1.6
DIP_MONTH = 8

# Percent of attempts approved; of all others one in so many is referred.
DIP_APPROVED, NORMAL_APPROVED = 88, 94
REFERRED_ONE_IN = 7

# Reasons of declines, most frequent first. In the dip month issuers have an
# outage, and so many percent of the declines come from it.
DECLINE_REASONS = ("Insufficient Funds", "Do Not Honour", "Suspected Fraud", "Expired Card", "Invalid CVV", "Issuer Unavailable")
OUTAGE_REASONS = ("Issuer Unavailable", "Do Not Honour")
OUTAGE_PERCENT = 60

# Products by channel, most used first, and how each is entered.
PRESENT_PRODUCTS = {2: "Contactless", 1: "Chip & PIN", 3: "Contactless", 9: "Chip & PIN", 4: "Tap to Phone"}
REMOTE_PRODUCTS = {5: "E-commerce", 6: "E-commerce", 7: "E-commerce", 10: "E-commerce", 8: "MOTO"}
CARD_SCHEMES = ("Visa", "Mastercard", "Domestic", "Amex")

# Chargebacks per ten thousand approvals, and how often more they come up with
# remote products and with merchants of raised risk.
CHARGEBACKS, REMOTE_FACTOR, RISK_FACTOR = 25, 4, 2
RISKY_TIERS = ("Elevated", "High")
CHARGEBACK_REASONS = ("Fraud", "Product Not Received", "Duplicate Processing", "Unrecognised Transaction")

# Terminal telemetry value sets.
DEVICE_MODELS = ("Orbit Mini", "Vela T2", "Kestrel Duo")
FIRMWARE_VERSIONS = ("4.2.1", "4.3.0", "4.3.1", "5.0.0")
CONNECTIVITY = ("ethernet", "wifi", "cellular")
FAULT_EVENTS = ("card_read_failed", "reboot", "signature_timeout", "printer_jam", "network_drop")
FAULT_SEVERITIES = ("warning", "error", "warning")

# Generated rows per task, so a task's output stays a few hundred megabytes
# at any scale.
ROWS_PER_PARTITION = 2_000_000


@dataclass(frozen=True)
class Defects:
    """Defects planted on purpose so the quality jobs have something to find."""

    copy_per_million: int = 5000            # attempts delivered twice
    null_amount_per_million: int = 20       # attempts with a NULL amount
    null_fee_types: int = 152               # Scheme Fee lines with a NULL type, exactly
    null_fee_amounts: int = 215             # Acquirer Margin lines with a NULL amount, exactly
    truncated_report_per_million: int = 2000  # telemetry payloads cut short


def _draw(row: Column, seed: int, salt: str, n: int) -> Column:
    """A repeatable integer in [0, n) from a row number, a seed and a salt."""
    return F.pmod(F.xxhash64(F.lit(f"{seed}:{salt}"), row), F.lit(n))


def _unit(row: Column, seed: int, salt: str) -> Column:
    """A repeatable draw in [0, 1)."""
    return _draw(row, seed, salt, 1 << 30).cast("double") / F.lit(float(1 << 30))


def _pick(draw: Column, table: Sequence[tuple[object, int]]) -> Column:
    """The first value whose cumulative threshold exceeds the draw."""
    out = None
    for value, upper in table:
        out = (F.when(draw < upper, F.lit(value)) if out is None else out.when(draw < upper, F.lit(value)))
    return out


def _by_rank(values: Sequence[object]) -> list[tuple[object, int]]:
    """Cumulative thresholds in thousandths for values whose frequency falls as one over their rank."""
    weights = [1 / (i + 1) for i in range(len(values))]
    return [(v, round(1000 * sum(weights[:i + 1]) / sum(weights))) for i, v in enumerate(values)]


def _amount(row: Column, seed: int) -> Column:
    """Ticket sizes in euros: log-normal in shape, around a typical ticket of the merchant's category."""
    typical = F.lit(6) + F.pmod(F.xxhash64("mcc"), F.lit(60))
    bell = sum((_unit(row, seed, f"amount-{i}") for i in range(3)), F.lit(-1.5))
    return F.round(typical * F.exp(1.4 * bell), 2)


def _latency(row: Column, seed: int, salt: str, mean_ms: int) -> Column:
    """Exponentially distributed waiting times in milliseconds."""
    return F.ceil(-F.log(1 - _unit(row, seed, salt)) * mean_ms + 1).cast("int")


def _rows(spark, n_rows: int, partitions: int | None) -> DataFrame:
    """Row numbers 0..n-1 spread over enough tasks for the row count."""
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_PARTITION))
    return spark.range(0, n_rows, numPartitions=partitions)


def _cycle(draw: Column, values: Sequence[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(draw, F.lit(len(values))) + 1).cast("int"))


def ranked_merchants(merchants: DataFrame) -> DataFrame:
    """Merchants numbered 1..n, Enterprise first, then by merchant_id."""
    base = merchants.select("merchant_id", "mcc", "risk_tier", "merchant_segment")
    order = [F.when(F.col("merchant_segment") == "Enterprise", 0).otherwise(1), F.col("merchant_id")]
    return relational.positions(base, order, "merchant_rank").drop("merchant_segment")


def _moment(seconds: Column) -> Column:
    """The timestamp so many whole seconds after the start of the generated period."""
    return F.lit(FIRST_DAY).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def _attach_merchants(rows: DataFrame, ranked: DataFrame) -> DataFrame:
    return rows.join(ranked, "merchant_rank")


def attempts(spark, ranked: DataFrame, n_merchants: int, n_rows: int, seed: int = 201,
             defects: Defects = Defects(), partitions: int | None = None) -> DataFrame:
    """``n_rows`` distinct attempts plus re-delivered copies, in the authorisations layout."""
    rid = F.col("id")
    g = _rows(spark, n_rows, partitions)
    u = _unit(rid, seed, "merchant")
    rank = F.least(F.lit(n_merchants), F.floor(F.pow(u, 3) * F.lit(n_merchants)) + 1).cast("bigint")
    g = _attach_merchants(g.select(rid, rank.alias("merchant_rank")), ranked)
    # The density of attempts is a rising line, so their running total is a parabola to invert.
    rise = TRAFFIC_GROWTH - 1
    elapsed = (F.sqrt(1 + (TRAFFIC_GROWTH ** 2 - 1) * _unit(rid, seed, "moment")) - 1) / rise
    g = g.withColumn("auth_timestamp", _moment(F.floor(elapsed * (DAYS * 86400))))

    dip = F.month("auth_timestamp") == F.lit(DIP_MONTH)
    approved = _unit(rid, seed, "approved") * 100 < F.when(dip, DIP_APPROVED).otherwise(NORMAL_APPROVED)
    result = F.when(approved, X.APPROVED).when(
        _draw(rid, seed, "referred", REFERRED_ONE_IN) == 0, X.REFERRED).otherwise(X.DECLINED)
    rp = _draw(rid, seed, "product", 1000)
    # Each category sells between a tenth and two thirds at a distance.
    remote = _draw(rid, seed, "channel", 100) < 10 + F.pmod(F.xxhash64("mcc", F.lit("remote")), F.lit(57))
    product = F.when(remote, _pick(rp, _by_rank(list(REMOTE_PRODUCTS)))).otherwise(
        _pick(rp, _by_rank(list(PRESENT_PRODUCTS)))).cast("int")
    g = g.withColumn("auth_result", result).withColumn("payment_product_id", product)

    amount = F.when(_draw(rid, seed, "null-amount", 1_000_000) < defects.null_amount_per_million,
                    F.lit(None)).otherwise(_amount(rid, seed)).cast("decimal(18,2)")
    modes = F.create_map(*[F.lit(x) for item in (PRESENT_PRODUCTS | REMOTE_PRODUCTS).items() for x in item])
    entry = F.element_at(modes, F.col("payment_product_id"))
    rd = _draw(rid, seed, "decline", 1000)
    decline = (F.when(F.col("auth_result") == X.APPROVED, F.lit(None).cast("string"))
               .when(dip & (_draw(rid, seed, "outage", 100) < OUTAGE_PERCENT), _pick(rd, _by_rank(OUTAGE_REASONS)))
               .otherwise(_pick(rd, _by_rank(DECLINE_REASONS))))
    rc = _draw(rid, seed, "chargeback", 10000)
    cb_limit = (
        F.lit(CHARGEBACKS) * F.when(F.col("payment_product_id").isin(*REMOTE_PRODUCTS), REMOTE_FACTOR).otherwise(1)
        * F.when(F.col("risk_tier").isin(*RISKY_TIERS), RISK_FACTOR).otherwise(1)
    )
    chargeback = (F.col("auth_result") == X.APPROVED) & (rc < cb_limit)
    lag = (F.lit(5) + _draw(rid, seed, "load-lag", 115_000_000) / F.lit(1_000_000.0)).cast("decimal(18,6)")
    out = g.select(
        _uuid_from(F.concat(F.lit(f"auth:{seed}:"), rid.cast("string"))).alias("auth_id"),
        "merchant_id",
        "auth_timestamp",
        amount.alias("auth_amount"),
        F.lit("EUR").alias("currency_code"),
        entry.alias("entry_mode"),
        "auth_result",
        decline.alias("decline_reason"),
        (F.lit(100000) + _draw(rid, seed, "bin", 900000)).cast("string").alias("card_bin"),
        _pick(_draw(rid, seed, "scheme", 1000), _by_rank(CARD_SCHEMES)).alias("card_scheme"),
        "payment_product_id",
        chargeback.alias("chargeback_flag"),
        F.when(chargeback, _pick(_draw(rid, seed, "chargeback-reason", 1000), _by_rank(CHARGEBACK_REASONS))).alias("chargeback_reason"),
        (F.col("auth_timestamp") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), lag)).alias("loaded_at"),
    )
    return out


def copies_of(unique_attempts: DataFrame, seed: int, defects: Defects) -> DataFrame:
    """The share of attempts delivered a second time, as exact copies of their rows."""
    return unique_attempts.filter(
        F.pmod(F.xxhash64(F.lit(f"{seed}:copy"), F.col("auth_id")), F.lit(1_000_000)) < defects.copy_per_million)


def _exactly(priced: DataFrame, n: int, salt: str) -> DataFrame:
    """Exactly ``min(n, rows)`` auth_ids of priced attempts, as one side of a join."""
    return relational.first_n_by_hash(priced.select("auth_id"), "auth_id", salt, n).select(
        F.col("auth_id").alias(f"_{salt}"))


def fee_lines(unique_attempts: DataFrame, defects: Defects = Defects(), seed: int = 201) -> DataFrame:
    """Priced fee lines of attempts with one row per auth_id, with exact counts of planted NULLs.

    Every priced attempt has one Scheme Fee and one Acquirer Margin line, so
    planting n NULLs in those lines is choosing n priced attempts; the choice
    is made on the narrow auth_id column and joined back.
    """
    priced = unique_attempts.filter((F.col("auth_result") == F.lit(X.APPROVED)) & F.col("auth_amount").isNotNull()).select(
        "auth_id", "merchant_id", "auth_amount", "payment_product_id", F.col("loaded_at").alias("_auth_loaded"))
    no_type = _exactly(priced, defects.null_fee_types, f"fee_type_{seed}")
    no_amount = _exactly(priced, defects.null_fee_amounts, f"fee_amount_{seed}")
    marked = (priced.join(no_type, F.col("auth_id") == F.col(f"_fee_type_{seed}"), "left")
              .join(no_amount, F.col("auth_id") == F.col(f"_fee_amount_{seed}"), "left")
              .withColumn("_no_type", F.col(f"_fee_type_{seed}").isNotNull())
              .withColumn("_no_amount", F.col(f"_fee_amount_{seed}").isNotNull()))
    lines = _fee_lines(marked, keep=["_auth_loaded", "_no_type", "_no_amount"])
    lag = (F.lit(1) + F.pmod(F.xxhash64(F.lit(f"{seed}:fee-lag"), F.col("fee_line_id")), F.lit(30_000_000))
           / F.lit(1_000_000.0)).cast("decimal(18,6)")
    return lines.select(
        "fee_line_id", "auth_id", "merchant_id",
        F.when(F.col("_no_type") & (F.col("fee_type") == "Scheme Fee"), F.lit(None).cast("string"))
        .otherwise(F.col("fee_type")).alias("fee_type"),
        "fee_category",
        F.when(F.col("_no_amount") & (F.col("fee_type") == "Acquirer Margin"), F.lit(None).cast("decimal(18,4)"))
        .otherwise(F.col("fee_amount_eur")).alias("fee_amount_eur"),
        "fee_basis_points", "calculated_on_amount",
        (F.col("_auth_loaded") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), lag)).alias("loaded_at"),
    )


def terminal_reports(spark, ranked: DataFrame, n_merchants: int, n_rows: int, seed: int = 31,
                     defects: Defects = Defects(), partitions: int | None = None) -> DataFrame:
    """Landed telemetry reports: one JSON payload per report, some cut short."""
    rid = F.col("id")
    g = _rows(spark, n_rows, partitions)
    g = g.select(rid, (F.lit(1) + _draw(rid, seed, "merchant", n_merchants)).alias("merchant_rank"))
    g = _attach_merchants(g, ranked).withColumn("_reported", _moment(_draw(rid, seed, "moment", DAYS * 86400)))
    # One report in fifty is empty; the others have a heartbeat and up to three faults.
    n_events = F.when(_draw(rid, seed, "silent", 50) == 0, 0).otherwise(
        1 + sum(((_draw(rid, seed, f"faults-{i}", 10) < p).cast("int") for i, p in enumerate((8, 2, 1))), F.lit(0)))
    heartbeat = F.struct(F.lit("heartbeat").alias("type"), F.lit("info").alias("severity"),
                         _latency(rid, seed, "heartbeat", 120).alias("latency_ms"))

    def fault(k: int) -> Column:
        return F.struct(_cycle(_draw(rid, seed, f"fault-{k}", 1000), FAULT_EVENTS).alias("type"),
                        _cycle(_draw(rid, seed, f"severity-{k}", 1000), FAULT_SEVERITIES).alias("severity"),
                        _latency(rid, seed, f"latency-{k}", 700).alias("latency_ms"))

    events = F.slice(F.array(heartbeat, fault(1), fault(2), fault(3)), 1, F.greatest(n_events, F.lit(1)))
    events = F.when(n_events == 0, F.array().cast("array<struct<type:string,severity:string,latency_ms:int>>")) \
        .otherwise(events)
    model = _cycle(_draw(rid, seed, "model", 1000), DEVICE_MODELS)
    doc = F.struct(
        F.concat(F.lit("TRM"), F.lpad((F.lit(1000) + F.pmod(rid, F.lit(9000))).cast("string"), 6, "0")).alias("terminal_id"),
        F.col("merchant_id"),
        F.date_format("_reported", "yyyy-MM-dd'T'HH:mm:ss").alias("reported_at"),
        F.struct(
            model.alias("model"),
            _cycle(_draw(rid, seed, "firmware", 1000), FIRMWARE_VERSIONS).alias("firmware_version"),
            _cycle(_draw(rid, seed, "connectivity", 1000), CONNECTIVITY).alias("connectivity"),
            # The first model runs on mains power.
            F.when(model != DEVICE_MODELS[0], (100 - _draw(rid, seed, "battery", 95)).cast("int")).alias("battery_percent"),
        ).alias("device"),
        events.alias("events"),
    )
    payload = F.to_json(doc)
    truncated = _draw(rid, seed, "truncate", 1_000_000) < defects.truncated_report_per_million
    payload = F.when(truncated, F.substring(payload, 1, 150)).otherwise(payload)
    received = F.col("_reported") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (F.lit(1) + _draw(rid, seed, "received", 300_000_000) / F.lit(1_000_000.0))
        .cast("decimal(18,6)"))
    file_no = F.lpad((F.lit(1) + F.pmod(rid, F.lit(24))).cast("string"), 2, "0")
    return g.select(
        (rid + 1).alias("report_id"),
        F.concat(F.lit("landing/terminal_events/"), F.date_format("_reported", "yyyy/MM/dd"),
                 F.lit("/part-000-"), file_no, F.lit(".json")).alias("file_name"),
        received.alias("received_at"),
        payload.alias("payload"),
    )


def generated_summary(spark, tables_dir: str) -> DataFrame:
    """Rows and planted signals of a generated tables folder, one row per measure."""
    from paysight.sources.tables import read_table

    a = read_table(spark, tables_dir, "authorisations")
    dip = F.month("auth_timestamp") == F.lit(DIP_MONTH)
    approved = X.is_approved()
    am = a.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.count_distinct("auth_id").cast("double").alias("distinct_auth_ids"),
        F.count_if(F.col("auth_amount").isNull()).cast("double").alias("null_amounts"),
        X.pct(X.count_where(dip & approved), X.count_where(dip)).alias("dip_month_approval_pct"),
        X.pct(X.count_where(~dip & approved), X.count_where(~dip)).alias("other_months_approval_pct"),
    )
    f = read_table(spark, tables_dir, "fee_lines").agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.count_if(F.col("fee_type").isNull()).cast("double").alias("null_fee_types"),
        F.count_if(F.col("fee_amount_eur").isNull()).cast("double").alias("null_fee_amounts"),
    )
    t = read_table(spark, tables_dir, "terminal_reports").agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.count_if(F.try_parse_json("payload").isNull()).cast("double").alias("unparseable_payloads"),
    )

    def melt(df: DataFrame, table: str) -> DataFrame:
        cols = [c for c in df.columns]
        return df.select(F.lit(table).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in cols])))

    return melt(am, "authorisations").unionByName(melt(f, "fee_lines")).unionByName(melt(t, "terminal_reports"))
