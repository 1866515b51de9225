"""One entry point per query: ``job(spark, tables_dir, **params) -> DataFrame``.

Each job reads the tables it needs from ``tables_dir`` with their declared
schemas and calls the library transforms. Jobs that the model defines as
stored tables write them under the session's shared checkpoint folder and
return the table read back, so what a caller sees is what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.functions import exprs as X
from paysight.operators import changes, classify, documents, evaluation, governance, quality, relational, search, text
from paysight.operators.vector_index import VectorIndex
from paysight.plans import analyses, corpus, generate, marts, metrics, staging, tiers
from paysight.session import run_folder
from paysight.sources import files
from paysight.sources.tables import SCHEMAS, SOURCE_TABLES, read_table, schema_columns, table_path
from paysight.streaming import fee_join, ingest, telemetry
from paysight.streaming import tiers as stream_tiers
from paysight.streaming.store import BatchStore


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


# ---------------------------------------------------------------------------
# Analyses
# ---------------------------------------------------------------------------

def volume_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.volume_by_region(_t(spark, tables_dir, "authorisations"), _t(spark, tables_dir, "merchants"))


def category_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.category_by_region(_t(spark, tables_dir, "authorisations"), _t(spark, tables_dir, "merchants"))


def top_categories_per_region(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return analyses.top_categories_per_region(
        _t(spark, tables_dir, "authorisations"), _t(spark, tables_dir, "merchants"), k
    )


def region_category_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.region_category_pivot(_t(spark, tables_dir, "authorisations"), _t(spark, tables_dir, "merchants"))


def merchant_peer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.merchant_peer_counts(_t(spark, tables_dir, "authorisations"), _t(spark, tables_dir, "merchants"))


def fee_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.fee_breakdown(_t(spark, tables_dir, "fee_lines"))


def product_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.product_mix(_t(spark, tables_dir, "authorisations"), _t(spark, tables_dir, "payment_products"))


def chargeback_rate_by_segment_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.chargeback_rate_by_segment_month(
        _t(spark, tables_dir, "authorisations"), _t(spark, tables_dir, "merchants")
    )


def worst_approval_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.worst_approval_month(_t(spark, tables_dir, "authorisations"))


def decline_mix_shift(spark: SparkSession, tables_dir: str, month: str = "2025-08") -> DataFrame:
    return analyses.decline_mix_shift(_t(spark, tables_dir, "authorisations"), month)


def fee_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.fee_line_audit(_t(spark, tables_dir, "fee_lines"))


def daily_approval_anomalies(spark: SparkSession, tables_dir: str, window_days: int = 28,
                             threshold: float = 3.0) -> DataFrame:
    return analyses.daily_approval_anomalies(_t(spark, tables_dir, "authorisations"), window_days, threshold)


def merchant_approval_drop(spark: SparkSession, tables_dir: str, month: str = "2025-08", min_attempts: int = 20,
                           k: int = 20) -> DataFrame:
    return analyses.merchant_approval_drop(_t(spark, tables_dir, "authorisations"), _t(spark, tables_dir, "merchants"),
                                           month, min_attempts, k)


def weekly_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.weekly_drift(_t(spark, tables_dir, "authorisations"), _t(spark, tables_dir, "fee_lines"))


def segment_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.segment_concentration(_t(spark, tables_dir, "authorisations"), _t(spark, tables_dir, "merchants"))


def merchant_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.merchant_mix(_t(spark, tables_dir, "merchants"))


# ---------------------------------------------------------------------------
# Staging and tiers
# ---------------------------------------------------------------------------

def stg_authorisations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_authorisations(_t(spark, tables_dir, "authorisations"))


def stg_fee_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_fee_lines(_t(spark, tables_dir, "fee_lines"))


def stg_merchants(spark: SparkSession, tables_dir: str, as_of: str = "2025-09-30") -> DataFrame:
    return staging.stg_merchants(_t(spark, tables_dir, "merchants"), as_of)


def _enriched_auths(spark: SparkSession, d: str) -> DataFrame:
    return tiers.enriched_authorisations(_t(spark, d, "authorisations"), _t(spark, d, "merchants"), _t(spark, d, "payment_products"))


def _enriched_fees(spark: SparkSession, d: str) -> DataFrame:
    return tiers.enriched_fee_lines(_t(spark, d, "fee_lines"), _t(spark, d, "authorisations"), _t(spark, d, "merchants"))


def enriched_authorisations(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "enriched_authorisations")
    return files.save_table(_enriched_auths(spark, tables_dir), out, partition_by=["auth_month"])


def enriched_fee_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "enriched_fee_lines")
    return files.save_table(_enriched_fees(spark, tables_dir), out, partition_by=["auth_month"])


def fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "fact_transactions")
    fact = tiers.fact_transactions(_enriched_fees(spark, tables_dir), _enriched_auths(spark, tables_dir))
    return files.save_table(fact, out)


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "daily_metrics")
    daily = tiers.daily_metrics(_enriched_auths(spark, tables_dir), _enriched_fees(spark, tables_dir))
    return files.save_table(daily, out)


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "product_performance")
    return files.save_table(tiers.product_performance(_enriched_auths(spark, tables_dir)), out)


def merchant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "merchant_summary")
    summary = tiers.merchant_summary(_enriched_auths(spark, tables_dir))
    return files.write_clustered(summary, out, "merchant_id")


def auth_lookup(spark: SparkSession, tables_dir: str, keys: list[str] | None = None) -> DataFrame:
    out = run_folder(spark, "auth_lookup")
    serving = files.write_clustered(tiers.auth_lookup(_enriched_auths(spark, tables_dir)), out, "auth_id")
    return tiers.auth_lookup(serving, keys)


# ---------------------------------------------------------------------------
# Marts and their tests
# ---------------------------------------------------------------------------

def _daily_table(spark: SparkSession, d: str, keep_copies: bool = False, folder: str | None = None) -> DataFrame:
    sa = staging.stg_authorisations(_t(spark, d, "authorisations"), keep_copies=keep_copies)
    sm = staging.stg_merchants(_t(spark, d, "merchants"))
    out = folder or run_folder(spark, "merchant_daily")
    return files.save_table(marts.merchant_daily(sa, sm), out)


def merchant_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily_table(spark, tables_dir)


def merchant_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = _daily_table(spark, tables_dir)
    return files.save_table(marts.merchant_monthly(daily), run_folder(spark, "merchant_monthly"))


def fee_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    sf = staging.stg_fee_lines(_t(spark, tables_dir, "fee_lines"))
    sa = staging.stg_authorisations(_t(spark, tables_dir, "authorisations"))
    return files.save_table(marts.fee_economics(sf, sa), run_folder(spark, "fee_economics"))


def merchant_lifetime(spark: SparkSession, tables_dir: str, as_of: str = "2025-09-30") -> DataFrame:
    daily = _daily_table(spark, tables_dir)
    sm = staging.stg_merchants(_t(spark, tables_dir, "merchants"), as_of)
    return files.save_table(marts.merchant_lifetime(sm, daily), run_folder(spark, "merchant_lifetime"))


def build_and_test_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build staging and the four marts (staging keeps re-delivered rows), then run the 25 tests."""
    root = run_folder(spark, "marts")
    auths = _t(spark, tables_dir, "authorisations")
    sa = staging.stg_authorisations(auths, keep_copies=True)
    sm = staging.stg_merchants(_t(spark, tables_dir, "merchants"))
    sf = staging.stg_fee_lines(_t(spark, tables_dir, "fee_lines"))
    sp = staging.stg_payment_products(_t(spark, tables_dir, "payment_products"))
    daily = files.save_table(marts.merchant_daily(sa, sm), f"{root}/merchant_daily")
    monthly = files.save_table(marts.merchant_monthly(daily), f"{root}/merchant_monthly")
    fees = files.save_table(marts.fee_economics(sf, sa), f"{root}/fee_economics")
    lifetime = files.save_table(marts.merchant_lifetime(sm, daily), f"{root}/merchant_lifetime")
    return mart_tests(sa, sm, sf, sp, daily, monthly, fees, lifetime)


def mart_tests(sa, sm, sf, sp, daily, monthly, fees, lifetime) -> DataFrame:
    """Failing rows of the generic and singular tests of the staging models and marts.

    Tests of single rows are counted together, in one pass over each table.
    """
    Q = quality
    segments = ["Enterprise", "Mid-Market", "SMB"]
    results = ["Approved", "Declined", "Referred"]
    tables = {
        "stg_merchants": sm, "stg_authorisations": sa, "stg_fee_lines": sf, "stg_payment_products": sp,
        "merchant_daily": daily, "merchant_monthly": monthly, "fee_economics": fees, "merchant_lifetime": lifetime,
    }
    filled = {
        "stg_merchants": ["merchant_id"], "stg_authorisations": ["auth_id", "merchant_id"], "stg_fee_lines": ["fee_line_id"],
        "stg_payment_products": ["product_id"], "merchant_daily": ["merchant_id", "auth_date"],
        "merchant_monthly": ["merchant_id", "processed_volume_eur"], "fee_economics": ["fee_type", "net_fee_revenue_eur"],
        "merchant_lifetime": ["merchant_id", "has_transacted"],
    }
    row_tests = {t: {f"not_null_{t}_{c}": F.col(c).isNull() for c in columns} for t, columns in filled.items()}
    for t, c, values in (("stg_merchants", "merchant_segment", segments), ("merchant_lifetime", "merchant_segment", segments),
                         ("stg_authorisations", "auth_result", results)):
        row_tests[t][f"accepted_values_{t}_{c}"] = ~F.col(c).isin(values)
    row_tests["merchant_monthly"]["assert_approval_rate_in_range"] = ~F.col("approval_rate_pct").between(0, 100)
    keys = {"stg_merchants": "merchant_id", "stg_authorisations": "auth_id", "stg_fee_lines": "fee_line_id",
            "stg_payment_products": "product_id", "merchant_lifetime": "merchant_id"}
    tests = {f"unique_{t}_{key}": Q.unique(tables[t], [key]) for t, key in keys.items()}
    tests |= {
        "relationships_stg_authorisations_merchant_id": Q.relationships(sa, "merchant_id", sm, "merchant_id"),
        "assert_monthly_volume_reconciles": Q.reconcile(
            monthly.agg(F.sum("processed_volume_eur").alias("v")), sa.agg(F.sum("approved_amount").alias("v"))
        ),
        "assert_revenue_not_above_total_fees": Q.group_invariant(fees, ["fee_type"], "net_fee_revenue_eur", "total_fees_eur"),
    }
    return Q.test_report(tests, [Q.count_violations(tables[t], checks) for t, checks in row_tests.items()])


# ---------------------------------------------------------------------------
# Quality
# ---------------------------------------------------------------------------

DEFAULT_MEASURED_AT = "2025-10-01 00:00:00"


def _source_tables(spark: SparkSession, d: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {n: _t(spark, d, n) for n in names}


def table_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in _source_tables(spark, tables_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.col("row_count").desc(), "table_name")


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profiles(_source_tables(spark, tables_dir))


def null_monitor(spark: SparkSession, tables_dir: str, measured_at: str = DEFAULT_MEASURED_AT,
                 results_path: str | None = None) -> DataFrame:
    """Measure the NULL_COUNT rules and append them, stamped, to a results table.

    Give ``results_path`` to keep a history; a stamp that is already there is not repeated.
    """
    tables = _source_tables(spark, tables_dir, ["authorisations", "fee_lines"])
    measured = quality.measure_null_counts(tables, quality.DEFAULT_NULL_RULES, measured_at)
    path = results_path or run_folder(spark, "monitor_results")
    stored = files.append_rows(measured, path, ["table_name", "column_name", "metric_name", "measured_at"])
    return stored.filter(F.col("measured_at") == F.lit(measured_at).cast("timestamp_ntz")).select(*measured.columns)


def column_profile(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_MEASURED_AT) -> DataFrame:
    specs = [
        ("authorisations", ["auth_id"], ["loaded_at"]),
        ("fee_lines", ["fee_line_id"], ["loaded_at"]),
        ("merchant_changes", ["change_id"], []),
        ("terminal_reports", ["report_id"], ["received_at"]),
    ]
    out = None
    for name, keys, fresh in specs:
        p = quality.column_metrics(_t(spark, tables_dir, name), name, keys, fresh, as_of)
        out = p if out is None else out.unionByName(p)
    return out


def monitor_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    profile = quality.null_profiles(_source_tables(spark, tables_dir, ["authorisations", "fee_lines", "merchants"]))
    return quality.coverage_gaps(profile, quality.DEFAULT_NULL_RULES)


def fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    approved = analyses.attempts_once(_t(spark, tables_dir, "authorisations"), ["auth_amount"], approved_only=True)
    fees = _t(spark, tables_dir, "fee_lines").select("fee_line_id", "auth_id").dropDuplicates(["fee_line_id"])
    return quality.fanout_audit(approved, fees, "auth_id", "auth_amount")


def trace_null_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    sa = staging.stg_authorisations(_t(spark, tables_dir, "authorisations"), keep_copies=True)
    m = _t(spark, tables_dir, "merchants").select("merchant_id")
    rows = sa.join(m, "merchant_id").select(
        "merchant_id", F.trunc("auth_date", "month").alias("auth_month"), "auth_id", "auth_result", "auth_amount",
        "approved_amount",
    )
    return quality.trace_null_groups(rows, ["merchant_id", "auth_month"], "approved_amount").drop("approved_amount")


def repair_null_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    approved = analyses.attempts_once(_t(spark, tables_dir, "authorisations"), ["auth_amount"], approved_only=True)
    return quality.repair_nulls(approved, "auth_amount")


def setup_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, planted signals, NULL counts and the volume reconciliation."""
    m = _t(spark, tables_dir, "merchants")
    p = _t(spark, tables_dir, "payment_products")
    a = _t(spark, tables_dir, "authorisations")
    f = _t(spark, tables_dir, "fee_lines")
    monthly_rates = analyses.monthly_approval(a).select(X.pct("approved", "attempts").alias("r"))
    sa = staging.stg_authorisations(a)
    daily = marts.merchant_daily(sa, staging.stg_merchants(m))
    monthly = marts.merchant_monthly(daily)
    values = [
        m.agg(F.count(F.lit(1)).cast("decimal(38,6)").alias("v")).select(F.lit("rows_merchants").alias("k"), "v"),
        p.agg(F.count(F.lit(1)).cast("decimal(38,6)").alias("v")).select(F.lit("rows_payment_products").alias("k"), "v"),
        a.agg(F.count(F.lit(1)).cast("decimal(38,6)").alias("v")).select(F.lit("rows_authorisations").alias("k"), "v"),
        f.agg(F.count(F.lit(1)).cast("decimal(38,6)").alias("v")).select(F.lit("rows_fee_lines").alias("k"), "v"),
        monthly_rates.agg(F.round(F.min("r"), 0).cast("decimal(38,6)").alias("v")).select(F.lit("min_monthly_approval_rate").alias("k"), "v"),
        monthly_rates.agg(F.round(F.max("r"), 0).cast("decimal(38,6)").alias("v")).select(F.lit("max_monthly_approval_rate").alias("k"), "v"),
        a.agg(F.count_if(F.col("auth_amount").isNull()).cast("decimal(38,6)").alias("v")).select(F.lit("null_auth_amount").alias("k"), "v"),
        f.agg(F.count_if(F.col("fee_amount_eur").isNull()).cast("decimal(38,6)").alias("v")).select(F.lit("null_fee_amount_eur").alias("k"), "v"),
        f.agg(F.count_if(F.col("fee_type").isNull()).cast("decimal(38,6)").alias("v")).select(F.lit("null_fee_type").alias("k"), "v"),
        f.agg(F.count_if(F.col("fee_category").isNull()).cast("decimal(38,6)").alias("v")).select(F.lit("null_fee_category").alias("k"), "v"),
    ]
    stacked = values[0]
    for v in values[1:]:
        stacked = stacked.unionByName(v)
    mv = monthly.agg(F.sum("processed_volume_eur").cast("decimal(38,6)").alias("v")).select(F.lit("_monthly").alias("k"), "v")
    sv = sa.agg(F.sum("approved_amount").cast("decimal(38,6)").alias("v")).select(F.lit("_staging").alias("k"), "v")
    stacked = stacked.unionByName(mv).unionByName(sv)
    keys = [r for r in [
        "rows_merchants", "rows_payment_products", "rows_authorisations", "rows_fee_lines", "min_monthly_approval_rate",
        "max_monthly_approval_rate", "null_auth_amount", "null_fee_amount_eur", "null_fee_type", "null_fee_category",
        "_monthly", "_staging",
    ]]
    wide = stacked.groupBy().pivot("k", keys).agg(F.first("v"))
    wide = wide.withColumn("volume_reconciles", F.abs(F.col("_monthly") - F.col("_staging")))
    checks = [
        ("rows_merchants", "rows_merchants", "> 0"),
        ("rows_authorisations", "rows_authorisations", "> 0"),
        ("rows_fee_lines", "rows_fee_lines", "> 0"),
        ("rows_payment_products", "rows_payment_products", "10"),
        ("min_monthly_approval_rate", "min_monthly_approval_rate", "88"),
        ("max_monthly_approval_rate", "max_monthly_approval_rate", "94"),
        ("null_auth_amount", "null_auth_amount", "> 0"),
        ("null_fee_amount_eur", "null_fee_amount_eur", "> 0"),
        ("null_fee_type", "null_fee_type", "> 0"),
        ("null_fee_category", "null_fee_category", "0"),
        ("volume_reconciles", "volume_reconciles", "<= 0.01"),
    ]
    return quality.check_report(wide, checks)


# ---------------------------------------------------------------------------
# Governance and metrics
# ---------------------------------------------------------------------------

def regional_row_filter(spark: SparkSession, tables_dir: str, role: str = "SOUTHERN_EUROPE_MANAGER") -> DataFrame:
    return governance.row_filter(_t(spark, tables_dir, "merchants"), role)


def masked_feedback(spark: SparkSession, tables_dir: str, role: str = "ANALYST") -> DataFrame:
    return governance.mask(_t(spark, tables_dir, "merchant_feedback"), "contact_email", role)


def visibility_report(spark: SparkSession, tables_dir: str, roles: tuple[str, ...] = governance.DEFAULT_ROLES) -> DataFrame:
    return governance.visibility_report(_t(spark, tables_dir, "merchants"), roles)


def _model(spark: SparkSession, d: str) -> metrics.PaymentsModel:
    return metrics.PaymentsModel(
        _t(spark, d, "authorisations"), _t(spark, d, "merchants"), _t(spark, d, "payment_products"), _t(spark, d, "fee_lines")
    )


def volume_by_region_for_role(spark: SparkSession, tables_dir: str, role: str = "SOUTHERN_EUROPE_MANAGER") -> DataFrame:
    return metrics.volume_by_region_for_role(_model(spark, tables_dir), role)


def volume_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.volume_by_segment(_model(spark, tables_dir))


def net_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.net_revenue_by_month(_model(spark, tables_dir))


def approval_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approval_rate_by_month(_model(spark, tables_dir))


def decline_reasons_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.decline_reasons_by_month(_model(spark, tables_dir))


def volume_approval_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.volume_approval_grid(_model(spark, tables_dir))


def volume_and_fees_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.volume_and_fees_by_month(_model(spark, tables_dir))


def metric_query(spark: SparkSession, tables_dir: str, names=None, dims=None, where=None, months=None,
                 role: str | None = None) -> DataFrame:
    req = metrics.DEFAULT_REQUEST
    return metrics.metric_query(
        _model(spark, tables_dir), names or req["names"], dims if dims is not None else req["dims"],
        where if where is not None else req["where"], months, role,
    )


# ---------------------------------------------------------------------------
# Terminal telemetry documents
# ---------------------------------------------------------------------------

def _reports(spark: SparkSession, d: str):
    return documents.parse_reports(_t(spark, d, "terminal_reports"))


def load_terminal_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse reports, write the quarantine and the typed reports, return the reports."""
    root = run_folder(spark, "terminal_reports")
    kept, quarantine = _reports(spark, tables_dir)
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    return files.save_table(documents.report_rows(kept), f"{root}/reports")


def flatten_terminal_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept, _ = _reports(spark, tables_dir)
    return documents.flatten_events(kept)


def terminal_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept, _ = _reports(spark, tables_dir)
    return documents.event_summary(documents.flatten_events(kept))


def firmware_error_rate(spark: SparkSession, tables_dir: str, min_events: int = 50) -> DataFrame:
    kept, _ = _reports(spark, tables_dir)
    return documents.error_rate(documents.flatten_events(kept), "firmware_version", min_events)


def latest_terminal_reports(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    kept, _ = _reports(spark, tables_dir)
    return documents.latest_reports(kept, k)


def report_file_inventory(spark: SparkSession, tables_dir: str, pattern: str = r"\.json$") -> DataFrame:
    return documents.landed_file_inventory(_t(spark, tables_dir, "terminal_reports"), pattern)


def terminal_json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write kept documents as JSON lines, read them back, return report_id and document."""
    path = run_folder(spark, "terminal_documents")
    kept, _ = _reports(spark, tables_dir)
    files.export_json_lines(documents.document_envelope(kept), path, "line")
    return documents.read_envelopes(files.read_documents(spark, path))


def feedback_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export feedback as ordered, quoted CSV with a header, then load it under the declared schema."""
    path = run_folder(spark, "feedback_csv")
    files.export_csv(_t(spark, tables_dir, "merchant_feedback"), path, order_by=["feedback_id"])
    return files.load_csv(spark, path, SCHEMAS["merchant_feedback"])


# ---------------------------------------------------------------------------
# Merchant change feed
# ---------------------------------------------------------------------------

def apply_merchant_changes(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the change feed into the stored dimension; a rerun on the same store applies nothing twice."""
    dim = changes.MerchantDimension(spark, store or run_folder(spark, "merchant_dimension"))
    return dim.merge(_t(spark, tables_dir, "merchants"), _t(spark, tables_dir, "merchant_changes"))


def merchants_as_of(spark: SparkSession, tables_dir: str, version: int = 1000) -> DataFrame:
    return changes.as_of(_t(spark, tables_dir, "merchants"), _t(spark, tables_dir, "merchant_changes"), version)


def delete_and_restore_region(spark: SparkSession, tables_dir: str, region: str = "DACH") -> DataFrame:
    """Save a copy, delete one region's merchants, restore them, and measure each stage."""
    root = run_folder(spark, "delete_and_restore")
    merchants = _t(spark, tables_dir, "merchants")
    approved = analyses.attempts_once(_t(spark, tables_dir, "authorisations"), ["merchant_id"], approved_only=True)
    active = approved.select("merchant_id").distinct()
    in_region = F.col("acquiring_region") == F.lit(region)
    before = files.save_table(merchants, f"{root}/before")
    backup = files.save_table(before, f"{root}/backup")
    after_delete = files.save_table(changes.delete_where(before, in_region), f"{root}/after_delete")
    after_restore = files.save_table(changes.restore(after_delete, backup, in_region), f"{root}/after_restore")

    def measure(stage: str, table: DataFrame) -> DataFrame:
        rows = table.agg(F.count(F.lit(1)).alias("merchant_rows"))
        groups = table.join(active, "merchant_id", "left_semi").agg(
            F.count_distinct(F.struct("acquiring_region", "mcc_description")).alias("category_groups")
        )
        return rows.unionByName(groups, allowMissingColumns=True).agg(
            F.max("merchant_rows").cast("bigint").alias("merchant_rows"),
            F.max("category_groups").cast("bigint").alias("category_groups"),
        ).select(F.lit(stage).alias("stage"), "merchant_rows", "category_groups")

    return measure("before", before).unionByName(measure("after_delete", after_delete)).unionByName(
        measure("after_restore", after_restore)
    )


# ---------------------------------------------------------------------------
# Samples, quotas and numbering
# ---------------------------------------------------------------------------

FEEDBACK_QUOTAS = {
    "settlement_delay": 180, "terminal_reliability": 200, "fees_transparency": 180, "onboarding": 150,
    "support_responsiveness": 150, "reporting": 120, "general_positive": 220,
}
CASE_QUOTAS = {
    "terminal_fault": 260, "settlement_query": 220, "interchange_fee_query": 200,
    "chargeback_representment": 180, "declined_transaction": 200, "account_admin": 140,
}


def sample_feedback(spark: SparkSession, tables_dir: str, n: int = 300, seed: int = 42) -> DataFrame:
    fb = _t(spark, tables_dir, "merchant_feedback")
    return relational.first_n_by_hash(fb, "feedback_id", f"sample-{seed}", n)


def stratified_feedback_sample(spark: SparkSession, tables_dir: str, per_group: int = 6) -> DataFrame:
    fb = _t(spark, tables_dir, "merchant_feedback").dropDuplicates(["feedback_id"])
    out = relational.stratified_first(fb, ["feedback_theme"], [F.col("feedback_id").asc_nulls_last()], per_group)
    return out.select("feedback_theme", "rank", "feedback_id", "merchant_id", "rating", "feedback_text")


def feedback_quota_trim(spark: SparkSession, tables_dir: str, quotas: dict[str, int] | None = None) -> DataFrame:
    fb = _t(spark, tables_dir, "merchant_feedback").dropDuplicates(["feedback_id"])
    return relational.quota_per_group(fb, "feedback_theme", [F.col("feedback_id")], quotas or FEEDBACK_QUOTAS).select(
        *fb.columns
    )


def renumber_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    cases = _t(spark, tables_dir, "support_cases").select("case_id", "opened_date")
    order = [F.col("opened_date").asc_nulls_last(), F.col("case_id").asc_nulls_last()]
    return relational.sequence_ids(cases, order, "CS-", 6, "new_case_id").select("case_id", "opened_date", "new_case_id")


def inject_nulls(spark: SparkSession, tables_dir: str, n: int = 215, column: str = "fee_amount_eur",
                 fee_type: str = "Acquirer Margin", seed: int = 7) -> DataFrame:
    """Plant exactly n NULLs in ``column`` among fee lines of ``fee_type`` with a value."""
    fees = _t(spark, tables_dir, "fee_lines")
    return quality.inject_nulls(fees, column, (F.col("fee_type") == F.lit(fee_type)) & F.col(column).isNotNull(),
                                n, "fee_line_id", f"nulls-{seed}")


# ---------------------------------------------------------------------------
# Streaming and incremental refresh
# ---------------------------------------------------------------------------

def ingest_authorisations(spark: SparkSession, tables_dir: str, root: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Land delivered attempts: quarantine, one row per auth_id, partitioned by auth_date, restartable."""
    root = root or run_folder(spark, "ingest_authorisations")
    stream = ingest.read_delivered(spark, table_path(tables_dir, "authorisations"), "authorisations", files_per_batch)
    landed = ingest.run_ingest(spark, stream, ingest.authorisation_lander(BatchStore(spark, root)), f"{root}/_checkpoint")
    return landed.select(*schema_columns("authorisations"), "auth_date")


def ingest_fee_lines(spark: SparkSession, tables_dir: str, root: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Land delivered fee lines, keeping lines whose attempt has not arrived yet."""
    root = root or run_folder(spark, "ingest_fee_lines")
    stream = ingest.read_delivered(spark, table_path(tables_dir, "fee_lines"), "fee_lines", files_per_batch)
    landed = ingest.run_ingest(spark, stream, ingest.fee_line_lander(BatchStore(spark, root)), f"{root}/_checkpoint")
    return landed.select(*schema_columns("fee_lines"))


def _tier_pipeline(spark: SparkSession, tables_dir: str, root: str | None, files_per_batch: int | None):
    root = root or run_folder(spark, "tiers")
    pipeline = stream_tiers.TierPipeline(spark, root, _t(spark, tables_dir, "merchants"), _t(spark, tables_dir, "payment_products"))
    auths = ingest.read_delivered(spark, table_path(tables_dir, "authorisations"), "authorisations", files_per_batch)
    fees = ingest.read_delivered(spark, table_path(tables_dir, "fee_lines"), "fee_lines", files_per_batch)
    return stream_tiers.run_tiers(spark, pipeline, auths, fees, f"{root}/_checkpoint")


def refresh_tiers(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    return _tier_pipeline(spark, tables_dir, root, files_per_batch).daily_metrics()


def incremental_enrich(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    return _tier_pipeline(spark, tables_dir, root, files_per_batch).enriched_authorisations()


def incremental_fee_join(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The fee-grain fact, kept current by a join of the two streams in state; ``root`` continues an earlier run."""
    root = root or run_folder(spark, "fee_join")
    attempts, fees = (ingest.read_delivered(spark, table_path(tables_dir, t), t, files_per_batch)
                      for t in ("authorisations", "fee_lines"))
    fee_join.keep_joined(spark, attempts, fees, root)
    return fee_join.fact_transactions(
        spark, _t(spark, tables_dir, "merchants"), _t(spark, tables_dir, "payment_products"), root)


def incremental_daily_metrics(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    return _tier_pipeline(spark, tables_dir, root, files_per_batch).daily_metrics()


def incremental_merchant_summary(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    return _tier_pipeline(spark, tables_dir, root, files_per_batch).merchant_summary()


def refresh_report(spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Refresh history per tier table and batch, and by how much its data is older than the newest."""
    refreshes = _tier_pipeline(spark, tables_dir, root, files_per_batch).refresh_log()
    newest = F.max("data_timestamp").over(Window.partitionBy("table_name"))
    return refreshes.withColumns({
        "refresh_seconds": F.timestamp_diff("MILLISECOND", "refresh_start_time", "refresh_end_time") / 1000.0,
        "staleness_seconds": F.timestamp_diff("SECOND", "data_timestamp", newest),
    }).orderBy("table_name", "refresh_id")


def incremental_event_summary(spark: SparkSession, tables_dir: str, root: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    root = root or run_folder(spark, "event_summary")
    stream = ingest.read_delivered(spark, table_path(tables_dir, "terminal_reports"), "terminal_reports", files_per_batch)
    return telemetry.run_event_summary(spark, stream, telemetry.EventSummaryPipeline(spark, root), f"{root}/_checkpoint")


# ---------------------------------------------------------------------------
# Evaluation, traces and load tests
# ---------------------------------------------------------------------------

def ground_truth_records(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the evaluation input and, beside it, how many questions expect a tool."""
    out = out or run_folder(spark, "ground_truth")
    truth = files.save_table(evaluation.ground_truth(_t(spark, tables_dir, "evaluation_questions")), f"{out}/records")
    files.save_table(evaluation.questions_with_tools(truth), f"{out}/questions_with_tools")
    return truth


def _tool_scores(spark: SparkSession, d: str) -> DataFrame:
    truth = evaluation.ground_truth(_t(spark, d, "evaluation_questions"))
    return evaluation.tool_selection(_t(spark, d, "agent_spans"), truth)


def tool_selection_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tool_scores(spark, tables_dir)


def score_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    truth = evaluation.ground_truth(_t(spark, tables_dir, "evaluation_questions"))
    return evaluation.score_answers(_t(spark, tables_dir, "agent_spans"), truth)


def compare_runs(spark: SparkSession, tables_dir: str, run_a: str | None = None, run_b: str | None = None) -> DataFrame:
    """Tool-selection scores of two runs side by side (default: the first two run ids)."""
    scores = _tool_scores(spark, tables_dir)
    if run_a is None or run_b is None:
        first = scores.select("run_id").distinct().orderBy("run_id").limit(2).collect()
        ids = [r["run_id"] for r in first] + [None, None]
        run_a, run_b = run_a or ids[0], run_b or ids[1]
    return evaluation.compare_runs(scores, run_a, run_b)


def trace_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.trace_summary(_t(spark, tables_dir, "agent_spans"))


def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.latency_summary(_t(spark, tables_dir, "query_log"))


# ---------------------------------------------------------------------------
# Search
# ---------------------------------------------------------------------------

def _docs(spark: SparkSession, d: str) -> DataFrame:
    return search.corpus_documents(_t(spark, d, "merchant_feedback"), _t(spark, d, "support_cases"))


def build_search_index(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write postings and document attributes; a refresh indexes only documents not yet indexed."""
    root = root or run_folder(spark, "search_index")
    docs = _docs(spark, tables_dir)
    # A refresh counts once its attributes are written; one that stopped before is written again.
    known, refresh = files.stored_table(spark, f"{root}/attributes"), 0
    if known is not None:
        last = known.agg(F.max("refresh")).first()[0]
        refresh = 0 if last is None else last + 1
        done = known.filter(F.col("refresh") < refresh).select("corpus", "doc_id")
        docs = docs.join(done, ["corpus", "doc_id"], "left_anti")
    search.postings(docs).write.mode("overwrite").parquet(f"{root}/postings/refresh={refresh}")
    search.attributes(docs, _t(spark, tables_dir, "merchants")).write.mode("overwrite").parquet(f"{root}/attributes/refresh={refresh}")
    return spark.read.parquet(f"{root}/postings").select("corpus", "doc_id", "term", "tf", "doc_length")


def keyword_search(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    post = search.postings(_docs(spark, tables_dir))
    return search.keyword_search(post, _t(spark, tables_dir, "evaluation_questions"), k)


def filtered_feedback_search(spark: SparkSession, tables_dir: str, query: str = "settlement payout late delay",
                             flt: tuple[str, str, object] = ("rating", "<", 3), k: int = 15) -> DataFrame:
    docs = _docs(spark, tables_dir).filter(F.col("corpus") == "feedback")
    attrs = search.attributes(docs, _t(spark, tables_dir, "merchants"), corpus="feedback")
    return search.filtered_search(search.postings(docs), attrs, query, flt, k)


def search_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _docs(spark, tables_dir)
    hits = search.keyword_search(search.postings(docs), _t(spark, tables_dir, "evaluation_questions"))
    return search.facets(hits, search.attributes(docs, _t(spark, tables_dir, "merchants")))


def vector_search(spark: SparkSession, tables_dir: str, k: int = 15, root: str | None = None) -> DataFrame:
    """Search by meaning; ``root`` keeps the vectors, so that later searches don't learn them anew."""
    root = root or run_folder(spark, "meaning")
    return search.vector_search(_docs(spark, tables_dir), _t(spark, tables_dir, "evaluation_questions"), k, root)


def hybrid_search(spark: SparkSession, tables_dir: str, k: int = 15, root: str | None = None) -> DataFrame:
    """Search by keywords and meaning together; ``root`` may be that of ``vector_search``."""
    docs, root = _docs(spark, tables_dir), root or run_folder(spark, "meaning")
    return search.hybrid_search(search.postings(docs), docs, _t(spark, tables_dir, "evaluation_questions"), k, root)


def search_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many documents of each theme keyword search and search by meaning find from the theme's name."""
    return search.search_quality(_docs(spark, tables_dir))


ANOMALY_QUERY = "declined decline refused issuer unavailable do not honour approval card payment"


def corroborate_anomaly(spark: SparkSession, tables_dir: str, query: str = ANOMALY_QUERY) -> DataFrame:
    """Per corpus and theme: texts matching the anomaly query in the worst approval month against other months."""
    worst = analyses.worst_approval_month(_t(spark, tables_dir, "authorisations")).collect()
    if not worst:
        raise ValueError("no attempts to find an approval-rate anomaly in")
    # One aggregated row: the anomaly month and its rate gap.
    month, rate, gap = worst[0]["auth_month"], worst[0]["approval_rate_pct"], worst[0]["gap_points"]
    docs = _docs(spark, tables_dir)
    q = spark.createDataFrame([("anomaly", query)], "question_id STRING, question STRING")
    scored = search.bm25(search.postings(docs), search.query_terms(q)).filter(F.col("score") > 0)
    hits = scored.join(docs.select("corpus", "doc_id", "doc_date", "theme"), ["corpus", "doc_id"])
    in_period = F.coalesce(F.trunc("doc_date", "month") == F.lit(month), F.lit(False))
    per_theme = hits.groupBy("corpus", "theme").agg(
        F.count_if(in_period).alias("period_hits"), F.count_if(~in_period).alias("other_hits")
    )
    by_corpus = Window.partitionBy("corpus")
    return per_theme.select(
        "corpus", "theme", "period_hits", "other_hits",
        X.pct("period_hits", F.sum("period_hits").over(by_corpus)).alias("period_share_pct"),
        X.pct("other_hits", F.sum("other_hits").over(by_corpus)).alias("other_share_pct"),
        F.lit(month).alias("anomaly_month"), F.lit(rate).alias("approval_rate_pct"), F.lit(gap).alias("gap_points"),
    ).orderBy("corpus", F.col("period_hits").desc(), "theme")


# ---------------------------------------------------------------------------
# Text
# ---------------------------------------------------------------------------

def normalise_text(spark: SparkSession, tables_dir: str, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    fb = _t(spark, tables_dir, "merchant_feedback").dropDuplicates(["feedback_id"])
    return fb.select("feedback_id", text.normalise(F.col("feedback_text"), rules or []).alias("normalised_text"))


def _targets(spark: SparkSession, feedback_quotas=None, case_quotas=None) -> DataFrame:
    rows = [("FEEDBACK", t, n) for t, n in (feedback_quotas or FEEDBACK_QUOTAS).items()]
    rows += [("CASES", t, n) for t, n in (case_quotas or CASE_QUOTAS).items()]
    return spark.createDataFrame(rows, "corpus STRING, theme STRING, target_count INT")


def _themes(spark: SparkSession, d: str) -> DataFrame:
    fb = _t(spark, d, "merchant_feedback").select(F.lit("FEEDBACK").alias("corpus"), F.col("feedback_theme").alias("theme"))
    cs = _t(spark, d, "support_cases").select(F.lit("CASES").alias("corpus"), F.col("case_theme").alias("theme"))
    return fb.unionByName(cs).distinct()


def prompt_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.prompt_batches(_themes(spark, tables_dir), _targets(spark))


def text_yield_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    fb = _t(spark, tables_dir, "merchant_feedback").dropDuplicates(["feedback_id"]).select(
        F.lit("FEEDBACK").alias("corpus"), F.col("feedback_theme").alias("theme"), F.col("feedback_text").alias("text"))
    cs = _t(spark, tables_dir, "support_cases").select(
        F.lit("CASES").alias("corpus"), F.col("case_theme").alias("theme"), F.col("case_text").alias("text"))
    return text.yield_report(fb.unionByName(cs), _targets(spark))


def rating_by_theme(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.rating_by_theme(_t(spark, tables_dir, "merchant_feedback"))


def feedback_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    fb = _t(spark, tables_dir, "merchant_feedback").dropDuplicates(["feedback_id"])
    labels = text.sentiment(fb, "feedback_id", "feedback_text")
    return fb.select("feedback_id", "feedback_theme", "rating").join(labels, "feedback_id")


def summarise_feedback_by_theme(spark: SparkSession, tables_dir: str) -> DataFrame:
    fb = _t(spark, tables_dir, "merchant_feedback").dropDuplicates(["feedback_id"])
    return text.summarise_by_group(fb, "feedback_theme", "feedback_id", "feedback_text")


def theme_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    fb = _t(spark, tables_dir, "merchant_feedback")
    model = classify.train_theme_model(fb, model_path or run_folder(spark, "theme_model"))
    return classify.predict_themes(model, fb)


def theme_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.confusion(theme_classifier(spark, tables_dir))


def price_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return generate.price_fees(_t(spark, tables_dir, "authorisations"))


def _ranked_merchants(spark: SparkSession, merchants: DataFrame, work: str) -> tuple[DataFrame, int]:
    """Merchants numbered Enterprise first, written once so every later step sees the same numbering."""
    path = f"{work}/ranked_merchants"
    generate.ranked_merchants(merchants).write.mode("overwrite").parquet(path)
    ranked = spark.read.parquet(path)
    n = ranked.count()
    if n == 0:
        raise ValueError("no merchants to generate rows for")
    return ranked, n


def generate_payments_tables(spark: SparkSession, tables_dir: str, scale: float = 1.0, seed: int = 201,
                             out: str | None = None, defects: generate.Defects = generate.Defects()) -> DataFrame:
    """Generate stand-in attempts, fee lines and terminal telemetry into a new tables folder.

    The row counts follow the delivered attempts times ``scale``; merchants
    and products are copied so the folder is a complete input for every job.
    Returns, per generated table, its rows and the planted signals measured
    back from what was written.
    """
    out = out or run_folder(spark, "generate_payments_tables")
    merchants = _t(spark, tables_dir, "merchants")
    products = _t(spark, tables_dir, "payment_products")
    delivered = _t(spark, tables_dir, "authorisations").select("auth_id").agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    n_attempts = max(1, int(round(delivered * scale)))
    ranked, n_merchants = _ranked_merchants(spark, merchants, f"{out}/_work")
    merchants.write.mode("overwrite").parquet(table_path(out, "merchants"))
    products.write.mode("overwrite").parquet(table_path(out, "payment_products"))
    attempts_path = table_path(out, "authorisations")
    generate.attempts(spark, ranked, n_merchants, n_attempts, seed, defects).write.mode("overwrite").parquet(attempts_path)
    # Fee lines are priced from the unique attempts just written; re-delivered
    # copies are appended after, so no step needs to de-duplicate.
    unique = _t(spark, out, "authorisations")
    generate.fee_lines(unique, defects, seed).write.mode("overwrite").parquet(table_path(out, "fee_lines"))
    generate.copies_of(unique, seed, defects).write.mode("append").parquet(attempts_path)
    n_reports = max(1, n_attempts // 13)
    generate.terminal_reports(spark, ranked, n_merchants, n_reports, seed, defects).write.mode("overwrite").parquet(
        table_path(out, "terminal_reports"))
    return generate.generated_summary(spark, out)


def generate_text_corpus(spark: SparkSession, tables_dir: str, scale: float = 1.0, seed: int = 43,
                         out: str | None = None, backend=None) -> DataFrame:
    """Generate the feedback and support case corpora into a new tables folder.

    Per-theme quotas are the standard corpus quotas times ``scale``. The two
    corpora are written as ``merchant_feedback`` and ``support_cases``; the
    result is the yield report of what was written against the quotas.
    With a ``backend`` (prompt texts in, responses out) the responses are
    kept under ``out``, so rerunning into the same folder asks nothing twice.
    """
    out = out or run_folder(spark, "generate_text_corpus")
    quotas = {("FEEDBACK", t): max(1, int(round(n * scale))) for t, n in FEEDBACK_QUOTAS.items()}
    quotas.update({("CASES", t): max(1, int(round(n * scale))) for t, n in CASE_QUOTAS.items()})
    ranked, n_merchants = _ranked_merchants(spark, _t(spark, tables_dir, "merchants"), f"{out}/_work")
    fb, cs, targets = corpus.corpora(spark, ranked, n_merchants, quotas, seed=seed, backend=backend,
                                     store=f"{out}/_work/responses")
    fb.write.mode("overwrite").parquet(table_path(out, "merchant_feedback"))
    cs.write.mode("overwrite").parquet(table_path(out, "support_cases"))
    written_fb = _t(spark, out, "merchant_feedback").select(
        F.lit("FEEDBACK").alias("corpus"), F.col("feedback_theme").alias("theme"), F.col("feedback_text").alias("text"))
    written_cs = _t(spark, out, "support_cases").select(
        F.lit("CASES").alias("corpus"), F.col("case_theme").alias("theme"), F.col("case_text").alias("text"))
    return text.yield_report(written_fb.unionByName(written_cs), targets)


def similar_vectors(spark: SparkSession, tables_dir: str, queries: DataFrame | None = None, k: int = 15, root: str | None = None) -> DataFrame:
    """The ``k`` most similar stored vectors of each query, by default of every vector of ``embeddings``.

    The index is kept under ``root``. If there is one already, only vectors that are new are added to it.
    """
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    root = root or run_folder(spark, "vector_index")
    index = VectorIndex.open(spark, root)
    if index is None:
        index = VectorIndex.build(spark, vectors, root, k)
    else:
        index.add(vectors)
    return index.search(vectors if queries is None else queries, k)
