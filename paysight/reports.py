"""Reports and rebuilds that span several areas: ``job(spark, tables_dir, **params) -> DataFrame``.

Tables that a report defines are written under the session's shared checkpoint
folder, or under the folder given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.functions import exprs as X
from paysight.operators import changes, documents, evaluation, quality, text
from paysight.plans import analyses, chargebacks, extracts, marts, staging, statements, tiers
from paysight.plans import merchants as invented
from paysight.session import run_folder
from paysight.sources import files
from paysight.sources.tables import read_table


def merchant_statements(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the monthly statements and, beside them, the fee lines that belong to no attempt."""
    out = out or run_folder(spark, "merchant_statements")
    auths, fees = read_table(spark, tables_dir, "authorisations"), read_table(spark, tables_dir, "fee_lines")
    fees.join(auths.select("auth_id"), "auth_id", "left_anti").write.mode("overwrite").parquet(f"{out}/fee_lines_without_attempt")
    table = statements.merchant_statements(auths, fees, read_table(spark, tables_dir, "merchants"))
    return files.save_table(table, f"{out}/statements")


def approval_by_terminal_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports, _ = documents.parse_reports(read_table(spark, tables_dir, "terminal_reports"))
    return statements.approval_by_terminal_health(read_table(spark, tables_dir, "authorisations"), reports)


def enrich_at_attempt_time(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the merchant history, then give each attempt its merchant as it stood at that moment."""
    history = files.save_table(
        changes.merchant_history(read_table(spark, tables_dir, "merchants"), read_table(spark, tables_dir, "merchant_changes")),
        out or run_folder(spark, "merchant_history"))
    attempts = analyses.attempts_once(
        read_table(spark, tables_dir, "authorisations"), ["merchant_id", "auth_timestamp", "auth_amount", "auth_result"])
    return changes.enrich_at(attempts, history)


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score and failing questions of each run for answers and tool selection."""
    truth = evaluation.ground_truth(read_table(spark, tables_dir, "evaluation_questions"))
    return evaluation.score_sheet(read_table(spark, tables_dir, "agent_spans"), truth)


def null_count_history(spark: SparkSession, tables_dir: str, results_path: str | None = None) -> DataFrame:
    """NULLs in the watched columns at the end of every day, kept in a results table without repeats."""
    watched = {"authorisations": ["auth_amount"], "fee_lines": ["fee_amount_eur", "fee_category", "fee_type"]}
    parts = [quality.null_history(read_table(spark, tables_dir, t), t, columns) for t, columns in watched.items()]
    path = results_path or run_folder(spark, "null_count_history")
    return files.append_rows(parts[0].unionByName(parts[1]), path, ["table_name", "column_name", "measured_on"])


def sentiment_vs_rating(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write each comment's sentiment, then compare the sentiments with the ratings given."""
    fb = read_table(spark, tables_dir, "merchant_feedback").dropDuplicates(["feedback_id"]).filter(
        F.col("feedback_text").rlike(r"(?U)\S"))
    labelled = fb.select("feedback_id", "rating").join(text.sentiment(fb, "feedback_id", "feedback_text"), "feedback_id")
    stored = files.save_table(labelled, out or run_folder(spark, "feedback_sentiment"))
    return text.label_vs_rating(stored, "sentiment_label").withColumnRenamed("sentiment_label", "sentiment")


def _build_tiers(root: str, auths: DataFrame, fees: DataFrame, merchants: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Write the tier and serving tables, each from the stored ones before it; attempts and fee lines have no copies."""
    def save(name: str, df: DataFrame) -> DataFrame:
        return files.save_table(df, f"{root}/{name}")

    ea = save("enriched_authorisations", tiers.enrich_attempts(auths, merchants, products))
    ef = save("enriched_fee_lines", tiers.enrich_fee_lines(fees, auths, merchants))
    return {
        "enriched_authorisations": ea, "enriched_fee_lines": ef,
        "fact_transactions": save("fact_transactions", tiers.fact_transactions(ef, ea)),
        "daily_metrics": save("daily_metrics", tiers.daily_metrics(ea, ef)),
        "product_performance": save("product_performance", tiers.product_performance(ea)),
        "merchant_summary": files.write_clustered(tiers.merchant_summary(ea), f"{root}/merchant_summary", "merchant_id"),
        "auth_lookup": files.write_clustered(tiers.auth_lookup(ea), f"{root}/auth_lookup", "auth_id"),
    }


def rebuild_all_tables(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rebuild every staging, tier, mart and serving table and reconcile their processed volume."""
    out = out or run_folder(spark, "all_tables")
    auths, fees, merchants, products = (
        read_table(spark, tables_dir, t) for t in ("authorisations", "fee_lines", "merchants", "payment_products"))
    auths = files.without_copies(auths, "auth_id", f"{out}/_repeated/authorisations")
    fees = files.without_copies(fees, "fee_line_id", f"{out}/_repeated/fee_lines")
    sa = files.save_table(staging.stg_authorisations(auths, keep_copies=True), f"{out}/stg_authorisations")
    sf = files.save_table(staging.stg_fee_lines(fees, keep_copies=True), f"{out}/stg_fee_lines")
    sm = files.save_table(staging.stg_merchants(merchants), f"{out}/stg_merchants")
    built = _build_tiers(out, sa, sf, merchants, products)
    daily = files.save_table(marts.merchant_daily(sa, sm), f"{out}/merchant_daily")
    approved = F.when(X.is_approved(), F.col("auth_amount"))
    volume = F.col("processed_volume_eur")
    tables = [
        ("staging", "stg_authorisations", sa, F.col("approved_amount")), ("staging", "stg_fee_lines", sf, None),
        ("staging", "stg_merchants", sm, None),
        ("tier", "enriched_authorisations", built["enriched_authorisations"], approved),
        ("tier", "enriched_fee_lines", built["enriched_fee_lines"], None),
        ("tier", "fact_transactions", built["fact_transactions"], None),
        ("tier", "daily_metrics", built["daily_metrics"], volume),
        ("tier", "product_performance", built["product_performance"], volume),
        ("mart", "merchant_daily", daily, volume),
        ("mart", "merchant_monthly", files.save_table(marts.merchant_monthly(daily), f"{out}/merchant_monthly"), volume),
        ("mart", "fee_economics", files.save_table(marts.fee_economics(sf, sa), f"{out}/fee_economics"), None),
        ("mart", "merchant_lifetime", files.save_table(marts.merchant_lifetime(sm, daily), f"{out}/merchant_lifetime"),
         F.col("lifetime_volume_eur")),
        ("serving", "merchant_summary", built["merchant_summary"], volume),
        ("serving", "auth_lookup", built["auth_lookup"], approved),
    ]
    measured = None
    for layer, name, table, amount in tables:
        total = F.lit(None) if amount is None else X.nvl0(F.sum(amount), "decimal(28,2)")
        row = table.agg(F.count(F.lit(1)).alias("row_count"), total.cast("decimal(28,2)").alias("processed_volume_eur")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count", "processed_volume_eur")
        measured = row if measured is None else measured.unionByName(row)
    staged = F.max(F.when(F.col("table_name") == "stg_authorisations", volume)).over(Window.partitionBy())
    return measured.withColumn("missing_volume_eur", (staged - volume).cast("decimal(28,2)"))


# Seconds that each table may lag behind the landed rows, and the sources whose rows it waits for.
REFRESH_TARGETS = (
    ("enriched_authorisations", 60, ("authorisations",)),
    ("enriched_fee_lines", 60, ("authorisations", "fee_lines")),
    ("fact_transactions", None, ("authorisations", "fee_lines")),
    ("daily_metrics", None, ("authorisations", "fee_lines")),
    ("product_performance", None, ("authorisations",)),
    ("merchant_summary", 3600, ("authorisations",)),
    ("auth_lookup", 3600, ("authorisations",)),
)


def refresh_staleness(spark: SparkSession, tables_dir: str, refreshed_to: str = "2025-09-30 00:00:00",
                      as_of: str = "2025-10-01 00:00:00", out: str | None = None) -> DataFrame:
    """Refresh the tables with rows landed up to ``refreshed_to`` and show how far they lag at ``as_of``."""
    out = out or run_folder(spark, "refresh_staleness")
    upto, now = (F.lit(t).cast("timestamp_ntz") for t in (refreshed_to, as_of))
    sources = {t: read_table(spark, tables_dir, t) for t in ("authorisations", "fee_lines")}
    landed = {t: df.filter(F.col("loaded_at") <= upto) for t, df in sources.items()}
    started = dt.datetime.now()
    built = _build_tiers(
        out, landed["authorisations"].dropDuplicates(["auth_id"]), landed["fee_lines"].dropDuplicates(["fee_line_id"]),
        read_table(spark, tables_dir, "merchants"), read_table(spark, tables_dir, "payment_products"))
    spark.createDataFrame(
        [(name, started, dt.datetime.now()) for name in built],
        "table_name STRING, refresh_start_time TIMESTAMP_NTZ, refresh_end_time TIMESTAMP_NTZ",
    ).withColumn("data_timestamp", upto).write.mode("append").parquet(f"{out}/refresh_log")

    waiting = None
    for name, df in sources.items():
        late = df.filter((F.col("loaded_at") > upto) & (F.col("loaded_at") <= now)).agg(
            F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("earliest")).withColumn("source", F.lit(name))
        waiting = late if waiting is None else waiting.unionByName(late)
    targets = spark.createDataFrame(REFRESH_TARGETS, "table_name STRING, target_seconds INT, sources ARRAY<STRING>")
    lag = F.coalesce(F.timestamp_diff("SECOND", F.min("earliest"), now), F.lit(0)).cast("bigint")
    return (
        targets.withColumn("source", F.explode("sources")).join(waiting, "source").groupBy("table_name", "target_seconds")
        .agg(F.sum("rows").alias("pending_rows"), lag.alias("staleness_seconds"))
        .withColumn("status", F.when(F.col("staleness_seconds") > F.col("target_seconds"), "LATE")
                    .when(F.col("target_seconds").isNotNull(), "OK"))
    )


def merchant_overview(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write one row per merchant for its account manager: trade, revenue, terminals, feedback and cases."""
    reports, _ = documents.parse_reports(read_table(spark, tables_dir, "terminal_reports"))
    tables = {t: read_table(spark, tables_dir, t) for t in (
        "merchants", "authorisations", "fee_lines", "merchant_feedback", "support_cases")}
    overview = statements.merchant_overview(
        tables["merchants"], tables["authorisations"], tables["fee_lines"], documents.flatten_events(reports),
        tables["merchant_feedback"], tables["support_cases"])
    return files.save_table(overview, out or run_folder(spark, "merchant_overview"))


def approval_dip_drivers(spark: SparkSession, tables_dir: str, month: str = "2025-08") -> DataFrame:
    """Which merchants, cards and products a change in the approval rate comes from."""
    return analyses.approval_dip_drivers(
        read_table(spark, tables_dir, "authorisations"), read_table(spark, tables_dir, "merchants"), month)


def generate_merchants(spark: SparkSession, tables_dir: str, factor: float = 1) -> DataFrame:
    """``factor`` times as many invented merchants as there are, with ids after theirs."""
    known = read_table(spark, tables_dir, "merchants").agg(F.count("merchant_id").alias("n"), F.max("merchant_id").alias("last")).first()
    return invented.generate(spark, round(known["n"] * factor), known["last"] or 0)


def chargeback_risk(spark: SparkSession, tables_dir: str, cutoff: str = "2025-09-01 00:00:00", model_path: str | None = None) -> DataFrame:
    """Learn from the payments before ``cutoff``, store the model, and score those after it."""
    payments = chargebacks.approved_payments(*(
        read_table(spark, tables_dir, t) for t in ("authorisations", "merchants", "payment_products")))
    past = F.col("auth_timestamp") < F.lit(cutoff).cast("timestamp_ntz")
    model = chargebacks.learn_risk(payments.filter(past), model_path or run_folder(spark, "chargeback_model"))
    return chargebacks.score_risk(model, payments.filter(~past))


def regional_extracts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write each acquiring region's own copy of the data and count its rows."""
    names = ("merchants", "authorisations", "fee_lines", "merchant_feedback", "support_cases")
    return extracts.write_extracts({t: read_table(spark, tables_dir, t) for t in names}, out or run_folder(spark, "regional_extracts"))


def restated_days(spark: SparkSession, tables_dir: str, hours: int = 6) -> DataFrame:
    """Each day's published figures beside the final ones, and when the last of its rows landed."""
    return analyses.restated_days(read_table(spark, tables_dir, "authorisations"), read_table(spark, tables_dir, "fee_lines"), hours)
