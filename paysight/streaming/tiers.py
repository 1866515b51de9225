"""Incremental refresh of the three payment tiers from streams of attempts
and fee lines.

Both streams are read as one Structured Streaming query (a tagged union), so
each micro-batch sees whichever attempts and fee lines landed in it. Per
batch, in fixed order:

1. new attempts and fee lines (keys not landed before) are stored raw;
2. tier 1: new attempts are enriched; fee lines are enriched when both the
   line and its attempt have arrived, whichever came first;
3. tier 2: fee facts are taken from the same join of fee lines and attempts;
4. tier 3: per-day, per-product and per-merchant state (sums, non-NULL
   counts, min, max) is merged with the batch's state, and exact distinct
   merchant counts are kept from a growing table of distinct pairs, so a late
   attempt updates its own day however late it is;
5. one refresh-log row per table records action, trigger, rows and timing.

When the reference data (merchants, products) differs from what earlier
batches used, every tier is rebuilt from the stored raw rows, also when no new
row has landed since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from paysight.plans import tiers as T
from paysight.sources import files
from paysight.sources.tables import SCHEMAS
from paysight.streaming.store import BatchStore

TIER_TABLES = ("enriched_authorisations", "enriched_fee_lines", "fact_transactions", "daily_metrics",
               "product_performance", "merchant_summary")

# Stored batches are numbered in these steps, which leaves room for rebuilds between two stream batches.
BATCH_STEP = 1000

LOG_SCHEMA = (
    "table_name STRING, refresh_id BIGINT, refresh_action STRING, refresh_trigger STRING, rows_changed BIGINT, "
    "data_timestamp TIMESTAMP_NTZ, refresh_start_time TIMESTAMP_NTZ, refresh_end_time TIMESTAMP_NTZ"
)

_SUM_COLS = ["auth_attempts", "approved_count", "declined_count", "referred_count", "volume_sum", "volume_n", "chargeback_count"]
_FEE_COLS = ["fees_sum", "fees_n", "revenue_sum", "revenue_n"]


def tagged_union(auths: DataFrame, fees: DataFrame) -> DataFrame:
    """One stream carrying attempts in ``a`` and fee lines in ``f``."""
    a_struct = F.struct(*[F.col(c) for c in auths.columns])
    f_struct = F.struct(*[F.col(c) for c in fees.columns])
    a = auths.select(a_struct.alias("a"), F.lit(None).cast(fees.select(f_struct).schema[0].dataType).alias("f"))
    f = fees.select(F.lit(None).cast(auths.select(a_struct).schema[0].dataType).alias("a"), f_struct.alias("f"))
    return a.unionByName(f)


def _fingerprint(df: DataFrame) -> str:
    """An order-independent digest of a reference table, computed on the executors."""
    row = df.select(F.xxhash64(*df.columns).alias("h")).agg(
        F.coalesce(F.sum(F.col("h").cast("decimal(38,0)")), F.lit(0)).alias("s"), F.count(F.lit(1)).alias("n")
    ).collect()[0]
    return f"{row['s']}:{row['n']}"


def _merge_sum_state(old: DataFrame | None, new: DataFrame, keys: list[str], sums: list[str],
                     mins: tuple[str, ...] = (), maxs: tuple[str, ...] = (), anys: tuple[str, ...] = ()) -> DataFrame:
    both = new if old is None else old.select(*new.columns).unionByName(new)
    return both.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in sums],
        *[F.min(c).alias(c) for c in mins],
        *[F.max(c).alias(c) for c in maxs],
        *[F.max(c).alias(c) for c in anys],
    )


class TierPipeline:
    """Keeps tiers 1-3 current under ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, merchants: DataFrame, products: DataFrame, trigger: str = "SCHEDULED"):
        self.spark = spark
        self.store = BatchStore(spark, root)
        self.merchants = merchants
        self.products = products
        self.trigger = trigger
        self._fingerprint: str | None = None
        # Schemas of the stored tables, derived by planning the transforms over empty inputs.
        empty_a = spark.createDataFrame([], SCHEMAS["authorisations"]).withColumn("auth_date", F.to_date("auth_timestamp"))
        empty_f = spark.createDataFrame([], SCHEMAS["fee_lines"]).withColumn("load_date", F.to_date("loaded_at"))
        ea = T.enrich_attempts(empty_a, merchants, products, keep_unknown=True)
        joined = T.fees_with_attempts(empty_f, ea)
        ef, ft = T.split_fees(joined, merchants)
        self.schemas = {
            "raw_auths": empty_a.schema, "raw_fees": empty_f.schema, "ea": ea.schema, "fees_joined": joined.schema,
            "ef": ef.schema, "ft": ft.schema,
            "day_pairs": ST.StructType([ST.StructField("auth_date", ST.DateType()), ST.StructField("merchant_id", ST.LongType()),
                                       ST.StructField("pair", ST.StringType())]),
            "product_pairs": ST.StructType([ST.StructField("payment_product_name", ST.StringType()),
                                           ST.StructField("payment_channel", ST.StringType()),
                                           ST.StructField("merchant_id", ST.LongType()), ST.StructField("pair", ST.StringType())]),
        }

    # -- readers of the committed tier tables -------------------------------
    def enriched_authorisations(self) -> DataFrame:
        return self._full("ea", [*T.ENRICHED_AUTH_COLUMNS, "known"]).filter("known").drop("known")

    def enriched_fee_lines(self) -> DataFrame:
        return self._full("ef", T.ENRICHED_FEE_COLUMNS)

    def fact_transactions(self) -> DataFrame:
        return self._full("ft", T.FACT_COLUMNS)

    def epoch(self, before: int | None = None) -> int:
        """The batch id of the last full rebuild (0 before any)."""
        meta = self.store.state("meta", before=before)
        return 0 if meta is None else int(meta.collect()[0]["epoch"])

    def _full(self, name: str, cols: list[str]) -> DataFrame:
        df = self.store.read(name, self.schemas[name], since=self.epoch())
        if df is None:
            raise RuntimeError(f"no committed batch has written {name}")
        return df.select(*cols)

    def daily_metrics(self) -> DataFrame:
        # Days known from fee lines only have no row until one of their attempts is enriched.
        day = self.store.state("day_state").filter(F.col("auth_attempts") > 0)
        return T.finish_daily(day.select("auth_date", *_SUM_COLS), day.select("auth_date", "active_merchants"),
                              day.select("auth_date", *_FEE_COLS))

    def product_performance(self) -> DataFrame:
        return T.product_performance_from_state(self.store.state("product_state"))

    def merchant_summary(self) -> DataFrame:
        return T.finish_merchant_summary(self.store.state("merchant_state"))

    def refresh_log(self) -> DataFrame:
        return self.store.read("log", LOG_SCHEMA)

    # -- one micro-batch ----------------------------------------------------
    def _new_rows(self, rows: DataFrame, name: str, key: str, part: str, batch_id: int, since: int) -> DataFrame:
        """Rows whose key was not landed by an earlier batch; copies share ``part``, so only those partitions are read."""
        s = self.store
        # With no earlier committed batch in range there is nothing to de-duplicate against.
        if any(since <= b < batch_id for b in s.committed()):
            parts = [r[0] for r in rows.select(part).distinct().collect()]
            seen = s.read(name, self.schemas[name], before=batch_id, since=since)
            if parts:
                rows = rows.join(seen.filter(F.col(part).isin(parts)).select(key), key, "left_anti")
        s.write(name, rows.select(*self.schemas[name].fieldNames()), batch_id, cluster_by=[part])
        return s.written(name, batch_id, self.schemas[name])

    def process(self, batch: DataFrame, stream_batch: int) -> None:
        """Take one micro-batch of the stream through all tiers."""
        self._refresh(batch, stream_batch * BATCH_STEP)

    def catch_up(self) -> None:
        """Rebuild the tiers if the reference data has changed since the last batch."""
        done = self.store.refresh()
        meta = self.store.state("meta")
        if meta is None or meta.collect()[0]["fingerprint"] == self._reference():
            return
        nothing = tagged_union(*[self.spark.createDataFrame([], SCHEMAS[t]) for t in ("authorisations", "fee_lines")])
        self._refresh(nothing, done[-1] + 1)

    def _reference(self) -> str:
        # Reference data is fixed for the life of one run; a restart with changed data re-digests it.
        if self._fingerprint is None:
            self._fingerprint = _fingerprint(self.merchants) + "/" + _fingerprint(self.products)
        return self._fingerprint

    def _refresh(self, batch: DataFrame, batch_id: int) -> None:
        started = dt.datetime.now()
        s = self.store
        s.refresh()
        if batch_id in s.committed():
            return
        prior_ids = [b for b in s.committed() if b < batch_id]
        batch = batch.persist()
        data_ts = batch.select(F.greatest(F.col("a.loaded_at"), F.col("f.loaded_at")).alias("t")).agg(F.max("t")).collect()[0][0]

        reference = self._reference()
        meta = s.state("meta", before=batch_id)
        meta_row = None if meta is None else meta.collect()[0]
        full = bool(prior_ids) and meta_row is not None and meta_row["fingerprint"] != reference
        epoch = batch_id if full else (0 if meta_row is None else int(meta_row["epoch"]))
        s.write_state("meta", self.spark.createDataFrame([(epoch, reference)], "epoch BIGINT, fingerprint STRING"), batch_id)

        # 1. Raw rows not landed before (raw stores span all epochs).
        auths = files.without_copies(
            batch.filter(F.col("a").isNotNull()).select("a.*"), "auth_id", f"{s.root}/_repeated/authorisations",
        ).withColumn("auth_date", F.to_date("auth_timestamp"))
        fees = files.without_copies(
            batch.filter(F.col("f").isNotNull()).select("f.*"), "fee_line_id", f"{s.root}/_repeated/fee_lines",
        ).withColumn("load_date", F.to_date("loaded_at"))
        new_auths = self._new_rows(auths, "raw_auths", "auth_id", "auth_date", batch_id, 0)
        new_fees = self._new_rows(fees, "raw_fees", "fee_line_id", "load_date", batch_id, 0)
        all_auths = s.read("raw_auths", self.schemas["raw_auths"], before=batch_id).unionByName(new_auths)

        # 2. Tier 1. Attempts of unknown merchants or products are stored too, as fee lines refer to them.
        if full:
            raw_fees = s.read("raw_fees", self.schemas["raw_fees"], before=batch_id).unionByName(new_fees)
            to_enrich, candidates = all_auths, raw_fees.select(*T.FEE_COLUMNS)
            action = "FULL"
            if data_ts is None:
                data_ts = all_auths.select("loaded_at").unionByName(raw_fees.select("loaded_at")).agg(F.max("loaded_at")).collect()[0][0]
        else:
            pending = s.state("pending_fees", before=batch_id)
            to_enrich, candidates = new_auths, new_fees.select(*T.FEE_COLUMNS)
            if pending is not None:
                candidates = pending.select(*T.FEE_COLUMNS).unionByName(candidates)
            action = "INCREMENTAL"
        s.write("ea", T.enrich_attempts(to_enrich, self.merchants, self.products, keep_unknown=True), batch_id)
        attempts = s.written("ea", batch_id, self.schemas["ea"])
        ea_new = attempts.filter("known")
        if not full:
            attempts = s.read("ea", self.schemas["ea"], before=batch_id, since=epoch).unionByName(attempts)

        # Fee lines meet their attempts once, for both fee tables. They enrich when the line and its
        # attempt are present; lines still waiting for their attempt are kept as small pending state.
        s.write("fees_joined", T.fees_with_attempts(candidates, attempts), batch_id)
        joined = s.written("fees_joined", batch_id, self.schemas["fees_joined"])
        s.write_state("pending_fees", joined.filter(F.col("known").isNull()).select(*T.FEE_COLUMNS), batch_id)
        ef_new, ft_new = T.split_fees(joined, self.merchants)
        s.write("ef", ef_new, batch_id)
        ef_new = s.written("ef", batch_id, self.schemas["ef"])

        # 3. Tier 2.
        s.write("ft", ft_new, batch_id)

        # 4. Tier 3: merge per-key state; distinct merchants grow by pairs never seen before.
        def prev(name: str) -> DataFrame | None:
            return None if full else s.state(name, before=batch_id)

        pairs = self._new_rows(ea_new.select("auth_date", "merchant_id").distinct().withColumn(
            "pair", F.concat_ws(":", F.col("auth_date").cast("string"), F.col("merchant_id").cast("string"))),
            "day_pairs", "pair", "auth_date", batch_id, epoch)
        day_new = (
            T.attempt_day_state(ea_new)
            .join(T.fee_day_state(ef_new), "auth_date", "full")
            .join(pairs.groupBy("auth_date").agg(F.count(F.lit(1)).alias("active_merchants")), "auth_date", "left")
        )
        day_new = day_new.select("auth_date", *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c.endswith("_n") or c in
                                              ("auth_attempts", "approved_count", "declined_count", "referred_count",
                                               "chargeback_count", "active_merchants") else F.col(c)
                                              for c in _SUM_COLS + _FEE_COLS + ["active_merchants"]])
        s.write_state("day_state", _merge_sum_state(prev("day_state"), day_new, ["auth_date"],
                                                    _SUM_COLS + _FEE_COLS + ["active_merchants"]), batch_id)

        ppairs = self._new_rows(ea_new.select("payment_product_name", "payment_channel", "merchant_id").distinct().withColumn(
            "pair", F.concat_ws(":", "payment_product_name", "payment_channel", F.col("merchant_id").cast("string"))),
            "product_pairs", "pair", "payment_product_name", batch_id, epoch)
        prod_new = ea_new.groupBy("payment_product_name", "payment_channel").agg(*T.attempt_state_aggs()).join(
            ppairs.groupBy("payment_product_name", "payment_channel").agg(F.count(F.lit(1)).alias("active_merchants")),
            ["payment_product_name", "payment_channel"], "left",
        ).withColumn("active_merchants", F.coalesce(F.col("active_merchants"), F.lit(0)))
        s.write_state("product_state", _merge_sum_state(prev("product_state"), prod_new,
                                                        ["payment_product_name", "payment_channel"],
                                                        _SUM_COLS + ["active_merchants"]), batch_id)

        m_new = T.merchant_state(ea_new)
        s.write_state("merchant_state", _merge_sum_state(
            prev("merchant_state"), m_new, ["merchant_id"], _SUM_COLS,
            mins=("first_auth_date",), maxs=("last_auth_date",), anys=tuple(T.MERCHANT_ATTRS)), batch_id)

        # 5. Refresh log, then commit.
        # Rows changed per tier 3 table are the distinct keys the batch touched,
        # counted from the stored tier 1 rows rather than by recomputing the states.
        touched = ea_new.agg(
            F.count(F.lit(1)).alias("ea"),
            F.count_distinct(F.struct("payment_product_name", "payment_channel")).alias("products"),
            F.count_distinct(F.struct("merchant_id")).alias("merchants"),
        ).collect()[0]
        shown = s.version("day_state", batch_id).filter(F.col("auth_attempts") > 0)
        days = ea_new.select("auth_date").unionByName(ef_new.select("auth_date")).distinct().join(
            shown, "auth_date", "left_semi").count()
        rows = {
            "enriched_authorisations": touched["ea"],
            "enriched_fee_lines": ef_new.count(),
            "fact_transactions": s.written("ft", batch_id, self.schemas["ft"]).count(),
            "daily_metrics": days,
            "product_performance": touched["products"],
            "merchant_summary": touched["merchants"],
        }
        finished = dt.datetime.now()
        log = self.spark.createDataFrame(
            [(t, batch_id, action if rows[t] or action == "FULL" else "NO_DATA", self.trigger,
              int(rows[t]), data_ts, started, finished) for t in TIER_TABLES],
            LOG_SCHEMA,
        )
        s.write("log", log, batch_id)
        batch.unpersist()
        s.commit(batch_id)


def run_tiers(spark: SparkSession, pipeline: TierPipeline, auth_stream: DataFrame, fee_stream: DataFrame,
              checkpoint: str) -> TierPipeline:
    """Drain both streams through the pipeline (available-now trigger) and return it."""
    pipeline.catch_up()
    q = (
        tagged_union(auth_stream, fee_stream)
        .writeStream.foreachBatch(pipeline.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return pipeline
