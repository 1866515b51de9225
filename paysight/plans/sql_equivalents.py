"""Plain-SQL statements of what the payments models compute.

Each constant restates one job's result in standard SQL over the raw tables
(registered as views under their own names). The test suite runs them in an
embedded SQL engine and compares the rows with the Spark jobs, so each job has
an independent second statement of its result. They are specifications, not
the implementation: the jobs build their plans with the DataFrame API.
"""

ATTEMPTS_ONCE = "(SELECT DISTINCT * FROM authorisations)"
FEES_ONCE = "(SELECT DISTINCT * FROM fee_lines)"

VOLUME_BY_REGION = f"""
SELECT m.acquiring_region,
       count(*) AS transaction_count,
       sum(a.auth_amount) AS processed_volume_eur
FROM {ATTEMPTS_ONCE} a JOIN merchants m ON m.merchant_id = a.merchant_id
WHERE a.auth_result = 'Approved'
GROUP BY m.acquiring_region
ORDER BY processed_volume_eur DESC NULLS LAST, acquiring_region
"""

VOLUME_BY_SEGMENT = f"""
SELECT m.merchant_segment,
       count_if(a.auth_result = 'Approved') AS transaction_count,
       sum(CASE WHEN a.auth_result = 'Approved' THEN a.auth_amount END) AS processed_volume_eur,
       sum(CASE WHEN a.auth_result = 'Approved' THEN a.auth_amount END)
         / nullif(count_if(a.auth_result = 'Approved'), 0) AS average_ticket_eur
FROM {ATTEMPTS_ONCE} a LEFT JOIN merchants m ON m.merchant_id = a.merchant_id
GROUP BY m.merchant_segment
ORDER BY processed_volume_eur DESC NULLS LAST
"""

CATEGORY_BY_REGION = f"""
SELECT m.acquiring_region, m.mcc_description,
       count(*) AS approved_transactions,
       count(DISTINCT a.merchant_id) AS active_merchants,
       round(sum(a.auth_amount), 2) AS approved_volume_eur,
       round(sum(a.auth_amount) / count(a.auth_amount), 2) AS average_ticket_eur
FROM {ATTEMPTS_ONCE} a JOIN merchants m ON m.merchant_id = a.merchant_id
WHERE a.auth_result = 'Approved'
GROUP BY 1, 2
"""

TOP_CATEGORIES_PER_REGION = f"""
SELECT acquiring_region, rank, mcc_description, approved_volume_eur, average_ticket_eur FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY acquiring_region
                ORDER BY approved_volume_eur DESC NULLS LAST, mcc_description) AS INTEGER) AS rank
  FROM ({CATEGORY_BY_REGION}) c
) WHERE rank <= 3
"""

_MCC = ["5812", "5814", "5411", "7230", "8999", "5999", "5813", "5541", "5912", "7997"]
REGION_CATEGORY_PIVOT = (
    "SELECT m.acquiring_region, "
    + ", ".join(f"sum(CASE WHEN m.mcc = '{c}' THEN a.auth_amount END) AS v_{c}" for c in _MCC)
    + f" FROM {ATTEMPTS_ONCE} a JOIN merchants m ON m.merchant_id = a.merchant_id"
    " WHERE a.auth_result = 'Approved' GROUP BY m.acquiring_region"
)

MERCHANT_PEER_COUNTS = """
SELECT count(*) AS joined_rows, count(DISTINCT a.auth_id) AS distinct_attempts
FROM authorisations a
JOIN merchants m ON m.merchant_id = a.merchant_id
JOIN merchants m2 ON m2.acquiring_region = m.acquiring_region AND m2.mcc_description = m.mcc_description
"""

FEE_BREAKDOWN = f"""
SELECT fee_type, fee_category, count(*) AS fee_lines,
       count_if(fee_amount_eur IS NULL) AS null_amounts,
       sum(fee_amount_eur) AS total_fees_eur,
       sum(CASE WHEN fee_category = 'Acquirer Revenue' THEN fee_amount_eur END) AS revenue_eur
FROM {FEES_ONCE} f
GROUP BY 1, 2
ORDER BY fee_lines DESC, fee_type NULLS LAST
"""

PRODUCT_MIX = f"""
SELECT p.product_name, p.channel, count(*) AS attempts,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS share_pct
FROM {ATTEMPTS_ONCE} a JOIN payment_products p ON p.product_id = a.payment_product_id
GROUP BY 1, 2
ORDER BY attempts DESC
"""

CHARGEBACK_RATE_BY_SEGMENT_MONTH = f"""
SELECT m.merchant_segment, CAST(date_trunc('month', a.auth_timestamp) AS DATE) AS auth_month,
       count_if(a.auth_result = 'Approved') AS approved_count,
       count_if(a.chargeback_flag) AS chargeback_count,
       100.0 * count_if(a.chargeback_flag) / nullif(count_if(a.auth_result = 'Approved'), 0) AS chargeback_rate_pct
FROM {ATTEMPTS_ONCE} a JOIN merchants m ON m.merchant_id = a.merchant_id
GROUP BY 1, 2
"""

WORST_APPROVAL_MONTH = f"""
WITH mth AS (
  SELECT CAST(date_trunc('month', auth_timestamp) AS DATE) AS auth_month,
         count(*) AS attempts, count_if(auth_result = 'Approved') AS approved
  FROM {ATTEMPTS_ONCE} a GROUP BY 1
), scored AS (
  SELECT auth_month, 100.0 * approved / attempts AS approval_rate_pct,
         100.0 * (sum(approved) OVER () - approved) / nullif(sum(attempts) OVER () - attempts, 0) AS other_rate_pct
  FROM mth
)
SELECT auth_month, approval_rate_pct, other_rate_pct, approval_rate_pct - other_rate_pct AS gap_points
FROM scored ORDER BY approval_rate_pct, auth_month LIMIT 1
"""

DECLINE_MIX_SHIFT = f"""
WITH r AS (
  SELECT decline_reason,
         count_if(CAST(date_trunc('month', auth_timestamp) AS DATE) = DATE '2025-08-01') AS n_in,
         count_if(CAST(date_trunc('month', auth_timestamp) AS DATE) <> DATE '2025-08-01') AS n_out
  FROM {ATTEMPTS_ONCE} a WHERE decline_reason IS NOT NULL GROUP BY 1
)
SELECT decline_reason,
       coalesce(100.0 * n_in / nullif(sum(n_in) OVER (), 0), 0) AS period_share_pct,
       coalesce(100.0 * n_out / nullif(sum(n_out) OVER (), 0), 0) AS other_share_pct,
       coalesce(100.0 * n_in / nullif(sum(n_in) OVER (), 0), 0)
         - coalesce(100.0 * n_out / nullif(sum(n_out) OVER (), 0), 0) AS change_points
FROM r ORDER BY change_points DESC
"""

WEEKLY_DRIFT = f"""
WITH a AS (
  SELECT *, CAST(date_trunc('week', auth_timestamp) AS DATE) AS week_start FROM {ATTEMPTS_ONCE} x
), wk AS (
  SELECT week_start,
         sum(CASE WHEN auth_result = 'Approved' THEN auth_amount END) AS processed_volume_eur,
         100.0 * count_if(auth_result = 'Approved') / count(*) AS approval_rate_pct,
         count(decline_reason) AS reasoned
  FROM a GROUP BY 1
), rev AS (
  SELECT a.week_start, sum(f.fee_amount_eur) AS net_revenue_eur
  FROM {FEES_ONCE} f JOIN a ON a.auth_id = f.auth_id
  WHERE f.fee_category = 'Acquirer Revenue' GROUP BY 1
), reasons AS (SELECT DISTINCT decline_reason FROM a WHERE decline_reason IS NOT NULL),
rc AS (SELECT week_start, decline_reason, count(*) AS n FROM a WHERE decline_reason IS NOT NULL GROUP BY 1, 2),
grid AS (
  SELECT wk.week_start, r.decline_reason, wk.processed_volume_eur, wk.approval_rate_pct, rev.net_revenue_eur,
         coalesce(100.0 * coalesce(rc.n, 0) / nullif(wk.reasoned, 0), 0) AS share_pct
  FROM wk CROSS JOIN reasons r
  LEFT JOIN rev ON rev.week_start = wk.week_start
  LEFT JOIN rc ON rc.week_start = wk.week_start AND rc.decline_reason = r.decline_reason
), based AS (
  SELECT *,
    CASE WHEN count(*) OVER (PARTITION BY decline_reason ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) >= 4
         THEN avg(share_pct) OVER (PARTITION BY decline_reason ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) END AS baseline_pct
  FROM grid
)
SELECT week_start, decline_reason, processed_volume_eur, approval_rate_pct, net_revenue_eur, share_pct, baseline_pct,
       coalesce(abs(share_pct - baseline_pct) > 5, false) AS flagged
FROM based
"""

SEGMENT_CONCENTRATION = f"""
WITH base AS (SELECT merchant_segment, count(*) AS merchants FROM merchants GROUP BY 1),
vol AS (
  SELECT m.merchant_segment, sum(a.auth_amount) AS v
  FROM {ATTEMPTS_ONCE} a JOIN merchants m ON m.merchant_id = a.merchant_id
  WHERE a.auth_result = 'Approved' GROUP BY 1
)
SELECT b.merchant_segment, b.merchants,
       100.0 * b.merchants / sum(b.merchants) OVER () AS merchant_share_pct,
       coalesce(v.v, 0) AS processed_volume_eur,
       100.0 * coalesce(v.v, 0) / sum(coalesce(v.v, 0)) OVER () AS volume_share_pct,
       coalesce(v.v, 0) / b.merchants AS volume_per_merchant
FROM base b LEFT JOIN vol v ON v.merchant_segment IS NOT DISTINCT FROM b.merchant_segment
"""

MERCHANT_MIX = """
WITH pairs AS (
  SELECT 'merchant_segment' AS dimension, merchant_segment AS value FROM merchants
  UNION ALL SELECT 'country_code', country_code FROM merchants
  UNION ALL SELECT 'mcc', mcc FROM merchants
  UNION ALL SELECT 'risk_tier', risk_tier FROM merchants
)
SELECT dimension, value, count(*) AS merchants,
       round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY dimension), 2) AS share_pct
FROM pairs GROUP BY 1, 2
"""

STG_AUTHORISATIONS = f"""
SELECT auth_id, merchant_id, payment_product_id, auth_timestamp, CAST(auth_timestamp AS DATE) AS auth_date,
       CAST(month(auth_timestamp) AS INTEGER) AS auth_month, auth_amount, auth_result, decline_reason, entry_mode,
       card_scheme, chargeback_flag, chargeback_reason,
       CASE WHEN auth_result = 'Approved' THEN 1 ELSE 0 END AS is_approved,
       CASE WHEN auth_result = 'Approved' THEN auth_amount ELSE 0 END AS approved_amount
FROM {ATTEMPTS_ONCE} a
"""

STG_FEE_LINES = f"""
SELECT fee_line_id, auth_id, merchant_id, fee_type, fee_category, fee_amount_eur, fee_basis_points,
       calculated_on_amount,
       CASE WHEN fee_category = 'Pass-through' THEN 0 ELSE fee_amount_eur END AS acquirer_revenue_amount
FROM {FEES_ONCE} f
"""

STG_MERCHANTS = """
SELECT merchant_id, dba_name AS merchant_name, mcc, mcc_description, merchant_segment, risk_tier, country_code,
       acquiring_region, onboarded_date, terminal_count,
       CAST(12 * (2025 - year(onboarded_date)) + 9 - month(onboarded_date) AS INTEGER) AS tenure_months
FROM merchants
"""

ENRICHED_AUTHORISATIONS = f"""
SELECT a.auth_id, a.auth_timestamp, CAST(a.auth_timestamp AS DATE) AS auth_date,
       CAST(date_trunc('month', a.auth_timestamp) AS DATE) AS auth_month, a.merchant_id,
       m.dba_name AS merchant_name, m.merchant_segment, m.acquiring_region, m.country_code, m.mcc,
       m.mcc_description, m.risk_tier, a.payment_product_id, p.product_name AS payment_product_name,
       p.channel AS payment_channel, a.auth_amount, a.auth_result, a.decline_reason, a.entry_mode, a.card_scheme,
       a.chargeback_flag, a.chargeback_reason
FROM {ATTEMPTS_ONCE} a
JOIN merchants m ON m.merchant_id = a.merchant_id
JOIN payment_products p ON p.product_id = a.payment_product_id
"""

ENRICHED_FEE_LINES = f"""
SELECT f.fee_line_id, f.auth_id, f.merchant_id, f.fee_type, f.fee_category, f.fee_amount_eur, f.fee_basis_points,
       f.calculated_on_amount, CAST(a.auth_timestamp AS DATE) AS auth_date,
       CAST(date_trunc('month', a.auth_timestamp) AS DATE) AS auth_month, a.entry_mode, a.card_scheme,
       a.payment_product_id, m.merchant_segment, m.acquiring_region, m.mcc
FROM {FEES_ONCE} f
JOIN {ATTEMPTS_ONCE} a ON a.auth_id = f.auth_id
JOIN merchants m ON m.merchant_id = f.merchant_id
"""

FACT_TRANSACTIONS = f"""
SELECT f.fee_line_id, f.auth_id, f.auth_date, f.merchant_id, a.merchant_segment, a.acquiring_region,
       a.payment_product_name, a.payment_channel, a.auth_result, a.auth_amount, f.fee_type, f.fee_category,
       f.fee_amount_eur
FROM ({ENRICHED_FEE_LINES}) f JOIN ({ENRICHED_AUTHORISATIONS}) a ON a.auth_id = f.auth_id
"""

AUTH_LOOKUP = f"""
SELECT auth_id, auth_timestamp, auth_date, merchant_id, merchant_name, merchant_segment, acquiring_region,
       mcc_description, payment_product_name, payment_channel, auth_amount, auth_result, decline_reason,
       entry_mode, card_scheme, chargeback_flag
FROM ({ENRICHED_AUTHORISATIONS}) ea
"""

FEE_ECONOMICS = f"""
SELECT f.merchant_id, CAST(date_trunc('month', a.auth_date) AS DATE) AS auth_month,
       coalesce(f.fee_type, 'Unclassified') AS fee_type, f.fee_category,
       count(*) AS fee_line_count, sum(f.fee_amount_eur) AS total_fees_eur,
       sum(f.acquirer_revenue_amount) AS net_fee_revenue_eur,
       sum(f.calculated_on_amount) AS fee_basis_volume_eur,
       CASE WHEN sum(f.calculated_on_amount) = 0 THEN 0
            ELSE 10000.0 * sum(f.fee_amount_eur) / sum(f.calculated_on_amount) END AS effective_rate_bps
FROM ({STG_FEE_LINES}) f JOIN ({STG_AUTHORISATIONS}) a ON a.auth_id = f.auth_id
GROUP BY 1, 2, 3, 4
"""

VOLUME_BY_REGION_FOR_ROLE = f"""
SELECT m.acquiring_region, count(*) AS transaction_count, sum(a.auth_amount) AS processed_volume_eur
FROM {ATTEMPTS_ONCE} a JOIN merchants m ON m.merchant_id = a.merchant_id
WHERE a.auth_result = 'Approved' AND m.acquiring_region = 'Southern Europe'
GROUP BY 1
"""

NET_REVENUE_BY_MONTH = f"""
SELECT CAST(date_trunc('month', a.auth_timestamp) AS DATE) AS auth_month,
       sum(CASE WHEN f.fee_category = 'Acquirer Revenue' THEN f.fee_amount_eur END) AS net_fee_revenue_eur
FROM {FEES_ONCE} f LEFT JOIN {ATTEMPTS_ONCE} a ON a.auth_id = f.auth_id
GROUP BY 1 ORDER BY 1
"""

APPROVAL_RATE_BY_MONTH = f"""
SELECT CAST(date_trunc('month', auth_timestamp) AS DATE) AS auth_month, count(*) AS auth_attempt_count,
       count_if(auth_result = 'Approved') AS transaction_count,
       100.0 * count_if(auth_result = 'Approved') / count(*) AS approval_rate_pct
FROM {ATTEMPTS_ONCE} a GROUP BY 1 ORDER BY 1
"""

DECLINE_REASONS_BY_MONTH = f"""
SELECT CAST(date_trunc('month', auth_timestamp) AS DATE) AS auth_month, decline_reason, count(*) AS auth_attempt_count
FROM {ATTEMPTS_ONCE} a WHERE decline_reason IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2
"""

VOLUME_APPROVAL_GRID = f"""
SELECT CAST(date_trunc('month', a.auth_timestamp) AS DATE) AS auth_month, m.acquiring_region,
       count(*) AS auth_attempt_count, count_if(a.auth_result = 'Approved') AS transaction_count,
       sum(CASE WHEN a.auth_result = 'Approved' THEN a.auth_amount END) AS processed_volume_eur,
       100.0 * count_if(a.auth_result = 'Approved') / count(*) AS approval_rate_pct
FROM {ATTEMPTS_ONCE} a LEFT JOIN merchants m ON m.merchant_id = a.merchant_id
GROUP BY 1, 2
"""

VOLUME_AND_FEES_BY_MONTH = f"""
WITH v AS (
  SELECT CAST(date_trunc('month', auth_timestamp) AS DATE) AS auth_month,
         sum(CASE WHEN auth_result = 'Approved' THEN auth_amount END) AS processed_volume_eur
  FROM {ATTEMPTS_ONCE} a GROUP BY 1
), f AS (
  SELECT CAST(date_trunc('month', a.auth_timestamp) AS DATE) AS auth_month,
         sum(f.fee_amount_eur) AS total_fees_eur,
         sum(CASE WHEN f.fee_category = 'Acquirer Revenue' THEN f.fee_amount_eur END) AS net_fee_revenue_eur
  FROM {FEES_ONCE} f LEFT JOIN {ATTEMPTS_ONCE} a ON a.auth_id = f.auth_id GROUP BY 1
)
SELECT coalesce(v.auth_month, f.auth_month) AS auth_month, v.processed_volume_eur, f.total_fees_eur, f.net_fee_revenue_eur
FROM v FULL JOIN f ON v.auth_month IS NOT DISTINCT FROM f.auth_month
"""

METRIC_QUERY = f"""
WITH a AS (
  SELECT CAST(date_trunc('month', a.auth_timestamp) AS DATE) AS auth_month, m.acquiring_region,
         sum(CASE WHEN a.auth_result = 'Approved' THEN a.auth_amount END) AS processed_volume,
         100.0 * count_if(a.auth_result = 'Approved') / count(a.auth_id) AS approval_rate,
         count_if(a.auth_result = 'Approved') AS transaction_count
  FROM {ATTEMPTS_ONCE} a LEFT JOIN merchants m ON m.merchant_id = a.merchant_id GROUP BY 1, 2
), f AS (
  SELECT CAST(date_trunc('month', x.auth_timestamp) AS DATE) AS auth_month, m.acquiring_region,
         sum(CASE WHEN f.fee_category = 'Acquirer Revenue' THEN f.fee_amount_eur END) AS net_fee_revenue
  FROM {FEES_ONCE} f LEFT JOIN {ATTEMPTS_ONCE} x ON x.auth_id = f.auth_id
  LEFT JOIN merchants m ON m.merchant_id = x.merchant_id GROUP BY 1, 2
)
SELECT coalesce(a.auth_month, f.auth_month) AS auth_month, coalesce(a.acquiring_region, f.acquiring_region) AS acquiring_region,
       a.processed_volume, a.approval_rate, a.transaction_count, f.net_fee_revenue
FROM a FULL JOIN f ON a.auth_month IS NOT DISTINCT FROM f.auth_month
                  AND a.acquiring_region IS NOT DISTINCT FROM f.acquiring_region
"""

# Integer arithmetic in units of 0.0001 euro, so the half-up rounding is exact.
FEE_LINE_AUDIT = """
WITH f AS (
  SELECT fee_type, fee_category, fee_amount_eur,
         fee_basis_points IS NOT NULL AND calculated_on_amount IS NOT NULL AND fee_amount_eur IS NOT NULL AS rated,
         CAST(round(calculated_on_amount * 100) AS BIGINT) * fee_basis_points AS x,
         CAST(round(fee_amount_eur * 10000) AS BIGINT) AS recorded
  FROM fee_lines
), e AS (
  SELECT *, CASE WHEN x >= 0 THEN (x + 50) // 100 ELSE -((-x + 50) // 100) END AS expected FROM f
)
SELECT fee_type, fee_category,
       count(*) AS fee_lines,
       count_if(rated) AS rated_lines,
       count_if(rated AND recorded <> expected) AS mismatched_lines,
       count_if(fee_amount_eur IS NULL) AS null_fee_amounts,
       coalesce(sum(CASE WHEN rated AND recorded <> expected THEN abs(recorded - expected) END), 0) / 10000.0
         AS abs_difference_eur
FROM e
GROUP BY fee_type, fee_category
"""

DAILY_APPROVAL_ANOMALIES = f"""
WITH d AS (
  SELECT CAST(auth_timestamp AS DATE) AS auth_date,
         count(*) AS auth_attempts,
         count_if(auth_result = 'Approved') AS approved_count,
         100.0 * count_if(auth_result = 'Approved') / count(*) AS approval_rate_pct
  FROM (SELECT DISTINCT auth_id, auth_timestamp, auth_result FROM authorisations)
  GROUP BY 1
), w AS (
  SELECT *,
         avg(approval_rate_pct) OVER t AS trailing_mean_pct,
         stddev_samp(approval_rate_pct) OVER t AS trailing_stddev_pct
  FROM d
  WINDOW t AS (ORDER BY date_diff('day', DATE '1970-01-01', auth_date) RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT auth_date, auth_attempts, approved_count, approval_rate_pct, trailing_mean_pct, trailing_stddev_pct,
       (approval_rate_pct - trailing_mean_pct) / nullif(trailing_stddev_pct, 0) AS z_score,
       coalesce((approval_rate_pct - trailing_mean_pct) / nullif(trailing_stddev_pct, 0) < -3, false) AS is_anomaly
FROM w
ORDER BY auth_date
"""

MERCHANT_APPROVAL_DROP = """
WITH a AS (SELECT DISTINCT auth_id, merchant_id, auth_timestamp, auth_result FROM authorisations),
per AS (
  SELECT merchant_id,
         count_if(date_trunc('month', auth_timestamp) = DATE '2025-08-01') AS month_attempts,
         count_if(date_trunc('month', auth_timestamp) = DATE '2025-08-01' AND auth_result = 'Approved') AS month_approved,
         count_if(date_trunc('month', auth_timestamp) <> DATE '2025-08-01') AS other_attempts,
         count_if(date_trunc('month', auth_timestamp) <> DATE '2025-08-01' AND auth_result = 'Approved') AS other_approved
  FROM a GROUP BY merchant_id
), s AS (
  SELECT merchant_id, month_attempts, other_attempts,
         100.0 * month_approved / month_attempts AS month_rate_pct,
         100.0 * other_approved / other_attempts AS other_rate_pct
  FROM per WHERE month_attempts >= 20 AND other_attempts >= 20
)
SELECT s.merchant_id, m.dba_name, m.merchant_segment, m.acquiring_region, m.mcc_description,
       month_attempts, month_rate_pct, other_attempts, other_rate_pct, other_rate_pct - month_rate_pct AS drop_points
FROM s LEFT JOIN merchants m ON m.merchant_id = s.merchant_id
ORDER BY drop_points DESC, s.merchant_id
LIMIT 20
"""

_DIP_ATTRIBUTES = ("merchant_segment", "acquiring_region", "country_code", "mcc", "risk_tier", "entry_mode", "card_scheme",
                   "payment_product_id")
_DIP_ROWS = " UNION ALL ".join(
    f"SELECT '{a}' AS dimension, CAST({a} AS VARCHAR) AS value, inside, ok FROM attempts" for a in _DIP_ATTRIBUTES)
APPROVAL_DIP_DRIVERS = f"""
WITH attempts AS (
  SELECT a.*, m.merchant_segment, m.acquiring_region, m.country_code, m.mcc, m.risk_tier,
         date_trunc('month', a.auth_timestamp) = DATE '2025-08-01' AS inside, a.auth_result = 'Approved' AS ok
  FROM {ATTEMPTS_ONCE} a LEFT JOIN merchants m ON m.merchant_id = a.merchant_id
), total AS (
  SELECT count(*) FILTER (inside) AS m, count(*) FILTER (NOT inside) AS o,
         100.0 * count(*) FILTER (ok AND NOT inside) / count(*) FILTER (NOT inside) AS rate
  FROM attempts
), by_value AS (
  SELECT dimension, value, count(*) FILTER (inside) AS m, count(*) FILTER (NOT inside) AS o,
         100.0 * count(*) FILTER (ok AND inside) / nullif(count(*) FILTER (inside), 0) AS r,
         100.0 * count(*) FILTER (ok AND NOT inside) / nullif(count(*) FILTER (NOT inside), 0) AS q
  FROM ({_DIP_ROWS}) GROUP BY 1, 2
)
SELECT dimension, value, v.m AS month_attempts, v.o AS other_attempts, r AS month_rate_pct, q AS other_rate_pct,
       coalesce(v.m / t.m * (r - coalesce(q, t.rate)), 0) AS rate_effect_points,
       (v.m / t.m - v.o / t.o) * (coalesce(q, t.rate) - t.rate) AS mix_effect_points
FROM by_value v, total t
"""

RESTATED_DAYS = f"""
WITH attempts AS (
  SELECT *, CAST(auth_timestamp AS DATE) AS day, CAST(auth_timestamp AS DATE) + INTERVAL 30 HOUR AS published FROM {ATTEMPTS_ONCE}
), landed AS (
  SELECT day, published, loaded_at, 1 AS attempt, CASE WHEN auth_result = 'Approved' THEN auth_amount END AS volume, NULL AS fee
  FROM attempts
  UNION ALL
  SELECT day, published, greatest(f.loaded_at, a.loaded_at), 0, NULL,
         CASE WHEN fee_category = 'Acquirer Revenue' THEN fee_amount_eur END
  FROM fee_lines f JOIN attempts a ON a.auth_id = f.auth_id
)
SELECT day AS auth_date,
       coalesce(sum(attempt) FILTER (loaded_at <= published), 0) AS published_attempts, sum(attempt) AS final_attempts,
       coalesce(sum(volume) FILTER (loaded_at <= published), 0) AS published_volume_eur, coalesce(sum(volume), 0) AS final_volume_eur,
       coalesce(sum(fee) FILTER (loaded_at <= published), 0) AS published_net_fees_eur, coalesce(sum(fee), 0) AS final_net_fees_eur,
       max(loaded_at) AS settled_at
FROM landed GROUP BY day
"""

_EXTRACTED = {"merchants": "contact_email", "authorisations": None, "fee_lines": None, "merchant_feedback": "contact_email",
              "support_cases": None}
REGIONAL_EXTRACTS = " UNION ALL ".join(
    f"SELECT r.acquiring_region, '{t}' AS table_name, count(x.merchant_id) AS row_count, "
    + (f"count(*) FILTER (regexp_matches(x.{email}, '^[^@]') AND NOT starts_with(x.{email}, '****@') AND x.{email} <> '****')"
       if email else "NULL") + " AS masked_emails "
    f"FROM (SELECT DISTINCT acquiring_region FROM merchants) r JOIN merchants m ON m.acquiring_region = r.acquiring_region "
    f"LEFT JOIN {t} x ON x.merchant_id = m.merchant_id GROUP BY 1 UNION ALL "
    f"SELECT NULL, '{t}', count(*), NULL FROM {t} x WHERE NOT EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id = x.merchant_id)"
    for t, email in _EXTRACTED.items())
