"""Plain-SQL statements of what the operator-backed jobs compute.

As with the payments models, each constant restates one job's result over the
raw tables (views under their own names) for the test suite to compare with
the Spark job. They use standard SQL plus common JSON and regular-expression
functions, and default parameters of the jobs.
"""

from paysight.sources.tables import SOURCE_TABLES, schema_columns

ATTEMPTS_ONCE = "(SELECT DISTINCT * FROM authorisations)"
FEEDBACK_ONCE = "(SELECT DISTINCT * FROM merchant_feedback)"

TABLE_INVENTORY = (
    " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLES)
    + " ORDER BY row_count DESC, table_name"
)

NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count_if({c} IS NULL) AS null_count FROM {t}"
    for t in SOURCE_TABLES for c in schema_columns(t)
)

_MONITORED = {("authorisations", "auth_amount"), ("fee_lines", "fee_amount_eur"), ("fee_lines", "fee_category")}
MONITOR_COVERAGE_GAPS = (
    "SELECT table_name, column_name, null_count FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count_if({c} IS NULL) AS null_count FROM {t}"
        for t in ("authorisations", "fee_lines", "merchants") for c in schema_columns(t) if (t, c) not in _MONITORED
    )
    + ") WHERE null_count > 0 ORDER BY null_count DESC, table_name, column_name"
)

NULL_MONITOR = """
SELECT 'authorisations' AS table_name, 'auth_amount' AS column_name, 'NULL_COUNT' AS metric_name,
       count_if(auth_amount IS NULL) AS value, TIMESTAMP '2025-10-01 00:00:00' AS measured_at FROM authorisations
UNION ALL SELECT 'fee_lines', 'fee_amount_eur', 'NULL_COUNT', count_if(fee_amount_eur IS NULL), TIMESTAMP '2025-10-01 00:00:00' FROM fee_lines
UNION ALL SELECT 'fee_lines', 'fee_category', 'NULL_COUNT', count_if(fee_category IS NULL), TIMESTAMP '2025-10-01 00:00:00' FROM fee_lines
"""

COLUMN_PROFILE = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'DUPLICATE_COUNT' AS metric_name, count({c}) - count(DISTINCT {c}) AS value FROM {t}"
        f" UNION ALL SELECT '{t}', '{c}', 'UNIQUE_COUNT', count(DISTINCT {c}) FROM {t}"
        for t, c in (("authorisations", "auth_id"), ("fee_lines", "fee_line_id"), ("merchant_changes", "change_id"),
                     ("terminal_reports", "report_id"))
    ]
    + [
        f"SELECT '{t}', '{c}', 'FRESHNESS', CAST(date_diff('second', max({c}), TIMESTAMP '2025-10-01 00:00:00') AS BIGINT) FROM {t}"
        for t, c in (("authorisations", "loaded_at"), ("fee_lines", "loaded_at"), ("terminal_reports", "received_at"))
    ]
)

FANOUT_AUDIT = f"""
WITH a AS (SELECT * FROM {ATTEMPTS_ONCE} x WHERE auth_result = 'Approved'),
f AS (SELECT DISTINCT fee_line_id, auth_id FROM fee_lines)
SELECT (SELECT sum(auth_amount) FROM a) AS true_volume_eur,
       (SELECT sum(a.auth_amount) FROM a JOIN f ON f.auth_id = a.auth_id) AS joined_volume_eur,
       (SELECT sum(a.auth_amount) FROM a JOIN f ON f.auth_id = a.auth_id) / (SELECT sum(auth_amount) FROM a) AS inflation_factor
"""

TRACE_NULL_GROUPS = """
WITH s AS (
  SELECT a.merchant_id, CAST(date_trunc('month', a.auth_timestamp) AS DATE) AS auth_month, a.auth_id, a.auth_result,
         a.auth_amount, CASE WHEN a.auth_result = 'Approved' THEN a.auth_amount ELSE 0 END AS approved_amount
  FROM authorisations a JOIN merchants m ON m.merchant_id = a.merchant_id
), broken AS (SELECT merchant_id, auth_month FROM s GROUP BY 1, 2 HAVING count(approved_amount) = 0)
SELECT s.merchant_id, s.auth_month, s.auth_id, s.auth_result, s.auth_amount
FROM s JOIN broken b ON b.merchant_id = s.merchant_id AND b.auth_month = s.auth_month
"""

REPAIR_NULL_AMOUNTS = f"""
WITH a AS (SELECT * FROM {ATTEMPTS_ONCE} x WHERE auth_result = 'Approved'),
s AS (SELECT count(*) AS n, count_if(auth_amount IS NULL) AS nulls, sum(auth_amount) AS vol,
             sum(coalesce(auth_amount, 0)) AS vol0 FROM a)
SELECT 'zero_fill' AS strategy, nulls AS null_rows, n AS approved_count, vol0 AS processed_volume_eur,
       vol0 / nullif(n, 0) AS average_ticket_eur, 0 AS unknown_rows FROM s
UNION ALL SELECT 'exclude', nulls, n - nulls, vol, vol / nullif(n - nulls, 0), 0 FROM s
UNION ALL SELECT 'unknown_bucket', nulls, n, vol, vol / nullif(n, 0), nulls FROM s
"""

REGIONAL_ROW_FILTER = "SELECT * FROM merchants WHERE acquiring_region = 'Southern Europe'"

MASKED_FEEDBACK = """
SELECT feedback_id, merchant_id, feedback_date, rating, feedback_theme, feedback_text,
       regexp_replace(contact_email, '^[^@]+', '****') AS contact_email
FROM merchant_feedback
"""

VISIBILITY_REPORT = """
SELECT 'ACCOUNTADMIN' AS role, count(*) AS visible_merchants, count(DISTINCT acquiring_region) AS visible_regions,
       false AS email_masked FROM merchants
UNION ALL SELECT 'SYSADMIN', count(*), count(DISTINCT acquiring_region), false FROM merchants
UNION ALL SELECT 'SOUTHERN_EUROPE_MANAGER', count(*), count(DISTINCT acquiring_region), true
  FROM merchants WHERE acquiring_region = 'Southern Europe'
UNION ALL SELECT 'ANALYST', 0, 0, true
"""

_REPORTS = """
WITH parsed AS (
  SELECT report_id, received_at, payload, CAST(payload AS JSON) AS doc
  FROM terminal_reports WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
), kept AS (
  SELECT * FROM parsed WHERE report_id IN (SELECT min(report_id) FROM parsed GROUP BY payload)
)
"""

LOAD_TERMINAL_REPORTS = _REPORTS + """
SELECT report_id, received_at, doc->>'$.terminal_id' AS terminal_id,
       CAST(doc->>'$.merchant_id' AS BIGINT) AS merchant_id,
       CAST(doc->>'$.reported_at' AS TIMESTAMP) AS reported_at,
       doc->>'$.device.model' AS model, doc->>'$.device.firmware_version' AS firmware_version,
       doc->>'$.device.connectivity' AS connectivity,
       CAST(doc->>'$.device.battery_percent' AS INTEGER) AS battery_percent,
       CAST(coalesce(json_array_length(doc, '$.events'), 0) AS INTEGER) AS event_count
FROM kept
"""

FLATTEN_TERMINAL_EVENTS = _REPORTS + """
, ev AS (
  SELECT k.report_id, k.doc, CAST(e.key AS INTEGER) AS event_index, e.value AS e
  FROM kept k, json_each(k.doc, '$.events') e
)
SELECT report_id, event_index, doc->>'$.terminal_id' AS terminal_id, CAST(doc->>'$.merchant_id' AS BIGINT) AS merchant_id,
       CAST(doc->>'$.reported_at' AS TIMESTAMP) AS reported_at, doc->>'$.device.model' AS model,
       doc->>'$.device.firmware_version' AS firmware_version,
       e->>'$.type' AS event_type, e->>'$.severity' AS severity, CAST(e->>'$.latency_ms' AS INTEGER) AS latency_ms
FROM ev
"""

TERMINAL_EVENT_SUMMARY = f"""
SELECT event_type, severity, count(*) AS events, round(sum(latency_ms) / count(latency_ms), 1) AS avg_latency_ms
FROM ({FLATTEN_TERMINAL_EVENTS}) x GROUP BY 1, 2 ORDER BY events DESC
"""

FIRMWARE_ERROR_RATE = f"""
SELECT firmware_version, count(*) AS events, count_if(severity = 'error') AS error_events,
       100.0 * count_if(severity = 'error') / count(*) AS error_rate_pct
FROM ({FLATTEN_TERMINAL_EVENTS}) x GROUP BY 1 HAVING count(*) >= 50
ORDER BY error_rate_pct DESC, firmware_version
"""

LATEST_TERMINAL_REPORTS = f"""
SELECT report_id, terminal_id, merchant_id, reported_at, model, firmware_version, event_count FROM (
  SELECT * FROM ({LOAD_TERMINAL_REPORTS}) r WHERE reported_at IS NOT NULL
  ORDER BY reported_at DESC, report_id DESC LIMIT 10
) ORDER BY reported_at, report_id
"""

REPORT_FILE_INVENTORY = r"""
SELECT file_name, count(*) AS reports, CAST(sum(octet_length(encode(payload))) AS BIGINT) AS payload_bytes,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM terminal_reports WHERE regexp_matches(file_name, '\.json$')
GROUP BY 1 ORDER BY payload_bytes DESC, file_name
"""

FEEDBACK_CSV_ROUND_TRIP = """
SELECT feedback_id, merchant_id, feedback_date, rating, feedback_theme, nullif(feedback_text, '') AS feedback_text,
       nullif(contact_email, '') AS contact_email
FROM merchant_feedback
"""

STRATIFIED_FEEDBACK_SAMPLE = f"""
SELECT feedback_theme, rank, feedback_id, merchant_id, rating, feedback_text FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY feedback_theme ORDER BY feedback_id) AS INTEGER) AS rank
  FROM {FEEDBACK_ONCE} f
) WHERE rank <= 6
"""

_QUOTAS = ("('settlement_delay', 180), ('terminal_reliability', 200), ('fees_transparency', 180), ('onboarding', 150), "
           "('support_responsiveness', 150), ('reporting', 120), ('general_positive', 220)")

FEEDBACK_QUOTA_TRIM = f"""
WITH q(theme, quota) AS (VALUES {_QUOTAS})
SELECT feedback_id, merchant_id, feedback_date, rating, feedback_theme, feedback_text, contact_email FROM (
  SELECT f.*, q.quota, row_number() OVER (PARTITION BY f.feedback_theme ORDER BY f.feedback_id) AS pos
  FROM {FEEDBACK_ONCE} f JOIN q ON q.theme = f.feedback_theme
) WHERE pos <= quota
"""

RENUMBER_CASES = """
SELECT case_id, opened_date,
       'CS-' || CASE WHEN length(CAST(n AS VARCHAR)) >= 6 THEN CAST(n AS VARCHAR) ELSE lpad(CAST(n AS VARCHAR), 6, '0') END AS new_case_id
FROM (SELECT case_id, opened_date, row_number() OVER (ORDER BY opened_date NULLS LAST, case_id) AS n FROM support_cases)
"""

SAMPLE_FEEDBACK = """
SELECT feedback_id, merchant_id, feedback_date, rating, feedback_theme, feedback_text, contact_email
FROM merchant_feedback
ORDER BY CAST(('0x' || substr(md5('sample-42:' || feedback_id), 1, 8)) AS BIGINT), feedback_id
LIMIT 300
"""

INJECT_NULLS = """
WITH chosen AS (
  SELECT fee_line_id FROM fee_lines WHERE fee_type = 'Acquirer Margin' AND fee_amount_eur IS NOT NULL
  ORDER BY CAST(('0x' || substr(md5('nulls-7:' || fee_line_id), 1, 8)) AS BIGINT), fee_line_id LIMIT 215
)
SELECT f.fee_line_id, f.auth_id, f.merchant_id, f.fee_type, f.fee_category,
       CASE WHEN c.fee_line_id IS NOT NULL THEN NULL ELSE f.fee_amount_eur END AS fee_amount_eur,
       f.fee_basis_points, f.calculated_on_amount, f.loaded_at
FROM fee_lines f LEFT JOIN (SELECT DISTINCT fee_line_id FROM chosen) c ON c.fee_line_id = f.fee_line_id
"""

GROUND_TRUTH_RECORDS = """
SELECT question_id, question AS input_query, expected_answer AS expected_output, trap,
       list_filter(list_transform(string_split(expected_tools, ','), lambda x: trim(x, ' ')), lambda x: x <> '') AS expected_tools,
       CAST(len(list_filter(list_transform(string_split(expected_tools, ','), lambda x: trim(x, ' ')), lambda x: x <> '')) AS INTEGER) AS tool_count
FROM evaluation_questions
"""

TOOL_SELECTION_ACCURACY = f"""
WITH gt AS ({GROUND_TRUTH_RECORDS}),
exp AS (SELECT question_id, t AS tool, count(*) AS n FROM (SELECT question_id, unnest(expected_tools) AS t FROM gt) GROUP BY 1, 2),
runs AS (SELECT DISTINCT run_id, question_id FROM agent_spans WHERE question_id IS NOT NULL),
act AS (SELECT run_id, question_id, tool_name AS tool, count(*) AS n FROM agent_spans
        WHERE question_id IS NOT NULL AND span_kind = 'TOOL' GROUP BY 1, 2, 3),
per AS (SELECT a.run_id, a.question_id, sum(a.n) AS actual_calls, sum(least(a.n, coalesce(e.n, 0))) AS matched
        FROM act a LEFT JOIN exp e ON e.question_id = a.question_id AND e.tool = a.tool GROUP BY 1, 2)
SELECT r.run_id, r.question_id, CAST(coalesce(g.tool_count, 0) AS INTEGER) AS expected_calls,
       CAST(coalesce(p.actual_calls, 0) AS INTEGER) AS actual_calls, CAST(coalesce(p.matched, 0) AS INTEGER) AS matched,
       CASE WHEN coalesce(g.tool_count, 0) = 0 THEN 0.0
            ELSE coalesce(p.matched, 0) / greatest(g.tool_count, coalesce(p.actual_calls, 0)) END AS score
FROM runs r LEFT JOIN per p ON p.run_id = r.run_id AND p.question_id = r.question_id
LEFT JOIN gt g ON g.question_id = r.question_id
"""

TRACE_SUMMARY = """
SELECT run_id, thread_id, turn, max(question_id) AS question_id, count(*) AS spans,
       count_if(span_kind = 'TOOL') AS tool_calls,
       coalesce(list_sort(list_distinct(list(tool_name) FILTER (WHERE tool_name IS NOT NULL))), []) AS tools,
       coalesce(sum(duration_ms), 0) AS total_duration_ms, sum(input_tokens) AS input_tokens,
       sum(output_tokens) AS output_tokens, min(started_at) AS started_at
FROM agent_spans GROUP BY 1, 2, 3
"""

LATENCY_SUMMARY = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY test_run, warehouse_variant ORDER BY execution_time) AS rk,
         count(*) OVER (PARTITION BY test_run, warehouse_variant) AS n
  FROM query_log
), g AS (
  SELECT test_run, warehouse_variant, count(*) AS queries, median(execution_time) AS p50_execution_ms,
         max(CASE WHEN rk = greatest(1, floor(0.95 * n)) THEN execution_time END) AS p95_execution_ms,
         max(execution_time) AS max_execution_ms, sum(queued_overload_time) AS total_queued_ms,
         max(queued_overload_time) AS max_queued_ms
  FROM r GROUP BY 1, 2
)
SELECT g.*, g.p50_execution_ms / nullif(o.p50_execution_ms, 0) AS p50_ratio
FROM g LEFT JOIN g o ON o.test_run = g.test_run AND o.warehouse_variant <> g.warehouse_variant
"""

RATING_BY_THEME = f"""
SELECT feedback_theme, count(*) AS feedback_count, count(rating) AS rated_count,
       round(sum(rating) / count(rating), 2) AS avg_rating
FROM {FEEDBACK_ONCE} f GROUP BY 1 ORDER BY avg_rating NULLS LAST
"""

NORMALISE_TEXT = rf"""
SELECT feedback_id, trim(regexp_replace(feedback_text, '[\s\x{{00A0}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}\x{{1680}}\x{{0085}}]+', ' ', 'g')) AS normalised_text
FROM {FEEDBACK_ONCE} f
"""

_TARGETS = (
    "('FEEDBACK', 'settlement_delay', 180), ('FEEDBACK', 'terminal_reliability', 200), ('FEEDBACK', 'fees_transparency', 180), "
    "('FEEDBACK', 'onboarding', 150), ('FEEDBACK', 'support_responsiveness', 150), ('FEEDBACK', 'reporting', 120), "
    "('FEEDBACK', 'general_positive', 220), ('CASES', 'terminal_fault', 260), ('CASES', 'settlement_query', 220), "
    "('CASES', 'interchange_fee_query', 200), ('CASES', 'chargeback_representment', 180), "
    "('CASES', 'declined_transaction', 200), ('CASES', 'account_admin', 140)"
)

TEXT_YIELD_REPORT = f"""
WITH items AS (
  SELECT 'FEEDBACK' AS corpus, feedback_theme AS theme, feedback_text AS text FROM {FEEDBACK_ONCE} f
  UNION ALL SELECT 'CASES', case_theme, case_text FROM support_cases
), got AS (
  SELECT corpus, theme, count(*) AS items, sum(length(text)) AS lsum, count(text) AS ln, count(DISTINCT text) AS distinct_texts
  FROM items GROUP BY 1, 2
), t(corpus, theme, target_count) AS (VALUES {_TARGETS})
SELECT coalesce(g.corpus, t.corpus) AS corpus, coalesce(g.theme, t.theme) AS theme, coalesce(g.items, 0) AS items,
       CAST(t.target_count AS INTEGER) AS target_count,
       CASE WHEN t.target_count IS NULL THEN NULL WHEN coalesce(g.items, 0) >= t.target_count THEN 'OK' ELSE 'SHORT' END AS status,
       round(g.lsum / nullif(g.ln, 0), 1) AS avg_length, coalesce(g.distinct_texts, 0) AS distinct_texts
FROM got g FULL JOIN t ON t.corpus = g.corpus AND t.theme = g.theme
"""

PROMPT_BATCH_KEYS = f"""
WITH themes AS (
  SELECT DISTINCT 'FEEDBACK' AS corpus, feedback_theme AS theme FROM merchant_feedback
  UNION SELECT DISTINCT 'CASES', case_theme FROM support_cases
), t(corpus, theme, target_count) AS (VALUES {_TARGETS})
SELECT t.corpus, t.theme, CAST(t.target_count AS INTEGER) AS target_count, CAST(b AS INTEGER) AS batch_no,
       CAST((b - 1) % 8 + 1 AS INTEGER) AS style_hint
FROM t JOIN themes h ON h.corpus = t.corpus AND h.theme = t.theme,
     range(1, CAST(least(12, ceil(t.target_count / 25.0)) AS BIGINT) + 1) r(b)
"""

INGEST_AUTHORISATIONS = """
SELECT DISTINCT *, CAST(auth_timestamp AS DATE) AS auth_date FROM authorisations
WHERE auth_id IS NOT NULL AND merchant_id IS NOT NULL AND auth_timestamp IS NOT NULL
"""

INGEST_FEE_LINES = """
SELECT DISTINCT * FROM fee_lines WHERE fee_line_id IS NOT NULL AND auth_id IS NOT NULL AND merchant_id IS NOT NULL
"""

DELETE_AND_RESTORE_REGION = f"""
WITH active AS (SELECT DISTINCT merchant_id FROM {ATTEMPTS_ONCE} a WHERE auth_result = 'Approved'),
groups_all AS (SELECT count(DISTINCT (acquiring_region, mcc_description)) AS g FROM merchants WHERE merchant_id IN (SELECT merchant_id FROM active)),
groups_del AS (SELECT count(DISTINCT (acquiring_region, mcc_description)) AS g FROM merchants
               WHERE merchant_id IN (SELECT merchant_id FROM active) AND acquiring_region IS DISTINCT FROM 'DACH')
SELECT 'before' AS stage, (SELECT count(*) FROM merchants) AS merchant_rows, (SELECT g FROM groups_all) AS category_groups
UNION ALL SELECT 'after_delete', (SELECT count(*) FROM merchants WHERE acquiring_region IS DISTINCT FROM 'DACH'), (SELECT g FROM groups_del)
UNION ALL SELECT 'after_restore', (SELECT count(*) FROM merchants), (SELECT g FROM groups_all)
"""

MERCHANT_OVERVIEW = f"""
SELECT merchant_id, dba_name,
       (SELECT count(DISTINCT auth_id) FROM authorisations a WHERE a.merchant_id = m.merchant_id) AS attempts,
       (SELECT count(DISTINCT auth_id) FROM authorisations a
        WHERE a.merchant_id = m.merchant_id AND auth_result = 'Approved') AS approved_count,
       (SELECT coalesce(sum(auth_amount), 0) FROM (SELECT DISTINCT * FROM authorisations) a
        WHERE a.merchant_id = m.merchant_id AND auth_result = 'Approved') AS processed_volume_eur,
       (SELECT count(DISTINCT auth_id) FROM authorisations a
        WHERE a.merchant_id = m.merchant_id AND chargeback_flag) AS chargeback_count,
       (SELECT coalesce(sum(fee_amount_eur), 0) FROM fee_lines f
        WHERE f.merchant_id = m.merchant_id AND fee_category = 'Acquirer Revenue') AS net_fee_revenue_eur,
       (SELECT count(*) FROM ({FLATTEN_TERMINAL_EVENTS}) e WHERE e.merchant_id = m.merchant_id AND severity = 'error') AS terminal_errors,
       (SELECT count(DISTINCT feedback_id) FROM merchant_feedback b WHERE b.merchant_id = m.merchant_id) AS feedback_count,
       (SELECT avg(rating) FROM (SELECT DISTINCT * FROM merchant_feedback) b WHERE b.merchant_id = m.merchant_id) AS mean_rating,
       (SELECT count(*) FROM support_cases s WHERE s.merchant_id = m.merchant_id) AS case_count,
       (SELECT count(*) FROM support_cases s
        WHERE s.merchant_id = m.merchant_id AND upper(left(priority, 2)) IN ('P1', 'P2')) AS urgent_cases
FROM merchants m
"""
