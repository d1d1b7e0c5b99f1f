"""DuckDB reference SQL for the expected results of the layer queries."""

from quaylog.queries.common_sql import (
    KPI_MEASURES,
    SILVER_CTES,
    SLA_LOG_CTE,
    json_object,
    json_string,
    parse_minute_timestamp,
)
from quaylog.queries.ingest_sql import FIRST_WRITES_CTES, validated_requests_ctes

SLA_LOGS = f"WITH {SLA_LOG_CTE} SELECT * FROM sla_log"

WEEKLY_SLA = f"""
WITH {SLA_LOG_CTE},
days AS (
    SELECT date_gst::DATE AS date, group_name, count(*) AS logs, sum(sla_breaches) AS breaches
    FROM sla_log GROUP BY ALL)
SELECT date_trunc('week', date)::DATE AS week_start, group_name, sum(logs)::BIGINT AS logs,
       coalesce(sum(breaches), 0)::BIGINT AS sla_breaches,
       count(*) FILTER (breaches > 0) AS breach_days
FROM days GROUP BY ALL"""

SILVER_LOGS = f"WITH {SILVER_CTES} SELECT * FROM silver"

SILVER_GROWTH = f"""
WITH {SILVER_CTES}
SELECT date, group_name,
       count(*) FILTER (created_at < TIMESTAMP '2025-01-28 07:00:00') AS logs_before,
       count(*) FILTER (created_at >= TIMESTAMP '2025-01-28 07:00:00') AS logs_added,
       count(*) AS logs_after
FROM silver GROUP BY ALL"""

REQUEST_KPI = f"""
WITH stored_logs AS (SELECT '' AS request_id WHERE false), {FIRST_WRITES_CTES}
SELECT date_gst[:10]::DATE AS date, group_name, {KPI_MEASURES} FROM accepted GROUP BY ALL"""

KPI_BEFORE_AND_AFTER_CORRECTIONS = f"""
WITH {validated_requests_ctes(allow_negative=True)},
applied AS (
    SELECT * FROM checked WHERE is_valid
    QUALIFY coalesce(request_id, '') = '' OR seq = max(seq) OVER (PARTITION BY request_id)),
logs AS (
    SELECT date_gst, group_name, coalesce(sla_breaches, 0) AS breaches, true AS was_stored,
           EXISTS (SELECT 1 FROM applied a WHERE a.request_id = nullif(s.request_id, ''))
           AS replaced
    FROM stored_logs s
    UNION ALL
    SELECT date_gst, group_name, sla_breaches, false, false FROM applied),
dated AS (SELECT *, ({parse_minute_timestamp("date_gst")})::DATE AS date FROM logs)
SELECT date, group_name, count(*) FILTER (was_stored) AS logs_before,
       sum(if(was_stored, breaches, 0))::BIGINT AS breaches_before,
       count(*) FILTER (replaced) AS logs_replaced, count(*) FILTER (NOT replaced) AS logs_count,
       sum(if(replaced, 0, breaches))::BIGINT AS total_sla_breaches
FROM dated WHERE date IS NOT NULL GROUP BY ALL"""

STORE_AND_BRONZE_MISMATCHES = f"""
WITH in_store AS (SELECT request_id, count(*) AS n FROM stored_logs GROUP BY ALL),
bronze AS (SELECT {json_object("line_text")} AS j FROM bronze_lines),
in_bronze AS (
    SELECT {json_string("request_id")} AS request_id, count(*) AS n FROM bronze GROUP BY 1)
SELECT request_id, coalesce(s.n, 0) AS store_rows, coalesce(b.n, 0) AS bronze_rows,
       CASE WHEN bronze_rows < store_rows THEN 'missing_in_bronze'
            WHEN store_rows = 0 THEN 'missing_in_store' ELSE 'repeated_in_bronze' END AS problem
FROM in_store s FULL JOIN in_bronze b USING (request_id)
WHERE request_id <> '' AND store_rows <> bronze_rows"""

RECORDS_PER_LAYER = f"""
WITH {SILVER_CTES}
SELECT 'Bronze records' AS layer, count(*) AS row_count FROM raw_logs
UNION ALL SELECT 'Silver records', count(date_gst) FROM raw_logs
UNION ALL SELECT 'Parquet files', count(*) FROM silver"""
