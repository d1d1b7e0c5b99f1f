"""DuckDB reference SQL for the expected results of the KPI queries."""

from quaylog.queries.common_sql import (
    KPI_MEASURES,
    SILVER_CTES,
    SLA_LOG_CTE,
    parse_minute_timestamp,
)
from quaylog.queries.ingest_sql import FIRST_WRITES_CTES

DAILY_KPI = f"""
WITH {SLA_LOG_CTE}
SELECT date_gst::DATE AS date, group_name, {KPI_MEASURES} FROM sla_log GROUP BY ALL"""

DAILY_REPORT = f"""
WITH {SLA_LOG_CTE}
SELECT date_gst::DATE AS date, group_name, count(*) AS logs,
       sum(sla_breaches)::BIGINT AS sla_breaches
FROM sla_log GROUP BY ALL"""

_NORTH_JANUARY_FILTER = (
    "date BETWEEN '2025-01-01' AND '2025-01-31' AND contains(group_name, 'North')"
)

DAILY_KPI_SLICE = f"SELECT * FROM ({DAILY_KPI}) WHERE {_NORTH_JANUARY_FILTER}"

LATEST_KPI_ROWS = f"""
SELECT row_number() OVER (ORDER BY date DESC, group_name NULLS LAST)::INTEGER AS rank, *
FROM ({DAILY_KPI}) QUALIFY rank <= 10"""

SILVER_KPI = f"WITH {SILVER_CTES} SELECT date, group_name, {KPI_MEASURES} FROM silver GROUP BY ALL"

BRONZE_AND_ACCEPTED_REQUESTS_KPI = f"""
WITH {SILVER_CTES}, {FIRST_WRITES_CTES},
landed AS (
    SELECT date, group_name, sla_breaches FROM silver
    UNION ALL
    SELECT date_gst[:10]::DATE, group_name, sla_breaches FROM accepted)
SELECT date, group_name, {KPI_MEASURES} FROM landed GROUP BY ALL"""

SILVER_KPI_WITH_KEYWORD_LISTS = f"""
WITH {SILVER_CTES}
SELECT date, group_name, count(*) AS logs_count, sum(sla_breaches)::BIGINT AS total_sla_breaches,
       count(DISTINCT top_keywords) AS unique_keywords_count
FROM silver GROUP BY ALL"""

SILVER_KPI_SLICE = f"""
SELECT * FROM ({SILVER_KPI_WITH_KEYWORD_LISTS})
WHERE date BETWEEN '2025-01-09' AND '2025-01-22' AND contains(group_name, 'North')"""

DAILY_LOG_COUNTS = (
    f"WITH {SILVER_CTES} SELECT date, count(*) AS logs FROM silver GROUP BY ALL"
)

STORE_KPI_BY_ARRIVAL = f"""
SELECT date_gst[:10] AS date, group_name, {KPI_MEASURES}, NULL::BIGINT AS unique_keywords_count
FROM stored_logs
WHERE created_at BETWEEN '2025-01-01' AND '2025-01-31' AND contains(lower(group_name), 'north')
GROUP BY ALL"""

_STORE_KPI = """
SELECT date_gst[:10] AS date, group_name, count(*) AS logs,
       coalesce(sum(sla_breaches), 0)::BIGINT AS sla_breaches
FROM stored_logs"""

FULL_STORE_KPI = f"{_STORE_KPI} GROUP BY ALL"

LATEST_STORE_KPI = f"""{_STORE_KPI}
WHERE date_gst >= '2025-01-01 12:00' GROUP BY ALL ORDER BY date DESC, group_name LIMIT 1000"""

KPI_BY_LAYER = f"""
WITH dated AS (SELECT *, ({parse_minute_timestamp("date_gst")})::DATE AS date FROM stored_logs)
SELECT 'view' AS layer, * REPLACE (date::VARCHAR AS date), NULL::BIGINT AS unique_keywords_count
FROM ({DAILY_KPI_SLICE})
UNION ALL
SELECT 'silver', date::VARCHAR, group_name, {KPI_MEASURES}, count(DISTINCT top_keywords)
FROM dated WHERE {_NORTH_JANUARY_FILTER} GROUP BY ALL
UNION ALL
SELECT 'store', * FROM ({STORE_KPI_BY_ARRIVAL})"""

EXPORTED_LOG_ROWS = (
    "SELECT date_gst, group_name, sla_breaches, created_at FROM stored_logs"
)
