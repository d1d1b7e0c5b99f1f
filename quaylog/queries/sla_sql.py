"""DuckDB reference SQL for the SLA queries."""

from quaylog.queries.common_sql import SILVER_CTES, SLA_LOG_CTE

_RATES = """
    count(*) AS total_logs, sum(sla_breaches)::BIGINT AS total_breaches,
    (sign(sum(sla_breaches)) * ((20000 * abs(sum(sla_breaches)) + count(*)) // (2 * count(*))))
        / 100::DOUBLE AS breach_pct"""

_QUOTED = r"""(?:"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*'')"""


def _parse_list_sql(column: str) -> str:
    unquoted = r"""coalesce(TRY_CAST(item AS JSON) ->> '$',
                            regexp_replace(item[2:-2], '(?s)\\(.)', '\1', 'g'))"""
    items = rf"""CASE
        WHEN regexp_full_match({column}, '(?s)\s*\[\s*({_QUOTED}\s*(,\s*{_QUOTED}\s*)*)?\]\s*')
        THEN [{unquoted} FOR item IN regexp_extract_all({column}, '(?s){_QUOTED}')]
        ELSE string_split({column}, ',') END"""
    return f"coalesce([trim(piece, ' ') FOR piece IN {items} IF trim(piece, ' ') <> ''], [])"


BREACH_RATE_BY_DAY = f"""
WITH {SLA_LOG_CTE} SELECT date_gst::DATE AS day, {_RATES} FROM sla_log GROUP BY 1"""

BREACH_RATE_BY_GROUP = (
    f"WITH {SLA_LOG_CTE} SELECT group_name, {_RATES} FROM sla_log GROUP BY 1"
)

SEVEN_DAY_BREACH_RATE = f"""
WITH {SLA_LOG_CTE},
calendar AS (
    SELECT group_name,
           unnest(generate_series(min(date_gst)::DATE, max(date_gst)::DATE, INTERVAL 1 DAY))::DATE
               AS date
    FROM sla_log GROUP BY group_name)
SELECT c.group_name, date, count(date_gst) AS logs_7d,
       coalesce(sum(sla_breaches), 0)::BIGINT AS breaches_7d,
       breaches_7d * 100::DOUBLE / nullif(logs_7d, 0) AS breach_pct_7d
FROM calendar c LEFT JOIN sla_log s
  ON s.group_name IS NOT DISTINCT FROM c.group_name AND date_gst::DATE BETWEEN date - 6 AND date
GROUP BY 1, 2"""

KEYWORD_COUNTS = f"""
WITH {SLA_LOG_CTE}
SELECT keyword, count(*) AS keyword_count
FROM (SELECT unnest(string_split(top_keywords, ',')) AS keyword FROM sla_log) GROUP BY ALL"""

BREACHING_GROUPS = f"""
WITH {SILVER_CTES}
SELECT group_name, sum(sla_breaches)::BIGINT AS total_breaches
FROM silver WHERE sla_breaches > 0 GROUP BY ALL"""

BREACHING_SUMMARIES = """
SELECT date_gst, group_name, summary, sla_breaches, top_keywords, top_senders
FROM chat_summaries WHERE sla_breaches > 0"""

SENDER_COUNTS = """
SELECT sender, count(*) AS log_count
FROM (SELECT unnest(string_split(top_senders, ',')) AS sender FROM chat_summaries) GROUP BY ALL"""

TOP_SUMMARY_SENDERS = f"""
WITH named AS (SELECT group_name, unnest({_parse_list_sql("top_senders")}) AS sender FROM chat_summaries)
SELECT group_name,
       row_number() OVER (PARTITION BY group_name ORDER BY count(*) DESC, sender)::INTEGER AS rank,
       sender, count(*) AS log_count
FROM named GROUP BY group_name, sender QUALIFY rank <= 5"""

BREACH_SHARE_BY_KEYWORD = f"""
WITH lists AS (SELECT {_parse_list_sql("top_keywords")} AS items, sla_breaches FROM chat_summaries),
held AS (
    SELECT unnest(list_distinct([lower(x) FOR x IN items])) AS keyword, sla_breaches FROM lists)
SELECT keyword, count(*) AS summaries, count(*) FILTER (sla_breaches > 0) AS breaching_summaries,
       breaching_summaries / summaries AS breach_share
FROM held GROUP BY keyword"""

SUMMARY_LISTS_AS_ARRAYS = f"""
WITH decoded AS (
    SELECT date_gst, group_name, {_parse_list_sql("top_keywords")} AS top_keywords,
           {_parse_list_sql("attachments")} AS attachments, {_parse_list_sql("top_senders")} AS top_senders
    FROM chat_summaries)
SELECT *, coalesce(array_to_string(top_keywords, ', '), '') AS keywords_text FROM decoded"""
