"""DuckDB reference SQL for the expected results of the report queries."""

from quaylog.operators.briefings import HEADINGS, TITLE
from quaylog.operators.reports import MEASURE_LABELS, RANGE_LABEL, TITLES
from quaylog.queries.common_sql import WHITE_SPACE, parse_date, parse_minute_timestamp

_COUNTS = """
    count(seq) AS total_messages, count(*) FILTER (contains(tags, 'URGENT')) AS urgent_count,
    coalesce(sum(sla_breach), 0)::BIGINT AS sla_breach_count"""
_KEYWORDS = "unnest(regexp_extract_all(lower(message), '[a-z0-9_]{3,}'))"
_WORDS = f"unnest(regexp_extract_all(message, '[^{WHITE_SPACE}]+'))"
_PERIOD = "period, start_date, end_date, group_name"
_SECTIONS = {
    "yesterday": "msg_date = (day - 1)::VARCHAR",
    "action": "contains(tags, 'ACTION')",
    "important": "contains(tags, 'IMPORTANT')",
    "urgent": "contains(tags, 'URGENT')",
    "missed": "sla_breach = 1",
}


def _top_five_sql(keys: str, item_expr: str, name: str) -> str:
    """Build a LEFT JOIN adding the five most frequent items per key in `chat` as column `name`."""
    return f"""LEFT JOIN (
        SELECT {keys}, array_to_string(list(item ORDER BY n DESC, item)[:5], ', ') AS {name}
        FROM (SELECT *, count(*) AS n FROM (SELECT {keys}, {item_expr} AS item FROM chat) GROUP BY ALL)
        WHERE item IS NOT NULL GROUP BY {keys}) USING ({keys})"""


def _chat_by_period_sql(period: str, date_expr: str) -> str:
    unit, end = (
        ("week", "start_date + 6") if period == "weekly" else ("month", "last_day(day)")
    )
    return f"""
    SELECT *, '{period}' AS period, date_trunc('{unit}', day)::DATE AS start_date, {end} AS end_date
    FROM (SELECT *, {date_expr} AS day FROM chat_log) WHERE day IS NOT NULL"""


def _period_reports_sql(period: str) -> str:
    lines = ", ".join(
        f"'{label}: ' || {measure}" for measure, label in MEASURE_LABELS.items()
    )
    return f"""
WITH chat AS ({_chat_by_period_sql(period, "save_date")}),
kpi AS (
    SELECT * EXCLUDE (words, names), coalesce(words, '') AS top_keywords,
           coalesce(names, '') AS top_senders
    FROM (SELECT {_PERIOD}, {_COUNTS} FROM chat GROUP BY ALL)
    {_top_five_sql(_PERIOD, _KEYWORDS, "words")} {_top_five_sql(_PERIOD, "sender", "names")})
SELECT *, concat_ws(chr(10), '# ' || group_name || ' {TITLES[period]}', '',
                    '{RANGE_LABEL}: ' || start_date || ' ~ ' || end_date, {lines}, '') AS document
FROM kpi"""


def _section_text_sql(name: str) -> str:
    return f"""chr(10) || '{HEADINGS[name]}' || chr(10) || coalesce(
        string_agg('- ' || coalesce(message, '') || chr(10), '' ORDER BY seq)
            FILTER (is_kept AND {_SECTIONS[name]}), '')"""


_DOCUMENTS = f"""
SELECT group_name, day, printf('{TITLE}', day::VARCHAR, group_name) || chr(10)
       || {" || ".join(map(_section_text_sql, _SECTIONS))} AS document
FROM marked GROUP BY group_name, day"""

BRIEFING_DOCUMENTS = f"""
WITH offered AS (
    SELECT *, unnest([save_date, save_date + 1]) AS day, {parse_date("msg_date")} AS sent_on,
           {parse_minute_timestamp("(msg_date || ' ' || msg_time)")} AS sent_at
    FROM chat_log),
marked AS (
    SELECT *, sent_on IS NULL OR sent_on < day
           OR (sent_on = day AND coalesce(sent_at <= day + TIME '07:00', true)) AS is_kept
    FROM offered)
{_DOCUMENTS}"""

BATCH_DOCUMENTS = f"""
WITH marked AS (SELECT *, save_date AS day, true AS is_kept FROM chat_log) {_DOCUMENTS}"""

_SECTION_NAMES = ", ".join(
    f"CASE WHEN {predicate} THEN '{name}' END" for name, predicate in _SECTIONS.items()
)

BRIEFING_ITEMS = f"""
WITH items AS (
    SELECT *, unnest([{_SECTION_NAMES}]) AS section FROM (SELECT *, save_date AS day FROM chat_log))
SELECT seq, section, group_name, day,
       row_number() OVER (PARTITION BY group_name, day, section ORDER BY seq) AS position, message
FROM items WHERE section IS NOT NULL"""

WEEKLY_KPI_AND_REPORTS = _period_reports_sql("weekly")

MONTHLY_KPI_AND_REPORTS = _period_reports_sql("monthly")

KPI_BY_MESSAGE_DATE = f"""
WITH chat AS (
    {_chat_by_period_sql("weekly", parse_date("msg_date"))}
    UNION ALL {_chat_by_period_sql("monthly", parse_date("msg_date"))})
SELECT * EXCLUDE (words), coalesce(words, '') AS top_keywords
FROM (SELECT {_PERIOD}, {_COUNTS} FROM chat GROUP BY ALL) {_top_five_sql(_PERIOD, _WORDS, "words")}"""

KPI_FOR_DATE_RANGE = f"""
WITH chat AS (SELECT * FROM chat_log WHERE save_date BETWEEN '2025-01-09' AND '2025-01-15'),
counts AS (
    SELECT group_name, {_COUNTS}
    FROM (SELECT DISTINCT group_name FROM chat_log) LEFT JOIN chat USING (group_name) GROUP BY ALL)
SELECT * EXCLUDE (words, names), coalesce(words, '') AS top_keywords,
       coalesce(names, '') AS top_senders
FROM counts
{_top_five_sql("group_name", _KEYWORDS, "words")} {_top_five_sql("group_name", "sender", "names")}"""

WEEK_OVER_WEEK = f"""
WITH weeks AS (
    SELECT group_name, start_date, {_COUNTS}
    FROM ({_chat_by_period_sql("weekly", "save_date")}) GROUP BY ALL)
SELECT w.*, w.total_messages - coalesce(b.total_messages, 0) AS message_change,
       w.urgent_count - coalesce(b.urgent_count, 0) AS urgent_change,
       w.sla_breach_count - coalesce(b.sla_breach_count, 0) AS breach_change,
       rank() OVER (PARTITION BY w.start_date ORDER BY w.sla_breach_count DESC) AS breach_rank
FROM weeks w LEFT JOIN weeks b ON b.group_name = w.group_name AND b.start_date = w.start_date - 7"""

WEEKLY_COUNTS_AND_SENDERS = f"""
WITH chat AS ({_chat_by_period_sql("weekly", parse_date("msg_date"))})
SELECT * EXCLUDE (names), coalesce(names, '') AS top_senders
FROM (SELECT group_name, start_date, {_COUNTS} FROM chat GROUP BY ALL)
{_top_five_sql("group_name, start_date", "sender", "names")}"""
