"""DuckDB reference SQL for the chat queries."""

from quaylog.queries.common_sql import WHITE_SPACE, parse_minute_timestamp

_DISPLAY_COLUMNS = "seq, group_name, msg_date, msg_time, sender, message"
_FINGERPRINT_FIELDS = (
    "[coalesce(part, '') FOR part IN [msg_date, msg_time, sender, message[:64]]]"
)
_DEDUP_WINDOW = f"""
    PARTITION BY group_name, nullif(msg_id, ''),
                 CASE WHEN coalesce(msg_id, '') = '' THEN {_FINGERPRINT_FIELDS} END"""

NORMALIZED_CHAT = f"""
SELECT * REPLACE (
    coalesce(nullif(msg_id, ''),
             md5(array_to_string([strlen(x) || ':' || x FOR x IN {_FINGERPRINT_FIELDS}], ':'))) AS msg_id,
    coalesce(sla_breach, 0) AS sla_breach,
    CASE WHEN attachments IS NOT NULL THEN coalesce(array_to_string(attachments, ', '), '') END
        AS attachments)
FROM chat_log"""

LATEST_VERSIONS = f"""
SELECT seq, group_name, msg_id, msg_date, msg_time, sender, message, tags, sla_breach,
       count(*) OVER same AS copies, min(save_date) OVER same AS first_save_date
FROM chat_log WINDOW same AS ({_DEDUP_WINDOW}) QUALIFY seq = max(seq) OVER same"""

SLUG_COLLISIONS = f"""
WITH names AS (SELECT DISTINCT group_name FROM chat_log),
forms AS (
    SELECT group_name,
           trim(regexp_replace(regexp_replace(group_name, '[^A-Za-z0-9._-]+', '-', 'g'),
                               '-+', '-', 'g'), '-') AS dash,
           regexp_replace(
               regexp_replace(group_name, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g'),
               '[^A-Za-z0-9._-]+', '_', 'g')[:64] AS underscore,
           replace(group_name, ' ', '_') AS space
    FROM names),
slugs AS (UNPIVOT forms ON dash, underscore, space INTO NAME style VALUE slug)
SELECT *, count(*) OVER (PARTITION BY style, slug) AS groups_sharing FROM slugs"""

LITERAL_MATCHES = f"""
SELECT keyword, {_DISPLAY_COLUMNS}, attachments
FROM chat_log JOIN unnest(['CRANE', '크레인', '80%', 'lot_1']) AS wanted(keyword)
  ON contains(lower(message), lower(keyword))
WHERE save_date BETWEEN '2025-01-01' AND '2025-01-31'"""

WILDCARD_MATCHES = f"""
SELECT keyword, {_DISPLAY_COLUMNS}, attachments
FROM chat_log JOIN unnest(['CRANE', '80%', 'stuck%gate_1']) AS wanted(keyword)
  ON message ILIKE '%' || keyword || '%'
WHERE msg_date BETWEEN '2025-01-01' AND '2025-01-31'"""

URGENT_WAITS = f"""
WITH used AS (
    SELECT *, {parse_minute_timestamp("(msg_date || ' ' || msg_time)")} AS sent_at
    FROM chat_log WHERE sender <> '' AND sent_at IS NOT NULL)
SELECT u.seq, u.group_name, u.sent_at, min(other.sent_at) AS answered_at,
       date_diff('minute', u.sent_at, answered_at) AS wait_minutes
FROM used u LEFT JOIN used other
  ON other.group_name = u.group_name AND other.sender <> u.sender AND other.sent_at > u.sent_at
WHERE contains(u.tags, 'URGENT') GROUP BY 1, 2, 3"""

FIRST_ALERTS = f"""
SELECT {_DISPLAY_COLUMNS}, coalesce(contains(tags, 'URGENT'), false) AS is_urgent,
       coalesce(sla_breach = 1, false) AS is_missed
FROM chat_log WHERE is_urgent OR is_missed QUALIFY seq = min(seq) OVER ({_DEDUP_WINDOW})"""

GROUP_CHAT_BY_SAVE_DATE = f"""{NORMALIZED_CHAT}
WHERE group_name = '[Ops] Velmarru North Quay'
  AND save_date BETWEEN '2024-12-30' AND '2025-01-15'"""
