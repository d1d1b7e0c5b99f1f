"""DuckDB reference SQL for the expected results of the monitoring queries."""

from quaylog.queries.common_sql import (
    WHITE_SPACE,
    json_integer,
    json_object,
    json_string,
    json_strings,
    parse_minute_timestamp,
    parse_second_timestamp,
    parse_utc_timestamp,
    parse_json_list,
)
from quaylog.schemas import TABLES

_ENTRIES_CTE = rf"""
lines AS (
    SELECT file_path,
           unnest(regexp_split_to_array(ltrim(file_text, chr(65279)), '\r\n|\r|\n')) AS line
    FROM inbox_files WHERE regexp_full_match(file_path, 'queue/[^/]*\.jsonl')),
entries AS (
    SELECT {json_object("line")} AS j FROM lines WHERE regexp_matches(line, '[^{WHITE_SPACE}]')
    QUALIFY bool_and(j IS NOT NULL) OVER (PARTITION BY file_path))"""

_JOBS_CTE = """
jobs AS (
    SELECT job_id, arg_max(state, seq) AS state, arg_max(queued_at, seq) AS queued_at,
           arg_max(started_at, seq) AS started_at, arg_max(finished_at, seq) AS finished_at,
           arg_max_null(result_summary, seq) AS result_summary, arg_max_null(error, seq) AS error
    FROM job_events GROUP BY job_id)"""

QUEUE_BY_NEXT_RETRY = f"""
WITH {_ENTRIES_CTE},
typed AS (
    SELECT {json_string("type")} AS type, {json_string("status")} AS status,
           {json_integer("attempt", data_type="INTEGER")} AS attempt,
           {json_integer("max_attempts", data_type="INTEGER")} AS max_attempts,
           {parse_minute_timestamp(json_string("next_try_at_gst"))} AS next_try_at_gst,
           {parse_minute_timestamp(json_string("enqueued_at_gst"))} AS enqueued,
           {json_string("last_error")} AS last_error,
           {json_string("idempotency_key")} AS idempotency_key
    FROM entries)
SELECT rank() OVER (ORDER BY next_try_at_gst DESC NULLS LAST, enqueued DESC NULLS LAST) AS position,
       * EXCLUDE (enqueued)
FROM typed"""

NUMBERED_QUEUE_ENTRIES = rf"""
WITH files AS (
    SELECT file_path, string_split(ltrim(file_text, chr(65279)), chr(10)) AS lines
    FROM inbox_files WHERE regexp_full_match(file_path, 'queue/[^/]*\.jsonl')),
lines AS (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files),
entries AS (
    SELECT file_path, line_no, {json_object("line")} AS j
    FROM lines WHERE regexp_matches(line, '[^{WHITE_SPACE}]')
    QUALIFY bool_and(j IS NOT NULL) OVER (PARTITION BY file_path))
SELECT file_path, line_no, {json_string("type")} AS type, {json_string("status")} AS status,
       {json_integer("attempt", data_type="INTEGER")} AS attempt,
       {json_integer("max_attempts", data_type="INTEGER")} AS max_attempts,
       {json_string("next_try_at_gst")} AS next_try_at_gst,
       {json_string("enqueued_at_gst")} AS enqueued_at_gst,
       {json_string("last_error")} AS last_error,
       {json_string("idempotency_key")} AS idempotency_key
FROM entries"""

ENTRIES_PER_STATUS = f"""
WITH {_ENTRIES_CTE}
SELECT count(*) FILTER (status = 'queued') AS queued,
       count(*) FILTER (status = 'retrying') AS retrying,
       count(*) FILTER (status = 'deadletter') AS deadletter,
       count(*) FILTER (status = 'done') AS done
FROM (SELECT {json_string("status")} AS status FROM entries)"""

LATEST_APPEND_LOGS = rf"""
WITH newest AS (
    SELECT file_path, {json_object("file_text")} AS j FROM inbox_files
    WHERE regexp_full_match(file_path, 'appends/[^/]*\.json') ORDER BY file_path DESC LIMIT 200)
SELECT file_path, {json_string("date_gst")} AS date_gst, {json_string("group_name")} AS group_name,
       {json_string("summary")} AS summary,
       {json_strings("(j -> '$.top_keywords')")} AS top_keywords,
       {json_integer("sla_breaches")} AS sla_breaches
FROM newest WHERE j IS NOT NULL"""

CURRENT_JOBS = f"""
WITH {_JOBS_CTE}
SELECT * EXCLUDE (failure, success),
       coalesce({json_string("message", "failure")}, {json_string("message", "success")}) AS message
FROM (SELECT *, {json_object("error")} AS failure, {json_object("result_summary")} AS success
      FROM jobs)"""

DAILY_JOB_TIMES = f"""
WITH {_JOBS_CTE},
timed AS (
    SELECT state, {parse_utc_timestamp("queued_at")} AS queued, {parse_utc_timestamp("started_at")} AS started,
           date_diff('microsecond', queued, started) AS wait,
           date_diff('microsecond', started, {parse_utc_timestamp("finished_at")}) AS run
    FROM jobs)
SELECT queued::DATE AS day, count(*) AS jobs, count(*) FILTER (state = 'failed') AS failed_jobs,
       sum(wait)::DOUBLE / count(wait) / 1e6 AS mean_wait_seconds,
       sum(run)::DOUBLE / count(run) / 1e6 AS mean_run_seconds, max(run) / 1e6 AS max_run_seconds
FROM timed GROUP BY 1"""

JOBS_PER_STATE = (
    f"WITH {_JOBS_CTE} SELECT state, count(*) AS jobs FROM jobs GROUP BY state"
)

HEALTH_COUNTERS = f"""
WITH {_JOBS_CTE}
SELECT (SELECT count(*) FROM stored_logs) AS processed, count(*) AS queue_depth
FROM jobs WHERE state = 'queued'"""

LATEST_LOGS = f"""
SELECT id, row_number() OVER (ORDER BY created_at DESC, id)::INTEGER AS rank,
       * EXCLUDE (id) REPLACE ({parse_json_list("top_keywords")} AS top_keywords,
                               {parse_json_list("attachments")} AS attachments)
FROM stored_logs WHERE created_at >= '2025-01-01' AND contains(lower(group_name), 'north')
QUALIFY rank <= 200"""

INGEST_LAG_PER_LOG = f"""
SELECT group_name, {parse_minute_timestamp("date_gst")} AS happened,
       {parse_second_timestamp("created_at")} + INTERVAL 4 HOUR AS arrived,
       date_diff('second', happened, arrived) AS seconds
FROM stored_logs WHERE seconds IS NOT NULL"""

DAILY_LAG = f"""
SELECT happened::DATE AS date, count(*) AS logs,
       count(*) FILTER (arrived::DATE > happened::DATE) AS late_logs,
       sum(seconds)::DOUBLE / count(*) AS mean_lag_seconds, max(seconds) AS max_lag_seconds
FROM ({INGEST_LAG_PER_LOG}) GROUP BY 1"""

LATEST_REQUESTS = f"""
SELECT seq, {json_string("timestamp")} AS logged_at, {json_string("client_ip")} AS client_ip,
       {json_string("url")} AS url
FROM (SELECT seq, {json_object("line_text")} AS j FROM access_lines ORDER BY seq DESC LIMIT 5)
WHERE j IS NOT NULL"""

_LOGGED_AT = parse_second_timestamp(json_string("timestamp"), ending=r"(\.\d+)?")

HOURLY_TRAFFIC = f"""
WITH typed AS (
    SELECT {_LOGGED_AT} AS logged_at, {json_string("method")} AS method,
           {json_string("url")} AS url, {json_string("client_ip")} AS client_ip,
           j ->> '$.api_key' AS api_key
    FROM (SELECT {json_object("line_text")} AS j FROM access_lines))
SELECT date_trunc('hour', logged_at) AS hour_start, method,
       regexp_replace(regexp_replace(url, '(?s)[?#].*', ''), '^[a-zA-Z]+://[^/]*', '') AS path,
       count(*) AS requests, count(DISTINCT client_ip) AS clients,
       count(*) FILTER (coalesce(api_key, '') = '') AS without_key
FROM typed WHERE logged_at IS NOT NULL AND method IS NOT NULL AND url IS NOT NULL GROUP BY ALL"""

FILES_BY_SIZE = """
WITH files AS (
    SELECT file_path, strlen(file_text) AS size_bytes FROM inbox_files
    UNION ALL
    SELECT file_path, sum(strlen(line_text) + 1)::BIGINT FROM bronze_lines GROUP BY file_path)
SELECT file_path, split_part(file_path, '/', 1) AS layer, size_bytes,
       row_number() OVER (PARTITION BY layer ORDER BY size_bytes DESC, file_path) AS size_rank,
       count(*) OVER (PARTITION BY layer) AS layer_files
FROM files"""

_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in TABLES
)

TABLES_BY_ROW_COUNT = f"""
SELECT *, row_number() OVER (ORDER BY row_count DESC, table_name)::INTEGER AS rank
FROM ({_ROW_COUNTS}) QUALIFY rank <= 10"""

# The format of a new job's ID is unspecified, so null is used as a placeholder.
SUBMISSION_RESPONSES = f"""
WITH keyed AS (
    SELECT s.seq, r.idempotency_key IS NOT NULL AS is_known, r.response_json,
           {json_object("r.response_json")} AS j, min(s.seq) OVER same AS first,
           arg_min(timezone('UTC', received_at), s.seq) OVER same AS first_received
    FROM job_submissions s LEFT JOIN receipts r ON nullif(s.idempotency_key, '') = r.idempotency_key
    WINDOW same AS (
        PARTITION BY s.idempotency_key, if(coalesce(s.idempotency_key, '') = '', s.seq, NULL)))
SELECT seq, is_known OR seq <> first AS replayed, if(is_known, NULL, first) AS first_seq,
       if(is_known, {json_string("status")}, 'accepted') AS status,
       {json_string("job_id")} AS job_id,
       if(is_known, {json_string("queued_at")},
          strftime(first_received, '%Y-%m-%dT%H:%M:%S.%fZ')) AS queued_at,
       response_json AS stored_response
FROM keyed"""
