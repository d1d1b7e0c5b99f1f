"""DuckDB reference SQL for the expected results of the ingest queries."""

from quaylog.queries.common_sql import (
    json_integer,
    json_object,
    json_string,
    json_strings,
    parse_minute_timestamp,
    signature,
    parse_json_list,
)
from quaylog.queries.ingest import SAMPLE_SECRET


def _has_type_mismatch(field: str) -> str:
    return f"coalesce(json_type(j, '$.{field}'), 'NULL') <> 'NULL' AND {field} IS NULL"


def validated_requests_ctes(allow_negative: bool = False) -> str:
    """Build the CTEs that parse and validate every request, ending in `checked`."""
    return f"""
bodies AS (SELECT *, {json_object("raw_body")} AS j FROM log_requests),
fields AS (
    SELECT *, {json_string("request_id")} AS request_id, {json_string("date_gst")} AS date_gst,
           {json_string("group_name")} AS group_name, {json_string("summary")} AS summary,
           {json_strings("(j -> '$.top_keywords')")} AS top_keywords,
           {json_integer("sla_breaches")} AS sla_breaches,
           {json_strings("(j -> '$.attachments')")} AS attachments
    FROM bodies),
faults AS (
    SELECT *, CASE WHEN j IS NULL THEN ['body'] ELSE list_filter([
        CASE WHEN {_has_type_mismatch("request_id")} THEN 'request_id' END,
        CASE WHEN {parse_minute_timestamp("date_gst")} IS NULL THEN 'date_gst' END,
        CASE WHEN group_name IS NULL OR length(group_name) > 200 THEN 'group_name' END,
        CASE WHEN summary IS NULL OR length(summary) > 5000 THEN 'summary' END,
        CASE WHEN {_has_type_mismatch("top_keywords")} THEN 'top_keywords' END,
        CASE WHEN {_has_type_mismatch("sla_breaches")} OR (sla_breaches < 0 AND NOT {allow_negative})
             THEN 'sla_breaches' END,
        CASE WHEN {_has_type_mismatch("attachments")} THEN 'attachments' END
    ], lambda fault: fault IS NOT NULL) END AS errors
    FROM fields),
checked AS (
    SELECT * REPLACE (coalesce(sla_breaches, 0) AS sla_breaches), len(errors) = 0 AS is_valid,
           header_signature IS NOT DISTINCT FROM {signature("raw_body", SAMPLE_SECRET)} AS signed,
           strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%dT%H:%M:%S') AS created_at
    FROM faults)"""


FIRST_WRITES_CTES = f"""{validated_requests_ctes()},
accepted AS (
    SELECT * FROM checked c
    WHERE is_valid AND signed
      AND NOT EXISTS (SELECT 1 FROM stored_logs s WHERE s.request_id = c.request_id)
    QUALIFY request_id IS NULL OR seq = min(seq) OVER (PARTITION BY request_id))"""

_NEW_KEYS_CTES = f"""{validated_requests_ctes(allow_negative=True)},
keyed AS (
    SELECT *, CASE WHEN is_valid THEN coalesce(nullif(idempotency_key, ''), nullif(request_id, ''))
              END AS receipt_key
    FROM checked),
applied AS (
    SELECT * FROM keyed k
    WHERE is_valid AND signed
      AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.idempotency_key = k.receipt_key)
    QUALIFY receipt_key IS NULL OR seq = min(seq) OVER (PARTITION BY receipt_key))"""

_LOG_FIELDS = "date_gst, group_name, summary, sla_breaches"

REQUEST_VALIDATION_ERRORS = (
    f"WITH {validated_requests_ctes()} SELECT seq, is_valid, errors FROM checked"
)

SIGNATURE_AUDIT = f"""
SELECT seq,
       CASE WHEN coalesce(header_signature, '') = '' THEN 'missing'
            WHEN header_signature = {signature("raw_body", SAMPLE_SECRET)} THEN 'ok'
            ELSE 'wrong' END AS outcome,
       outcome = 'ok' AS is_accepted
FROM log_requests"""

FIRST_WRITE_RECEIPTS = f"""
WITH {FIRST_WRITES_CTES},
answers AS (
    SELECT seq, request_id, created_at, 1 AS attempt, 'FYI' AS priority, sla_breaches AS sla_breach
    FROM accepted)
SELECT c.seq,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN NOT signed THEN 'bad_signature'
            WHEN a.seq IS NULL THEN 'duplicate' ELSE 'ok' END AS status,
       a.* EXCLUDE (seq)
FROM checked c LEFT JOIN answers a ON a.seq = c.seq"""

LOGS_AFTER_FIRST_WRITES = f"""
WITH {FIRST_WRITES_CTES}
SELECT request_id, {_LOG_FIELDS}, created_at FROM stored_logs
UNION ALL
SELECT request_id, {_LOG_FIELDS}, created_at FROM accepted"""

IDEMPOTENT_RESPONSES = f"""
WITH {_NEW_KEYS_CTES},
first_answers AS (
    SELECT receipt_key, seq AS first_seq, sla_breaches AS answer FROM applied
    UNION ALL
    SELECT idempotency_key, NULL, {json_integer("sla_breach")}
    FROM (SELECT *, {json_object("response_json")} AS j FROM receipts))
SELECT seq,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN f.receipt_key IS NOT NULL AND (first_seq IS NULL OR first_seq < seq)
                THEN 'replayed'
            WHEN NOT signed THEN 'bad_signature' ELSE 'stored' END AS status,
       k.receipt_key,
       CASE status WHEN 'replayed' THEN answer WHEN 'stored' THEN sla_breaches END AS sla_breach
FROM keyed k LEFT JOIN first_answers f ON f.receipt_key = k.receipt_key"""

LOGS_AFTER_NEW_KEYS = f"""
WITH {_NEW_KEYS_CTES},
writes AS (
    SELECT request_id, NULL::BIGINT AS seq, {_LOG_FIELDS} FROM stored_logs
    UNION ALL
    SELECT nullif(request_id, ''), seq, {_LOG_FIELDS} FROM applied)
SELECT * FROM writes
QUALIFY coalesce(request_id, '') = ''
     OR row_number() OVER (PARTITION BY request_id ORDER BY seq DESC NULLS LAST) = 1"""

LOGS_AFTER_LAST_WRITES = f"""
WITH {validated_requests_ctes(allow_negative=True)},
writes AS (
    SELECT 'store' AS source, id AS source_id, nullif(request_id, '') AS request_id, {_LOG_FIELDS}
    FROM stored_logs
    UNION ALL
    SELECT 'request', seq, nullif(request_id, ''), {_LOG_FIELDS} FROM checked WHERE is_valid)
SELECT * FROM writes
QUALIFY request_id IS NULL
     OR row_number() OVER (PARTITION BY request_id ORDER BY source = 'store', source_id DESC) = 1"""

JOURNALED_LOGS = f"""
SELECT date_gst, group_name, summary, {parse_json_list("top_keywords")} AS top_keywords, sla_breaches,
       {parse_json_list("attachments")} AS attachments, created_at,
       nullif(request_id, '') AS request_id, nullif(processed_status, '') AS processed_status
FROM stored_logs"""
