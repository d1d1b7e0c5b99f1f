"""Table schemas, declared explicitly to avoid schema inference on every read."""

CHAT_LOG = """
    seq bigint, group_name string, save_date date, save_period string, msg_id string,
    msg_date string, msg_time string, sender string, sender_role string, message string,
    tags string, sla_breach int, attachments array<string>"""

RAW_LOGS = """
    date_gst timestamp_ntz, group_name string, sender string, sender_role string, message string,
    tags string, top_keywords string, sla_breaches bigint, attachments string"""

CHAT_SUMMARIES = """
    date_gst string, group_name string, summary string, top_keywords string, sla_breaches bigint,
    attachments string, top_senders string"""

LOG_REQUESTS = """
    seq bigint, received_at timestamp, idempotency_key string, header_signature string,
    raw_body string"""

STORED_LOGS = """
    id bigint, date_gst string, group_name string, summary string, top_keywords string,
    sla_breaches bigint, attachments string, created_at string, request_id string,
    processed_status string"""

RECEIPTS = "idempotency_key string, response_json string, created_at string"

BRONZE_LINES = "seq bigint, file_path string, line_text string"

INBOX_FILES = "file_path string, file_text string"

MESSAGES = """
    row_id bigint, id string, date_gst timestamp_ntz, group_name string, sender string,
    body string, sla_breaches bigint, embedding array<float>"""

SEARCH_REQUESTS = (
    "query_id bigint, q string, top_k int, group_name string, embedding array<float>"
)

JOB_EVENTS = """
    seq bigint, job_id string, state string, queued_at string, started_at string,
    finished_at string, result_summary string, error string"""

JOB_SUBMISSIONS = "seq bigint, received_at timestamp, idempotency_key string"

ACCESS_LINES = "seq bigint, line_text string"

TABLES = {
    "chat_log": CHAT_LOG,
    "raw_logs": RAW_LOGS,
    "chat_summaries": CHAT_SUMMARIES,
    "log_requests": LOG_REQUESTS,
    "stored_logs": STORED_LOGS,
    "receipts": RECEIPTS,
    "bronze_lines": BRONZE_LINES,
    "inbox_files": INBOX_FILES,
    "messages": MESSAGES,
    "search_requests": SEARCH_REQUESTS,
    "job_events": JOB_EVENTS,
    "access_lines": ACCESS_LINES,
    "job_submissions": JOB_SUBMISSIONS,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string. Nested structs are not supported."""
    return [field.split()[0] for field in schema.split(",")]
