"""DuckDB SQL fragments shared by the reference queries."""

import hashlib


def json_object(expr: str) -> str:
    """Build SQL that parses `expr` as JSON, or yields null if it is not a single valid object."""
    return f"""CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT'
        THEN TRY_CAST({expr} AS JSON) END"""


def json_string(field: str, document: str = "j") -> str:
    """Build SQL that extracts a JSON field, or yields null if it is not a string."""
    return f"""CASE WHEN json_type({document}, '$.{field}') = 'VARCHAR'
        THEN {document} ->> '$.{field}' END"""


def json_integer(field: str, document: str = "j", data_type: str = "BIGINT") -> str:
    """Build SQL that extracts a JSON field, or yields null if it is not an integer."""
    return f"""CASE WHEN json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST({document} ->> '$.{field}' AS {data_type}) END"""


def json_strings(expr: str) -> str:
    """Build SQL that extracts a JSON array of strings, or yields null for any other value."""
    return f"""CASE WHEN json_type({expr}) = 'ARRAY'
        AND len(list_filter(json_type({expr}, '$[*]'), lambda kind: kind <> 'VARCHAR')) = 0
        THEN json_extract_string({expr}, '$[*]') END"""


def parse_json_list(expr: str) -> str:
    """Build SQL that parses `expr` as a JSON string array, or yields an empty list if invalid."""
    return f"coalesce({json_strings(f'TRY_CAST({expr} AS JSON)')}, [])"


_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"


def _strict_cast(expr: str, pattern: str, data_type: str = "TIMESTAMP") -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000')
        THEN TRY_CAST({expr} AS {data_type}) END"""


def parse_date(expr: str) -> str:
    """Build SQL that parses a ``YYYY-MM-DD`` date."""
    return _strict_cast(expr, _DATE_PATTERN, "DATE")


def parse_minute_timestamp(expr: str) -> str:
    """Build SQL that parses a ``YYYY-MM-DD HH:MM`` timestamp."""
    return _strict_cast(expr, f"{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}")


def parse_second_timestamp(expr: str, separator: str = "T", ending: str = "") -> str:
    """Build SQL that parses ``YYYY-MM-DDTHH:MM:SS``, with regexes for the separator and suffix."""
    return _strict_cast(
        expr, rf"{_DATE_PATTERN}{separator}{_HOUR_MINUTE_PATTERN}:[0-5]\d{ending}"
    )


def parse_utc_timestamp(expr: str) -> str:
    """Build SQL that parses a UTC timestamp.

    Accepts ``T`` or a space as the separator, optional fractional seconds and an optional ``Z``.
    """
    return parse_second_timestamp(expr, "[T ]", r"(\.\d+)?Z?")


def signature(body: str, secret: str) -> str:
    """Build SQL for the Base64 HMAC-SHA256 of `body`. `secret` must fit in one 64-byte block."""
    key = secret.encode().ljust(hashlib.sha256().block_size, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in key).hex() for pad in (0x36, 0x5C)
    )
    inner_digest = f"unhex(sha256(unhex('{inner_key}') || encode({body})))"
    return f"to_base64(unhex(sha256(unhex('{outer_key}') || {inner_digest})))"


# Unicode whitespace, for use inside a regex character class.
WHITE_SPACE = r"\t-\r\x{85}\pZ"

SILVER_CTES = f"""
bronze AS (SELECT seq, {json_object("line_text")} AS j FROM bronze_lines),
bronze_typed AS (
    SELECT coalesce({json_string("id")}, {json_string("request_id")}) AS id,
           {json_string("group_name")} AS group_name,
           {parse_minute_timestamp(json_string("date_gst"))} AS event_time,
           {parse_utc_timestamp(json_string("created_at"))} AS created_at,
           {json_string("summary")} AS summary,
           {json_strings("(j -> '$.top_keywords')")} AS top_keywords,
           {json_integer("sla_breaches")} AS sla_breaches,
           {json_strings("(j -> '$.attachments')")} AS attachments
    FROM bronze),
silver AS (
    SELECT id, coalesce(event_time, created_at + INTERVAL 4 HOUR)::DATE AS date, * EXCLUDE (id)
    FROM bronze_typed
    WHERE group_name IS NOT NULL AND summary IS NOT NULL AND created_at IS NOT NULL)"""

SLA_LOG_CTE = "sla_log AS (SELECT * FROM raw_logs WHERE date_gst IS NOT NULL)"

KPI_MEASURES = """
    count(*) AS logs_count, coalesce(sum(sla_breaches), 0)::BIGINT AS total_sla_breaches"""
