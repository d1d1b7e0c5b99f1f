"""Transformations between storage layers: CSV to raw to SLA, and requests to bronze to silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.functions.text import is_blank, parse_integer
from quaylog.functions.times import (
    parse_minute,
    parse_utc,
    utc_ntz_to_instant,
    utc_text,
    utc_to_local,
)
from quaylog.operators.columns import decode_lists, with_computed, with_json_fields
from quaylog.operators.requests import BODY_FIELDS
from quaylog.schemas import CHAT_SUMMARIES, RAW_LOGS, column_names

RAW_COLUMNS = column_names(RAW_LOGS)

SUMMARY_EXPORT_COLUMNS = [
    *column_names(CHAT_SUMMARIES),
    "created_at",
    "idempotency_key",
    "processed_status",
]
SUMMARY_LIST_COLUMNS = ["top_keywords", "attachments", "top_senders"]

# Superset schema for all bronze formats: landed by event day, by ingest day or written manually.
BRONZE_FIELDS = {
    **BODY_FIELDS,
    "id": "string",
    "sender": "string",
    "created_at": "string",
}

SILVER_SCHEMA = """
    id string, date date, group_name string, event_time timestamp_ntz, created_at timestamp,
    summary string, top_keywords array<string>, sla_breaches bigint, attachments array<string>"""
SILVER_COLUMNS = column_names(SILVER_SCHEMA)


def parse_raw_records(records: DataFrame) -> DataFrame:
    """Parse CSV records into raw logs, dropping headers and rows with malformed times or counts."""
    parsed_columns = {
        "date_gst": parse_minute(F.col("date_gst")),
        "sla_breaches": parse_integer(F.col("sla_breaches")),
    }
    for name, value in parsed_columns.items():
        records = records.filter(F.col(name).isNull() | value.isNotNull())
    return records.withColumns(parsed_columns)


def sla_logs(raw: DataFrame) -> DataFrame:
    """Return the raw logs that have an event time. All SLA metrics are computed from these."""
    return raw.select(*RAW_COLUMNS).filter(F.col("date_gst").isNotNull())


def parse_summary_records(records: DataFrame) -> DataFrame:
    """Parse the list columns and breach count of exported chat summaries."""
    parsed = records.withColumn("sla_breaches", parse_integer(F.col("sla_breaches")))
    return decode_lists(parsed, SUMMARY_LIST_COLUMNS)


def to_bronze_records(requests: DataFrame) -> DataFrame:
    """Build bronze records from requests that have a group, a summary and a valid event time.

    Bronze preserves the source payload, so other fields are variants with their original types.
    """
    fields = dict.fromkeys([*BODY_FIELDS, "signature"], "variant")
    fields.update(date_gst="string", group_name="string", summary="string")
    records = with_json_fields(requests, "raw_body", fields)
    with_event_time = with_computed(records, event_time=parse_minute(F.col("date_gst")))
    valid = with_event_time.dropna(subset=["event_time", "group_name", "summary"])
    return valid.select(
        *fields, "seq", utc_text(F.col("received_at")).alias("created_at")
    )


def validate_bronze(lines: DataFrame) -> DataFrame:
    """Add the silver columns and `problem` (the rejection reason, or null) to bronze lines.

    If a log has no valid event time, its date falls back to the local arrival date.
    """
    records = with_computed(
        with_json_fields(lines, "line_text", BRONZE_FIELDS),
        event_time=parse_minute(F.col("date_gst")),
        arrival=parse_utc(F.col("created_at")),
    )
    rejection_reason = (
        F.when(~F.col("is_object"), "not a JSON object")
        .when(F.col("group_name").isNull(), "no group_name")
        .when(F.col("summary").isNull(), "no summary")
        .when(F.col("arrival").isNull(), "no real created_at")
    )
    derived_columns = {
        "id": F.coalesce("id", "request_id"),
        "date": F.coalesce("event_time", utc_to_local(F.col("arrival"))).cast("date"),
        "created_at": utc_ntz_to_instant(F.col("arrival")),
        "problem": rejection_reason,
    }
    return records.withColumns(derived_columns).select(
        *lines.columns, *SILVER_COLUMNS, "problem"
    )


def valid_logs(validated: DataFrame) -> DataFrame:
    """Return the bronze lines that passed validation as silver logs, without deduplicating."""
    return validated.filter(F.col("problem").isNull()).select(*SILVER_COLUMNS)


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return non-blank bronze lines that failed validation, with their file path and reason."""
    rejected = validated.filter(
        F.col("problem").isNotNull() & ~is_blank(F.col("line_text"))
    )
    return rejected.select("file_path", "line_text", "problem")


def silver_logs(lines: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame of bronze lines to silver logs."""
    return valid_logs(validate_bronze(lines))


def dated_store_logs(logs: DataFrame) -> DataFrame:
    """Add the event date to stored logs, dropping those without a valid event time."""
    with_date = logs.withColumn("date", parse_minute(F.col("date_gst")).cast("date"))
    return with_date.filter(F.col("date").isNotNull())


def bronze_messages(lines: DataFrame) -> DataFrame:
    """Convert each JSON object line to a searchable message, even if its event time is invalid.

    Input columns other than `line_text` are passed through.
    """
    records = with_json_fields(lines, "line_text", BRONZE_FIELDS).filter("is_object")
    event_time = parse_minute(F.col("date_gst"))
    return records.select(
        *(name for name in lines.columns if name != "line_text"),
        F.coalesce("id", "request_id").alias("id"),
        event_time.alias("date_gst"),
        "group_name",
        "sender",
        F.col("summary").alias("body"),
        F.coalesce("sla_breaches", F.lit(0)).alias("sla_breaches"),
        event_time.cast("date").cast("string").alias("date"),
    )


def reconcile(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the request ids whose row counts differ between the log store and bronze."""
    bronze_records = with_json_fields(lines, "line_text", {"request_id": "string"})
    request_ids = stored.select(
        "request_id", F.lit(True).alias("in_store")
    ).unionByName(bronze_records.select("request_id", F.lit(False).alias("in_store")))
    counts = (
        request_ids.filter(F.col("request_id") != "")
        .groupBy("request_id")
        .agg(
            F.count_if("in_store").alias("store_rows"),
            F.count_if(~F.col("in_store")).alias("bronze_rows"),
        )
    )
    store_count = F.col("store_rows")
    bronze_count = F.col("bronze_rows")
    mismatch_type = (
        F.when(bronze_count < store_count, "missing_in_bronze")
        .when(store_count == 0, "missing_in_store")
        .otherwise("repeated_in_bronze")
    )
    return counts.filter(store_count != bronze_count).withColumn(
        "problem", mismatch_type
    )


def logs_missing_from_bronze(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the stored logs that have no matching bronze line.

    The join key is the request id or, for logs without one, the event time, group and arrival time.
    """
    fallback_columns = ["date_gst", "group_name", "created_at"]
    id_key = F.when(F.col("request_id") != "", F.array("request_id"))
    records = with_json_fields(
        lines, "line_text", dict.fromkeys(["request_id", *fallback_columns], "string")
    )
    bronze_keys = records.select(
        F.explode(F.array(id_key, F.array(*fallback_columns))).alias("identity")
    )
    keyed_logs = stored.withColumn(
        "identity", F.coalesce(id_key, F.array(*fallback_columns))
    )
    return keyed_logs.join(bronze_keys.distinct(), "identity", "left_anti").drop(
        "identity"
    )
