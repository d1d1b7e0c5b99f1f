"""Parsing and reporting for the retry queue's JSON Lines files.

If any line is not a JSON object, its file is partially written or corrupt and is skipped entirely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.functions.text import is_blank
from quaylog.functions.times import parse_minute
from quaylog.operators.columns import with_json_fields
from quaylog.operators.ranking import rank_descending
from quaylog.workspace import broadcast_if_small

STATUSES = ["queued", "retrying", "deadletter", "done"]
ENTRY_FIELDS = {
    "type": "string",
    "status": "string",
    "attempt": "int",
    "max_attempts": "int",
    "next_try_at_gst": "string",
    "enqueued_at_gst": "string",
    "last_error": "string",
    "idempotency_key": "string",
}

_TIMESTAMP_COLUMNS = ["next_try_at_gst", "enqueued_at_gst"]


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into typed queue entries with an `is_object` flag."""
    non_blank = lines.filter(~is_blank(F.col("line_text")))
    return with_json_fields(non_blank, "line_text", ENTRY_FIELDS).drop("line_text")


def exclude_corrupt_files(entries: DataFrame) -> DataFrame:
    """Drop all entries from files that contain a malformed line."""
    corrupt_files = entries.filter(~F.col("is_object")).select("file_path").distinct()
    return entries.join(broadcast_if_small(corrupt_files), "file_path", "anti").drop(
        "is_object"
    )


def status_counts(entries: DataFrame) -> DataFrame:
    """Return a single row with the entry count for each status."""
    counts = [
        F.count_if(F.col("status") == status).alias(status) for status in STATUSES
    ]
    file_counts = entries.groupBy("file_path").agg(
        F.every("is_object").alias("whole"), *counts
    )
    totals = [F.coalesce(F.sum(status), F.lit(0)).alias(status) for status in STATUSES]
    return file_counts.filter("whole").agg(*totals)


def queue_view(entries: DataFrame) -> DataFrame:
    """Rank entries by next retry time, then enqueue time, latest first. Ties share a position."""
    valid_entries = exclude_corrupt_files(entries).withColumns(
        {name: parse_minute(F.col(name)) for name in _TIMESTAMP_COLUMNS}
    )
    ranked = rank_descending(valid_entries, _TIMESTAMP_COLUMNS, "position")
    ordered = ranked.orderBy("position", "file_path", "line_order")
    return ordered.select("position", *ENTRY_FIELDS).drop("enqueued_at_gst")
