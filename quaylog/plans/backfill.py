"""Backfill of the bronze layer from the log store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.functions.times import parse_minute
from quaylog.operators.admission import LOG_CONTENT
from quaylog.operators.layers import logs_missing_from_bronze
from quaylog.operators.log_store import decode_log_lists
from quaylog.sinks.bronze import land_by_event_day, read_landed
from quaylog.sinks.loads import load_folder, generate_load_id
from quaylog.sources.lines import JSON_LINES_FILES, read_lines
from quaylog.workspace import materialize


def backfill_missing_logs(
    stored: DataFrame,
    bronze_path: str,
    pattern: str = JSON_LINES_FILES,
    landed: bool = False,
) -> DataFrame:
    """Mask and write the stored logs that are missing from bronze. The backfill is idempotent.

    Returns one row per missing log. Written logs have status "added" and the values read back from
    bronze. Logs without a valid event time cannot be partitioned and are skipped with status
    "bad_date". Each log's `id` is written as its `seq`.
    """
    spark = stored.sparkSession
    load_id = generate_load_id()
    missing = materialize(
        logs_missing_from_bronze(
            stored, read_lines(spark, bronze_path, pattern, landed=landed)
        )
    )
    has_event_time = parse_minute(F.col("date_gst")).isNotNull()
    records = decode_log_lists(missing.filter(has_event_time))
    land_by_event_day(
        records.select("request_id", *LOG_CONTENT, F.col("id").alias("seq")),
        bronze_path,
        load_id,
    )

    written = read_landed(spark, load_folder(bronze_path, load_id)).withColumnRenamed(
        "seq", "id"
    )
    id_columns = ["id", "request_id", "group_name"]
    added = written.select(
        *id_columns, F.lit("added").alias("status"), "day", "group_slug", "summary"
    )
    skipped = missing.filter(~has_event_time).select(
        *id_columns, F.lit("bad_date").alias("status")
    )
    return added.unionByName(skipped, allowMissingColumns=True)
