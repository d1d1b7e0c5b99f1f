"""Derive the state of transform jobs by aggregating their events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.functions.text import empty_to_null
from quaylog.functions.times import parse_iso, precise_utc_text, seconds_between
from quaylog.operators.columns import with_json_field, with_json_fields
from quaylog.operators.merges import first_per_key, salted_left_join
from quaylog.operators.requests import deterministic_id

TIMESTAMP_COLUMNS = ["queued_at", "started_at", "finished_at"]

ADMITTED_SCHEMA = """
    seq bigint, idempotency_key string, job_id string, queued_at string, first_seq bigint,
    response_json string"""

_MICROS_PER_SECOND = 1_000_000


def submission_key() -> Column:
    """Return a submission's idempotency key, generating one if it is null or empty."""
    fallback_key = deterministic_id("job key", "seq", F.unix_micros("received_at"))
    return F.coalesce(empty_to_null(F.col("idempotency_key")), fallback_key).alias(
        "idempotency_key"
    )


def admit_submissions(submissions_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Build idempotent responses to job submissions (seq, received_at, idempotency_key).

    Adds response_json, plus job_id and queued_at for submissions that create a job. A duplicate
    key creates no job and replays the original response, either from `receipts_df` or from the
    submission in this batch identified by first_seq.
    """
    key = submission_key()
    candidates_df = submissions_df.select(
        "seq",
        key,
        deterministic_id("job", key).alias("job_id"),
        precise_utc_text(F.col("received_at")).alias("queued_at"),
    )
    response = F.to_json(
        F.struct(F.lit("accepted").alias("status"), "job_id", "queued_at")
    )
    new_responses_df = candidates_df.select(
        "idempotency_key", "seq", response.alias("response_json")
    )

    # Stored receipts have a null seq, so they sort before all new submissions.
    responses_df = new_responses_df.unionByName(
        receipts_df.drop("created_at"), allowMissingColumns=True
    )
    first_responses_df = first_per_key(responses_df, ["idempotency_key"], ["seq"])
    first_responses_df = first_responses_df.withColumnRenamed("seq", "first_seq")
    joined_df = salted_left_join(
        candidates_df, first_responses_df, ["idempotency_key"], spread_by="seq"
    )
    is_new_job = F.col("seq") == F.col("first_seq")
    new_job_cols = {
        name: F.when(is_new_job, F.col(name)) for name in ("job_id", "queued_at")
    }
    return joined_df.withColumns(new_job_cols).select(
        *candidates_df.columns, "first_seq", "response_json"
    )


def submission_responses(admitted_df: DataFrame) -> DataFrame:
    """Return each submission's response. stored_response is set when a receipt is replayed."""
    field_types = dict.fromkeys(["status", "job_id", "queued_at"], "string")
    return with_json_fields(admitted_df, "response_json", field_types).select(
        "seq",
        (~F.col("seq").eqNullSafe(F.col("first_seq"))).alias("replayed"),
        "first_seq",
        *field_types,
        F.when(F.col("first_seq").isNull(), F.col("response_json")).alias(
            "stored_response"
        ),
    )


def current_states(events_df: DataFrame) -> DataFrame:
    """Return job_id, state and seq of each job's latest event. Also accepts its own output."""
    latest_state = F.max_by("state", "seq").alias("state")
    return events_df.groupBy("job_id").agg(latest_state, F.max("seq").alias("seq"))


def summarize_jobs(events_df: DataFrame, job_id: str | None = None) -> DataFrame:
    """Return the state, timestamps, outcome and outcome message for all jobs or for `job_id`."""
    jobs_df = _aggregate_events(
        events_df if job_id is None else events_df.filter(F.col("job_id") == job_id)
    )
    parsed_df = with_json_field(jobs_df, "error", "message", "string", "failure")
    parsed_df = with_json_field(
        parsed_df, "result_summary", "message", "string", "success"
    )
    return parsed_df.select(
        *jobs_df.columns, F.coalesce("failure", "success").alias("message")
    )


def _aggregate_events(events_df: DataFrame) -> DataFrame:
    """Aggregate per job, keeping the last non-null timestamps as each event sets only its own."""
    return events_df.groupBy("job_id").agg(
        F.max_by("state", "seq").alias("state"),
        *(
            F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c)
            for c in TIMESTAMP_COLUMNS
        ),
        F.max_by("result_summary", "seq").alias("result_summary"),
        F.max_by("error", "seq").alias("error"),
    )


def daily_run_times(events_df: DataFrame) -> DataFrame:
    """Aggregate job counts, failures, wait times and run times by the UTC date of queued_at."""
    queued_at, started_at, finished_at = (
        parse_iso(F.col(name)) for name in TIMESTAMP_COLUMNS
    )
    # Use whole microseconds: unlike fractional seconds, their sum does not depend on row order.
    durations_df = _aggregate_events(events_df).select(
        queued_at.cast("date").alias("day"),
        "state",
        (seconds_between(queued_at, started_at) * _MICROS_PER_SECOND)
        .cast("double")
        .alias("wait"),
        (seconds_between(started_at, finished_at) * _MICROS_PER_SECOND)
        .cast("double")
        .alias("run"),
    )
    return durations_df.groupBy("day").agg(
        F.count("*").alias("jobs"),
        F.count_if(F.col("state") == "failed").alias("failed_jobs"),
        (F.avg("wait") / _MICROS_PER_SECOND).alias("mean_wait_seconds"),
        (F.avg("run") / _MICROS_PER_SECOND).alias("mean_run_seconds"),
        (F.max("run") / _MICROS_PER_SECOND).alias("max_run_seconds"),
    )


def health_counters(logs_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return one row with processed (log count) and queue_depth (queued job count)."""
    queued_df = current_states(events_df).filter(F.col("state") == "queued")
    combined_df = logs_df.select(F.lit(True).alias("is_log")).union(
        queued_df.select(F.lit(False))
    )
    return combined_df.agg(
        F.count_if("is_log").alias("processed"),
        F.count_if(~F.col("is_log")).alias("queue_depth"),
    )
