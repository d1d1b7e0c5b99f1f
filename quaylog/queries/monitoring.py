"""Monitoring queries for queues, jobs, ingest lag, traffic and storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog.operators import access, jobs, log_store, retry_queue
from quaylog.operators.inventory import rank_files
from quaylog.plans import status
from quaylog.plans.jobs import JobStore
from quaylog.queries.folders import inbox_folder, whole_tree
from quaylog.schemas import TABLES
from quaylog.sinks.loads import content_load_id
from quaylog.sources.lines import read_lines
from quaylog.sources.listing import list_tree
from quaylog.sources.tables import read_table, table_path
from quaylog.streaming.monitoring import LiveJobStates, LiveTraffic
from quaylog.streaming.replay import replay
from quaylog.workspace import job_folder, materialize


def retry_queue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry queue entries, sorted by next retry time descending."""
    with inbox_folder(spark, data_dir, "queue") as folder:
        entries_df = materialize(_read_queue_entries(spark, folder))
    return retry_queue.queue_view(entries_df)


def load_queue_entries(
    spark: SparkSession, data_dir: str, first_lines: int = 0
) -> DataFrame:
    """Load queue entries with path and line number from each file's `first_lines` (0 for all)."""
    with inbox_folder(spark, data_dir, "queue") as folder:
        entries_df = status.read_queue_entries(
            spark, folder, first_lines or None, landed=True
        )
    prefixed_df = entries_df.withColumn(
        "file_path", F.concat(F.lit("queue/"), "file_path")
    )
    return prefixed_df.orderBy("file_path", "line_no")


def queue_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retry queue entries by status: queued, retrying, deadletter and done."""
    with inbox_folder(spark, data_dir, "queue") as folder:
        return materialize(
            retry_queue.status_counts(_read_queue_entries(spark, folder))
        )


def latest_append_logs(
    spark: SparkSession, data_dir: str, limit: int = 200
) -> DataFrame:
    """Read the logs from the latest single-record JSON files."""
    with inbox_folder(spark, data_dir, "appends", landed=False) as folder:
        logs_df = materialize(status.read_latest_appends(spark, folder, limit))
    return logs_df.withColumn("file_path", F.concat(F.lit("appends/"), "file_path"))


def submit_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Submit transform jobs idempotently, returning the stored response for an existing key."""
    store = JobStore(spark, job_folder(spark, "job-store", output))
    store.import_receipts(read_table(spark, data_dir, "receipts"))
    submissions_df = read_table(spark, data_dir, "job_submissions")
    return store.submit(submissions_df, content_load_id(submissions_df))


def job_status(
    spark: SparkSession, data_dir: str, job_id: str | None = None
) -> DataFrame:
    """Return the current state, timestamps and outcome of all transform jobs, or of `job_id`."""
    return jobs.summarize_jobs(read_table(spark, data_dir, "job_events"), job_id)


def job_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transform job wait times, run times and failures per day."""
    return jobs.daily_run_times(read_table(spark, data_dir, "job_events"))


def job_state_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job events and return the updated job counts per state."""
    pipeline = LiveJobStates(spark, job_folder(spark, "live-jobs"))
    replay(read_table(spark, data_dir, "job_events"), "seq", pipeline.follow)
    return pipeline.counts()


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed logs and queued jobs."""
    logs_df = read_table(spark, data_dir, "stored_logs")
    return jobs.health_counters(logs_df, read_table(spark, data_dir, "job_events"))


def recent_logs(
    spark: SparkSession,
    data_dir: str,
    limit: int = 200,
    since: str | None = "2025-01-01",
    group: str | None = "north",
) -> DataFrame:
    """Return the latest stored logs matching a group name substring, with JSON arrays parsed."""
    return log_store.newest_logs(
        read_table(spark, data_dir, "stored_logs"), limit, since, group
    )


def ingest_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingest lag per event date, which indicates when a day's KPI is complete."""
    return log_store.daily_lag(read_table(spark, data_dir, "stored_logs"))


def approx_ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of ingest lag per group."""
    return log_store.lag_percentiles(read_table(spark, data_dir, "stored_logs"))


def recent_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests in the last five access log lines, omitting API keys."""
    return access.latest_requests(read_table(spark, data_dir, "access_lines"))


def access_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access log and return the updated table of hourly counts per endpoint."""
    pipeline = LiveTraffic(spark, job_folder(spark, "live-traffic"))
    replay(read_table(spark, data_dir, "access_lines"), "seq", pipeline.follow)
    return pipeline.table.read()


def layer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all files, ranked by size within each storage layer."""
    with whole_tree(spark, data_dir) as root:
        files_df = materialize(list_tree(spark, root))
    return rank_files(files_df)


def largest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's ten largest tables by row count."""
    return status.rank_tables(
        spark, {name: table_path(data_dir, name) for name in TABLES}
    )


def _read_queue_entries(spark: SparkSession, folder: str) -> DataFrame:
    return retry_queue.parse_entries(
        read_lines(spark, folder, recursive=False, landed=True)
    )
