"""Storage and submission of transform jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog.operators import jobs
from quaylog.schemas import JOB_EVENTS, RECEIPTS
from quaylog.session import run_concurrently
from quaylog.sinks.loads import BASE_LOAD
from quaylog.sinks.tables import AppendTable, BucketedTable


class JobStore:
    """Job events and receipts under `root`. Each idempotency key starts one job and never expires.

    As with ingestion, responses are persisted first and the tables are populated from them, so
    retrying a load completes it without creating duplicates.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.events = AppendTable(spark, f"{root}/job_events", JOB_EVENTS)
        path = f"{root}/receipts"
        self.receipts = BucketedTable(spark, path, RECEIPTS, "idempotency_key", buckets)
        self._answers = AppendTable(spark, f"{root}/job_answers", jobs.ADMITTED_SCHEMA)

    def import_receipts(self, receipts: DataFrame) -> None:
        """Seed the store with previously issued receipts."""
        self.receipts.append(receipts, BASE_LOAD)

    def submit(self, submissions: DataFrame, load_id: str) -> DataFrame:
        """Return a response per submission. Each new key enqueues a job and stores a receipt."""
        existing_receipts = self.receipts.matching(
            submissions.select(jobs.submission_key())
        )
        self._answers.append(
            jobs.admit_submissions(submissions, existing_receipts), load_id
        )
        admitted = self._answers.read_load(load_id)

        new_jobs = admitted.filter(F.col("job_id").isNotNull())
        events = new_jobs.select(
            "seq", "job_id", F.lit("queued").alias("state"), "queued_at"
        )
        created_at = F.col("queued_at").alias("created_at")
        receipts = new_jobs.select("idempotency_key", "response_json", created_at)
        run_concurrently(
            self.spark,
            lambda: self.events.append(events, load_id),
            lambda: self.receipts.append(receipts, load_id),
        )
        return jobs.submission_responses(admitted)

    def compact(self) -> None:
        """Compact small loads in the event and receipt tables. Run only between submissions."""
        run_concurrently(self.spark, self.events.compact, self.receipts.compact)
