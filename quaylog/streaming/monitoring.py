"""Streaming jobs for job events and the access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quaylog.operators.access import ENDPOINT_HOUR, client_traffic, endpoint_traffic
from quaylog.operators.jobs import current_states
from quaylog.sinks.tables import AppendTable, UpsertTable
from quaylog.streaming.batches import for_each_load
from quaylog.streaming.tables import update_from_partial_aggregates

_JOBS_SCHEMA = "job_id string, state string, seq bigint"
_HOUR_KEY_SCHEMA = "hour_start timestamp_ntz, method string, path string"


class LiveJobStates:
    """The current state of every transform job, and the number of jobs in each state."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.jobs = UpsertTable(
            spark, f"{root}/jobs", _JOBS_SCHEMA, ["job_id"], ["seq"]
        )
        self._counts = AppendTable(spark, f"{root}/counts", "state string, jobs bigint")

    def follow(self, events_df: DataFrame) -> DataStreamWriter:
        """Return a writer that applies job events, which may arrive out of order."""
        return for_each_load(events_df, self.root, self._apply)

    def counts(self) -> DataFrame:
        """Return the number of `jobs` per `state`, omitting states with no jobs."""
        return self._counts.read()

    def _apply(self, events_df: DataFrame, load_id: str) -> None:
        self.jobs.upsert(current_states(events_df))
        self._counts.replace(
            self.jobs.read().groupBy("state").agg(F.count("*").alias("jobs"))
        )


class LiveTraffic:
    """Hourly request and client counts per endpoint. API keys are never stored."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        schema = (
            f"{_HOUR_KEY_SCHEMA}, requests bigint, clients bigint, without_key bigint"
        )
        path = f"{root}/traffic"
        self.table = UpsertTable(
            spark, path, schema, ENDPOINT_HOUR, by_day="hour_start"
        )

    def follow(self, lines_df: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the hours in each micro-batch, skipping malformed lines."""
        return for_each_load(lines_df, self.root, self._count)

    def _count(self, lines_df: DataFrame, load_id: str) -> None:
        partials_df = client_traffic(lines_df)
        update_from_partial_aggregates(
            self.table, f"{self.root}/clients", partials_df, endpoint_traffic, load_id
        )
