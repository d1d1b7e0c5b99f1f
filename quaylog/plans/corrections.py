"""Incremental propagation of corrections to the log store, silver and the daily KPI table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog import filesystem
from quaylog.functions.times import parse_minute, parse_utc, utc_ntz_to_instant
from quaylog.operators.admission import KEYED_LOGS, keyed_stored_logs
from quaylog.operators.columns import union_batches
from quaylog.operators.kpi import DAILY_KPI_SCHEMA, silver_kpi
from quaylog.operators.layers import SILVER_COLUMNS, dated_store_logs
from quaylog.operators.log_store import decode_log_lists
from quaylog.plans.ingest import IdempotentStore, corrected_logs
from quaylog.plans.silver import SilverTable
from quaylog.session import run_concurrently, task_count
from quaylog.sinks.loads import set_aside
from quaylog.sinks.tables import AppendTable
from quaylog.workspace import cached, materialize

_GRAIN = ["date", "group_name"]
_REPORT_COLUMNS = [
    "logs_before",
    "breaches_before",
    "logs_replaced",
    "logs_count",
    "total_sla_breaches",
]


class CorrectableLayers:
    """Log store, silver and daily KPI tables under `root`, reflecting only current log versions.

    The store is hash-partitioned by log id into `partitions`. Silver and the KPI table are
    partitioned by date and exclude logs without a valid event time.
    """

    def __init__(self, spark: SparkSession, root: str, partitions: int | None = None):
        self.spark = spark
        self.logs = IdempotentStore(spark, f"{root}/store", partitions).logs
        self.silver = SilverTable(spark, f"{root}/silver", partition_by=["date"])
        self.kpi = AppendTable(spark, f"{root}/kpi_daily", DAILY_KPI_SCHEMA)
        self._changes = AppendTable(
            spark, f"{root}/_unfinished", f"{KEYED_LOGS}, is_new boolean"
        )

    def rebuild(self, stored: DataFrame) -> None:
        """Fully rebuild all three tables from a log table."""
        set_aside(self.spark, self._changes.path)
        logs = keyed_stored_logs(stored)
        run_concurrently(
            self.spark,
            lambda: self.logs.replace(logs),
            lambda: self.silver.replace(_to_silver(logs)),
        )
        self.kpi.replace(self._daily_kpi(self.silver.read()), ["date"])

    def apply(self, requests: DataFrame) -> DataFrame:
        """Upsert valid requests by `request_id`.

        Only the affected store partitions and date partitions are rewritten. `seq` must increase
        across batches: a request that is not newer than its stored log is ignored. Changes are
        first recorded in a write-ahead log, and any left pending by a failed run are replayed
        before the new batch is applied.

        Returns the KPIs before and after, and the number of replaced logs, per date and group.
        """
        self._carry_through()
        with cached(corrected_logs(requests)) as incoming:
            self._changes.replace(
                _changes(incoming, self.logs.read(only=incoming.select("id")))
            )
        kpi_before = self.kpi.read().toDF(*_GRAIN, "logs_before", "breaches_before")
        replaced = dated_store_logs(self._changes.read().filter(~F.col("is_new")))
        replaced = replaced.groupBy(*_GRAIN).agg(F.count("*").alias("logs_replaced"))
        snapshot = materialize(union_batches([kpi_before, replaced]))
        self._carry_through()

        totals = (F.zeroifnull(F.sum(name)).alias(name) for name in _REPORT_COLUMNS)
        return materialize(
            union_batches([snapshot, self.kpi.read()]).groupBy(*_GRAIN).agg(*totals)
        )

    def _carry_through(self) -> None:
        """Apply any pending changes. Every step is idempotent."""
        if not filesystem.exists(self.spark, self._changes.path):
            return
        changes = self._changes.read()
        run_concurrently(
            self.spark,
            lambda: self.logs.upsert(changes.filter("is_new")),
            lambda: self._rewrite_days(changes),
        )
        set_aside(self.spark, self._changes.path)

    def _rewrite_days(self, changes: DataFrame) -> None:
        affected_dates = (
            dated_store_logs(changes).select(F.col("date").cast("string")).distinct()
        )
        days = [day for (day,) in affected_dates.collect()]
        self.silver.logs.recover()
        unchanged = self.silver.read_days(days).join(changes.select("id"), "id", "anti")
        self.silver.replace_days(
            unchanged.unionByName(_to_silver(changes.filter("is_new"))), days
        )
        self.kpi.overwrite(self._daily_kpi(self.silver.read_days(days)), ["date"], days)

    def _daily_kpi(self, silver: DataFrame) -> DataFrame:
        return silver_kpi(silver).repartitionById(
            task_count(self.spark), F.unix_date("date")
        )


def _changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new or newer incoming logs (`is_new`) and the stored versions they supersede."""
    versions = stored.groupBy("id").agg(F.max("seq").alias("stored_seq"))
    is_newer = F.coalesce(F.col("seq") > F.col("stored_seq"), F.lit(True))
    upserts = incoming.join(versions, "id", "left").filter(is_newer).drop("stored_seq")
    superseded = stored.join(upserts.select("id"), "id", "semi")
    return upserts.withColumn("is_new", F.lit(True)).unionByName(
        superseded.withColumn("is_new", F.lit(False))
    )


def _to_silver(logs: DataFrame) -> DataFrame:
    timestamps = {
        "event_time": parse_minute(F.col("date_gst")),
        "created_at": utc_ntz_to_instant(parse_utc(F.col("created_at"))),
    }
    return (
        decode_log_lists(dated_store_logs(logs))
        .withColumns(timestamps)
        .select(*SILVER_COLUMNS)
    )
