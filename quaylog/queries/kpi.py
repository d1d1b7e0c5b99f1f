"""Queries that compute, filter, export and forecast the daily KPI."""

from pyspark.sql import DataFrame, SparkSession

from quaylog.models.forecast import forecast_kpi
from quaylog.operators import kpi
from quaylog.operators.columns import union_batches
from quaylog.operators.layers import (
    validate_bronze,
    dated_store_logs,
    silver_logs,
    sla_logs,
)
from quaylog.plans import kpi as serving
from quaylog.plans.silver import SilverTable
from quaylog.plans.warehouse import csv_to_report
from quaylog.queries.folders import bronze_tree, inbox_folder
from quaylog.queries.ingest import SAMPLE_SECRET
from quaylog.sinks.csv_files import write_csv
from quaylog.sinks.parquet import replace_table
from quaylog.sources.tables import read_table
from quaylog.streaming.daily_kpi import LiveDailyKpi
from quaylog.streaming.live_ingest import LiveIngest
from quaylog.streaming.replay import replay
from quaylog.workspace import job_folder


def kpi_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count logs and SLA breaches per day and group, publish as v_kpi_daily and export to CSV."""
    root = job_folder(spark, "kpi", output)
    published_df = serving.publish_kpi(
        kpi.daily_kpi(_read_sla_logs(spark, data_dir)), root
    )
    write_csv(published_df, f"{root}/kpi_report")
    return published_df


def kpi_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily KPI report, newest first, with unknown breach counts as null, not zero."""
    return kpi.daily_report(_read_sla_logs(spark, data_dir))


def query_kpi(
    spark: SparkSession,
    data_dir: str,
    since: str | None = "2025-01-01 12:00",
    until: str | None = "2025-01-31",
    group: str | None = "North",
) -> DataFrame:
    """Filter the daily KPI by date range (whole days) and group name substring."""
    return kpi.filter_kpi(
        kpi.daily_kpi(_read_sla_logs(spark, data_dir)), since, until, group
    )


def recent_kpi(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ten latest daily KPI rows, publishing the table first if it does not exist."""
    root = job_folder(spark, "kpi", output)
    if serving.find_published_kpi(spark, root) is None:
        replace_table(
            kpi.daily_kpi(_read_sla_logs(spark, data_dir)),
            f"{root}/{serving.KPI_NAMES[-1]}",
        )
    return kpi.latest_kpi(serving.read_published_kpi(spark, root))


def kpi_from_published_view(
    spark: SparkSession,
    data_dir: str,
    since: str | None = None,
    until: str | None = None,
    group: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the warehouse layers from the message CSVs, then query the published KPI view."""
    root = job_folder(spark, "warehouse", output)
    with inbox_folder(spark, data_dir, "input") as folder:
        csv_to_report(spark, folder, root, landed=True)
    return serving.best_available_kpi(
        spark, root, since=since, until=until, group=group
    )


def kpi_from_stored_silver(
    spark: SparkSession,
    data_dir: str,
    since: str | None = "2025-01-09 12:00",
    until: str | None = "2025-01-22",
    group: str | None = "North",
    output: str | None = None,
) -> DataFrame:
    """Write silver partitioned by date, then query the KPI with partition pruning."""
    root = job_folder(spark, "silver", output)
    bronze_df = validate_bronze(read_table(spark, data_dir, "bronze_lines"))
    SilverTable(spark, root, partition_by=["date"]).rebuild(bronze_df)
    return serving.stored_silver_kpi(spark, root, since, until, group)


def kpi_daily_keywords(
    spark: SparkSession,
    data_dir: str,
    since: str | None = None,
    until: str | None = None,
    group: str | None = None,
) -> DataFrame:
    """Compute the daily KPI directly from silver, with a count of distinct keyword lists."""
    return kpi.silver_kpi_with_keywords(
        _read_silver_logs(spark, data_dir), since, until, group
    )


def logs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver logs per day, newest first."""
    return kpi.daily_log_counts(_read_silver_logs(spark, data_dir))


def kpi_by_ingest_time(
    spark: SparkSession,
    data_dir: str,
    since: str | None = "2025-01-01",
    until: str | None = "2025-01-31",
    group: str | None = "north",
) -> DataFrame:
    """Filter stored logs by ingest time and aggregate the daily KPI by event date."""
    return kpi.store_kpi_by_arrival(
        read_table(spark, data_dir, "stored_logs"), since, until, group
    )


def kpi_by_event_time(
    spark: SparkSession,
    data_dir: str,
    since: str | None = "2025-01-01 12:00",
    group: str | None = None,
) -> DataFrame:
    """Return the latest 1,000 daily KPI rows for stored logs since the given event time."""
    return kpi.store_kpi(
        read_table(spark, data_dir, "stored_logs"), since, group, limit=1000
    )


def kpi_best_available(
    spark: SparkSession,
    data_dir: str,
    since: str | None = "2025-01-01",
    until: str | None = "2025-01-31",
    group: str | None = "North",
) -> DataFrame:
    """Union the results of one KPI query as each layer becomes available: store, silver, view."""
    logs_df = read_table(spark, data_dir, "stored_logs")
    root = job_folder(spark, "layers")

    def query_best_layer() -> DataFrame:
        return serving.best_available_kpi(spark, root, logs_df, since, until, group)

    results = [query_best_layer()]
    replace_table(dated_store_logs(logs_df), f"{root}/silver")
    results.append(query_best_layer())
    replace_table(
        kpi.daily_kpi(_read_sla_logs(spark, data_dir)), f"{root}/{serving.KPI_VIEW}"
    )
    return union_batches([*results, query_best_layer()])


def export_kpi_csv(
    spark: SparkSession,
    data_dir: str,
    since: str | None = None,
    group: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the log store's full daily KPI to CSV and read it back as a dashboard would."""
    folder = job_folder(spark, "kpi-export", output)
    serving.export_store_kpi(
        read_table(spark, data_dir, "stored_logs"), folder, since, group
    )
    return serving.read_kpi_export(spark, folder)


def export_log_rows_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each stored log's timestamps, group and breach count to a sorted CSV."""
    logs_df = read_table(spark, data_dir, "stored_logs")
    return serving.export_log_rows(logs_df, job_folder(spark, "log-export", output))


def refresh_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze lines, including late data, and return the updated daily KPI table."""
    pipeline = LiveDailyKpi(spark, job_folder(spark, "live-kpi"))
    bronze_df = read_table(spark, data_dir, "bronze_lines")
    replay(bronze_df, "seq", pipeline.follow, as_lines=True)
    return pipeline.table.read()


def ingest_to_live_kpi(
    spark: SparkSession, data_dir: str, secret: str | None = SAMPLE_SECRET
) -> DataFrame:
    """Stream requests into the bronze directory and update the daily KPI from its files."""
    with bronze_tree(spark, data_dir) as bronze_dir:
        root = job_folder(spark, "live-ingest")
        pipeline = LiveIngest(spark, root, bronze_dir, secret, pattern="*", landed=True)
        pipeline.store.import_logs(read_table(spark, data_dir, "stored_logs"))
        replay(read_table(spark, data_dir, "log_requests"), "seq", pipeline.follow)
    return pipeline.kpi.table.read()


def forecast_daily_kpi(
    spark: SparkSession, data_dir: str, first_day: str = "2025-02-03"
) -> DataFrame:
    """Forecast seven days of log and breach counts per group, using logs before `first_day`."""
    return forecast_kpi(read_table(spark, data_dir, "raw_logs"), first_day)


def _read_sla_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sla_logs(read_table(spark, data_dir, "raw_logs"))


def _read_silver_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_logs(read_table(spark, data_dir, "bronze_lines"))
