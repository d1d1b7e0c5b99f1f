"""Publish, export and query the daily KPI table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog.operators import kpi
from quaylog.plans.ingest import LogStore
from quaylog.plans.silver import SilverTable
from quaylog.schemas import column_names
from quaylog.sinks.csv_files import write_csv
from quaylog.sinks.parquet import replace_table
from quaylog.sources.csv_files import read_csv_export
from quaylog.sources.tables import empty_table, read_if_present

KPI_VIEW = "v_kpi_daily"
KPI_NAMES = (KPI_VIEW, "kpi_daily")

LOG_ROWS_SCHEMA = (
    "date_gst string, group_name string, sla_breaches bigint, created_at string"
)


def publish_kpi(daily_kpi: DataFrame, root: str, name: str = KPI_VIEW) -> DataFrame:
    """Write the daily KPI table to ``<root>/<name>`` so that any session can read it.

    Also registers it as a temp view called `name`. A failed write leaves the previous table intact.
    """
    published = replace_table(
        daily_kpi.select(*column_names(kpi.DAILY_KPI_SCHEMA)), f"{root}/{name}"
    )
    published.createOrReplaceTempView(name)
    return published


def find_published_kpi(spark: SparkSession, root: str) -> DataFrame | None:
    """Return the first table in `KPI_NAMES` that exists under `root`, or None."""
    tables = (read_if_present(spark, f"{root}/{name}") for name in KPI_NAMES)
    return next((table for table in tables if table is not None), None)


def read_published_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Return the published daily KPI table, or an empty DataFrame if there is none."""
    table = find_published_kpi(spark, root)
    return empty_table(spark, kpi.DAILY_KPI_SCHEMA) if table is None else table


def best_available_kpi(
    spark: SparkSession,
    root: str,
    store: DataFrame | None = None,
    since: str | None = None,
    until: str | None = None,
    group: str | None = None,
) -> DataFrame:
    """Query KPIs from the published view under `root`, falling back to silver, then the log store.

    All sources return the same schema, and the `layer` column identifies the one used. The store
    filters on arrival time and matches `group` case-insensitively. Only silver counts keyword lists.
    """
    if (view := find_published_kpi(spark, root)) is not None:
        layer = "view"
        kpi_df = kpi.pad_keyword_count(kpi.filter_kpi(view, since, until, group))
    elif (silver := _find_silver(spark, f"{root}/silver")) is not None:
        layer = "silver"
        kpi_df = kpi.silver_kpi_with_keywords(silver, since, until, group)
    else:
        logs = LogStore(spark, f"{root}/store").logs.read() if store is None else store
        layer = "store"
        kpi_df = kpi.store_kpi_by_arrival(logs, since, until, group)
    return kpi_df.select(
        F.lit(layer).alias("layer"),
        F.col("date").cast("string"),
        "group_name",
        "logs_count",
        F.coalesce("total_sla_breaches", F.lit(0)).alias("total_sla_breaches"),
        "unique_keywords_count",
    )


def _find_silver(spark: SparkSession, path: str) -> DataFrame | None:
    """Read `path` as a `SilverTable` or a plain Parquet table of dated logs; None if missing."""
    table = SilverTable(spark, path)
    return table.read() if table.logs.loads() else read_if_present(spark, path)


def stored_silver_kpi(
    spark: SparkSession,
    silver_path: str,
    since: str | None = None,
    until: str | None = None,
    group: str | None = None,
) -> DataFrame:
    """Compute KPIs from a `SilverTable`, scanning only the requested date partitions."""
    return kpi.silver_kpi_with_keywords(
        SilverTable(spark, silver_path).read(), since, until, group
    )


def export_store_kpi(
    logs: DataFrame, folder: str, since: str | None = None, group: str | None = None
) -> None:
    """Export the log store's daily KPIs as CSV, newest first and with no row limit."""
    write_csv(kpi.store_kpi(logs, since, group), folder)


def read_kpi_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `export_store_kpi`, or return an empty DataFrame if it is missing."""
    return read_csv_export(spark, folder, kpi.STORE_KPI_SCHEMA)


def export_log_rows(logs: DataFrame, folder: str) -> DataFrame:
    """Export and return each log's timestamps, group and breach count, latest event first."""
    write_csv(
        logs.orderBy(F.desc("date_gst"), "id").select(*column_names(LOG_ROWS_SCHEMA)),
        folder,
    )
    return read_csv_export(logs.sparkSession, folder, LOG_ROWS_SCHEMA)
