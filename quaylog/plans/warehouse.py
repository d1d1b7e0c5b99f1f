"""Load CSV folders into the raw and SLA tables, and run user-defined SQL transforms on them."""

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quaylog import filesystem
from quaylog.operators import layers
from quaylog.operators.kpi import newest_first
from quaylog.plans.kpi import KPI_VIEW, publish_kpi
from quaylog.session import run_concurrently, escape_sql_string
from quaylog.sinks.csv_files import write_csv
from quaylog.sinks.parquet import replace_table
from quaylog.sources.csv_files import read_csv_export, read_csv_folder

REPORT_VIEW = "v_kpi_report"

# The report view uses its own column names and keeps unknown breach counts as null, not zero.
DEFAULT_TRANSFORMS = f"""
CREATE OR REPLACE VIEW {REPORT_VIEW} AS
SELECT to_date(date_gst) AS date, group_name, count(*) AS logs, sum(sla_breaches) AS sla_breaches
FROM sla_log
GROUP BY ALL;

CREATE OR REPLACE VIEW {KPI_VIEW} AS
SELECT date, group_name, logs AS logs_count, coalesce(sla_breaches, 0) AS total_sla_breaches
FROM {REPORT_VIEW}
"""

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT_PATTERN = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)


def read_raw_csv(
    spark: SparkSession, folder: str, by_header: bool = False, landed: bool = False
) -> DataFrame:
    """Read the valid records from a folder of message CSVs as raw logs.

    With `by_header`, columns are matched by name, allowing reordered, missing and extra columns.
    """
    records = read_csv_folder(spark, folder, layers.RAW_COLUMNS, by_header, landed)
    return layers.parse_raw_records(records.drop("file_path"))


def read_summary_exports(
    spark: SparkSession, folder: str, landed: bool = False
) -> DataFrame:
    """Read chat summaries from a folder of CSV exports with varying headers and list encodings."""
    columns = layers.SUMMARY_EXPORT_COLUMNS
    records = read_csv_folder(spark, folder, columns, by_header=True, landed=landed)
    return layers.parse_summary_records(records)


def split_statements(script: str) -> list[str]:
    """Split SQL on semicolons outside quotes and comments; Spark runs one statement at a time."""
    statements = _STATEMENT_PATTERN.findall(script.removeprefix("\ufeff"))
    return [
        s.strip()
        for s in statements
        if re.sub(_COMMENT_PATTERN, "", s, flags=re.DOTALL).strip()
    ]


class Warehouse:
    """A catalog database under `root` with the tables raw_logs and sla_log.

    Scripts run in an isolated session, so their settings and temp views do not affect the caller.
    The permanent tables and views they create are stored in the database, visible to all sessions.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        if filesystem.literal(root) != root:
            raise ValueError(
                f"Spark's catalog would take part of {root!r} for a wildcard"
            )
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.database = (
            database or f"quaylog_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        )

    def load(self, raw_logs: DataFrame) -> None:
        """Overwrite the raw table, then rebuild the SLA table from logs that have an event time."""
        raw_table = replace_table(raw_logs, f"{self.root}/raw_logs")
        replace_table(layers.sla_logs(raw_table), f"{self.root}/sla_log")
        location = escape_sql_string(f"{self.root}/tables")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{location}'"
        )
        for name in ("raw_logs", "sla_log"):
            location = escape_sql_string(f"{self.root}/{name}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{self.database}`.{name} ({raw_table.schema.toDDL()}) "
                f"USING parquet LOCATION '{location}'"
            )

    def run_script(
        self, script: str, variables: Mapping[str, str] | None = None
    ) -> None:
        """Run Spark SQL statements in order, stopping at the first failure.

        Queries are executed and their results discarded, so scripts can include data quality
        checks. In string literals, ``${exports}`` expands to ``<root>/exports`` and ``${name}``
        to the matching value in `variables`.
        """
        session = self.spark.newSession()
        for name, value in self.spark.conf.getAll.items():
            if name.startswith("spark.sql.") and session.conf.isModifiable(name):
                session.conf.set(name, value)
        for name, value in {
            "exports": f"{self.root}/exports",
            **(variables or {}),
        }.items():
            session.conf.set(name, escape_sql_string(value))
        session.catalog.setCurrentDatabase(self.database)
        for statement in split_statements(script):
            if (result := session.sql(statement)).columns:
                with_unique_names = result.toDF(*map(str, range(len(result.columns))))
                with_unique_names.write.format("noop").mode("append").save()

    def table(self, name: str) -> DataFrame:
        """Refresh and return a table or view from the database."""
        qualified_name = f"`{self.database}`.`{name}`"
        self.spark.catalog.refreshTable(qualified_name)
        return self.spark.table(qualified_name)


def csv_to_report(
    spark: SparkSession,
    folder: str,
    root: str,
    script: str = DEFAULT_TRANSFORMS,
    landed: bool = False,
) -> DataFrame:
    """Load message CSVs, run the SQL transforms, and write out the resulting views.

    Publishes v_kpi_daily under `root`. Exports and returns v_kpi_report, falling back to
    v_kpi_daily. Each stage overwrites its output, and a failure aborts the remaining stages.
    """
    warehouse = Warehouse(spark, root)
    warehouse.load(read_raw_csv(spark, folder, landed=landed))
    warehouse.run_script(script)
    daily_kpi = warehouse.table(KPI_VIEW)
    has_report = spark.catalog.tableExists(f"`{warehouse.database}`.{REPORT_VIEW}")
    report = warehouse.table(REPORT_VIEW) if has_report else daily_kpi
    run_concurrently(
        spark,
        lambda: publish_kpi(daily_kpi, root),
        lambda: write_csv(report.orderBy(*newest_first()), f"{root}/kpi_report"),
    )
    return read_csv_export(spark, f"{root}/kpi_report", report.schema.toDDL())
