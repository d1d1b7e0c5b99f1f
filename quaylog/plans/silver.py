"""The silver table: typed logs in partitioned Parquet, built from bronze."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog.functions.filters import Day
from quaylog.functions.text import file_key
from quaylog.operators.kpi import DAILY_KPI_SCHEMA, newest_first, silver_kpi
from quaylog.operators.layers import (
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    rejected_lines,
    validate_bronze,
    valid_logs,
)
from quaylog.plans.ingest import LogStore
from quaylog.session import run_concurrently, setting, task_count
from quaylog.sinks.csv_files import write_csv
from quaylog.sinks.loads import load_folder
from quaylog.sinks.tables import AppendTable
from quaylog.sources.csv_files import read_csv_export
from quaylog.sources.lines import read_lines
from quaylog.workspace import materialize

_TEXT_COLUMNS = {"id", "group_name", "summary"}
_QUARANTINE_SCHEMA = "file_path string, line_text string, problem string"

# Writing many partition directories is slow even for small data, so spread it over all cores.
_MIN_PARTITION_SIZE_CONF = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "16k",
)


class SilverTable:
    """Silver logs and quarantined bronze lines, stored under `root`.

    Arbitrary text is not safe in directory names, so a text column such as group_name is
    partitioned by its `file_key` (group_name_key). The original value is kept in the data files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = ("date", "group_name"),
    ):
        self.spark = spark
        self._keys = {
            f"{name}_key": name for name in partition_by if name in _TEXT_COLUMNS
        }
        self._folders = [f"{c}_key" if c in _TEXT_COLUMNS else c for c in partition_by]
        schema = ", ".join([SILVER_SCHEMA, *(f"{key} string" for key in self._keys)])
        self.logs = AppendTable(spark, f"{root}/logs", schema)
        self.set_aside = AppendTable(spark, f"{root}/set_aside", _QUARANTINE_SCHEMA)

    def rebuild(self, validated: DataFrame) -> None:
        """Rebuild the table from the output of `validate_bronze`."""
        self._write(validated, AppendTable.replace)

    def merge(self, validated: DataFrame, load_id: str) -> None:
        """Append validated lines under their own dates, even late ones, without rewriting files."""
        self._write(
            validated,
            lambda table, df, partition_by: table.append(df, load_id, partition_by),
        )

    def replace(self, logs: DataFrame) -> None:
        """Overwrite the entire table with silver logs from another source."""
        with setting(self.spark, *_MIN_PARTITION_SIZE_CONF):
            self.logs.replace(self._arranged(logs), self._folders)

    def replace_days(self, logs: DataFrame, days_to_clear: Iterable[Day] = ()) -> None:
        """Overwrite the date partitions present in `logs`, leaving other dates untouched.

        Partitions in `days_to_clear` are also overwritten, and end up empty if they have no logs.
        """
        if self._folders[:1] != ["date"]:
            raise ValueError(
                "only a table that is partitioned by date first can replace days"
            )
        with setting(self.spark, *_MIN_PARTITION_SIZE_CONF):
            self.logs.overwrite(
                self._arranged(logs), self._folders, [*map(str, days_to_clear)]
            )

    def read_days(self, days: Iterable[Day]) -> DataFrame:
        """Read the logs for the given dates, scanning only their partitions."""
        date_filter = F.col("date").cast("string").isin([*map(str, days)])
        return self.logs.read().filter(date_filter).select(*SILVER_COLUMNS)

    def read_whole(self) -> DataFrame:
        """Read all logs for a full scan. Unlike `read`, this skips discovery of group partitions."""
        if self._folders != ["date", "group_name_key"]:
            return self.read()
        partition_date = F.regexp_extract(
            "file_uri", r"/date=([^/]*)/[^/]*/[^/]*$", 1
        ).try_cast("date")
        logs = self.logs.read_with_files().withColumn("date", partition_date)
        return logs.select(*SILVER_COLUMNS).coalesce(task_count(self.spark))

    def read(self, group: str | None = None) -> DataFrame:
        """Read all logs, or filter by exact group name, pruning partitions where possible."""
        logs = self.logs.read()
        if group is not None:
            logs = logs.filter(F.col("group_name") == group)
            if "group_name_key" in self._keys:
                logs = logs.filter(F.col("group_name_key") == file_key(F.lit(group)))
        return logs.select(*SILVER_COLUMNS)

    def growth(self, load_id: str) -> DataFrame:
        """Count logs per date and group: from other loads, from `load_id`, and in total."""
        is_added = F.col("load") == load_id
        return (
            self.logs.read_with_loads()
            .groupBy("date", "group_name")
            .agg(
                F.count_if(~is_added).alias("logs_before"),
                F.count_if(is_added).alias("logs_added"),
                F.count("*").alias("logs_after"),
            )
        )

    def _arranged(self, logs: DataFrame) -> DataFrame:
        """Add partition keys and rebalance to one file per partition; Spark splits skewed ones."""
        partition_keys = {
            key: file_key(F.col(name)) for key, name in self._keys.items()
        }
        return logs.withColumns(partition_keys).hint("rebalance", *self._folders)

    def _write(
        self,
        validated: DataFrame,
        write: Callable[[AppendTable, DataFrame, Sequence[str]], None],
    ) -> None:
        """Write valid logs and quarantine rejected lines, scanning the input only once."""
        rejected_text = F.when(F.col("problem").isNotNull(), F.col("line_text")).alias(
            "line_text"
        )
        staged = materialize(
            validated.select("file_path", rejected_text, "problem", *SILVER_COLUMNS)
        )
        logs = self._arranged(valid_logs(staged))
        with setting(self.spark, *_MIN_PARTITION_SIZE_CONF):
            run_concurrently(
                self.spark,
                lambda: write(self.logs, logs, self._folders),
                lambda: write(
                    self.set_aside, rejected_lines(staged).hint("rebalance"), ()
                ),
            )


def requests_to_kpi(
    requests: DataFrame, root: str, load_id: str, secret: str | None = None
) -> DataFrame:
    """Ingest requests into the log store, bronze and silver, then export the daily KPIs.

    Only this load's bronze files are read into silver. To recover from a failure in any layer,
    rerun with the same `load_id`. Returns the export, which covers all loads.
    """
    spark = requests.sparkSession
    store = LogStore(spark, f"{root}/store")
    store.ingest(requests, load_id, secret)
    silver = SilverTable(spark, f"{root}/silver", partition_by=["date"])
    lines = read_lines(spark, load_folder(store.bronze_path, load_id), landed=True)
    silver.merge(validate_bronze(lines), load_id)
    write_csv(silver_kpi(silver.read()).orderBy(*newest_first()), f"{root}/kpi_report")
    return read_csv_export(spark, f"{root}/kpi_report", DAILY_KPI_SCHEMA)
