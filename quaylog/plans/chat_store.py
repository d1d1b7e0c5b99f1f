"""Storage for saved chat batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog.functions.filters import Day, equals
from quaylog.operators.chat import normalize_chat, filter_by_save_date
from quaylog.schemas import CHAT_LOG
from quaylog.session import run_concurrently
from quaylog.sinks.csv_files import append_csv
from quaylog.sinks.parquet import cluster_for_write
from quaylog.sinks.tables import AppendTable

SAVED_CHAT_SCHEMA = CHAT_LOG.replace("attachments array<string>", "attachments string")


class ChatStore:
    """A Parquet table of chat rows, with a CSV copy of every load.

    The table is partitioned by save date and sorted by group and period within each partition, so
    reads can skip other groups using Parquet statistics without also partitioning by group.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.csv_path = f"{root}/csv"
        self._rows = AppendTable(spark, f"{root}/chat", SAVED_CHAT_SCHEMA)

    def save(self, batches: DataFrame, load_id: str) -> None:
        """Normalize and append rows. Requires seq, group_name, save_date and save_period."""
        clustered = cluster_for_write(
            batches, ["save_date", "group_name", "save_period"], spread_by="seq"
        )
        run_concurrently(
            self.spark,
            lambda: self._rows.append(
                normalize_chat(clustered), load_id, ["save_date"]
            ),
            lambda: append_csv(normalize_chat(batches), self.csv_path, load_id),
        )

    def read(
        self,
        start: Day | None = None,
        end: Day | None = None,
        group: str | None = None,
        period: str | None = None,
    ) -> DataFrame:
        """Read chat rows, optionally filtered by save date range, exact group name and period."""
        filtered = filter_by_save_date(self._rows.read(), start, end, group)
        return filtered.filter(equals(F.col("save_period"), period))
