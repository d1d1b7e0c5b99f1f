"""Status panel queries that tolerate missing folders and tables."""

from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog.operators.columns import with_json_fields
from quaylog.operators.ranking import global_top_n
from quaylog.operators.requests import BODY_FIELDS
from quaylog.operators.retry_queue import exclude_corrupt_files, parse_entries
from quaylog.session import run_concurrently
from quaylog.sources.lines import read_numbered_lines
from quaylog.sources.listing import read_latest
from quaylog.sources.tables import count_if_readable


def read_latest_appends(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    """Read logs from the latest `limit` single-log files, whose names start with a timestamp."""
    files = with_json_fields(
        read_latest(spark, folder, ".json", limit), "file_text", BODY_FIELDS
    )
    columns = [
        "file_path",
        "date_gst",
        "group_name",
        "summary",
        "top_keywords",
        "sla_breaches",
    ]
    return files.filter("is_object").select(*columns)


def read_queue_entries(
    spark: SparkSession, path: str, first_lines: int | None = None, landed: bool = False
) -> DataFrame:
    """Read queue entries from a file or folder, with their file_path and line_no.

    If `first_lines` is set, only that many lines per file are parsed and checked for corruption.
    A missing path returns an empty DataFrame.
    """
    lines = read_numbered_lines(spark, path, first_lines, landed)
    return exclude_corrupt_files(parse_entries(lines))


def rank_tables(
    spark: SparkSession, paths: Mapping[str, str], n: int = 10
) -> DataFrame:
    """Return the top `n` Parquet tables by row count, skipping missing and unreadable ones."""
    counts = run_concurrently(
        spark, *(partial(count_if_readable, spark, p) for p in paths.values())
    )
    schema = pa.schema({"table_name": pa.string(), "row_count": pa.int64()})
    tables = spark.createDataFrame(pa.table([list(paths), counts], schema=schema))
    return global_top_n(tables.dropna(), [F.desc("row_count"), "table_name"], n)
