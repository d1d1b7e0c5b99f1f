"""Readers for Parquet and catalog tables."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quaylog import filesystem, schemas

log = logging.getLogger(__name__)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(F.inline(F.array().cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a streaming reader that processes each file in a directory tree exactly once.

    By default Spark ignores files more than a week older than the newest one. Without recursive
    lookup, it rereads a batch's files once for each path that contains a bracket.
    """
    return spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the store, either a Parquet file or a folder of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the store using its declared schema."""
    reader = spark.read.schema(schemas.TABLES[table_name])
    return reader.parquet(filesystem.literal(table_path(data_dir, table_name)))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or return None if it is missing or cannot be opened."""
    return _try_read_parquet(spark, path, lambda df: df)


def count_if_readable(spark: SparkSession, path: str) -> int | None:
    """Return a Parquet table's row count, or None if it is missing or has a corrupt file."""
    return _try_read_parquet(spark, path, lambda df: df.count())


def _try_read_parquet[T](
    spark: SparkSession, path: str, func: Callable[[DataFrame], T]
) -> T | None:
    if not filesystem.exists(spark, path):
        return None
    try:
        return func(
            spark.read.option("ignoreCorruptFiles", False).parquet(
                filesystem.literal(path)
            )
        )
    except (PySparkException, Py4JJavaError) as error:
        log.warning(
            "skipping unreadable table %s: %s", path, str(error).partition("\n")[0]
        )
        return None
