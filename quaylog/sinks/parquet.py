"""Writers for partitioned and unpartitioned Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter

from quaylog import filesystem
from quaylog.session import task_count
from quaylog.sinks.loads import replace_folder

# Parquet pages have their own checksums, so skip the .crc sidecar files that Hadoop writes on
# locally mounted file systems. Other file systems are not affected.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that saves compressed Parquet to a new folder."""
    return rows.write.format("parquet").options(**_NO_CHECKSUM_FILES)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table with `rows` and read it back. A failed write leaves the old table intact."""
    replace_folder(
        rows.sparkSession, path, parquet_writer(rows).partitionBy(*partition_by).save
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(filesystem.literal(path))


def cluster_for_write(
    rows: DataFrame, keys: Sequence[str], spread_by: Column | str
) -> DataFrame:
    """Repartition and sort rows for a write that is partitioned by (a prefix of) `keys`.

    Rows are range-partitioned evenly on (keys, spread_by), so a typical partition becomes one file,
    while a skewed partition is written by many tasks.
    """
    partitioned = rows.repartitionByRange(
        task_count(rows.sparkSession), *keys, spread_by
    )
    return partitioned.sortWithinPartitions(*keys)
