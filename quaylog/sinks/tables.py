"""Append-only, bucketed and upsert tables backed by Parquet."""

import hashlib
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylog import filesystem
from quaylog.functions.filters import is_in_values
from quaylog.schemas import column_names
from quaylog.session import escape_sql_string, task_count
from quaylog.sinks import loads
from quaylog.sinks.loads import BASE_LOAD, WriteFn, load_folder
from quaylog.sinks.parquet import parquet_writer
from quaylog.sources.tables import empty_table

MAX_PUSHED_KEYS = 4096

# A 1 MiB filter then has 64 bits per key, so false positives stay rare over thousands of lookups.
_KEYS_PER_BLOOM_FILTER = 1 << 17
_LITERAL_LOCATION = {"__globPaths__": "false"}


@dataclass(frozen=True)
class AppendTable:
    """A Parquet table written in named loads. Only complete loads are visible to readers."""

    spark: SparkSession
    path: str
    schema: str

    def append(
        self, df: DataFrame, load_id: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `df` as a new load. Do nothing if `load_id` is already committed."""
        if not self.has(load_id):
            self._add(load_id, partial(self._save, df, partition_by))

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace the table with `df` as its only load. A failure leaves the table unchanged."""
        loads.replace_folder(
            self.spark,
            self.path,
            lambda folder: replace(self, path=folder).append(
                df, BASE_LOAD, partition_by
            ),
        )

    def overwrite(
        self, df: DataFrame, partition_by: Sequence[str], emptied: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions in `df` across all loads, by the first partition column.

        Partitions listed in `emptied` are cleared even if `df` has no rows for them. All other
        files are left untouched.
        """
        partition_col = partition_by[0]
        base_dir = f"load={BASE_LOAD}"

        def write(folder: str) -> list[str]:
            self._save(df, partition_by, f"{folder}/{base_dir}")
            written = filesystem.matching(
                self.spark, folder, f"{base_dir}/{partition_col}=*"
            )
            values = {*emptied, *(name.rpartition("=")[2] for name in written)}
            existing = filesystem.matching(
                self.spark, self.path, f"load=*/{partition_col}=*"
            )
            return written + [
                name for name in existing if name.rpartition("=")[2] in values
            ]

        self._add(BASE_LOAD, partial(filesystem.make_folder, self.spark))
        loads.replace_partitions(self.spark, self.path, write)

    def compact(self, partition_by: Sequence[str] = ()) -> None:
        """Compact all loads into one in a single job. Their IDs still count as committed."""
        self.recover()
        source_ids = self.loads()
        compacted_id = f"compacted-{loads.generate_load_id()}"

        def write(folder: str) -> list[str]:
            df = self.read().hint("rebalance", *partition_by)
            loads.write_load(
                self.spark, folder, compacted_id, partial(self._save, df, partition_by)
            )
            for load_id in source_ids:
                filesystem.touch(self.spark, f"{self.path}/_compacted/_{load_id}")
            return [f"load={load_id}" for load_id in (compacted_id, *source_ids)]

        if len(source_ids) > 1:
            loads.replace_partitions(self.spark, self.path, write)

    def recover(self) -> None:
        """Complete an interrupted `overwrite` or `compact`. Writers call this before reading."""
        loads.finish_partition_replacement(self.spark, self.path)

    def has(self, load_id: str) -> bool:
        """Return whether the load is already committed, even if it has since been compacted."""
        is_complete = loads.is_complete(self.spark, load_folder(self.path, load_id))
        return is_complete or filesystem.exists(
            self.spark, f"{self.path}/_compacted/_{load_id}"
        )

    def loads(self) -> list[str]:
        """Return the IDs of all complete loads, in order."""
        folders = loads.list_complete_folders(self.spark, self.path)
        return [folder.rpartition("=")[2] for folder in folders]

    def read(self) -> DataFrame:
        """Read all complete loads."""
        return self.read_with_loads().drop("load")

    def read_with_loads(self) -> DataFrame:
        """Read all complete loads, with each row's load ID in the `load` column."""
        folders = [f"load={load_id}" for load_id in self.loads()]
        return _read_current_rows(
            self.spark, self.path, folders, f"{self.schema}, load string"
        )

    def read_with_files(self) -> DataFrame:
        """Read all complete loads, with a `file_uri` column instead of partition values.

        This skips Spark's partition discovery, which is quadratic in the number of folders.
        """
        load_dirs = [f"load={load_id}" for load_id in self.loads()]
        dirs_by_root = loads.resolve_current_folders(self.spark, self.path, load_dirs)
        folders = [
            f"{root}/{name}" for root, names in dirs_by_root.items() for name in names
        ]
        if not folders:
            return empty_table(self.spark, f"{self.schema}, file_uri string")
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        df = reader.parquet(*map(filesystem.literal, folders))
        return df.withColumn("file_uri", F.col("_metadata.file_path"))

    def read_load(self, load_id: str) -> DataFrame:
        """Read a single load that has not been compacted."""
        folder = [f"load={load_id}"]
        schema = f"{self.schema}, load string"
        return _read_current_rows(
            self.spark, self.path, folder, schema, only=folder
        ).drop("load")

    def _add(self, load_id: str, write_fn: WriteFn) -> None:
        loads.write_load(self.spark, self.path, load_id, write_fn)

    def _save(self, df: DataFrame, partition_by: Sequence[str], folder: str) -> None:
        parquet_writer(df).partitionBy(*partition_by).save(folder)


@dataclass(frozen=True)
class BucketedTable(AppendTable):
    """A table optimized for key lookups: bucketed and sorted by `key`, with Bloom filters on it.

    The first load fixes the number of `buckets`, which defaults to the session's shuffle partition
    count and can only be changed by `replace`. Spark keeps bucketing metadata only in its catalog,
    so reading the table registers it there as an external table.
    """

    key: str
    buckets: int | None = None

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `batch_df`, without shuffling the table.

        A small key set is pushed down to the scan to prune buckets and row groups. A large one is
        repartitioned to match the buckets and semi-joined instead.
        """
        keys_df = batch_df.select(self.key).dropna()
        df = self.read()
        key_values = [key for (key,) in keys_df.take(MAX_PUSHED_KEYS + 1)]
        if len(key_values) <= MAX_PUSHED_KEYS:
            return df.filter(is_in_values(self.key, key_values))
        return df.join(
            keys_df.distinct().repartition(self._buckets(), self.key), self.key, "semi"
        )

    def read(self) -> DataFrame:
        """Read all complete loads with a bucketed scan."""
        if not filesystem.exists(self.spark, self.path):
            return empty_table(self.spark, self.schema)
        options = {**_LITERAL_LOCATION, "recursiveFileLookup": "true"}
        ddl = f"""
            ({self.schema}) USING parquet
            OPTIONS ({", ".join(f"'{name}' '{value}'" for name, value in options.items())})
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self._buckets()} BUCKETS
            LOCATION '{escape_sql_string(filesystem.qualify_path(self.spark, self.path))}'"""
        table_name = f"quaylog_{hashlib.sha256(ddl.encode()).hexdigest()[:32]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {ddl}")
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)

    def _add(self, load_id: str, write_fn: WriteFn) -> None:
        loads.stage_load(self.spark, self.path, load_id, write_fn)

    def _save(self, df: DataFrame, partition_by: Sequence[str], folder: str) -> None:
        num_buckets = self._buckets()
        temp_table = f"quaylog_{uuid.uuid4().hex}"
        bloom_options = {
            f"parquet.bloom.filter.enabled#{self.key}": "true",
            f"parquet.bloom.filter.fpp#{self.key}": "0.000001",
            "parquet.bloom.filter.adaptive.enabled": "true",
            f"parquet.bloom.filter.candidates.number#{self.key}": "9",
            "parquet.block.row.count.limit": _KEYS_PER_BLOOM_FILTER,
        }
        writer = parquet_writer(df.repartition(num_buckets, self.key)).options(
            **bloom_options
        )
        bucketed_writer = writer.bucketBy(num_buckets, self.key).sortBy(self.key)
        bucketed_writer.saveAsTable(temp_table, path=folder, **_LITERAL_LOCATION)
        df.sparkSession.sql(f"DROP TABLE {temp_table}")

    def _buckets(self) -> int:
        return _get_or_init_bucket_count(self.spark, self.path, self.buckets)


@dataclass(frozen=True)
class UpsertTable:
    """A copy-on-write table that stores only the latest rows per `key`, so reads are plain scans.

    It is partitioned by a hash of the key, or by the date of the key column `by_day`, and an upsert
    rewrites only the affected partitions. The first write fixes the number of hash `partitions`, as
    it does for buckets; choose it so that a single task can process one partition.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    version: Sequence[str] = ()
    by_day: str | None = None
    partitions: int | None = None

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return filesystem.exists(self.spark, self.path)

    def replace(self, df: DataFrame) -> None:
        """Replace the entire table with `df`. A failure leaves the table unchanged."""

        def write(folder: str) -> None:
            with_part_df = df.withColumn("part", replace(self, path=folder)._part())
            parquet_writer(self._by_part(with_part_df)).partitionBy("part").mode(
                "append"
            ).save(folder)

        loads.replace_folder(self.spark, self.path, write)

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, replacing each key's existing rows unless they have a higher version.

        The operation is idempotent, and a failed job leaves the table unchanged.
        """
        self.recover()
        updates_df = df.select(
            *column_names(self.schema), self._part().alias("part")
        ).persist()
        try:
            existing_df = self._parts_of(updates_df).withColumn("is_new", F.lit(False))
            combined_df = self._by_part(
                existing_df.unionByName(updates_df.withColumn("is_new", F.lit(True)))
            )
            key_window = Window.partitionBy("part", *self.key)
            latest = F.max(F.struct(*self.version, "is_new")).over(key_window)
            merged_df = combined_df.withColumn(
                "stays", F.col("is_new") == latest["is_new"]
            ).filter("stays")

            def write(folder: str) -> list[str]:
                parquet_writer(merged_df.select(*updates_df.columns)).partitionBy(
                    "part"
                ).save(folder)
                return filesystem.matching(self.spark, folder, "part=*")

            loads.replace_partitions(self.spark, self.path, write)
        finally:
            updates_df.unpersist()

    def recover(self) -> None:
        """Complete an interrupted `upsert`. Writers call this before reading."""
        loads.finish_partition_replacement(self.spark, self.path)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to the rows that match a row of `only`.

        `only` must include the columns that the partition is derived from.
        """
        if not self.exists():
            return empty_table(self.spark, self.schema)
        if only is None:
            return self._read().drop("part")
        pruned_df = self._parts_of(only.withColumn("part", self._part()))
        return pruned_df.join(only, only.columns, "semi").select(
            *column_names(self.schema)
        )

    def _part(self) -> Column:
        if date_col := self.by_day:
            return F.zeroifnull(
                F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col)
            )
        num_partitions = _get_or_init_bucket_count(
            self.spark, self.path, self.partitions
        )
        return F.pmod(F.xxhash64(*self.key), F.lit(num_partitions)).cast("int")

    def _by_part(self, df: DataFrame) -> DataFrame:
        """Repartition by `part`. Days can be skewed, unlike hashes, so also split them by key."""
        if self.by_day:
            return df.repartitionByRange(task_count(self.spark), "part", *self.key)
        return df.repartitionById(task_count(self.spark), "part")

    def _parts_of(self, df: DataFrame) -> DataFrame:
        return self._read(
            {f"part={n}" for (n,) in df.select("part").distinct().collect()}
        )

    def _read(self, only: Collection[str] | None = None) -> DataFrame:
        part_dirs = filesystem.matching(self.spark, self.path, "part=*")
        return _read_current_rows(
            self.spark, self.path, part_dirs, f"{self.schema}, part int", only
        )


def _read_current_rows(
    spark: SparkSession,
    path: str,
    partition_dirs: Sequence[str],
    schema: str,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Read a table's current rows given its `partition_dirs`, optionally limited to `only`."""
    dfs = []
    for root, names in loads.resolve_current_folders(
        spark, path, partition_dirs
    ).items():
        selected = (
            name for name in names if only is None or name.partition("/")[0] in only
        )
        if folders := [filesystem.literal(f"{root}/{name}") for name in selected]:
            reader = spark.read.schema(schema).option("basePath", root)
            dfs.append(reader.parquet(*folders).select(*column_names(schema)))
    return reduce(DataFrame.union, dfs) if dfs else empty_table(spark, schema)


def _get_or_init_bucket_count(
    spark: SparkSession, path: str, requested_count: int | None
) -> int:
    """Return the table's bucket or hash partition count, persisting it on the first call."""
    metadata_path = f"{path}/_HASHED_INTO"
    if not filesystem.exists(spark, metadata_path):
        filesystem.write_text(
            spark, metadata_path, str(requested_count or task_count(spark))
        )
    return int(filesystem.read_text(spark, metadata_path))
