"""File discovery for Spark readers, and file listings as DataFrames.

Spark's own listing skips empty files and names that start with an underscore or a dot, as group
slugs do. These are found by a distributed listing, and hidden files are copied to escaped names so
that the same Spark reader picks them up. A *landed* directory tree was written with escaped names
to begin with, so it needs neither step.
"""

import itertools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from quaylog import filesystem
from quaylog.filesystem import NON_DATA_PATH_PATTERN, open_in_task, qualify_path
from quaylog.functions.filters import is_in_values
from quaylog.operators.columns import union_batches
from quaylog.session import task_count
from quaylog.sinks.files import write_file
from quaylog.sources.tables import empty_table
from quaylog.workspace import materialize, shared_folder

ENTRIES_PER_BATCH = 4096

# Spark's file sources skip any path with a segment that matches this pattern.
_HIDDEN_PATH_PATTERN = (
    r"(^|/)(\.|_(?!(common_)?metadata[^/]*/)[^=/]*(/|$))|\._COPYING_(/|$)"
)
_ESCAPE_PREFIX = "shown~"
_FILES_SCHEMA = "file_path string, size_bytes bigint"
_COPY_BUFFER_BYTES = 1 << 22


def escape_hidden_path(path: Column) -> Column:
    """Reversibly escape a relative path by prefixing each segment that Spark treats as hidden."""
    return F.regexp_replace(
        path, rf"(^|/)(?=[._]|{_ESCAPE_PREFIX})", f"$1{_ESCAPE_PREFIX}"
    )


@dataclass(frozen=True)
class FileSet:
    """Files under the qualified path `root`: all that match `pattern`, or the single file `name`."""

    root: str
    name: str = ""
    pattern: str = "*"
    recursive: bool = True
    landed: bool = False
    copies: str | None = None

    def read(self, reader: DataFrameReader) -> DataFrame:
        """Read the files in a single scan, adding each row's original relative `file_path`."""
        paths = [f"{self.root}/{self.name}", *filter(None, [self.copies])]
        options = {
            "pathGlobFilter": f"{{,{_ESCAPE_PREFIX}}}{self.pattern}",
            "recursiveFileLookup": True,
        }
        df = reader.load([*map(filesystem.literal, paths)], **options)
        path = (
            _unescape_hidden_path(_relative_path(self.root))
            if self.landed
            else _relative_path(self.root)
        )
        if self.copies:
            path = F.coalesce(_unescape_hidden_path(_relative_path(self.copies)), path)
        with_path_df = df.withColumn("file_path", path)
        return (
            with_path_df
            if self.recursive
            else with_path_df.filter(~F.col("file_path").contains("/"))
        )


def find_files(
    spark: SparkSession,
    path: str,
    pattern: str,
    recursive: bool = True,
    landed: bool = False,
) -> FileSet:
    """Return a `FileSet` for a single file or a folder's data files, including hidden ones."""
    root, name = qualify_path(spark, path), ""
    if filesystem.is_file(spark, path):
        (root, _, name), pattern = root.rpartition("/"), "*"
    files = FileSet(root, name, pattern, recursive, landed)
    return (
        files
        if landed
        else _with_visible_copies(files, _list_hidden_data_files(spark, files))
    )


def copy_hidden_files(
    spark: SparkSession, folder: str, pattern: str, target: str
) -> None:
    """Recursively copy hidden data files to escaped names in `target`, skipping existing copies."""
    files = FileSet(qualify_path(spark, folder), pattern=pattern)
    filesystem.make_folder(spark, target)
    _copy(
        _list_hidden_data_files(spark, files), files.root, qualify_path(spark, target)
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List top-level files (relative `file_path`, `size_bytes`); empty if `folder` is missing."""
    return list_tree(spark, folder, recursive=False)


def list_tree(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """List all files under `root` (relative `file_path`, `size_bytes`); empty if it is missing."""
    if not filesystem.exists(spark, root):
        return empty_table(spark, _FILES_SCHEMA)
    files = FileSet(qualify_path(spark, root), recursive=recursive)
    return _walk(spark, files, every_file=True)


def read_latest(spark: SparkSession, folder: str, suffix: str, limit: int) -> DataFrame:
    """Return `file_path` and `file_text` for the last `limit` files in name order.

    No other files are opened. `file_text` is null for files that are not valid UTF-8.
    """
    paths_df = (
        list_files(spark, folder)
        .select("file_path")
        .filter(F.col("file_path").endswith(suffix))
    )
    latest_names = [
        name for (name,) in paths_df.orderBy(F.desc("file_path")).take(limit)
    ]
    if not latest_names:
        return empty_table(spark, "file_path string, file_text string")
    latest_df = spark.createDataFrame(pa.table({"file_path": latest_names}))
    files = _with_visible_copies(
        FileSet(qualify_path(spark, folder)), latest_df.filter(_is_hidden())
    )
    contents_df = files.read(spark.read.format("binaryFile")).filter(
        is_in_values("file_path", latest_names)
    )
    text = F.try_validate_utf8(F.coalesce(F.col("content").cast("string"), F.lit("")))
    return latest_df.join(contents_df, "file_path", "left").select(
        "file_path", text.alias("file_text")
    )


def input_file_path() -> Column:
    """Return the qualified path of each row's source file."""
    # Spark reports a URI. Escape its literal plus signs, or url_decode would turn them into spaces.
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def _relative_path(root: str) -> Column:
    path = F.regexp_replace(input_file_path(), r"\A[^:]+:/+", "")
    prefix = f"{root.partition(':')[2].strip('/')}/"
    return F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1)))


def _unescape_hidden_path(path: Column) -> Column:
    return F.regexp_replace(path, f"(^|/){_ESCAPE_PREFIX}", "$1")


def _is_hidden() -> Column:
    return F.col("file_path").rlike(_HIDDEN_PATH_PATTERN)


def _list_hidden_data_files(spark: SparkSession, files: FileSet) -> DataFrame:
    return _walk(spark, files, every_file=False).filter(_is_hidden())


def _walk(spark: SparkSession, files: FileSet, every_file: bool) -> DataFrame:
    """List hidden data files breadth-first, or all files if `every_file` is set.

    Entries are repartitioned at each level, so a task lists only one directory at a time and the
    work of inspecting that directory's entries is spread across all tasks.
    """
    pending_df = spark.range(0, 1, 1, 1).select(F.lit(files.name).alias("file_path"))
    file_dfs = []
    while True:
        level_df = materialize(
            pending_df.mapInArrow(
                partial(_scan_paths, files, every_file), _FILES_SCHEMA
            )
        )
        file_dfs.append(level_df.dropna())
        pending_df = level_df.filter(F.col("size_bytes").isNull())
        if pending_df.isEmpty():
            return union_batches(file_dfs)
        pending_df = pending_df.repartition(task_count(spark), "file_path")


def _scan_paths(
    files: FileSet, every_file: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield matching files with their sizes, and entries still to be visited with a null size."""
    fs, root = open_in_task(files.root)

    def should_visit(path: str, is_dir: bool) -> bool:
        if is_dir:
            return files.recursive and (
                every_file or not re.search(NON_DATA_PATH_PATTERN, f"{path}/")
            )
        is_hidden_data = bool(re.search(_HIDDEN_PATH_PATTERN, path)) and not re.search(
            NON_DATA_PATH_PATTERN, path
        )
        return every_file or (
            is_hidden_data and fnmatchcase(os.path.basename(path), files.pattern)
        )

    def iter_entries(paths: list[str]) -> Iterator[tuple[str, int | None]]:
        for path, info in zip(paths, fs.get_file_info([f"{root}/{p}" for p in paths])):
            if info.type == pyarrow.fs.FileType.Directory:
                children = (
                    (f"{path}/{name}".lstrip("/"), is_dir)
                    for name, is_dir in _list_directory(fs, info.path)
                )
                yield from (
                    (child[0], None) for child in children if should_visit(*child)
                )
            elif info.is_file and (every_file or re.search(_HIDDEN_PATH_PATTERN, path)):
                yield path, info.size

    schema = pa.schema({"file_path": pa.string(), "size_bytes": pa.int64()})
    for batch in batches:
        for chunk in itertools.batched(
            iter_entries(batch["file_path"].to_pylist()), ENTRIES_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _list_directory(
    fs: pyarrow.fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool]]:
    if isinstance(fs, pyarrow.fs.LocalFileSystem):
        # Use scandir, since Arrow would stat every entry of a mounted folder to get its size.
        return ((entry.name, entry.is_dir()) for entry in os.scandir(folder))
    entries = fs.get_file_info(pyarrow.fs.FileSelector(folder))
    return ((entry.base_name, not entry.is_file) for entry in entries)


def _with_visible_copies(files: FileSet, hidden_df: DataFrame) -> FileSet:
    """Add visible copies of the hidden files to `files`. They last until the application ends."""
    if hidden_df.isEmpty():
        return files
    spark = hidden_df.sparkSession
    copies_dir = qualify_path(
        spark, filesystem.create_session_dir(spark, shared_folder(spark), "copies-")
    )
    _copy(hidden_df, files.root, copies_dir)
    return replace(files, copies=copies_dir)


def _copy(files: DataFrame, source: str, target: str) -> None:
    paths_df = files.select(
        "file_path", escape_hidden_path(F.col("file_path")).alias("copy")
    )
    repartitioned_df = paths_df.repartition(task_count(files.sparkSession), "file_path")
    copied_df = repartitioned_df.mapInArrow(
        partial(_copy_files, source, target), paths_df.schema
    )
    copied_df.write.format("noop").mode("append").save()


def _copy_files(
    source: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (source_fs, source_root), (target_fs, target_root) = open_in_task(
        source
    ), open_in_task(target)
    for batch in batches:
        for path, target_path in zip(*batch.to_pydict().values()):
            if not target_fs.get_file_info(f"{target_root}/{target_path}").is_file:
                with source_fs.open_input_stream(
                    f"{source_root}/{path}", compression=None
                ) as file:
                    chunks = iter(partial(file.read, _COPY_BUFFER_BYTES), b"")
                    write_file(target_fs, f"{target_root}/{target_path}", chunks)
        yield batch
