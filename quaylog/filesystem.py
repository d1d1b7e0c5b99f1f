"""Cluster file system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import lru_cache
from urllib.parse import quote

import pyarrow.fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

STAGING, SUPERSEDED = "_staging-", "_superseded"
# Matches the directories, temp files and markers that this library and Hadoop write next to data.
NON_DATA_PATH_PATTERN = (
    rf"(^|/)({STAGING}[0-9a-f]{{32}}/|{SUPERSEDED}/[^/]*-run-\d+-[0-9a-f]{{8}}(/|$)"
    r"|(\.[0-9a-f]{32}\.draft|_COMPLETE|\.[^/]*\.crc|[^/]*\._COPYING_)$)"
)


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return the Hadoop Path class and configuration, cached because each lookup calls the JVM."""
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def _resolve_hadoop_paths(spark: SparkSession, *paths: str):
    """Return the FileSystem of the first path, followed by a Hadoop Path for each input path."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_paths = [path_class(path) for path in paths]
    return hadoop_paths[0].getFileSystem(hadoop_conf), *hadoop_paths


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to a path so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters, including brackets and braces, so Spark reads the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def matching(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `root`."""
    fs, glob_path = _resolve_hadoop_paths(spark, f"{literal(root)}/{pattern}")
    matches = (
        status.getPath().toString().split("/")
        for status in fs.globStatus(glob_path) or []
    )
    return sorted("/".join(parts[-1 - pattern.count("/") :]) for parts in matches)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    fs.create(hadoop_path).close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file via a temp file and rename, so it only appears once fully written."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_paths(spark, temp_path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(bytearray(text.encode()))
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise OSError if the target exists or the rename fails."""
    fs, source_path, target_path = _resolve_hadoop_paths(spark, source, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def own_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a unique temporary directory under `parent` and delete it when the context exits."""
    path = f"{parent}/{prefix}{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def create_session_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique directory under `parent` that is deleted when the application exits."""
    path = f"{parent}/{prefix}{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def open_in_task(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a `qualify_path` result to an Arrow file system and path, for use in Python tasks."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), rest
    arrow_scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{arrow_scheme}:{quote(rest, safe='/:@')}")
