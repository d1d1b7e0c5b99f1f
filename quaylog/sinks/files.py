"""Executor-side writers for individually named files, such as reports."""

import itertools
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.filesystem import open_in_task, qualify_path


def write_files(files: DataFrame, root: str, content: Column) -> None:
    """Write each row's `content`, text or binary, to its file_path under `root`.

    Rows with the same path must be contiguous within one partition. Each file is renamed into place
    once complete, overwriting any existing file, so retries and reruns are idempotent.
    """
    write_fn = partial(_write_partition, qualify_path(files.sparkSession, root))
    chunks = files.select("file_path", content.cast("binary").alias("content"))
    chunks.mapInArrow(write_fn, "files bigint").write.format("noop").mode(
        "append"
    ).save()


def write_line_files(lines: DataFrame, root: str) -> None:
    """Write the line_text rows of each file_path in seq order, without buffering whole files."""
    ordered = lines.repartition("file_path").sortWithinPartitions("file_path", "seq")
    write_files(ordered, root, F.concat("line_text", F.lit("\n")))


def _write_partition(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per group of consecutive rows with the same path."""
    fs, root = open_in_task(location)
    chunks = itertools.chain.from_iterable(map(_concat_runs_by_path, batches))
    files_written = 0
    for path, file_chunks in itertools.groupby(chunks, key=itemgetter(0)):
        if path.startswith("/") or ".." in path.split("/"):
            raise ValueError(f"{path!r} lies outside the target folder")
        write_file(fs, f"{root}/{path}", map(itemgetter(1), file_chunks))
        files_written += 1
    yield pa.record_batch({"files": [files_written]})


def _concat_runs_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    paths = pc.run_end_encode(batch["file_path"])
    runs = pa.ListArray.from_arrays([0, *paths.run_ends.to_pylist()], batch["content"])
    contents = pc.binary_join(runs, pa.scalar(b"", batch["content"].type))
    return zip(paths.values.to_pylist(), contents.to_pylist())


def write_file(fs: pyarrow.fs.FileSystem, path: str, chunks: Iterable[bytes]) -> None:
    """Write a temporary file from within a task, then rename it to `path` once complete."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as file:
        for chunk in chunks:
            file.write(chunk)
    fs.move(temp_path, path)
