"""Tests that Python workers receive small batches and return freed memory to the OS."""

import mmap
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from quaylog.llm.packing import pack_pieces
from quaylog.llm.worker_memory import BATCH_BYTES, releases_memory


def test_packing_limits_arrow_batch_size(spark):
    @F.arrow_udf("long")
    def batch_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([texts.nbytes] * len(texts))

    text = F.repeat(F.sha1(F.col("id").cast("string")), 250)
    pieces = spark.range(0, 3000, 1, 1).withColumns(
        {
            "doc_id": F.col("id"),
            "start": F.lit(0),
            "length": F.lit(9),
            "seen": batch_bytes(text),
        }
    )
    row_count, max_batch_bytes = (
        pack_pieces(pieces).agg(F.count("*"), F.max("seen")).first()
    )
    assert row_count == 3000 and max_batch_bytes < 1.1 * BATCH_BYTES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_freed_task_memory_is_returned_to_os():
    def get_resident_pages() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1])

    def allocate_buffers(count: int) -> Iterator[tuple]:
        buffers = [b"x" * 50_000 for _ in range(count)]
        # Keep a few buffers alive so the fragmented heap cannot shrink on its own.
        buffers = buffers[::-100]
        yield buffers, get_resident_pages()

    [(_, pages_during_task)] = releases_memory(allocate_buffers)(2000)
    assert (pages_during_task - get_resident_pages()) * mmap.PAGESIZE > 50_000_000
