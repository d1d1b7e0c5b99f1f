"""Limit the executor memory overhead of Arrow batches and idle Python workers."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

from quaylog.session import setting

# A batch includes the row that exceeds this limit, so leave headroom to fit in one 4 MiB slice.
BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batches sent to Python at about BATCH_BYTES.

    Spark's default batch of 10,000 documents takes tens of megabytes, and the JVM and the Python
    worker each hold several copies.
    """
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def releases_memory(work: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a batch iterator function to release freed memory to the OS when it finishes.

    Spark reuses Python workers across tasks, and their allocators retain freed memory. Without
    this, each operator's peak memory would stay allocated during all downstream operators.
    """

    @wraps(work)
    def wrapper(*args):
        yield from work(*args)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper
