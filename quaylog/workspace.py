"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog import filesystem
from quaylog.session import is_local, setting
from quaylog.sinks.parquet import parquet_writer

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is shared by all executors and survives executor loss.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quaylog-"))
    return configured_dir or sc.getCheckpointDir()


def job_folder(spark: SparkSession, name: str, output: str | None = None) -> str:
    """Return a job's output path: `name` under `output`, or a unique path in the shared folder."""
    if output:
        return f"{output.rstrip('/')}/{name}"
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder in shared storage, deleted on exit."""
    return filesystem.own_folder(spark, shared_folder(spark), "scratch-")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so executor loss cannot change the result."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table that lasts until the application ends.

    Downstream reads get size statistics and column pruning. Nothing can depend on the upstream
    shuffles afterwards, so their files are cleaned up immediately.
    """
    spark = rows.sparkSession
    return _checkpoint_to_parquet(
        rows, filesystem.create_session_dir(spark, shared_folder(spark), "stored-")
    )


@contextmanager
def briefly_stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large intermediate result like `stored`, but delete it on context exit."""
    with scratch_folder(rows.sparkSession) as folder:
        yield _checkpoint_to_parquet(rows, folder)


def _checkpoint_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        parquet_writer(rows).save(path)
    return spark.read.schema(rows.schema).parquet(filesystem.literal(path))


def fits_in_bytes(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the JSON-serialized size of `rows` is at most `max_bytes`."""
    size_bytes = rows.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= max_bytes


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it fits in `max_bytes`.

    Without the hint, Spark learns the size of a computed side only after it starts shuffling the
    other. Larger inputs fall back to a shuffle join, where Spark handles skew at runtime.
    """
    return broadcast_if_fits(materialize(rows), max_bytes)


def broadcast_if_fits(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to an already materialized DataFrame if it fits in `max_bytes`."""
    return F.broadcast(rows) if fits_in_bytes(rows, max_bytes) else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Partitions lost with an executor are recomputed.

    The cache is populated eagerly; otherwise concurrent branches of a query would each compute it.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
