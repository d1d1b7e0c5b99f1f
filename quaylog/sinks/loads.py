"""Crash-safe, idempotent writes. Assumes a single writer per table.

Each append is a *load* in its own folder, ``load=<id>``, which gets a commit marker once it is
complete. Readers only see committed loads, and appending a committed load again is a no-op. This
gives exactly-once semantics for job reruns and replayed micro-batches.

Overwrites never delete data. Anything already at the target path is moved to a sibling
``_superseded`` folder, and cleanup is left to the owner's retention policy.
"""

import json
import re
import time
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog import filesystem

BASE_LOAD = "base"

_COMMIT_MARKER = "_COMPLETE"
_PENDING, _PARTITIONS = "_pending", "_PARTITIONS"

WriteFn = Callable[[str], object]


def generate_load_id() -> str:
    """Generate a unique load ID."""
    return f"run-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def content_load_id(batch: DataFrame) -> str:
    """Derive a load ID from a hash of all rows, so only a rerun on the same rows reuses it."""
    digest = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)"))
    row_count, hash_sum = batch.agg(F.count("*"), digest).first()
    return f"rows-{row_count}-{int(hash_sum or 0) % (1 << 64):016x}"


def load_folder(root: str, load_id: str) -> str:
    """Validate a load ID and return its folder in the table at `root`."""
    if not re.fullmatch(r"[A-Za-z0-9._-]+", load_id):
        raise ValueError(
            f"a load name is made of letters, digits, '.', '_' and '-': {load_id!r}"
        )
    return f"{root}/load={load_id}"


def list_complete_folders(spark: SparkSession, root: str) -> list[str]:
    """List the committed load folders under `root`, sorted by name."""
    markers = filesystem.matching(spark, root, f"load=*/{_COMMIT_MARKER}")
    return [f"{root}/{marker.partition('/')[0]}" for marker in markers]


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has a commit marker."""
    return filesystem.exists(spark, f"{folder}/{_COMMIT_MARKER}")


def write_load(spark: SparkSession, root: str, load_id: str, write_fn: WriteFn) -> None:
    """Write a load with `write_fn` and commit it, unless it is already committed."""
    folder = load_folder(root, load_id)
    if not is_complete(spark, folder):
        set_aside(spark, folder)
        write_fn(folder)
        filesystem.touch(spark, f"{folder}/{_COMMIT_MARKER}")


def stage_load(spark: SparkSession, root: str, load_id: str, write_fn: WriteFn) -> None:
    """Like `write_load`, but via a staging folder, for readers that ignore commit markers."""

    def write_and_commit(folder: str) -> None:
        write_fn(folder)
        filesystem.touch(spark, f"{folder}/{_COMMIT_MARKER}")

    if not is_complete(spark, load_folder(root, load_id)):
        replace_folder(spark, load_folder(root, load_id), write_and_commit)


def replace_folder(spark: SparkSession, path: str, write_fn: WriteFn) -> None:
    """Write a folder or file to a hidden staging path with `write_fn`, then swap it into `path`."""
    path = filesystem.qualify_path(spark, path)
    with filesystem.own_folder(
        spark, path.rpartition("/")[0], filesystem.STAGING
    ) as staging:
        write_fn(f"{staging}/new")
        _swap_with_rollback(spark, f"{staging}/new", path)


def replace_partitions(
    spark: SparkSession, path: str, write_fn: Callable[[str], Sequence[str]]
) -> None:
    """Overwrite partitions using `write_fn`, which writes them and returns their relative paths.

    Returning a path without writing its folder truncates that partition. The result matches
    Spark's dynamic partition overwrite, but Spark deletes the old files before moving the new ones
    in, so it loses a partition if interrupted in between. Here nothing changes until all new
    folders are committed. From then on they are all visible through `resolve_current_folders`,
    and `finish_partition_replacement` can resume moving them.
    """
    finish_partition_replacement(spark, path)
    staging = f"{path}/{_PENDING}"
    partitions = write_fn(staging)
    written = _find_existing_partitions(spark, staging, partitions)
    manifest = {name: name in written for name in partitions}
    filesystem.write_text(spark, f"{staging}/{_PARTITIONS}", json.dumps(manifest))
    filesystem.touch(spark, f"{staging}/{_COMMIT_MARKER}")
    finish_partition_replacement(spark, path)


def finish_partition_replacement(spark: SparkSession, path: str) -> None:
    """Move pending partitions into place, or abandon them if the replacement is uncommitted."""
    staging = f"{path}/{_PENDING}"
    pending = _get_pending_partitions(spark, path)
    backup = f"{staging}/{filesystem.SUPERSEDED}"
    existing = _find_existing_partitions(spark, path, pending)
    if existing:
        filesystem.make_folder(spark, backup)
    for name, has_rows in pending.items():
        if name in existing:
            filesystem.move(
                spark, f"{path}/{name}", f"{backup}/{name.replace('/', ',')}"
            )
        if has_rows:
            filesystem.move(spark, f"{staging}/{name}", f"{path}/{name}")
    set_aside(spark, staging)


def resolve_current_folders(
    spark: SparkSession, path: str, folders: Sequence[str]
) -> dict[str, list[str]]:
    """Return a table's current data folders, keyed by base path, given its top-level `folders`.

    A committed replacement that was interrupted mid-move is read as if it had finished: its pending
    folders are included and the folders they replace are excluded. Storage is not modified.
    """
    pending, existing = _get_pending_partitions(spark, path), []
    partly_replaced = {name.rpartition("/")[0] for name in pending}
    for name in folders:
        is_whole = name not in partly_replaced
        existing += (
            [name] if is_whole else filesystem.matching(spark, path, f"{name}/*=*")
        )
    return {
        path: [name for name in existing if name not in pending],
        f"{path}/{_PENDING}": [name for name, has_rows in pending.items() if has_rows],
    }


def set_aside(spark: SparkSession, path: str) -> str | None:
    """Move `path` to the superseded folder. Return its new path, or None if it does not exist."""
    if not filesystem.exists(spark, path):
        return None
    parent, _, name = path.rpartition("/")
    filesystem.make_folder(spark, f"{parent}/{filesystem.SUPERSEDED}")
    target = f"{parent}/{filesystem.SUPERSEDED}/{name}-{generate_load_id()}"
    filesystem.move(spark, path, target)
    return target


def _get_pending_partitions(spark: SparkSession, path: str) -> dict[str, bool]:
    """Return a committed replacement's partitions still to move (True) or to truncate (False)."""
    staging = f"{path}/{_PENDING}"
    if not is_complete(spark, staging):
        return {}
    manifest = json.loads(filesystem.read_text(spark, f"{staging}/{_PARTITIONS}"))
    staged = _find_existing_partitions(spark, staging, manifest)
    return {
        name: has_rows
        for name, has_rows in manifest.items()
        if name in staged or not has_rows
    }


def _find_existing_partitions(
    spark: SparkSession, root: str, names: Collection[str]
) -> set[str]:
    """Return the partitions in `names` that exist under `root`, using one listing per depth."""
    patterns = {re.sub(r"[^/]+", "*=*", name) for name in names}
    listed = (
        name
        for pattern in patterns
        for name in filesystem.matching(spark, root, pattern)
    )
    return set(names).intersection(listed)


def _swap_with_rollback(spark: SparkSession, staged_path: str, path: str) -> None:
    backup = set_aside(spark, path)
    try:
        filesystem.move(spark, staged_path, path)
    finally:
        if backup and not filesystem.exists(spark, path):
            filesystem.move(spark, backup, path)
