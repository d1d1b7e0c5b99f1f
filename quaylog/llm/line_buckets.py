"""Bucketing of lines by shared hash key and similar size.

Each line has dozens of keys, nearly all of them unique. To avoid one row per key, keys are shuffled
as packed 64-bit entries, in passes that each release their shuffle data before the next begins.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.llm.texts import (
    runs_to_binary,
    counts_to_offsets,
    run_starts,
    mix64,
    utf8_bytes,
)
from quaylog.operators.columns import union_batches
from quaylog.workspace import stored

KeyFunction = Callable[[pa.RecordBatch], np.ndarray]

SHARD_LINES = 1 << 19

# Entry layout, from high to low bits: key hash, quantised log size, low bits of the node ID.
_STEP_BITS, _NODE_BITS = 12, 14
_STEPS_PER_E = 64
_SENT_PER_CELL = 16
_SLOTS = 1 << 20
_UNKNOWN = -1


def find_shared_buckets(
    passes: Sequence[tuple[DataFrame, KeyFunction]],
    min_size_ratio: float,
    shard_lines: int = SHARD_LINES,
) -> DataFrame:
    """Return (pivot, node) for each member of a bucket with at least two nodes.

    Each pass is a DataFrame of all nodes (node, size, ...), with mostly consecutive IDs, and a
    function that returns a batch's keys indexed by hash table and row. A bucket is a size-ordered
    run of nodes that share a key in one hash table, with adjacent sizes within `min_size_ratio`.
    The pivot is the member that represents the bucket.

    A *cell* is the set of nodes with the same key and quantised size. To limit skew from hot keys,
    each batch sends only a few nodes per cell to the key's shard. The overflow nodes are joined to
    their cell's bucket afterwards.
    """
    shards = passes[0][0].count() // shard_lines + 1
    max_gap = math.ceil(-math.log(min_size_ratio) * _STEPS_PER_E + 1e-6)
    pass_results = []
    for pass_index, (nodes, keys) in enumerate(passes):
        entries = nodes.mapInArrow(
            partial(_generate_entries, keys, shards),
            "table long, shard long, base long, packed binary",
        )
        members = entries.groupBy("table", "shard").applyInArrow(
            lambda shard: _find_bucket_members(shard, max_gap, 8 * shards),
            "shard long, packed binary",
        )
        distinct_members = members.groupBy("shard").applyInArrow(
            _deduplicate_members, "pivot long, node long, cell long"
        )
        pass_results.append(
            stored(distinct_members).withColumn("wave", F.lit(pass_index))
        )

    members = union_batches(pass_results)
    assigned = members.filter(F.col("pivot") != _UNKNOWN)
    hot_cells = (
        assigned.filter(F.col("cell") != _UNKNOWN)
        .select("wave", "cell", "pivot")
        .distinct()
    )
    overflow = (
        members.filter(F.col("pivot") == _UNKNOWN)
        .drop("pivot")
        .join(hot_cells, ["wave", "cell"])
    )
    return stored(assigned.unionByName(overflow).select("pivot", "node").distinct())


def _generate_entries(
    keys: KeyFunction, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bases = batch["node"].to_numpy() >> _NODE_BITS << _NODE_BITS
        starts = run_starts(bases)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield _pack_entries(batch[start:end], keys, shards, bases[start])


def _pack_entries(
    batch: pa.RecordBatch, keys: KeyFunction, shards: int, base: int
) -> pa.RecordBatch:
    size_bins = np.ceil(np.log(batch["size"].to_numpy()) * _STEPS_PER_E).astype(
        np.int64
    )
    suffixes = (size_bins << _NODE_BITS | batch["node"].to_numpy() - base).astype(
        np.uint64
    )
    suffix_bits = _STEP_BITS + _NODE_BITS
    shard_bounds = (np.arange(shards, dtype=np.uint64) << 32) // shards << 32
    parts = []
    counts = []
    is_overflow = np.zeros(len(batch), bool)
    for table_keys in keys(batch):
        entries = np.sort(mix64(table_keys) >> suffix_bits << suffix_bits | suffixes)
        cells = entries >> _NODE_BITS
        is_overflow[_SENT_PER_CELL:] = cells[_SENT_PER_CELL:] == cells[:-_SENT_PER_CELL]
        sent = entries[~is_overflow]
        parts += sent, entries[is_overflow]
        counts.append(
            np.diff(
                np.append(np.searchsorted(sent, shard_bounds), (len(sent), len(batch)))
            )
        )

    # Each hash table has one extra, final shard for its overflow entries.
    targets = np.flatnonzero(counts)
    starts = counts_to_offsets(np.ravel(counts))[targets]
    table, shard = np.divmod(targets, shards + 1)
    return pa.record_batch(
        {
            "table": table,
            "shard": np.where(shard == shards, ~base, shard),
            "base": np.full(len(starts), base),
            "packed": runs_to_binary(np.concatenate(parts), starts),
        }
    )


def _find_bucket_members(shard: pa.Table, max_gap: int, node_shards: int) -> pa.Table:
    """Return a shard's (pivot, node, cell) records, packed and resharded by node.

    The cell ID is set only for cells that may have overflowed.
    """
    entries, counts = _unpack_shard(shard, np.uint64)
    is_overflow = shard["shard"][0].as_py() < 0
    order = (
        np.arange(len(entries))
        if is_overflow
        else _find_collision_candidates(entries, max_gap)
    )
    order = order[np.argsort(entries[order])]
    cells = (entries[order] >> _NODE_BITS).astype(np.int64)
    if not is_overflow and len(cells):
        matches_next = np.diff(cells) <= max_gap
        is_shared = np.append(matches_next, False) | np.append(False, matches_next)
        order, cells = order[is_shared], cells[is_shared]
    low_bits = (entries[order] & (1 << _NODE_BITS) - 1).astype(np.int64)
    nodes = (
        shard["base"].to_numpy()[np.searchsorted(np.cumsum(counts), order, "right")]
        + low_bits
    )

    pivots = np.full(len(nodes), _UNKNOWN)
    cell_ids = cells | shard["table"][0].as_py() << (64 - _NODE_BITS)
    if not is_overflow and len(nodes):
        is_start = np.append(True, np.diff(cells) > max_gap)
        pivots = np.minimum.reduceat(nodes, np.flatnonzero(is_start))[
            np.cumsum(is_start) - 1
        ]
        cell_counts = np.diff(run_starts(cells), append=len(cells))
        cell_ids[np.repeat(cell_counts < _SENT_PER_CELL, cell_counts)] = _UNKNOWN

    target_shards = (mix64(nodes.astype(np.uint64)) % node_shards).astype(np.int64)
    order = np.argsort(target_shards)
    starts = run_starts(target_shards[order])
    packed = runs_to_binary(np.column_stack((pivots, nodes, cell_ids))[order], starts)
    return pa.table({"shard": target_shards[order][starts], "packed": packed})


def _find_collision_candidates(entries: np.ndarray, max_gap: int) -> np.ndarray:
    """Return the indices of entries within `max_gap` of another, plus a few false positives.

    Sorting values is several times faster than argsort, which only these candidates need.
    """
    cells = (entries >> _NODE_BITS).view(np.int64)
    slots = cells >> _STEP_BITS & _SLOTS - 1
    cells.sort()
    has_collision = np.zeros(_SLOTS, bool)
    pair_starts = np.flatnonzero(np.diff(cells) <= max_gap)
    has_collision[
        cells[np.append(pair_starts, pair_starts + 1)] >> _STEP_BITS & _SLOTS - 1
    ] = True
    return np.flatnonzero(has_collision.take(slots))


def _deduplicate_members(shard: pa.Table) -> pa.Table:
    values, _ = _unpack_shard(shard, np.int64)
    members = pa.table(list(values.reshape(-1, 3).T), ["pivot", "node", "cell"])
    return members.group_by(members.column_names, use_threads=False).aggregate([])


def _unpack_shard(shard: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(shard["packed"].cast(pa.binary()).combine_chunks())
    return data.view(dtype), np.diff(offsets) // 8
