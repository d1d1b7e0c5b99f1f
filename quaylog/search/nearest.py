"""Exact k-nearest-neighbour search by cosine similarity. Tasks emit only the top k per probe."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.functions.filters import is_in_values
from quaylog.operators.ranking import top_n
from quaylog.search.kernels import PAIRS_ARROW_SCHEMA, best_pairs, keep_top_k
from quaylog.session import task_count
from quaylog.workspace import broadcast_if_small, materialize

MAX_BROADCAST_PROBES = 10_000
BLOCK_ROWS = 8192

_PAIRS_SCHEMA = "query_id bigint, k int, row_id bigint, score double"


def nearest(
    probes: DataFrame,
    members: DataFrame,
    max_broadcast: int = MAX_BROADCAST_PROBES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return query_id, rank, row_id and score for each probe's k nearest members.

    Probes have query_id, vector and a positive k; members have row_id and vector. Optional
    columns restrict a probe's candidates:

    - cell (both sides): only members in the same cell. A probe may have one row per cell searched.
    - scope (both sides): if not null, only members with the same scope.
    - before (probes): only members with a lower row_id.

    Up to `max_broadcast` probes are broadcast, so the members are scanned once without a shuffle.
    Above that, both sides are split into blocks of about `block_rows`, and tasks score block pairs.
    """
    if "cell" not in probes.columns:
        probes, members = (df.withColumn("cell", F.lit(0)) for df in (probes, members))
    members = members.select(
        "row_id", "vector", "cell", *({"scope"} & set(probes.columns))
    )
    collected_probes = (
        probes.limit(max_broadcast + 1).toArrow() if max_broadcast else None
    )
    if collected_probes is not None and collected_probes.num_rows <= max_broadcast:
        pairs = _score_with_broadcast(collected_probes, members)
    else:
        pairs = _score_in_blocks(materialize(probes), members, block_rows)
    ranked = top_n(pairs, ["query_id"], [F.desc("score"), "row_id"], F.col("k"))
    return ranked.select("query_id", "rank", "row_id", "score")


def _score_with_broadcast(probes: pa.Table, members: DataFrame) -> DataFrame:
    broadcast_probes = members.sparkSession.sparkContext.broadcast(probes)
    candidates = members.filter(is_in_values("cell", probes["cell"].to_pylist()))
    return candidates.mapInArrow(
        partial(_score_partition, broadcast_probes), _PAIRS_SCHEMA
    )


def _score_partition(
    probes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    probes_by_cell = dict(_group_by_cell(probes.value))
    top_pairs = PAIRS_ARROW_SCHEMA.empty_table()
    for batch in batches:
        pairs = [
            best_pairs(probes_by_cell[cell], rows)
            for cell, rows in _group_by_cell(pa.table(batch))
        ]
        top_pairs = keep_top_k(pa.concat_tables([top_pairs, *pairs]))
    yield from top_pairs.to_batches()


def _group_by_cell(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    table = table.sort_by("cell")
    cell_ranges = np.unique(
        table["cell"].to_numpy(), return_index=True, return_counts=True
    )
    for cell, start, size in zip(*cell_ranges):
        yield cell, table.slice(start, size)


def _score_in_blocks(
    probes: DataFrame, members: DataFrame, block_rows: int
) -> DataFrame:
    sides = probes.select("cell", F.lit("probe").alias("side"))
    sides = sides.union(members.select("cell", F.lit("member")))
    block_counts = [
        F.ceil(F.count_if(F.col("side") == side) / block_rows).alias(f"{side}_blocks")
        for side in ("probe", "member")
    ]
    cells = sides.groupBy("cell").agg(*block_counts)
    large_cells = broadcast_if_small(
        cells.filter(F.greatest("probe_blocks", "member_blocks") > 1)
    )
    tile_keys = ["cell", "probe_block", "member_block"]

    def group_by_tile(df: DataFrame, id_col: str, side: str, other: str):
        blocks, other_blocks = (
            F.greatest(f"{name}_blocks", F.lit(1)) for name in (side, other)
        )
        tiled = df.join(large_cells, "cell", "left").select(
            F.col("cell").cast("bigint").alias("cell"),
            *(F.col(name).alias(name) for name in df.columns if name != "cell"),
            F.pmod(F.xxhash64(id_col), blocks).alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), other_blocks - 1)).alias(f"{other}_block"),
        )
        return tiled.repartition(task_count(df.sparkSession), *tile_keys).groupBy(
            *tile_keys
        )

    cogrouped = group_by_tile(probes, "query_id", "probe", "member").cogroup(
        group_by_tile(members, "row_id", "member", "probe")
    )
    return cogrouped.applyInArrow(best_pairs, _PAIRS_SCHEMA)
