"""Ranking and row numbering without moving an entire group or table into a single partition."""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quaylog.session import task_count
from quaylog.workspace import broadcast_if_small, materialize

Order = Sequence[Column | str]

# Up to this n, Spark applies the per-group limit before the shuffle.
_PARTIAL_TOP_N_LIMIT = 1000
_TOP_N_SALT_BUCKETS = 256


def global_top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top `n` rows overall, with a 1-based rank."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_n(
    df: DataFrame, group_by: Sequence[str], order: Order, n: int | Column
) -> DataFrame:
    """Return the top `n` rows per group, with a 1-based rank.

    If `n` is a Column, it may vary by group, and a partial top-n runs per salt bucket first. This
    also helps when a few groups are spread across all partitions.
    """
    if isinstance(n, Column) or n > _PARTIAL_TOP_N_LIMIT:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(_TOP_N_SALT_BUCKETS))
        df = _cut(df, [*group_by, salt], order, n).drop("rank")
    return _cut(df, group_by, order, n)


def _cut(df: DataFrame, group_by: Order, order: Order, n: int | Column) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def number_rows(
    df: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers. The driver collects only one row per range partition."""
    partitioned = _range_partition_and_sort(df, order)
    partition_stats = partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*"))
    stats = {index: (min_id, size) for index, min_id, size in partition_stats.collect()}
    min_ids, sizes = zip(
        *(stats.get(i, (0, 0)) for i in range(max(stats, default=0) + 1))
    )
    offsets = itertools.accumulate(sizes, initial=start)
    shifts = F.lit([offset - min_id for offset, min_id in zip(offsets, min_ids)])
    row_number = F.col("_serial") + shifts[F.col("_range")]
    return partitioned.withColumn(output_col, row_number).drop("_range", "_serial")


def number_rows_per_group(
    df: DataFrame, group_by: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group, and `group_size`. Large groups span many partitions."""
    partitioned = _range_partition_and_sort(df, [*group_by, *order]).withColumn(
        "_group", F.struct(*group_by)
    )
    partition_stats = partitioned.groupBy("_group", "_range").agg(
        F.min("_serial").alias("first"), F.count("*").alias("size")
    )
    group_window = Window.partitionBy("_group")
    preceding_rows = F.sum("size").over(group_window.orderBy("_range")) - F.col("size")
    shifts = partition_stats.select(
        "_group",
        "_range",
        (preceding_rows + 1 - F.col("first")).alias("_shift"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    numbered = partitioned.join(shifts, ["_group", "_range"])
    numbered = numbered.withColumn(output_col, F.col("_serial") + F.col("_shift"))
    return numbered.drop("_group", "_range", "_serial", "_shift")


def number_lines(df: DataFrame, output_col: str) -> DataFrame:
    """Add 0-based row numbers by `file_path` and `line_order`, without sorting or shuffling rows.

    The input must come from `read_lines` with its partitioning and order preserved. Each number is
    the row count of all preceding file chunks plus the row's position within its own chunk.
    """
    return _number_chunks(df, output_col, _with_chunk_offsets)


def number_lines_per_file(df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers within each file. See `number_lines` for input requirements."""
    start = 1 + _exclusive_running_sum(
        Window.partitionBy("_piece.file_path").orderBy("_piece")
    )
    return _number_chunks(
        df, output_col, lambda pieces: pieces.withColumn("start", start)
    )


def rank_descending(df: DataFrame, by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global rank, descending with nulls last. Ties share a rank, as with SQL RANK.

    The windows run over aggregated counts only. A single task processes one count per distinct
    value of the first column, so that column should be coarse-grained, such as a minute.
    """
    primary_order, *secondary_order = (F.desc_nulls_last(column) for column in by)
    tie_counts = df.groupBy(*by).agg(F.count("*").alias("n"))
    buckets = tie_counts.groupBy(by[0]).agg(F.sum("n").alias("n"))
    buckets = buckets.select(
        F.col(by[0]).alias("_lead"),
        _exclusive_running_sum(Window.orderBy(primary_order)).alias("_ahead"),
    )
    rank = (
        1
        + F.col("_ahead")
        + _exclusive_running_sum(
            Window.partitionBy(by[0]).orderBy(primary_order, *secondary_order)
        )
    )
    ranks = tie_counts.join(buckets, F.col(by[0]).eqNullSafe(F.col("_lead")))
    ranks = ranks.select(F.struct(*by).alias("_tie"), rank.alias(output_col))
    return df.withColumn("_tie", F.struct(*by)).join(ranks, "_tie").drop("_tie")


def _number_chunks(
    df: DataFrame, output_col: str, add_offsets: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    chunk_key = F.struct("file_path", "line_order.offset")
    materialized = materialize(
        df.withColumns(
            {"_piece": chunk_key, "_serial": F.monotonically_increasing_id()}
        )
    )
    chunks = materialized.groupBy("_piece").agg(
        F.min("_serial").alias("first"), F.count("*").alias("n")
    )
    shifts = add_offsets(chunks).select(
        "_piece", (F.col("start") - F.col("first")).alias("_shift")
    )
    # The scan assigns only a few dozen files per task. Coalesce to reduce downstream task overhead.
    coalesced = materialized.coalesce(task_count(df.sparkSession))
    numbered = coalesced.join(broadcast_if_small(shifts), "_piece")
    return numbered.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def _with_chunk_offsets(pieces: DataFrame) -> DataFrame:
    """Add each chunk's `start` offset with a two-level prefix sum: across and within partitions."""
    partitioned = _range_partition_and_sort(pieces, ["_piece"])
    totals = dict(partitioned.groupBy("_range").sum("n").collect())
    sizes = (totals.get(index, 0) for index in range(max(totals, default=0)))
    partition_offset = F.lit(list(itertools.accumulate(sizes, initial=0)))[
        F.col("_range")
    ]
    local_offset = _exclusive_running_sum(
        Window.partitionBy("_range").orderBy("_piece")
    )
    return partitioned.withColumn("start", partition_offset + local_offset)


def _exclusive_running_sum(window: WindowSpec) -> Column:
    return F.sum("n").over(window) - F.col("n")


def _range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort, adding a partition id (`_range`) and a row id (`_serial`).

    Row ids are consecutive within each partition. Range boundaries are sampled, so the result is
    materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(task_count(df.sparkSession), *order)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.sortWithinPartitions(*order).withColumns(id_columns))
