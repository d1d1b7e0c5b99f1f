"""Quantization of embeddings to an integer grid, where sums are exact and order-independent."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.llm.frames import passthrough_columns

BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows whose embedding is not null and has no null, NaN or infinite component."""
    return vectors.filter(
        F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    )


def get_max_dimension(vectors: DataFrame) -> int:
    """Return the largest embedding dimension, with a minimum of 1."""
    return vectors.agg(F.max(F.size("embedding"))).first()[0] or 1


def quantize_to_grid(
    vectors: DataFrame,
    output_cols: Iterable[str],
    width: int,
    scale: int,
    limit: int,
    offset: int = 0,
) -> DataFrame:
    """Zero-pad embeddings to `width` and quantize each component x to floor(scale * x) + offset.

    Scaled values are clamped to [-limit, limit]. The point column holds the quantized vector, and
    the row struct holds the other columns, except those in `output_cols`.
    """

    def quantize(x: Column) -> Column:
        clamped = F.least(
            F.greatest(x.cast("double") * scale, F.lit(-limit)), F.lit(limit)
        )
        return F.floor(clamped) + offset

    padded = F.concat(
        "embedding", F.array_repeat(F.lit(0.0), width - F.size("embedding"))
    )
    row = F.struct(*passthrough_columns(vectors, ["embedding", *output_cols]))
    return vectors.select(
        row.alias("row"), F.transform(padded, quantize).alias("point")
    )


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_integer_arrays(
    df: DataFrame, measure: BatchAggregator, shape: tuple[int, ...]
) -> np.ndarray:
    """Apply `measure` to each batch and return the exact element-wise sum as Python integers.

    Each task shuffles one partial sum, and only the final totals are collected to the driver.
    """
    total = np.zeros(shape, object)
    for cell, value in _collect_cell_sums(
        df, measure, "decimal(38, 0)", pa.decimal128(38)
    ):
        total.flat[cell] = int(value)
    return total


def sum_float_arrays(
    df: DataFrame, measure: BatchAggregator, shape: tuple[int, ...]
) -> np.ndarray:
    """Like `sum_integer_arrays`, but in double precision."""
    total = np.zeros(shape)
    for cell, value in _collect_cell_sums(df, measure, "double", pa.float64()):
        total.flat[cell] = value
    return total


def _collect_cell_sums(
    df: DataFrame, measure: BatchAggregator, sql_type: str, kind: pa.DataType
) -> list[tuple]:
    partial_sums = df.mapInArrow(
        partial(_sum_partition, measure, kind), f"cell long, value {sql_type}"
    )
    return partial_sums.groupBy("cell").sum("value").collect()


def _sum_partition(
    measure: BatchAggregator, kind: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.ravel(sum(map(measure, batches)))
    cells = np.flatnonzero(total)
    yield pa.record_batch(
        {"cell": cells, "value": pa.array(total[cells].tolist(), kind)}
    )
