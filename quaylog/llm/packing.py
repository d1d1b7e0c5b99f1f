"""Pack tokenised documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaylog.llm.frames import passthrough_columns
from quaylog.llm.tokenizing import ID_TYPE
from quaylog.llm.worker_memory import releases_memory, limit_arrow_batch_size
from quaylog.session import task_count
from quaylog.workspace import stored

CONTEXT_LENGTH = 4096


class OpenWindows:
    """Partially filled context windows, indexed by remaining capacity in a segment tree.

    Leaf c holds c if some window has exactly that capacity left, and 0 otherwise. An internal node
    holds the maximum of its children, so one descent finds the best-fit window for a piece.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room = [[] for _ in range(window)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fit window, or a new one, and return (window id, offset)."""
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            window_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity, window_id = self._window, self._opened
            self._opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(window_id)
            self._refresh(capacity - length)
        return window_id, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._tree[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def split_into_pieces(docs: DataFrame, window: int = CONTEXT_LENGTH) -> DataFrame:
    """Split each document's binary `ids` into window-sized pieces plus a remainder.

    Documents shorter than the window are not split. Each piece has its document's columns plus its
    own ids, start, length and doc_tokens. Documents with null or empty ids produce no pieces. Input
    columns that collide with an output column are replaced.
    """
    num_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")

    def build_piece(start: Column) -> Column:
        ids = F.substring(
            "ids", start * ID_TYPE.itemsize + 1, window * ID_TYPE.itemsize
        )
        length = F.least(num_tokens - start, F.lit(window)).alias("length")
        return F.struct(
            ids.alias("ids"),
            start.alias("start"),
            length,
            num_tokens.alias("doc_tokens"),
        )

    pieces = F.transform(
        F.sequence(F.lit(0).cast("long"), num_tokens - 1, F.lit(window)), build_piece
    )
    other_columns = passthrough_columns(docs, ("ids", "start", "length", "doc_tokens"))
    return docs.select(*other_columns, F.inline(F.when(num_tokens > 0, pieces)))


def pack_pieces(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, shard_pieces: int = 20_000
) -> DataFrame:
    """Assign each piece (doc_id, start, length) a sequence_id and a contiguous, 0-based offset.

    Pieces are hashed into shards of about `shard_pieces` rows. Each shard is a representative
    sample of the lengths, so packing shards independently, longest piece first, costs about one
    extra sequence per shard. Pieces stream through the packer, which keeps only the ids of open
    windows in memory. Ties are broken by doc_id and start, so the result is independent of
    partitioning and row order.

    Duplicate rows are packed separately, and a null doc_id gets no special handling. Other columns
    pass through unless they collide with an output column. Empty input produces empty output.
    """
    row = F.struct(*passthrough_columns(pieces, ("sequence_id", "offset"))).alias("row")
    with limit_arrow_batch_size(pieces.sparkSession):
        piece_rows = stored(pieces.select(row))
    num_shards = max(math.ceil(piece_rows.count() / shard_pieces), 1)
    shard = F.pmod(
        F.xxhash64("row.doc_id", "row.start", "row.length"), F.lit(num_shards)
    )
    sorted_pieces = (
        piece_rows.withColumn("shard", shard)
        .repartitionById(
            min(num_shards, task_count(piece_rows.sparkSession)),
            F.col("shard").cast("int"),
        )
        .sortWithinPartitions("shard", F.desc("row.length"), "row.doc_id", "row.start")
    )
    schema = (
        StructType([piece_rows.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_pieces = sorted_pieces.mapInArrow(
        partial(_assign_to_sequences, window, num_shards), schema
    )
    return packed_pieces.select("row.*", "sequence_id", "offset")


def assemble_sequences(
    packed_pieces: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into sequences: sequence_id, n_tokens, doc_ids, offsets and ids.

    The binary ids are padded to the window length unless n_tokens is already a power of two.
    """
    piece = F.struct("offset", "doc_id", "ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.concat(ids, padding).alias("ids"),
    )


@releases_memory
def _assign_to_sequences(
    window: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard, open_windows = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        lengths = batch["row"].field("length").to_pylist()
        for shard, length in zip(batch["shard"].to_pylist(), lengths):
            if not 0 < length <= window:
                raise ValueError(
                    f"a piece of {length} tokens fits no window of {window}"
                )
            if shard != current_shard:
                current_shard = shard
                open_windows = OpenWindows(window)
            window_id, offset = open_windows.place(length)
            sequence_ids.append(window_id * shards + shard)
            offsets.append(offset)
        columns = [
            batch["row"],
            pa.array(sequence_ids, pa.int64()),
            pa.array(offsets, pa.int64()),
        ]
        yield pa.record_batch(columns, ["row", "sequence_id", "offset"])
