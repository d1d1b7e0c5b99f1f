"""Format conversations as training text with a loss mask, using only Spark expressions.

Consecutive turns with the same role share one header, and each keeps its own text delimiter:

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

If a role or text contains a delimiter, its ``<`` is escaped as ``&lt;``. The ``&`` of a literal
``&lt;`` or ``&amp;`` is escaped as ``&amp;``. Nothing else changes, and escaping is reversible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaylog.operators.ranking import number_rows_per_group
from quaylog.workspace import broadcast_if_fits, stored

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
SEGMENT_TURNS = 1024
SEGMENT_BYTES = 1 << 20


def escape(text: Column) -> Column:
    """Escape delimiters so the text cannot open or close a turn."""
    amp_escaped = F.regexp_replace(text, "&(?=amp;|lt;)", "&amp;")
    return F.regexp_replace(amp_escaped, "<(?=/?turn>|text>)", "&lt;")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.replace(
        F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
    )


def format_conversations(
    turns_df: DataFrame,
    loss_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, segment, is_cut, formatted, loss_spans).

    `loss_spans` lists the (start, length) of each `loss_role` text, in zero-based code points.
    Each conversation yields one row, unless it is split into segments (`is_cut`) so that no task
    has to hold all of it. A segment ends once it reaches `segment_turns` turns or `segment_bytes`
    bytes. `segment` is the number of turns in earlier segments, and concatenating the segments in
    that order reproduces the unsplit text exactly.

    A null text or role is treated as empty. Rows are ordered by turn (nulls last), then role, then
    text. Duplicate rows are preserved, and rows with a null conv_id form one conversation. Other
    columns are ignored, an individual text is never split or truncated, and empty input returns
    empty output.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").alias("number"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    keyed_df = turns_df.select(
        F.struct(F.col("conv_id").alias("id")).alias("conv"), turn.alias("turn")
    )
    in_segment = F.col("is_own")
    segments_df = (
        _assign_segments(keyed_df, segment_turns, segment_bytes)
        .groupBy(F.col("conv.id").alias("conv_id"), "segment", "is_cut")
        .agg(
            F.sort_array(F.collect_list(F.when(in_segment, F.col("turn")))).alias(
                "turns"
            ),
            F.max(F.when(~in_segment, F.col("turn.role"))).alias("open_role"),
            F.bool_or("is_last").alias("is_last"),
        )
    )
    runs = _split_into_runs(F.col("turns"), F.col("starts"))
    pieces_df = segments_df.withColumn(
        "starts", _find_run_starts(F.col("turns"))
    ).withColumn(
        "pieces", _build_pieces(runs, F.col("open_role"), F.col("is_last"), loss_role)
    )
    return pieces_df.select(
        "conv_id",
        "segment",
        "is_cut",
        F.array_join("pieces.text", "").alias("formatted"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a complete formatted conversation back into its original (role, text) turns."""

    def parse_run(parts: Column) -> Column:
        role = unescape(parts[0]).alias("role")
        return F.transform(
            _drop_first(parts),
            lambda text: F.struct(role, unescape(text).alias("text")),
        )

    runs = _drop_first(F.split(F.replace(formatted, F.lit(TURN_END)), TURN_START))
    return F.flatten(
        F.transform(F.transform(runs, lambda run: F.split(run, TEXT_START)), parse_run)
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substring(formatted, span.start + 1, span.length)),
    )


def _assign_segments(
    df: DataFrame, segment_turns: int, segment_bytes: int
) -> DataFrame:
    """Add segment, is_cut, is_last and is_own. Only oversized conversations need row numbers."""
    sized_df = df.withColumn(
        "bytes", F.octet_length("turn.role") + F.octet_length("turn.text")
    )
    is_oversized = (F.count("*") > segment_turns) | (F.sum("bytes") >= segment_bytes)
    oversized_df = stored(
        sized_df.groupBy("conv").agg(is_oversized.alias("is_cut")).filter("is_cut")
    )
    unsplit_cols = F.expr("0L AS segment"), F.lit(False).alias("is_cut")
    flags = [F.lit(True).alias(name) for name in ("is_last", "is_own")]
    if oversized_df.isEmpty():
        return df.select("*", *unsplit_cols, *flags)
    oversized_df = broadcast_if_fits(oversized_df)
    split_df = _cut(
        sized_df.join(oversized_df, "conv", "left_semi"), segment_turns, segment_bytes
    )
    return (
        df.join(oversized_df, "conv", "left_anti")
        .select("*", *unsplit_cols, *flags)
        .union(split_df)
    )


def _cut(sized_df: DataFrame, segment_turns: int, segment_bytes: int) -> DataFrame:
    """Split conversations into blocks by turn count, then split each block by cumulative bytes.

    The running sum uses only the sizes, not the texts. The turn before each boundary is also copied
    to the next segment with is_own = false, so that segment knows which role is still open.
    """
    row_num = F.col("place")
    in_segment = F.col("is_own")
    block_keys = ["conv", "block"]
    numbered_df = number_rows_per_group(
        sized_df, ["conv"], ["turn"], "place"
    ).withColumn("block", F.floor((row_num - 1) / segment_turns))
    byte_offset = F.sum("bytes").over(
        Window.partitionBy(*block_keys).orderBy(row_num)
    ) - F.col("bytes")
    boundaries_df = (
        numbered_df.select(
            *block_keys, row_num, F.floor(byte_offset / segment_bytes).alias("load")
        )
        .groupBy(*block_keys, "load")
        .agg(F.min(row_num - 1).alias("cut"))
        .groupBy(*block_keys)
        .agg(F.collect_list("cut").alias("cuts"))
    )
    is_last = row_num == F.col("group_size")
    precedes_boundary = ~is_last & (
        (row_num % segment_turns == 0) | F.array_contains("cuts", row_num)
    )
    current_segment = F.array_max(F.filter("cuts", lambda boundary: boundary < row_num))
    segment = F.when(in_segment, current_segment).otherwise(row_num)
    return (
        numbered_df.join(broadcast_if_fits(stored(boundaries_df)), block_keys)
        .withColumn("is_own", F.explode(F.lit([True, False])))
        .filter(in_segment | precedes_boundary)
        .select("conv", "turn", segment, F.lit(True), is_last, in_segment)
    )


def _drop_first(items: Column) -> Column:
    return F.filter(items, lambda _, index: index > 0)


def _find_run_starts(turns: Column) -> Column:
    """Return the start index of each run of consecutive turns with the same role."""

    def append_run_start(starts: Column, index: Column) -> Column:
        is_same_role = F.get(turns, index).role == F.get(turns, index - 1).role
        return F.when(is_same_role, starts).otherwise(F.array_append(starts, index))

    return F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1),
        F.array().cast("array<int>"),
        append_run_start,
    )


def _split_into_runs(turns: Column, starts: Column) -> Column:
    ends = F.array_append(_drop_first(starts), F.size(turns))
    return F.zip_with(
        starts, ends, lambda start, end: F.slice(turns, start + 1, end - start)
    )


def _build_pieces(
    runs: Column, open_role: Column, is_last: Column, loss_role: str
) -> Column:
    """Build the ordered array of delimiters and escaped texts, each with a loss mask flag."""

    def make_piece(text: Column, in_loss_mask: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(in_loss_mask).alias("loss"))

    def format_turn(turn: Column) -> Column:
        return F.array(
            make_piece(F.lit(TEXT_START)),
            make_piece(escape(turn.text), turn.role == loss_role),
        )

    def format_run(run: Column, index: Column) -> Column:
        header = F.concat(F.lit(TURN_START), escape(run[0].role))
        prefix = (
            F.when(
                (index > 0) | (open_role != run[0].role),
                F.concat(F.lit(TURN_END), header),
            )
            .when(open_role.isNull(), header)
            .otherwise("")
        )
        return F.concat(
            F.array(make_piece(prefix)), F.flatten(F.transform(run, format_turn))
        )

    suffix = make_piece(F.when(is_last, TURN_END).otherwise(""))
    return F.concat(F.flatten(F.transform(runs, format_run)), F.array(suffix))


def _compute_loss_spans(pieces: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, piece: Column) -> Column:
        span = F.struct(
            acc.position.alias("start"), F.length(piece.text).alias("length")
        )
        spans = F.when(piece.loss, F.array_append(acc.spans, span)).otherwise(acc.spans)
        return make_state(acc.position + F.length(piece.text), spans)

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    return F.aggregate(
        pieces, make_state(F.lit(0), empty_spans), update_state, lambda acc: acc.spans
    )
