"""Sort-based exact deduplication, using only native Spark expressions.

1. Range-partition the normalised bytes into roughly equal row counts, using sampled splitters.
2. Sort each partition by content, spilling to disk if needed, so that equal texts are adjacent.
3. Start a new *run* at each row whose full text differs from the previous row's.
4. Merge runs across partition boundaries by comparing the full text of their first rows, since a
   large duplicate group can span several partitions.

Hashes are only used for partitioning, never to decide that two texts are equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaylog.llm.frames import passthrough_columns
from quaylog.session import task_count
from quaylog.workspace import broadcast_if_fits, stored

Normalizer = Callable[[Column], Column]

_OUTPUT_COLUMNS = ("keep_id", "group_size", "kept")
_KEEP_STRATEGIES = {
    "smallest": (F.asc_nulls_last, F.min),
    "largest": (F.desc_nulls_last, F.max),
}
_PREFIX_BYTES = 24
_SAMPLES_PER_RANGE, _MAX_SAMPLES = 64, 1_000_000


def unchanged(text: Column) -> Column:
    """Return the text without normalisation."""
    return text


def fold_case_and_spacing(text: Column) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def mark_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = unchanged,
    keep: str = "smallest",
    ranges: int | None = None,
    report_text: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add keep_id, group_size and kept to every row of `docs` (doc_id, text).

    Texts are duplicates if `normalize` returns the same bytes. In each group, the row with the
    "smallest" or "largest" doc_id is kept. `ranges` defaults to the session's shuffle partitions.
    If given, `report_text` is applied to the normalised text and its result (e.g. a digest)
    replaces the text column, which avoids writing the sorted texts out again.

    Null text is treated as empty, and texts of any length are compared in full. Null doc_ids sort
    last. Identical rows are all counted and share a partition, and at most one is kept. Empty input
    gives empty output. Other columns pass through unless their names clash with an output column.
    """
    if keep not in _KEEP_STRATEGIES:
        raise ValueError(f"keep must be one of {list(_KEEP_STRATEGIES)}, not {keep!r}")
    order, id_agg = _KEEP_STRATEGIES[keep]
    text = F.coalesce(normalize(F.coalesce("row.text", F.lit(""))), F.lit(""))
    rows = docs.select(
        F.struct(*passthrough_columns(docs, _OUTPUT_COLUMNS)).alias("row")
    )
    partitioned = _range_partition(
        rows, text.cast("binary"), ranges or task_count(docs.sparkSession)
    )
    row = (
        F.col("row").withField("text", report_text(text))
        if report_text
        else F.col("row")
    )
    runs = stored(_add_run_stats(partitioned, text.cast("binary"), order, row))

    boundary_runs = broadcast_if_fits(stored(_merge_boundary_runs(runs, id_agg)))
    joined = runs.join(boundary_runs, ["range", "run"], "left")
    keep_id = F.coalesce("joined_id", "run_id")
    return joined.select(
        "row.*",
        keep_id.alias("keep_id"),
        F.coalesce("joined_size", "run_size").alias("group_size"),
        (F.col("starts") & F.col("row.doc_id").eqNullSafe(keep_id)).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = unchanged, keep: str = "smallest"
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with their original text."""
    return (
        mark_exact_duplicates(docs, normalize, keep)
        .filter("kept")
        .drop(*_OUTPUT_COLUMNS)
    )


def _stem(content: Column) -> Column:
    """Build a fixed-length key for comparing a text of any length against the splitters.

    The key sorts by the leading bytes. Its hash suffix avoids skew when texts share a long prefix.
    """
    prefix = F.rpad(
        F.hex(F.substring(content, 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"
    )
    return F.concat(prefix, F.lpad(F.hex(F.xxhash64(content)), 16, "0"))


def _range_partition(rows: DataFrame, content: Column, ranges: int) -> DataFrame:
    """Range-partition the rows. at_splitter flags possible duplicates in another partition."""
    key = F.concat("stem", F.hex(F.xxhash64("row.doc_id")))
    keyed = rows.withColumn("stem", _stem(content)).withColumn("key", key)
    bounds = _sample_splitters(keyed.select("key"), ranges)
    splitters = F.array_remove(F.split(F.lit(",".join(bounds)), ","), "")
    assigned = keyed.withColumn(
        "range", _bisect_right(F.col("key"), splitters, len(bounds))
    )
    at_lower, at_upper = (
        F.get(splitters, F.col("range") - n).startswith(F.col("stem")) for n in (1, 0)
    )
    flagged = assigned.select(
        "row", "range", (at_lower | at_upper).alias("at_splitter")
    )
    return flagged.repartitionById(len(bounds) + 1, "range")


def _sample_splitters(keys: DataFrame, ranges: int) -> Sequence[str]:
    sample_size = min(ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    sampled_keys = keys.sample(sample_size / max(keys.count(), sample_size), seed=0)
    sample = sorted(key for (key,) in sampled_keys.collect())
    return sorted(
        {sample[n * len(sample) // ranges] for n in range(1, ranges) if sample}
    )


def _bisect_right(key: Column, splitters: Column, size: int) -> Column:
    """Count the sorted splitters that are less than or equal to `key`, using binary search."""
    steps = F.lit([1 << bit for bit in range(size.bit_length(), -1, -1)])

    def advance(acc: Column, step: Column) -> Column:
        return F.when(F.get(splitters, acc + step - 1) <= key, acc + step).otherwise(
            acc
        )

    return F.aggregate(steps, F.lit(0), advance)


def _add_run_stats(
    partitioned: DataFrame, content: Column, order: Callable[[str], Column], row: Column
) -> DataFrame:
    """Add each row's run number, run size and id to keep. These windows need no extra shuffle."""
    by_content = Window.partitionBy("range").orderBy("content", order("id"))
    cumulative = by_content.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (
        partitioned.withColumns(
            {"content": content, "id": F.col("row.doc_id"), "row": row}
        )
        .withColumn(
            "starts", ~F.lag("content").over(by_content).eqNullSafe(F.col("content"))
        )
        .withColumn("run", F.count_if("starts").over(cumulative))
        .withColumn(
            "content", F.when(F.col("starts") & F.col("at_splitter"), F.col("content"))
        )
    )
    by_run = Window.partitionBy("range", "run")
    first_id = F.max(F.when(F.col("starts"), F.col("id")))
    with_stats = runs.withColumns(
        {"run_id": first_id.over(by_run), "run_size": F.count("*").over(by_run)}
    )
    return with_stats.drop("id", "at_splitter")


def _merge_boundary_runs(runs: DataFrame, id_agg: Callable[[str], Column]) -> DataFrame:
    """Return the group's id to keep and size for each boundary run (one per group and range)."""
    by_content = Window.partitionBy("content")
    return runs.filter(F.col("content").isNotNull()).select(
        "range",
        "run",
        id_agg("run_id").over(by_content).alias("joined_id"),
        F.sum("run_size").over(by_content).alias("joined_size"),
    )
