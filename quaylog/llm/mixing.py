"""Resample sources to target weights by entropy balancing, using only native Spark expressions.

Among all per-document sampling rates r in [0, cap] that meet each source's token target, choose
those that minimise the relative entropy to a uniform rate of 1, sum(r log r - r + 1). The convex
dual has one Lagrange multiplier per source, and its solution is an exponential tilting:

    r = min(cap, exp(multiplier * size))

The dual's gradient is sum(size * r) - target, and its curvature is sum(size * size * r) over the
rates below the cap. See Hainmueller, "Entropy Balancing for Causal Effects" (2012).

Documents with the same source and size share a rate, so all steps but the last run on a histogram
of (source, size) *cells*. A source has at most as many cells as its longest document has tokens.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaylog.llm.frames import passthrough_columns
from quaylog.workspace import broadcast_if_fits, stored

MAX_COPIES = 3

_OUTPUT_COLUMNS = ("size", "source_size", "target", "rate", "copies")
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-7
_ROWS_PER_SALT = 100_000


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Build a column that looks up each source's weight. The None key matches a null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def plan_mix(
    docs: DataFrame,
    size: Column,
    weight: Column,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Add size, source_size, target, rate and copies columns to `docs` (doc_id, source).

    `size` is a document's token count, and `weight` is evaluated on a table with one row per
    `source`. A budget of `budget_share` of all tokens is allocated to the sources by weight. Each
    target is capped at `max_copies` times the source's size, and the excess is redistributed by
    weight. `copies` is the rate rounded down or up so that each source stays close to its target.
    The result is deterministic regardless of partitioning and of `rows_per_salt`, which sets how
    many rows one task numbers.

    A null source is treated as a regular source. A null size counts as 0, and documents of size 0
    get no copies. Duplicate rows count separately. Ties within a cell are broken by a hash of
    doc_id. Other columns pass through unless they collide with an output column. Empty input
    produces empty output.
    """
    sized_docs = docs.select(
        F.struct(*passthrough_columns(docs, _OUTPUT_COLUMNS)).alias("row"),
        F.struct(F.col("source").alias("source")).alias("origin"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    cells = stored(sized_docs.groupBy("origin", "size").agg(F.count("*").alias("n")))
    sources = _solve_multipliers(
        cells, _compute_targets(cells, weight, budget_share, max_copies), max_copies
    )
    cell_rates = cells.join(sources, "origin").withColumn(
        "rate", _final_rate(max_copies)
    )
    plan = sized_docs.join(
        broadcast_if_fits(stored(_round_cells(cell_rates))), ["origin", "size"]
    )

    # Distribute each cell's extra copies evenly across its rows.
    extra_rate = F.col("extra") / F.col("n")
    extra_copies = F.round(F.col("position") * extra_rate) - F.round(
        (F.col("position") - 1) * extra_rate
    )
    copies = F.floor("rate") + extra_copies.cast("long")
    return _with_positions(plan, rows_per_salt).select(
        "row.*", "size", "source_size", "target", "rate", copies.alias("copies")
    )


def mix_documents(docs: DataFrame, size: Column, weight: Column, **kwargs) -> DataFrame:
    """Repeat each row of `docs` by its `plan_mix` copy count, keeping the original columns."""
    sized_docs = docs.select(
        "doc_id", "source", size.alias("size"), F.struct("*").alias("original")
    )
    plan = plan_mix(sized_docs, F.col("size"), weight, **kwargs)
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return plan.select("original", repeats).select("original.*")


def _with_positions(plan: DataFrame, rows_per_salt: int) -> DataFrame:
    """Add a 1-based row number within each cell, ordered by a hash of doc_id.

    Large cells are salted by hash range, and each range is offset by the preceding row count.
    """
    cell_keys = ["origin", "size"]
    doc_hash = F.xxhash64("row.doc_id")
    num_salts = F.ceil(F.col("n") / rows_per_salt)
    salted = plan.withColumn(
        "salt", F.least(F.floor((doc_hash / 2.0**64 + 0.5) * num_salts), num_salts - 1)
    )
    counts = salted.filter(num_salts > 1).groupBy(*cell_keys, "salt").count()
    offset = F.sum("count").over(
        Window.partitionBy(*cell_keys).orderBy("salt")
    ) - F.col("count")
    salt_offsets = broadcast_if_fits(
        stored(counts.select(*cell_keys, "salt", offset.alias("earlier")))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*cell_keys, "salt").orderBy(doc_hash)
    )
    return salted.join(salt_offsets, [*cell_keys, "salt"], "left").withColumn(
        "position", F.zeroifnull("earlier") + row_number
    )


def _compute_targets(
    cells: DataFrame, weight: Column, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's total size, shortest document size and token target by water-filling.

    Sources reach their caps in order of cap / weight. Capping any prefix of that order leaves the
    rest a certain number of tokens per unit of weight, and the fill level is the maximum of those.
    """
    sizes = cells.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"),
        F.min(F.nullifzero("size")).alias("shortest"),
    )
    weighted = sizes.withColumn("source", F.col("origin.source")).withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    cap = F.col("source_size") * float(max_copies)
    cap_window = Window.orderBy(F.try_divide(cap, "weight").asc_nulls_last(), "origin")
    preceding_rows = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = budget_share * F.sum("source_size").over(all_rows)
    budget_left = budget - F.zeroifnull(F.sum(cap).over(preceding_rows))
    weight_left = F.sum("weight").over(all_rows) - F.zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    levels = weighted.withColumn(
        "level", F.when(F.col("weight") > 0, F.try_divide(budget_left, weight_left))
    )
    target = F.least(cap, F.col("weight") * F.zeroifnull(F.max("level").over(all_rows)))
    return levels.select("origin", "source_size", "shortest", target.alias("target"))


def _solve_multipliers(
    cells: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's multiplier by Newton's method, with one aggregation per step.

    The multiplier is bracketed by 0 and the value at which the shortest document reaches the mean
    rate (when downsampling) or the cap (when upsampling). Each step narrows the bracket, and a step
    that would leave it falls back to bisection.
    """
    ratio = F.try_divide("target", "source_size")
    bound = F.log(F.when(ratio > 1, float(max_copies)).otherwise(ratio)) / F.col(
        "shortest"
    )
    initial_state = {
        "multiplier": F.lit(0.0),
        "low": F.least(bound, F.lit(0.0)),
        "high": F.greatest(bound, F.lit(0.0)),
        "solved": F.coalesce((ratio <= 0) | (ratio >= max_copies), F.lit(True)),
    }
    state = stored(targets.withColumns(initial_state))
    for _ in range(_MAX_ITERATIONS):
        if state.filter(~F.col("solved")).isEmpty():
            return state
        state = stored(_newton_step(cells, state, max_copies))
    raise RuntimeError(f"the mix is not balanced after {_MAX_ITERATIONS} Newton steps")


def _newton_step(cells: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    multiplier = F.col("multiplier")
    target = F.col("target")
    expected = F.col("expected")
    tokens = _tilted_rate(max_copies) * F.col("n") * F.col("size")
    below_cap = multiplier * F.col("size") < math.log(max_copies)
    totals = (
        cells.join(state, "origin")
        .groupBy(*state.columns)
        .agg(
            F.sum(tokens).alias("expected"),
            F.sum(F.when(below_cap, tokens * F.col("size"))).alias("curvature"),
        )
    )
    tolerance = F.greatest(_TOLERANCE * target, F.lit(0.01))
    converged = F.col("solved") | (F.abs(expected - target) <= tolerance)
    low = F.when(expected < target, multiplier).otherwise(F.col("low"))
    high = F.when(expected > target, multiplier).otherwise(F.col("high"))
    # The step is taken on log(expected / target), which is nearly linear in the multiplier.
    log_ratio = F.log(F.try_divide(expected, target))
    estimate = multiplier - log_ratio * F.try_divide(expected, "curvature")
    next_multiplier = F.when((low < estimate) & (estimate < high), estimate).otherwise(
        (low + high) / 2
    )
    # Floating-point sums depend on row order, so round to keep reruns deterministic.
    next_multiplier = F.format_string("%.9e", next_multiplier).cast("double")
    updates = {
        "multiplier": F.when(converged, multiplier).otherwise(next_multiplier),
        "low": low,
        "high": high,
        "solved": converged,
    }
    return totals.withColumns(updates).select(state.columns)


def _tilted_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("multiplier") * F.col("size")), F.lit(float(max_copies)))


def _final_rate(max_copies: int) -> Column:
    """Return the rate, special-casing targets at 0 or the cap, which have no finite multiplier."""
    return (
        F.when((F.col("size") == 0) | (F.col("target") <= 0), 0.0)
        .when(F.col("target") >= max_copies * F.col("source_size"), float(max_copies))
        .otherwise(_tilted_rate(max_copies))
    )


def _round_cells(cell_rates: DataFrame) -> DataFrame:
    """Compute `extra`, the number of documents in each cell whose rate is rounded up.

    Systematic rounding in size order keeps every size range within one document of its expected
    count. Any remaining token deficit or surplus is corrected using the shortest documents.
    """
    size = F.col("size")
    n = F.col("n")
    extra = F.col("extra")
    source_window = Window.partitionBy("origin")
    preceding_rows = source_window.orderBy("size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    quota = n * (F.col("rate") - F.floor("rate"))
    offset = F.zeroifnull(F.sum(quota).over(preceding_rows))
    rounded = cell_rates.withColumn(
        "extra", (F.round(offset + quota) - F.round(offset)).cast("long")
    )

    allocated_tokens = F.sum((n * F.floor("rate") + extra) * size).over(source_window)
    deficit = F.col("missing")
    max_adjustment = F.when(deficit < 0, extra).when(quota > 0, n - extra).otherwise(0)
    residual = F.abs(deficit) - F.zeroifnull(
        F.sum(max_adjustment * size).over(preceding_rows)
    )
    adjustment = F.least(
        F.greatest(F.round(F.try_divide(residual, size)), F.lit(0)), max_adjustment
    )
    adjusted_extra = (
        (extra + F.signum(deficit) * adjustment).cast("long").alias("extra")
    )
    return rounded.withColumn("missing", F.col("target") - allocated_tokens).select(
        "origin", "size", "n", "source_size", "target", "rate", adjusted_extra
    )
