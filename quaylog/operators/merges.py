"""Skew-tolerant deduplication and lookup joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.session import task_count


def last_per_key(
    rows: DataFrame,
    key: Sequence[Column | str],
    order: Sequence[Column | str],
    *totals: Column
) -> DataFrame:
    """Return the last row per key by `order`, with any aggregates in `totals` as extra columns.

    Uses an aggregation instead of a window so that each task shuffles only one row per key.
    """
    return _pick_per_key(rows, key, F.max_by, order, totals)


def first_per_key(
    rows: DataFrame,
    key: Sequence[Column | str],
    order: Sequence[Column | str],
    *totals: Column
) -> DataFrame:
    """Return the first row per key by `order`. See `last_per_key`."""
    return _pick_per_key(rows, key, F.min_by, order, totals)


def _pick_per_key(
    rows: DataFrame,
    key: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
    order: Sequence[Column | str],
    totals: Sequence[Column],
) -> DataFrame:
    selected_row = agg_func(F.struct(*rows.columns), F.struct(*order)).alias("_row")
    aggregated = rows.groupBy(*key).agg(
        selected_row, F.struct(*totals).alias("_totals")
    )
    return aggregated.select("_row.*", "_totals.*")


def salt_column(rows: DataFrame, spread_by: str) -> Column:
    """Return a salt in [0, task count) by hashing the high-cardinality column `spread_by`."""
    return F.pmod(F.xxhash64(spread_by), F.lit(task_count(rows.sparkSession)))


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join rows with potentially skewed keys to a lookup table that has one row per key.

    Rows are salted by the high-cardinality column `spread_by`. Lookup rows are replicated only
    for the salts that occur with their key, which avoids unnecessary copies of rare keys.
    """
    salted = rows.withColumn("_salt", salt_column(rows, spread_by))
    salted_lookup = salted.select(*key, "_salt").distinct().join(lookup, list(key))
    return salted.join(salted_lookup, [*key, "_salt"], "left").drop("_salt")
