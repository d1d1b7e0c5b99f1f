"""Incremental updates of streaming metrics from stored partial aggregates."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.sinks.tables import UpsertTable
from quaylog.workspace import cached


def update_from_partial_aggregates(
    table: UpsertTable,
    partials_path: str,
    partials_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    load_id: str,
) -> None:
    """Store a batch's partial aggregates and recompute the metrics for the affected keys.

    This supports metrics that cannot be updated from their previous value, such as top-N or
    distinct counts, without unbounded executor state. Partial aggregates are partitioned by day
    like `table`, and a replayed batch overwrites its own earlier rows.
    """
    with cached(partials_df.withColumn("load", F.lit(load_id))) as batch_df:
        key_cols = [*table.key, "load"]
        schema = batch_df.schema.toNullable().toDDL()
        partials_table = UpsertTable(
            table.spark, partials_path, schema, key_cols, by_day=table.by_day
        )
        partials_table.upsert(batch_df)
        table.upsert(
            aggregate_fn(
                partials_table.read(only=batch_df.select(*table.key).distinct())
            )
        )
