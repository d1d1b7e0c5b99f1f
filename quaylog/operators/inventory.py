"""Row counts per table and file statistics per storage layer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.operators.columns import union_batches
from quaylog.operators.ranking import number_rows_per_group


def row_counts(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return each table's name (in `name_col`) and row_count, including empty tables."""
    row_count = F.count("*").alias("row_count")
    return union_batches(
        [
            df.select(F.lit(name).alias(name_col), row_count)
            for name, df in tables.items()
        ]
    )


def rank_files(files_df: DataFrame) -> DataFrame:
    """Rank files by size within each layer (top-level folder) and add the layer's file count."""
    with_layer_df = files_df.withColumn("layer", F.substring_index("file_path", "/", 1))
    ranked_df = number_rows_per_group(
        with_layer_df, ["layer"], [F.desc("size_bytes"), "file_path"], "size_rank"
    )
    layer_files = F.col("group_size").alias("layer_files")
    return ranked_df.select(
        "file_path", "layer", "size_bytes", "size_rank", layer_files
    )
