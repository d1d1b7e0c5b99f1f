"""Save and load the models fitted to message vectors: the IVF index and topic centroids."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog.filesystem import literal
from quaylog.search.cells import IvfIndex
from quaylog.search.clustering import Clusters, centroids_to_df
from quaylog.session import run_concurrently
from quaylog.sinks.parquet import cluster_for_write, replace_table

_MEMBERS_SCHEMA = "cell bigint, row_id bigint, vector array<float>"
_LEVEL_SCHEMA = "cell bigint, row_id bigint, vector array<double>"
_TOP_LEVEL_SCHEMA = "cell bigint, vector array<double>, lower_levels int, visits int"
_TOPICS_SCHEMA = "topic bigint, vector array<double>, role string"


def save_index(index: IvfIndex, root: str) -> None:
    """Overwrite the stored index. Members are sorted by cell so searches skip unprobed cells."""
    spark = index.members.sparkSession
    metadata = {
        "lower_levels": F.lit(len(index.lower_levels)),
        "visits": F.lit(index.visits),
    }
    tables = {
        "members": cluster_for_write(index.members, ["cell"], spread_by="row_id"),
        "top": centroids_to_df(spark, index.top, "cell").withColumns(metadata),
        **{
            f"level-{depth}": centroids
            for depth, centroids in enumerate(index.lower_levels)
        },
    }
    run_concurrently(
        spark,
        *(partial(replace_table, df, f"{root}/{name}") for name, df in tables.items()),
    )


def load_index(spark: SparkSession, root: str) -> IvfIndex:
    """Load an index written by `save_index`. Only the size-bounded top level is collected."""
    top_level = sorted(_read(spark, f"{root}/top", _TOP_LEVEL_SCHEMA).collect())
    depth, num_probes = (
        (top_level[0].lower_levels, top_level[0].visits) if top_level else (0, 0)
    )
    levels = tuple(
        _read(spark, f"{root}/level-{level}", _LEVEL_SCHEMA) for level in range(depth)
    )
    members = _read(spark, f"{root}/members", _MEMBERS_SCHEMA)
    return IvfIndex(
        members, np.array([row.vector for row in top_level]), levels, num_probes
    )


def save_topics(spark: SparkSession, topics: Clusters, path: str) -> None:
    """Overwrite the stored topic centroids."""
    anchors = centroids_to_df(spark, topics.anchors, "topic").withColumn(
        "role", F.lit("anchor")
    )
    means = centroids_to_df(spark, topics.means, "topic").withColumn(
        "role", F.lit("mean")
    )
    replace_table(anchors.unionByName(means), path)


def load_topics(spark: SparkSession, path: str) -> Clusters:
    """Load the stored topic clusters. Use `Clusters.assign` to label new messages."""
    centroids = sorted(_read(spark, path, _TOPICS_SCHEMA).collect())
    anchors, means = (
        [c.vector for c in centroids if c.role == role] for role in ("anchor", "mean")
    )
    return Clusters(np.array(anchors), np.array(means))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(literal(path))
