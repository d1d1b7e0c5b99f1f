"""Cluster and remove exact and near-duplicate documents."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.llm import probminhash
from quaylog.llm.frames import document_key
from quaylog.llm.matching import BLOCK_ROWS, SimilarityVerifier, cluster_similar_nodes
from quaylog.llm.texts import iter_slices
from quaylog.llm.worker_memory import releases_memory, limit_arrow_batch_size
from quaylog.workspace import stored

# Rounding tolerances for the exact sum (double precision) and the bounds (single precision).
_SIMILARITY_TOLERANCE = 1e-9
_BOUND_TOLERANCE = 1e-3


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_length: int = 7,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign each row of `docs` (doc_id, text) to a near-duplicate cluster.

    Returns one row per input row, with columns doc_id, text_hash, class_id, class_size and kept.

    Two documents match if the probability Jaccard similarity of their lower-cased, count-weighted
    word shingles is at least `threshold`. Candidate pairs share an LSH band of their ProbMinHash
    signatures and are verified exactly; with the defaults, recall at similarity 0.8 is 99.95%. A
    cluster is a connected component. class_id is its smallest doc_id, and `kept` flags that
    document. text_hash is the xxhash64 of the text and distinguishes rows that share a doc_id.

    Null, empty and blank texts form one cluster. A text shorter than a shingle matches only texts
    with the same words. Duplicate rows are all counted and get the same result. A null doc_id is
    kept only if its cluster has no non-null doc_id. Other columns are ignored, and empty input
    produces empty output. Texts are never truncated for shingling or verification.
    """
    text = F.coalesce("text", F.lit(""))
    signature_query = docs.select(
        document_key().alias("doc"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("size"),
        _band_keys(shingle_words, bands, band_length).alias("keys"),
    )
    with limit_arrow_batch_size(docs.sparkSession):
        signatures = stored(signature_query)
    rank = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc").alias("rank")
    unique_docs = signatures.groupBy("digest").agg(
        F.min(F.struct(rank, "size", "keys")).alias("first"),
        F.count("*").alias("copies"),
    )
    node_id = F.monotonically_increasing_id().alias("node")
    nodes = stored(unique_docs.select(node_id, "digest", "copies", "first.*"))

    def fetch_texts(requested_nodes: DataFrame) -> DataFrame:
        texts = docs.select(document_key().alias("doc"), text.alias("text"))
        node_texts = requested_nodes.withColumn("doc", F.col("rank.doc")).join(
            texts, "doc"
        )
        return node_texts.dropDuplicates(["node"])

    with limit_arrow_batch_size(docs.sparkSession):
        components = cluster_similar_nodes(
            nodes, fetch_texts, _build_verifier(threshold, shingle_words), block_rows
        )
    clustered_nodes = nodes.join(components, "node", "left")
    clustered_nodes = clustered_nodes.withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters = clustered_nodes.groupBy("component").agg(
        F.min("rank")["doc"].alias("head"), F.sum("copies").alias("class_size")
    )
    representatives = clustered_nodes.join(stored(clusters), "component").select(
        "digest", "head", "class_size"
    )
    return signatures.join(representatives, "digest").select(
        "doc.*",
        F.col("head.doc_id").alias("class_id"),
        "class_size",
        (F.col("doc") == F.col("head")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep exactly one row per cluster from `cluster_near_duplicates`, with all its columns."""
    kept_docs = cluster_near_duplicates(docs, **kwargs).filter("kept")
    kept_keys = stored(
        kept_docs.select(F.struct("doc_id", "text_hash").alias("doc")).distinct()
    )
    keyed_docs = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["doc"])
        .join(kept_keys, "doc", "left_semi")
        .select("row.*")
    )


def _band_keys(shingle_words: int, bands: int, band_length: int) -> Column:
    @F.arrow_udf("array<long>")
    @releases_memory
    def band_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            shingles = probminhash.weighted_shingles(texts, shingle_words)
            signatures = probminhash.compute_signatures(shingles, bands * band_length)
            keys = probminhash.band_keys(signatures, bands).ravel()
            yield pa.FixedSizeListArray.from_arrays(keys, bands).cast(
                pa.list_(pa.int64())
            )

    return band_keys("text")


def _build_verifier(threshold: float, shingle_words: int) -> SimilarityVerifier:
    return SimilarityVerifier(
        prepare=partial(probminhash.weighted_shingles, width=shingle_words),
        screen=lambda shingles: probminhash.similarity_upper_bounds(shingles)
        >= threshold - _BOUND_TOLERANCE,
        similar=lambda x, y: probminhash.probability_jaccard(x, y)
        >= threshold - _SIMILARITY_TOLERANCE,
    )
