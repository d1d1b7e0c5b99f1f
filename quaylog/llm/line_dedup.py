"""Corpus-wide removal of exact and near-duplicate lines."""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.llm import line_grams, line_links, simhash
from quaylog.llm.frames import document_key, passthrough_columns, recount_chars
from quaylog.llm.line_buckets import find_shared_buckets
from quaylog.llm.matching import BLOCK_ROWS, cluster_neighbourhoods
from quaylog.llm.texts import (
    runs_to_binary,
    binary_to_matrix,
    counts_to_run_ids,
    concat_ranges,
    slice_bounds,
)
from quaylog.llm.worker_memory import releases_memory, limit_arrow_batch_size
from quaylog.operators.columns import union_batches
from quaylog.session import setting
from quaylog.workspace import briefly_stored, stored

_OUTPUT_COLUMNS = ("n_lines", "n_removed_lines", "n_removed_chars")
# A line's SimHash, followed by the low and high bytes of its MinHash samples.
_SKETCH_COLUMNS = ("blocks", "brief", "rest")
_LINES_PER_BATCH = 256
_KEY_PASSES = 3
_MIN_FILTER_PASS_ROWS = 1 << 22
_MAX_BLOCKS_PAIRED_TOGETHER = 4


def dedupe_lines(
    docs: DataFrame,
    min_similarity: float = 0.9,
    blocks: int = 12,
    block_bits: int = 32,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Deduplicate similar lines across the corpus and add per-document removal counts.

    Comparison ignores case, punctuation, whitespace and digit values. Each distinct line gets a
    SimHash of `blocks` blocks of `block_bits` bits (at most 64), and MinHash bands of its n-grams.
    Lines that share a block or a band are candidates, unless they share too few n-grams. Candidates
    match if 1 - edit distance / longer length >= `min_similarity`. The first occurrence in each
    connected component is retained, ordered by doc_id (nulls first) and line number.

    Every row of `docs` (doc_id, text) is returned with its retained lines, unchanged and in order,
    plus n_lines, n_removed_lines and n_removed_chars; n_chars is updated to match the text. Lines
    are compared in full regardless of length, and those without a letter or digit are always kept.
    A null text stays null and has zero lines; a text with all lines removed becomes empty.
    Duplicate rows count as one document and get the same result. Empty input produces empty output.
    Other columns pass through unless their names collide with an output column.
    """
    spark = docs.sparkSession
    keyed_docs = docs.select(document_key().alias("doc"), "text")
    # Intermediate tables hold high-cardinality hashes and IDs, so skip dictionary encoding.
    with setting(spark, "parquet.enable.dictionary", "false"), limit_arrow_batch_size(
        spark
    ):
        retained = _find_retained_lines(
            keyed_docs, min_similarity, blocks, block_bits, block_rows
        )
    return _filter_document_lines(docs, retained)


def _find_retained_lines(
    keyed_docs: DataFrame,
    min_similarity: float,
    blocks: int,
    block_bits: int,
    block_rows: int,
) -> DataFrame:
    """Return the retained line numbers (`staying`) of each document (doc, text) that has any."""
    sketch = partial(
        _compute_sketches,
        simhash.random_hyperplanes(blocks, block_bits),
        line_grams.gram_width(min_similarity),
    )
    occurrences = keyed_docs.mapInArrow(
        partial(_fingerprint_lines, sketch),
        f"doc {keyed_docs.schema['doc'].dataType.simpleString()}, line int, digest binary, size int, "
        + ", ".join(f"{name} binary" for name in _SKETCH_COLUMNS),
    )
    location = F.struct("doc", "line").alias("place")
    distinct_lines = occurrences.groupBy(
        "digest", F.when(F.col("size") == 0, location)
    ).agg(F.min(F.struct(location, "size", *_SKETCH_COLUMNS)).alias("first"))
    indexed_lines = distinct_lines.select(
        F.monotonically_increasing_id().alias("node"), "first.*"
    )
    with briefly_stored(indexed_lines) as nodes:
        candidates = _find_candidates(
            nodes.filter(F.col("size") > 0), min_similarity, blocks, block_rows
        )
        first_seen = stored(_group_lines_by_document(nodes, "firsts"))

    members = stored(candidates.select("pivot", "node", "size").distinct())
    with briefly_stored(_fetch_lines(keyed_docs, candidates)) as texts:
        matcher = partial(line_links.match_tiles, min_similarity)
        paired_rows = _MAX_BLOCKS_PAIRED_TOGETHER * block_rows
        components = cluster_neighbourhoods(
            members, texts.drop("place"), matcher, block_rows, paired_rows
        )
        matched = stored(
            texts.select("node", "place").join(components.hint("shuffle_hash"), "node")
        )
    canonical = (
        matched.groupBy("component")
        .agg(F.min("place").alias("place"))
        .hint("shuffle_hash")
    )
    duplicates = _group_lines_by_document(
        matched.join(canonical, "place", "anti"), "losers"
    )
    retained = F.array_except("firsts", F.coalesce("losers", F.array())).alias(
        "staying"
    )
    return first_seen.join(duplicates.hint("shuffle_hash"), "doc", "left").select(
        "doc", retained
    )


@releases_memory
def _fingerprint_lines(
    sketch: Callable[[simhash.Lines], list[np.ndarray]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per line with the digest, size and sketches of its normalised text."""
    for batch in batches:
        for start, count in slice_bounds(batch["text"]):
            texts = batch["text"].slice(start, count).fill_null("")
            line_counts = pc.count_substring(texts, "\n").to_numpy() + 1
            lines = simhash.normalize(texts)
            code_points, bounds = lines.points.data, itertools.pairwise(
                lines.marks.tolist()
            )
            digests = [
                xxhash.xxh3_128_digest(code_points[begin:end]) for begin, end in bounds
            ]
            offsets = range(0, len(digests), _LINES_PER_BATCH)
            parts = zip(
                *(sketch(lines.part(offset, _LINES_PER_BATCH)) for offset in offsets)
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(start + counts_to_run_ids(line_counts)),
                    "line": concat_ranges(0, line_counts).astype(np.int32),
                    "digest": pa.array(digests, pa.binary()),
                    "size": lines.sizes().astype(np.int32),
                    **{
                        name: runs_to_binary(np.concatenate(part))
                        for name, part in zip(_SKETCH_COLUMNS, parts)
                    },
                }
            )


def _compute_sketches(
    directions: np.ndarray, width: int, lines: simhash.Lines
) -> list[np.ndarray]:
    ngrams = simhash.hash_ngrams(lines, width)
    samples = line_grams.gram_samples(ngrams)
    blocks = simhash.compute_fingerprints(ngrams, directions).reshape(len(samples), -1)
    return [blocks, samples.astype(np.uint8), (samples >> 8).astype(np.uint8)]


def _find_candidates(
    nodes: DataFrame, min_similarity: float, blocks: int, block_rows: int
) -> DataFrame:
    """Return each neighbourhood's pivot and nodes, filtering false positives out of small ones."""
    sketches = nodes.select("node", "size", *_SKETCH_COLUMNS)
    tables_per_pass = np.array_split(
        np.arange(blocks + line_grams.NUM_BANDS), _KEY_PASSES
    )
    passes = [
        (
            sketches if tables[0] < blocks else sketches.drop("blocks"),
            partial(_keys, blocks, tables),
        )
        for tables in tables_per_pass
    ]
    members = find_shared_buckets(passes, min_similarity)
    rows_per_pass = max(nodes.count(), _MIN_FILTER_PASS_ROWS)
    return _filter_in_passes(members, nodes, min_similarity, block_rows, rows_per_pass)


def _filter_in_passes(
    members: DataFrame,
    nodes: DataFrame,
    min_similarity: float,
    block_rows: int,
    wave_rows: int,
) -> DataFrame:
    """Filter about `wave_rows` members per pass, releasing shuffle data between passes.

    A line's MinHash samples are shuffled to each of its neighbourhoods, and the number of
    neighbourhoods per line grows with the corpus.
    """
    large = stored(members.groupBy("pivot").count().filter(F.col("count") > block_rows))
    num_passes = max(math.ceil(members.count() / wave_rows), 1)
    chunks = (
        members.filter(F.pmod(F.xxhash64("pivot"), F.lit(num_passes)) == i)
        for i in range(num_passes)
    )
    return union_batches(
        [_sift(chunk, large, nodes, min_similarity) for chunk in chunks]
    )


def _sift(
    members: DataFrame, large: DataFrame, nodes: DataFrame, min_similarity: float
) -> DataFrame:
    salt = F.nvl2("count", "node", F.lit(-1)).alias("spread")
    with_sketches = nodes.join(
        members.join(large, "pivot", "left").hint("shuffle_hash"), "node"
    )
    salted = with_sketches.select("pivot", salt, "node", "place", "size", "brief")
    ordered = salted.repartition("pivot", "spread").sortWithinPartitions(
        "pivot", "node"
    )
    filter_candidates = partial(line_links.sift_neighbourhoods, min_similarity)
    return stored(ordered.mapInArrow(filter_candidates, salted.schema).drop("spread"))


def _group_lines_by_document(nodes: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's line numbers into `output_col`.

    A document's nodes are spread across all tasks, so map-side aggregation would not help.
    """
    lines = nodes.select("place.*").repartition("doc")
    return lines.groupBy("doc").agg(F.collect_list("line").alias(output_col))


def _keys(blocks: int, tables: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return keys for the given hash tables. SimHash blocks are numbered before MinHash bands."""
    bands = _band_keys(tables[tables >= blocks] - blocks, batch)
    if tables[0] >= blocks:
        return bands
    return np.vstack((_block_keys(blocks, batch)[tables[tables < blocks]], bands))


def _block_keys(blocks: int, batch: pa.RecordBatch) -> np.ndarray:
    block_bytes = binary_to_matrix(batch["blocks"]).reshape(len(batch), blocks, -1)
    return (block_bytes @ (1 << 8 * np.arange(block_bytes.shape[2], dtype=np.uint64))).T


def _band_keys(bands: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    samples = binary_to_matrix(batch["rest"]).astype(np.uint16) << 8 | binary_to_matrix(
        batch["brief"]
    )
    return line_grams.band_keys(samples, bands)


def _fetch_lines(keyed_docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the text of the candidate lines, splitting each document only once."""
    lines = candidates.select(
        "place.doc", F.struct("node", "brief", "place.line").alias("line")
    )
    per_doc = (
        lines.repartition("doc").distinct().groupBy("doc").agg(F.collect_list("line"))
    )
    per_doc = per_doc.toDF("doc", "wanted").hint("shuffle_hash")
    split_docs = keyed_docs.join(per_doc, "doc").select(
        "doc", "wanted", F.split("text", "\n").alias("lines")
    )
    exploded = split_docs.select("doc", "lines", F.inline("wanted"))
    location = F.struct("doc", "line").alias("place")
    return exploded.select(
        "node", location, "brief", F.get("lines", F.col("line")).alias("text")
    )


def _filter_document_lines(docs: DataFrame, retained: DataFrame) -> DataFrame:
    row = F.struct(*passthrough_columns(docs, _OUTPUT_COLUMNS)).alias("row")
    keyed_docs = docs.select(row, document_key().alias("doc"))
    joined = keyed_docs.join(retained.hint("shuffle_hash"), "doc", "left")
    split_docs = joined.select(
        "row",
        F.split("row.text", "\n").alias("lines"),
        F.sort_array(F.coalesce("staying", F.array())).alias("staying"),
    )
    retained_text = F.array_join(
        F.transform("staying", lambda line: F.get("lines", line)), "\n"
    )
    n_lines = F.zeroifnull(F.array_size("lines")).cast("long")
    removed = F.array_except(F.sequence(F.lit(0), F.array_size("lines") - 1), "staying")
    removed_length = F.aggregate(
        removed, F.lit(0), lambda acc, line: acc + F.length(F.get("lines", line)) + 1
    )
    # Each removed line also removes a newline, except the last one when no lines remain.
    n_removed_chars = F.zeroifnull(
        removed_length - (F.size("staying") == 0).cast("long")
    )
    with_counts = split_docs.withColumn(
        "text", F.when(n_lines > 0, retained_text)
    ).select(
        F.col("row").withField("text", F.col("text")).alias("row"),
        n_lines.alias("n_lines"),
        F.greatest(n_lines - F.size("staying"), F.lit(0)).alias("n_removed_lines"),
        n_removed_chars.alias("n_removed_chars"),
    )
    return recount_chars(with_counts.select("row.*", *_OUTPUT_COLUMNS))
