"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir). Its output is written as Parquet to the shared directory and
read back as the next stage's input, so losing an executor recomputes at most one stage.
Every stage processes texts of any length without truncation, treats null ids and sources as
ordinary values, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog.llm.frames import WORD_PATTERN, word_count
from quaylog.llm.line_dedup import dedupe_lines
from quaylog.llm.mixing import mix_documents
from quaylog.llm.near_dedup import drop_near_duplicates
from quaylog.llm.packing import pack_pieces
from quaylog.llm.quality import clean_documents
from quaylog.llm.queries import cycling_weights, read_corpus_table, tokenize_and_split
from quaylog.workspace import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules.

    Null and empty texts are rejected. Duplicate rows get the same result.
    """
    return clean_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence in each group.

    Documents that lose more than half of their characters are dropped: they are near-duplicates
    whose remaining text would not match anything in the next stage. Documents with no words,
    including null and empty texts, are also dropped. Duplicate rows keep the same lines.
    """
    is_mostly_retained = F.length("text") >= F.col("n_removed_chars")
    retained_df = dedupe_lines(docs).filter(
        F.col("text").rlike(WORD_PATTERN) & is_mostly_retained
    )
    return retained_df.drop("n_lines", "n_removed_lines", "n_removed_chars")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id in each group of exact and near-duplicates.

    Null and empty texts count as duplicates of each other, as do identical rows.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to reach the target source weights.

    Null and empty texts have no words and are never sampled. Duplicate rows count separately.
    """
    return mix_documents(docs, word_count("text"), cycling_weights())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text yields only an end token, and long texts are split. Duplicate rows are
    all packed.
    """
    return pack_pieces(tokenize_and_split(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
