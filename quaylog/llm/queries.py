"""Predefined queries that run the operators on a directory of tables with production settings.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylog import filesystem
from quaylog.llm.embedding_dedup import find_embedding_duplicates
from quaylog.llm.exact_dedup import mark_exact_duplicates
from quaylog.llm.frames import word_count
from quaylog.llm.language import fit_language_model, identify_languages
from quaylog.llm.line_dedup import dedupe_lines
from quaylog.llm.mixing import plan_mix
from quaylog.llm.near_dedup import cluster_near_duplicates
from quaylog.llm.packing import split_into_pieces, pack_pieces
from quaylog.llm.pii import replace_personal_data
from quaylog.llm.quality import assess_quality
from quaylog.llm.token_counts import count_tokens, read_vocabulary
from quaylog.llm.tokenizing import token_ids, resolve_tokenizer_path
from quaylog.llm.vector_codes import compress_vectors
from quaylog.llm.whitening import WhiteningModel, whiten_vectors
from quaylog.sources.tables import table_path
from quaylog.workspace import broadcast_if_fits, stored

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"
WHITENING_OFFSET = 1_000_000
# Example only: anyone who knows the key can verify guesses of the original values.
SAMPLE_KEY = "example-key"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the documents, embeddings or conversations table."""
    return spark.read.parquet(filesystem.literal(table_path(data_dir, name)))


def cycling_weights() -> Column:
    """Assign repeating weights 1, 2, 3 to sources ordered by name, nulls last."""
    return (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1


def tokenize_and_split(docs: DataFrame) -> DataFrame:
    """Tokenize documents, append the end-of-document token and split to fit the context window."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    ids = token_ids(docs.sparkSession, "text", path, END_OF_DOCUMENT, by_word=True)
    return split_into_pieces(docs.select("doc_id", ids.alias("ids")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, `kept` flag and cleaned text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return assess_quality(docs).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedupe_lines(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("text_hash")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix using `cycling_weights`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")))
    plan = plan_mix(sizes, F.col("size"), cycling_weights())
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ID checksum."""
    pieces = tokenize_and_split(read_corpus_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def documents_with_surrogates(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Replace PII and secrets in every document with surrogates."""
    return replace_personal_data(read_corpus_table(spark, data_dir, "documents"), key)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links within its label and its connected component."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    ).drop("beam")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked held_out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).drop("text", "lang")


def document_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str = COUNTING_VOCABULARY
) -> DataFrame:
    """Count each document's subword tokens using greedy longest-match tokenization."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary(resolve_tokenizer_path(vocabulary))).drop(
        "text"
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest doc_id in each group as kept."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_exact_duplicates(
        docs, keep="largest", report_text=lambda text: F.sha2(text, 256)
    )
    digest = F.col("text").alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product quantization codes, errors per embedding and label, and a codebook digest."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    compressed = compress_vectors(vectors.select("vec_id", "embedding", "label"))
    serialized_codebooks = ",".join(map(str, compressed.codebooks.ravel()))
    # Wrap the join key in a struct to make the join null-safe.
    encoded = stored(compressed.rows.withColumn("label", F.struct("label")))
    label_errors = stored(
        encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    )
    return encoded.join(broadcast_if_fits(label_errors), "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each embedding along the top 16 principal components and include fit diagnostics."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    result = whiten_vectors(vectors, offset=WHITENING_OFFSET)
    with_deviation = result.rows.withColumn(
        "deviation", _scaled_deviation(result.model)
    )
    exploded = with_deviation.select("vec_id", "deviation", F.posexplode("whitened"))
    variance_ratios = F.lit(result.model.explained().tolist()).cast("array<double>")
    return exploded.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(result.model.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(variance_ratios, "pos").alias("explained"),
        F.lit(result.identity_error()).alias("identity_error"),
    )


def _scaled_deviation(model: WhiteningModel) -> Column:
    """Return a point's squared distance from the mean times n squared, or null on int64 overflow."""
    quotients, remainders = zip(
        *(divmod(total, max(model.n, 1)) for total in model.sums)
    )
    centered = F.zip_with("point", F.lit(list(quotients)), lambda x, mean: x - mean)
    scaled_diffs = F.zip_with(
        centered,
        F.lit(list(remainders)),
        lambda x, r: F.try_subtract(F.try_multiply(x, F.lit(model.n)), r),
    )
    return F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
