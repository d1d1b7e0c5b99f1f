"""Message indexing jobs and keyword, vector and hybrid search queries."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog.functions.vectors import has_direction
from quaylog.operators.columns import union_batches
from quaylog.plans import vector_models
from quaylog.plans.search_store import SearchStore, encode_requests
from quaylog.queries.folders import bronze_tree
from quaylog.search import answers, cells
from quaylog.search.answers import Corpus
from quaylog.search.clustering import fit_clusters
from quaylog.search.encoders import Encoder, hashed_words, sentence_encoder
from quaylog.search.keywords import build_postings
from quaylog.search.word_vectors import distilled_encoder
from quaylog.session import run_concurrently
from quaylog.sinks.parquet import replace_table
from quaylog.sources.tables import read_table
from quaylog.streaming.ingest import index_messages
from quaylog.streaming.replay import replay
from quaylog.workspace import job_folder

# Keyword hits only count among the nearest messages, so rare words need few hash collisions.
WIDE_HASHING_ENCODER = partial(hashed_words, width=512)


def embed_messages(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = hashed_words,
    output: str | None = None,
) -> DataFrame:
    """Encode each non-null message body as a unit vector and write the vectors."""
    bodies = read_table(spark, data_dir, "messages").filter(F.col("body").isNotNull())
    vectors = encoder(bodies.select("row_id", "id", "body"), "body").drop("body")
    return replace_table(vectors, job_folder(spark, "vectors", output))


def bronze_to_search_index(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = hashed_words,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the search store from bronze JSON Lines and return messages with their vectors."""
    root = job_folder(spark, "bronze-search-store", output)
    store = SearchStore(spark, root, keyword_index=False)
    with bronze_tree(spark, data_dir) as bronze_dir:
        store.rebuild(bronze_dir, encoder, pattern="*", landed=True)
    entries = store.entries()
    return entries.select("vec_id", *entries.drop("row_id", "vec_id").columns)


def bronze_to_search_answers(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = WIDE_HASHING_ENCODER,
    output: str | None = None,
) -> DataFrame:
    """Build the search store from bronze JSON Lines, encode the requests and run hybrid search."""
    store = SearchStore(spark, job_folder(spark, "bronze-search-store", output))
    with bronze_tree(spark, data_dir) as bronze_dir:
        store.rebuild(bronze_dir, encoder, pattern="*", landed=True)
    requests = encode_requests(read_table(spark, data_dir, "search_requests"), encoder)
    return answers.hybrid(store.corpus(), requests).withColumnRenamed(
        "row_id", "vec_id"
    )


def index_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally index streamed messages after a saved cursor and return the vector index."""
    store = SearchStore(spark, job_folder(spark, "search-store"))
    replay(
        read_table(spark, data_dir, "messages"),
        "row_id",
        partial(index_messages, store=store),
    )
    return store.vectors().drop("group_name")


def search_growing_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hybrid search with the first half of the messages indexed, and with all of them."""
    corpus, requests = _load_corpus_and_requests(spark, data_dir)
    store = SearchStore(spark, job_folder(spark, "search-store"))
    min_id, max_id = corpus.messages.agg(F.min("row_id"), F.max("row_id")).first()
    store.index_new(
        corpus.messages.filter(F.col("row_id") <= ((min_id or 0) + (max_id or 0)) // 2)
    )
    first_half = store.corpus()
    store.index_new(corpus.messages)
    searches = (
        partial(answers.hybrid, snapshot, requests)
        for snapshot in (first_half, store.corpus())
    )
    stages = enumerate(run_concurrently(spark, *searches), start=1)
    return union_batches(
        [hits.select(F.lit(stage).alias("stage"), "*") for stage, hits in stages]
    )


def build_keyword_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a positional inverted index of the messages, sorted by term."""
    index = build_postings(read_table(spark, data_dir, "messages"))
    return replace_table(index, job_folder(spark, "keyword-index", output))


def keyword_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's first 500 matches using whole words, phrases, prefixes, OR and NOT."""
    return answers.keyword_search(*_load_corpus_and_requests(spark, data_dir))


def vector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's exact top-k messages by cosine similarity."""
    nearest = answers.vector_search(*_load_corpus_and_requests(spark, data_dir), "id")
    return nearest.select("query_id", "rank", "row_id", "id", "score")


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's nearest messages, post-filtered by its keyword hits if it has any."""
    return answers.hybrid(*_load_corpus_and_requests(spark, data_dir))


def hybrid_search_prefiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by keyword and group before vector ranking, so no match is lost to a global cutoff."""
    return answers.prefiltered_hybrid(*_load_corpus_and_requests(spark, data_dir))


def search_stored_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run hybrid search against a stored keyword index and vectors, as the serving path does."""
    corpus, requests = _load_corpus_and_requests(spark, data_dir)
    store = SearchStore(spark, job_folder(spark, "search-store", output))
    store.index_new(corpus.messages)
    return answers.hybrid(store.corpus(), requests)


def semantic_search_from_text(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Encode message and request text, and return each request's nearest messages.

    `model_folder` holds a pretrained sentence model. If omitted, word vectors are first distilled
    from the precomputed sentence embeddings in the messages table.
    """
    corpus, requests = _load_corpus_and_requests(spark, data_dir)
    if model_folder:
        encoder = sentence_encoder(spark, model_folder)
    else:
        encoder = distilled_encoder(corpus.messages)
    bodies = corpus.messages.select("row_id", "body").filter(F.col("body").isNotNull())
    encoded_corpus = replace(corpus, vectors=encoder(bodies, "body"))
    encoded_requests = encode_requests(requests, encoder)
    return answers.vector_search(
        encoded_corpus, encoded_requests, *answers.MESSAGE_FIELDS
    )


def approx_vector_top_k(
    spark: SparkSession, data_dir: str, k: int = 10, output: str | None = None
) -> DataFrame:
    """Build and save an IVF index, then return each request's approximate top-`k` messages."""
    root = job_folder(spark, "cell-index", output)
    vectors = _filter_nonzero_vectors(read_table(spark, data_dir, "messages"))
    vector_models.save_index(cells.build_index(vectors, k, recall=0.97), root)
    requests = _filter_nonzero_vectors(read_table(spark, data_dir, "search_requests"))
    probes = requests.select("query_id", "vector", F.lit(k).alias("k"))
    return vector_models.load_index(spark, root).search(probes)


def similar_earlier_breaches(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the approximate `k` nearest earlier breach messages for each breach message."""
    breaches = read_table(spark, data_dir, "messages").filter(F.col("sla_breaches") > 0)
    neighbors = cells.find_earlier_neighbors(_filter_nonzero_vectors(breaches), k)
    return neighbors.toDF("row_id", "rank", "earlier_row_id", "score")


def cluster_message_topics(
    spark: SparkSession,
    data_dir: str,
    topics: int = 12,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Cluster message vectors into topics and save the centroids for assigning new messages."""
    path = job_folder(spark, "topics", output)
    vectors = _filter_nonzero_vectors(read_table(spark, data_dir, "messages")).select(
        "row_id", "vector"
    )
    vector_models.save_topics(spark, fit_clusters(vectors, topics, seed), path)
    assignments = vector_models.load_topics(spark, path).assign(vectors)
    return assignments.select("row_id", F.col("cluster").alias("topic"), "similarity")


def _load_corpus_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[Corpus, DataFrame]:
    messages = read_table(spark, data_dir, "messages")
    return Corpus.of(messages), read_table(spark, data_dir, "search_requests")


def _filter_nonzero_vectors(rows: DataFrame) -> DataFrame:
    return rows.filter(has_direction(F.col("embedding"))).withColumnRenamed(
        "embedding", "vector"
    )
