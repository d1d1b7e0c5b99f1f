"""Persistent search storage for messages, their vectors and the keyword index."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog import filesystem
from quaylog.functions.vectors import unit_vector
from quaylog.operators.layers import bronze_messages
from quaylog.operators.ranking import number_lines, number_rows
from quaylog.schemas import column_names
from quaylog.search.answers import Corpus
from quaylog.search.encoders import Encoder, hashed_words
from quaylog.search.keywords import POSTINGS_SCHEMA, build_postings
from quaylog.session import run_concurrently, task_count
from quaylog.sinks.loads import (
    BASE_LOAD,
    list_complete_folders,
    replace_folder,
    stage_load,
    write_load,
)
from quaylog.sinks.parquet import parquet_writer
from quaylog.sources.lines import JSON_LINES_FILES, read_lines
from quaylog.sources.tables import empty_table, file_stream

MESSAGES_SCHEMA = """
    row_id bigint, id string, date_gst timestamp_ntz, group_name string, sender string,
    body string, sla_breaches bigint, date string"""

# Vectors are stored unmodified so that scores exactly match those of the original embeddings.
VECTORS_SCHEMA = (
    "row_id bigint, id string, vec_id bigint, group_name string, vector array<float>"
)

_ENTRIES_SCHEMA = f"{MESSAGES_SCHEMA}, vec_id bigint, vector array<float>"
_TABLE_SCHEMAS = {"messages": _ENTRIES_SCHEMA, "postings": POSTINGS_SCHEMA}
_ENCODED_BYTES_PER_TASK = 64 << 20


class SearchStore:
    """Messages, vectors and postings stored under `root`. An uninitialised store reads as empty.

    A rebuild stores each vector in its message's row. Incremental loads write the messages with
    their IDs and postings, then append the vectors through Spark's exactly-once file sink. If
    `keyword_index` is False, no postings are written and searches scan the message bodies instead.
    """

    def __init__(self, spark: SparkSession, root: str, keyword_index: bool = True):
        self.spark = spark
        self.root = root
        self._keyword_index = keyword_index
        self._tables = f"{root}/tables"

    def rebuild(
        self,
        bronze_folder: str,
        encoder: Encoder = hashed_words,
        pattern: str = JSON_LINES_FILES,
        landed: bool = False,
    ) -> None:
        """Rebuild the store from a directory tree of JSON Lines files; see `read_lines`.

        Row IDs start at 0, ordered by file and line. A missing folder raises FileNotFoundError,
        and input with no messages is a no-op. Any failure leaves the existing store intact.
        """
        if not filesystem.exists(self.spark, bronze_folder):
            raise FileNotFoundError(f"there is no folder {bronze_folder}")
        parsed = bronze_messages(
            read_lines(self.spark, bronze_folder, pattern, landed=landed)
        )
        messages = number_lines(parsed, "row_id").withColumn("vec_id", F.col("row_id"))
        if not messages.isEmpty():
            self._replace(encoder(messages, "body"), messages)

    def index_new(self, messages: DataFrame, encoder: Encoder | None = None) -> None:
        """Index the messages after the cursor, assigning consecutive vec_ids in row_id order.

        Without an encoder, vectors come from the embedding column, and messages with a null
        embedding are searchable by keyword only. An encoder must process rows independently. IDs
        are persisted before encoding, so retrying an interrupted call with the same encoder
        appends exactly the missing vectors.
        """
        last_row_id, next_vec_id = self.cursor()
        new_messages = (
            messages
            if last_row_id is None
            else messages.filter(F.col("row_id") > last_row_id)
        )
        if not new_messages.isEmpty():
            embedding = F.lit(None) if encoder else F.col("embedding")
            event_date = F.col("date_gst").cast("date").cast("string")
            prepared = new_messages.withColumns(
                {"date": event_date, "vector": embedding.cast("array<float>")}
            )
            prepared = prepared.select(*column_names(MESSAGES_SCHEMA), "vector")
            needs_vec_id = F.lit(True) if encoder else F.col("vector").isNotNull()
            numbered = number_rows(
                prepared.filter(needs_vec_id), ["row_id"], "vec_id", next_vec_id
            )
            entries = numbered.unionByName(
                prepared.filter(~needs_vec_id), allowMissingColumns=True
            )
            load_id = f"new-{len(self._folders()):012d}"
            stage_load(
                self.spark,
                self._tables,
                load_id,
                partial(self._write, entries, new_messages),
            )
        if self._added(self._folders()):
            self._append_vectors(encoder)

    def compact(self) -> None:
        """Compact the store into a single load. Run only when all incremental loads are complete."""
        entries = self.entries()
        if not entries.filter(
            F.col("vec_id").isNotNull() & F.col("vector").isNull()
        ).isEmpty():
            raise RuntimeError(
                "some messages still wait for their vectors: call index_new first"
            )
        self._replace(entries.sort("row_id"), self.messages())

    def cursor(self) -> tuple[int | None, int]:
        """Return the last stored row_id (or None) and the next vec_id, from the latest loads."""
        last_row_id = None
        for folder in reversed(self._folders()):
            entries = self._read("messages", [folder])
            max_row_id, max_vec_id = entries.agg(
                F.max("row_id"), F.max("vec_id")
            ).first()
            last_row_id = max_row_id if last_row_id is None else last_row_id
            if max_vec_id is not None:
                return last_row_id, max_vec_id + 1
        return last_row_id, 0

    def messages(self) -> DataFrame:
        """Return all stored messages."""
        return self._read("messages", self._folders()).select(
            *column_names(MESSAGES_SCHEMA)
        )

    def vectors(self) -> DataFrame:
        """Return all vectors, normalised to unit length, with their message identifiers."""
        return self._vectors(self._folders()).withColumn(
            "vector", unit_vector(F.col("vector"))
        )

    def entries(self) -> DataFrame:
        """Return all messages with their vec_id and vector. Only incremental loads need a join."""
        folders = self._folders()
        incremental = self._read("messages", self._added(folders)).drop("vector")
        incremental = incremental.join(
            self._appended_vectors().select("row_id", "vector"), "row_id", "left"
        )
        return self._rebuilt(folders).unionByName(incremental)

    def corpus(self) -> Corpus:
        """Return a searchable snapshot of the store. Later loads are not visible in it."""
        folders = self._folders()
        has_postings = all(
            filesystem.exists(self.spark, f"{folder}/postings") for folder in folders
        )
        postings = self._read("postings", folders) if has_postings else None
        messages = self._read("messages", folders).select(
            *column_names(MESSAGES_SCHEMA)
        )
        return Corpus(messages, self._vectors(folders), postings)

    def _append_vectors(self, encoder: Encoder | None) -> None:
        """Append vectors for messages added since the checkpoint, committing each micro-batch."""
        max_batch_bytes = _ENCODED_BYTES_PER_TASK * task_count(self.spark)
        reader = file_stream(self.spark).option("maxBytesPerTrigger", max_batch_bytes)
        source_glob = f"{filesystem.literal(self._tables)}/load=new-*/messages"
        pending = (
            reader.schema(_ENTRIES_SCHEMA).parquet(source_glob).dropna(subset="vec_id")
        )
        if encoder:
            vectors = encoder(pending.drop("vector"), "body")
        else:
            error = F.raise_error(
                "some messages still wait for the encoder they were added with"
            )
            vectors = pending.withColumn("vector", F.coalesce("vector", error))
        writer = vectors.select(*column_names(VECTORS_SCHEMA)).writeStream.trigger(
            availableNow=True
        )
        writer = writer.option("checkpointLocation", f"{self._tables}/_progress")
        writer.start(f"{self._tables}/vectors", "parquet").awaitTermination()

    def _appended_vectors(self) -> DataFrame:
        sink_path = f"{self._tables}/vectors"
        if not filesystem.exists(self.spark, f"{sink_path}/_spark_metadata"):
            return empty_table(self.spark, VECTORS_SCHEMA)
        # Leave the path unescaped, or Spark will not find the sink's log of committed files.
        return self.spark.read.schema(VECTORS_SCHEMA).parquet(sink_path)

    def _vectors(self, folders: Sequence[str]) -> DataFrame:
        base_entries = self._rebuilt(folders).dropna(subset="vec_id")
        return base_entries.select(*column_names(VECTORS_SCHEMA)).union(
            self._appended_vectors()
        )

    def _replace(self, entries: DataFrame, messages: DataFrame) -> None:
        write = partial(self._write, entries, messages)
        replace_folder(
            self.spark,
            self._tables,
            lambda path: write_load(self.spark, path, BASE_LOAD, write),
        )

    def _write(self, entries: DataFrame, messages: DataFrame, folder: str) -> None:
        def write_table(name: str, df: DataFrame) -> None:
            parquet_writer(df.select(*column_names(_TABLE_SCHEMAS[name]))).save(
                f"{folder}/{name}"
            )

        index_jobs = (
            [partial(write_table, "postings", build_postings(messages))]
            if self._keyword_index
            else []
        )
        run_concurrently(
            self.spark, partial(write_table, "messages", entries), *index_jobs
        )

    def _folders(self) -> list[str]:
        return list_complete_folders(self.spark, self._tables)

    def _added(self, folders: Sequence[str]) -> list[str]:
        return [folder for folder in folders if not folder.endswith(BASE_LOAD)]

    def _rebuilt(self, folders: Sequence[str]) -> DataFrame:
        return self._read(
            "messages", [folder for folder in folders if folder.endswith(BASE_LOAD)]
        )

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        paths = [filesystem.literal(f"{folder}/{name}") for folder in folders]
        reader = self.spark.read.schema(_TABLE_SCHEMAS[name])
        return (
            reader.parquet(*paths)
            if paths
            else empty_table(self.spark, _TABLE_SCHEMAS[name])
        )


def encode_requests(requests: DataFrame, encoder: Encoder = hashed_words) -> DataFrame:
    """Encode each request's query text `q` into its `embedding` column."""
    return encoder(requests.drop("embedding"), "q").withColumnRenamed(
        "vector", "embedding"
    )
