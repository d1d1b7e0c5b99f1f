"""Synthetic data and brute-force reference helpers for the corpus operator tests."""

import os
import random
from collections.abc import Hashable, Iterable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog.sources.tables import table_path
from tests.support import create_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
CORPUS_TABLES = ("documents", "embeddings", "conversations")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "?!",
    "no\u00a0break\u2028here\x85 \x00 \x1c",
    "İstanbul ΟΔΟΣ e\u0301 \u0301x 🚢🚢 부두 作業。",
    " it's 12,5 ~ <|endoftext|>a~b\r\nit's ",
]

# Intermediate column names used by the operators, plus some names that require quoting.
INTERNAL_COLUMN_NAMES = (
    "row doc keys node size digest lines staying edits origin n extra position shard ids rank "
    "component pivot block conv turns pieces starts point copies original remaining_text"
).split() + ["a.b", "back`tick", "with space"]


def make_prose(seed: int, num_words: int = 80) -> str:
    """Generate one line of random words ending in a period."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abdeghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )
    return " ".join(words) + "."


def replace_words(text: str, seed: int, num_words: int) -> str:
    """Replace `num_words` words in the text with random words of the same length."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_words):
        words[index] = "".join(rng.choices("cfjqvwxyz", k=len(words[index])))
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs from 0 unless `ids` is given."""
    texts = list(texts)
    pairs = zip(range(len(texts)) if ids is None else ids, texts)
    return create_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        *({"doc_id": i, "text": t} for i, t in pairs),
        source="web"
    )


def make_embeddings(
    spark: SparkSession, vectors: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Create an embeddings DataFrame with labels 1, 2 and null. IDs are sequential by default."""
    vectors = [vector if vector is None else list(vector) for vector in vectors]
    indexed_pairs = enumerate(zip(range(len(vectors)) if ids is None else ids, vectors))
    records = (
        {"vec_id": i, "embedding": v, "label": n % 3 or None}
        for n, (i, v) in indexed_pairs
    )
    return create_dataframe(spark, EMBEDDINGS_SCHEMA, *records)


def make_edge_case_embeddings(spark: SparkSession, width: int = 32) -> DataFrame:
    """Create quantized vectors (many ties, a third identical), plus invalid and duplicate rows."""
    valid = (np.random.default_rng(0).integers(-3, 3, (200, width)) / 100).tolist()
    invalid = [[value, *valid[0][1:]] for value in (None, np.nan, np.inf, -np.inf)]
    vectors = [None, *invalid, *valid, *[valid[5]] * 100]
    ids = [None if n == 9 else n - 20 - (n == 12) for n in range(len(vectors))]
    return make_embeddings(spark, [*vectors, vectors[7]], [*ids, ids[7]])


def write_corpus_table(df: DataFrame, folder, name: str) -> str:
    """Write `df` to its table path as Parquet with multiple row groups, and return the folder."""
    pyarrow.parquet.write_table(
        df.toArrow(), table_path(str(folder), name), row_group_size=50
    )
    return str(folder)


def with_clashing_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Add a column of "mine" sentinels for each internal name and each uppercased result name."""
    names = [
        *INTERNAL_COLUMN_NAMES,
        *(name.upper() for name in result_cols if name not in INTERNAL_COLUMN_NAMES),
    ]
    return df.select("*", *(F.lit("mine").alias(name) for name in names))


def assert_passed_through(records: list[dict], *result_cols: str) -> None:
    """Assert that result columns replace same-named inputs and other sentinels are unchanged."""
    for row in records:
        assert all(
            row[name] == "mine"
            for name in INTERNAL_COLUMN_NAMES
            if name not in result_cols
        )
        assert all(
            row[name] != "mine" and name.upper() not in row for name in result_cols
        )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def sample_dir(name: str = "sf0.01") -> str:
    """Return the directory of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_corpus_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query with the corpus tables in `folder` registered as views."""
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            if os.path.exists(table_path(folder, name)):
                connection.read_parquet(table_path(folder, name)).create_view(name)
        return connection.sql(query).to_arrow_table()
