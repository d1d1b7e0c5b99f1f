"""Text encoders for vector search.

An encoder takes a DataFrame and a text column name, and adds a vector column: a float array that
has unit norm or is all zeros. Null text is treated as an empty string.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog.filesystem import open_in_task, qualify_path
from quaylog.functions.text import or_empty, search_tokens
from quaylog.search.kernels import to_list_column, sums_by_label, normalize_rows

Encoder = Callable[[DataFrame, str], DataFrame]
Model = Callable[[list[str]], np.ndarray]

ENCODE_BATCH_SIZE = 128


def hashed_words(rows: DataFrame, text: str, width: int = 128) -> DataFrame:
    """Encode text as hashed term frequencies. This default encoder is lexical and model-free."""
    tokens = rows.withColumn("_tokens", search_tokens(or_empty(F.col(text))))
    counts = HashingTF(
        numFeatures=width, inputCol="_tokens", outputCol="_counts"
    ).transform(tokens)
    normalized = Normalizer(inputCol="_counts", outputCol="_unit").transform(counts)
    return normalized.select(
        *rows.columns, vector_to_array("_unit", "float32").alias("vector")
    )


def model_encoder(load_model: Callable[[], Model]) -> Encoder:
    """Create an encoder from any model that maps a list of texts to an embedding matrix.

    `load_model` is called once per task, on the executors.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            texts = batch.dictionary_encode()
            distinct_texts = texts.dictionary.to_pylist()
            offsets = range(0, len(distinct_texts), ENCODE_BATCH_SIZE)
            vectors = np.vstack(
                [model(distinct_texts[i : i + ENCODE_BATCH_SIZE]) for i in offsets]
            )
            unit_vectors = normalize_rows(vectors.astype(np.float64)).astype(np.float32)
            yield to_list_column(unit_vectors[texts.indices.to_numpy()])

    def encode(rows: DataFrame, text: str) -> DataFrame:
        vector = F.arrow_udf(encode_batches, "array<float>")(or_empty(F.col(text)))
        return rows.withColumn("vector", vector)

    return encode


def sentence_encoder(spark: SparkSession, folder: str, window: int = 256) -> Encoder:
    """Create an encoder from a pretrained sentence model exported as model.onnx and tokenizer.json.

    Token embeddings are mean-pooled. Texts longer than `window` tokens are split into windows
    rather than truncated.
    """
    return model_encoder(
        partial(_load_sentence_model, qualify_path(spark, folder), window)
    )


def _load_sentence_model(location: str, window: int) -> Model:
    import onnxruntime
    from tokenizers import Tokenizer

    fs, folder = open_in_task(location)
    with fs.open_input_stream(f"{folder}/tokenizer.json") as file:
        tokenizer = Tokenizer.from_buffer(file.read())
    tokenizer.no_padding()
    tokenizer.enable_truncation(window)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    with fs.open_input_stream(f"{folder}/model.onnx") as file:
        session = onnxruntime.InferenceSession(file.read(), options)

    def sum_token_embeddings(windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = [token for tokens in windows for token in tokens]
        known_inputs = {"input_ids": ids, "attention_mask": mask.astype(np.int64)}
        inputs = {
            spec.name: known_inputs.get(spec.name, 0 * ids)
            for spec in session.get_inputs()
        }
        return (session.run(None, inputs)[0] * mask[:, :, None]).sum(axis=1)

    def embed_texts(texts: list[str]) -> np.ndarray:
        text_indices, windows = [], []
        for text_index, encoding in enumerate(map(tokenizer.encode, texts)):
            for chunk in (encoding, *encoding.overflowing):
                text_indices.append(text_index)
                windows.append(chunk.ids)
        offsets = range(0, len(windows), ENCODE_BATCH_SIZE)
        sums = np.vstack(
            [sum_token_embeddings(windows[i : i + ENCODE_BATCH_SIZE]) for i in offsets]
        )
        return sums_by_label(sums, np.array(text_indices), len(texts))

    return embed_texts
