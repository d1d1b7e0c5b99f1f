"""Language identification with a model trained on labelled documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.llm import byte_cnn
from quaylog.llm.frames import with_struct_fields
from quaylog.llm.texts import iter_slices, utf8_bytes
from quaylog.operators.ranking import top_n
from quaylog.workspace import broadcast_if_fits, stored

UNDETERMINED = "und"

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their classifier. `network` is None if there are no languages."""

    languages: tuple[str, ...]
    network: byte_cnn.Network | None


def fit_language_model(
    labelled_docs: DataFrame,
    documents_per_language: int = 1000,
    windows_per_language: int = 8000,
    max_windows: int = 400_000,
    filters_per_width: int = 16,
    steps: int = 600,
) -> LanguageModel:
    """Train a model on a bounded sample of windows from (text, lang) rows. See `sample_windows`.

    Increase `filters_per_width` and `steps` when training on dozens of languages.
    """
    windows = sample_windows(
        labelled_docs, documents_per_language, windows_per_language
    )
    sample = windows.orderBy("rank", "lang").limit(max_windows).toArrow()
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = _to_lowercase_bytes(sample["window"].combine_chunks())
    network = byte_cnn.train(data, offsets, labels, filters_per_width, steps)
    return LanguageModel(tuple(languages), network)


def sample_windows(
    labelled_docs: DataFrame, num_docs: int, num_windows: int
) -> DataFrame:
    """Sample up to `num_windows` text windows per language, returning (lang, window, rank).

    About `num_docs` distinct documents per language are sampled by hash and split in full into
    windows of the network's input size. Windows without a letter are dropped. The rest are selected
    round-robin across documents, in pseudorandom order within each document.
    """
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    hashed = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
    doc_counts = stored(
        hashed.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    is_sampled = (F.col("draw") / 2.0**64 + 0.5) * F.col("texts") <= num_docs
    sampled = (
        hashed.join(broadcast_if_fits(doc_counts), "lang").filter(is_sampled).distinct()
    )

    windows = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{byte_cnn.WINDOW_BYTES}}}"), 0
    )
    valid_windows = F.filter(windows, lambda window: window.rlike(_LETTER))
    keyed_windows = F.transform(
        valid_windows, lambda w: F.struct(F.xxhash64(w), w.alias("window"))
    )
    exploded = sampled.select(
        "lang", "draw", F.posexplode(F.sort_array(keyed_windows)["window"])
    )
    top_windows = top_n(exploded, ["lang"], ["pos", "draw"], num_windows)
    return top_windows.select("lang", F.col("col").alias("window"), "rank")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1), predicted from the full `text`, without a shuffle.

    The score is the language's mean probability over the text's windows, so for a mixed-language
    text it approximates the dominant language's share. Null texts and texts without letters get
    ``und`` and 0, as do all texts if the model has no languages. Ties are broken alphabetically.
    Rows are classified independently, and empty input produces empty output. Other columns pass
    through unless their names collide with an output column.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            preds = np.full(len(texts), len(labels) - 1)
            scores = np.zeros(len(texts))
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            if model.network and has_letter.any():
                probs = model.network.classify(
                    *_to_lowercase_bytes(texts.filter(has_letter))
                )
                preds[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                    axis=1
                )
            yield pa.StructArray.from_arrays(
                [labels.take(preds), scores], ["lang_pred", "score"]
            )

    return with_struct_fields(docs, identify("text"), ["lang_pred", "score"])


def _to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return utf8_bytes(pc.utf8_lower(texts))
