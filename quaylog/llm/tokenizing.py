"""Encode documents as token ids, using a tokenizer file from the `tokenizers` library."""

import codecs
import itertools
import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from quaylog.llm.texts import WordCache, counts_to_offsets, iter_slices, split_words
from quaylog.llm.worker_memory import releases_memory

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 128
_SEPARATOR = "~"
# A plain word is Latin-1 letters (which normalisation only lowercases) plus trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_TRAILING_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = "Déjà vu,  it's\tGRÖSSER: größer than 42... (Or not?)\n안녕 a~b"


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a bare file name against TOKENIZER_DIR. Return any other path unchanged."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def token_ids(
    spark: SparkSession,
    text: Column | str,
    path: str,
    eos_id: int,
    by_word: bool = False,
) -> Column:
    """Encode text as token ids followed by `eos_id`, packed as little-endian uint32 values.

    Null is treated as empty text. The tokenizer file is read once and broadcast to the executors.
    Set `by_word` for a byte-level BPE tokenizer with an end-of-word suffix that lowercases, drops
    whitespace and splits letters from punctuation. Each worker then caches ids per distinct word,
    which gives the same ids several times faster. Raises ValueError if `by_word` is set and the
    tokenizer fails a compatibility check on a probe text.
    """
    definition = Path(path).read_text(encoding="utf-8")
    if by_word and not WordEncoder.suits(_load_tokenizer(definition)):
        raise ValueError(f"{path} cannot be applied word by word")
    broadcast_definition = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("binary")
    @releases_memory
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _get_worker_encoder(broadcast_definition.value, by_word)
        eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
        for texts in iter_slices(batches, WordCache.SLICE_BYTES):
            yield pc.binary_join_element_wise(encoder(texts), eos_bytes, b"")

    return encode(text)


class WordEncoder:
    """Encodes texts by concatenating the cached token ids of their words.

    The letters of a plain word are lowercased, cached separately from its trailing punctuation and
    passed directly to the tokenizer's model. Everything else uses the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._alphabet = _byte_alphabet()
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._of_letters = WordCache(self._encode_letters, pa.binary())
        self._of_others = WordCache(partial(_encode_words, tokenizer), pa.binary())

    @classmethod
    def suits(cls, tokenizer: Tokenizer) -> bool:
        """Check for an end-of-word suffix and matching per-word and full-text ids on a probe."""
        probe = pa.array([_PROBE_TEXT])
        has_suffix = bool(getattr(tokenizer.model, "end_of_word_suffix", None))
        return has_suffix and cls(tokenizer)(probe).equals(
            _encode_texts(tokenizer, probe)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, counts = split_words(texts)
        encoded = pc.dictionary_encode(words)
        distinct = encoded.dictionary.cast(pa.string())
        trimmed = pc.ascii_rtrim(distinct, _TRAILING_PUNCTUATION)
        is_plain = pc.match_substring_regex(trimmed, f"^[{_LETTERS}]+$")
        letters = pc.if_else(is_plain, pc.utf8_lower(trimmed), "")
        others = pc.if_else(is_plain, pc.utf8_ltrim(distinct, _LETTERS), distinct)
        ids = pc.binary_join_element_wise(
            self._of_letters(letters), self._of_others(others), b""
        )
        text_ids = pa.LargeListArray.from_arrays(
            counts_to_offsets(counts), ids.take(encoded.indices)
        )
        return pc.binary_join(text_ids, b"")

    def _encode_letters(self, words: list[str]) -> pa.Array:
        """Encode words in batches and split the ids at end-of-word tokens. Words may be empty."""
        joined = (
            " ".join(batch).encode()
            for batch in itertools.batched(words, _WORDS_PER_CALL)
        )
        mapped = (
            codecs.charmap_decode(data, "strict", self._alphabet)[0] for data in joined
        )
        ids = np.concatenate([_encode(self._model, text) for text in ("", *mapped)])
        ends = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1) * ID_TYPE.itemsize
        offsets = ends[counts_to_offsets(np.fromiter(map(bool, words), bool))].astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


@lru_cache(maxsize=1)
def _get_worker_encoder(
    definition: str, by_word: bool
) -> Callable[[pa.Array], pa.Array]:
    """Return this worker's encoder. Spark reuses Python workers, so tasks share its word cache."""
    # Each task has one core, so tokenizer threads would only add time and memory overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = _load_tokenizer(definition)
    return WordEncoder(tokenizer) if by_word else partial(_encode_texts, tokenizer)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_alphabet() -> str:
    """Return the byte-to-character map of a byte-level vocabulary, leaving space unchanged."""
    alphabet = pre_tokenizers.ByteLevel.alphabet()
    substitutes = iter(sorted(char for char in alphabet if ord(char) > 255))
    charmap = [
        char if char in alphabet else next(substitutes) for char in map(chr, range(256))
    ]
    charmap[ord(" ")] = " "
    return "".join(charmap)


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    return pa.array([_encode(tokenizer, text).tobytes() for text in texts.to_pylist()])


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
    """Encode words in delimited batches, or one by one if a word contains the separator's id."""
    (separator_id,) = _encode(tokenizer, _SEPARATOR)
    for batch in itertools.batched(words, _WORDS_PER_CALL):
        ids = _encode(tokenizer, f" {_SEPARATOR} ".join([*batch, ""]))
        ends = (np.flatnonzero(ids == separator_id) * ID_TYPE.itemsize).tolist()
        if len(ends) == len(batch):
            data, starts = ids.tobytes(), [0, *(end + ID_TYPE.itemsize for end in ends)]
            yield from (data[start:end] for start, end in zip(starts, ends))
        else:
            yield from (_encode(tokenizer, word).tobytes() for word in batch)
