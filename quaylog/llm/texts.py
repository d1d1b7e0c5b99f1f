"""Array helpers for the steps that work on batches of texts inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 19
_SLICE_ROWS = 4096
_LOOKUP_CHUNK_SIZE = 1 << 13
_REMEMBERED_BYTES = 48 << 20


def iter_slices(
    batches: Iterable[pa.Array], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """The same texts in slices small enough to work on, with null as the empty text."""
    for texts in batches:
        for start, count in slice_bounds(texts, max_bytes):
            yield texts.slice(start, count).fill_null("")


def slice_bounds(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Start and row count of slices within `max_bytes`. A longer text is a slice by itself."""
    ends = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1 - start
        )
        count = min(max(fitting, 1), _SLICE_ROWS)
        yield start, count
        start += count


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by their total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive numbers from each `starts[i]`, one range after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts."""
    changes = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return np.flatnonzero(np.append(len(columns[0]) > 0, changes))


def runs_to_binary(values: np.ndarray, starts: np.ndarray | None = None) -> pa.Array:
    """The bytes of each run of an array's rows as one binary value; by default, of each row."""
    bounds = np.append(
        np.arange(len(values)) if starts is None else starts, len(values)
    )
    offsets = (bounds * values[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def binary_to_matrix(values: pa.Array) -> np.ndarray:
    """Binary values of one length as the rows of a matrix."""
    return utf8_bytes(values.cast(pa.binary()))[0].reshape(len(values), -1)


def take_chunked(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The table's values at valid places, without widening all the places to 64 bits at once."""
    values = np.empty(len(places), table.dtype)
    for first in range(0, len(places), _LOOKUP_CHUNK_SIZE):
        some = slice(first, first + _LOOKUP_CHUNK_SIZE)
        table.take(places[some], out=values[some], mode="clip")
    return values


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers in each run, empty runs included."""
    return np.diff(counts_to_offsets(values)[offsets])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets between the texts."""
    _, offset_buffer, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, width)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return values, (offsets - offsets[0]).astype(np.int64)


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines in a row, and how many each text has."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), np.diff(lines.offsets.to_numpy())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in a row, and how many each text has."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    offsets = pieces.offsets.to_numpy()
    filled = pc.binary_length(words).to_numpy() > 0
    if filled.all():
        return words, np.diff(offsets).astype(np.int64)
    return words.filter(filled), run_sums(filled, offsets)


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, int]:
    """Number the distinct values from 0: the number of each value, and how many there are."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Turn unsigned 64-bit numbers into well-mixed ones, with SplitMix64's finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class WordCache:
    """Applies a costly function of words to each distinct word once, in bounded memory.

    Words and results are held as Arrow columns, in a fraction of the room that a dict would take.
    Each call scans them, so it should bring about SLICE_BYTES of text. Frequent words are met
    early, so a full memo forgets its later half.
    """

    SLICE_BYTES = 4 << 20

    def __init__(
        self, compute: Callable[[list[str]], Iterable], result_type: pa.DataType
    ):
        self._compute = compute
        self._known = pa.schema(
            {"word": pa.string(), "result": result_type}
        ).empty_table()

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(words)
        distinct = encoded.dictionary.cast(pa.string())
        places = pc.index_in(self._known["word"], distinct)
        recalled = self._known["result"].filter(places.is_valid())
        old = places.drop_null().to_numpy()
        new = np.delete(np.arange(len(distinct)), old)
        results = pa.concat_arrays([*recalled.chunks, self._learn(distinct.take(new))])
        order = np.empty(len(distinct), np.int32)
        order[np.concatenate((old, new))] = np.arange(len(distinct))
        return results.take(order).take(encoded.indices)

    def _learn(self, words: pa.Array) -> pa.Array:
        computed = self._compute(words.to_numpy(zero_copy_only=False).tolist())
        results = pa.array(computed, self._known["result"].type)
        if len(words):
            learned = pa.table([words, results], schema=self._known.schema)
            self._known = pa.concat_tables([self._known, learned])
        while len(self._known) and self._known.nbytes > _REMEMBERED_BYTES:
            self._known = self._known.slice(0, len(self._known) // 2).combine_chunks()
        return results
