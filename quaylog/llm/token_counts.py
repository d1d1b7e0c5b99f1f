"""Count greedy WordPiece tokens in linear time, without materialising the tokens.

See Song et al., "Fast WordPiece Tokenization" (2021).

A vocabulary is a set of UTF-8 byte strings. Tokens with a leading space start a word, and all
others are continuation tokens. A single-space token lets a word start with a continuation token.
"""

import base64
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.llm.frames import with_struct_fields
from quaylog.llm.texts import (
    WordCache,
    counts_to_offsets,
    run_sums,
    iter_slices,
    split_words,
)

UNKNOWN = 0

_OUTPUT_COLUMNS = ("n_words", "n_tokens", "n_unknown_words")
_WORD_START = b" "
_ROOT = 0


def read_vocabulary(path: str) -> set[bytes]:
    """Read tokens from a SentencePiece ``.model``, ``.tiktoken`` or WordPiece ``.txt`` file."""
    suffix = Path(path).suffix
    if suffix == ".model":
        return set(
            _sentence_pieces(sentencepiece.SentencePieceProcessor(model_file=path))
        )
    entries = [
        line.split()[0] for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    if suffix == ".tiktoken":
        return set(map(base64.b64decode, entries))
    if suffix == ".txt":
        return {
            entry[2:] if entry.startswith(b"##") else _WORD_START + entry
            for entry in entries
        }
    raise ValueError(f"{path} is not a .model, .tiktoken or .txt vocabulary")


def _sentence_pieces(model: sentencepiece.SentencePieceProcessor) -> Iterator[bytes]:
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            yield bytes([int(piece[1:-1], 16)])
        elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
            yield piece.replace("▁", " ").encode()


class LongestMatchTrie:
    """A vocabulary trie with failure links for greedy longest-match tokenization.

    On a mismatch, greedy matching pops tokens off the front of the node's string until the
    remaining suffix is a path in the trie. Each node stores a failure link to that suffix and the
    number of tokens popped, so the input never has to be rescanned.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        tokens = set(vocabulary)
        prefixes = {token[: end + 1] for token in tokens for end in range(len(token))}
        nodes = {b"": _ROOT}
        self._edges = {}
        self._failure = [None]
        self._pops = [0]
        for prefix in sorted(prefixes | {_WORD_START}, key=len):
            parent, byte = nodes[prefix[:-1]], prefix[-1]
            failure, pops = (
                (_ROOT, 1) if prefix in tokens else self._fall_back(parent, byte)
            )
            nodes[prefix] = self._edges[parent << 8 | byte] = len(self._failure)
            self._failure.append(failure)
            self._pops.append(pops)
        self._start = nodes[_WORD_START]

    def _fall_back(self, node: int, byte: int) -> tuple[int | None, int]:
        """Follow failure links until `byte` matches. Return (next node, pops), or (None, 0)."""
        pops = 0
        while self._failure[node] is not None:
            node, pops = self._failure[node], pops + self._pops[node]
            if next_node := self._edges.get(node << 8 | byte):
                return next_node, pops
        return None, 0

    def count(self, word: str) -> int:
        """Return the number of tokens in a word, or UNKNOWN if greedy matching fails."""
        get_edge = self._edges.get
        node = self._start
        total = 0
        for byte in word.encode():
            if not (next_node := get_edge(node << 8 | byte)):
                next_node, pops = self._fall_back(node, byte)
                if next_node is None:
                    return UNKNOWN
                total += pops
            node = next_node
        while node:
            node, total = self._failure[node], total + self._pops[node]
        return total if node == _ROOT else UNKNOWN


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Add n_words, n_tokens and n_unknown_words for each `text`, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. All counts are 0 for null or empty text. Rows are processed
    independently, and empty input produces empty output. Other columns pass through unless their
    names collide with an output column.
    """
    trie = LongestMatchTrie(vocabulary)

    @F.arrow_udf(", ".join(f"{name} long" for name in _OUTPUT_COLUMNS))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_token_counts = WordCache(lambda words: map(trie.count, words), pa.int64())
        for texts in iter_slices(batches, WordCache.SLICE_BYTES):
            words, n_words = split_words(texts)
            token_counts = get_token_counts(words).to_numpy()
            offsets = counts_to_offsets(n_words)
            n_unknown = run_sums(token_counts == UNKNOWN, offsets)
            counts = [n_words, run_sums(token_counts, offsets) + n_unknown, n_unknown]
            yield pa.StructArray.from_arrays(counts, _OUTPUT_COLUMNS)

    return with_struct_fields(docs, count("text"), _OUTPUT_COLUMNS)
