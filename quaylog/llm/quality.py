"""Rule-based line cleaning and document quality filtering."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.llm.frames import recount_chars, with_struct_fields
from quaylog.llm.texts import (
    factorize,
    counts_to_offsets,
    counts_to_run_ids,
    run_sums,
    iter_slices,
    split_lines,
    split_words,
    utf8_bytes,
)
from quaylog.llm.worker_memory import releases_memory

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_OUTPUT_FIELDS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    **{f"n_{rule}_lines": "long" for rule in LINE_RULES},
    "lost_share": "double",
    "clean_text": "string",
}

_SYMBOLS = b"#*$%&|<>"
_EXCLAMATIONS = b"!?"
# Latin, CJK, Arabic and Devanagari sentence terminators, with optional closing quotes or brackets.
SENTENCE_END = r"""([.!?…؟।]["'”’»)\]]*(\s|$)|[。！？][」』）”]*)"""
MENU_SEPARATOR = r"\||\s[>»›·•]\s"
MENU_LABEL = (
    r"(?i)^\W*(home|menu|search|next|previous|back to top|skip to (main )?content|read more"
    r"|click here|(log|sign) ?(in|out|up)|(about|contact) us|share (this|on \w+))\W*$"
)
# Legal, cookie, JavaScript and placeholder notices.
BOILERPLATE = (
    r"(?i)all rights reserved|(licensed|released) under |©|copyright \(?(c\)|\d{4})"
    r"|privacy policy|terms (of (use|service)|and conditions)|cookie policy"
    r"|(uses?|accept( all)?|use of) cookies|enable javascript|javascript (is|must be) "
    r"|subscribe to our|lorem ipsum|alle rechte vorbehalten|tous droits réservés"
    r"|todos los derechos reservados"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    # A line is navigation if it has at least this many separators per word, or is only a menu label.
    menu_separators_per_word: float = 0.2
    # A line is boilerplate if it matches this pattern and is too short to be prose on the topic.
    boilerplate: str = BOILERPLATE
    max_boilerplate_words: int = 30
    # A line fails the punctuation rule if too much of it follows its last sentence terminator, or
    # if it has too many symbols, exclamation marks and question marks per word.
    max_unfinished_share: float = 0.5
    max_marks_per_word: float = 0.5
    # A document is rejected if cleaning removes more than this fraction of its word characters.
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, clean_text and a `kept` flag for each `text`, without a shuffle.

    Lines that fail a rule are removed and counted under the first rule they fail:
    n_navigation_lines, n_boilerplate_lines, n_punctuation_lines. lost_share is the fraction of word
    characters removed. A document is kept unless it exceeds max_lost_share or is base_failed (too
    short or too repetitive). These metrics are computed before cleaning:

    - n_words, word_chars: words delimited by ASCII whitespace, and their total code points
    - n_symbols: characters among ``#*$%&|<>``
    - n_dup_lines: non-blank lines that duplicate an earlier line
    - n_repeat_words: words covered by a word trigram that occurs more than once

    Null text is treated as empty: all metrics are 0 and it is rejected. Blank lines are preserved.
    Each row, including duplicates, is evaluated independently and without truncation. Empty input
    produces empty output. Other columns pass through unless they share a name with an output column.
    """

    @F.arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in _OUTPUT_FIELDS.items()))
    @releases_memory
    def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            results = _assess_batch(texts, rules)
            yield pa.StructArray.from_arrays(
                [results[name] for name in _OUTPUT_FIELDS], list(_OUTPUT_FIELDS)
            )

    return with_struct_fields(docs, assess("text"), _OUTPUT_FIELDS)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return documents that pass `assess_quality`, with their original columns and cleaned text."""
    assessed = assess_quality(docs.select("text", F.struct("*").alias("row")), rules)
    cleaned_row = F.col("row").withField("text", F.col("clean_text")).alias("row")
    return recount_chars(assessed.filter("kept").select(cleaned_row).select("row.*"))


def _assess_batch(
    texts: pa.Array, rules: QualityRules
) -> dict[str, np.ndarray | pa.Array]:
    lines, line_counts = split_lines(texts)
    doc_offsets = counts_to_offsets(line_counts)
    words, words_per_line = split_words(lines)
    chars_per_line = run_sums(
        pc.utf8_length(words).to_numpy(), counts_to_offsets(words_per_line)
    )
    symbols_per_line = _count_bytes(lines, _SYMBOLS)
    n_words = run_sums(words_per_line, doc_offsets)
    word_chars = run_sums(chars_per_line, doc_offsets)
    n_repeat_words = _count_repeated_words(words, n_words)
    metrics = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": run_sums(symbols_per_line, doc_offsets),
        "n_dup_lines": run_sums(
            _flag_duplicate_lines(lines, line_counts) & (words_per_line > 0),
            doc_offsets,
        ),
        "n_repeat_words": n_repeat_words,
    }

    removed = np.zeros(len(lines), bool)
    for rule, fails_rule in zip(
        LINE_RULES, _flag_failing_lines(lines, words_per_line, symbols_per_line, rules)
    ):
        newly_removed = fails_rule & (words_per_line > 0) & ~removed
        metrics[f"n_{rule}_lines"] = run_sums(newly_removed, doc_offsets)
        removed |= newly_removed
    clean_lines = pa.LargeListArray.from_arrays(
        counts_to_offsets(~removed)[doc_offsets], lines.filter(~removed)
    )
    lost_share = run_sums(chars_per_line * removed, doc_offsets) / np.maximum(
        word_chars, 1
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return metrics | {
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        "lost_share": lost_share,
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    }


def _flag_failing_lines(
    lines: pa.Array, n_words: np.ndarray, n_symbols: np.ndarray, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a boolean mask of failing lines for each rule in LINE_RULES."""

    def matches(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    n_separators = pc.count_substring_regex(lines, MENU_SEPARATOR).to_numpy()
    is_navigation = (
        n_separators >= rules.menu_separators_per_word * n_words
    ) | matches(MENU_LABEL)
    is_boilerplate = (n_words <= rules.max_boilerplate_words) & matches(
        rules.boilerplate
    )

    is_unterminated = ~matches(SENTENCE_END + r"\s*$")
    unterminated_lines = lines.filter(is_unterminated)
    fragments = pc.replace_substring_regex(
        unterminated_lines, f"^.*{SENTENCE_END}", "", max_replacements=1
    )
    max_fragment_chars = (
        rules.max_unfinished_share * pc.utf8_length(unterminated_lines).to_numpy()
    )
    is_unterminated[is_unterminated] = (
        pc.utf8_length(fragments).to_numpy() > max_fragment_chars
    )
    # Ignore one mark so that short questions and exclamations are not rejected.
    n_marks = n_symbols + _count_bytes(lines, _EXCLAMATIONS) - 1
    return (
        is_navigation,
        is_boilerplate,
        is_unterminated | (n_marks > rules.max_marks_per_word * n_words),
    )


def _count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    is_match = np.zeros(len(data), bool)
    for byte in target_bytes:
        is_match |= data == byte
    return np.diff(np.searchsorted(np.flatnonzero(is_match), offsets))


def _flag_duplicate_lines(lines: pa.Array, line_counts: np.ndarray) -> np.ndarray:
    """Flag lines that duplicate an earlier line in the same text."""
    codes, n_distinct = factorize(lines)
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(
            counts_to_run_ids(line_counts) * n_distinct + codes, return_index=True
        )[1]
    ] = False
    return is_duplicate


def _count_repeated_words(words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated trigrams in each text, using exact matching."""
    codes, n_distinct = factorize(words)
    text_ids = counts_to_run_ids(word_counts)
    bigrams, _ = factorize(
        (text_ids[:-1] * n_distinct + codes[:-1]) * n_distinct + codes[1:]
    )
    is_candidate = (text_ids[:-2] == text_ids[2:]) & (
        np.bincount(bigrams)[bigrams[:-1]] > 1
    )
    starts = np.flatnonzero(is_candidate)
    trigrams, _ = factorize(bigrams[starts] * n_distinct + codes[starts + 2])
    starts = starts[np.bincount(trigrams)[trigrams] > 1]
    covered = np.zeros(len(codes), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return run_sums(covered, counts_to_offsets(word_counts))
