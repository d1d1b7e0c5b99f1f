"""Extract candidate person names: capitalised words with no honorific or known given name."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import dropwhile
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from quaylog.llm import names
from quaylog.llm.name_context import (
    NEUTRAL,
    NAME_STOP_WORDS,
    NON_PERSON_WORDS,
    classify_context,
)
from quaylog.llm.pii_detection import (
    NAME_PATTERN,
    UNLISTED_NAME_PREFILTER,
    Mention,
    find_repeated_name_parts,
)

_MAX_WORDS = 3
_CAPITALISED_RUN_PATTERNS = [
    regex.compile(
        rf"\b(?P<word>{word_pattern})\b(?: (?:\p{{Lu}}\. )?(?P<word>{word_pattern})\b)+"
    )
    for word_pattern in (NAME_PATTERN, r"\p{Lu}{2,}")
]
_INVERTED_NAME_PATTERN = regex.compile(
    rf"(?<![\w,] |[\w'’-])({NAME_PATTERN}), ({NAME_PATTERN})(?!,? ?\w)"
)
_INSIDE_SENTENCE = regex.compile(r"(?r)[\w,] ")
_LIST_SEPARATOR = regex.compile(r",? (?:and|or|und|et|y|и|&) |, ")
_NON_NAME_WORDS = NAME_STOP_WORDS | {
    title.lower() for title in names.GENDER_OF_HONORIFIC
}


class Candidate(NamedTuple):
    """A mention that is kept only if its (`given`, `family`) pair is confirmed as a person name.

    For each occurrence of the pair, one candidate holds the context label and the others hold None.
    """

    mention: Mention
    given: str
    family: str
    context: int | None


class _Word(NamedTuple):
    start: int
    end: int
    form: str


def find_candidates(
    texts: pa.Array, confirmed: Iterable[tuple[int, Mention]]
) -> Iterator[tuple[int, Candidate]]:
    """Yield (row index, candidate) pairs, skipping any that overlap a `confirmed` mention."""
    confirmed_by_row = defaultdict(list)
    for row, mention in confirmed:
        confirmed_by_row[row].append(mention)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, UNLISTED_NAME_PREFILTER)
    ).to_pylist():
        covered_offsets = {
            offset for m in confirmed_by_row[row] for offset in range(m.start, m.end)
        }
        for candidate in _find_text_candidates(texts[row].as_py()):
            if covered_offsets.isdisjoint(
                span := range(candidate.mention.start, candidate.mention.end)
            ):
                covered_offsets.update(span)
                yield row, candidate


def _find_text_candidates(text: str) -> Iterator[Candidate]:
    """Yield a candidate for each part of a possible name, then for its standalone occurrences."""
    occurrences = [*_find_forward_names(text), *_find_inverted_names(text)]
    nominatives = names.build_nominative_lookup(
        {word.form for words, _ in occurrences for word in words[:-1]}
    )
    candidates = {}
    for (*given_words, family_word), context in sorted(
        occurrences, key=lambda occurrence: occurrence[1]
    ):
        family = names.normalize_family_name(family_word.form)
        given_names = [nominatives.get(word.form, word.form) for word in given_words]
        for word, given in zip(given_words, given_names):
            mention = Mention(
                word.start, word.end, "given_name", given, names.infer_gender(given)
            )
            # Sentence-initial words are always capitalised, so a following name is not evidence.
            is_standalone = word != given_words[-1] and not _INSIDE_SENTENCE.match(
                text, 0, word.start
            )
            candidates[mention] = Candidate(
                mention, given, given if is_standalone else family, context
            )
        mention = Mention(family_word.start, family_word.end, "family_name", family)
        candidates[mention] = Candidate(mention, given_names[-1], family, None)
    yield from candidates.values()
    for original, repeat in find_repeated_name_parts(text, candidates):
        yield candidates[original]._replace(mention=repeat, context=None)


def _find_forward_names(text: str) -> Iterator[tuple[list[_Word], int]]:
    """Yield runs of capitalised words with their context. Runs in a list share its context."""
    runs = (
        list(
            dropwhile(
                lambda word: word.form in _NON_NAME_WORDS,
                _extract_words(text, match.spans("word")),
            )
        )
        for pattern in _CAPITALISED_RUN_PATTERNS
        for match in pattern.finditer(text)
    )
    groups = []
    for run in sorted(filter(_may_be_name, runs)):
        if groups and _LIST_SEPARATOR.fullmatch(
            text, groups[-1][-1][-1].end, run[0].start
        ):
            groups[-1].append(run)
        else:
            groups.append([run])
    for group in groups:
        context = classify_context(text, group[0][0].start, group[-1][-1].end)
        yield from ((run, context) for run in group)


def _find_inverted_names(text: str) -> Iterator[tuple[list[_Word], int]]:
    """Yield possible names written as "Family, Given"."""
    for match in _INVERTED_NAME_PATTERN.finditer(text):
        words = _extract_words(text, [match.span(2), match.span(1)])
        if _may_be_name(words) and _NON_NAME_WORDS.isdisjoint(
            word.form for word in words
        ):
            yield words, NEUTRAL


def _extract_words(text: str, spans: Iterable[tuple[int, int]]) -> list[_Word]:
    return [_Word(start, end, text[start:end].lower()) for start, end in spans]


def _may_be_name(words: list[_Word]) -> bool:
    forms = {word.form for word in words}
    return 2 <= len(forms) == len(words) <= _MAX_WORDS and NON_PERSON_WORDS.isdisjoint(
        forms
    )
