"""Detect PII and secrets in text and resolve each mention to a normalized entity."""

import ipaddress
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from quaylog.llm import names
from quaylog.llm.name_context import is_common_word_usage


class Mention(NamedTuple):
    """A detected span, in code points. Mentions of the same entity share a kind and value."""

    start: int
    end: int
    kind: str
    value: str
    gender: str = names.UNSTATED


class _Detector(NamedTuple):
    """A mention finder. `cue` is a cheap regex prefilter that must have no false negatives."""

    cue: str
    find: Callable[[str], Iterator[Mention]]


# Two consecutive capitalized words, which may be a name missing from the name lists.
UNLISTED_NAME_PREFILTER = r"\p{Lu}[\p{L}'’-]+,? \p{Lu}"


def may_hold_mentions(texts: pa.Array) -> pa.Array:
    """Flag texts with a mention or candidate name in one cheap pass. Allows false positives."""
    prefilter = "|".join(
        [UNLISTED_NAME_PREFILTER, *(f"(?:{detector.cue})" for detector in _DETECTORS)]
    )
    return pc.match_substring_regex(texts, prefilter).fill_null(False)


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, Mention]]:
    """Yield (row index, mention) pairs, keeping the higher-confidence mention on overlap."""
    prefilter_hits = np.array(
        [pc.match_substring_regex(texts, detector.cue) for detector in _DETECTORS], bool
    )
    for row in np.flatnonzero(prefilter_hits.any(axis=0)).tolist():
        text = texts[row].as_py()
        covered = bytearray(len(text))
        for index in np.flatnonzero(prefilter_hits[:, row]):
            for mention in _DETECTORS[index].find(text):
                if not any(covered[mention.start : mention.end]):
                    covered[mention.start : mention.end] = b"\1" * (
                        mention.end - mention.start
                    )
                    yield row, mention


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 if the final check digit is valid."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _make_regex_detector(
    kind: str, prefilter: str, pattern: str, parse: Callable[[str], str | None]
) -> _Detector:
    """Build a detector for the pattern's `value` group. `parse` returns None to reject a match."""
    compiled = regex.compile(pattern)

    def find(text: str) -> Iterator[Mention]:
        for match in compiled.finditer(text):
            if value := parse(match["value"]):
                yield Mention(*match.span("value"), kind, value)

    return _Detector(prefilter, find)


def _strip_non_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _parse_card_number(written: str) -> str | None:
    """Return the digits of a card number, or None if it is rejected.

    Any 16-digit number is accepted to allow for typos. Other lengths require a card network prefix
    and a valid Luhn checksum.
    """
    digits = _strip_non_alphanumeric(written)
    is_valid = digits[0] in "23456" and luhn_remainder(digits) == 0
    return digits if is_valid or len(digits) == 16 else None


def _parse_iban(written: str) -> str | None:
    return (
        iban if iban_remainder(iban := _strip_non_alphanumeric(written)) == 1 else None
    )


def _parse_phone_number(written: str) -> str | None:
    return (
        digits if 7 <= len(digits := _strip_non_alphanumeric(written)) <= 13 else None
    )


def _parse_ip_address(written: str) -> str | None:
    try:
        return (
            str(ipaddress.ip_address(written))
            if any(map(str.isdigit, written))
            else None
        )
    except ValueError:
        return None


def _parse_secret(written: str) -> str | None:
    """Reject plain words, which are more likely prose than secrets even after "password:"."""
    return (
        None
        if written.isalpha() and (written.islower() or written.istitle())
        else written
    )


NAME_PATTERN = r"\p{Lu}(?:\p{Ll}+|['’]\p{Lu}\p{Ll}+)(?:-?\p{Lu}\p{Ll}+)*"
_HONORIFIC_PATTERN = "|".join(names.GENDER_OF_HONORIFIC)
_GIVEN_NAME_LOOKUP = names.build_nominative_lookup(names.GENDER_OF_NAME) | {
    name: name for name in names.GENDER_OF_NAME
}
_GIVEN_NAME_PATTERN = "|".join(
    form.title() for form in _GIVEN_NAME_LOOKUP if form.islower()
)
_KOREAN_FAMILY_PATTERN = "|".join(names.FAMILY_NAMES[names.HANGUL])
_KOREAN_GIVEN_PATTERN = "|".join(
    name for name in names.GENDER_OF_NAME if not name.islower()
)
_FULL_NAME_PATTERNS = (
    regex.compile(
        rf"\b(?P<title>{_HONORIFIC_PATTERN})\.? (?:(?:{_HONORIFIC_PATTERN})\.? )*+"
        rf"(?:(?P<given>{NAME_PATTERN}) (?:\p{{Lu}}\. )?)?(?P<family>{NAME_PATTERN})"
    ),
    regex.compile(
        rf"\b(?:(?P<given>{_GIVEN_NAME_PATTERN})[ -]){{1,3}}(?:\p{{Lu}}\. )?(?P<family>{NAME_PATTERN})"
    ),
    regex.compile(
        rf"\b(?P<family>{_KOREAN_FAMILY_PATTERN})"
        rf"(?P<given>{_KOREAN_GIVEN_PATTERN}|[가-힣]{{2}}(?<![{names.KOREAN_ENDINGS}])"
        rf"(?= ?(?:{'|'.join(names.KOREAN_TITLES)})))"
    ),
)


def _find_names(text: str) -> Iterator[Mention]:
    """Find full names and names with honorifics, then standalone occurrences of their parts."""
    parts = []
    for match in (
        match for pattern in _FULL_NAME_PATTERNS for match in pattern.finditer(text)
    ):
        title_gender = names.GENDER_OF_HONORIFIC.get(
            match.groupdict().get("title"), names.UNSTATED
        )
        mentions = [
            Mention(
                *match.span("family"),
                "family_name",
                _parse_family_name(match["family"]),
            )
        ]
        for form, span in zip(
            map(str.lower, match.captures("given")), match.spans("given")
        ):
            given_name = _GIVEN_NAME_LOOKUP.get(form, form)
            mentions.append(
                Mention(
                    *span,
                    "given_name",
                    given_name,
                    title_gender or names.infer_gender(given_name),
                )
            )
        if match["given"] != match["family"]:
            yield from mentions
            parts += mentions
    yield from (occurrence for _, occurrence in find_repeated_name_parts(text, parts))


def find_repeated_name_parts(
    text: str, parts: Iterable[Mention]
) -> Iterator[tuple[Mention, Mention]]:
    """Yield (part, occurrence) for each occurrence of a name part, including inflected forms.

    If several of `parts` match an occurrence, the last one is used.
    """
    parts_by_form = {
        form: part
        for part in parts
        for form in (
            names.case_forms(part.value) if part.kind == "given_name" else [part.value]
        )
    }
    for match in _STANDALONE_NAME_PATTERN.finditer(text) if parts_by_form else ():
        part = parts_by_form.get(match[0].lower()) or parts_by_form.get(
            _parse_family_name(match[0])
        )
        if part and not is_common_word_usage(text, *match.span()):
            yield part, part._replace(start=match.start(), end=match.end())


def _parse_family_name(written: str) -> str:
    return names.normalize_family_name(written.lower())


# Korean particles attach to the end of a name, so only require a word boundary at its start.
_STANDALONE_NAME_PATTERN = regex.compile(
    rf"\b(?:{NAME_PATTERN}\b|\p{{Lu}}{{2,}}\b|[가-힣]{{2}})"
)
# Provider-specific access key prefixes.
KEY_PREFIX = r"AKIA|ASIA|AIza|gh[opsu]_|sk-|[ps]k_(?:live|test)_|xox[abp]-"
_SECRET_LABEL = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
_NO_NUMBER_BEFORE = r"(?<![\w+]|[0-9][.-])"
_NO_NUMBER_AFTER = r"(?![0-9A-Za-z_]|[.-][0-9])"

# Ordered from highest to lowest confidence.
_DETECTORS = (
    _make_regex_detector(
        "email",
        "@",
        r"(?<![\w.%+-])(?P<value>[\w.%+-]++@(?:[\w-]+\.)+(?:[A-Za-z]{2,}|\p{L}{2,}))",
        str.lower,
    ),
    _make_regex_detector(
        "secret", KEY_PREFIX, rf"\b(?P<value>(?:{KEY_PREFIX})[A-Za-z0-9_-]{{16,}})", str
    ),
    _make_regex_detector(
        "secret",
        rf"""{_SECRET_LABEL}["']? ?[=:]""",
        rf"""{_SECRET_LABEL}["']? ?(?:= ?["']?|: ?["'])(?P<value>[^\s"']{{5,}}[^\s"'.,;)])""",
        lambda written: written if _strip_non_alphanumeric(written) else None,
    ),
    _make_regex_detector(
        "secret",
        rf"{_SECRET_LABEL}:|Bearer ",
        rf"""(?:{_SECRET_LABEL}: ?|\bBearer )(?P<value>\w[^\s"']{{4,}}[^\s"'.,;)])""",
        _parse_secret,
    ),
    _make_regex_detector(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _parse_iban,
    ),
    _make_regex_detector(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        _NO_NUMBER_BEFORE
        + "(?P<value>[0-9]{4}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}))"
        + _NO_NUMBER_AFTER,
        _parse_card_number,
    ),
    _make_regex_detector(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        r"(?<!\w|[0-9]\.)(?P<value>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9A-Za-z_]|\.[0-9])",
        _parse_ip_address,
    ),
    _make_regex_detector(
        "ipv6",
        "[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        r"(?<![\w:])(?P<value>[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
        _parse_ip_address,
    ),
    _make_regex_detector(
        "national_id",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{6}-[0-9]{7}",
        _NO_NUMBER_BEFORE
        + "(?P<value>[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{6}-[1-4][0-9]{6})"
        + _NO_NUMBER_AFTER,
        _strip_non_alphanumeric,
    ),
    # Exclude the country code or trunk prefix so both formats resolve to the same entity.
    _make_regex_detector(
        "phone",
        "[0-9]{3}[ .-][0-9]{4}",
        rf"{_NO_NUMBER_BEFORE}(?:\+?1[ .-]?)?"
        rf"(?P<value>(?:\([1-9][0-9]{{2}}\) ?|[2-9][0-9]{{2}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}})"
        + _NO_NUMBER_AFTER,
        _parse_phone_number,
    ),
    _make_regex_detector(
        "phone",
        r"\+[0-9]",
        r"(?<![\w+])\+(?:[1-9][0-9]{0,2}[ .-]|[17]|[2-9][0-9])(?:\(0\) ?)?"
        r"(?P<value>(?:\([0-9]{1,4}\) ?)?[0-9](?:[ .-]?[0-9]){5,11})(?![0-9])",
        _parse_phone_number,
    ),
    _make_regex_detector(
        "phone",
        r"0[0-9]{1,4}\)?[ ./-][0-9]{2}",
        rf"{_NO_NUMBER_BEFORE}0(?P<value>[1-9](?:(?:[ .][0-9]{{2}}){{4}}"
        rf"|[0-9]{{0,3}}\)?[ /-](?:[0-9]{{3,4}}[ -][0-9]{{4}}|[0-9]{{6,8}}))){_NO_NUMBER_AFTER}",
        _parse_phone_number,
    ),
    _make_regex_detector(
        "phone",
        "0[1-9][0-9]{8}",
        _NO_NUMBER_BEFORE + "0(?P<value>[1-9][0-9]{8,9})" + _NO_NUMBER_AFTER,
        _parse_phone_number,
    ),
    _Detector(
        rf"({_HONORIFIC_PATTERN}|{_GIVEN_NAME_PATTERN})\.?[ -]\p{{Lu}}|[가-힣]{{3}}",
        _find_names,
    ),
)
