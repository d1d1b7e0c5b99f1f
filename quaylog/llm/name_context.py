"""Classify whether a capitalised span is a person name based on the adjacent words."""

import regex

PERSONAL, NEUTRAL, IMPERSONAL = 1, 0, -1

# Cue words that precede or follow person names, in English, German, French, Spanish and Russian.
_BEFORE_PERSON = frozenset(
    "asked author captain colleague contact dear driver emailed friend hello hi hired interviewed "
    "invited manager married meet met phoned president professor regards sincerely thanked told "
    "liebe lieber traf cher chère estimada estimado встретил встретила уважаемая уважаемый".split()
)
_AFTER_PERSON = frozenset(
    "aged agreed answered asked believes born called died explained met replied resigned said says "
    "signed spoke thanked thinks told who writes wrote fragte sagte schrieb traf dit écrit "
    "dijo escribió встретил встретила написал написала сказал сказала".split()
)
# Articles, and prepositions of place and time.
_BEFORE_NON_PERSON = frozenset(
    "a across an at in into last near next our since the this until "
    "das dem der die im au la le les el en las los в во из на".split()
)
_PRONOUNS = frozenset(
    "he her his i it its my she that their there they we you your".split()
)
# Common sentence-initial words, weekdays and months. Some are also person names.
_COMMON_WORDS = frozenset(
    "after also and as before but by can for from however if later may no of on or please so "
    "thanks then to today tomorrow when while will with yes yesterday "
    "monday tuesday wednesday thursday friday saturday sunday january february march april "
    "june july august september october november december".split()
)
# Words that mark a capitalised phrase as a location, organisation or other non-person entity.
NON_PERSON_WORDS = frozenset(
    "airport association avenue bank bay city college company corp county court department gmbh "
    "group hotel inc institute island lake license llc ltd ministry mount new north policy port "
    "republic river road saint san school south street terminal united university".split()
)
NAME_STOP_WORDS = _BEFORE_PERSON | _BEFORE_NON_PERSON | _PRONOUNS | _COMMON_WORDS

_WORD_BEFORE = regex.compile(r"(?r)(\w+)[,:]?\s")
_WORD_AFTER = regex.compile(r",? (\w+)")


def classify_context(text: str, start: int, end: int) -> int:
    """Classify a span as PERSONAL, IMPERSONAL or NEUTRAL based on the previous and next word."""
    prev_word, next_word = _get_adjacent_words(text, start, end)
    if prev_word in _BEFORE_NON_PERSON:
        return IMPERSONAL
    return (
        PERSONAL
        if prev_word in _BEFORE_PERSON or next_word in _AFTER_PERSON
        else NEUTRAL
    )


def is_common_word_usage(text: str, start: int, end: int) -> bool:
    """Return whether an ambiguous name is used as a common word, such as "May" in "in May"."""
    if text[start:end].lower() not in NAME_STOP_WORDS:
        return False
    prev_word, next_word = _get_adjacent_words(text, start, end)
    if prev_word in _BEFORE_PERSON:
        return False
    return (
        prev_word in _BEFORE_NON_PERSON
        or next_word.isdigit()
        or (not prev_word and next_word in _PRONOUNS)
    )


def _get_adjacent_words(text: str, start: int, end: int) -> list[str]:
    matches = _WORD_BEFORE.match(text, 0, start), _WORD_AFTER.match(text, end)
    return [match[1].lower() if match else "" for match in matches]
