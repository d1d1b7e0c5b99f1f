"""Lookup tables of common personal names and honorifics, by script and gender."""

import re
import unicodedata
from collections.abc import Iterable

FEMALE, MALE, UNSTATED = "female", "male", ""
LATIN = "LATIN"
CYRILLIC = "CYRILLIC"
HANGUL = "HANGUL"

# Given names that are rarely used as common words.
GIVEN_NAMES = {
    (LATIN, FEMALE): (
        "alice amelia anna barbara camille carmen chloe claudia elena elizabeth emily emma fatima "
        "hannah isabel jane jennifer jessica julia karen laura linda lisa lucia margaret maria "
        "marie mary monika olivia patricia priya sarah sofia sophie susan"
    ).split(),
    (LATIN, MALE): (
        "ahmed andrew antonio carlos charles christopher daniel david edward george hans henry "
        "jacques james javier john jose joseph juan klaus luis matthew michael miguel mohammed "
        "paul peter pierre rahul richard robert stefan steven thomas william wolfgang"
    ).split(),
    (LATIN, UNSTATED): "alex casey charlie dominique jamie leslie sasha taylor".split(),
    (CYRILLIC, FEMALE): (
        "александра анна дарья екатерина елена ирина мария наталья ольга татьяна юлия"
    ).split(),
    (CYRILLIC, MALE): (
        "александр алексей андрей борис дмитрий иван михаил павел сергей юрий"
    ).split(),
    (CYRILLIC, UNSTATED): "валя женя саша".split(),
    (HANGUL, FEMALE): "미영 민지 서연 수진 영희 유나 은지 지은 하은 혜진".split(),
    (HANGUL, MALE): "도윤 동현 민수 민준 서준 성호 영수 준호 지훈 철수".split(),
    (HANGUL, UNSTATED): "수현 지민 지우".split(),
}

# Family names. Cyrillic entries use the masculine form.
FAMILY_NAMES = {
    LATIN: (
        "becker bennett carter castillo dubois fischer foster garcia hayes hoffmann keller lambert "
        "larsen moreau morales navarro novak parker reyes rossi schneider sullivan turner wagner"
    ).split(),
    CYRILLIC: "волков ильин козлов кузнецов лебедев морозов никитин орлов попов соколов".split(),
    HANGUL: "강 권 김 박 서 송 신 오 윤 이 임 장 정 조 최 한 황".split(),
}

# Honorifics that precede a name, and Korean titles that follow one.
HONORIFICS = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra госпожа Госпожа".split(),
    MALE: "Mr Herr Herrn Monsieur Señor Sr господин Господин".split(),
    UNSTATED: "Dr Prof Mx".split(),
}
KOREAN_TITLES = "씨 님 과장 기사 대리 부장 사원 선생 팀장".split()
# Particles and suffixes that often end Korean words but rarely end a given name.
KOREAN_ENDINGS = "가게고과는다된들로를며면에와을의적"

# Suffixes of Russian given names in the six grammatical cases, nominative first.
_DECLENSIONS = (
    ("ия", "ии", "ии", "ию", "ией", "ии"),
    ("я", "и", "е", "ю", "ей", "е"),
    ("га", "ги", "ге", "гу", "гой", "ге"),
    ("ка", "ки", "ке", "ку", "кой", "ке"),
    ("ша", "ши", "ше", "шу", "шей", "ше"),
    ("а", "ы", "е", "у", "ой", "е"),
    ("ий", "ия", "ию", "ия", "ием", "ии"),
    ("й", "я", "ю", "я", "ем", "е"),
    ("ь", "я", "ю", "я", "ем", "е"),
    ("вел", "вла", "влу", "вла", "влом", "вле"),
    ("", "а", "у", "а", "ом", "е"),
)
_FAMILY_ENDING = re.compile("(?<=ов|ев|ин)(а|е|у|ы|ой|ым|ых|ыми)$")

GENDER_OF_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
GENDER_OF_HONORIFIC = {
    word: gender for gender, words in HONORIFICS.items() for word in words
}


def detect_script(word: str) -> str:
    """Return the script of a word's first character, taken from its Unicode name."""
    return unicodedata.name(word[0], "").partition(" ")[0]


def normalize_family_name(name: str) -> str:
    """Strip the gender or case suffix from a lower-case family name so that its variants match."""
    return _FAMILY_ENDING.sub("", name)


def case_forms(name: str) -> list[str]:
    """Return the six Russian case forms of a lower-case given name, identical if indeclinable."""
    if detect_script(name) != CYRILLIC or name[-1] in "еиоуыэю":
        return [name] * len(_DECLENSIONS[0])
    suffixes = next(
        declension for declension in _DECLENSIONS if name.endswith(declension[0])
    )
    return [name.removesuffix(suffixes[0]) + suffix for suffix in suffixes]


def build_nominative_lookup(given_names: Iterable[str]) -> dict[str, str]:
    """Map each inflected form to the shortest name in `given_names` that produces it."""
    longest_first = sorted(given_names, key=lambda name: (-len(name), name))
    return {
        form: name
        for name in longest_first
        for form in case_forms(name)
        if form != name
    }


def infer_gender(name: str) -> str:
    """Look up the gender of a lower-case given name, falling back to a suffix heuristic."""
    if name in GENDER_OF_NAME:
        return GENDER_OF_NAME[name]
    if name.endswith(("a", "а", "я")):
        return FEMALE
    return MALE if detect_script(name) == CYRILLIC else UNSTATED
