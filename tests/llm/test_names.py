"""Tests for replacing names missing from the name lists. All test data is synthetic."""

import random
import re

import pytest

from quaylog.llm import names
from quaylog.llm.pii import replace_personal_data
from tests.llm.support import make_documents
from tests.support import rows

# Words in braces must be replaced; all other words must stay unchanged.
EXAMPLES = {
    "list": "{Kevin} {Johnson} met {Yuki} {Tanaka}, {Olga} {Petrova} and {Aisha} {Khan}",
    "again": "A parcel for {Yuki} {Tanaka} came. {TANAKA} has it.",
    "learned": "The desk of {Kevin} {Khan} is free.",
    "capitals": "{JOHN} {SMITH}",
    "inverted": "{Smith}, {John}",
    "initial": "Dear {Orsolya} K. {Vantongeren}, welcome.",
    "address": "Slides: {Tendai} {Moyo} ({tendai}.{moyo}@{example}.org)",
    "opener": "Afterwards {Bongani} {Dlamini} said no. We ate afterwards, and left afterwards.",
    "declined": (
        "{Иван} {Петров} ждёт. Нет {Ивана} {Петрова}. Мы с {Иваном}, и с {Анной} {Петровой}."
    ),
    "unlisted": "{Тимур} {Ахметов} сказал да. Письмо {Тимуру} {Ахметову}.",
    "everyday": "Mr. {Will} {May} is here. Will you come in May? {May} said so.",
    "particle": "이번에 기사가 나왔다",
    "things": "The Apache License holds in Buenos Aires and Kuala Lumpur. Harbour Bank said so.",
    "words": "General Cargo said that general cargo is cargo in general.",
    "greeting": "Thanks, John. Paris, France.",
}
PERSON_TEMPLATES = [
    "{} said that the crane is ready.",
    "We met {} before the shift.",
    "The form went to {} for review.",
    "A note from {} lay on the desk.",
    "Yesterday {} signed the waybill.",
    "It was {}, who had the keys.",
    "Nobody has seen {} since noon.",
]
NON_PERSON_TEMPLATES = [
    "The barge waits in {} for fuel.",
    "We sailed to {} overnight.",
    "Prices at {} rose again.",
    "A letter from {} came.",
    "They closed the {} for repairs.",
]


def split_words(text: str) -> list[str]:
    return re.findall(r"\{?\w+", text)


def replace(spark, annotated_texts: list[str]) -> list[str]:
    docs = make_documents(spark, (re.sub("[{}]", "", text) for text in annotated_texts))
    return [
        text
        for _, text in sorted(
            rows(replace_personal_data(docs, "key")["doc_id", "text"])
        )
    ]


def replacement_outcomes(annotated: str, replaced: str) -> list[tuple[bool, bool]]:
    """Return a (should be replaced, was replaced) pair for each word."""
    pairs = zip(split_words(annotated), split_words(replaced), strict=True)
    return [(old.startswith("{"), new != old.lstrip("{")) for old, new in pairs]


@pytest.fixture(scope="module")
def replaced(spark):
    return dict(zip(EXAMPLES, replace(spark, list(EXAMPLES.values()))))


@pytest.mark.parametrize("example", EXAMPLES)
def test_replaces_only_names(replaced, example):
    expected, actual = zip(*replacement_outcomes(EXAMPLES[example], replaced[example]))
    assert actual == expected, replaced[example]


def test_surrogates_are_consistent_across_name_order_and_case(replaced):
    words = {example: split_words(text.lower()) for example, text in replaced.items()}
    assert (
        words["list"][3:5] == words["again"][3:5]
        and words["again"][4] == words["again"][6]
    )
    assert words["capitals"] == words["inverted"][::-1]
    assert names.infer_gender(words["list"][5]) == names.FEMALE

    (
        given_name,
        surname,
        _,
        _,
        genitive,
        genitive_surname,
        _,
        _,
        instrumental,
        *_,
        feminine_surname,
    ) = words["declined"]
    assert [genitive, instrumental] == [
        names.case_forms(given_name)[case] for case in (1, 4)
    ]
    assert (genitive_surname, feminine_surname) == (surname + "а", surname + "ой")
    given_name, surname, *_, dative, dative_surname = words["unlisted"]
    assert (dative, dative_surname) == (names.case_forms(given_name)[2], surname + "у")


@pytest.mark.parametrize(
    "forms",
    [
        "иван ивана ивану ивана иваном иване",
        "павел павла павлу павла павлом павле",
        "юрий юрия юрию юрия юрием юрии",
        "ольга ольги ольге ольгу ольгой ольге",
        "мария марии марии марию марией марии",
    ],
)
def test_russian_given_name_declension(forms):
    assert names.case_forms(forms.split()[0]) == forms.split()


def test_recall_and_precision_on_synthetic_people_and_places(spark):
    rng = random.Random(0)

    def make_name() -> str:
        return "".join(
            rng.choice("bdgklmnrstvz") + rng.choice("aeiou") for _ in range(4)
        ).title()

    annotated = []
    for _ in range(200):
        person, place = (
            f"{{{make_name()}}} {{{make_name()}}}",
            f"{make_name()} {make_name()}",
        )
        annotated += [
            template.format(person)
            for template in rng.choices(PERSON_TEMPLATES, k=rng.randint(1, 6))
        ]
        annotated += [
            template.format(place)
            for template in rng.choices(NON_PERSON_TEMPLATES, k=rng.randint(1, 6))
        ]
    outcomes = [
        outcome
        for pair in zip(annotated, replace(spark, annotated))
        for outcome in replacement_outcomes(*pair)
    ]
    true_pos, false_neg, false_pos = map(
        outcomes.count, [(True, True), (True, False), (False, True)]
    )
    recall = true_pos / (true_pos + false_neg)
    precision = true_pos / (true_pos + false_pos)
    print(f"recall {recall:.3f}, precision {precision:.3f}")
    assert recall >= 0.9 and precision >= 0.98
