"""Tests for column functions. All contacts, secrets and malformed strings are synthetic."""

import datetime
import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaylog.functions import filters, lists, text, times, vectors
from quaylog.operators.columns import with_json_fields
from tests import brute_force
from tests.made_up_tables import (
    INVALID_JSON_OBJECTS,
    EDGE_CASE_EVENT_TIMES,
    INVALID_EVENT_TIMES,
)
from tests.support import evaluate_column_function, create_dataframe, rows

few_large_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def batches_of(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=30, max_size=60)


def texts_from(*fragments: str) -> st.SearchStrategy:
    return st.lists(st.sampled_from(fragments), max_size=10).map("".join)


def assert_function_outputs(spark, function, cases: dict) -> None:
    assert dict(zip(cases, evaluate_column_function(spark, function, cases))) == cases


def test_mask_contacts(spark):
    cases = {
        "call +999 55 555 0123 now": "call +**** now",
        "due 2025-03-05": "due ****",
        "ref 1234567": "ref 1234567",
        "a.b@example.org, c@d": "****, c@d",
        "연락처010-5555-0123": "연락처010-****",
        "": "",
        None: None,
    }
    assert_function_outputs(spark, text.mask_contacts, cases)


@few_large_examples
@given(
    batches_of(
        texts_from(
            "0123", "７", "+", "-", " ", "\n", "\u00a0", "a@b.c", "@", ".", "_", "한"
        )
    )
)
def test_mask_contacts_matches_reference_implementation(spark, texts):
    assert evaluate_column_function(spark, text.mask_contacts, texts) == list(
        map(brute_force.masked, texts)
    )


def test_mask_contacts_handles_very_long_word(spark):
    word = "x" * 2_000_000
    assert evaluate_column_function(
        spark, text.mask_contacts, [f"{word} a@example.org"]
    ) == [f"{word} ****"]


def test_tokenizers(spark):
    message = "Crane crane, ok\u3000지연 lot_1 İzmir"
    expected = {
        text.keywords: ["crane", "crane", "lot_1", "zmir"],
        text.words: ["Crane", "crane,", "ok", "지연", "lot_1", "İzmir"],
        text.search_tokens: [
            "crane",
            "crane",
            "ok",
            "지연",
            "lot",
            "1",
            "İzmir".lower(),
        ],
    }
    for tokenizer, tokens in expected.items():
        assert_function_outputs(
            spark, tokenizer, {message: tokens, " ": [], None: None}
        )


def test_slugs(spark):
    name = "[Ops] North Yard"
    assert_function_outputs(
        spark, text.dash_slug, {name: "Ops-North-Yard", "a--b -": "a-b", "부두": ""}
    )
    assert_function_outputs(
        spark,
        text.underscore_slug,
        {f" {name}\n": "_Ops_North_Yard", "x" * 70: "x" * 64},
    )
    assert evaluate_column_function(
        spark, text.underscore_slug, ["a" + " " * 500_000 + "b"]
    ) == ["a_b"]
    assert_function_outputs(spark, text.space_slug, {name: "[Ops]_North_Yard"})


def test_file_keys_are_path_safe_and_unique(spark):
    names = ["부두", "창고", "", "..", "_a", "a", "A", "a ", "a/b", "긴" * 500]
    keys = evaluate_column_function(spark, text.file_key, names)
    assert len({key.lower() for key in keys}) == len(names)
    assert all(re.fullmatch(r"[A-Za-z0-9][\w.-]{0,99}", key) for key in keys)


def test_parse_minute_requires_valid_timestamp_in_exact_format(spark):
    valid_cases = {
        value: datetime.datetime.fromisoformat(value) for value in EDGE_CASE_EVENT_TIMES
    }
    assert_function_outputs(
        spark, times.parse_minute, valid_cases | dict.fromkeys(INVALID_EVENT_TIMES)
    )


def test_parse_iso_handles_format_variants(spark):
    timestamp = datetime.datetime(2025, 3, 9, 2, 30, 5)
    cases = {
        "2025-03-09T02:30:05": timestamp,
        "2025-03-09 02:30:05Z": timestamp,
        "2025-03-09T06:30:05+04:00": timestamp,
        "2025-03-09T02:30:05.1234567Z": timestamp.replace(microsecond=123456),
        "2025-03-09T02:30": None,
        "2025-03-09T02:30:60": None,
    }
    assert_function_outputs(
        spark, lambda value: times.utc_ntz_to_instant(times.parse_iso(value)), cases
    )


def test_timestamps_are_formatted_in_utc(spark):
    timestamps = [
        datetime.datetime(1969, 12, 31, 23, 59, 59, 250, tzinfo=datetime.timezone.utc)
    ]
    assert evaluate_column_function(spark, times.utc_text, timestamps, "timestamp") == [
        "1969-12-31T23:59:59"
    ]
    with_microseconds = evaluate_column_function(
        spark, times.precise_utc_text, timestamps, "timestamp"
    )
    assert with_microseconds == ["1969-12-31T23:59:59.000250Z"]


@pytest.mark.parametrize(
    "period, day, bounds",
    [
        ("weekly", "2025-01-05", ["2024-12-30", "2025-01-05"]),
        ("weekly", "2025-01-06", ["2025-01-06", "2025-01-12"]),
        ("monthly", "2024-02-29", ["2024-02-01", "2024-02-29"]),
    ],
)
def test_period_containing_returns_date_bounds(spark, period, day, bounds):
    (actual,) = evaluate_column_function(
        spark, lambda value: times.period_containing(F.to_date(value), period), [day]
    )
    assert [str(actual["start_date"]), str(actual["end_date"])] == bounds


def test_period_containing_rejects_unknown_period(spark):
    with pytest.raises(ValueError, match="yearly"):
        times.period_containing(F.current_date(), "yearly")


def test_from_any_list_parses_supported_formats(spark):
    cases = dict.fromkeys(
        ['["a", "b"]', "['a', 'b']", "a,b", "a, b", " a ,,b,"], ["a", "b"]
    )
    cases |= dict.fromkeys(["[]", "", " ", None], [])
    cases |= {"""["it's", 'x, y']""": ["it's", "x, y"], "['a', 'cut": ["['a'", "'cut"]}
    assert_function_outputs(spark, lists.from_any_list, cases)


@few_large_examples
@given(
    batches_of(
        st.lists(texts_from("a", ",", '"', "'", "\\", "\n", " ", "]", "🚢"), max_size=3)
    )
)
def test_json_list_round_trip(spark, items):
    def round_trip(value):
        return lists.from_json_list(lists.to_json_list(value))

    assert evaluate_column_function(spark, round_trip, items, "array<string>") == items


def test_very_long_list_is_parsed_without_truncation(spark):
    items = [f'item "{number}"' for number in range(50_000)]
    assert evaluate_column_function(
        spark, lists.from_any_list, [json.dumps(items)]
    ) == [items]


def parse_members(spark, payloads: list[str]) -> list[tuple]:
    df = create_dataframe(
        spark, "body string", *({"body": payload} for payload in payloads)
    )
    field_types = {"s": "string", "n": "bigint", "l": "array<string>"}
    return rows(
        with_json_fields(df, "body", field_types).select("is_object", *field_types)
    )


def test_json_fields_are_null_on_type_mismatch(spark):
    cases = {
        '\n {"s": "17", "n": -0, "l": []}\n': (True, "17", 0, []),
        '{"s": 17, "n": "17", "l": "[]"}': (True, None, None, None),
        '{"s": {"s": "x"}, "n": 1.0, "l": ["a", null]}': (True, None, None, None),
        '{"S": "x", "n": 99999999999999999999, "l": ["a", 1]}': (
            True,
            None,
            None,
            None,
        ),
        '{"s": 1, "s": "last", "n": 2, "seal": 5}': (True, "last", 2, None),
        r'{"s": "\u0022 \" \\", "l": ["\u0022 \" \\", " "]}': (
            True,
            '" " \\',
            None,
            ['" " \\', " "],
        ),
        '{"\\u0073": "\\ud83d\\udea2"}': (True, "🚢", None, None),
    }
    assert parse_members(spark, list(cases)) == list(cases.values())


EDGE_CASE_STRINGS = texts_from('"', "\\", " ", "1", "[]", ",", "\n", "한")
JSON_VALUES = st.recursive(
    EDGE_CASE_STRINGS | st.integers(-9, 9) | st.sampled_from([None, True, 1.5]),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(EDGE_CASE_STRINGS, children, max_size=2),
    max_leaves=3,
)


@few_large_examples
@given(batches_of(JSON_VALUES), st.sampled_from([None, 1]))
def test_json_fields_match_standard_library_parser(spark, values, indent):
    objects = [dict.fromkeys("snl", value) for value in values]
    payloads = [json.dumps(obj, indent=indent) for obj in objects]
    expected = []
    for obj in objects:
        string, number, items = map(
            brute_force.member, [obj] * 3, "snl", [str, int, list]
        )
        only_strings = all(isinstance(item, str) for item in items or [])
        expected.append((True, string, number, items if only_strings else None))
    assert parse_members(spark, payloads) == expected

    df = create_dataframe(
        spark, "body string", *({"body": payload} for payload in payloads)
    )
    variant_json_df = with_json_fields(df, "body", {"s": "variant"}).select(
        F.to_json("s")
    )
    assert [
        json.loads(payload or "null") for (payload,) in rows(variant_json_df)
    ] == values


def test_is_object_requires_single_complete_json_object(spark):
    valid_json = '{"s": "x"}'
    suffixes = [" x", ",", "]", "] {}", ', {"seal": 0}]', "\n" + valid_json]
    payloads = [
        *INVALID_JSON_OBJECTS,
        None,
        '"{"',
        f"[{valid_json}]",
        '{"n": NaN}',
        *(valid_json + s for s in suffixes),
    ]
    assert set(parse_members(spark, payloads)) == {(False, None, None, None)}


@pytest.mark.parametrize(
    "pattern, ignore_case, matching, others",
    [
        ("North", False, ["a North b"], ["north"]),
        ("north", True, ["NORTH Yard"], ["nor th"]),
        ("é", True, ["café"], ["CAFÉ"]),
        ("a_c", False, ["abc", "a\nc", "a🚢c"], ["ac", "abbc"]),
        ("a%b%a", False, ["aba", "xa\nb a"], ["ab", "baa"]),
        ("\\.", False, ["\\."], [".", "\\x"]),
        ("", False, ["", "x"], []),
    ],
)
def test_wildcard_patterns(spark, pattern, ignore_case, matching, others):
    cases = dict.fromkeys(matching, True) | dict.fromkeys(others, False)
    assert_function_outputs(
        spark,
        lambda value: filters.contains_like_pattern(value, pattern, ignore_case),
        cases,
    )


def test_unit_vectors(spark):
    input_vectors = [[3e20, -4e20], [0.0, 0.0], None]
    normalized, zero, missing = evaluate_column_function(
        spark, vectors.unit_vector, input_vectors, "array<float>"
    )
    assert (normalized, zero, missing) == (pytest.approx([0.6, -0.8]), [0.0, 0.0], None)
    nonzero_flags = evaluate_column_function(
        spark, vectors.has_direction, input_vectors, "array<float>"
    )
    assert nonzero_flags == [True, False, False]
