"""Parsing and serialization of string arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNESCAPED_STRING = r'"([^"\\\x00-\x1f]*+)"'
_DOUBLE_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_SINGLE_QUOTED = _DOUBLE_QUOTED.replace('"', "'")
_LENIENT_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}


def coalesce_to_empty_array(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array().cast("array<string>"))


def from_json_list(text: Column) -> Column:
    """Parse a JSON array of strings, returning an empty array for any other input."""
    # JSON parser setup costs more than reading a short list, so use it only for input with escapes.
    regex_items = F.regexp_extract_all(text, F.lit(_UNESCAPED_STRING), 1)
    items = F.when(_is_list(text, _UNESCAPED_STRING), regex_items)
    items = items.when(
        _is_list(text, _DOUBLE_QUOTED), F.from_json(text, "array<string>")
    )
    return coalesce_to_empty_array(items)


def from_any_list(text: Column) -> Column:
    """Parse ``["a", "b"]``, ``['a', 'b']``, ``a,b`` or ``a, b`` into trimmed, non-empty items.

    Input that is not a well-formed bracketed list, such as a truncated one, is split on commas.
    """
    is_bracketed = _is_list(text, f"(?:{_DOUBLE_QUOTED}|{_SINGLE_QUOTED})")
    json_items = F.when(
        is_bracketed, F.from_json(text, "array<string>", _LENIENT_JSON_OPTIONS)
    )
    items = F.coalesce(json_items, F.split(text, ","))
    return coalesce_to_empty_array(
        F.array_remove(F.transform(items, lambda item: F.trim(item)), "")
    )


def _is_list(text: Column, item_pattern: str) -> Column:
    return text.rlike(
        rf"(?s)\A\s*\[\s*(?:{item_pattern}\s*(?:,\s*{item_pattern}\s*)*+)?\]\s*\z"
    )


def to_json_list(items: Column) -> Column:
    """Serialize an array as JSON. A null array becomes ``[]``."""
    return F.to_json(coalesce_to_empty_array(items))


def to_comma_list(items: Column) -> Column:
    """Join the non-null items with a comma and a space. A null array stays null."""
    return F.array_join(items, ", ")
