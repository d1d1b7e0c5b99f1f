"""Strictly typed field extraction from JSON strings.

``from_json`` with a plain schema is lenient: it coerces the number 17 to the string "17" and
accepts single quotes. This module parses JSON as a variant, which preserves each value's JSON type,
and casts a field only if it has the expected type.

Spark's parsers also ignore trailing content after the first value. To detect it, the input is
wrapped in an array whose second element is a sentinel (``seal``) holding the hash of the input.
The sentinel is at the expected index only if the input was exactly one JSON value.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_VARIANT_TYPES = {
    "string": ["STRING"],
    "int": ["BIGINT"],
    "bigint": ["BIGINT"],
    "array<string>": ["ARRAY<STRING>", "ARRAY<VOID>"],
}


def parse_json_variant(json_col: str, field_names: Iterable[str]) -> Column:
    """Parse `json_col` into the variant that this module's functions take as `variant_col`."""
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(',{"seal":'), F.hash(json_col), F.lit("}]")
    )
    # Variants reject duplicate keys. The slower from_json accepts them and keeps the last value.
    fields = ", ".join(f"`{name}` variant" for name in [*field_names, "seal"])
    fallback = F.from_json(
        wrapped_json, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS
    )
    return F.coalesce(F.try_parse_json(wrapped_json), F.to_variant_object(fallback))


def is_single_json_object(json_col: str, variant_col: str) -> Column:
    """Check whether the input is exactly one JSON object. Never returns null."""
    has_sentinel = F.equal_null(
        F.try_variant_get(variant_col, "$[1].seal", "int"), F.hash(json_col)
    )
    return has_sentinel & F.regexp_like(
        F.substring_index(json_col, "{", 1), F.lit(r"\A\s*\z")
    )


def get_json_field(variant_col: str, name: str, data_type: str = "variant") -> Column:
    """A member as a variant, string, int, bigint or array<string>; null if it is anything else."""
    value = F.try_variant_get(variant_col, f"$[0].{name}", data_type)
    if data_type == "variant":
        return value
    type_matches = F.schema_of_variant(get_json_field(variant_col, name)).isin(
        _VARIANT_TYPES[data_type]
    )
    return F.when(type_matches, value)


def has_non_null_field(variant_col: str, name: str) -> Column:
    """Check whether a field exists and is not JSON null."""
    return (
        F.coalesce(
            F.schema_of_variant(get_json_field(variant_col, name)), F.lit("VOID")
        )
        != "VOID"
    )


def nullify_if_contains_null(array_col: str) -> Column:
    """Return the array, or null if it has null elements, which a variant string array allows."""
    # When the value is absent, array_contains returns null if and only if the array has a null.
    return F.nvl2(
        F.array_contains(F.array_remove(array_col, ""), ""), array_col, F.lit(None)
    )
