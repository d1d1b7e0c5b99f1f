"""Helpers for adding, decoding and selecting columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quaylog.functions import json_values
from quaylog.functions.lists import from_any_list, to_comma_list, to_json_list

LIST_STYLES = {"json": to_json_list, "comma": to_comma_list}


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a regular column's expression into every filter that uses it. Generator
    output cannot be inlined, so the columns are passed through a single-row generator.
    """
    computed_struct = F.struct(
        *(column.alias(name) for name, column in columns.items())
    )
    return df.select("*", F.inline(F.array(computed_struct)))


def with_json_fields(
    df: DataFrame,
    json_col: str,
    field_types: Mapping[str, str],
    flagged: Sequence[str] = (),
) -> DataFrame:
    """Extract fields from the JSON object in `json_col`; `field_types` maps names to Spark types.

    Missing fields and type mismatches yield null. is_object indicates whether the entire string is
    a single JSON object; if not, all fields are null. For each field in `flagged`, has_<name>
    indicates whether it has a non-null value of any type.
    """
    parsed_df = with_computed(
        df, _json=json_values.parse_json_variant(json_col, field_types)
    )
    validated_df = with_computed(
        parsed_df, is_object=json_values.is_single_json_object(json_col, "_json")
    )
    objects_df = validated_df.withColumn(
        "_json", F.when(F.col("is_object"), F.col("_json"))
    )
    field_cols = {
        name: json_values.get_json_field("_json", name, data_type)
        for name, data_type in field_types.items()
    }
    flag_cols = {
        f"has_{name}": json_values.has_non_null_field("_json", name) for name in flagged
    }
    array_fields = [
        name for name, data_type in field_types.items() if data_type == "array<string>"
    ]
    validated_arrays = {
        name: json_values.nullify_if_contains_null(name) for name in array_fields
    }
    return (
        objects_df.withColumns({**field_cols, **flag_cols})
        .withColumns(validated_arrays)
        .drop("_json")
    )


def with_json_field(
    df: DataFrame, json_col: str, field: str, data_type: str, output_col: str
) -> DataFrame:
    """Extract one field from the JSON object in `json_col` into `output_col`."""
    parsed_df = with_json_fields(df, json_col, {field: data_type})
    return parsed_df.select(*df.columns, F.col(field).alias(output_col))


def decode_lists(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Parse the named string columns into arrays, accepting any supported list encoding."""
    return df.withColumns({name: from_any_list(F.col(name)) for name in col_names})


def encode_lists(df: DataFrame, style: str) -> DataFrame:
    """Serialize every array column to a string in "json" or "comma" style."""
    encode = LIST_STYLES[style]
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: encode(F.col(name)) for name in array_cols})


def select_existing(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Select the named columns, skipping any that do not exist."""
    existing_cols = set(df.columns)
    return df.select(*(name for name in col_names if name in existing_cols))


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
