"""Schema inference for loading folders of CSV files as typed tables.

Spark infers types from the filtered records only, since one repeated header would make every column
a string. Inferred types apply only if lossless, because Spark treats "3F" and "1,2" as numbers.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from quaylog import filesystem
from quaylog.functions.text import or_empty, parse_integer
from quaylog.functions.times import parse_date, parse_date_or_time
from quaylog.sinks.csv_files import write_csv
from quaylog.sinks.parquet import replace_table
from quaylog.sources.csv_files import (
    export_reader,
    get_field_by_name,
    read_csv_export,
    read_records_with_headers,
)
from quaylog.workspace import scratch_folder

_INFERENCE_OPTIONS = {
    "inferSchema": True,
    "preferDate": False,
    "timestampFormat": "yyyy-MM-dd[[ ]['T']HH:mm[:ss]]",
}
_TYPE_CATEGORIES = {
    "boolean": "boolean",
    "long": "integer",
    "decimal": "number",
    "double": "number",
    "date": "date",
    "timestamp_ntz": "timestamp",
    "string": "text",
}
_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Enough decimal places to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def load_csv_folder(
    spark: SparkSession, folder: str, table_path: str, landed: bool = False
) -> DataFrame:
    """Overwrite a table with the records from a folder of CSV files, and return it.

    The table has `file_path` and one column per name found in any header, in name order. Blank
    lines, repeated headers and records that do not match their header are skipped. A column is cast
    to boolean, bigint, decimal, double, date or timestamp_ntz if all its values parse as that type,
    and stays a string otherwise. Empty or duplicate names (case-insensitive) get a numeric suffix;
    the original name is always kept in the "header" column metadata.
    """
    headers, records = read_records_with_headers(spark, folder, landed)
    data_rows = records.filter(F.transform("fields", or_empty) != F.col("header"))
    fields = (
        get_field_by_name(name).alias(f"field_{index}")
        for index, name in enumerate(headers)
    )
    raw = data_rows.select("file_path", *fields)
    with scratch_folder(spark) as scratch:
        path = f"{scratch}/records"
        write_csv(raw, path)
        reader = export_reader(spark).options(**_INFERENCE_OPTIONS)
        _, *inferred_fields = reader.csv(filesystem.literal(path)).schema
        raw = read_csv_export(spark, path, raw.schema.toDDL())
        column_specs = zip(
            _typed_columns(raw, inferred_fields), _column_names(headers), headers
        )
        columns = (
            value.alias(name, metadata={"header": header})
            for value, name, header in column_specs
        )
        replace_table(raw.select("file_path", *columns), table_path)
    return spark.read.parquet(filesystem.literal(table_path))


def describe_records(table: DataFrame) -> DataFrame:
    """Convert an inferred table to a fixed schema with all values as strings.

    The output columns are `file_path`, `column_names`, `column_kinds` and `field_values`.
    """
    _, *fields = table.schema
    array_items = {
        "column_names": [F.lit(field.metadata["header"]) for field in fields],
        "column_kinds": [
            F.lit(_TYPE_CATEGORIES[field.dataType.typeName()]) for field in fields
        ],
        "field_values": [
            _as_text(F.col(str(i)), field) for i, field in enumerate(fields)
        ],
    }
    arrays = (
        F.array(*items).cast("array<string>").alias(name)
        for name, items in array_items.items()
    )
    return table.toDF("file_path", *map(str, range(len(fields)))).select(
        "file_path", *arrays
    )


def _typed_columns(
    raw: DataFrame, inferred_fields: Sequence[StructField]
) -> list[Column]:
    """Return each column's first candidate cast that parses all values, falling back to string."""
    candidates = [
        (field.name, cast)
        for field in inferred_fields
        for cast in _candidate_casts(field)
    ]
    checks = (F.count(cast) == F.count(name) for name, cast in candidates)
    _, *results = raw.agg(F.count("*"), *checks).first()
    selected = dict(
        reversed(
            [candidate for candidate, is_valid in zip(candidates, results) if is_valid]
        )
    )
    return [selected.get(field.name, F.col(field.name)) for field in inferred_fields]


def _candidate_casts(field: StructField) -> list[Column]:
    """Return the strict casts to try for a field's inferred type, narrowest first."""
    text = F.col(field.name)
    match field.dataType.typeName():
        case "boolean":
            return [F.when(text.isin("true", "false"), text == "true")]
        case "integer" | "long":
            return [parse_integer(text)]
        case "decimal" | "double":
            as_decimal = F.when(
                text.rlike(r"\A[+-]?\d+\z"), text.try_cast("decimal(38, 0)")
            )
            as_double = text.try_cast("double")
            return [
                as_decimal,
                F.when(
                    text.rlike(_NUMBER_PATTERN) & (F.abs(as_double) < math.inf),
                    as_double,
                ),
            ]
        case "timestamp" | "timestamp_ntz":
            return [parse_date(text), parse_date_or_time(text)]
    return []


def _column_names(headers: Sequence[str]) -> list[str]:
    names, used_names = [], {"", "file_path"}
    for position, name in enumerate(headers, start=1):
        while name.lower() in used_names:
            name = f"{name}_{position}"
        names.append(name)
        used_names.add(name.lower())
    return names


def _as_text(value: Column, field: StructField) -> Column:
    if field.dataType.typeName() == "double":
        return F.call_function("format_number", value, F.lit(_PLAIN_DECIMAL_FORMAT))
    return value.cast("string")
