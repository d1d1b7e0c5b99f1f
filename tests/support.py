"""Test helpers for comparing results and reading the store's tables without Spark."""

import csv
import datetime
import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from quaylog.filesystem import SUPERSEDED
from quaylog.schemas import TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def create_dataframe(
    spark: SparkSession, schema: str, *records: dict, **defaults
) -> DataFrame:
    """Create a DataFrame from dicts. Missing fields fall back to `defaults`, then to null."""
    fields = (field.split() for field in schema.split(","))
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in fields}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([defaults | row for row in records], arrow_schema)
    )


def evaluate_column_function(
    spark: SparkSession, function: Callable, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results."""
    df = create_dataframe(
        spark, f"value {data_type}", *({"value": value} for value in values)
    )
    return [result for (result,) in rows(df.select(function(df["value"])))]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in order, converting timezone-aware timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(map(_strip_timezone, column.to_pylist()) for column in table.columns))
    )


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving row order."""
    return [dict(zip(df.columns, row)) for row in rows(df)]


def assert_same_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float tolerance."""
    actual_rows, expected_rows = (
        sorted(side, key=_sort_key) for side in (rows(result), expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _values_match(left, right), f"found {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs, normalizing type details that differ between engines."""
    return [(field.name, _type_name(field.type)) for field in table.schema]


def lay_out(folder: str, files: dict[str, str]) -> None:
    """Write files under `folder` from a mapping of relative path to text."""
    for name, text in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def list_data_files(folder: str | Path, suffix: str = "") -> list[Path]:
    """List files under `folder` in path order, excluding hidden and superseded files."""
    current_paths = (
        path
        for path in Path(folder).rglob(f"*{suffix}")
        if SUPERSEDED not in path.parts
    )
    files = (path for path in current_paths if path.is_file())
    return sorted(path for path in files if not path.name.startswith((".", "_")))


def snapshot_files(folder: str | Path) -> dict[Path, tuple[int, bytes]]:
    """Return the modification time and contents of each data file under `folder`."""
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in list_data_files(folder)
    }


def get_changed_folders(before: dict, after: dict) -> set[Path]:
    """Return the folders whose files differ between two snapshots."""
    return {path.parent for path, _ in before.items() ^ after.items()}


def read_json_records(folder: str | Path) -> list[dict]:
    """Read the records from all JSON Lines files under `folder`."""
    files = list_data_files(folder, ".jsonl")
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]


def read_csv_records(folder: str | Path) -> tuple[list[str], list[list[str]]]:
    """Read all CSV files under `folder`, returning the shared header and records in file order."""
    headers, records = set(), []
    for path in list_data_files(folder, ".csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *file_records = csv.reader(file, strict=True)
        headers.add(tuple(header))
        records += file_records
    (header,) = headers
    return list(header), records


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the first scan's row count. `df` must have been collected with AQE disabled."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def _strip_timezone(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)
