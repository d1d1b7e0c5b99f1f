"""Read folders of RFC 4180 CSV files with Spark, without a shuffle.

A single-step read would merge files with different headers by position, and an unterminated quote
would consume the records after it. For external files, Spark's CSV source therefore only splits the
input into records, and ``from_csv`` parses each record against its own file's header.
"""

import csv
import io
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from quaylog import filesystem
from quaylog.operators.columns import with_computed
from quaylog.session import task_count
from quaylog.sources.listing import FileSet, find_files, input_file_path
from quaylog.sources.tables import empty_table
from quaylog.workspace import broadcast_if_fits, materialize

# An explicit line separator stops the parser from normalizing line breaks inside quotes.
_RFC_4180_OPTIONS = {"multiLine": "true", "escape": '"', "lineSep": "\n"}

# Unicode noncharacters used as sentinels. The first is the null value, so quoted empty fields are
# not read as null. The second marks the end of a record, to tell missing fields from empty ones.
_NOT_A_VALUE, _END = "\uffff", "\ufffe"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\n]*+)'


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    by_header: bool,
    landed: bool = False,
) -> DataFrame:
    """Read a folder's ``*.csv`` files, returning `file_path` and `columns` as strings.

    With `by_header`, columns are resolved by name from each file's header, and missing columns are
    null. Otherwise they are resolved by position and a header is treated as a regular record.
    There is no limit on record length. Records with the wrong number of fields and lines with an
    unterminated quote are skipped. Empty fields are null, and whitespace is not trimmed.
    """
    if by_header:
        _, records_df = read_records_with_headers(spark, folder, landed)
        return records_df.select(
            "file_path", *(get_field_by_name(name).alias(name) for name in columns)
        )
    records_df = _read_raw_records(
        spark, _find_csv_files(spark, folder, landed), after_header=False
    )
    parsed_df = _parse_fields(records_df, F.lit(len(columns)), len(columns))
    field_cols = (F.col("fields")[i].alias(name) for i, name in enumerate(columns))
    return parsed_df.select("file_path", *field_cols)


def read_records_with_headers(
    spark: SparkSession, folder: str, landed: bool = False
) -> tuple[list[str], DataFrame]:
    """Return a folder's sorted column names and its records (`file_path`, `header`, `fields`)."""
    files = _find_csv_files(spark, folder, landed)
    files_df = files.read(spark.read.format("binaryFile")).withColumn(
        "location", input_file_path()
    )
    files_df = files_df.select("file_path", "location").coalesce(task_count(spark))
    headers_df = materialize(
        files_df.mapInArrow(_read_headers, "file_path string, header array<string>")
    )
    distinct_headers = [
        header for (header,) in headers_df.select("header").distinct().collect()
    ]
    records_df = _read_raw_records(spark, files, after_header=True)
    joined_df = records_df.join(broadcast_if_fits(headers_df), "file_path")
    parsed_df = _parse_fields(
        joined_df, F.size("header"), max(map(len, distinct_headers), default=0)
    )
    return sorted({name for header in distinct_headers for name in header}), parsed_df


def get_field_by_name(name: str) -> Column:
    """Return the first field whose header is `name`, or null if the file has no such column."""
    return F.get("fields", F.array_position("header", name).cast("int") - 1)


def export_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader configured for `write_csv` output."""
    return spark.read.options(**_RFC_4180_OPTIONS, header=True, nullValue=_NOT_A_VALUE)


def read_csv_export(
    spark: SparkSession, folders: str | Sequence[str], schema: str
) -> DataFrame:
    """Read `write_csv` output losslessly. A missing export is treated as an empty table."""
    paths = [folders] if isinstance(folders, str) else folders
    existing = [
        filesystem.literal(path) for path in paths if filesystem.exists(spark, path)
    ]
    return (
        export_reader(spark).csv(existing, schema)
        if existing
        else empty_table(spark, schema)
    )


def _find_csv_files(spark: SparkSession, folder: str, landed: bool) -> FileSet:
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    return find_files(spark, folder, "*.csv", recursive=False, landed=landed)


def _read_raw_records(
    spark: SparkSession, files: FileSet, after_header: bool
) -> DataFrame:
    """Return `file_path` and the unparsed `record` text.

    The schema has one data column, so Spark puts multi-field records in the corrupt record column.
    """
    reader = spark.read.format("csv").schema("only string, text string")
    options = {
        "header": after_header,
        "columnNameOfCorruptRecord": "text",
        **_RFC_4180_OPTIONS,
    }
    records_df = files.read(reader.options(**options))
    text = F.col("text")
    single_field = F.regexp_replace("only", r"\r\z", "")
    requoted = F.concat(
        F.lit('"'), F.replace(single_field, F.lit('"'), F.lit('""')), F.lit('"')
    )
    is_blank_line = text.isNull() & F.col("only").eqNullSafe("\r")

    # Split the lines consumed by an unterminated quote into separate records.
    has_unclosed_quote = text.contains("\n") & ~text.rlike(
        rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\z"
    )
    unsplit = F.array(F.coalesce(text, requoted, F.lit('""')))
    record = F.explode(
        F.when(has_unclosed_quote, F.split(text, r"\r?\n")).otherwise(unsplit)
    )
    return records_df.filter(~is_blank_line).select("file_path", record.alias("record"))


def _parse_fields(
    records_df: DataFrame, num_fields: Column, max_fields: int
) -> DataFrame:
    """Parse `record` into a `fields` array, keeping records with exactly `num_fields` fields."""
    field_names = [f"field_{i}" for i in range(max_fields + 1)]
    schema = ", ".join(f"{name} string" for name in field_names)
    parsed = F.from_csv(
        F.concat("record", F.lit(f",{_END}")), schema, _RFC_4180_OPTIONS
    )
    fields = F.array(*(f"parsed.{name}" for name in field_names))
    valid_df = with_computed(records_df, parsed=parsed).filter(
        F.get(fields, num_fields) == _END
    )
    return valid_df.withColumn("fields", F.slice(fields, 1, num_fields)).drop(
        "record", "parsed"
    )


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each file's header directly, since Spark's sources would read the entire file."""
    open_folder = cache(filesystem.open_in_task)

    def read_header(location: str) -> list[str]:
        folder, _, name = location.rpartition("/")
        fs, root = open_folder(folder)
        with fs.open_input_stream(f"{root}/{name}") as file:
            head = io.TextIOWrapper(file, "utf-8-sig", "replace", "").read(
                csv.field_size_limit()
            )
        return next(filter(None, csv.reader(io.StringIO(head, newline=""))), [])

    for paths, locations in (batch.columns for batch in batches):
        headers = pa.array(
            map(read_header, locations.to_pylist()), pa.list_(pa.string())
        )
        yield pa.record_batch({"file_path": paths, "header": headers})
