"""CSV exports that round-trip losslessly through `read_csv_export`."""

from functools import partial

from pyspark.sql import DataFrame

from quaylog.sinks.loads import replace_folder, write_load


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite an export with RFC 4180 files, each with a header. Nulls are unquoted empty fields.

    Sort order is preserved across files read in name order, so no export needs a single partition.
    """
    replace_folder(rows.sparkSession, folder, partial(_save, rows))


def append_csv(rows: DataFrame, root: str, load_id: str) -> None:
    """Append CSV files as a new load, unless a load with this ID is already committed."""
    write_load(rows.sparkSession, root, load_id, partial(_save, rows))


def _save(rows: DataFrame, folder: str) -> None:
    rows.write.csv(
        folder,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
