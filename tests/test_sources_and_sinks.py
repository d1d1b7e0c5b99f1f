"""Tests for file and table sources and sinks. All logs and malformed files are synthetic."""

import csv
import gzip
import io
import random
import re
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from quaylog.sinks import loads, pdf
from quaylog.sinks.csv_files import write_csv
from quaylog.sinks.files import write_files
from quaylog.sinks.parquet import replace_table
from quaylog.sinks.tables import AppendTable
from quaylog.sources.csv_files import read_csv_export, read_csv_folder
from quaylog.sources.listing import (
    ENTRIES_PER_BATCH,
    list_files,
    list_tree,
    read_latest,
)
from quaylog.workspace import scratch_folder, shared_folder
from tests.made_up_tables import GROUPS, TEXTS
from tests.support import (
    assert_same_rows,
    read_csv_records,
    create_dataframe,
    lay_out,
    get_physical_plan,
    rows,
    snapshot_files,
)

TWO_COLUMN_SCHEMA = "a string, b string"


def test_csv_export_round_trips_and_is_standard_csv(spark, root):
    values = [*TEXTS, *GROUPS, "\r", '"', " "]
    df = create_dataframe(
        spark,
        TWO_COLUMN_SCHEMA,
        *({"a": value, "b": value} for value in values),
        {"a": "x"},
        {},
    )
    write_csv(df, root)
    assert_same_rows(read_csv_export(spark, root, TWO_COLUMN_SCHEMA), rows(df))
    expected = [*([value, value] for value in values), ["x", ""], ["", ""]]
    assert read_csv_records(root) == (["a", "b"], expected)


def test_missing_export_reads_as_empty_and_empty_export_has_header(spark, root):
    write_csv(read_csv_export(spark, f"{root}/missing", TWO_COLUMN_SCHEMA), root)
    assert read_csv_records(root) == (["a", "b"], [])


def test_csv_folder_skips_malformed_records_and_unrelated_files(spark, root):
    files = {
        "_1.csv": '\ufeffb,a\r\n"x\r\ny"," 1\r"\n\nshort\r\n1,2,3\r\n"",last',
        "2.csv": "a,b",
        "3.csv": "",
        "4.csv.tmp": "a,b\n1,2\n",
        "old/5.csv": "a,b\n1,2\n",
    }
    lay_out(root, files)
    df = read_csv_folder(spark, root, ["a", "b", "c"], by_header=True)
    assert re.findall(r"FileScan \w+|\bExchange|Window", get_physical_plan(df)) == [
        "FileScan csv"
    ]
    assert_same_rows(
        df, [("_1.csv", " 1\r", "x\r\ny", None), ("_1.csv", "last", None, None)]
    )
    assert df.count() == 2


def test_reads_single_column_csv(spark, root):
    lay_out(root, {"a.csv": 'plain\r\n\r\n"x, ""y"""\r\n""\r\ntwo,fields\r\n'})
    df = read_csv_folder(spark, root, ["a"], by_header=False, landed=True)
    assert rows(df.select("a")) == [("plain",), ('x, "y"',), (None,)]


def test_invalid_utf8_bytes_do_not_drop_csv_records(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"a,b\ncaf\xe9,1\nshort\xff\nfine,2\n")
    df = read_csv_folder(spark, str(tmp_path), ["a"], by_header=True)
    assert rows(df.select("a")) == [("caf\N{REPLACEMENT CHARACTER}",), ("fine",)]


@pytest.mark.parametrize("ending", ["", 'quoted,"x, y"\n"two\nlines","""z"""\n'])
def test_unclosed_quote_drops_only_the_malformed_record(spark, root, ending):
    valid_rows = [(f"r{i}", '5" pipe' if i == 70 else "ok") for i in range(100)]
    lines = [
        'first,"a\n\nb"',
        'broken,"never closed',
        *map(",".join, valid_rows),
        ending,
    ]
    lay_out(root, {"a.csv": "\n".join(lines)})
    trailing_rows = [("quoted", "x, y"), ("two\nlines", '"z"')] if ending else []
    df = read_csv_folder(spark, root, ["a", "b"], by_header=False).drop("file_path")
    assert_same_rows(df, [("first", "a\n\nb"), *valid_rows, *trailing_rows])


def test_parses_quotes_commas_and_line_breaks_anywhere_in_a_field(spark, root):
    rng, buffer = random.Random(0), io.StringIO()
    records = [
        ["".join(rng.choices('a",\n\r', k=rng.randrange(7))) for _ in "ab"]
        for _ in range(2000)
    ]
    csv.writer(buffer).writerows(records)
    lay_out(root, {"a.csv": buffer.getvalue()})
    df = read_csv_folder(spark, root, ["a", "b"], by_header=False).drop("file_path")
    assert_same_rows(df, [(a or None, b or None) for a, b in records])


def test_reads_very_long_csv_record(spark, root):
    long_value = ("x" * 1023 + "\n") * (34 << 10)
    lay_out(root, {"a.csv": f'a,b\n1,"{long_value}"\n2,short\n'})
    df = read_csv_folder(spark, root, ["a", "b"], by_header=True).select(
        "a", F.length("b")
    )
    assert_same_rows(df, [("1", len(long_value)), ("2", 5)])


def test_missing_csv_folder_raises_file_not_found(spark, root):
    with pytest.raises(FileNotFoundError):
        read_csv_folder(spark, root, ["a"], by_header=False)


def test_list_files_returns_all_entries_across_batches(spark, root):
    lay_out(root, dict.fromkeys(map(str, range(ENTRIES_PER_BATCH + 5)), ""))
    assert list_files(spark, root).distinct().count() == ENTRIES_PER_BATCH + 5


def test_read_latest_selects_files_by_name(spark, root):
    lay_out(root, {"3.json": "", "1.json": "old", "2.json": "new", "4.json.bak": "no"})
    assert_same_rows(
        read_latest(spark, root, ".json", 2), [("2.json", "new"), ("3.json", "")]
    )


def test_list_tree_includes_hidden_and_nested_files(spark, root):
    files = {"top": "1", "a/.hidden": "", "a/b/c/d/e/f [1].txt": "한"}
    lay_out(root, files)
    expected = [(path, len(text.encode())) for path, text in files.items()]
    assert_same_rows(list_tree(spark, root), expected)


@pytest.mark.parametrize("path", ["../outside", "/absolute"])
def test_write_files_rejects_paths_outside_target_folder(spark, root, path):
    with pytest.raises(PythonException, match="outside the target folder"):
        write_files(
            create_dataframe(spark, "file_path string", {"file_path": path}),
            root,
            F.lit("x"),
        )


def test_failed_replace_preserves_existing_table(spark, root):
    table = AppendTable(spark, f"{root}/loads", "id bigint")
    writers = [
        table.replace,
        partial(replace_table, path=f"{root}/plain"),
        partial(write_csv, folder=f"{root}/csv"),
    ]
    for write in writers:
        write(spark.range(2))
        before = snapshot_files(root)
        with pytest.raises(Exception, match="stop"):
            write(
                spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
            )
        assert snapshot_files(root) == before
    assert_same_rows(table.read(), [(0,), (1,)])


def test_replace_table_removes_all_previous_rows(spark, root):
    replace_table(spark.range(100), root)
    assert rows(replace_table(spark.range(1), root)) == [(0,)]


def test_append_is_atomic_and_idempotent(spark, root, stop_before):
    table = AppendTable(spark, root, "id bigint")
    table.append(spark.range(2), "first")
    before = snapshot_files(root)
    stop_before("second")
    with pytest.raises(OSError):
        table.append(spark.range(5, 9), "second")
    assert_same_rows(table.read(), [(0,), (1,)])
    for load_name in ("second", "second", "first"):
        table.append(spark.range(7, 8), load_name)
    assert_same_rows(table.read(), [(0,), (1,), (7,)])
    assert before.items() <= snapshot_files(root).items()


def test_append_rejects_path_as_load_name(spark, root):
    with pytest.raises(ValueError):
        AppendTable(spark, root, "id bigint").append(spark.range(1), "../x")


def test_scratch_folder_is_created_in_shared_folder_and_cleaned_up(spark):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    with scratch_folder(spark) as folder:
        assert Path(folder).parent == Path(shared_folder(spark))
        lay_out(folder, {"a/b": "x"})
    assert not Path(folder).exists()


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_pdf_text_round_trips_through_xref_and_page_tree():
    lines = ["부두 🚢 (1) 주간 보고서", "긴" * 300, *(f"line {i}" for i in range(120))]
    content = pdf.render_pdf("# " + "\n".join(lines) + "\n").decode("ascii")
    xref = content[int(re.search(r"startxref\n(\d+)\n%%EOF\n\Z", content)[1]) :]
    xref_pattern = (
        r"xref\n0 (\d+)\n((?:\d{10} \d{5} [fn] \n)+)trailer\n<</Size \1/Root (\d+) 0 R"
    )
    size, entries, root_id = re.match(xref_pattern, xref).groups()
    assert len(entries) == 20 * int(size)

    def get_object(object_id: str) -> str:
        offset = int(entries[20 * int(object_id) :][:10])
        return re.match(rf"(?s){object_id} 0 obj\n(.*?)\nendobj\n", content[offset:])[1]

    def resolve(pdf_object: str, key: str) -> str:
        return get_object(re.search(rf"/{key}[ \[](\d+) 0 R", pdf_object)[1])

    tree = resolve(get_object(root_id), "Pages")
    text_hex = ""
    pages = list(
        map(get_object, re.findall(r"(\d+) 0 R", re.search(r"/Kids\[(.*?)\]", tree)[1]))
    )
    assert len(pages) == 3 and "/Count 3/" in tree and "/MediaBox[0 0 595 842]" in tree
    assert "/FontName" in resolve(
        resolve(resolve(tree, "F1"), "DescendantFonts"), "FontDescriptor"
    )
    for page in pages:
        assert resolve(page, "Parent") == tree
        stream = re.fullmatch(
            r"(?s)<</Length (\d+)>>\nstream\n(.*)\nendstream", resolve(page, "Contents")
        )
        assert int(stream[1]) == len(stream[2])
        text_hex += "".join(re.findall(r"<(\w*)> Tj", stream[2]))
    assert bytes.fromhex(text_hex).decode("utf-16-be") == "".join(lines)
