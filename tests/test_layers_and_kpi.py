"""Tests for the silver table, warehouse and KPIs. All logs and malformed lines are synthetic."""

import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from quaylog.operators import kpi, sla
from quaylog.operators.layers import (
    RAW_COLUMNS,
    SILVER_SCHEMA,
    validate_bronze,
    valid_logs,
)
from quaylog.plans import kpi as serving
from quaylog.plans import warehouse
from quaylog.plans.backfill import backfill_missing_logs
from quaylog.plans.silver import SilverTable
from quaylog.schemas import BRONZE_LINES, RAW_LOGS, STORED_LOGS
from tests.made_up_tables import make_bronze_line
from tests.support import (
    assert_same_rows,
    get_changed_folders,
    read_csv_records,
    list_data_files,
    create_dataframe,
    read_json_records,
    lay_out,
    get_physical_plan,
    rows,
    settings,
    snapshot_files,
)

DAY = datetime.date(2025, 1, 10)
CSV = (
    ",".join(RAW_COLUMNS)
    + "\n2025-01-10 08:00,Yard,,,,,,1,\n2025-01-10 09:00,Yard,,,,,,,\n"
)


@pytest.fixture
def home(tmp_path):
    """Return a path that is valid as a catalog database location."""
    return str(tmp_path / "crew's warehouse")


def create_checked_bronze(spark, *lines):
    records = ({"line_text": line} for line in lines)
    return validate_bronze(
        create_dataframe(spark, BRONZE_LINES, *records, file_path="a.jsonl")
    )


def create_raw_logs(spark, *records):
    event_time = datetime.datetime.combine(DAY, datetime.time(8))
    return create_dataframe(
        spark, RAW_LOGS, *records, date_gst=event_time, group_name="Yard"
    )


def test_silver_is_partitioned_and_quarantines_invalid_lines(spark, root):
    evening_line = make_bronze_line(group_name="a/b", created_at="2025-01-09 20:00:00")
    bronze_df = create_checked_bronze(
        spark, make_bronze_line(), evening_line, " ", "{", make_bronze_line(summary=1)
    )
    silver = SilverTable(spark, root)
    for _ in range(2):
        silver.rebuild(bronze_df)
    assert_same_rows(
        silver.read().select("date", "group_name"), [(DAY, "Yard"), (DAY, "a/b")]
    )
    files = list_data_files(silver.logs.path)
    assert len({path.parent for path in files}) == 2
    assert all(
        path.match("date=2025-01-10/group_name_key=*/*.*.parquet") for path in files
    )
    reasons = [("a.jsonl", "not a JSON object"), ("a.jsonl", "no summary")]
    assert_same_rows(silver.set_aside.read().drop("line_text"), reasons)
    assert rows(silver.read("a/b").select("group_name")) == [("a/b",)]
    assert "PartitionFilters: [isnotnull(group_name_key" in get_physical_plan(
        silver.read("a/b")
    )


def test_late_data_merge_is_idempotent_and_preserves_existing_files(spark, root):
    silver = SilverTable(spark, root, partition_by=["date"])
    silver.rebuild(
        create_checked_bronze(
            spark, make_bronze_line(), make_bronze_line(date_gst="2025-01-11 08:00")
        )
    )
    files_before = snapshot_files(root)
    late_line = make_bronze_line(
        date_gst="2025-01-10 23:00", created_at="2025-02-01T00:00:00"
    )
    for _ in range(2):
        silver.merge(create_checked_bronze(spark, late_line, late_line), "late")
    next_day = DAY + datetime.timedelta(1)
    assert_same_rows(
        silver.growth("late"), [(DAY, "Yard", 1, 2, 3), (next_day, "Yard", 1, 0, 1)]
    )
    assert files_before.items() <= snapshot_files(root).items()


def test_replace_days_overwrites_only_affected_partitions_across_loads(spark, root):
    silver = SilverTable(spark, root)
    other_day_line = make_bronze_line(date_gst="2025-01-11 08:00")
    silver.rebuild(create_checked_bronze(spark, make_bronze_line(), other_day_line))
    silver.merge(
        create_checked_bronze(
            spark, make_bronze_line(group_name="Quay"), other_day_line
        ),
        "late",
    )
    files_before = snapshot_files(root)
    silver.replace_days(
        valid_logs(create_checked_bronze(spark, make_bronze_line(summary="corrected")))
    )
    changed_partitions = {
        folder.parent.name
        for folder in get_changed_folders(files_before, snapshot_files(root))
    }
    assert changed_partitions == {"date=2025-01-10"} and silver.read().count() == 3
    assert rows(silver.read_days([DAY]).select("summary")) == [("corrected",)]
    with pytest.raises(ValueError, match="by date first"):
        SilverTable(spark, root, ["group_name"]).replace_days(silver.read())


def test_csv_with_different_schema_can_be_read_by_header(spark, root):
    lay_out(root, {"a.csv": "sla_breaches,note,group_name\n2,x,Yard\ntwo,x,Yard\n"})
    assert rows(warehouse.read_raw_csv(spark, root)) == []
    result_df = warehouse.read_raw_csv(spark, root, by_header=True)
    assert rows(result_df.select("date_gst", "group_name", "sla_breaches")) == [
        (None, "Yard", 2)
    ]


def test_rerun_replaces_report_and_view_across_sessions(spark, home):
    lay_out(f"{home}/input", {"a.csv": CSV})
    warehouse.csv_to_report(spark, f"{home}/input", home)
    lay_out(
        f"{home}/input",
        {"b.csv": CSV + ",Yard,,,,,,5,\n2025-01-11 00:00,Yard,,,,,,,\n"},
    )
    warehouse.csv_to_report(spark, f"{home}/input", home)
    assert read_csv_records(f"{home}/kpi_report") == (
        ["date", "group_name", "logs", "sla_breaches"],
        [["2025-01-11", "Yard", "1", ""], ["2025-01-10", "Yard", "4", "2"]],
    )
    with pytest.raises(FileNotFoundError):
        warehouse.csv_to_report(spark, f"{home}/mistyped", home)
    kpi_df = serving.best_available_kpi(spark.newSession(), home, group="Yard")
    assert rows(kpi_df) == [
        ("view", "2025-01-11", "Yard", 1, 0, None),
        ("view", "2025-01-10", "Yard", 4, 2, None),
    ]


@pytest.mark.parametrize(
    "failing",
    ["SELECT * FROM stop_here", "SELECT raise_error('stop_here') FROM sla_log"],
)
def test_failed_transform_stops_downstream_stages(spark, home, failing):
    lay_out(f"{home}/input", {"a.csv": CSV})
    script = f"SELECT 1, 1; SHOW TABLES; {failing}; {warehouse.DEFAULT_TRANSFORMS}"
    with pytest.raises(PySparkException, match="stop_here"):
        warehouse.csv_to_report(spark, f"{home}/input", home, script)
    assert not Path(home, "kpi_report").exists()


def test_run_script_persists_outputs_without_changing_session_config(spark, home):
    database = warehouse.Warehouse(spark, home)
    database.load(create_raw_logs(spark, {}, {"date_gst": None}))
    script = """
        SET spark.sql.shuffle.partitions = 3;
        CREATE TABLE notes USING parquet AS SELECT '${note}' AS note FROM raw_logs;
        CREATE VIEW dated AS SELECT count(*) AS logs FROM sla_log;
        INSERT OVERWRITE DIRECTORY '${exports}/dated' USING csv OPTIONS (header true) TABLE dated"""
    database.run_script(script, {"note": "it's; fine"})
    assert rows(database.table("notes")) == [("it's; fine",)] * 2
    assert rows(database.table("dated")) == [(1,)]
    assert read_csv_records(f"{home}/exports") == (["logs"], [["1"]])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_warehouse_rejects_path_with_wildcards(spark, root):
    with pytest.raises(ValueError, match="wildcard"):
        warehouse.Warehouse(spark, root)


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = ["SELECT 'a;\\'', `b;` -- it's; so", 'SELECT /* ; */ ";"']
    script = "\ufeff" + "\n;;".join(statements) + "; -- only a comment"
    assert warehouse.split_statements(script) == statements


def test_publish_kpi_overwrites_previous_version(spark, root):
    assert rows(kpi.latest_kpi(serving.read_published_kpi(spark, root))) == []
    for name, log_count in [("kpi_daily", 1), ("kpi_daily", 2), ("v_kpi_daily", 3)]:
        serving.publish_kpi(
            kpi.daily_kpi(create_raw_logs(spark, *[{}] * log_count)), root, name
        )
        assert rows(serving.read_published_kpi(spark, root)) == [
            (DAY, "Yard", log_count, 0)
        ]


def test_backfill_writes_missing_logs_once_and_preserves_existing_files(spark, root):
    lay_out(root, {"_old/a.jsonl": make_bronze_line(request_id="landed")})
    files_before = snapshot_files(root)
    records = [
        {"id": 1, "request_id": "landed"},
        {"id": 2, "request_id": "lost"},
        {"id": 3},
    ]
    common_fields = {
        "date_gst": "2025-01-10 08:00",
        "group_name": "Yard",
        "created_at": "2025-01-10T04:00:09",
    }
    stored_df = create_dataframe(
        spark,
        STORED_LOGS,
        *records,
        **common_fields,
        summary="a@example.org",
        top_keywords='["tug"]',
    )
    assert_same_rows(backfill_missing_logs(stored_df, root).select("id"), [(2,), (3,)])
    assert (
        rows(backfill_missing_logs(stored_df, root)) == []
        and files_before.items() <= snapshot_files(root).items()
    )
    _, *backfilled = read_json_records(root)
    expected = common_fields | {
        "summary": "****",
        "top_keywords": ["tug"],
        "attachments": [],
    }
    assert len(backfilled) == 2 and all(
        expected.items() <= record.items() for record in backfilled
    )


@pytest.mark.parametrize(
    "filters, count",
    [
        ({}, 1),
        ({"since": "", "until": "", "group": ""}, 1),
        ({"since": "2025-01-10 23:00", "until": DAY, "group": "Y_r"}, 1),
        ({"since": "2025-01-11"}, 0),
        ({"until": "2025-01-09"}, 0),
        ({"group": "yard"}, 0),
    ],
)
def test_kpi_filters_are_optional(spark, filters, count):
    assert (
        kpi.filter_kpi(kpi.daily_kpi(create_raw_logs(spark, {})), **filters).count()
        == count
    )


def test_kpi_counts_distinct_keyword_lists_or_keywords(spark):
    records = (
        {"top_keywords": keywords}
        for keywords in (["a", "b"], ["b", "a"], ["a", "b"], [], None)
    )
    silver_df = create_dataframe(
        spark, SILVER_SCHEMA, *records, date=DAY, group_name="Yard", sla_breaches=1
    )
    assert rows(kpi.silver_kpi_with_keywords(silver_df)) == [(DAY, "Yard", 5, 5, 3)]
    assert rows(kpi.silver_kpi_with_keywords(silver_df, per_keyword=True)) == [
        (DAY, "Yard", 5, 5, 2)
    ]


def test_exports_are_filtered_and_ordered_across_files(spark, root):
    days = [f"2025-01-{day:02d}" for day in range(31, 0, -1)]
    records = (
        {"date_gst": f"{day} 08:00", "group_name": group}
        for day in days[::-1]
        for group in ("A", "AB")
    )
    logs_df = create_dataframe(spark, STORED_LOGS, *records)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        serving.export_store_kpi(
            logs_df, f"{root}/kpi", since="2025-01-01 12:00", group="A"
        )
        serving.export_log_rows(logs_df, f"{root}/rows")
    assert len(list_data_files(f"{root}/rows")) > 1
    assert read_csv_records(f"{root}/kpi")[1] == [
        [day, "A", "1", "0"] for day in days[:-1]
    ]
    assert [
        record[0][:10] for record in read_csv_records(f"{root}/rows")[1][::2]
    ] == days


def test_breach_rates_round_half_away_from_zero(spark):
    logs_df = spark.range(60_000).selectExpr(
        "string(id % 3) AS group_name",
        "CASE id WHEN 0 THEN -201 WHEN 2 THEN 201 END AS sla_breaches",
    )
    result_df = sla.compare_groups(logs_df).select("group_name", "breach_pct")
    assert rows(result_df) == [("2", 1.01), ("0", -1.01), ("1", None)]


def test_keyword_counts_trims_only_when_requested(spark):
    logs_df = create_raw_logs(spark, {"top_keywords": "tug, tug,,"})
    assert rows(sla.keyword_counts(logs_df)) == [("", 2), (" tug", 1), ("tug", 1)]
    assert rows(sla.keyword_counts(logs_df, trim=True)) == [("", 2), ("tug", 2)]
