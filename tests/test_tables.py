"""Tests for keyed tables: lookup scans, shuffles and partition rewrites. Keys are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from quaylog.sinks.tables import (
    MAX_PUSHED_KEYS,
    AppendTable,
    BucketedTable,
    UpsertTable,
)
from tests.support import (
    assert_same_rows,
    get_changed_folders,
    list_data_files,
    get_physical_plan,
    rows,
    count_scanned_rows,
    settings,
    snapshot_files,
)

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def keys(spark, *range_args):
    return spark.range(*range_args).selectExpr(
        'concat(md5(string(id)), "\'s") AS key', "id"
    )


def create_versioned_rows(spark, start, end, version):
    return spark.range(start, end).withColumn("version", F.lit(version))


@pytest.fixture(scope="module")
def bucketed(spark, tmp_path_factory):
    """Return a table with two loads in three buckets, reopened without passing a bucket count."""
    path = str(tmp_path_factory.mktemp("tables") / "crew's keys [1]")
    for i in range(2):
        table = BucketedTable(
            spark, path, "key string, id bigint", "key", buckets=3 + i
        )
        table.append(keys(spark, i, 120_000, 2), f"load-{i}")
    return BucketedTable(spark, path, "key string, id bigint", "key")


def test_large_lookup_shuffles_batch_but_not_bucketed_table(spark, bucketed):
    batch_df = keys(spark, 118_000, 118_000 + 2 * MAX_PUSHED_KEYS)
    with settings(spark, NO_BROADCAST_OR_AQE_CONF):
        matched_df = bucketed.matching(batch_df.union(batch_df))
        table_plan, scan, batch_plan = re.split(
            r"(FileScan .*)", get_physical_plan(matched_df)
        )
        assert "Join" in table_plan and "Exchange" not in table_plan
        assert "Bucketed: true" in scan and re.search(
            r"hashpartitioning\(key#\d+, 3\)", batch_plan
        )
        assert_same_rows(matched_df.select("id"), zip(range(118_000, 120_000)))


def test_bloom_filters_skip_row_groups_without_lookup_keys(spark, bucketed):
    batch_df = keys(spark, 119_999, 121_000)
    rows_scanned = {}
    for enabled in ("false", "true"):
        with settings(
            spark, NO_BROADCAST_OR_AQE_CONF | {"parquet.filter.bloom.enabled": enabled}
        ):
            matched_df = bucketed.matching(batch_df)
            assert [row.id for row in matched_df.collect()] == [119_999]
            rows_scanned[enabled] = count_scanned_rows(matched_df)
    assert rows_scanned["false"] > 110_000 and rows_scanned["true"] < 21_000


def test_compaction_writes_one_file_per_bucket_and_keeps_appends_idempotent(
    spark, root
):
    table = BucketedTable(spark, root, "key string, id bigint", "key", buckets=2)
    for i in range(3):
        table.append(keys(spark, i, 90, 3), f"batch-{i}")
    table.compact()
    table.append(keys(spark, 1, 90, 3), "batch-1")
    assert len(table.loads()) == 1 and len(list_data_files(root)) == 2
    assert_same_rows(table.read().select("id"), zip(range(90)))
    assert "PushedFilters: [In(key, " in get_physical_plan(
        table.matching(keys(spark, 5))
    )
    assert_same_rows(table.matching(keys(spark, 88, 95)).select("id"), [(88,), (89,)])


@pytest.mark.parametrize("move", ["[1]/load=compacted", "_superseded/load=batch-1"])
def test_interrupted_compaction_creates_no_duplicates_and_completes_on_retry(
    spark, root, crash_at_move, move
):
    table = AppendTable(spark, root, "id bigint")
    for i in range(2):
        table.append(spark.range(i, 4, 2, 1), f"batch-{i}")
    with crash_at_move(move):
        table.compact()
    assert_same_rows(table.read(), zip(range(4)))
    table.compact()
    assert_same_rows(table.read(), zip(range(4)))


def test_upserts_keep_the_highest_version(spark, root):
    table = UpsertTable(
        spark, root, "id bigint, version int", ["id"], ["version"], partitions=2
    )
    for start, version in enumerate([1, 3, 2, 5, 4]):
        table.upsert(create_versioned_rows(spark, start, start + 2, version))
    assert_same_rows(table.read(), [(0, 1), (1, 3), (2, 3), (3, 5), (4, 5), (5, 4)])
    assert rows(table.read(only=spark.range(2, 3))) == [(2, 3)]


def test_upsert_rewrites_only_affected_partitions_and_read_is_scan_only(spark, root):
    UpsertTable(spark, root, "", ["id"], partitions=5).replace(
        create_versioned_rows(spark, 0, 100, 1)
    )
    table = UpsertTable(spark, root, "id bigint, version int", ["id"])
    before = snapshot_files(root)
    table.upsert(create_versioned_rows(spark, 7, 8, 0))
    assert (
        len(before) == 5 and len(get_changed_folders(before, snapshot_files(root))) == 1
    )
    assert_same_rows(table.read(), [(key, int(key != 7)) for key in range(100)])
    assert not re.search(
        "Exchange|Aggregate|Window|Join", get_physical_plan(table.read())
    )


@pytest.mark.parametrize(
    "move", ["_superseded/part=0", "[1]/part=1", "_superseded/_pending"]
)
def test_crash_between_renames_preserves_all_partitions(
    spark, root, crash_at_move, move
):
    table = UpsertTable(spark, root, "id bigint, version int", ["id"], partitions=3)
    table.replace(create_versioned_rows(spark, 0, 60, 1))
    with crash_at_move(move):
        table.upsert(create_versioned_rows(spark, 30, 60, 2))
    after_crash = snapshot_files(root)
    assert_same_rows(table.read(), [(key, 1 + key // 30) for key in range(60)])
    assert_same_rows(table.read(only=spark.range(29, 31)), [(29, 1), (30, 2)])
    assert snapshot_files(root) == after_crash
    table.upsert(create_versioned_rows(spark, 60, 61, 3))
    assert_same_rows(table.read(), [(key, 1 + key // 30) for key in range(61)])


def test_upsert_failure_before_commit_preserves_existing_table(
    spark, root, stop_before
):
    table = UpsertTable(spark, root, "id bigint, version int", ["id"], partitions=2)
    table.replace(create_versioned_rows(spark, 0, 10, 1))
    stop_before("_pending")
    with pytest.raises(OSError, match="stopped by the test"):
        table.upsert(create_versioned_rows(spark, 5, 15, 2))
    assert_same_rows(table.read(), [(key, 1) for key in range(10)])


@pytest.mark.parametrize("move", ["[1]/load=base/id=1", "_superseded/load=late,id=2"])
def test_interrupted_overwrite_reads_consistently_across_loads(
    spark, root, crash_at_move, move
):
    table = AppendTable(spark, root, "id bigint, version int")
    table.replace(create_versioned_rows(spark, 0, 3, 1), ["id"])
    table.append(create_versioned_rows(spark, 0, 3, 2), "late", ["id"])
    with crash_at_move(move):
        table.overwrite(create_versioned_rows(spark, 1, 2, 3), ["id"], emptied=["2"])
    assert_same_rows(table.read(), [(0, 1), (0, 2), (1, 3)])
    assert rows(table.read_load("late")) == [(0, 2)]
    table.recover()
    assert_same_rows(table.read(), [(0, 1), (0, 2), (1, 3)])
    assert "Union" not in get_physical_plan(table.read())


def test_skewed_day_partition_is_merged_by_multiple_tasks(spark, root):
    schema = "id bigint, version int, day date"
    key_cols = ["day", "id"]
    table = UpsertTable(spark, root, schema, key_cols, by_day="day")
    day = F.date_from_unix_date(F.least(F.col("id"), F.lit(2)).cast("int"))
    table.upsert(create_versioned_rows(spark, 0, 4000, 1).withColumn("day", day))
    table.upsert(create_versioned_rows(spark, 2000, 5000, 2).withColumn("day", day))
    assert len(list_data_files(f"{root}/part=19700101")) == 1
    assert len(list_data_files(f"{root}/part=19700103")) > 1
    assert_same_rows(
        table.read().drop("day"), [(n, 1 + (n >= 2000)) for n in range(5000)]
    )
