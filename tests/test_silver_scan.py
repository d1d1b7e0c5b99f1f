"""Tests for full scans of the silver table. All logs are synthetic."""

from pyspark.sql import functions as F

from quaylog.operators.layers import SILVER_SCHEMA
from quaylog.plans.silver import SilverTable
from tests.support import create_dataframe


def test_full_scan_returns_same_logs_without_partition_discovery(spark, root):
    silver = SilverTable(spark, root)
    assert silver.read_whole().collect() == []
    group_by_date = {"2025-01-02": "_a/date=b", "+10000-01-01": "c + %d", "no date": ""}
    logs_df = create_dataframe(
        spark,
        SILVER_SCHEMA,
        *({"id": d, "group_name": g} for d, g in group_by_date.items())
    )
    silver.replace(logs_df.withColumn("date", F.col("id").try_cast("date")))
    full_scan_df = silver.read_whole()
    assert full_scan_df.count() == 3 and full_scan_df.dtypes == silver.read().dtypes
    assert sorted(full_scan_df.toJSON().collect()) == sorted(
        silver.read().toJSON().collect()
    )
    assert silver.logs.read_with_files().filter("group_name_key IS NOT NULL").isEmpty()
