"""Tests for status monitoring and ML models. All jobs, logs and messages are synthetic."""

import datetime
import gzip
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaylog.models import breach_risk, classifier
from quaylog.models.forecast import forecast_kpi
from quaylog.operators import jobs, sketches
from quaylog.plans import status
from quaylog.schemas import CHAT_LOG, JOB_EVENTS
from tests import brute_force
from tests.made_up_tables import chat_row
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_dataframe,
    lay_out,
    collect_as_dicts,
    rows,
    settings,
)


def test_job_summary_combines_timestamps_from_all_events(spark):
    start_event = {
        "seq": 1,
        "state": "running",
        "started_at": "early",
        "error": '{"message": "x"}',
    }
    end_event = {"seq": 2, "state": "succeeded", "finished_at": "late"}
    events_df = create_dataframe(spark, JOB_EVENTS, end_event, start_event, job_id="a")
    expected = ("a", "succeeded", None, "early", "late", None, None, None)
    assert rows(jobs.summarize_jobs(events_df, "a")) == [expected]
    assert rows(jobs.summarize_jobs(events_df, "unknown")) == []


@pytest.mark.parametrize(
    "name, first_lines",
    [("", None), ("", 400), ("long.jsonl", 400), ("_cut [1].jsonl", 2)],
)
def test_queue_entries_are_numbered_and_limited_by_line(spark, root, name, first_lines):
    entries = "".join(
        f'{{"attempt":\r{n}}}' + ["\n", "\r\n", "\n \n"][n % 3] for n in range(600)
    )
    files = {
        "long.jsonl": entries,
        "late.jsonl": entries + "{",
        "_cut [1].jsonl": "\n{}\n[]",
    }
    lay_out(root, files)
    expected = []
    for path in [name] if name else files:
        lines = enumerate(files[path].split("\n")[:first_lines], start=1)
        objects = {
            n: brute_force.parse_json_object(line) for n, line in lines if line.strip()
        }
        if None not in objects.values():
            expected += [
                (path, n, entry.get("attempt")) for n, entry in objects.items()
            ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        entries_df = status.read_queue_entries(spark, f"{root}/{name}", first_lines)
    assert_same_rows(entries_df.select("file_path", "line_no", "attempt"), expected)


def test_queue_file_scan_stops_at_line_limit(spark, tmp_path):
    # The gzip file is truncated, so a full scan would fail.
    text = "".join(f'{{"attempt": {number}}}\n' for number in range(300_000))
    (tmp_path / "a.jsonl.gz").write_bytes(gzip.compress(text.encode())[:-100])
    entries_df = status.read_queue_entries(
        spark, f"{tmp_path}/a.jsonl.gz", first_lines=2
    )
    assert_same_rows(entries_df.select("line_no", "attempt"), [(1, 0), (2, 1)])
    missing_file_df = status.read_queue_entries(
        spark, f"{tmp_path}/b.jsonl", first_lines=2
    )
    assert rows(missing_file_df) == [] and missing_file_df.dtypes == entries_df.dtypes


def test_missing_and_unreadable_tables_are_not_ranked(spark, root):
    spark.range(3).write.parquet(f"{root}/good")
    spark.range(5).write.parquet(f"{root}/half")
    lay_out(
        root, {"broken/part.parquet": "not Parquet", "half/z.parquet": "not Parquet"}
    )
    paths = {name: f"{root}/{name}" for name in ("good", "broken", "half", "missing")}
    assert rows(status.rank_tables(spark, paths)) == [("good", 3, 1)]


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    chat_df = spark.range(100_000).selectExpr(
        "'Yard' AS group_name",
        "date_add(DATE '2025-01-06', int(id % 7)) AS save_date",
        "string(id % 30000) AS sender",
        "concat('rare', id, if(id % 150 = 0, ' crane', ''), if(id % 300 = 0, ' tug', '')) message",
    )
    for *_, keyword_count, sender_count in rows(
        sketches.distinct_counts(sketches.daily_sketches(chat_df))
    ):
        assert (keyword_count, sender_count) == pytest.approx(
            (100_002, 30_000), rel=0.05
        )
    ((_, keyword, occurrences),) = rows(sketches.frequent_keywords(chat_df))
    assert (keyword, occurrences) == ("crane", pytest.approx(667, abs=101))


def test_classifier_probabilities_are_calibrated_after_save_and_load(spark, root):
    train_df = spark.range(20_000).selectExpr(
        "if(id < 5000, 'work stopped, crane down', 'all fine') AS message",
        "id % 10 < if(id < 5000, 6, 1) AS label",
    )
    features = classifier.word_features(F.col("message"))
    classifier.train(
        train_df, features, {"risk": F.col("label"), "never": F.lit(False)}
    ).save(spark, root)
    scored_df = classifier.load(spark, root).with_probabilities(train_df, features)
    means_df = (
        scored_df.groupBy("message")
        .agg(F.avg("risk"), F.avg("never"))
        .orderBy("message")
    )
    actual = np.array(rows(means_df.drop("message")))
    assert actual == pytest.approx(np.array([[0.1, 0], [0.6, 0]]), abs=0.01)


def test_rare_features_in_large_vocabulary_affect_predictions(spark):
    train_df = spark.range(130_000).selectExpr(
        "array(string(id % 65000)) cues", "id % 2 = 0 label"
    )
    model = classifier.train(train_df, F.col("cues"), {"risk": F.col("label")})
    scored_df = model.with_probabilities(train_df, F.col("cues"))
    assert scored_df.filter("if(label, risk < 0.6, risk > 0.4)").isEmpty()


def test_area_under_roc_counts_ties_as_half(spark):
    scored_df = spark.range(500).selectExpr(
        "id % 20 / 20 AS p", "nullif(id % 20 + id % 7, 9) > 12 AS y"
    )
    expected = brute_force.area_under_roc(rows(scored_df.dropna()))
    assert classifier.area_under_roc(scored_df, "p", F.col("y")) == pytest.approx(
        expected
    )
    assert classifier.area_under_roc(scored_df, "p", F.lit(True)) is None


def test_breach_risk_avoids_label_leakage_and_reports_auc(spark, root):
    train_records = (
        chat_row(i, message=["fine", "late"][i % 2], sla_breach=i % 2)
        for i in range(200)
    )
    breach_risk.train_breach_model(
        create_dataframe(spark, CHAT_LOG, *train_records), root
    )
    cases = [("late", 1), ("late", None), ("fine", 0), (None, 0)]
    test_records = (
        chat_row(seq, message=text, sla_breach=label)
        for seq, (text, label) in enumerate(cases)
    )
    test_df = create_dataframe(spark, CHAT_LOG, *test_records)
    scored_df = breach_risk.with_breach_risk(test_df, root).orderBy("seq")
    late_risk, unlabeled_late_risk, fine_risk, null_message_risk = (
        row["risk"] for row in collect_as_dicts(scored_df)
    )
    assert late_risk == unlabeled_late_risk > null_message_risk > fine_risk
    assert breach_risk.report_auc(scored_df, root) == 1
    assert json.loads(list_data_files(f"{root}/accuracy")[0].read_text()) == {
        "area_under_roc": 1
    }


def test_constant_series_forecast_is_flat_and_ignores_future_data(spark):
    history_sql = (
        "SELECT explode(sequence(DATE '2025-01-10', DATE '2025-02-02')) AS date_gst"
    )
    future_sql = "SELECT DATE '2025-02-03' FROM range(100)"
    dates_df = spark.sql(
        f"{history_sql} UNION ALL {history_sql} UNION ALL {future_sql}"
    )
    logs_df = dates_df.selectExpr(
        "date_gst", "'Yard' AS group_name", "3L AS sla_breaches"
    )
    expected = [("Yard", datetime.date(2025, 2, day), 2.0, 6.0) for day in range(3, 10)]
    assert_same_rows(forecast_kpi(logs_df, "2025-02-03"), expected)
