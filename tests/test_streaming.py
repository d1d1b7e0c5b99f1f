"""Tests for streaming job recovery. All messages, requests and keys are synthetic."""

import datetime
import json
import os
import threading
import time
from pathlib import Path

import pytest
from quaylog.schemas import ACCESS_LINES, CHAT_LOG, JOB_EVENTS
from quaylog.streaming.chat import Alerts, LiveWeeklyKpi
from quaylog.streaming.monitoring import LiveJobStates, LiveTraffic
from tests.made_up_tables import chat_row
from tests.support import assert_same_rows, create_dataframe, rows

DAY = datetime.date(2025, 1, 10)


def run_available_now(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def delete_last_commit(root: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and commit."""
    commits_dir = Path(root, "progress", "commits")
    for path in commits_dir.glob(f"*{max(commits_dir.glob('[0-9]')).name}*"):
        path.unlink()


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run_with_replay(spark, tmp_path, root):
    """Return a runner that restarts a job for each input batch, then replays the last batch."""

    def run(job, schema: str, *batches: list[dict]) -> None:
        source_path = str(tmp_path / "source")
        for batch in batches:
            create_dataframe(spark, schema, *batch).write.mode("append").parquet(
                source_path
            )
            stream_df = spark.readStream.schema(schema).parquet(source_path)
            run_available_now(job(stream_df))
        delete_last_commit(root)
        run_available_now(job(stream_df))

    return run


def test_alerts_are_deduplicated_per_message(spark, root, run_with_replay):
    alerts = Alerts(spark, root)
    first_batch = [chat_row(1, msg_id="a"), chat_row(3, msg_id="a", sla_breach=1)]
    later_batch = [
        chat_row(n, "2025-02-09", msg_id=msg_id, tags="URGENT")
        for n, msg_id in enumerate("abb", 7)
    ]
    run_with_replay(alerts.follow, CHAT_LOG, first_batch, later_batch[::-1])
    assert_same_rows(alerts.read().select("seq", "is_urgent"), [(3, False), (8, True)])


def test_weekly_sender_counts_accumulate_across_batches(spark, root, run_with_replay):
    job = LiveWeeklyKpi(spark, root)
    batches = (
        [chat_row(0, sender=name) for name in names] for names in ("AABBCCDDEEF", "FFA")
    )
    run_with_replay(job.follow, CHAT_LOG, *batches)
    weekly_df = job.table.read().select("total_messages", "top_senders")
    assert rows(weekly_df) == [(14, "A, F, B, C, D")]


def test_job_state_counts_use_latest_event_per_job(spark, root, run_with_replay):
    job_states = LiveJobStates(spark, root)
    first = [(1, "a", "queued"), (9, "b", "failed")]
    second = [(2, "a", "running"), (3, "b", "queued"), (4, "c", "running")]
    batches = (
        [dict(zip(["seq", "job_id", "state"], e)) for e in batch]
        for batch in (first, second)
    )
    run_with_replay(job_states.follow, JOB_EVENTS, *batches)
    assert_same_rows(job_states.counts(), [("running", 2), ("failed", 1)])
    assert_same_rows(
        job_states.jobs.read(),
        [("a", "running", 2), ("b", "failed", 9), ("c", "running", 4)],
    )


def test_traffic_counts_distinct_clients_and_does_not_store_api_keys(
    spark, root, run_with_replay
):
    job = LiveTraffic(spark, root)
    request = {
        "timestamp": "2025-01-10T08:59:59",
        "method": "GET",
        "client_ip": "192.0.2.1",
    }
    line = json.dumps(
        request | {"url": "http://h/kpi?key=made-up-key", "api_key": "made-up-key"}
    )
    batch = [{"line_text": line}, {"line_text": line[:-1]}]
    run_with_replay(job.follow, ACCESS_LINES, batch, batch)
    assert rows(job.table.read()) == [
        (datetime.datetime(2025, 1, 10, 8), "GET", "/kpi", 2, 1, 0)
    ]
    files = (path for path in Path(root).rglob("*") if path.is_file())
    assert not any(b"made-up" in path.read_bytes() for path in files)
