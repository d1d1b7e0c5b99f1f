"""Test data for a small store in which nearly every row covers an edge case.

All chats, names, contacts, keys and malformed text in this module are synthetic.
"""

import base64
import csv
import datetime
import hashlib
import hmac
import io
import json
import random
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.parquet
from quaylog.schemas import TABLES, column_names
from quaylog.sources.tables import table_path
from tests.support import ARROW_TYPES

ABSENT = object()

GROUPS = [
    "[Ops] North Yard",
    "[Ops] North Yard",
    "[Ops] North Yard",
    "[Ops] north yard",
    "[Ops] Velmarru North Quay",
    "[Ops] Velmarru North Quay ",
    "[Ops] North Yard ",
    'North, "Heavy" 100%/Lift',
    "창고 알림방",
    "부두 작업방",
    "",
    "..",
    "_hidden=1",
    "007",
    "North\nof\\the:line",
    "긴" * 200,
]
SENDERS = ["Ada", "Ada", "ada", "Bo ", "초아", "", None]
TEXTS = [
    "Crane crane, ok 지연",
    "CRANE stuck\nat gate 1; 80% of lot_1 done",
    "크레인 대기 lotx1 808",
    "call +999 55 555 0123 now, or write to a.b@example.org",
    "due 2025-03-05 ref 1234567 담당@예시.한국",
    ' "quoted", back\\slash and trailing space ',
    "line\r\nbreaks\rof all\nkinds\n",
    "no\u00a0break\u3000wide\u2028Café café",
    "work stopped: barge still waiting, no delay",
    "delay on ZK-35, still  waiting for the barge 🚢",
    "\\N",
    "#1 null",
    "???",
    "",
    "tug " * 1250,
]
TAGS = [
    "URGENT",
    "ACTION, URGENT",
    "IMPORTANT,ACTION",
    "NONURGENT",
    "urgent",
    "FYI",
    "",
    None,
]
DAYS = [
    "2024-12-31",
    "2025-01-01",
    "2025-01-09",
    "2025-01-10",
    "2025-01-31",
    "2025-02-01",
]
MINUTES = ["00:00", "06:59", "07:00", "07:01", "12:00", "23:59"]
# The first value falls in the DST gap of the test session's time zone.
EDGE_CASE_EVENT_TIMES = [
    "2025-03-09 02:30",
    "2024-02-29 10:00",
    "1500-01-01 00:00",
    "9999-12-31 23:59",
]
INVALID_EVENT_TIMES = [
    "2025-02-30 10:00",
    "2025-01-01 24:00",
    "2025-1-2 3:04",
    "2025-01-01 10:00:00",
    "2025-01-01T10:00",
    " 2025-01-01 10:00",
    "2025-01-01 10:00\n",
    "0000-01-01 10:00",
    "",
]
LISTS = [
    ["a", "b"],
    ["b", "a"],
    ["a", "a"],
    [],
    ["x, y", 'say "hi"', "부두", "", " z "],
]
INVALID_LISTS = ["a,b", [1], ["a", None], [["a"]], {"a": 1}]
LIST_TEXTS = [
    "a,b",
    "a, b",
    "A,a,,",
    "['a', 'b']",
    '["a", "b"]',
    """["pilot's pass", 'x, y', ' ']""",
    '["\\ubd80\\ub450"]',
    "['a', 'cut",
    "[a, b]",
    "[]",
    "",
    None,
]
INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "17",
    '"text"',
    "[]",
    "{} {}",
    "{}, {}",
    "{}]",
    "{'a': 1}",
    "\ufeff{",
]
SEARCH_QUERIES = [
    "crane",
    "CRANE stuck",
    "café",
    "cafe",
    "크레*",
    "zk-35",
    "b*",
    '"still waiting" barge',
    '"waiting still"',
    '"tug tug"',
    "delay NOT no",
    "crane NOT stuck OR barge",
    "crane or barge",
    "NOT crane",
    "zeppelin",
    "???",
    "OR",
]

_INBOX_FOLDERS = {"input": "csv", "exports": "csv", "queue": "jsonl", "appends": "json"}


def write_tables(folder: str, tables: Mapping[str, list[dict]]) -> None:
    """Write every store table as Parquet. Omitted tables are empty and missing values are null."""
    for name, ddl in TABLES.items():
        fields = (field.split() for field in ddl.split(","))
        schema = pa.schema(
            {column: ARROW_TYPES[data_type] for column, data_type in fields}
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pyarrow.parquet.write_table(table, table_path(folder, name))


def make_bronze_line(**overrides) -> str:
    """Build a bronze JSON line from valid defaults; `overrides` may make it invalid."""
    defaults = {
        "group_name": "Yard",
        "summary": "fine",
        "created_at": "2025-01-10T08:00:00",
    }
    return json.dumps(defaults | overrides)


def chat_row(seq: int, saved: str = "2025-01-10", **columns) -> dict:
    """Build a chat message row, by default in group Yard and sent at 06:00 on its save date."""
    defaults = {
        "group_name": "Yard",
        "save_period": "daily",
        "msg_date": saved,
        "msg_time": "06:00",
    }
    message_fields = {
        "seq": seq,
        "sender": "Ada",
        "message": f"m{seq}",
        "sla_breach": 0,
    }
    return (
        defaults
        | message_fields
        | {"save_date": datetime.date.fromisoformat(saved)}
        | columns
    )
