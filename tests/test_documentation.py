"""Check that the documentation matches the code. Example requests and chats are synthetic."""

import re
from pathlib import Path

from quaylog.__main__ import discover_queries
from quaylog.schemas import TABLES
from tests.support import rows


def read_document(relative_path: str) -> str:
    return Path(__file__).parents[1].joinpath(relative_path).read_text(encoding="utf-8")


def test_all_tables_and_queries_are_documented():
    documented_names = re.findall(
        r"^\| `(\w+)` \|", read_document("docs/queries.md"), re.MULTILINE
    )
    assert documented_names == [*TABLES, *discover_queries()]
