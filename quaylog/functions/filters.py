"""Predicates for optional request filters. A None or empty filter matches every row."""

import datetime
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Day = str | datetime.date


def as_date(day: Day) -> datetime.date:
    """Parse a request parameter as a date, ignoring any time component after the first space."""
    return datetime.date.fromisoformat(str(day).partition(" ")[0])


def within(value: Column, since: Day | None = None, until: Day | None = None) -> Column:
    """Build an inclusive range predicate without converting the bounds.

    In a string comparison, "2025-01-31" sorts before any timestamp on that day.
    """
    condition = F.lit(True)
    if since:
        condition &= value >= since
    if until:
        condition &= value <= until
    return condition


def in_date_range(
    date: Column, since: Day | None = None, until: Day | None = None
) -> Column:
    """Build a range predicate on a date column that includes both boundary days in full."""
    return within(date, since and as_date(since), until and as_date(until))


def equals(value: Column, expected: str | None) -> Column:
    """Build an exact-match predicate."""
    return value == expected if expected else F.lit(True)


def is_in_values(col_name: str, values: Iterable[int | str]) -> Column:
    """Build an ``isin`` predicate with a single JVM call instead of several per value."""
    sql_literals = ", ".join(
        (
            f"CAST(X'{value.encode().hex()}' AS string)"
            if isinstance(value, str)
            else f"{value:d}L"
        )
        for value in sorted(set(values))
    )
    return F.expr(f"`{col_name}` IN ({sql_literals})") if sql_literals else F.lit(False)


def contains_like_pattern(
    text: Column, pattern: str | None, ignore_case: bool = False
) -> Column:
    """Check whether the text contains a match for a SQL LIKE pattern.

    ``%`` matches any sequence of characters and ``_`` matches one character. There is no escape
    character, and `ignore_case` applies only to ASCII letters.
    """
    if not pattern:
        return F.lit(True)
    if not ignore_case and not re.search("[%_]", pattern):
        return text.contains(pattern)
    first, *rest = (re.escape(part).replace("_", ".") for part in pattern.split("%"))
    flags = "(?si)" if ignore_case else "(?s)"
    if not any(rest):
        return text.rlike(flags + first)
    # The first occurrence of each part is sufficient, so use atomic groups to avoid backtracking.
    return text.rlike(
        flags + r"\A" + "".join(f"(?>.*?{part})" for part in (first, *rest))
    )


def has_tag(tags: Column, tag: str) -> Column:
    """Match a tag as a case-sensitive substring, so URGENT matches NONURGENT. False for null."""
    return F.coalesce(tags.contains(tag), F.lit(False))
