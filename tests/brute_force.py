"""Pure-Python reference implementations for testing logic that cannot be expressed in SQL."""

import ast
import csv
import datetime
import io
import json
import re
from collections import defaultdict

import numpy as np
import pytest


def parse_minute(text) -> datetime.datetime | None:
    """Parse a strict YYYY-MM-DD HH:MM timestamp, or return None if it is invalid."""
    if isinstance(text, str) and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d", text, re.ASCII
    ):
        try:
            return datetime.datetime.strptime(text, "%Y-%m-%d %H:%M")
        except ValueError:
            pass
    return None


def parse_integer(text: str | None) -> int | None:
    """Parse an optionally signed integer, or return None if it is invalid."""
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text or "") else None


def parse_json_object(text: str) -> dict | None:
    """Parse the entire text as a JSON object, or return None if it is not one."""
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def member(record: dict, name: str, kind: type):
    """Return the field `name` if its type is exactly `kind`, otherwise None."""
    return record[name] if type(record.get(name)) is kind else None


def masked(text: str | None) -> str | None:
    """Mask phone numbers and email addresses in the text."""
    for pattern in (r"\b\+?\d[\d\-\s]{6,}\d\b", r"[\w.-]+@[\w.-]+\.\w+"):
        text = text and re.sub(pattern, "****", text)
    return text


def parse_list_items(text: str | None) -> list[str]:
    """Parse a list literal or comma-separated string into trimmed, non-empty items."""
    try:
        items = ast.literal_eval(text)
    except (SyntaxError, ValueError):
        items = None
    if not isinstance(items, list) or not all(isinstance(item, str) for item in items):
        items = (text or "").split(",")
    return [item.strip(" ") for item in items if item.strip(" ")]


def extract_keywords(message: str | None) -> list[str]:
    """Extract lowercase keywords from a chat message."""
    return re.findall("[a-z0-9_]{3,}", (message or "").lower())


def infer_column_type(values: list[str | None]) -> tuple[str, list[str | None]]:
    """Return a CSV column's inferred type (integer, timestamp or text) and its formatted values."""
    non_null = [value for value in values if value is not None]
    if non_null and all(parse_integer(value) is not None for value in non_null):
        return "integer", [value and str(parse_integer(value)) for value in values]
    matches = [
        re.fullmatch(r"(.{10})[ T](.{5})(:[0-5]\d)?", value) for value in non_null
    ]
    if non_null and all(
        match and parse_minute(f"{match[1]} {match[2]}") for match in matches
    ):
        formatted = [
            value and str(datetime.datetime.fromisoformat(value)) for value in values
        ]
        return "timestamp", formatted
    return "text", values


def unit_vectors(rows: list[dict], key: str) -> dict[int, np.ndarray]:
    """Return L2-normalized embeddings in key order, skipping null and zero vectors."""
    nonzero = sorted(
        (row[key], row["embedding"]) for row in rows if any(row["embedding"] or [])
    )
    return {
        row_id: np.array(vector) / np.linalg.norm(vector) for row_id, vector in nonzero
    }


def area_under_roc(predictions: list[tuple[float, bool]]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, counting ties as half."""
    positives = [score for score, label in predictions if label]
    negatives = np.sort([score for score, label in predictions if not label])
    rank_sum = sum(
        np.searchsorted(negatives, positives, side).sum() for side in ("left", "right")
    )
    return rank_sum / 2 / len(positives) / len(negatives)


def assert_nearly_nearest(
    results: list[tuple], queries: dict, corpus: dict, k: int, earlier_only: bool
):
    """Assert that each query has `k` correctly scored neighbors and overall recall is at least 90%."""
    neighbors = defaultdict(list)
    for query_id, rank, row_id, score in sorted(results):
        neighbors[query_id].append((-score, row_id))
        assert rank == len(neighbors[query_id])
        assert score == pytest.approx(queries[query_id] @ corpus[row_id], abs=1e-5)
        assert row_id < query_id or not earlier_only
    matrix, hits = np.array(list(corpus.values())), 0
    for i, (query_id, vector) in enumerate(queries.items()):
        top_scores = np.sort((matrix[:i] if earlier_only else matrix) @ vector)[-k:]
        assert neighbors[query_id] == sorted(set(neighbors[query_id]))
        assert len(neighbors[query_id]) == len(top_scores)
        hits += sum(
            -neg_score >= top_scores[0] - 1e-5 for neg_score, _ in neighbors[query_id]
        )
    assert hits >= 0.9 * len(results)
