"""Replacement of personal data and secrets by surrogates that keep a text readable."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.llm.frames import document_key, passthrough_columns, recount_chars
from quaylog.llm.name_candidates import find_candidates
from quaylog.llm.name_scores import filter_confirmed_mentions
from quaylog.llm.pii_detection import find_mentions, may_hold_mentions
from quaylog.llm.pii_surrogates import generate_surrogate, format_surrogate
from quaylog.llm.texts import slice_bounds
from quaylog.workspace import stored

_ENTITY_COLUMNS = ["kind", "value", "gender"]
_FINDING_FIELDS = {
    "start": ("long", pa.int64()),
    "end": ("long", pa.int64()),
    **dict.fromkeys([*_ENTITY_COLUMNS, "given", "family"], ("string", pa.string())),
    "context": ("int", pa.int32()),
}
_ATTEMPTS_PER_PASS = 4
_MAX_PASSES = 25


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Return all rows of `docs` (doc_id, text) with surrogates in the text; adds n_replaced.

    It finds e-mail addresses, phone, card, account and national id numbers, IP addresses, access
    keys, passwords, and personal names. A surrogate has its entity's type, format and script, a
    name's gender, and a valid checksum where the entity had one. All mentions of an entity get the
    same surrogate, however each is spaced or capitalised, and so does a part of a name that its
    document later uses alone. Different entities get different surrogates, and no surrogate is a
    real value of the corpus. Surrogates follow from `key`; only where they would collide do they
    also depend on the rest of the corpus. The real values lie in the shared folder until the
    application ends. A given name is another entity under each gender that a title states.
    A name without a title or a listed given name is judged by the whole corpus: see `name_scores`.

    A null text stays null. A text without findings is unchanged, and n_chars follows the text.
    Texts of any length are searched whole. Repeated rows get the same answer, and no rows give no
    rows. Other columns pass through, unless named like a result.
    """
    keyed = docs.select(document_key().alias("doc"), "text")
    schema = ", ".join(f"{name} {kind}" for name, (kind, _) in _FINDING_FIELDS.items())
    doc_type = keyed.schema["doc"].dataType.simpleString()
    findings = stored(keyed.mapInArrow(_detect_pii, f"doc {doc_type}, {schema}"))
    mentions = filter_confirmed_mentions(findings, docs.select("text"))

    entities = mentions.select(*_ENTITY_COLUMNS).distinct()
    edit = F.struct("start", "end", "kind", "surrogate", "value")
    edits = (
        mentions.join(assign_surrogates(entities, key), _ENTITY_COLUMNS)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(edit)).alias("edits"))
    )
    row = F.struct(*passthrough_columns(docs, ["n_replaced"])).alias("row")
    rows = docs.select(row, document_key().alias("doc"))

    # Most documents hold nothing to replace. A quick test lets them pass without a shuffle.
    is_suspect = F.arrow_udf(may_hold_mentions, "boolean")("row.text")
    edited = F.col("row").withField(
        "text", _apply_edits(F.col("row.text"), F.col("edits"))
    )
    n_replaced = F.zeroifnull(F.array_size("edits")).cast("long").alias("n_replaced")
    suspects = rows.filter(is_suspect).join(stored(edits), "doc", "left")
    replaced = suspects.select(edited.alias("row"), n_replaced)
    whole = replaced.union(rows.filter(~is_suspect).select("row", F.lit(0)))
    return recount_chars(whole.select("row.*", "n_replaced"))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each distinct (kind, value, gender) a surrogate of its own, as a further column.

    In each pass the waiting entities propose a few look-alikes. One that is a real value or already
    assigned is refused, one that several propose goes to the earliest attempt, and each entity
    takes the first that it won. The few that won none try again, in time with a longer format.
    """
    waiting = stored(entities)
    taken = [waiting.select(F.col("value").alias("surrogate"))]
    assigned = []
    for first in range(0, _MAX_PASSES * _ATTEMPTS_PER_PASS, _ATTEMPTS_PER_PASS):
        offers = waiting.select(
            *_ENTITY_COLUMNS,
            F.posexplode(_generate_proposals(key.encode(), first)).alias(
                "attempt", "surrogate"
            ),
        )
        won = (
            offers.groupBy("surrogate")
            .agg(F.min(F.struct("attempt", *_ENTITY_COLUMNS)).alias("winner"))
            .join(reduce(DataFrame.union, taken), "surrogate", "left_anti")
        )
        chosen = won.groupBy(*(f"winner.{name}" for name in _ENTITY_COLUMNS)).agg(
            F.min_by("surrogate", "winner.attempt").alias("surrogate")
        )
        assigned.append(stored(chosen))
        if assigned[-1].count() == waiting.count():
            return reduce(DataFrame.union, assigned)
        taken.append(assigned[-1].select("surrogate"))
        waiting = stored(waiting.join(assigned[-1], _ENTITY_COLUMNS, "left_anti"))
    raise RuntimeError(f"no free surrogate is left for {waiting.count()} entities")


def _detect_pii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, count in slice_bounds(batch["text"], 4 << 20):
            texts = batch["text"].slice(start, count).fill_null("")
            sure = list(find_mentions(texts))
            found = [(row, *mention, None, None, None) for row, mention in sure]
            found += [
                (row, *each[0], *each[1:]) for row, each in find_candidates(texts, sure)
            ]
            if found:
                rows, *fields = zip(*found)
                typed = (
                    pa.array(each, kind)
                    for each, (_, kind) in zip(fields, _FINDING_FIELDS.values())
                )
                docs = batch["doc"].slice(start).take(rows)
                yield pa.record_batch([docs, *typed], ["doc", *_FINDING_FIELDS])


def _generate_proposals(key: bytes, first: int) -> Column:
    attempts = range(first, first + _ATTEMPTS_PER_PASS)

    @F.arrow_udf("array<string>")
    def proposals(kinds: pa.Array, values: pa.Array, genders: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist(), genders.to_pylist())
        return pa.array(
            [
                [generate_surrogate(key, *each, attempt) for attempt in attempts]
                for each in entities
            ]
        )

    return proposals("kind", "value", "gender")


def _apply_edits(text: Column, edits: Column) -> Column:
    @F.arrow_udf("string")
    def apply_edits(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, edit_lists)
        return pa.array(
            _splice(each.as_py(), some.as_py() or []) for each, some in pairs
        )

    return apply_edits(text, edits)


def _splice(text: str, edits: list[dict]) -> str:
    parts, done = [], 0
    for edit in edits:
        start, end = edit["start"], edit["end"]
        new = format_surrogate(
            text[start:end], edit["kind"], edit["surrogate"], edit["value"]
        )
        parts += text[done:start], new
        done = end
    return "".join([*parts, text[done:]])
