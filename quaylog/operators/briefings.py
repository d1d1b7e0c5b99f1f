"""Build morning briefings that organize a group's messages into five overlapping sections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.functions.filters import has_tag
from quaylog.functions.text import or_empty
from quaylog.functions.times import parse_date
from quaylog.operators.chat import is_sla_breach, is_urgent
from quaylog.operators.ranking import number_rows_per_group
from quaylog.workspace import broadcast_if_small, materialize

# Briefing title template and section headings, in display order.
TITLE = "# %s 아침 회의 보고서 (%s)"
HEADINGS = {
    "yesterday": "## 1. 전날 주요 업무",
    "action": "## 2. 오늘 할 일",
    "important": "## 3. 중요 이슈",
    "urgent": "## 4. 급한 일 (URGENT)",
    "missed": "## 5. 놓친 일 / 미처리 건",
}
MEETING_TIME = "07:00"

MAX_LINES_PER_PART = 500_000

_BRIEFING_KEYS = ["group_name", "day"]


def assign_by_cutoff(chat_df: DataFrame, cutoff: str = MEETING_TIME) -> DataFrame:
    """Assign each row as a candidate for the briefings on its save date and the next day.

    Adds day and is_covered, which indicates whether the message was sent by that day's `cutoff`.
    Rows with an unparseable send time count as covered so that they are not dropped.
    """
    candidate_days = F.array("save_date", F.date_add("save_date", 1))
    dated_df = chat_df.withColumn("sent_on", parse_date(F.col("msg_date")))
    msg_time = F.col("msg_time")
    after_cutoff = msg_time.rlike(r"\A([01]\d|2[0-3]):[0-5]\d\z") & (msg_time > cutoff)
    sent_on, day = F.col("sent_on"), F.col("day")
    is_late = (sent_on > day) | ((sent_on == day) & after_cutoff)
    candidates_df = dated_df.withColumn("day", F.explode(candidate_days))
    return candidates_df.withColumn("is_covered", ~F.coalesce(is_late, F.lit(False)))


def assign_by_save_date(chat_df: DataFrame) -> DataFrame:
    """Assign each row to its save date's briefing. Unlike `assign_by_cutoff`, all are covered."""
    return chat_df.withColumns({"day": F.col("save_date"), "is_covered": F.lit(True)})


def section_items(candidates_df: DataFrame) -> DataFrame:
    """Return one row per message and section, numbered within the section in arrival order."""
    numbered_df = number_rows_per_group(
        _explode_sections(candidates_df),
        [*_BRIEFING_KEYS, "section"],
        ["seq"],
        "position",
    )
    section_name = F.element_at(F.lit(list(HEADINGS)), F.col("section")).alias(
        "section"
    )
    return numbered_df.select(
        "seq", section_name, *_BRIEFING_KEYS, "position", "message"
    )


def render_parts(
    candidates_df: DataFrame, max_lines: int = MAX_LINES_PER_PART
) -> DataFrame:
    """Render Markdown per group and day, returning group_name, day, part and document.

    part is null for an unsplit document. Documents longer than `max_lines` are split into parts
    numbered from 1 and rendered by separate tasks, to avoid skew from high-volume groups.
    """
    briefings_df = materialize(candidates_df.groupBy(*_BRIEFING_KEYS).count())
    bullet = F.concat(F.lit("- "), or_empty(F.col("message")), F.lit("\n"))
    lines_df = (
        _explode_sections(candidates_df).withColumn("line", bullet).drop("message")
    )
    lines_df = lines_df.unionByName(
        briefings_df.select(*_BRIEFING_KEYS, F.inline(_heading_lines())), True
    )

    max_possible_lines = (F.col("count") + 1) * len(HEADINGS) + 1
    large_briefings_df = briefings_df.filter(max_possible_lines > max_lines).select(
        *_BRIEFING_KEYS
    )
    if large_briefings_df.isEmpty():
        part_lines_df = lines_df.withColumn("part", F.lit(None).cast("bigint"))
    else:
        large_briefings_df = broadcast_if_small(large_briefings_df)
        split_df = _with_part_numbers(
            lines_df.join(large_briefings_df, _BRIEFING_KEYS, "left_semi"), max_lines
        )
        part_lines_df = split_df.unionByName(
            lines_df.join(large_briefings_df, _BRIEFING_KEYS, "left_anti"), True
        )
    document = _concat_in_order("section", "seq", "line").alias("document")
    return part_lines_df.groupBy(*_BRIEFING_KEYS, "part").agg(document)


def merge_parts(parts_df: DataFrame) -> DataFrame:
    """Concatenate parts into one document per group and day. Each must fit in a single value."""
    unsplit_df = parts_df.filter(F.col("part").isNull()).drop("part")
    grouped_parts = parts_df.filter(F.col("part").isNotNull()).groupBy(*_BRIEFING_KEYS)
    return unsplit_df.unionByName(
        grouped_parts.agg(_concat_in_order("part", "document").alias("document"))
    )


def _explode_sections(candidates_df: DataFrame) -> DataFrame:
    """Return one row per covered message and matching section. Section numbers start at 1."""
    conditions = {
        "yesterday": F.col("msg_date") == F.date_sub("day", 1).cast("string"),
        "action": has_tag(F.col("tags"), "ACTION"),
        "important": has_tag(F.col("tags"), "IMPORTANT"),
        "urgent": is_urgent(),
        "missed": is_sla_breach(),
    }
    sections = F.array(
        *(F.when(conditions[name], i) for i, name in enumerate(HEADINGS, start=1))
    )
    covered_df = candidates_df.filter("is_covered")
    items_df = covered_df.select(
        *_BRIEFING_KEYS, F.explode(sections).alias("section"), "seq", "message"
    )
    return items_df.filter(F.col("section").isNotNull())


def _heading_lines() -> Column:
    """Build the title and heading lines. They have no seq, so they sort before their items."""
    title = F.format_string(TITLE + "\n", F.col("day").cast("string"), "group_name")
    lines = [title, *(F.lit(f"\n{heading}\n") for heading in HEADINGS.values())]
    return F.array(
        *(
            F.struct(F.lit(i).alias("section"), line.alias("line"))
            for i, line in enumerate(lines)
        )
    )


def _with_part_numbers(lines_df: DataFrame, max_lines: int) -> DataFrame:
    numbered_df = number_rows_per_group(
        lines_df, _BRIEFING_KEYS, ["section", "seq"], "number"
    )
    part = F.when(F.col("group_size") > max_lines, F.ceil(F.col("number") / max_lines))
    return numbered_df.select(*lines_df.columns, part.alias("part"))


def _concat_in_order(*sort_and_text_cols: str) -> Column:
    sorted_structs = F.sort_array(F.collect_list(F.struct(*sort_and_text_cols)))
    return F.array_join(sorted_structs[sort_and_text_cols[-1]], "")
