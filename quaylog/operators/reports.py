"""Markdown rendering for weekly and monthly reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Report display strings: a title for each period and a label for each line.
TITLES = {"weekly": "주간 보고서", "monthly": "월간 보고서"}
RANGE_LABEL = "기간"
MEASURE_LABELS = {
    "total_messages": "총 메시지 수",
    "urgent_count": "URGENT 건수",
    "sla_breach_count": "SLA 위반 건수",
    "top_keywords": "상위 키워드",
    "top_senders": "상위 발신자",
}


def with_report_text(kpi: DataFrame) -> DataFrame:
    """Render each KPI row as Markdown in `document`, with one line per available measure."""
    title = F.coalesce(
        *(F.when(F.col("period") == key, text) for key, text in TITLES.items())
    )
    start_date = F.col("start_date").cast("string")
    end_date = F.col("end_date").cast("string")
    lines = [
        F.format_string("# %s %s\n\n", "group_name", title),
        F.format_string(f"{RANGE_LABEL}: %s ~ %s\n", start_date, end_date),
        *(
            F.format_string(f"{label}: %s\n", measure)
            for measure, label in MEASURE_LABELS.items()
            if measure in kpi.columns
        ),
    ]
    return kpi.withColumn("document", F.concat(*lines))
