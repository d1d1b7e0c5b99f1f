"""Validation of log requests and their conversion to logs.

A request has `seq` (arrival order), `received_at`, two headers and a JSON string in `raw_body`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.functions.lists import coalesce_to_empty_array
from quaylog.functions.signatures import hmac_sha256_base64
from quaylog.functions.text import empty_to_null
from quaylog.functions.times import parse_minute
from quaylog.operators.columns import with_computed, with_json_fields

# Request body schema. Validation errors are reported in this field order.
BODY_FIELDS = {
    "request_id": "string",
    "date_gst": "string",
    "group_name": "string",
    "summary": "string",
    "top_keywords": "array<string>",
    "sla_breaches": "bigint",
    "attachments": "array<string>",
}
OPTIONAL_FIELDS = ["request_id", "top_keywords", "sla_breaches", "attachments"]
MAX_GROUP_NAME_LENGTH = 200
MAX_SUMMARY_LENGTH = 5000


def validate_requests(
    requests: DataFrame,
    allow_negative: bool = False,
    max_keyword_length: int | None = None,
) -> DataFrame:
    """Add the parsed body fields, `errors` (the invalid field names, or "body") and `is_valid`."""
    violations = {name: F.isnull(name) & F.col(f"has_{name}") for name in BODY_FIELDS}
    violations["date_gst"] = parse_minute(F.col("date_gst")).isNull()
    violations["group_name"] = _is_null_or_too_long("group_name", MAX_GROUP_NAME_LENGTH)
    violations["summary"] = _is_null_or_too_long("summary", MAX_SUMMARY_LENGTH)
    if not allow_negative:
        violations["sla_breaches"] |= F.col("sla_breaches") < 0
    if max_keyword_length is not None:
        too_long = F.exists(
            "top_keywords", lambda keyword: F.length(keyword) > max_keyword_length
        )
        violations["top_keywords"] |= too_long

    field_errors = F.array(
        *(
            F.when(is_invalid, name).otherwise("")
            for name, is_invalid in violations.items()
        )
    )
    errors = F.when(F.col("is_object"), F.array_remove(field_errors, "")).otherwise(
        F.lit(["body"])
    )
    parsed = with_json_fields(
        requests, "raw_body", BODY_FIELDS, flagged=OPTIONAL_FIELDS
    )
    is_valid = (F.size("errors") == 0).alias("is_valid")
    validated = with_computed(parsed, errors=errors)
    return validated.select(*requests.columns, *BODY_FIELDS, "errors", is_valid)


def _is_null_or_too_long(column_name: str, max_length: int) -> Column:
    return F.coalesce(F.length(column_name) > max_length, F.lit(True))


def select_typed_or_raw(validated: DataFrame) -> DataFrame:
    """Select the typed fields for valid requests, and the raw body and errors for invalid ones."""
    is_valid = F.col("is_valid")
    typed_columns = (F.when(is_valid, F.col(name)).alias(name) for name in BODY_FIELDS)
    raw_body = F.when(~is_valid, F.col("raw_body")).alias("raw_body")
    return validated.select(
        "seq", "received_at", *typed_columns, raw_body, "errors", "is_valid"
    )


def check_signatures(requests: DataFrame, secret: str | None) -> DataFrame:
    """Verify HMAC signatures, adding `outcome` ("ok", "wrong" or "missing") and `is_accepted`.

    If no secret is set, every request is accepted with the outcome "unchecked".
    """
    if not secret:
        return requests.withColumns(
            {"outcome": F.lit("unchecked"), "is_accepted": F.lit(True)}
        )
    signature = F.col("header_signature")
    expected = hmac_sha256_base64(requests.sparkSession, F.col("raw_body"), secret)
    outcome = F.when(empty_to_null(signature).isNull(), "missing").when(
        signature == expected, "ok"
    )
    checked = with_computed(requests, outcome=outcome.otherwise("wrong"))
    return checked.withColumn("is_accepted", F.col("outcome") == "ok")


def with_log_defaults(validated: DataFrame, created_at: Column) -> DataFrame:
    """Apply defaults to optional request fields, and add `created_at` and `processed_status`."""
    return validated.withColumns(
        {
            "top_keywords": coalesce_to_empty_array(F.col("top_keywords")),
            "sla_breaches": F.coalesce("sla_breaches", F.lit(0)),
            "attachments": coalesce_to_empty_array(F.col("attachments")),
            "created_at": created_at,
            "processed_status": F.lit("ok"),
        }
    )


def deterministic_id(namespace: str, *key_columns: Column | str) -> Column:
    """Generate a UUID-formatted id for a record that has none. The id is stable across retries."""
    digest = F.md5(F.concat_ws(":", F.lit(namespace), *key_columns))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
