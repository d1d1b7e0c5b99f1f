"""Access log transformations. Input lines contain API keys, which are never included in results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.functions.times import parse_timestamp_seconds
from quaylog.operators.columns import with_computed, with_json_fields

ENDPOINT_HOUR = ["hour_start", "method", "path"]

# The path of a URL, after any scheme and authority (RFC 3986).
_URL_PATH_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"


def latest_requests(lines_df: DataFrame, n: int = 5) -> DataFrame:
    """Parse requests from the last `n` lines, skipping lines that are not JSON objects."""
    field_types = dict.fromkeys(["timestamp", "client_ip", "url"], "string")
    tail_df = with_json_fields(
        lines_df.orderBy(F.desc("seq")).limit(n), "line_text", field_types
    )
    requests_df = tail_df.filter("is_object").select("seq", *field_types)
    return requests_df.withColumnRenamed("timestamp", "logged_at")


def client_traffic(lines_df: DataFrame) -> DataFrame:
    """Count all requests and those without an API key per hour, endpoint and client."""
    field_types = dict.fromkeys(
        ["timestamp", "client_ip", "method", "url", "api_key"], "string"
    )
    logged_at = parse_timestamp_seconds(F.col("timestamp"), allow_fraction=True)
    parsed_df = with_computed(
        with_json_fields(lines_df, "line_text", field_types, ["api_key"]), at=logged_at
    )
    hour_start = F.concat(F.substring("timestamp", 1, 13), F.lit(":00")).try_cast(
        "timestamp_ntz"
    )
    has_no_key = ~F.col("has_api_key") | (F.col("api_key") == "")
    by_client = parsed_df.dropna(subset=["at", "method", "url"]).groupBy(
        hour_start.alias("hour_start"),
        "method",
        F.regexp_extract("url", _URL_PATH_PATTERN, 1).alias("path"),
        "client_ip",
    )
    return by_client.agg(
        F.count("*").alias("requests"), F.count_if(has_no_key).alias("without_key")
    )


def endpoint_traffic(by_client: DataFrame) -> DataFrame:
    """Roll up any number of `client_traffic` results into hourly counts per endpoint."""
    return by_client.groupBy(*ENDPOINT_HOUR).agg(
        F.sum("requests").alias("requests"),
        F.count_distinct("client_ip").alias("clients"),
        F.sum("without_key").alias("without_key"),
    )
