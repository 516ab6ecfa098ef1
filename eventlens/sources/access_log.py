"""Parser for the space-delimited web server access log: ``ip user - dd/MM/yyyy:HH:mm:ss zone method url``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from eventlens.functions.urls import is_static_asset
from eventlens.operators.rows import evaluate_once
from eventlens.sources.records import (
    accepted,
    field,
    with_split_fields,
    with_reject_reason,
)

REQUEST_FIELDS = ("ip", "user_id", "event_ms", "http_method", "url")

_FIELD_COUNT = 7
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed columns, in batch or streaming. The zone field is ignored and times are UTC."""
    parsed_df = evaluate_once(
        with_split_fields(lines, F.col("line"), " ", _FIELD_COUNT),
        {
            "ip": field(1),
            "user_id": field(2),
            "event_ms": _parse_log_time_ms(field(4)),
            "http_method": field(6),
            "url": field(7),
        },
    )
    reject_rules = {
        "blank": F.trim("line") == "",
        "too_few_fields": F.isnull("url"),
        "bad_time": F.isnull("event_ms"),
        "empty_url": F.col("url") == "",
    }
    return with_reject_reason(parsed_df, reject_rules, raw="line")


def is_page_view() -> Column:
    """Return a predicate that matches GET requests for pages rather than static assets."""
    return (F.col("http_method") == "GET") & ~is_static_asset(F.col("url"))


def page_views(lines: DataFrame) -> DataFrame:
    """Parse raw log lines and return the valid page views."""
    return (
        accepted(parse_access_log(lines))
        .filter(is_page_view())
        .select("seq", "ip", "event_ms", "url")
    )


def _parse_log_time_ms(text: Column) -> Column:
    """Parse a log timestamp to epoch milliseconds, or null if it is invalid.

    Parsing by fixed position makes the result independent of the session time zone and time parser policy.
    """

    def extract_long(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("long")

    iso_date = F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)
    )
    midnight_ms = F.unix_date(iso_date.try_cast("date")).cast("long") * DAY_MS
    time_of_day_ms = (
        extract_long(12, 2) * HOUR_MS
        + extract_long(15, 2) * MINUTE_MS
        + extract_long(18, 2) * SECOND_MS
    )
    return F.when(text.rlike(_TIMESTAMP_PATTERN), midnight_ms + time_of_day_ms)
