"""Date string parsers, and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import strip_white_space

_STRICT_DATE = r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_SECONDS_WIDTH = len("yyyy-MM-dd HH:mm:ss")

_YEAR = "(?<year>(?!0000)[0-9]{4})"
_MONTH = "(?<month>[0-9]{1,2})"
_DAY = "(?<day>[0-9]{1,2})"
_TIME = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"

# Date formats accepted by recover_date, in order of precedence.
DATE_PATTERNS = {
    "iso": f"{_YEAR}-{_MONTH}-{_DAY}",
    "day_first": f"{_DAY}/{_MONTH}/{_YEAR}",
    "month_first": f"{_MONTH}/{_DAY}/{_YEAR}",
    "iso_time": f"{_YEAR}-{_MONTH}-{_DAY} {_TIME}",
}


def as_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. A plain cast would also accept ``2024`` or ``2024-01-05T10:00``."""
    return F.when(F.rlike(text, F.lit(_STRICT_DATE)), F.trim(text)).try_cast("date")


def recover_date(text: Column | str) -> Column:
    """Return a struct of ``parsed_date`` and ``date_form`` for the first format that yields a valid date, or null.

    Anything after the seconds of a timestamp, such as fractional seconds or a time zone, is ignored.
    """
    truncated = F.substring(strip_white_space(text), 1, _SECONDS_WIDTH)
    candidates = []
    for format_name, pattern in DATE_PATTERNS.items():
        anchored_pattern = F.lit(rf"^{pattern}\z")
        iso_text = F.regexp_replace(
            truncated, anchored_pattern, F.lit("${year}-${month}-${day}")
        )
        parsed = F.when(F.rlike(truncated, anchored_pattern), iso_text).try_cast("date")
        candidates.append(
            F.when(
                F.isnotnull(parsed),
                F.struct(
                    parsed.alias("parsed_date"), F.lit(format_name).alias("date_form")
                ),
            )
        )
    return F.coalesce(*candidates)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would convert from the system to the session time zone."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def format_timestamp(column_name: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, for clients whose timestamp type cannot hold the year 9999."""
    return F.substring(F.col(column_name).cast("string"), 1, _SECONDS_WIDTH)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime in whole seconds. This is the default run time for jobs."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
