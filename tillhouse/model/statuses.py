"""The static lookup table of order statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps each status to its surrogate key. Blank or unlisted statuses map to UNKNOWN.
STATUS_KEYS = {"UNKNOWN": 1, "PENDING": 2, "SHIPPED": 3, "DELIVERED": 4, "CANCELLED": 5}


def status_key(status: str = "status") -> Column:
    """Map a raw status column to its key, ignoring case and surrounding spaces."""
    cases = " ".join(f"WHEN '{name}' THEN {key}" for name, key in STATUS_KEYS.items())
    return F.expr(
        f"CASE upper(trim({status})) {cases} ELSE {STATUS_KEYS['UNKNOWN']} END"
    )


def is_cancelled(status: str = "status") -> Column:
    return status_key(status) == STATUS_KEYS["CANCELLED"]


def catalogue(spark: SparkSession) -> DataFrame:
    """Return the statuses and their keys as a DataFrame."""
    entries = ", ".join(f"({key}, '{name}')" for name, key in STATUS_KEYS.items())
    return spark.sql(f"VALUES {entries} AS statuses (status_key, status)").coalesce(1)
