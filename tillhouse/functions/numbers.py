"""Strict parsers for numeric strings. Unparseable input returns null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"
LINE_TOTAL_TYPE = "decimal(12,2)"
MONEY_SUM_TYPE = "decimal(22,2)"

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+(?:\.0+)? *\z"
_AMOUNT_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def as_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an integer such as ``7``, ``007``, ``+7`` or ``7.0``. Fractional values and overflow return null."""
    integer_part = F.substring_index(F.trim(text), ".", 1)
    return F.when(F.rlike(text, F.lit(_INTEGER_PATTERN)), integer_part).try_cast(
        data_type
    )


def as_count(text: Column | str) -> Column:
    """Parse a quantity or stock level as a 32-bit integer."""
    return as_integer(text, "int")


def as_amount(text: Column | str, data_type: str = PRICE_TYPE) -> Column:
    """Parse a plain decimal, rounding to cents half away from zero. ``1,50``, ``1e3`` and ``NaN`` return null."""
    return F.when(F.rlike(text, F.lit(_AMOUNT_PATTERN)), F.trim(text)).try_cast(
        data_type
    )


def as_line_total(text: Column | str) -> Column:
    """Parse an order line total, which allows two more integer digits than a price."""
    return as_amount(text, LINE_TOTAL_TYPE)


def price_per_unit(total: Column | str, quantity: Column | str) -> Column:
    """Divide total by quantity, rounding half up to cents. Return 0 if the quantity is 0."""
    return F.coalesce(F.try_divide(total, quantity), F.lit(0)).cast(LINE_TOTAL_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum an amount as an exact decimal, returning 0 for empty input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM_TYPE)


def count_sum(count: Column | str) -> Column:
    """Sum partial counts, returning 0 for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
