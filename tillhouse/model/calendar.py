"""The warehouse calendar."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calendar:
    """The date range in which sales can be recorded, with sequential date keys starting at 1.

    Keys and dates are converted arithmetically, so loads and reports never join the date dimension, and a
    year filter is pushed down to the fact scan as a key range. Changing ``last_day`` preserves existing keys.
    """

    first_day: date = date(2023, 1, 1)
    last_day: date = date(2026, 12, 31)

    @property
    def years(self) -> range:
        return range(self.first_day.year, self.last_day.year + 1)

    def key(self, day: date) -> int:
        return (day - self.first_day).days + 1

    def key_of(self, day: Column) -> Column:
        """Convert a date column to date keys. Dates outside the calendar become null."""
        return F.when(
            day.between(self.first_day, self.last_day),
            F.datediff(day, F.lit(self.first_day)) + 1,
        )

    def day_of(self, date_key: str = "date_key") -> Column:
        """Convert a date key column to dates."""
        return F.expr(f"date_add(DATE'{self.first_day}', {date_key} - 1)")

    def covers(self, year: int | None = None) -> Column:
        """Return a predicate that ``date_key`` is within the calendar, and within ``year`` if given."""
        start_date = self.first_day
        end_date = self.last_day
        if year is not None:
            if year not in self.years:
                return F.lit(False)
            start_date = max(start_date, date(year, 1, 1))
            end_date = min(end_date, date(year, 12, 31))
        return F.expr(
            f"date_key >= {self.key(start_date)} AND date_key <= {self.key(end_date)}"
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension. Weeks start on Sunday (weekday 1), and week 1 contains 1 January."""
        keys = spark.range(1, self.key(self.last_day) + 1, numPartitions=1).selectExpr(
            "int(id) AS date_key"
        )
        return keys.withColumn("date", self.day_of()).withColumns(
            {
                "year": F.year("date"),
                "month": F.month("date"),
                "month_name": month_name("date"),
                "quarter": F.quarter("date"),
                "day": F.dayofmonth("date"),
                "weekday": F.dayofweek("date"),
                "day_name": F.date_format("date", "EEEE"),
                "week": F.expr(
                    "int((dayofyear(date) + dayofweek(trunc(date, 'year')) - 2) DIV 7 + 1)"
                ),
                "is_weekend": is_weekend("date"),
            }
        )


def month_name(day: Column | str) -> Column:
    return F.date_format(day, "MMMM")


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5
