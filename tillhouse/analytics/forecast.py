"""Daily revenue forecasts per category.

The model multiplies a weekly trend by day-of-week seasonality. The trend is a linear fit to the weekly totals,
using weighted least squares with exponential time decay. Both components are computed from sums, so fitting
takes only a few aggregations over one row per category and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions.numbers import MONEY_SUM_TYPE
from tillhouse.operators.keys import highest_key
from tillhouse.reports.star import Star

# Half-life of the exponential decay applied to the weekly weights.
HALF_LIFE_WEEKS = 16
# Ridge term added to the variance of the week numbers; it shrinks the slope of categories with a short history.
_SLOPE_DAMPING = 50.0
# Prior weight, in fact rows, for smoothing a category's weekday seasonality toward the global pattern.
_SEASONALITY_PRIOR_FACTS = 20_000


def forecast_revenue(star: Star, days: int = 28, held_out: bool = True) -> DataFrame:
    """Return ``forecast`` and ``actual`` revenue per category and ``sale_date`` over a horizon of ``days`` days.

    If ``held_out`` is true, the horizon is the last ``days`` days of data and the model is fitted on earlier
    days only. Otherwise, the horizon starts after the last day of data and ``actual`` is 0.
    """
    grouped_sales = star.sales.groupBy("category_key", "date_key")
    daily_df = materialize(
        grouped_sales.agg(
            F.expr("sum(line_total) AS revenue"), F.expr("count(*) AS facts")
        )
    )
    cutoff_date_key = highest_key(daily_df, "date_key") - (days if held_out else 0)
    train_df = daily_df.filter(F.col("date_key") <= cutoff_date_key).selectExpr(
        "category_key",
        f"({cutoff_date_key} - date_key) DIV 7 AS weeks_ago",
        "pmod(date_key, 7) AS weekday",
        "double(revenue) AS revenue",
        "facts",
    )
    horizon_df = _fit_weekly_trends(train_df).selectExpr(
        "*", f"explode(sequence(1, {days})) AS days_ahead"
    )
    horizon_df = horizon_df.selectExpr(
        "category_key",
        f"{cutoff_date_key} + days_ahead AS date_key",
        f"pmod({cutoff_date_key} + days_ahead, 7) AS weekday",
        # The midpoint of the last training week is three days before the cutoff.
        "mean_revenue + slope * (-(days_ahead + 3) / 7 - mean_weeks_ago) AS week_revenue",
    )
    return (
        horizon_df.join(_compute_weekday_shares(train_df), ["category_key", "weekday"])
        .join(daily_df, ["category_key", "date_key"], "left")
        .join(star.categories, "category_key")
        .select(
            "category",
            star.calendar.day_of().alias("sale_date"),
            F.expr(f"CAST(coalesce(revenue, 0) AS {MONEY_SUM_TYPE}) AS actual"),
            F.expr("greatest(week_revenue * share, 0) AS forecast"),
        )
    )


def _fit_weekly_trends(train_df: DataFrame) -> DataFrame:
    """Fit each category's linear trend, returning ``slope`` and weighted means. Weeks without sales count as 0."""
    weekly_df = train_df.groupBy("category_key", "weeks_ago").agg(
        F.sum("revenue").alias("revenue")
    )
    history_df = weekly_df.groupBy("category_key").agg(
        F.expr(
            "map_from_entries(collect_list(struct(weeks_ago, revenue))) AS revenue_in"
        ),
        F.expr("max(weeks_ago) AS first_week"),
    )
    filled_weeks_df = history_df.selectExpr(
        "*", "explode(sequence(0, first_week)) AS x"
    ).selectExpr(
        "category_key",
        "x",
        "coalesce(revenue_in[x], 0) AS y",
        f"power(0.5, x / {HALF_LIFE_WEEKS}) AS weight",
    )
    terms = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    weighted_means = (
        F.expr(f"sum(weight * {term}) / sum(weight) AS {name}")
        for name, term in terms.items()
    )
    return (
        filled_weeks_df.groupBy("category_key")
        .agg(*weighted_means)
        .selectExpr(
            "category_key",
            "x AS mean_weeks_ago",
            "y AS mean_revenue",
            f"(xy - x * y) / (xx - x * x + {_SLOPE_DAMPING}) AS slope",
        )
    )


def _compute_weekday_shares(train_df: DataFrame) -> DataFrame:
    """Estimate each weekday's ``share`` of weekly revenue per category."""
    # Estimate seasonality from fact row counts, which are far less sensitive to outlier orders than revenue.
    weekday_sums_sql = ", ".join(
        f"sum(if(weekday = {day}, facts, 0))" for day in range(7)
    )
    counts_df = train_df.groupBy("category_key").agg(
        F.expr(f"array({weekday_sums_sql}) AS days"), F.expr("sum(facts) AS total")
    )
    weekday_counts_df = counts_df.selectExpr(
        "category_key", "total", "posexplode(days) AS (weekday, facts)"
    )
    weekday_window = Window.partitionBy("weekday")
    global_share = F.sum("facts").over(weekday_window) / F.sum("total").over(
        weekday_window
    )
    share = (F.col("facts") + _SEASONALITY_PRIOR_FACTS * global_share) / (
        F.col("total") + _SEASONALITY_PRIOR_FACTS
    )
    return weekday_counts_df.select("category_key", "weekday", share.alias("share"))
