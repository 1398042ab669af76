"""The eight dashboard reports. They count order lines rather than orders and include cancelled orders."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently
from tillhouse.functions.numbers import money_sum, safe_divide
from tillhouse.model.calendar import Calendar, is_weekend, month_name
from tillhouse.operators.ranking import top_per_group, with_rank
from tillhouse.operators.unions import union_all, union_tagged
from tillhouse.reports.star import (
    FILTER_COLUMNS,
    DISTINCT_COUNT_COLUMNS,
    FilterScope,
    Star,
    sum_measures,
)
from tillhouse.reports.totals import MaterializedTotalsScope
from tillhouse.sinks.store import Run, Snapshot

TOP_COUNT = 10

# Display labels for the day_type column.
WEEKEND = "Fin de Semana"
WORKING_DAY = "Día Laboral"

CUSTOMER_GROUP_COLUMNS = ("full_name", "country", "segment")
_VOLUME_MEASURES = ("line_count", "units", "revenue")


def kpi_summary(scope: FilterScope) -> DataFrame:
    """Return line count, distinct customers and products, revenue, average line total and units.

    All metrics are zero when no fact rows match.
    """
    avg_line_total = F.coalesce(_average_per_line("revenue"), F.lit(0.0)).alias(
        "avg_line_total"
    )
    kpis_df = scope.headline().select(
        *scope.keys,
        "line_count",
        "customers",
        "products",
        "revenue",
        avg_line_total,
        "units",
    )
    return scope.deliver(kpis_df)


def sales_by_month(scope: FilterScope) -> DataFrame:
    """Return line count, units, revenue and average line total for each month with sales, in calendar order."""
    monthly_df = _aggregate_by_period(
        scope, build_month_labels(scope.star.calendar.day_of())
    )
    return scope.deliver(
        monthly_df.withColumn("avg_line_total", _average_per_line("revenue")),
        "year",
        "month",
    )


def sales_by_quarter(scope: FilterScope) -> DataFrame:
    """Return line count, units and revenue for each quarter with sales, in calendar order."""
    sale_date = scope.star.calendar.day_of()
    period_cols = {
        "year": F.year(sale_date),
        "quarter": F.quarter(sale_date),
        "period": F.date_format(sale_date, "QQQ y"),
    }
    return scope.deliver(_aggregate_by_period(scope, period_cols), "year", "quarter")


def sales_by_day_type(scope: FilterScope) -> DataFrame:
    """Return sales for weekends (Saturday and Sunday) and weekdays, each with its percentage of revenue."""
    day_type = F.when(is_weekend(scope.star.calendar.day_of()), WEEKEND).otherwise(
        WORKING_DAY
    )
    return scope.deliver(
        _with_revenue_pct(scope, _aggregate_by_period(scope, {"day_type": day_type}))
    )


def daily_revenue(scope: FilterScope) -> DataFrame:
    """Return revenue and line count for each day with sales, ordered by date."""
    daily_df = scope.group(scope.totals("date_key"), "date_key").agg(
        *sum_measures("revenue", "line_count")
    )
    sale_date = scope.star.calendar.day_of().alias("sale_date")
    return scope.deliver(
        daily_df.select(*scope.keys, sale_date, "revenue", "line_count"), "sale_date"
    )


def sales_by_category(scope: FilterScope) -> DataFrame:
    """Aggregate sales by category at the time of sale, ordered by revenue descending.

    The average unit price is not weighted by quantity.
    """
    joined_df = scope.totals("category_key").join(scope.star.categories, "category_key")
    totals_df = _with_avg_unit_price(
        scope.group(joined_df, "category").agg(
            *sum_measures(*_VOLUME_MEASURES, "price_sum")
        )
    )
    return scope.deliver(
        _with_revenue_pct(scope, totals_df), F.desc("revenue"), "category"
    )


def top_customers(scope: FilterScope, count: int = TOP_COUNT) -> DataFrame:
    """Return the top customers by revenue. Customers with the same name, country and segment are grouped together."""
    candidates_df = scope.contenders(
        scope.star.customers,
        "customer_key",
        CUSTOMER_GROUP_COLUMNS,
        "revenue * 100",
        count,
    )
    joined_df = scope.totals("customer_key").join(candidates_df, "customer_key")
    return scope.deliver(
        select_top_customers(
            scope.group(joined_df, *CUSTOMER_GROUP_COLUMNS), scope.keys, count
        ),
        "rank",
    )


def select_top_customers(
    grouped_totals: GroupedData, partition_cols: Sequence[str], count: int = TOP_COUNT
) -> DataFrame:
    """Return the top ``count`` customers by revenue within each partition.

    ``grouped_totals`` must be grouped by ``partition_cols`` and ``CUSTOMER_GROUP_COLUMNS``.
    """
    totals_df = grouped_totals.agg(*sum_measures("line_count", "revenue"))
    top_df = top_per_group(
        totals_df, partition_cols, [F.desc("revenue"), *CUSTOMER_GROUP_COLUMNS], count
    )
    return top_df.select(
        *partition_cols, "rank", *CUSTOMER_GROUP_COLUMNS, "line_count", "revenue"
    )


def top_products(
    scope: FilterScope, count: int = TOP_COUNT, by_list_price: bool = False
) -> DataFrame:
    """Return the top products by units sold, grouped by name, current category and optionally list price."""
    group_cols = ["product_name", "category", *(["price"] if by_list_price else [])]
    candidates_df = scope.contenders(
        scope.star.products, "product_key", group_cols, "units", count
    )
    joined_df = scope.totals("product_key").join(candidates_df, "product_key")
    totals_df = scope.group(joined_df, *group_cols).agg(
        *sum_measures(*_VOLUME_MEASURES, "price_sum")
    )
    top_df = _with_avg_unit_price(
        top_per_group(totals_df, scope.keys, [F.desc("units"), *group_cols], count)
    )
    return scope.deliver(
        top_df.select(
            *scope.keys, "rank", *group_cols, "units", "revenue", "avg_unit_price"
        ),
        "rank",
    )


REPORTS: dict[str, Callable[[FilterScope], DataFrame]] = {
    "kpi_summary": kpi_summary,
    "sales_by_month": sales_by_month,
    "sales_by_category": sales_by_category,
    "sales_by_quarter": sales_by_quarter,
    "sales_by_day_type": sales_by_day_type,
    "daily_revenue": daily_revenue,
    "top_customers": top_customers,
    "top_products": top_products,
}


def filter_options(categories_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the year and category filter options, numbered within each filter, including those without sales."""
    years_df = categories_df.sparkSession.range(
        calendar.years.start, calendar.years.stop, numPartitions=1
    )
    ranked_df = with_rank(
        categories_df.select("category").distinct(), ["category"], "list_no"
    )
    options_by_filter = {
        "year": years_df.selectExpr(
            "string(id) AS choice", f"int(id - {calendar.years.start} + 1) AS list_no"
        ),
        "category": ranked_df.selectExpr(
            "category AS choice", "int(list_no) AS list_no"
        ),
    }
    return union_tagged(options_by_filter, "filter_name")


def refresh_dashboard(run: Run, star: Star) -> None:
    """Overwrite ``filter_options`` and one table per report, each covering every filter combination.

    Facts are read incrementally: only rows added since the store's last refresh are processed.
    """
    scope = MaterializedTotalsScope(run, star)

    def write_report(name: str) -> None:
        run.replace(name, REPORTS[name](scope))

    run_concurrently(
        run.spark,
        lambda: run.replace(
            "filter_options", filter_options(star.categories, star.calendar)
        ),
        *(partial(write_report, name) for name in REPORTS),
    )


def dashboard_contents(snapshot: Snapshot) -> DataFrame:
    """Return a refreshed dashboard's row count and revenue per filter combination and report, including zeros.

    The KPI summary also includes its distinct ``customers`` and ``products`` counts, and each top-N report
    includes its top-ranked name as ``leader``.
    """
    extra_exprs = {
        "kpi_summary": [*DISTINCT_COUNT_COLUMNS],
        "top_customers": ["if(rank = 1, full_name, NULL) AS leader"],
        "top_products": ["if(rank = 1, product_name, NULL) AS leader"],
    }
    report_dfs = {
        name: snapshot.read(name).selectExpr(
            *FILTER_COLUMNS, "revenue", *extra_exprs.get(name, [])
        )
        for name in REPORTS
    }
    report_rows_df = union_tagged(report_dfs, "report")
    expected_keys_df = snapshot.read("kpi_summary").select(
        *FILTER_COLUMNS, F.explode(F.lit(list(REPORTS))).alias("report")
    )
    grouped = union_all([report_rows_df, expected_keys_df]).groupBy(
        *FILTER_COLUMNS, "report"
    )
    extra_aggs = (
        F.max(name).alias(name) for name in (*DISTINCT_COUNT_COLUMNS, "leader")
    )
    return grouped.agg(
        F.count("revenue").alias("row_count"),
        money_sum("revenue").alias("revenue"),
        *extra_aggs,
    )


def build_month_labels(date_col: Column) -> dict[str, Column]:
    """Derive ``year``, ``month``, ``month_name`` and ``period`` (e.g. 'January 2024') from a date column."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "month_name": month_name(date_col),
        "period": F.date_format(date_col, "MMMM y"),
    }


def _aggregate_by_period(
    scope: FilterScope, period_cols: Mapping[str, Column]
) -> DataFrame:
    return scope.group(
        scope.totals("date_key").withColumns(period_cols), *period_cols
    ).agg(*sum_measures(*_VOLUME_MEASURES))


def _average_per_line(measure: str) -> Column:
    return safe_divide(F.col(measure), F.col("line_count"))


def _with_avg_unit_price(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_unit_price", _average_per_line("price_sum")).drop(
        "price_sum"
    )


def _with_revenue_pct(scope: FilterScope, report_df: DataFrame) -> DataFrame:
    # Window partitions stay small because the input is already aggregated to one row per category or day type.
    total_revenue = F.sum("revenue").over(Window.partitionBy(*scope.keys))
    return report_df.withColumn(
        "revenue_pct", 100 * safe_divide(F.col("revenue"), total_revenue)
    )
