"""Report entry points that query a data folder's ``dw_`` tables or the data loaded from its feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.execution import run_concurrently, new_scratch_path
from tillhouse.model.calendar import Calendar
from tillhouse.model.feeds import CUSTOMERS, ORDER_LINES, PRODUCTS
from tillhouse.quality.validation import read_staged
from tillhouse.reports import activity, dashboard, sketches, trends, upkeep
from tillhouse.reports.star import AllFiltersScope, SingleFilterScope, Star
from tillhouse.sinks.store import TableStore
from tillhouse.sources import api
from tillhouse.sources.tables import read_table
from tillhouse.warehouse import history
from tillhouse.warehouse.bookmarks import unread_feeds
from tillhouse.warehouse.dimensions import extract_categories
from tillhouse.warehouse.from_folder import (
    load_orders_from_folder,
    load_sales_from_folder,
    initialize_warehouse,
)
from tillhouse.warehouse.staging import prepare_comments_for_staging


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the summary KPIs: line, customer and product counts, revenue, average line total and units."""
    return dashboard.kpi_summary(
        SingleFilterScope(Star.in_folder(spark, data_dir), year, category)
    )


def sales_by_month(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return line count, units, revenue and average line total per month."""
    return dashboard.sales_by_month(
        SingleFilterScope(Star.in_folder(spark, data_dir), year, category)
    )


def sales_by_category(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return line count, units, revenue, average unit price and revenue share per category."""
    return dashboard.sales_by_category(
        SingleFilterScope(Star.in_folder(spark, data_dir), year, category)
    )


def sales_by_quarter(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return line count, units and revenue per quarter."""
    return dashboard.sales_by_quarter(
        SingleFilterScope(Star.in_folder(spark, data_dir), year, category)
    )


def sales_by_day_type(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Compare weekend and weekday sales."""
    return dashboard.sales_by_day_type(
        SingleFilterScope(Star.in_folder(spark, data_dir), year, category)
    )


def daily_revenue(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return revenue and line count per sale date."""
    return dashboard.daily_revenue(
        SingleFilterScope(Star.in_folder(spark, data_dir), year, category)
    )


def top_customers(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the top ten customers by revenue."""
    return dashboard.top_customers(
        SingleFilterScope(Star.in_folder(spark, data_dir), year, category)
    )


def top_products(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    category: str | None = None,
    by_list_price: bool = False,
) -> DataFrame:
    """Return the top ten products by units sold."""
    scope = SingleFilterScope(Star.in_folder(spark, data_dir), year, category)
    return dashboard.top_products(scope, by_list_price=by_list_price)


def top_products_by_list_price(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the top ten products with their list price and average price paid.

    Products with the same name but different list prices are ranked separately.
    """
    return top_products(spark, data_dir, year, category, by_list_price=True)


def sales_drilldown(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2024,
    category: str | None = "KIDS' CORNER",
) -> DataFrame:
    """Return line-level sales for a year and category, with date, customer and product attributes."""
    return trends.get_sales_drilldown(Star.in_folder(spark, data_dir), year, category)


def report_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and category filter options that will be available once the staged products are loaded."""
    staged_categories = extract_categories(
        read_staged(spark, data_dir, PRODUCTS)
    ).select("category")
    existing_categories = read_table(spark, data_dir, "dw_categories").select(
        "category"
    )
    return dashboard.filter_options(
        existing_categories.union(staged_categories), Calendar()
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the eight dashboard reports for every filter combination and return a summary with their row counts."""
    with TableStore(spark, output_dir).run() as run:
        dashboard.refresh_dashboard(run, Star.in_folder(spark, data_dir))
    return dashboard.dashboard_contents(run).drop("customers", "products", "leader")


def dashboard_upkeep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load sales batch by batch, incrementally refresh the stored reports and return a per-batch summary of them."""
    root = output_dir or new_scratch_path(spark, "upkeep")
    warehouse_store, dashboard_store = (
        TableStore(spark, f"{root}/{name}") for name in ("warehouse", "dashboard")
    )
    with warehouse_store.run() as run:
        initialize_warehouse(run, data_dir)
    with unread_feeds(warehouse_store, data_dir) as raw_feeds:
        return upkeep.load_and_refresh_reports(
            warehouse_store, dashboard_store, raw_feeds
        )


def kpi_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary KPIs for every year and category combination, including subtotals and the grand total."""
    return dashboard.kpi_summary(AllFiltersScope(Star.in_folder(spark, data_dir)))


def top_customers_per_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers for each year and category."""
    return trends.get_top_customers_per_year_and_category(
        Star.in_folder(spark, data_dir)
    )


def monthly_sales_after_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load sales from the raw feeds and return monthly totals with the lines and revenue added by the load."""
    store = TableStore(spark, output_dir)
    with store.run() as run:
        load_sales_from_folder(run, data_dir)
    return trends.get_monthly_sales_with_additions(Star.published(store.published()))


def revenue_by_country_as_of(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load orders and customer history, then attribute each order to the customer's country as of the order date."""
    with TableStore(spark, output_dir).run() as run:
        run_concurrently(
            spark,
            lambda: load_orders_from_folder(run, data_dir),
            lambda: history.load_history(run, read_staged(spark, data_dir, CUSTOMERS)),
        )
    return trends.revenue_by_country_as_of(
        run.read("fact_orders"), run.read(history.HISTORY_TABLE)
    )


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and year-to-date revenue per category, with month-over-month and year-over-year ratios."""
    return trends.revenue_growth(Star.in_folder(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and revenue by first-purchase month cohort."""
    return trends.customer_cohorts(Star.in_folder(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and classify them as A, B or C by cumulative revenue share."""
    return trends.product_abc_classes(Star.in_folder(spark, data_dir))


def api_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, comments and commenters for each API user."""
    responses = read_table(spark, data_dir, "api_responses")
    users, posts, comments = (
        api.get_endpoint_records(responses, endpoint).filter("failed = ''")
        for endpoint in api.ENDPOINTS
    )
    return activity.summarize_user_activity(
        users, posts, prepare_comments_for_staging(comments).filter("too_long = ''")
    )


def approx_distinct_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store HyperLogLog sketches per year and category, then estimate distinct counts for each filter combination."""
    star = Star.in_folder(spark, data_dir)
    with TableStore(spark, output_dir).run() as run:
        summaries = run.replace("distinct_summaries", sketches.distinct_summaries(star))
    return sketches.estimate_distinct_counts(star, summaries)


def approx_line_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the line total per year and category."""
    return sketches.estimate_line_total_quantiles(Star.in_folder(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.5% of the staged order lines."""
    return sketches.estimate_best_sellers(read_staged(spark, data_dir, ORDER_LINES))
