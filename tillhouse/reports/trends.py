"""Reports outside the dashboard: drill-down, growth, cohorts, ABC classification and point-in-time revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY_SUM_TYPE, money_sum, safe_divide
from tillhouse.model.calendar import is_weekend
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import with_rank
from tillhouse.quality.cleansing import UNKNOWN
from tillhouse.reports.dashboard import (
    CUSTOMER_GROUP_COLUMNS,
    select_top_customers,
    build_month_labels,
)
from tillhouse.reports.star import Star, aggregate_facts, sum_measures

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def get_sales_drilldown(
    star: Star, year: int | None = None, category: str | None = None
) -> DataFrame:
    """Return the line-level facts matching the filters, with date, customer and product attributes."""
    customers = star.customers.select(
        "customer_key", "customer_id", "full_name", "country", "segment"
    )
    products = star.products.selectExpr(
        "product_key", "product_id", "product_name", "category AS current_category"
    )
    facts = star.facts(year, category).withColumn("sale_date", star.calendar.day_of())
    return lookup(
        lookup(facts, customers, ["customer_key"], "inner"),
        products,
        ["product_key"],
        "inner",
    ).select(
        *(
            "sale_key",
            "order_id",
            "sale_date",
            is_weekend("sale_date").alias("is_weekend"),
        ),
        *customers.columns[1:],
        *products.columns[1:],
        *("quantity", "unit_price", "line_total", "status"),
    )


def get_monthly_sales_with_additions(star: Star) -> DataFrame:
    """Return monthly sales, with the lines and revenue that batch loads added on top of the initial facts."""
    daily_totals = aggregate_facts(
        star.sales.withColumn("added", F.isnotnull("batch_no")), ["date_key", "added"]
    )
    grouped_by_month = daily_totals.withColumns(
        build_month_labels(star.calendar.day_of())
    ).groupBy("year", "month", "period")
    return grouped_by_month.agg(
        *sum_measures("line_count", "units", "revenue"),
        safe_divide(F.sum("revenue"), F.sum("line_count")).alias("avg_line_total"),
        F.expr("sum(if(added, line_count, 0)) AS added_lines"),
        money_sum(F.expr("if(added, revenue, NULL)")).alias("added_revenue"),
    ).orderBy("year", "month")


def get_top_customers_per_year_and_category(star: Star) -> DataFrame:
    """Return the top customers for each year and category."""
    partition_columns = ["year", "category"]
    customer_totals = aggregate_facts(
        star.facts(), [*partition_columns, "customer_key"]
    ).join(star.customers, "customer_key")
    return select_top_customers(
        customer_totals.groupBy(*partition_columns, *CUSTOMER_GROUP_COLUMNS),
        partition_columns,
    )


def revenue_growth(star: Star) -> DataFrame:
    """Return revenue and growth ratios per category for every month from the first sale to the last.

    Each category's monthly revenue is collected into a map, whose size is bounded by the calendar. This fills gaps
    and looks up prior months without a second scan of the facts.
    """
    sale_date = star.calendar.day_of()
    month_no = (F.year(sale_date) * 12 + F.month(sale_date) - 1).alias("month_no")
    monthly_revenue = (
        star.facts()
        .groupBy("category", month_no)
        .agg(F.sum("line_total").alias("revenue"))
    )
    revenue_series = monthly_revenue.groupBy("category").agg(
        F.expr(
            "map_from_entries(collect_list(struct(month_no, revenue))) AS revenue_in"
        ),
        F.expr("min(month_no) AS first_month"),
        F.expr("max(month_no) AS last_month"),
    )
    with_month_range = revenue_series.selectExpr(
        "*", "sequence(min(first_month) OVER (), max(last_month) OVER ()) AS months"
    )
    gap_filled = with_month_range.selectExpr(
        "category", "revenue_in", "explode(months) AS month_no"
    ).selectExpr(
        "*",
        "int(month_no DIV 12) AS year",
        "month_no % 12 + 1 AS month",
        f"CAST(coalesce(revenue_in[month_no], 0) AS {MONEY_SUM_TYPE}) AS revenue",
    )
    ytd_window = Window.partitionBy("category", "year").orderBy("month")
    return gap_filled.select(
        *("category", "year", "month", "revenue"),
        F.sum("revenue").over(ytd_window).cast(MONEY_SUM_TYPE).alias("ytd_revenue"),
        safe_divide(F.col("revenue"), F.expr("revenue_in[month_no - 1]")).alias(
            "month_ratio"
        ),
        safe_divide(F.col("revenue"), F.expr("revenue_in[month_no - 12]")).alias(
            "year_ratio"
        ),
    )


def customer_cohorts(star: Star) -> DataFrame:
    """Return retention and revenue by first-purchase month cohort.

    Sales are pre-aggregated to one row per customer and month before any window function is applied.
    """
    month = F.trunc(star.calendar.day_of(), "month").alias("month")
    monthly_activity = star.sales.groupBy("customer_key", month).agg(
        F.sum("line_total").alias("revenue")
    )
    with_cohort = monthly_activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
    )
    cohort_totals = with_cohort.groupBy(
        "cohort_month",
        F.expr("int(months_between(month, cohort_month)) AS months_since"),
    ).agg(F.count("*").alias("active_customers"), money_sum("revenue").alias("revenue"))
    with_cohort_size = cohort_totals.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_cohort_size.selectExpr(
        *("cohort_month", "months_since", "cohort_size", "active_customers"),
        "active_customers / cohort_size AS retention",
        "revenue",
    )


def product_abc_classes(star: Star) -> DataFrame:
    """Rank all products by revenue and assign ABC classes from the cumulative share of higher-ranked products."""
    product_sales = star.sales.groupBy("product_key").agg(
        F.sum("line_total").alias("revenue")
    )
    products = star.products.join(product_sales, "product_key", "left")
    product_revenue = products.selectExpr(
        "product_id", f"CAST(coalesce(revenue, 0) AS {MONEY_SUM_TYPE}) AS revenue"
    )
    ranked = with_rank(
        product_revenue,
        [F.desc("revenue"), "product_id"],
        "rank",
        {"running_revenue": "revenue"},
    )
    total_revenue = ranked.agg(money_sum("revenue")).first()[0]
    when_clauses = " ".join(
        f"WHEN (running_revenue - revenue) * 100 < {total_revenue * threshold} THEN '{name}'"
        for name, threshold in ABC_THRESHOLDS.items()
    )
    return ranked.selectExpr(
        *("product_id", "rank", "revenue"),
        f"CAST(running_revenue AS {MONEY_SUM_TYPE}) AS running_revenue",
        f"CASE {when_clauses} ELSE 'C' END AS abc_class",
    )


def revenue_by_country_as_of(
    orders: DataFrame, customer_history: DataFrame
) -> DataFrame:
    """Aggregate orders by year and by the customer's country as of the start of the order date.

    Orders that predate a customer's first version use that version, and unknown customers get the ``UNKNOWN``
    country. Orders are pre-aggregated per customer and day before the point-in-time join.
    """
    current_country = F.max(F.expr("if(is_current, country, NULL)")).over(
        Window.partitionBy("customer_id")
    )
    versions = customer_history.withColumn("moved", F.col("country") != current_country)
    daily_orders = orders.groupBy("customer_id", "order_date").agg(
        F.expr("count(*) AS orders"), F.expr("sum(order_total) AS revenue")
    )
    day_start = "to_timestamp_ntz(order_date)"
    as_of_condition = f"(version_no = 1 OR valid_from <= {day_start}) AND (is_current OR {day_start} < valid_to)"
    orders_with_country = lookup(
        daily_orders, versions, ["customer_id"], where=as_of_condition
    ).fillna({"country": UNKNOWN})
    return orders_with_country.groupBy(
        F.year("order_date").alias("year"), "country"
    ).agg(
        F.expr("sum(orders) AS order_count"),
        money_sum("revenue").alias("revenue"),
        F.expr("sum(if(moved, orders, 0)) AS moved_orders"),
    )
