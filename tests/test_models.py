"""Evaluate the models on holdout data and check that it does not leak into training."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.tables import frame
from tillhouse.analytics import recommendations
from tillhouse.analytics.cancellations import predict_cancellation_risk
from tillhouse.analytics.forecast import forecast_revenue
from tillhouse.analytics.segments import segment_customers
from tillhouse.model.calendar import Calendar
from tillhouse.reports.star import Star
from tillhouse.sources.tables import read_table


@pytest.fixture(scope="module")
def sales(spark, medium_dir):
    return read_table(spark, medium_dir, "dw_sales")


@pytest.fixture(scope="module")
def last_day(sales):
    return sales.selectExpr("max(date_key)").first()[0]


def create_star(sales):
    categories_df = sales.selectExpr(
        "category_key", "string(category_key) AS category"
    ).distinct()
    return Star({"fact_sales": sales, "dim_category": categories_df}.get)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(sales, last_day):
    daily_revenue = Counter()
    for category, date_key, line_total in collect_rows(
        sales, "category_key", "date_key", "line_total"
    ):
        daily_revenue[str(category), date_key] += line_total
    forecasts = collect_rows(forecast_revenue(create_star(sales)))
    model_error = 0
    naive_error = 0
    for category, sale_date, actual, forecast in forecasts:
        date_key = Calendar().key(sale_date)
        assert actual == daily_revenue[category, date_key] and forecast >= 0
        model_error += (float(actual) - forecast) ** 2
        naive_error += (
            float(
                actual
                - daily_revenue[category, last_day - 28 - (last_day - date_key) % 7]
            )
            ** 2
        )
    assert len(forecasts) == 28 * len({category for category, _ in daily_revenue})
    assert model_error < 0.8 * naive_error

    inflated_df = sales.withColumn(
        "line_total", F.expr(f"if(date_key > {last_day - 28}, 999, line_total)")
    )
    assert_same_rows(
        collect_rows(forecast_revenue(create_star(inflated_df)).drop("actual")),
        [(*r[:2], r[3]) for r in forecasts],
    )


def test_forecast_extrapolates_weekly_seasonality(spark):
    schema = "category_key bigint, date_key int, line_total decimal(12,2)"
    sunday_sales_df = frame(
        spark, schema, [(1, date_key, Decimal(70)) for date_key in range(1, 100, 7)]
    )
    forecast_df = forecast_revenue(create_star(sunday_sales_df), days=7, held_out=False)
    expected = [
        (date(2023, 4, 9) + timedelta(days), 70.0 * (days == 7)) for days in range(1, 8)
    ]
    assert_same_rows(collect_rows(forecast_df, "sale_date", "forecast"), expected)


def test_segments_are_compact_and_independent_of_partitioning(sales):
    segments = collect_rows(segment_customers(sales))
    _, recency, orders, revenue, labels = np.array(segments, dtype=float).T
    features = np.column_stack([recency, np.log1p(orders), np.log1p(revenue)])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    inertia = sum(
        len(cluster) * cluster.var(axis=0).sum()
        for cluster in (features[labels == label] for label in range(1, 6))
    )
    assert inertia < 0.33 * (features**2).sum()
    assert np.median(revenue[labels == 1]) > np.median(revenue[labels == 5])
    assert collect_rows(segment_customers(sales.repartition(7))) == segments


def test_identical_customers_share_one_segment(spark):
    schema = (
        "customer_key bigint, order_id bigint, date_key int, line_total decimal(12,2)"
    )
    sales_df = frame(spark, schema, [(key, key, 9, Decimal(-5)) for key in range(3)])
    assert collect_rows(segment_customers(sales_df)) == [
        (key, 0, 1, -5, 1) for key in range(3)
    ]


def test_recommendations_beat_popularity_baseline_without_leakage(sales, last_day):
    train_purchases = defaultdict(set)
    holdout_purchases = set()
    for customer, product, date_key in collect_rows(
        sales, "customer_key", "product_key", "date_key"
    ):
        if date_key <= last_day - 90:
            train_purchases[customer].add(product)
        else:
            holdout_purchases.add((customer, product))
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (key, product)
        for key, purchased in train_purchases.items()
        for product in [p for p in popular if p not in purchased][:10]
    }

    recommended = collect_rows(
        recommendations.recommend_products(sales, held_out_days=90)
    )
    assert [row[:2] for row in recommended] == [
        (key, rank) for key in sorted(train_purchases) for rank in range(1, 11)
    ]
    assert len(
        {(key, product) for key, _, product, _ in recommended} & holdout_purchases
    ) > len(baseline & holdout_purchases)

    perturbed_df = sales.withColumn(
        "product_key", F.expr(f"if(date_key > {last_day - 90}, 5, product_key)")
    )
    assert_same_rows(
        collect_rows(
            recommendations.recommend_products(perturbed_df, held_out_days=90)
        ),
        recommended,
    )


def test_candidate_pruning_matches_exhaustive_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_SECTION", 4)
    rng = np.random.default_rng(5)
    sizes = [1, 3, 9, 25, 38, 40] * 3
    purchases = {
        key: set(rng.choice(40, size, replace=False).tolist())
        for key, size in enumerate(sizes)
    }
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    category_totals = Counter(product % 3 for product in buyer_counts.elements())

    expected = []
    for key, purchased in purchases.items():
        category_counts = Counter(product % 3 for product in purchased)
        affinity = {
            c: (category_counts[c] / total + 20 / buyer_counts.total())
            / (len(purchased) + 20)
            for c, total in category_totals.items()
        }
        scores = sorted(
            (
                buyer_counts[product] * affinity[product % 3]
                for product in buyer_counts.keys() - purchased
            ),
            reverse=True,
        )
        expected += [(key, rank, score) for rank, score in enumerate(scores[:5], 1)]

    rows = [
        (key, product, product % 3, 1)
        for key, purchased in purchases.items()
        for product in purchased
    ]
    sales_df = frame(
        spark,
        "customer_key bigint, product_key bigint, category_key bigint, date_key int",
        rows,
    )
    recommended = collect_rows(recommendations.recommend_products(sales_df, count=5))
    assert_same_rows(
        [(key, rank, score) for key, rank, _, score in recommended], expected
    )
    assert len(
        {
            (key, product)
            for key, _, product, _ in recommended
            if product not in purchases[key]
        }
    ) == len(recommended)


def test_ranking_parallelism_scales_with_recommendation_count(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "OFFERS_PER_TASK", 100)
    rows = [(key, key % 30, 1, 1) for key in range(200)]
    sales_df = frame(
        spark,
        "customer_key bigint, product_key bigint, category_key bigint, date_key int",
        rows,
    )
    partition_sizes = Counter(
        collect_rows(
            recommendations.recommend_products(sales_df).select(F.spark_partition_id())
        )
    )
    assert partition_sizes.total() == 2000 and max(partition_sizes.values()) <= 200


def test_risk_ranks_cancelled_orders_higher_without_label_leakage(sales):
    scored_df = predict_cancellation_risk(sales)
    orders_pdf = scored_df.toPandas()
    cancelled_risk, uncancelled_risk = (
        orders_pdf.risk[orders_pdf.cancelled == flag].to_numpy()
        for flag in (True, False)
    )
    assert orders_pdf.risk.between(0, 1).all()
    assert (cancelled_risk[:, None] > uncancelled_risk).mean() > 0.68

    is_holdout = F.col("order_id").isin(orders_pdf.order_id.tolist())
    relabelled_df = sales.withColumn(
        "status", F.when(is_holdout, "Cancelled").otherwise(F.col("status"))
    )
    assert_same_rows(
        collect_rows(predict_cancellation_risk(relabelled_df), "order_id", "risk"),
        collect_rows(scored_df, "order_id", "risk"),
    )


def test_risk_is_low_and_constant_without_prior_cancellations(sales):
    ((risk,),) = collect_rows(
        predict_cancellation_risk(sales.withColumn("status", F.lit("Shipped")))
        .select("risk")
        .distinct()
    )
    assert 0 < risk < 0.01
