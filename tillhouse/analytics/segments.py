"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize

_FEATURES = (
    "double(-last_day)",
    "ln(1 + order_count)",
    "ln(1 + greatest(double(revenue), 0))",
)
_CUSTOMERS_PER_TASK = 500_000
_MIN_TASKS = 8


def segment_customers(
    sales_df: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return the recency, order count, revenue and ``segment_no`` of each customer with sales.

    Order count and revenue are log-transformed, and all features are standardized. Segments are numbered from 1
    in descending order of revenue.
    """
    orders_df = sales_df.groupBy("customer_key", "order_id").agg(
        F.expr("max(date_key) AS last_day"), F.expr("sum(line_total) AS revenue")
    )
    customers_df = materialize(
        orders_df.groupBy("customer_key").agg(
            F.expr("max(last_day) AS last_day"),
            F.expr("count(*) AS order_count"),
            F.expr("CAST(sum(revenue) AS decimal(22,2)) AS revenue"),
        )
    )
    # Round the statistics so that nondeterministic summation order does not affect the features.
    stats_exprs = (
        f"array(round(avg({feature}), 9), round(stddev_pop({feature}), 9))"
        for feature in _FEATURES
    )
    customer_count, latest_day, *feature_stats = customers_df.selectExpr(
        "count(*)", "coalesce(max(last_day), 0)", *stats_exprs
    ).first()
    output_exprs = [
        "customer_key",
        f"{latest_day} - last_day AS recency_days",
        "order_count",
        "revenue",
    ]
    if not customer_count:
        return customers_df.selectExpr(*output_exprs, "1 AS segment_no")

    scaled_features = (
        (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
    )
    features_df = customers_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # Initial centroids are sampled per partition. Partitioning and sorting based only on the customer data
    # makes the segments reproducible on any Spark cluster.
    num_partitions = max(customer_count // _CUSTOMERS_PER_TASK, _MIN_TASKS)
    train_df = features_df.repartition(
        num_partitions, "customer_key"
    ).sortWithinPartitions("customer_key")
    model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(train_df)

    centroids = model.clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centroids)), key=lambda cluster: tuple(-centroids[cluster][::-1])
    )
    segment_numbers = ", ".join(
        str(clusters_by_revenue.index(cluster) + 1) for cluster in range(len(centroids))
    )
    return model.transform(features_df).selectExpr(
        *output_exprs, f"array({segment_numbers})[prediction] AS segment_no"
    )
