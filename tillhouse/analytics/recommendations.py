"""Top-k product recommendations per customer.

A product's score is the probability that it is the customer's next new purchase: the customer's category
affinity times the product's recency-weighted share of that category's buyers. Affinity is the customer's own
category distribution, smoothed toward the global one for customers with few purchases.

Customers are never cross joined with products. The product ranking within a category is the same for every
customer, as is the ranking across the categories a customer has not bought from. For a customer who bought n
products from such a ranking (a ``shelf``), the top k unpurchased products are therefore within its first
n + k, so the results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize, materialize_with_metrics
from tillhouse.operators.joins import broadcast_if_small, lookup, materialize_for_join
from tillhouse.operators.keys import highest_key
from tillhouse.operators.ranking import top_per_group, with_rank

# Half-life of the exponential decay applied to purchase weights.
HALF_LIFE_DAYS = 180
# Prior weight, in purchases, for smoothing a customer's category affinity toward the global distribution.
_TASTE_PRIOR = 20
# The ``shelf`` value of the global product ranking, and the number of ranks per bucket (one row per bucket).
_COMMON = "all"
_SECTION = 1024
# Approximate maximum number of candidates ranked per task.
OFFERS_PER_TASK = 2**19


def recommend_products(
    sales: DataFrame, count: int = 10, held_out_days: int = 0
) -> DataFrame:
    """Return each customer's top ``count`` products among those purchased only by other customers.

    The last ``held_out_days`` days are excluded from training so they can be used for evaluation.
    """
    last_day = highest_key(sales, "date_key") - held_out_days
    grouped_sales = sales.filter(F.col("date_key") <= last_day).groupBy(
        "customer_key", "product_key"
    )
    purchases_df = materialize(
        grouped_sales.agg(
            F.expr("max(date_key) AS day"), F.expr("max(category_key) AS category_key")
        )
    )
    ranked_products_df = _rank_products(purchases_df, last_day)
    ranking_stats_df = materialize(
        ranked_products_df.groupBy("shelf").agg(
            F.expr("min(place) AS first_place"),
            F.expr("max(place) AS last_place"),
            F.expr("sum(appeal) AS total"),
        )
    )
    purchased_df = lookup(
        purchases_df.select("customer_key", "product_key"),
        ranked_products_df,
        ["product_key"],
        "inner",
    )
    candidates_df = _lookup_recommended_products(
        _find_unpurchased_ranks(purchased_df, ranking_stats_df, count),
        ranked_products_df,
    )
    scored_df = candidates_df.selectExpr(
        "customer_key", "product_key", "appeal * taste AS score"
    )

    # A product can come from both its category ranking and the global one. Deduplicate by keeping the higher
    # score, which is the one that includes the category affinity.
    order_by = [F.desc("score"), "product_key"]
    top_candidates_df = top_per_group(scored_df, ["customer_key"], order_by, 2 * count)
    deduplicated_df = top_candidates_df.groupBy("customer_key", "product_key").agg(
        F.max("score").alias("score")
    )
    recommendations_df = top_per_group(
        deduplicated_df, ["customer_key"], order_by, count
    )
    return recommendations_df.select("customer_key", "rank", "product_key", "score")


def _rank_products(purchases_df: DataFrame, last_day: int) -> DataFrame:
    """Rank products by popularity, per category and globally; ``place`` is numbered consecutively across rankings."""
    # Integer weights keep the sums, and therefore the ties, deterministic across runs.
    weight_expr = f"ceil(1000 * power(0.5, ({last_day} - day) / {HALF_LIFE_DAYS}))"
    popularity_df = purchases_df.groupBy("product_key", "category_key").agg(
        F.expr(f"sum({weight_expr}) AS appeal")
    )
    products_df = popularity_df.groupBy("product_key").agg(
        F.expr("sum(appeal) AS appeal"),
        F.expr("max((appeal, category_key)).category_key AS category_key"),
    )
    ranking_keys_expr = f"array(string(category_key), '{_COMMON}')"
    exploded_df = products_df.selectExpr(
        "product_key", "appeal", f"explode({ranking_keys_expr}) AS shelf"
    )
    return with_rank(exploded_df, ["shelf", F.desc("appeal"), "product_key"], "place")


def _lookup_recommended_products(
    unpurchased_df: DataFrame, ranked_products_df: DataFrame
) -> DataFrame:
    """Look up the product at each unpurchased rank, partitioning by customer and scaling with the candidate count.

    Most customers share the same few ranks, so those products are joined as a lookup table rather than
    shuffling the candidates on that skewed key.
    """
    unpurchased_df, metrics = materialize_with_metrics(
        unpurchased_df, offers=F.coalesce(F.sum(F.size("places")), F.lit(0))
    )
    products_df = ranked_products_df.join(
        unpurchased_df.selectExpr("explode(places) AS place").distinct(),
        "place",
        "left_semi",
    )
    num_partitions = max(
        unpurchased_df.sparkSession.sparkContext.defaultParallelism,
        metrics["offers"] // OFFERS_PER_TASK + 1,
    )
    ranks_df = unpurchased_df.repartition(num_partitions, "customer_key").selectExpr(
        "customer_key", "taste", "explode(places) AS place"
    )
    return lookup(ranks_df, materialize_for_join(products_df), ["place"], "inner")


def _find_unpurchased_ranks(
    purchased_df: DataFrame, ranking_stats_df: DataFrame, count: int
) -> DataFrame:
    """Return the top unpurchased ranks (``places``) and the affinity (``taste``) for each customer's rankings.

    Rankings are split into fixed-size buckets, so row size stays bounded regardless of purchase history.
    """
    total_popularity = ranking_stats_df.selectExpr("coalesce(max(total), 1)").first()[0]
    ranking_stats_df = broadcast_if_small(ranking_stats_df)
    bucket_expr = f"place - (place - first_place) % {_SECTION} AS section"
    grouped_purchases = lookup(purchased_df, ranking_stats_df, ["shelf"]).groupBy(
        "customer_key", "shelf", F.expr(bucket_expr)
    )
    purchased_ranks_df = materialize(
        grouped_purchases.agg(F.collect_list("place").alias("taken"))
    )

    counts_df = purchased_ranks_df.groupBy("customer_key", "shelf").agg(
        F.expr("sum(size(taken)) AS bought")
    )
    buckets_df = lookup(counts_df, ranking_stats_df, ["shelf"]).selectExpr(
        "customer_key",
        "shelf",
        "first_place",
        f"least(first_place + bought + {count - 1}, last_place) AS last_needed",
        f"""(if(shelf = '{_COMMON}', 0, bought / total) + {_TASTE_PRIOR} / {total_popularity})
            / (max(bought) OVER (PARTITION BY customer_key) + {_TASTE_PRIOR}) AS taste""",
    )
    buckets_df = buckets_df.selectExpr(
        "*", f"explode(sequence(first_place, last_needed, {_SECTION})) AS section"
    )
    ranks_expr = f"sequence(section, least(section + {_SECTION - 1}, last_needed))"
    return buckets_df.join(
        purchased_ranks_df, ["customer_key", "shelf", "section"], "left"
    ).selectExpr(
        "customer_key",
        "taste",
        f"slice(array_except({ranks_expr}, ifnull(taken, array())), 1, {count}) AS places",
    )
