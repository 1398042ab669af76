"""User activity report over the web API data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import folded
from tillhouse.operators.joins import lookup
from tillhouse.operators.picking import last_per_key

_ARRIVAL_ORDER = ("request_id", "record_no")


def summarize_user_activity(
    users_df: DataFrame, posts_df: DataFrame, comments_df: DataFrame
) -> DataFrame:
    """Count each user's posts, the comments on those posts, and the distinct commenter email addresses.

    Records are deduplicated by id, keeping the last one received. Orphaned posts and comments are excluded.
    """
    users_df = last_per_key(
        users_df.selectExpr("id AS user_id", "username", *_ARRIVAL_ORDER),
        ["user_id"],
        _ARRIVAL_ORDER,
    )
    posts_df = last_per_key(
        posts_df.selectExpr("id AS post_id", "user_id", *_ARRIVAL_ORDER),
        ["post_id"],
        _ARRIVAL_ORDER,
    )
    commenter = F.nullif(folded("email"), F.lit("")).alias("commenter")
    comments_df = last_per_key(
        comments_df.select("comment_id", "post_id", commenter, *_ARRIVAL_ORDER),
        ["comment_id"],
        _ARRIVAL_ORDER,
    )

    post_counts_df = posts_df.groupBy("user_id").agg(F.count("*").alias("posts"))
    post_comments_df = lookup(
        comments_df.select("post_id", "commenter"),
        posts_df.select("post_id", "user_id"),
        ["post_id"],
        "inner",
    )
    per_commenter_df = post_comments_df.groupBy("user_id", "commenter").agg(
        F.count("*").alias("comments")
    )
    comment_counts_df = per_commenter_df.groupBy("user_id").agg(
        F.expr("sum(comments) AS comments"), F.expr("count(commenter) AS commenters")
    )
    activity_df = (
        users_df.select("user_id", "username")
        .join(post_counts_df, "user_id", "left")
        .join(comment_counts_df, "user_id", "left")
    )
    return activity_df.fillna(0, ["posts", "comments", "commenters"])
