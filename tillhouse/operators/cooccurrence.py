"""Exact item co-occurrence counts for baskets of any size.

Item pairs are enumerated only within *small* baskets, so each row yields a bounded number of pairs. The
contribution of *large* baskets is computed without enumerating their pairs:

* Items that occur in exactly the same large baskets form an *item group* (``twins``) and are processed as one.
* An item's *primary basket* (``home``) is its largest. Co-occurrence in a common primary basket is found by
  comparing that column. So only a basket's *non-primary* items (``guest``), which also occur in a larger basket,
  are joined to its other items.

The largest basket has no non-primary items and so yields no pairs, even if it holds a third of all rows; nor do
copies of it multiply the work. The remaining case, many distinct large baskets that overlap, is joined block
by block across many tasks. Those pairs are counted in one pass and never materialised: only each group's top
partners are kept, plus the counts needed by pairs from small baskets.

Input tables have the columns ``basket`` and ``item``, with no duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.unions import union_all

MAX_SMALL_BASKET_SIZE = 200


def count_cooccurrences(
    items: DataFrame, min_shared: int, max_small_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return ``item``, ``partner`` and ``shared`` for pairs in at least ``min_shared`` baskets, in both directions."""
    return _pairs(items, min_shared, None, max_small_size)


def top_partners(
    items: DataFrame,
    min_shared: int,
    top_n: int,
    max_small_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return each item's ``top_n`` co-occurrences with a ``rank``, by descending count and then ascending partner."""
    candidates = _pairs(items, min_shared, top_n, max_small_size)
    return top_per_group(candidates, ["item"], [F.desc("shared"), "partner"], top_n)


def _pairs(
    items: DataFrame, min_shared: int, top_n: int | None, max_small_size: int
) -> DataFrame:
    """Return the pairs that meet ``min_shared``. If ``top_n`` is set, pairs that cannot rank within it may be pruned."""
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2; below that, every pair in every basket qualifies."
        )
    meets_threshold = F.col("shared") >= min_shared
    basket_sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(F.col("size") > max_small_size))
    if large_baskets.isEmpty():
        return _symmetrize_pairs(
            _count_small_basket_pairs(items).filter(meets_threshold)
        )

    large_basket_items = lookup(items, large_baskets, ["basket"], "inner")
    profiles = materialize(_build_item_profiles(large_basket_items))
    small_pairs = _count_small_basket_pairs(
        lookup(items, large_baskets, ["basket"], "left_anti")
    )
    small_pairs = materialize(
        lookup(
            lookup(small_pairs, profiles, ["item"]),
            _as_partner_profiles(profiles),
            ["partner"],
        )
    )
    cooccurrences = _non_primary_cooccurrences(
        large_basket_items, profiles, max_small_size
    )
    overlaps = materialize(
        _large_basket_overlaps(cooccurrences, small_pairs, min_shared, top_n)
    )

    from_small = _symmetrize_pairs(
        _add_large_basket_counts(small_pairs, overlaps).filter(meets_threshold)
    )
    from_large = _expand_group_pairs(overlaps.filter(meets_threshold), profiles, top_n)
    # Take the max: for a pair found by both paths, only the count that includes the small baskets is complete.
    return (
        from_small.unionByName(from_large)
        .groupBy("item", "partner")
        .agg(F.max("shared").alias("shared"))
    )


def _count_small_basket_pairs(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.selectExpr("items", "posexplode(items) AS (place, item)")
    pairs = exploded.selectExpr(
        "item", "explode(slice(items, place + 2, size(items))) AS partner"
    )
    return pairs.groupBy("item", "partner").agg(F.count("*").alias("shared"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, item, partner, partner, item) AS (item, partner)", "shared"
    )


def _build_item_profiles(large_basket_items: DataFrame) -> DataFrame:
    """Return each item's primary basket (``home``) and group id (``twins``), which is the group's lowest item."""
    # A 128-bit digest represents an item's set of large baskets, which may be too big to collect.
    digest = "struct(bit_xor(xxhash64(1, basket)) AS high, bit_xor(xxhash64(2, basket)) AS low)"
    profiles = large_basket_items.groupBy("item").agg(
        F.expr(f"{digest} AS baskets"),
        F.expr("max_by(basket, struct(size, basket)) AS home"),
    )
    return lookup(
        profiles,
        profiles.groupBy("baskets").agg(F.min("item").alias("twins")),
        ["baskets"],
    ).drop("baskets")


def _non_primary_cooccurrences(
    large_basket_items: DataFrame, profiles: DataFrame, block_size: int
) -> DataFrame:
    """Return one row per ordered pair of item groups and shared large basket, unless it is primary for both."""
    groups = lookup(large_basket_items, profiles, ["item"], "inner").selectExpr(
        "basket", f"ceil(size / {block_size}) AS blocks", "twins", "home"
    )
    groups = groups.distinct()
    # Split each basket into blocks and replicate its non-primary groups to all of them, spreading the join over many tasks.
    members = groups.selectExpr(
        "basket", "pmod(xxhash64(twins), blocks) AS block", "twins", "home"
    )
    non_primary = groups.filter("basket <> home").selectExpr(
        "basket",
        "explode(sequence(0, blocks - 1)) AS block",
        "twins AS guest",
        "home AS guest_home",
    )
    group_pairs = members.join(non_primary, ["basket", "block"]).selectExpr(
        "stack(2, twins, guest, true, guest, twins, basket = home) AS (twins, partner_twins, counts)",
        "home = guest_home AS same_home",
    )
    return group_pairs.filter("counts").drop("counts")


def _large_basket_overlaps(
    cooccurrences: DataFrame, small_pairs: DataFrame, min_shared: int, top_n: int | None
) -> DataFrame:
    """Count large baskets per relevant group pair, in total (``shared``) and excluding a common primary (``away``)."""
    required_pairs = small_pairs.select("twins", "partner_twins").dropna()
    counts = (
        union_all([cooccurrences, required_pairs])
        .groupBy("twins", "partner_twins")
        .agg(
            F.expr("count(same_home) AS away"),
            F.expr("count(same_home) + int(any(same_home)) AS shared"),
            F.expr("any(same_home IS NULL) AS is_asked"),
        )
    )
    relevant = counts.filter(f"away > 0 AND (is_asked OR shared >= {min_shared})")
    if top_n:
        # Each count needed by a small-basket pair gets its own ranking group, so it is never pruned.
        candidates = relevant.withColumn(
            "alone", F.expr("if(is_asked, partner_twins, NULL)")
        )
        relevant = top_per_group(
            candidates,
            ["twins", "alone"],
            [F.desc("shared"), "partner_twins"],
            top_n + 1,
        )
    return relevant.select("twins", "partner_twins", "away", "shared")


def _as_partner_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.selectExpr(
        "item AS partner", "twins AS partner_twins", "home AS partner_home"
    )


def _add_large_basket_counts(
    profiled_pairs: DataFrame, overlaps: DataFrame
) -> DataFrame:
    return lookup(
        profiled_pairs, overlaps.drop("shared"), ["twins", "partner_twins"]
    ).selectExpr(
        "item",
        "partner",
        "shared + coalesce(away, 0) + if(home = partner_home, 1, 0) AS shared",
    )


def _expand_group_pairs(
    overlaps: DataFrame, profiles: DataFrame, top_n: int | None
) -> DataFrame:
    """Expand pairs of item groups into pairs of items.

    Items in a group have equal large-basket counts, and ties go to the lower partner. So if ``top_n`` is set,
    partners beyond the first ``top_n`` + 1 (one may be the item itself) can rank only through small
    baskets, where they are counted anyway.
    """
    partners = _as_partner_profiles(profiles)
    if top_n:
        partners = top_per_group(partners, ["partner_twins"], ["partner"], top_n + 1)
    candidates = lookup(partners, overlaps, ["partner_twins"], "inner").select(
        "twins", "partner", "shared"
    )
    if top_n:
        candidates = top_per_group(
            candidates, ["twins"], [F.desc("shared"), "partner"], top_n + 1
        )
    return lookup(
        profiles, candidates, ["twins"], "inner", where="item <> partner"
    ).select("item", "partner", "shared")
