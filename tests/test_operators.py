"""Test the generic operators against brute-force results, with input spread over many partitions."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations, groupby, permutations

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.tables import frame
from tillhouse.analytics.baskets import find_frequent_itemsets
from tillhouse.operators import cooccurrence, joins
from tillhouse.operators.changes import find_version_starts
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup, salted_lookup
from tillhouse.operators.keys import generate_new_keys
from tillhouse.operators.prefilter import IdPrefilter
from tillhouse.operators.ranking import with_rank

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_ranks_and_running_totals_continue_across_partitions(spark):
    rng = random.Random(1)
    rows = [(key, Decimal(rng.randint(-300, 900)) / 100) for key in range(500)]
    df = frame(spark, "key int, value decimal(10,2)", rows).repartition(5)
    ranked_df = with_rank(df, [F.desc("value"), "key"], "rank", {"so_far": "value"})
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = accumulate(value for _, value in sorted_rows)
    expected = [
        (*row, rank, total)
        for rank, (row, total) in enumerate(zip(sorted_rows, running_totals), 1)
    ]
    assert_same_rows(collect_rows(ranked_df), expected)


@pytest.mark.parametrize("one_task_bytes", [-1, joins.BROADCAST_BYTES])
def test_surrogate_keys_are_ordered_by_batch_and_id_without_filling_gaps(
    spark, monkeypatch, one_task_bytes
):
    monkeypatch.setattr("tillhouse.operators.keys.BROADCAST_BYTES", one_task_bytes)
    existing_df = frame(spark, "id bigint, key bigint", [(5, 2), (6, 40)])
    incoming_df = frame(
        spark,
        "id bigint, batch_no int",
        [(9, 2), (1, 3), (9, 1), (5, 1), (7, 2), (8, 2), (7, 2)],
    )
    new_keys_df = generate_new_keys(
        incoming_df, existing_df, "id", "key", IdPrefilter(incoming_df, "id")
    )
    assert collect_rows(new_keys_df, "key", "id", "first_batch") == [
        (41, 9, 1),
        (42, 7, 2),
        (43, 8, 2),
        (44, 1, 3),
    ]


def test_lookup_keeps_rows_with_null_or_unmatched_keys(spark):
    df = frame(spark, "key int", [(0,), (0,), (2,), (None,)])
    lookup_df = frame(spark, "key int, name string", [(0, "a")])
    assert collect_rows(lookup(df, lookup_df, ["key"])) == [
        (None, None),
        (0, "a"),
        (0, "a"),
        (2, None),
    ]


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch, configure):
    """Run a test once with small tables broadcast and once with shuffle joins forced."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        configure(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.enabled": "false",
            }
        )


def test_salting_spreads_skewed_key_across_partitions(spark, either_join):
    skewed_df = spark.range(0, 4000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id, 7)) AS key"
    )
    joined_df = salted_lookup(
        skewed_df,
        spark.range(3000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        by="id",
    )
    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [
        (n, key, -key if key is not None and key < 3000 else None)
        for n, key in skewed_df.collect()
    ]
    assert (
        joined_df.columns == ["id", "key", "value"]
        and sorted(row[:3] for row in actual) == expected
    )
    assert max(Counter(row.task for row in actual).values()) < 4000 / 3


def test_small_prefilter_is_exact(spark):
    prefilter = IdPrefilter(
        frame(spark, "id bigint", zip([-(2**63), -1, 5000, 2**63 - 1])), "id"
    )
    existing_df = frame(
        spark, "id bigint", zip([-(2**63), -1, -1, 0, 63, 5000, 5001, 2**63 - 1])
    )
    assert [key for (key,) in collect_rows(prefilter.near(existing_df))] == [
        -(2**63),
        -1,
        -1,
        5000,
        2**63 - 1,
    ]
    assert [key for (key,) in collect_rows(prefilter.far(existing_df))] == [0, 63, 5001]


def test_large_prefilter_has_false_positives_but_no_false_negatives(spark):
    batch_df = spark.range(2**22, 2**23, 40)
    existing_df = spark.range(0, 2**24, 8)
    prefilter = IdPrefilter(batch_df, "id", max_bytes=100_000)
    candidates_df = prefilter.near(existing_df)
    assert (
        candidates_df.count() + prefilter.far(existing_df).count()
        == existing_df.count()
    )
    assert batch_df.join(candidates_df, "id", "left_anti").isEmpty()
    assert batch_df.count() < candidates_df.count() <= existing_df.count() / 4


@pytest.mark.parametrize("delivered", [5000, 50_000])
def test_prefilter_has_few_false_positives_for_sparse_ids(spark, delivered):
    batch_df, existing_df = (
        spark.range(count).selectExpr("xxhash64(id) AS id")
        for count in (delivered, 2_000_000)
    )
    prefilter = IdPrefilter(batch_df, "id", max_bytes=30_000)
    candidates_df = prefilter.near(existing_df)
    assert (
        batch_df.join(candidates_df, "id", "left_anti").isEmpty()
        and delivered <= candidates_df.count() < 1.1 * delivered
    )
    assert (
        candidates_df.count() + prefilter.far(existing_df).count()
        == existing_df.count()
    )


def test_prefilter_is_disabled_when_sparse_ids_exceed_broadcast_limit(spark):
    existing_df = spark.range(50_000).selectExpr("xxhash64(id) AS id")
    prefilter = IdPrefilter(existing_df, "id", max_bytes=3000)
    assert (
        prefilter.near(existing_df) is existing_df
        and prefilter.far(existing_df).isEmpty()
    )


@pytest.mark.parametrize("change_rate", [0, 0.01, 0.1, 0.7])
def test_finds_version_starts_for_key_spanning_many_partitions(spark, change_rate):
    rng, events, value = random.Random(2), [], 0
    for seq_no in range(600):
        value = (value + (rng.random() < change_rate)) % 2
        events.append((rng.choice([1, 2, 2, 2, 2, 2, 3]), seq_no // 3, seq_no, value))
    events_df = frame(
        spark, "key int, time int, number int, value int", events
    ).repartition(4)

    expected = []
    for _, key_events in groupby(sorted(events), key=lambda event: event[0]):
        version_starts = [
            next(group) for _, group in groupby(key_events, key=lambda event: event[3])
        ]
        expected += [
            (*event, valid_to)
            for event, valid_to in zip(
                version_starts, [*(event[1] for event in version_starts[1:]), None]
            )
        ]
    assert_same_rows(
        collect_rows(
            find_version_starts(events_df, "key", "time", "number", ["value"])
        ),
        expected,
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark, either_join):
    chain = [(node, node + 1) for node in range(700)]
    star = [(1000, node) for node in range(1001, 1400)]
    ring = [(-node, -(node % 9 + 1)) for node in range(1, 10)] * 2
    edges_df = frame(spark, "a bigint, b bigint", chain + star + ring)
    labelled_nodes = collect_rows(connected_components(edges_df), "component", "node")
    components = sorted(
        [node for _, node in members]
        for _, members in groupby(labelled_nodes, key=lambda row: row[0])
    )
    assert components == [list(range(-9, 0)), list(range(701)), list(range(1000, 1400))]


@pytest.fixture(scope="module")
def baskets():
    """Return small and medium baskets plus large ones: one has nearly every item, and another appears three times."""
    rng = random.Random(3)
    typical_baskets = [
        rng.sample(range(25), rng.choice([1, 2, 3, 4, 4, 9])) for _ in range(70)
    ]
    return [
        *typical_baskets,
        list(range(3, 60)),
        list(range(45, 70)),
        *[list(range(20, 36))] * 3,
    ]


def create_items_df(spark, baskets, schema="basket bigint, item bigint"):
    return frame(
        spark,
        schema,
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )


@pytest.mark.parametrize("short_basket", [1, 4, 12, 100])
def test_top_cooccurring_items_are_exact_for_any_basket_size_threshold(
    spark, baskets, short_basket
):
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    sorted_pairs = sorted(
        (item, -count, partner)
        for (item, partner), count in pair_counts.items()
        if count >= 2
    )
    expected = [
        (item, partner, -negated_count, rank)
        for _, partners in groupby(sorted_pairs, key=lambda row: row[0])
        for rank, (item, negated_count, partner) in zip((1, 2, 3), partners)
    ]
    assert_same_rows(
        collect_rows(
            cooccurrence.top_partners(
                create_items_df(spark, baskets), 2, 3, short_basket
            )
        ),
        expected,
    )


def test_huge_baskets_are_not_exploded_into_pairs(spark):
    """Generating all 7.5 billion pairs would take hours."""
    items_df = spark.range(150_000).selectExpr("id % 3 AS basket", "id DIV 3 AS item")
    top_partners_df = cooccurrence.top_partners(items_df, 2, 2)
    assert collect_rows(top_partners_df.groupBy("partner", "shared").count()) == [
        (0, 3, 49_999),
        (1, 3, 49_999),
        (2, 3, 2),
    ]


@pytest.mark.parametrize("short_basket", [4, 100])
def test_frequent_itemsets_are_exact(spark, baskets, short_basket):
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (",".join(map(str, itemset)), len(itemset), n, n / len(baskets))
        for itemset, n in counts.items()
        if n >= 4
    ]
    sales_df = create_items_df(
        spark, [basket * 2 for basket in baskets], "order_id bigint, product_key bigint"
    )
    assert_same_rows(
        collect_rows(
            find_frequent_itemsets(sales_df, 2, 0.05, short_basket=short_basket)
        ),
        expected,
    )
