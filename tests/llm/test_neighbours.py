import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import run_corpus_sql
from tests.support.comparing import assert_same_rows, collect_rows
from tillhouse.llm import expected_sql, neighbours, queries
from tillhouse.llm.neighbours import Partitioning, quantize, top_k

SMALL_TILES = Partitioning(group_queries=8, block_rows=64)


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, vector array<bigint>"
    ).selectExpr("*", "1 AS score", "2 AS cell")


def brute_force_neighbours(query_rows, data_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data_rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_clustered_rows_are_replicated_only_to_nearby_query_groups(spark, monkeypatch):
    def record_replication(*args, original_tiled=neighbours._tiled):
        tiled_dfs = original_tiled(*args)
        replication_ratios.append(
            tiled_dfs[1].count() / len(rows) / args[-1].parts.sum()
        )
        return tiled_dfs

    rng = np.random.default_rng(2)
    replication_ratios = []
    centroids = 1000 * np.vstack([np.eye(6, dtype=int), -np.eye(6, dtype=int)])
    rows = list(
        enumerate(
            (
                centroids[rng.integers(0, 12, 1200)] + rng.integers(-30, 30, (1200, 6))
            ).tolist()
        )
    )
    monkeypatch.setattr(neighbours, "_tiled", record_replication)
    result = top_k(
        create_vectors_df(spark, rows[::10]),
        create_vectors_df(spark, rows),
        5,
        SMALL_TILES,
    )
    assert_same_rows(collect_rows(result), brute_force_neighbours(rows[::10], rows, 5))
    assert replication_ratios[0] < 0.25


@pytest.mark.parametrize("largest", [3, 10**9])
def test_top_k_handles_ties_skew_and_invalid_rows(spark, largest):
    random_vectors = (
        np.random.default_rng(3).integers(-largest, largest, (200, 4)).tolist()
    )
    rows = list(enumerate([*random_vectors, *[[2, 1, 0, 2]] * 100, [0] * 4, [], [2]]))
    invalid_rows = [
        (900, None),
        (901, [1, None]),
        (None, [1, 1]),
        (0, [largest] * 4),
        rows[1],
    ]
    result = top_k(
        create_vectors_df(spark, rows[::2] + invalid_rows[:3]),
        create_vectors_df(spark, rows + invalid_rows),
        3,
        SMALL_TILES,
    )
    assert_same_rows(collect_rows(result), brute_force_neighbours(rows[::2], rows, 3))


def test_top_k_accepts_any_magnitude_unless_returned_score_overflows(spark):
    large_value = 256 * 2 * 10**7
    rows = [
        (0, [256, 0]),
        (1, [large_value, 0]),
        (2, [128, 0]),
        (3, [-(2**62), -(2**62)]),
        (50, [0, large_value]),
    ]
    query_rows = [rows[0], rows[-1]]
    vectors_df = create_vectors_df(spark, rows)
    assert_same_rows(
        collect_rows(top_k(create_vectors_df(spark, query_rows), vectors_df, 3)),
        brute_force_neighbours(query_rows, rows, 3),
    )
    with pytest.raises(Exception, match="does not fit 64 bits"):
        top_k(create_vectors_df(spark, query_rows), vectors_df, 4).collect()


def test_top_k_handles_fewer_than_k_rows_and_empty_input(spark):
    two_row_df = create_vectors_df(spark, [(1, [1]), (2, [-3])])
    empty_df = create_vectors_df(spark, [])
    assert collect_rows(top_k(two_row_df, two_row_df, 5)) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert (
        collect_rows(top_k(two_row_df, empty_df, 5))
        == collect_rows(top_k(empty_df, two_row_df, 5))
        == []
    )


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    components = F.array(
        *(
            F.lit(x).cast("float")
            for x in (0.5, -0.001, float("nan"), float("-inf"), None)
        )
    )
    assert collect_rows(spark.range(1).select(quantize(components, 256))) == [
        ([128, -1, None, None, None],)
    ]


def test_job_matches_reference_sql(spark, medium_dir):
    result = queries.nearest_vectors(spark, medium_dir)
    columns, expected = run_corpus_sql(medium_dir, expected_sql.NEAREST_VECTORS)
    assert result.columns == columns
    assert_same_rows(collect_rows(result), expected)
