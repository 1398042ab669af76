from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import assert_same_rows, collect_rows, run_sql
from tillhouse.execution import run_concurrently
from tillhouse.reports import expected_sql, queries, sketches
from tillhouse.reports.dashboard import REPORTS
from tillhouse.sinks.store import TableStore


@pytest.fixture(scope="module")
def refreshed(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("dashboard"))
    for _ in range(2):
        queries.dashboard_refresh(spark, small_dir, output_dir)
    return TableStore(spark, output_dir).published()


@pytest.mark.parametrize("report", REPORTS)
def test_filtered_reports_match_reference_sql_and_dashboard(
    spark, small_dir, refreshed, report
):
    def assert_report_matches(year, category, predicate):
        sql = getattr(expected_sql, report.upper()).replace(
            "WHERE date_key", f"WHERE {predicate} AND date_key"
        )
        _, expected = run_sql(small_dir, sql)
        dashboard_filter = (F.col("filter_year") == str(year or "Todos")) & (
            F.col("filter_category") == (category or "Todas")
        )
        assert_same_rows(
            collect_rows(getattr(queries, report)(spark, small_dir, year, category)),
            expected,
        )
        assert_same_rows(
            collect_rows(
                refreshed.read(report)
                .filter(dashboard_filter)
                .drop("filter_year", "filter_category")
            ),
            expected,
        )

    run_concurrently(
        spark,
        lambda: assert_report_matches(2024, None, "year = 2024"),
        lambda: assert_report_matches(None, "COCINA", "category = 'COCINA'"),
        lambda: assert_report_matches(
            2023, "KIDS' CORNER", "year = 2023 AND category = 'KIDS'' CORNER'"
        ),
        lambda: assert_report_matches(2026, "COCINA", "false"),
    )


@pytest.mark.parametrize(
    "report",
    ["sales_by_month", "sales_by_quarter", "sales_by_category", "daily_revenue"],
)
def test_report_rows_are_sorted(spark, small_dir, report):
    _, expected = run_sql(small_dir, getattr(expected_sql, report.upper()))
    assert [
        row[:2] for row in getattr(queries, report)(spark, small_dir).collect()
    ] == [row[:2] for row in expected]


@pytest.mark.parametrize(
    ("year", "category"),
    [(None, "' OR '1'='1"), (None, "cocina"), (None, ""), (0, None)],
)
def test_unknown_filter_value_returns_no_rows(spark, small_dir, year, category):
    assert queries.sales_drilldown(spark, small_dir, year, category).isEmpty()


def test_approx_distinct_counts_are_within_five_percent(spark, medium_dir):
    _, exact_rows = run_sql(
        medium_dir,
        f"""WITH {expected_sql.FACTS}
            SELECT filter_year, filter_category, count(*), count(DISTINCT customer_key), count(DISTINCT product_key),
                   count(DISTINCT order_id) FROM chosen GROUP BY ALL ORDER BY ALL""",
    )
    for estimated, exact in zip(
        collect_rows(queries.approx_distinct_kpis(spark, medium_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, medium_dir):
    sql = f"""WITH {expected_sql.FACTS}
              SELECT year, category, list_sort(list(line_total)) FROM facts GROUP BY ALL ORDER BY 1, 2"""
    estimates = collect_rows(queries.approx_line_total_quantiles(spark, medium_dir))
    for row, (*group_key, totals) in zip(
        estimates, run_sql(medium_dir, sql)[1], strict=True
    ):
        assert (*row[:4], row[-1]) == (*group_key, len(totals), totals[0], totals[-1])
        for value, quantile in zip(row[4:7], sketches.QUANTILES.values()):
            ranks = range(
                bisect_left(totals, value) + 1, bisect_right(totals, value) + 1
            )
            assert any(
                abs(rank - quantile * len(totals)) <= 0.005 * len(totals) + 1
                for rank in ranks
            )


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = """CASE WHEN id % 10000 < 3333 THEN -1 WHEN id % 10000 < 3383 THEN -2
                      WHEN id % 10000 < 3422 THEN -3 ELSE id END"""
    best_sellers = collect_rows(
        sketches.estimate_best_sellers(
            spark.range(1_000_000).selectExpr(f"{product_expr} AS product_id")
        )
    )
    assert best_sellers == [
        (-2, pytest.approx(5000, abs=1000), 10**6),
        (-1, pytest.approx(333_300, abs=1000), 10**6),
    ]
