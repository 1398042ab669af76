"""Tests that compare incremental dashboard refreshes with a full recomputation."""

import pytest

from tests.support.comparing import assert_same_rows, collect_rows, run_sql
from tests.support.stores import get_input_files, unreadable
from tests.support.tables import frame, write_part, write_tables
from tillhouse.model import schemas
from tillhouse.model.feeds import FEEDS
from tillhouse.operators import prefilter
from tillhouse.reports import expected_sql, queries, totals, upkeep
from tillhouse.reports.dashboard import REPORTS, refresh_dashboard
from tillhouse.reports.star import AllFiltersScope, Star
from tillhouse.sinks.store import TableStore
from tillhouse.warehouse.from_folder import initialize_warehouse


def test_incremental_refresh_reads_only_new_facts_and_matches_full(
    spark, store, awkward, awkward_dir, monkeypatch
):
    monkeypatch.setattr(totals, "COMPACT_AFTER", 2)
    warehouse = TableStore(spark)
    processed_files = set()
    with warehouse.run() as run:
        initialize_warehouse(run, awkward_dir)
        run.drop("fact_sales")
    for offset in range(4):
        with warehouse.run() as run:
            run.append(
                "fact_sales",
                frame(spark, schemas.OPENING_SALES, awkward["dw_sales"][offset::4]),
            )
        with unreadable(processed_files), store.run() as dashboard_run:
            refresh_dashboard(dashboard_run, Star.published(warehouse.published()))
        processed_files = get_input_files(warehouse.read("fact_sales"))
    assert dashboard_run.write_count("totals_by_customer") == 2
    for name, report in REPORTS.items():
        assert_same_rows(
            collect_rows(store.read(name)),
            collect_rows(report(AllFiltersScope(Star.in_folder(spark, awkward_dir)))),
        )


def test_refresh_detects_added_and_replaced_files(spark, awkward, tmp_path):
    data_dir = write_tables(tmp_path / "data", **awkward)
    sales = awkward["dw_sales"]
    for part, rows in ((0, sales[:30]), (1, sales[30:60]), (0, sales[60:])):
        write_part(data_dir, "dw_sales", rows, part)
        actual_df = queries.dashboard_refresh(spark, data_dir, str(tmp_path / "out"))
        assert_same_rows(
            collect_rows(actual_df),
            run_sql(data_dir, expected_sql.DASHBOARD_REFRESH)[1],
        )


def test_reports_resume_from_missing_batch_after_failure(
    spark, awkward, tmp_path, monkeypatch
):
    def raise_disk_full(_):
        raise OSError("disk full")

    feeds = {
        feed.name: [row for row in awkward[feed.name] if row["batch_no"] in (2, 3)]
        for feed in FEEDS
    }
    data_dir = write_tables(tmp_path / "data", **awkward | feeds)
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(upkeep, "dashboard_contents", raise_disk_full)
        queries.dashboard_upkeep(spark, data_dir, output_dir)
    published_df = TableStore(spark, f"{output_dir}/dashboard").read("kpi_summary")
    assert_same_rows(
        collect_rows(published_df), run_sql(data_dir, expected_sql.KPI_BY_FILTER)[1]
    )
    actual_df = queries.dashboard_upkeep(spark, data_dir, output_dir)
    assert_same_rows(
        collect_rows(actual_df), run_sql(data_dir, expected_sql.DASHBOARD_UPKEEP)[1]
    )

    dashboard_store = TableStore(spark, f"{output_dir}/dashboard")
    version = dashboard_store.published().number
    queries.dashboard_upkeep(spark, data_dir, output_dir)
    assert dashboard_store.published().number == version


@pytest.mark.parametrize("report", ["top_customers", "top_products"])
def test_large_top_n_reports_prefilter_candidates_and_stay_exact(
    spark, monkeypatch, report
):
    # Three keys share each name, many sums tie, and some differences are too small for double precision.
    amount_expr = (
        "cast(if(id < 30, 1000000000000000000 + id * 0.01, id % 7) AS decimal(21,2))"
    )
    sales_df = spark.range(900).selectExpr(
        *(f"id % 300 AS {key}" for key in ("customer_key", "product_key")),
        *(
            "int(1 + id % 2 * 400) AS date_key",
            "id % 3 AS category_key",
            "int(id % 11) AS quantity",
        ),
        *(f"{amount_expr} AS {name}" for name in ("line_total", "unit_price")),
    )
    dim_df = spark.range(300).selectExpr(
        "id", "string(id DIV 3) AS name", "if(id < 150, 'x', NULL) AS label"
    )
    tables = {
        "fact_sales": sales_df,
        "dim_category": spark.range(3).selectExpr(
            "id AS category_key", "string(id) AS category"
        ),
        "dim_customer": dim_df.select("*", "label").toDF(
            "customer_key", "full_name", "country", "segment"
        ),
        "dim_product": dim_df.toDF("product_key", "product_name", "category"),
    }
    scope = AllFiltersScope(Star(tables.get))
    expected = collect_rows(REPORTS[report](scope, 3))
    monkeypatch.setattr(prefilter, "SMALL_TABLE_BYTES", 0)
    assert expected and collect_rows(REPORTS[report](scope, 3)) == expected
    assert (
        scope.contenders(
            tables["dim_product"], "product_key", ["product_name"], "units", 1
        ).count()
        < 300
    )
