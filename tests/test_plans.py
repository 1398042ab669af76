"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import final_plan
from tillhouse.model.feeds import ORDER_LINES
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.picking import last_per_key
from tillhouse.quality.validation import read_staged
from tillhouse.reports import queries as reports
from tillhouse.sources import api
from tillhouse.sources.csv_files import scan_files
from tillhouse.sources.routing import routed_records
from tillhouse.sources.tables import read_table
from tillhouse.warehouse import queries as warehouse


def test_lookup_enables_skew_join_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.shuffle.partitions": "50",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    lookup_df = spark.range(90_000).groupBy(F.col("id").alias("key")).count()

    def get_aggregation_plan(joined_df):
        return final_plan(joined_df.groupBy("key").agg(F.max("value"), F.max("count")))

    assert "skew=true" not in get_aggregation_plan(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert "skew=true" in get_aggregation_plan(lookup(skewed_df, lookup_df, ["key"]))


@pytest.mark.parametrize(
    ("table_rows", "is_broadcast"), [(10, True), (1_000_000, False)]
)
def test_only_small_tables_get_broadcast_hint(
    spark, configure, table_rows, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = lookup(
        spark.range(5), broadcast_if_small(spark.range(table_rows)), ["id"], "left_semi"
    )
    assert ("Broadcast" in final_plan(joined_df)) == is_broadcast


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    plan = final_plan(
        last_per_key(spark.range(9).selectExpr("id % 2 AS key", "id"), ["key"], ["id"])
    )
    assert "partial_max" in plan.partition("Exchange")[2] and "Window" not in plan


def test_validation_parses_each_number_once_without_shuffle(spark, small_dir):
    plan = final_plan(read_staged(spark, small_dir, ORDER_LINES))
    assert plan.count("RLIKE") == len(ORDER_LINES.fields) and "Exchange" not in plan


def test_csv_files_and_api_responses_are_parsed_in_jvm(spark, small_dir):
    files_df, responses_df = (
        read_table(spark, small_dir, name) for name in ("csv_files", "api_responses")
    )
    for df in (
        routed_records(scan_files(files_df)),
        api.get_endpoint_records(responses_df, api.USERS),
    ):
        assert not re.search("Python|Pandas|Arrow", final_plan(df))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = final_plan(reports.daily_revenue(spark, small_dir, year=2024))
    assert "GreaterThanOrEqual(date_key,366), LessThanOrEqual(date_key,731)" in plan
    assert "struct<date_key:int,category_key:bigint,line_total:decimal(12,2)>" in plan
    assert "GreaterThan(loaded_at," in final_plan(
        warehouse.latest_after_watermark(spark, small_dir)
    )


@pytest.mark.parametrize(
    ("report", "limit"),
    [
        (reports.top_customers, "TakeOrderedAndProject"),
        (reports.top_customers_per_filter, "WindowGroupLimit.*Partial"),
    ],
)
def test_top_n_reports_apply_limit_before_shuffle(spark, small_dir, report, limit):
    assert re.search(limit, final_plan(report(spark, small_dir)))
