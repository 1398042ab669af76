"""Tests for the volume of data that loads write and shuffle. All records are synthetic."""

from datetime import datetime
from pathlib import Path

from tests.support.stores import read_exports, get_input_files
from tillhouse.model.feeds import ORDER_LINES
from tillhouse.plans.extraction import Extraction, Sources


def total_file_size(files):
    return sum(file.stat().st_size for file in files)


def test_key_sorted_table_is_much_smaller_than_default_parquet(spark, store, tmp_path):
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id AS load_id", "id DIV 3 AS order_id"
    )
    df.write.parquet(str(tmp_path / "plain"))
    with store.run() as run:
        stored_df = run.append("lines", df)
    assert stored_df.count() == 100_000 and stored_df.exceptAll(df).isEmpty()
    assert (
        total_file_size(get_input_files(stored_df))
        < total_file_size(Path(tmp_path, "plain").glob("part-*")) / 4
    )


def test_feed_export_is_compressed_json_readable_with_default_options(spark, store):
    column_exprs = (
        "1",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00'",
        "id",
        "string(id + 1)",
        "'7'",
        "'1'",
        "'5'",
        "'5'",
    )
    raw_df = (
        spark.range(0, 1000, 1, 1)
        .selectExpr(*column_exprs)
        .toDF(*ORDER_LINES.raw_columns)
    )
    with store.run() as run:
        Extraction(
            run, run, Sources({ORDER_LINES: lambda: raw_df}), datetime(2024, 1, 2)
        ).extract()
    exported_df = spark.read.json(f"{store.root}/exports/{ORDER_LINES.name}")
    assert sorted(row.order_id for row in exported_df.collect()) == list(range(1, 1001))
    assert total_file_size(read_exports(store)) < 10_000
