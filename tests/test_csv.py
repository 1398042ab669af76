"""Tests for CSV parsing and routing. All file contents are synthetic, and some are deliberately corrupted."""

import csv
import io
import json
import random

import pytest

from tests.support.comparing import assert_same_rows, collect_rows, run_sql
from tests.support.tables import frame
from tillhouse.plans import csv_ingest, expected_sql, queries
from tillhouse.sources.csv_files import (
    explode_field_values,
    scan_files,
    get_unreadable_files,
)
from tillhouse.sources.csv_folders import FolderReader, scan_folders
from tillhouse.sources.routing import routed_records
from tillhouse.sources.tables import read_table


def create_files_df(spark, files):
    rows = [
        (file_id, "branch", name, content)
        for file_id, (name, content) in enumerate(files.items(), 1)
    ]
    return frame(
        spark,
        "file_id bigint, folder string, file_name string, file_bytes binary",
        rows,
    )


def parse_with_python_csv(files):
    for file_id, (name, content) in enumerate(files.items(), 1):
        header, *records = filter(
            None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        )
        for record_no, record in enumerate(records, 1):
            for index, value in enumerate(record):
                field_name = header[index] if index < len(header) else None
                yield file_id, name, record_no, index + 1, field_name, value, len(
                    record
                ) == len(header)


@pytest.fixture(scope="module")
def tangled_files():
    """Return CSV files with quoted line breaks, quotes inside unquoted fields, and blank lines."""
    rng = random.Random(4)
    fields = ["", "a", " é ", "b\\", '5" pipe', '""', '"x,y"', '""""']
    fields += ['"\n"', '"a\r\n\n,""b""\n"', '"' + "tall\n" * 25 + '"']

    def generate_csv(line_ending):
        records = (
            ",".join(rng.choices(fields, k=rng.choice([1, 3, 3, 4])))
            for _ in range(150)
        )
        return (
            line_ending * 9
            + 'id,"two\nlines",last'
            + line_ending
            + line_ending.join(records)
        ).encode()

    return {
        "a [1] 50%.csv": b"\xef\xbb\xbf" + generate_csv("\r\n") + b"\r\n",
        "b.csv": generate_csv("\n"),
        "c.csv": b"only,header",
    }


def test_scan_files_matches_python_csv_reader(spark, tangled_files):
    chunks_df = scan_files(create_files_df(spark, tangled_files), piece_size=7)
    assert_same_rows(
        collect_rows(explode_field_values(chunks_df)),
        parse_with_python_csv(tangled_files),
    )


@pytest.mark.parametrize(
    ("large_file_bytes", "piece_size"), [(10**6, 2000), (100, 1), (0, 7)]
)
def test_scan_folders_is_independent_of_file_splits(
    spark, configure, tmp_path, tangled_files, large_file_bytes, piece_size
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, content in tangled_files.items():
        (tmp_path / name).write_bytes(content)
    chunks_df = scan_folders(spark, [str(tmp_path)], large_file_bytes, piece_size)
    assert_same_rows(
        collect_rows(explode_field_values(chunks_df)),
        parse_with_python_csv(tangled_files),
    )


@pytest.mark.parametrize("large_file_bytes", [10**6, 0])
def test_summary_reports_every_file_in_folder(spark, tmp_path, large_file_bytes):
    (tmp_path / "archive").mkdir()
    files = dict.fromkeys(
        [
            "archive/orders.csv",
            "notes.txt",
            "tills.csv",
            "_x y.csv",
            ".x.csv",
            "_SUCCESS",
        ],
        b"a\n1",
    )
    files |= {"empty.csv": b"", "_empty.csv": b"", "damaged.csv": b"a\n1\n2\n"}
    # Force a read failure with a checksum mismatch.
    files[".damaged.csv.crc"] = b"crc\0\0\0\2\0" + bytes(4)
    files["latin.csv"] = b"a\n" * 50 + b"\xf1"
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    summary_df = csv_ingest.summarize_files(
        routed_records(scan_folders(spark, [str(tmp_path)], large_file_bytes, 5))
    )
    assert collect_rows(summary_df, "file_name", "file_state", "rows_read") == [
        (".x.csv", "read", 1),
        ("_SUCCESS", "ignored", 0),
        ("_empty.csv", "read", 0),
        ("_x y.csv", "read", 1),
        ("damaged.csv", "unreadable", 0),
        ("empty.csv", "read", 0),
        ("latin.csv", "unreadable", 0),
        ("notes.txt", "ignored", 0),
        ("tills.csv", "read", 1),
    ]


@pytest.mark.parametrize("large_file_bytes", [10**6, 0])
def test_failed_file_read_is_retried(spark, tmp_path, monkeypatch, large_file_bytes):
    def remove_bad_checksum_and_retry(
        reader, uris, original_retry=FolderReader._read_again
    ):
        (tmp_path / ".flaky.csv.crc").unlink(missing_ok=True)
        return original_retry(reader, uris)

    for name in ("flaky.csv", "damaged.csv"):
        (tmp_path / name).write_bytes(b"a\n1\n2\n")
        # Force a read failure with a checksum mismatch.
        (tmp_path / f".{name}.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(4))
    monkeypatch.setattr(FolderReader, "_read_again", remove_bad_checksum_and_retry)
    summary_df = csv_ingest.summarize_files(
        routed_records(scan_folders(spark, [str(tmp_path)], large_file_bytes))
    )
    assert collect_rows(summary_df, "file_name", "file_state", "rows_read") == [
        ("damaged.csv", "unreadable", 0),
        ("flaky.csv", "read", 2),
    ]


def test_long_fields_and_records_are_not_split(spark):
    content = b'a\n"' + b'x""\n' * 200_000 + b'"\n' + b'"y",' * 50_000
    fields_by_record = explode_field_values(
        scan_files(create_files_df(spark, {"long.csv": content}))
    ).groupBy("record_no")
    assert collect_rows(fields_by_record.agg({"field_no": "max"})) == [
        (1, 1),
        (2, 50_001),
    ]


def test_routing_prefers_column_name_over_csv_alias_and_defaults_missing_columns(spark):
    files = {
        "My_Products.csv": b"Price,price,ProductID,product_name,product_name\n1,2,x,first,last\n"
    }
    routed_df = routed_records(scan_files(create_files_df(spark, files))).filter(
        "record_no = 1"
    )
    assert collect_rows(
        routed_df,
        "outcome",
        "product_id",
        "product_name",
        "category",
        "price",
        "stock",
        "unit_price",
    ) == [("routed", "x", "last", "", "2", "0", None)]


def test_folder_load_matches_table_load_and_is_idempotent(spark, small_dir, tmp_path):
    for _, folder, name, _, content in collect_rows(
        read_table(spark, small_dir, "csv_files").dropna()
    ):
        file_path = tmp_path / "drop" / folder / name
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_bytes(content)
    _, expected = run_sql(small_dir, expected_sql.CSV_FILES_TO_WAREHOUSE)
    inserted_df = queries.csv_files_to_warehouse(
        spark, small_dir, str(tmp_path / "out"), f"{tmp_path}/drop/*"
    )
    assert_same_rows(
        collect_rows(inserted_df.drop("file_id")), [row[1:] for row in expected]
    )
    assert (
        expected
        and queries.csv_files_to_warehouse(
            spark, small_dir, str(tmp_path / "out")
        ).isEmpty()
    )
