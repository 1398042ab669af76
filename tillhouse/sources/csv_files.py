"""Parse incoming CSV files, each according to its own header.

Spark's CSV reader applies one schema to all files by position, cannot number records, and replaces invalid
UTF-8 instead of reporting it. Here the columns can differ between files, so the text is parsed
with built-in string functions instead, which keeps the work in the JVM.

Readers return *chunks* so that a large file can be processed in parallel. A chunk holds up to a few thousand
``records`` of a file, numbered from ``first_record_no`` (the header is record 0), along with ``file_id``,
``folder``, ``file_name``, ``header`` and ``file_state``. The state is 'ignored' for other extensions and subfolders,
'unreadable' for missing content or invalid UTF-8, and 'read' otherwise. Every file yields at least one chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import split_fields, split_records, strip_bom

FILE_COLUMNS = ("file_id", "folder", "file_name", "file_state")
RECORDS_PER_CHUNK = 2000

IS_CSV = "endswith(file_name, '.csv') AND NOT contains(file_name, '/')"
_FILE_STATE = f"if({IS_CSV}, if(is_valid_utf8(string(file_bytes)), 'read', 'unreadable'), 'ignored')"


def scan_files(files: DataFrame, piece_size: int = RECORDS_PER_CHUNK) -> DataFrame:
    """Split files (``file_id``, ``folder``, ``file_name``, ``file_bytes``) into evenly distributed chunks."""
    return spread(cut_files(files, piece_size))


def spread(chunks: DataFrame) -> DataFrame:
    """Repartition chunks across tasks. Shuffling a record is much cheaper than validating it."""
    return chunks.repartition("file_id", "first_record_no")


def cut_files(files: DataFrame, piece_size: int) -> DataFrame:
    """Split each file into chunks within the task that reads it."""
    text = strip_bom(F.expr("if(file_state = 'read', string(file_bytes), '')"))
    parsed_df = files.selectExpr("*", f"{_FILE_STATE} AS file_state").withColumn(
        "records", split_records(text)
    )
    offsets_expr = f"sequence(0, greatest(size(records) - 1, 0), {piece_size})"
    chunks_expr = f"transform({offsets_expr}, start -> (start, slice(records, start + 1, {piece_size})))"
    with_header_df = parsed_df.withColumn("header", split_fields(F.get("records", 0)))
    return with_header_df.selectExpr(
        *FILE_COLUMNS, "header", f"inline({chunks_expr}) AS (first_record_no, records)"
    )


def get_unreadable_files(chunks: DataFrame) -> DataFrame:
    """Return the CSV files that are skipped entirely because they are unreadable."""
    return (
        chunks.filter("file_state = 'unreadable'")
        .select("file_id", "folder", "file_name")
        .distinct()
    )


def explode_csv_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record with its ``fields`` and ``well_formed``, true if the field count matches the header.

    Records are numbered from 1. Every file, even an empty or skipped one, also has a row with ``record_no`` 0.
    """
    passthrough_cols = [
        name for name in chunks.columns if name not in ("records", "first_record_no")
    ]
    exploded_df = chunks.selectExpr("*", "posexplode_outer(records) AS (place, record)")
    record_no = F.expr("coalesce(first_record_no + place, 0) AS record_no")
    records = exploded_df.select(
        *passthrough_cols, record_no, split_fields(F.col("record")).alias("fields")
    )
    return records.withColumn(
        "well_formed", F.array_size("fields") == F.array_size("header")
    )


def explode_field_values(chunks: DataFrame) -> DataFrame:
    """Return one row per field of each record, named by header position. Extra fields get a null ``field_name``."""
    records = explode_csv_records(chunks).filter("record_no > 0")
    return records.selectExpr(
        "*", "posexplode_outer(fields) AS (place, field_value)"
    ).selectExpr(
        "file_id",
        "file_name AS source_file",
        "record_no",
        "place + 1 AS field_no",
        "get(header, place) AS field_name",
        "field_value",
        "well_formed",
    )
