"""Helpers for building small input tables."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.model.schemas import INPUT_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(22,2)": pa.decimal128(22, 2),
}


def create_arrow_table(schema, rows):
    """Build an Arrow table from a DDL schema. ``rows`` are tuples or dicts; missing columns are null."""
    types = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in (column.split() for column in schema.split(", "))
    }
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def frame(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_part(folder, name, rows, part=0):
    """Write one Parquet part file to an input table."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(INPUT_TABLES[name], rows), table_dir / f"part-{part}.parquet"
    )


def write_tables(folder, **tables):
    """Write all input tables to ``folder``. Tables that are not given are written empty."""
    for name in INPUT_TABLES:
        write_part(folder, name, tables.get(name, []))
    return str(folder)


def parse_feed_rows(feed, batch_no, loaded_at, text):
    """Parse comma-separated lines into feed rows. Omitted trailing fields are treated as null."""
    return [
        {
            "load_id": batch_no * 100 + index,
            "batch_no": batch_no,
            "loaded_at": datetime.fromisoformat(loaded_at),
        }
        | dict(zip(feed.columns, line.strip().split(",")))
        for index, line in enumerate(text.strip().splitlines())
    ]
