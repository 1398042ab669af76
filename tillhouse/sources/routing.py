"""Route CSV records to their feeds, mapping each file's header to the feed's columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    Feed,
    Field,
)
from tillhouse.operators.columns import with_columns_no_pushdown
from tillhouse.operators.rules import failed_rules
from tillhouse.sources.csv_files import FILE_COLUMNS, explode_csv_records

# The first route found in the lowercased file name is used, so 'order_detail' must precede 'order'.
ROUTING_ORDER = (CUSTOMERS, PRODUCTS, ORDER_LINES, ORDERS)
_ROUTE_CASES = " ".join(
    f"WHEN contains(lower(file_name), '{feed.route}') THEN '{feed.route}'"
    for feed in ROUTING_ORDER
)
ROUTE_EXPR = f"CASE {_ROUTE_CASES} END"

_FIELDS_BY_NAME = {field.name: field for feed in FEEDS for field in feed.fields}
ROUTED_COLUMNS = tuple(_FIELDS_BY_NAME)


def routed_records(csv_chunks: DataFrame) -> DataFrame:
    """Return each scanned CSV record with its ``route``, that feed's raw column values, and an ``outcome``.

    The outcome is 'invalid' (with the reasons in ``failed``) if the record has the wrong field count or,
    in files with their feed's standard name, violates the feed's validation rules. All other records are
    valid, are serialized as JSON in ``export_line``, and have the outcome 'unrouted', 'too_long' or 'routed'.
    Each file's metadata row has the outcome 'file'.
    """
    records = explode_csv_records(_with_column_positions(csv_chunks))
    value_exprs = (
        f"get(fields, get(column_places, {index})) AS {name}"
        for index, name in enumerate(ROUTED_COLUMNS)
    )
    typed = with_columns_no_pushdown(
        records.selectExpr("*", *value_exprs),
        {feed.name: _typed_record(feed) for feed in FEEDS},
    )
    length_rules = {
        name: rule for feed in FEEDS for name, rule in feed.length_rules.items()
    }
    validated = with_columns_no_pushdown(
        with_columns_no_pushdown(typed, {"failed": _failed_fields_expr()}),
        {"too_long": failed_rules(length_rules)},
    )
    outcome = """
        CASE WHEN record_no = 0 THEN 'file' WHEN failed <> '' THEN 'invalid' WHEN route IS NULL THEN 'unrouted'
             WHEN too_long <> '' THEN 'too_long' ELSE 'routed' END"""
    return validated.withColumn("outcome", F.expr(outcome)).select(
        *FILE_COLUMNS,
        "record_no",
        "route",
        *(_coalesce_with_default(field) for field in _FIELDS_BY_NAME.values()),
        "outcome",
        "failed",
        "too_long",
        F.when(F.expr("outcome NOT IN ('file', 'invalid')"), _export_json_expr()).alias(
            "export_line"
        ),
        F.expr(
            "if(outcome IN ('invalid', 'too_long'), struct(header, fields), NULL) AS raw"
        ),
    )


def _routes_with_column(column: str) -> str:
    return ", ".join(f"'{feed.route}'" for feed in FEEDS if column in feed.columns)


def _with_column_positions(csv_chunks: DataFrame) -> DataFrame:
    """Add the file-level columns derived from the file name and header.

    These are ``route``; ``names`` and ``places``, the distinct header names and their positions (duplicates use
    the last occurrence); and ``column_places``, the position of each routed column in both the feed and the file.
    """
    column_specs = ", ".join(
        f"struct('{name}' AS name, '{field.header}' AS header, array({_routes_with_column(name)}) AS routes)"
        for name, field in _FIELDS_BY_NAME.items()
    )
    position_expr = "get(places, int(array_position(names, wanted.{})) - 1)".format
    return csv_chunks.selectExpr(
        "*",
        f"if(file_state = 'read', {ROUTE_EXPR}, NULL) AS route",
        "array_distinct(header) AS names",
        "transform(names, name -> size(header) - int(array_position(reverse(header), name))) AS places",
        f"""transform(array({column_specs}), wanted -> if(array_contains(wanted.routes, route),
                      coalesce({position_expr("name")}, {position_expr("header")}), NULL)) AS column_places""",
    )


def _coalesce_with_default(field: Field) -> Column:
    default = F.when(
        F.expr(f"route IN ({_routes_with_column(field.name)})"), F.lit(field.if_absent)
    )
    return F.coalesce(field.name, default).alias(field.name)


def _typed_record(feed: Feed) -> Column:
    values = (
        field.read(field.name).alias(field.name) if field.read else field.name
        for field in feed.fields
    )
    return F.when(F.col("file_name") == feed.file_name, F.struct(*values))


def _failed_fields_expr() -> Column:
    failed_fields = F.when(F.expr("NOT well_formed"), "field_count")
    for feed in FEEDS:
        rules = {
            field.name: field.rule.format(f"{feed.name}.{field.name}")
            for field in feed.fields
            if field.rule
        }
        failed_fields = failed_fields.when(F.isnotnull(feed.name), failed_rules(rules))
    return failed_fields.otherwise("")


def _export_json_expr() -> Column:
    raw_record = F.expr(
        "map_from_arrays(names, transform(places, place -> get(fields, place)))"
    )
    record_cols = [*(feed.name for feed in FEEDS), raw_record]
    return F.coalesce(
        *(
            F.to_json(record_col, {"ignoreNullFields": "false"})
            for record_col in record_cols
        )
    )
