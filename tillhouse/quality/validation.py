"""Validate and cast raw feed rows. Bad values never fail a job or affect other rows, and no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.feeds import Feed
from tillhouse.operators.columns import with_columns_no_pushdown
from tillhouse.operators.rules import combine_rules, failed_rules
from tillhouse.sinks.store import Run
from tillhouse.sources.tables import read_table


def cast_numeric_fields(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's numeric fields, keeping all rows. Unparseable values become null."""
    return with_columns_no_pushdown(
        raw_df,
        {field.name: field.read(field.name) for field in feed.fields if field.read},
    )


def filter_valid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the typed rows that pass all of the feed's validation rules."""
    return cast_numeric_fields(raw_df, feed).filter(combine_rules(feed.rules))


def filter_stageable_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid rows whose strings fit the staging length limits. The warehouse loads these rows."""
    return filter_valid_rows(raw_df, feed).filter(combine_rules(feed.length_rules))


def read_valid(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's table from ``data_dir`` and apply ``filter_valid_rows``."""
    return filter_valid_rows(read_table(spark, data_dir, feed.name), feed)


def read_staged(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's table from ``data_dir`` and apply ``filter_stageable_rows``."""
    return filter_stageable_rows(read_table(spark, data_dir, feed.name), feed)


def validate_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return all rows with numeric fields cast and validation results added.

    ``failed`` lists the fields that fail validation and ``too_long`` lists those that exceed their length limit.
    Both are empty for stageable rows. All other rows keep their original string values in the ``raw`` struct.
    """
    raw_aliases = {field.name: f"_{field.name}" for field in feed.fields if field.read}
    typed_df = cast_numeric_fields(
        raw_df.selectExpr(
            "*", *(f"{name} AS {alias}" for name, alias in raw_aliases.items())
        ),
        feed,
    )
    validated_df = typed_df.withColumns(
        {
            "failed": failed_rules(feed.rules),
            "too_long": failed_rules(feed.length_rules),
        }
    )
    raw_fields = ", ".join(
        f"{raw_aliases.get(name, name)} AS {name}" for name in feed.columns
    )
    raw_struct_expr = (
        f"if(failed = '' AND too_long = '', NULL, struct({raw_fields})) AS raw"
    )
    return validated_df.selectExpr(
        *raw_df.columns, "failed", "too_long", raw_struct_expr
    )


def write_validation_results(
    run: Run, feed_name: str, validated_df: DataFrame
) -> DataFrame:
    """Write rows to ``valid_<feed_name>`` and ``rejected_<feed_name>`` in one pass and record both row counts.

    Rejected rows keep ``failed`` and ``raw``. Returns the union of both tables with an ``is_valid`` flag.
    """
    data_cols = [
        column
        for column in validated_df.columns
        if column not in ("raw", "failed", "too_long")
    ]
    cols_by_table = {
        f"valid_{feed_name}": data_cols,
        f"rejected_{feed_name}": [*data_cols, "failed", "raw"],
    }
    for table in cols_by_table:
        run.drop(table)
    valid_df, rejected_df = run.append_split(
        validated_df,
        F.expr(f"if(failed = '', 'valid_{feed_name}', 'rejected_{feed_name}')"),
        cols_by_table,
    )
    results_df = valid_df.selectExpr(
        *data_cols, "true AS is_valid", "'' AS failed"
    ).unionByName(rejected_df.selectExpr(*data_cols, "false AS is_valid", "failed"))
    counts = results_df.selectExpr(
        "count_if(is_valid) AS valid", "count_if(NOT is_valid) AS invalid"
    ).first()
    run.state.setdefault("validation_counts", {})[feed_name] = counts.asDict()
    return results_df
