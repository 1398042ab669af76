"""Star schema access and filter scopes for reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import count_sum, money_sum
from tillhouse.model.calendar import Calendar
from tillhouse.model.schemas import OPENING_TABLES
from tillhouse.operators.joins import broadcast_if_small, lookup, materialize_for_join
from tillhouse.operators.prefilter import is_worth_prefiltering
from tillhouse.operators.unions import union_all
from tillhouse.sinks.store import Snapshot
from tillhouse.sources.tables import read_table, read_table_files, list_table_files
from tillhouse.warehouse.dimensions import get_stored_calendar

# Filter labels for "all years" and "all categories".
ALL_YEARS = "Todos"
ALL_CATEGORIES = "Todas"
FILTER_COLUMNS = ("filter_year", "filter_category")

DISTINCT_COUNT_COLUMNS = {"customers": "customer_key", "products": "product_key"}
MEASURES = ("line_count", "units", "revenue", "price_sum")

# A file or folder of sales facts: its path, followed by any metadata needed to detect changes to it.
FactPart = tuple


class Star:
    """The sales fact table and its dimensions. ``read`` loads a table by name.

    ``sales_parts`` lists the fact files or folders in append order, or returns an empty list if that is unknown.
    ``read_parts`` reads the facts from a subset of the later parts.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        calendar: Calendar = Calendar(),
        sales_parts: Callable[[], list[FactPart]] = list,
        read_parts: Callable[[list[str]], DataFrame] | None = None,
    ):
        self._read, self._read_parts = read, read_parts
        self.calendar = calendar
        self.sales_parts = sales_parts

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Star:
        """Create a star schema from the ``dw_`` tables in a data folder."""

        def list_sales_files() -> list[FactPart]:
            return [
                (file.path, file.length, file.modified_ms)
                for file in list_table_files(spark, data_dir, "dw_sales")
            ]

        return cls(
            lambda name: read_table(spark, data_dir, OPENING_TABLES[name][0]),
            sales_parts=list_sales_files,
            read_parts=lambda paths: read_table_files(spark, "dw_sales", paths),
        )

    @classmethod
    def published(cls, snapshot: Snapshot) -> Star:
        """Create a star schema from a published warehouse snapshot."""
        fact_paths = [
            snapshot.tables.get("fact_sales", {}).get("adopted"),
            *snapshot.folders("fact_sales"),
        ]
        return cls(
            snapshot.read,
            get_stored_calendar(snapshot),
            sales_parts=lambda: [*zip(fact_paths)],
            read_parts=lambda folders: snapshot.read_folders("fact_sales", folders),
        )

    def with_sales_of(self, parts: Sequence[FactPart]) -> Star:
        """Return a copy whose facts are limited to ``parts``, a subset of the later ``sales_parts``."""
        sales = self._read_parts([part[0] for part in parts])
        return Star(
            lambda name: sales if name == "fact_sales" else self._read(name),
            self.calendar,
        )

    @cached_property
    def sales(self) -> DataFrame:
        return self._read("fact_sales")

    @cached_property
    def categories(self) -> DataFrame:
        return self._read("dim_category").select("category_key", "category")

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("dim_customer")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("dim_product")

    def facts(self, year: int | None = None, category: str | None = None) -> DataFrame:
        """Return the facts matching both optional filters, with their ``year`` and ``category`` at the time of sale.

        Duplicate and cancelled facts are included.
        """
        sales = self.sales.filter(self.calendar.covers(year))
        if year is not None and "sale_year" in sales.columns:
            sales = sales.filter(F.isnull("sale_year") | (F.col("sale_year") == year))
        categories = (
            self.categories
            if category is None
            else self.categories.filter(F.col("category") == category)
        )
        sales_with_category = sales.join(broadcast_if_small(categories), "category_key")
        return sales_with_category.withColumn("year", F.year(self.calendar.day_of()))


class FilterScope(Protocol):
    """The filter combinations a report is computed for. Each report is implemented once against this interface."""

    star: Star
    keys: tuple[str, ...]
    """The grouping columns that identify a filter combination."""

    def totals(self, grain: str) -> DataFrame:
        """Return ``aggregate_facts`` at the given grain. Reports join dimensions only to these pre-aggregated rows."""

    def contenders(
        self,
        dimension: DataFrame,
        grain: str,
        name_columns: Sequence[str],
        score_expr: str,
        top_n: int,
    ) -> DataFrame:
        """Return a superset of the ``dimension`` rows whose ``name_columns`` rank in the ``top_n`` for any filter.

        ``score_expr`` must yield an integer for each row of ``totals`` and be additive across rows with the same names.
        """

    def group(self, totals: DataFrame, *columns: str) -> GroupedData:
        """Group rows derived from ``totals`` by filter combination and ``columns``."""

    def headline(self) -> DataFrame:
        """Return measures and distinct ``customers`` and ``products`` per filter combination, including empty ones."""

    def deliver(self, report: DataFrame, *order_by: Column | str) -> DataFrame:
        """Apply the final labels and sort order to a report."""


@dataclass(frozen=True)
class SingleFilterScope:
    """Filter scope for one optional year and one optional category."""

    star: Star
    year: int | None = None
    category: str | None = None
    keys = ()

    def totals(self, grain: str) -> DataFrame:
        return aggregate_facts(self.star.facts(self.year, self.category), [grain])

    def contenders(
        self,
        dimension: DataFrame,
        grain: str,
        name_columns: Sequence[str],
        score_expr: str,
        top_n: int,
    ) -> DataFrame:
        return dimension

    def group(self, totals: DataFrame, *columns: str) -> GroupedData:
        return totals.groupBy(*columns)

    def headline(self) -> DataFrame:
        distinct_count_exprs = (
            F.count_distinct(key).alias(name)
            for name, key in DISTINCT_COUNT_COLUMNS.items()
        )
        return aggregate_facts(
            self.star.facts(self.year, self.category), [], *distinct_count_exprs
        )

    def deliver(self, report: DataFrame, *order_by: Column | str) -> DataFrame:
        return report.orderBy(*order_by) if order_by else report


class AllFiltersScope:
    """Filter scope for all year and category combinations at once. Its reports start with the ``FILTER_COLUMNS``.

    Facts are pre-aggregated per year and category, and only those aggregates are rolled up to the broader filters.
    Until ``deliver`` adds labels, a combination is a pair of numeric keys (null for "all"), which are faster to
    group by than strings.
    """

    keys = ("choice_year", "choice_category")

    def __init__(self, star: Star):
        self.star = star

    def totals(self, grain: str) -> DataFrame:
        return aggregate_facts(
            self.star.facts(), [*dict.fromkeys(["year", "category_key", grain])]
        )

    def distinct_counts(self) -> DataFrame:
        """Return partial counts that sum to the distinct ``customers`` and ``products`` of each filter combination."""
        indicator_dfs = (
            self.group(self.totals(key), key).agg(F.expr(f"max(1) AS {name}"))
            for name, key in DISTINCT_COUNT_COLUMNS.items()
        )
        return union_all(indicator_dfs).select(*self.keys, *DISTINCT_COUNT_COLUMNS)

    def contenders(
        self,
        dimension: DataFrame,
        grain: str,
        name_columns: Sequence[str],
        score_expr: str,
        top_n: int,
    ) -> DataFrame:
        """Prefilter ``dimension`` to the top-N candidates.

        Ranking uses numeric keys and doubles, which aggregate and sort several times faster than strings and decimals.
        Ties are kept, as are groups whose sums are too large for a double to represent exactly.
        """
        if not is_worth_prefiltering(self.star.sales):
            return dimension
        members = dimension.select(grain, *name_columns)
        group_mapping = lookup(
            members,
            members.groupBy(*name_columns).agg(F.min(grain).alias("team")),
            name_columns,
        )
        group_mapping = materialize_for_join(group_mapping.select(grain, "team"))
        scores = self.totals(grain).selectExpr(
            grain, "year", "category_key", f"double({score_expr}) AS score"
        )
        # Rows are exploded after the shuffle, so set the partition count explicitly to prevent AQE coalescing.
        num_partitions = int(
            dimension.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned_scores = (
            scores.join(group_mapping, grain)
            .drop(grain)
            .repartition(num_partitions, "team")
        )
        filter_structs = [
            f"({y} AS y, {c} AS c)"
            for y in ("year", "int(NULL)")
            for c in ("category_key", "bigint(NULL)")
        ]
        exploded_scores = partitioned_scores.selectExpr(
            "team", "score", f"inline(array({', '.join(filter_structs)}))"
        )
        exact_sum_or_null = F.expr(
            f"if(sum(abs(score)) < {2**53}, sum(score), NULL) AS score"
        )
        group_scores = exploded_scores.groupBy("team", "c", "y").agg(exact_sum_or_null)
        rank = F.rank().over(
            Window.partitionBy("c", "y", F.isnull("score")).orderBy(F.desc("score"))
        )
        top_groups = materialize_for_join(
            group_scores.withColumn("place", rank)
            .filter(F.col("place") <= top_n)
            .select("team")
            .distinct()
        )
        return materialize_for_join(
            dimension.join(
                materialize_for_join(
                    group_mapping.join(top_groups, "team", "left_semi")
                ),
                grain,
                "left_semi",
            )
        )

    def group(self, totals: DataFrame, *columns: str) -> GroupedData:
        keyed_totals = totals.selectExpr(
            "*", "year AS choice_year", "category_key AS choice_category"
        )
        grouping_sets = [self.keys, self.keys[:1], self.keys[1:], ()]
        return keyed_totals.groupingSets(
            [[*grouping_set, *columns] for grouping_set in grouping_sets],
            *self.keys,
            *columns,
        )

    def headline(self) -> DataFrame:
        years = F.lit([*self.star.calendar.years, None])
        categories = self.star.categories.selectExpr("category_key AS choice_category")
        category_options = categories.union(
            categories.sparkSession.sql("SELECT bigint(NULL)")
        )
        partial_dfs = [
            category_options.withColumn("choice_year", F.explode(years)),
            self.group(self.totals("date_key")).agg(
                *sum_measures("line_count", "units", "revenue")
            ),
            self.distinct_counts(),
        ]
        return (
            union_all(partial_dfs)
            .groupBy(*self.keys)
            .agg(
                *sum_measures("line_count", "units", "revenue", *DISTINCT_COUNT_COLUMNS)
            )
        )

    def deliver(self, report: DataFrame, *order_by: Column | str) -> DataFrame:
        category_names = broadcast_if_small(
            self.star.categories.toDF("choice_category", "choice_name")
        )
        labelled_report = lookup(
            report, category_names, ["choice_category"]
        ).selectExpr(
            f"coalesce(string(choice_year), '{ALL_YEARS}') AS filter_year",
            f"coalesce(choice_name, '{ALL_CATEGORIES}') AS filter_category",
            *(name for name in report.columns if name not in self.keys),
        )
        return labelled_report.sortWithinPartitions(*FILTER_COLUMNS, *order_by)


def aggregate_facts(
    facts: DataFrame, group_columns: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Compute the additive measures that all reports derive from. Spark prunes the columns of unused measures."""
    return facts.groupBy(*group_columns).agg(*fact_measure_exprs(), *extra_aggregates)


def fact_measure_exprs() -> list[Column]:
    """Return the aggregate expressions that compute ``MEASURES`` from fact rows."""
    aggregates = (
        F.count("*"),
        count_sum("quantity"),
        money_sum("line_total"),
        money_sum("unit_price"),
    )
    return [aggregate.alias(name) for aggregate, name in zip(aggregates, MEASURES)]


def sum_measures(*measures: str) -> list[Column]:
    """Return expressions that roll up ``aggregate_facts`` measures to a coarser grain, defaulting to 0."""
    return [
        (money_sum if name in ("revenue", "price_sum") else count_sum)(name).alias(name)
        for name in measures
    ]
