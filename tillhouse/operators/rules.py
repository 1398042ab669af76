"""Named validation rules, each a SQL predicate that valid rows satisfy. A null result counts as a failure."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Mapping[str, str]


def combine_rules(rules: Rules) -> str:
    """Return a single predicate that is true when every rule passes."""
    return " AND ".join(f"({predicate})" for predicate in rules.values()) or "true"


def failed_rules(rules: Rules) -> Column:
    """Return the comma-separated names of all rules a row fails; empty for a valid row."""
    return F.expr(f"concat_ws(',', {_failed_rule_names_sql(rules)})")


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule a row fails; null for a valid row."""
    return F.expr(f"coalesce({_failed_rule_names_sql(rules)})")


def _failed_rule_names_sql(rules: Rules) -> str:
    return (
        ", ".join(
            f"if({predicate}, NULL, '{name}')" for name, predicate in rules.items()
        )
        or "string(NULL)"
    )
