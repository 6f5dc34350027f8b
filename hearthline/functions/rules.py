"""Named row-level validation rules. A rule is a boolean column, and a null result counts as a violation."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, isnotnull, lit, when


def is_satisfied(rule: Column) -> Column:
    """Return the rule's result, treating null as false."""
    return coalesce(rule, lit(False))


def all_of(rules: Iterable[Column]) -> Column:
    """Combine rules with a plain AND, which Catalyst can split for predicate pushdown."""
    return reduce(operator.and_, rules)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all of the columns are non-null."""
    return all_of(isnotnull(name) for name in columns)


def get_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions in input order, or an empty array if there are none."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def get_violations(rules: Mapping[str, Column]) -> Column:
    """Return the names of the violated rules in input order."""
    return get_true_condition_names(
        {name: ~is_satisfied(rule) for name, rule in rules.items()}
    )
