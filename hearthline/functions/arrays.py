"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would otherwise evaluate it per element."""
    return transform(array(value), body)[0]


def evaluate_once(*columns: Column) -> Column:
    """Project named columns through a generator so that Catalyst can't inline them into downstream filters."""
    return inline(array(struct(*columns)))
