"""Numeric parsing and type inference for dirty data. Results are the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, nanvl, when

# Spark's cast is too permissive for scraped text: it also accepts '1d', '0x1p3', 'inf' and tab padding.
PLAIN_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
PLAIN_INTEGER = r"\A[+-]?[0-9]++\z"

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def is_finite(number: Column) -> Column:
    """Return true for finite numbers, and false for infinities and NaN (which Spark orders above infinity)."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo turns infinities into NaN and changes nothing else. Unlike a conditional, it evaluates `number` only once.
    return nanvl(number % float("inf"), lit(None))


def to_number(number: Column, kind: str) -> Column:
    """Cast a number to 'double' or 'int' (truncating toward zero); null if it is non-finite or out of range."""
    return (
        finite_or_null(number.cast(kind)) if kind == "double" else number.try_cast(kind)
    )


def parse_number(text: Column, kind: str = "double") -> Column:
    """Parse a decimal string such as ' -9.9e+06 ' and cast it with `to_number`; null for any other text."""
    return when(text.rlike(PLAIN_DECIMAL), to_number(text.try_cast("double"), kind))


def type_rank(text: Column) -> Column:
    """Return the index in INFERRED_TYPES of the narrowest type that can represent the text; null for null input."""
    is_integer = text.rlike(PLAIN_INTEGER)
    return (
        when(is_integer & text.try_cast("int").isNotNull(), 0)
        .when(is_integer & text.try_cast("bigint").isNotNull(), 1)
        .when(text.rlike(PLAIN_DECIMAL) | text.isin("NaN", "Infinity", "-Infinity"), 2)
        .when(text.isNotNull(), 3)
    )


def type_name(rank: Column) -> Column:
    """Return the type name for a `type_rank`, defaulting to 'string' for an empty or all-null column."""
    return coalesce(get(lit(list(INFERRED_TYPES)), rank), lit("string"))
