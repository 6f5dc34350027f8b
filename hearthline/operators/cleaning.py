"""Transform raw listings into bronze (typed, no exact duplicates) and silver (validated, one row per listing)."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    isnotnull,
    lit,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import NumericType

from hearthline.errors import MissingColumnsError
from hearthline.functions.arrays import evaluate_once
from hearthline.functions.features import unit_price
from hearthline.functions.hashing import key_hash
from hearthline.functions.numbers import parse_number, to_number
from hearthline.functions.rules import all_of
from hearthline.market import (
    FURNISHING_CODES,
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    PRICE_CAP,
    PROPERTY_TYPES,
)
from hearthline.operators.keys import deduplicate_by_key
from hearthline.schema import (
    BRONZE_COLUMNS,
    LINEAGE_COLUMNS,
    LISTING_KEY,
    LISTING_TYPES,
    SILVER_COLUMNS,
)

# Deduplication keeps the row that sorts first by these columns. The unit price is derived from the key.
_TIE_BREAKERS = tuple(
    name for name in BRONZE_COLUMNS if name not in (*LISTING_KEY, "price_per_sqft")
)


def validate_required_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise MissingColumnsError if any required column is missing. Names are case-sensitive."""
    if missing := set(names).difference(rows.columns):
        raise MissingColumnsError(missing)


def add_ingest_timestamp(
    rows: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Add _ingested_at, which is constant per write or micro-batch and defaults to the current timestamp."""
    return rows.withColumn(
        "_ingested_at", lit(ingested_at) if ingested_at else current_timestamp()
    )


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> dict[str, Column]:
    """Return expressions that cast string or numeric columns to the given types. Unparseable values become null."""
    validate_required_columns(rows, types)
    numeric_cols = _numeric_columns(rows)
    return {
        name: _cast_column(name, kind, name in numeric_cols)
        for name, kind in types.items()
    }


def conform_to_bronze_schema(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast raw rows to the bronze schema and trim string columns. Supports streaming DataFrames.

    An unparseable number becomes null; with `strict` it fails the job, reporting the value and its source file.
    """
    validate_required_columns(raw_df, BRONZE_COLUMNS)
    return raw_df.select(
        *_conform_columns(_numeric_columns(raw_df), strict)
    ).selectExpr(*BRONZE_COLUMNS)


def to_bronze(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Conform raw rows and drop exact duplicates. A listing in two files is kept twice, since its lineage differs."""
    return conform_to_bronze_schema(raw_df, strict).distinct()


@cache
def listing_rules() -> Mapping[str, Column]:
    """Return the validation rules for typed listings, keyed by rule name."""
    return {
        "price_positive": col("price") > 0,
        "price_cap": col("price") <= PRICE_CAP,
        "area": col("area") > 0,
        **category_rules(),
        **{
            name: col(name) >= 0
            for name in ("bedroom_num", "bathroom_num", "balcony_num")
        },
        "total_floors": col("total_floors") >= 1,
        "age": col("age") >= 0,
        "latitude": col("latitude").between(*LATITUDE_RANGE),
        "longitude": col("longitude").between(*LONGITUDE_RANGE),
    }


def category_rules() -> dict[str, Column]:
    """Return the allowed-value rules for the two categorical columns, shared by listings and requests."""
    return {
        "property_type": col("property_type").isin(*PROPERTY_TYPES),
        "furnished": col("furnished").isin(*FURNISHING_CODES),
    }


@cache
def is_valid() -> Column:
    """Return a predicate matching typed listings that pass every validation rule."""
    return all_of(listing_rules().values())


@cache
def listing_hash() -> Column:
    """Return the hash of the listing key, which is the listing's house_id unless there is a hash collision."""
    return key_hash(LISTING_KEY)


def to_silver(
    typed_df: DataFrame, columns: Sequence[str] = SILVER_COLUMNS
) -> DataFrame:
    """Return one valid row per listing key, with the unit price recomputed and the key's hash as house_id.

    The result doesn't depend on row order or duplicates, so `typed_df` may be bronze or just conformed rows.
    Tie-breakers after the last one in `columns` can't change it. Catalyst can't infer that, so they are pruned here.
    """
    num_tie_breakers = max(
        (position for position, name in enumerate(_TIE_BREAKERS, 1) if name in columns),
        default=0,
    )
    valid_df = typed_df.filter(is_valid()).select(
        *LISTING_KEY, *_TIE_BREAKERS[:num_tie_breakers]
    )
    house_id = listing_hash()
    if num_tie_breakers:
        # Sort by the hash first: it resolves almost every comparison immediately, whereas titles share prefixes.
        deduplicated_df = deduplicate_by_key(
            valid_df.withColumn("house_id", house_id), ["house_id", *LISTING_KEY]
        )
    else:
        deduplicated_df = valid_df.distinct().withColumn("house_id", house_id)
    return deduplicated_df.withColumn(
        "price_per_sqft", unit_price(col("price"), col("area"))
    ).select(*columns)


def _numeric_columns(rows: DataFrame) -> frozenset[str]:
    return frozenset(
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    )


@cache
def _cast_column(name: str, kind: str, is_numeric: bool) -> Column:
    if kind != "string" and is_numeric:
        return to_number(col(name), kind)
    string_col = col(name).cast("string")
    return string_col if kind == "string" else parse_number(string_col, kind)


@cache
def _conform_columns(numeric_cols: frozenset[str], strict: bool) -> Sequence[Column]:
    """Build the bronze column expressions, in no particular order. `numeric_cols` are already numeric in the input."""
    simple_exprs = list(map(col, LINEAGE_COLUMNS))
    parse_exprs = []
    for name, kind in LISTING_TYPES.items():
        value = _cast_column(name, kind, name in numeric_cols)
        if kind == "string":
            value = trim(value)
        elif strict:
            error_msg = format_string(
                f"cannot read '%s' as {name} in %s",
                col(name).cast("string"),
                "_source_file",
            )
            value = when(isnotnull(name), coalesce(value, raise_error(error_msg)))
        (
            simple_exprs if kind == "string" or name in numeric_cols else parse_exprs
        ).append(value.alias(name))
    return [*simple_exprs, evaluate_once(*parse_exprs)] if parse_exprs else simple_exprs
