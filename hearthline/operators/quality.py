"""Data quality reports for type casting, validation and deduplication of the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from hearthline.functions.rules import (
    is_satisfied,
    get_true_condition_names,
    get_violations,
)
from hearthline.functions.statistics import has_multiple_values_null_safe
from hearthline.operators.cleaning import is_valid, listing_rules, cast_columns
from hearthline.schema import LISTING_COLUMNS, LISTING_KEY, LISTING_TYPES

# Columns that can differ between duplicates of a listing. Excludes the seller's unit price, which is overwritten.
_DETAIL_COLUMNS = tuple(
    name for name in LISTING_COLUMNS if name not in (*LISTING_KEY, "price_per_sqft")
)


def count_cast_failures(raw_df: DataFrame) -> DataFrame:
    """Count the null, unparseable, truncated and cleanly cast raw values in each numeric column."""
    numeric_types = {
        name: dtype for name, dtype in LISTING_TYPES.items() if dtype != "string"
    }
    typed_columns = cast_columns(raw_df, numeric_types)
    double_columns = cast_columns(raw_df, dict.fromkeys(numeric_types, "double"))
    count_names = ("null_count", "unreadable_count", "truncated_count", "clean_count")

    def classify_cast(name: str) -> Column:
        is_truncated = (
            typed_columns[name] != double_columns[name]
            if numeric_types[name] == "int"
            else lit(False)
        )
        return (
            when(isnull(name), 0)
            .when(typed_columns[name].isNull(), 1)
            .when(is_truncated, 2)
            .otherwise(3)
        )

    def count_outcomes(name: str) -> Column:
        counts = [
            count_if(col(name) == code).alias(label)
            for code, label in enumerate(count_names)
        ]
        return struct(lit(name).alias("column_name"), *counts)

    classified_df = raw_df.select(
        *[classify_cast(name).alias(name) for name in numeric_types]
    )
    return classified_df.agg(
        array(*map(count_outcomes, numeric_types)).alias("tallies")
    ).select(inline("tallies"))


def get_rejected_rows(bronze_df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, each with the names of all the rules it violates."""
    return bronze_df.filter(~is_satisfied(is_valid())).withColumn(
        "violations", get_violations(listing_rules())
    )


def compute_rule_funnel(bronze_df: DataFrame) -> DataFrame:
    """For each rule in order, count the rows that fail it, fail it first, fail only it, and remain after it."""
    rules = listing_rules()
    failure_bits = [
        when(is_satisfied(rule), 0).otherwise(1 << index)
        for index, rule in enumerate(rules.values())
    ]
    failure_mask = col("failed")

    def build_step(index: int, name: str) -> Column:
        rule_bit = 1 << index
        cumulative_mask = failure_mask.bitwiseAND((2 << index) - 1)
        return struct(
            lit(index + 1).alias("rule_no"),
            lit(name).alias("rule_name"),
            count_if(failure_mask.bitwiseAND(rule_bit) != 0).alias("failing"),
            count_if(cumulative_mask == rule_bit).alias("failing_first"),
            count_if(failure_mask == rule_bit).alias("failing_only"),
            count_if(cumulative_mask == 0).alias("remaining"),
        )

    steps = array(*[build_step(index, name) for index, name in enumerate(rules)])
    return (
        bronze_df.select(sum(failure_bits).alias("failed"))
        .agg(steps.alias("steps"))
        .select(inline("steps"))
    )


def compute_yield_by_source_file(
    raw_df: DataFrame, bronze_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    """Count the raw, bronze, valid and deduplicated silver rows for each source file."""
    row_count = count("*")
    layer_dfs = [
        raw_df.groupBy("_source_file").agg(row_count.alias("raw_rows")),
        bronze_df.groupBy("_source_file").agg(
            row_count.alias("bronze_rows"), count_if(is_valid()).alias("valid_rows")
        ),
        silver_df.groupBy("_source_file").agg(row_count.alias("silver_rows")),
    ]
    combined_df = layer_dfs[0]
    for layer_df in layer_dfs[1:]:
        combined_df = combined_df.unionByName(layer_df, allowMissingColumns=True)
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in combined_df.columns[1:]
    ]
    return combined_df.groupBy("_source_file").agg(*totals)


def find_duplicate_groups(bronze_df: DataFrame) -> DataFrame:
    """Return listings with multiple valid rows: row and file counts, ingestion time range and conflicting columns."""
    return (
        bronze_df.filter(is_valid())
        .groupBy(*LISTING_KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct("_source_file").alias("source_files"),
            F.min("_ingested_at").alias("first_seen"),
            F.max("_ingested_at").alias("last_seen"),
            get_true_condition_names(
                {
                    name: has_multiple_values_null_safe(col(name))
                    for name in _DETAIL_COLUMNS
                }
            ).alias("conflicts"),
        )
        .filter(col("copies") > 1)
    )
