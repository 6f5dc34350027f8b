"""Feature engineering for listings, and the holdout split shared by all models."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from hearthline.functions.features import (
    distance_km,
    guarded_ratio,
    log_price,
    ordinal_code,
)
from hearthline.functions.hashing import hash_to_unit_interval
from hearthline.market import FURNISHING_CODES
from hearthline.operators.localities import LocalityLookup
from hearthline.schema import GOLD_COLUMNS, REQUEST_COLUMNS

# Silver columns required to build gold.
GOLD_SOURCE_COLUMNS = ("house_id", "price", *REQUEST_COLUMNS)
# Fraction of listings held out for testing, and the seed for all random operations.
TEST_FRACTION = 0.2
SEED = 42
# Sample size for the quick sanity check of a challenger model.
SAMPLE_ROWS = 20


@cache
def home_features() -> Mapping[str, Column]:
    """Return the feature expressions derived from a home's own columns, shared by listings and requests."""
    return {
        "bed_bath_ratio": guarded_ratio(col("bedroom_num"), col("bathroom_num")),
        "furnished_encoded": ordinal_code(
            col("furnished"), FURNISHING_CODES, default=0
        ),
        "distance_from_center_km": distance_km(col("latitude"), col("longitude")),
    }


def add_features(silver_df: DataFrame, lookup: LocalityLookup) -> DataFrame:
    """Add all gold columns to silver rows. A null locality gets a null count."""
    enriched_df = lookup.attach_to(silver_df).drop("avg_latitude", "avg_longitude")
    return enriched_df.withColumns(
        {**home_features(), "log_price": log_price(col("price"))}
    )


def to_gold(silver_df: DataFrame, lookup: LocalityLookup) -> DataFrame:
    """Build the gold feature table, with one row per silver row."""
    return add_features(silver_df, lookup).select(*GOLD_COLUMNS)


def add_model_inputs(silver_df: DataFrame, lookup: LocalityLookup) -> DataFrame:
    """Apply `add_features` and impute null locality counts, so every row can be used for training or scoring."""
    return lookup.fill_count(add_features(silver_df, lookup))


def is_holdout(test_fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Return a predicate matching the listings in the holdout set.

    house_id is a hash of the listing key, so the split is stable across rebuilds and as the data grows, and no model
    is ever evaluated on rows that an earlier one was trained on.
    """
    return hash_to_unit_interval(col("house_id"), seed) < test_fraction


def fold_number(num_folds: int, seed: int = SEED) -> Column:
    """Return a listing's cross-validation fold, numbered from 1."""
    return (floor(hash_to_unit_interval(col("house_id"), seed) * num_folds) + 1).cast(
        "int"
    )


def sample_listings(listings_df: DataFrame, num_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Sample listings for a quick check. Taking the lowest hashed ids keeps the sample unbiased and deterministic."""
    return listings_df.orderBy("house_id").limit(num_rows)
