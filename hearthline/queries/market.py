"""Market reports on listings by property type, location and price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from hearthline import tables
from hearthline.operators import summaries
from hearthline.operators.cleaning import is_valid
from hearthline.operators.localities import median_listing_count, summarize_localities
from hearthline.operators.outliers import clip_unit_prices
from hearthline.plans.refresh import refresh_summaries, refresh_summary
from hearthline.queries import inputs
from hearthline.schema import COORDINATE_COLUMNS
from hearthline.sources.namespace import Namespace


def market_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three market summaries and return the top 30 localities by listing count, with mean prices."""
    namespace = inputs.namespace_with_silver(spark, data_dir)
    refresh_summaries(namespace)
    return namespace.read(tables.BY_LOCALITY)


def summary_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the summary of listing counts and mean prices by property type."""
    silver = inputs.build_silver(
        spark, data_dir, "property_type", "price", "price_per_sqft"
    )
    return refresh_summary(Namespace.scratch(spark), tables.BY_PROPERTY_TYPE, silver)


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of correlations between price and six numeric attributes."""
    silver = inputs.build_silver(
        spark, data_dir, "price", *summaries.CORRELATED_ATTRIBUTES
    )
    return refresh_summary(Namespace.scratch(spark), tables.CORRELATIONS, silver)


def locality_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table used in scoring: listing count and mean coordinates per locality."""
    return summarize_localities(
        inputs.build_silver(spark, data_dir, "locality", *COORDINATE_COLUMNS)
    )


def median_locality_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of localities and their median listing count, the fallback for unknown localities."""
    localities = summarize_localities(inputs.build_silver(spark, data_dir, "locality"))
    return localities.agg(
        count("*").alias("localities"), median_listing_count().alias("median_count")
    )


def price_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by property type and 5 km distance band from the city centre."""
    columns = "property_type", "price", "price_per_sqft", "latitude", "longitude"
    return summaries.summarize_by_distance_band(
        inputs.materialize_silver(spark, data_dir, *columns)
    )


def locality_area_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of price on area per locality, as a local baseline for the citywide models."""
    return summaries.fit_area_regressions(
        inputs.build_silver(spark, data_dir, "locality", "area", "price")
    )


def unit_price_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit price clipping bounds per locality to catch errors that the global price cap misses."""
    return clip_unit_prices(
        inputs.materialize_silver(spark, data_dir, "locality", "price_per_sqft")
    )


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail percentiles of price and area before cleaning, for use in choosing caps."""
    return summaries.estimate_tail_percentiles(inputs.build_bronze(spark, data_dir))


def approx_locality_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit price quartiles per locality. Unlike means, these are robust to outliers."""
    return summaries.estimate_unit_price_quartiles(
        inputs.build_silver(spark, data_dir, "locality", "price_per_sqft")
    )


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of valid listings and their localities."""
    return summaries.estimate_monthly_distinct_counts(
        inputs.build_bronze(spark, data_dir).filter(is_valid())
    )
