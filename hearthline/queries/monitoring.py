"""Monitoring reports for features and deployed models."""

from pyspark.sql import DataFrame, SparkSession

from hearthline import tables
from hearthline.operators import evaluation, profiling
from hearthline.operators.features import GOLD_SOURCE_COLUMNS, to_gold
from hearthline.operators.localities import LocalityLookup
from hearthline.operators.requests import build_model_inputs
from hearthline.plans.promotion import remeasure_aliases
from hearthline.plans.refresh import get_current_lookup
from hearthline.queries import inputs


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the label and every numeric feature in gold."""
    return profiling.profile_columns(_build_gold(spark, data_dir))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the gold features and the label to identify redundant features."""
    return profiling.compute_correlation_matrix(_build_gold(spark, data_dir))


def training_serving_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training-serving skew: serving feature values that differ from the listing's published gold row."""
    namespace = inputs.namespace_with_gold(spark, data_dir)
    silver = namespace.read(tables.SILVER)
    gold = namespace.read(tables.GOLD)
    return profiling.find_serving_mismatches(
        silver, gold, get_current_lookup(namespace)
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between scoring requests and the training listings."""
    listings, lookup = inputs.build_listing_features(spark, data_dir)
    return profiling.compute_feature_drift(
        listings, build_model_inputs(inputs.load_requests(spark, data_dir), lookup)
    )


def champion_challenger_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate every champion and challenger on the same set of current listings."""
    listings, _ = inputs.build_listing_features(spark, data_dir)
    return remeasure_aliases(inputs.load_registry(spark, data_dir), listings)


def champion_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live champion's prediction error by locality, property type and bedroom count."""
    listings, _ = inputs.build_listing_features(spark, data_dir)
    return evaluation.errors_by_segment(
        listings, inputs.load_registry(spark, data_dir).load().model
    )


def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five listings per locality priced furthest below the champion's prediction (bargains or typos)."""
    listings, _ = inputs.build_listing_features(spark, data_dir, "title")
    return evaluation.underpriced(
        listings, inputs.load_registry(spark, data_dir).load().model
    )


def _build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = inputs.materialize_silver(spark, data_dir, *GOLD_SOURCE_COLUMNS)
    return to_gold(silver, LocalityLookup.from_silver(silver))
