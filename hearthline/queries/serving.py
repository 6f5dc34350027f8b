"""Validate and score pricing requests. Retried requests are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, min_by, struct

from hearthline import tables
from hearthline.concurrency import run_concurrently
from hearthline.models.encoding import Encoder
from hearthline.operators import requests
from hearthline.operators.localities import LocalityLookup
from hearthline.operators.registry import CHALLENGER, CHAMPION
from hearthline.plans import scoring
from hearthline.plans.refresh import publish_lookup
from hearthline.queries import inputs
from hearthline.sources.exports import export_csv
from hearthline.sources.namespace import Namespace
from hearthline.sources.scratch import create_local_dataframe


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the thirteen model inputs for each request, using the same definitions as training."""
    return requests.build_model_inputs(
        inputs.load_requests(spark, data_dir),
        inputs.build_lookup(spark, data_dir),
        "request_id",
    )


def request_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of each request that violate the form's bounds or allowed values."""
    validated = requests.validate_requests(
        inputs.load_requests(spark, data_dir), inputs.build_lookup(spark, data_dir)
    )
    return validated.select("request_id", "violations")


def request_default_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's coordinates, filling missing values from the locality lookup."""
    lookup = inputs.build_lookup(spark, data_dir, with_positions=True)
    return requests.fill_missing_coordinates(
        inputs.load_requests(spark, data_dir), lookup
    )


def request_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode requests with an encoder fitted on the listings, so an unseen property type doesn't break scoring."""
    silver = inputs.materialize_silver(spark, data_dir, "locality", "property_type")
    encoder = Encoder.fit(silver)
    features = requests.build_model_inputs(
        inputs.load_requests(spark, data_dir),
        LocalityLookup.from_silver(silver),
        "request_id",
    )
    return features.select(
        "request_id",
        encoder.knows_type().alias("known_type"),
        encoder.features().alias("features"),
    )


def unknown_locality_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested localities that fall back to the median count, each with its likely match in the lookup."""
    return requests.find_unknown_localities(
        inputs.load_requests(spark, data_dir), inputs.build_lookup(spark, data_dir)
    )


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the live champion, preserving the input columns."""
    namespace = inputs.namespace_with_tables(spark, data_dir, *inputs.MODEL_TABLES)
    return scoring.score_requests(
        namespace,
        inputs.load_requests(spark, data_dir),
        inputs.build_lookup(spark, data_dir),
    )


def score_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict total and unit prices using the single-listing form's validation rules and default coordinates."""
    champion = inputs.load_registry(spark, data_dir).load()
    lookup = inputs.build_lookup(spark, data_dir, with_positions=True)
    return requests.price_forms(
        inputs.load_requests(spark, data_dir), lookup, champion.model
    )


def price_one_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return champion quotes for the form defaults, a villa in the most-listed locality and an undersized home."""
    namespace = inputs.namespace_with_silver(spark, data_dir, *inputs.MODEL_TABLES)
    localities = publish_lookup(namespace).summary.filter(isnotnull("locality"))
    top_locality = localities.agg(
        min_by("locality", struct(-col("locality_listing_count"), "locality"))
    ).first()[0]
    villa = {
        "area": 2400,
        "bedroom_num": 4,
        "bathroom_num": 3,
        "property_type": "Villa",
        "furnished": "Furnished",
    }
    homes = [{}, {**villa, "latitude": 19.1, "locality": top_locality}, {"area": 99}]
    quotes = run_concurrently(
        spark, lambda home: scoring.price_home(namespace, **home), homes
    )
    rows = [(call_no, *quote) for call_no, quote in enumerate(quotes, 1)]
    return create_local_dataframe(
        spark, rows, f"call_no int, {scoring.HOME_PRICE_SCHEMA}"
    )


def export_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all scored requests to CSV and return the rows read back from the exported files."""
    scored = score_request_batch(spark, data_dir).drop("requested_at")
    return export_csv(Namespace.scratch(spark), tables.PREDICTIONS_CSV, scored)


def challenger_shadow_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with both the champion and the challenger to assess the impact of a promotion."""
    registry = inputs.load_registry(spark, data_dir)
    champion, challenger = registry.load_aliases(
        registry.namespace.model_name, CHAMPION, CHALLENGER
    )
    requests_df = inputs.load_requests(spark, data_dir)
    lookup = inputs.build_lookup(spark, data_dir)
    return requests.shadow_score(requests_df, lookup, champion.model, challenger.model)


def score_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each historical request with the model that was champion at request time."""
    namespace = inputs.namespace_with_tables(spark, data_dir, *inputs.MODEL_TABLES)
    scored = scoring.score_as_of(
        namespace,
        inputs.load_requests(spark, data_dir),
        inputs.build_lookup(spark, data_dir),
    )
    return scored.select("request_id", "requested_at", "version", "predicted_price")


def request_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predicted price with price statistics for comparable listings in the same locality."""
    silver = inputs.materialize_silver(
        spark, data_dir, *requests.COMPARABLE_KEY, "price_per_sqft"
    )
    with_comparables = requests.add_comparables(
        inputs.load_requests(spark, data_dir), silver
    )
    scored = requests.price(
        with_comparables,
        LocalityLookup.from_silver(silver),
        inputs.load_registry(spark, data_dir).load().model,
    )
    return scored.select(
        "request_id",
        "comparable_count",
        "median_price_per_sqft",
        "comparable_price",
        "predicted_price",
    )
