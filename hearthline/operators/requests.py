"""Validation, feature derivation and scoring for pricing requests."""

import string
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    translate,
    when,
)

from hearthline.functions.features import unit_price
from hearthline.functions.numbers import is_finite
from hearthline.functions.rules import (
    all_of,
    all_not_null,
    is_satisfied,
    get_violations,
)
from hearthline.market import FORM_BOUNDS
from hearthline.models.interface import PriceModel
from hearthline.operators.cleaning import category_rules, cast_columns
from hearthline.operators.dimension import Dimension
from hearthline.operators.features import home_features
from hearthline.operators.localities import LocalityLookup
from hearthline.operators.ordering import compute_exact_medians
from hearthline.schema import (
    MODEL_INPUTS,
    NUMERIC_FEATURES,
    COORDINATE_COLUMNS,
    REQUEST_TYPES,
)

# Listings are comparable to a request if they match it on these columns.
COMPARABLE_KEY = ("locality", "property_type", "bedroom_num")


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Return one row per request_id. Retries are exact duplicates, so a hash aggregate removes them without a sort."""
    return requests_df.distinct()


def request_column(name: str) -> Column:
    """Return a column of the original request, for use by a model during scoring."""
    return col("request")[name]


def build_model_inputs(
    requests_df: DataFrame, lookup: LocalityLookup, *passthrough: str
) -> DataFrame:
    """Return the `passthrough` columns and the thirteen model inputs, in the order and types the models expect.

    NaN and infinities become null, as do the features derived from them. A null or unknown locality gets the
    median count, and an unknown furnishing is treated as unfurnished. Raises an error if required columns are missing.
    """
    features_df = _derive_inputs(_join_locality_lookup(requests_df, lookup), lookup)
    return features_df.select(
        *[request_column(name).alias(name) for name in passthrough], *MODEL_INPUTS
    )


def score_with_models(
    requests_df: DataFrame, lookup: LocalityLookup, models: Mapping[str, PriceModel]
) -> DataFrame:
    """Append one price column per model to the unchanged input. Prices are null where a numeric input is missing."""
    features_df = _derive_inputs(
        _join_locality_lookup(requests_df.drop(*models), lookup), lookup
    )
    return features_df.select(
        "request.*", *[model.price().alias(name) for name, model in models.items()]
    )


def price(
    requests_df: DataFrame, lookup: LocalityLookup, model: PriceModel
) -> DataFrame:
    """Append `predicted_price` to the unchanged input, without checking bounds or imputing coordinates."""
    return score_with_models(requests_df, lookup, {"predicted_price": model})


def price_forms(
    requests_df: DataFrame, lookup: LocalityLookup, model: PriceModel
) -> DataFrame:
    """Score requests as the single-listing form does.

    Only requests that pass the form's rules get a price. Missing coordinates default to the locality's mean.
    """
    validated_df = _join_locality_lookup(requests_df, lookup).withColumn(
        "accepted", is_satisfied(all_of(_form_rules().values()))
    )
    scored_df = _derive_inputs(
        validated_df.withColumns(_coordinates_or_default()), lookup
    ).withColumn("prediction", model.price())
    prediction = when(col("accepted"), col("prediction"))
    return scored_df.select(
        *(["request.request_id"] if "request_id" in requests_df.columns else []),
        "accepted",
        "latitude",
        "longitude",
        F.round(prediction).alias("predicted_price"),
        unit_price(prediction, col("area"), places=0).alias("predicted_price_per_sqft"),
    )


def shadow_score(
    requests_df: DataFrame,
    lookup: LocalityLookup,
    champion: PriceModel,
    challenger: PriceModel,
) -> DataFrame:
    """Return both models' prices for each request and the relative change from champion to challenger."""
    scored_df = score_with_models(
        requests_df,
        lookup,
        {"champion_price": champion, "challenger_price": challenger},
    )
    old_price = col("champion_price")
    new_price = col("challenger_price")
    change = when(
        is_finite(old_price) & is_finite(new_price) & (old_price > 0),
        (new_price - old_price) / old_price,
    )
    return scored_df.select(
        "request_id", old_price, new_price, change.alias("relative_change")
    )


def validate_requests(requests_df: DataFrame, lookup: LocalityLookup) -> DataFrame:
    """Append `violations` (the failed form rules) and `is_complete` (whether a model can score the request)."""
    validated_df = _join_locality_lookup(requests_df, lookup).withColumn(
        "violations", get_violations(_form_rules())
    )
    is_complete = all_not_null(NUMERIC_FEATURES).alias("is_complete")
    return _derive_inputs(validated_df, lookup).select(
        "request.*", "violations", is_complete
    )


def validate_request_values(requests_df: DataFrame, *passthrough: str) -> DataFrame:
    """Run the `validate_requests` checks that need no locality lookup.

    Returns the `passthrough` columns, `locality`, `in_bounds` and `is_complete`.
    """
    typed_columns = [
        value.alias(name)
        for name, value in cast_columns(requests_df, REQUEST_TYPES).items()
    ]
    return (
        requests_df.select(
            *passthrough, *typed_columns, lit(1).alias("locality_listing_count")
        )
        .withColumn("in_bounds", is_satisfied(all_of(_form_rules().values())))
        .withColumns(home_features())
        .select(
            *passthrough,
            "locality",
            "in_bounds",
            all_not_null(NUMERIC_FEATURES).alias("is_complete"),
        )
    )


def fill_missing_coordinates(
    requests_df: DataFrame, lookup: LocalityLookup
) -> DataFrame:
    """Impute missing coordinates with the locality's mean and flag the affected requests as `defaulted`."""
    coordinates = _coordinates_or_default()
    latitude_imputed, longitude_imputed = (
        isnull(axis) & value.isNotNull() for axis, value in coordinates.items()
    )
    return _join_locality_lookup(requests_df, lookup).select(
        "request.request_id",
        "locality",
        *[value.alias(axis) for axis, value in coordinates.items()],
        (latitude_imputed | longitude_imputed).alias("defaulted"),
    )


def add_comparables(requests_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Add the count and median unit price of comparable listings, and the implied price for the request's area.

    Listings are pre-aggregated to one row per `COMPARABLE_KEY` to avoid a many-to-many join.
    """
    medians_df = compute_exact_medians(
        silver_df.filter(all_not_null(COMPARABLE_KEY)), COMPARABLE_KEY, "price_per_sqft"
    )
    area, median = col("area"), col("median")
    return (
        Dimension.of(medians_df, COMPARABLE_KEY)
        .attach_to(requests_df)
        .select(
            *requests_df.columns,
            coalesce("value_count", lit(0)).alias("comparable_count"),
            median.alias("median_price_per_sqft"),
            when(is_finite(area) & (area > 0), median * area).alias("comparable_price"),
        )
    )


def find_unknown_localities(
    requests_df: DataFrame, lookup: LocalityLookup
) -> DataFrame:
    """Return requested localities missing from the lookup, with a suggested match ignoring padding and case."""
    trimmed = btrim("locality", lit(" \t\N{NO-BREAK SPACE}"))
    normalized_name = translate(
        trimmed, string.ascii_uppercase, string.ascii_lowercase
    ).alias("spelling")
    most_listed = min_by("locality", struct(-col("locality_listing_count"), "locality"))
    suggestions_df = lookup.summary.groupBy(normalized_name).agg(
        most_listed.alias("likely_locality")
    )
    request_stats_df = (
        requests_df.filter(isnotnull("locality"))
        .groupBy("locality")
        .agg(
            count("*").alias("request_count"),
            F.min("requested_at").alias("first_requested"),
            F.max("requested_at").alias("last_requested"),
        )
    )
    unknown_df = request_stats_df.join(lookup.summary, "locality", "left_anti")
    return (
        unknown_df.select("*", normalized_name)
        .join(suggestions_df, "spelling", "left")
        .drop("spelling")
    )


def _join_locality_lookup(requests_df: DataFrame, lookup: LocalityLookup) -> DataFrame:
    """Return the original row as a `request` struct, the typed request columns and the locality lookup columns."""
    typed_columns = [
        value.alias(name)
        for name, value in cast_columns(requests_df, REQUEST_TYPES).items()
    ]
    return lookup.attach_to(
        requests_df.select(struct("*").alias("request"), *typed_columns)
    )


def _derive_inputs(enriched_df: DataFrame, lookup: LocalityLookup) -> DataFrame:
    return lookup.fill_count(enriched_df).withColumns(home_features())


@cache
def _form_rules() -> Mapping[str, Column]:
    bounds = {
        name: col(name).between(low, high) for name, (low, high) in FORM_BOUNDS.items()
    }
    return {
        **bounds,
        **category_rules(),
        "locality": isnotnull("locality_listing_count"),
    }


def _coordinates_or_default() -> dict[str, Column]:
    return {axis: coalesce(axis, f"avg_{axis}") for axis in COORDINATE_COLUMNS}
