"""Feature expressions shared by training and scoring to prevent training-serving skew."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    greatest,
    least,
    lit,
    ln,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
)

from hearthline.market import CITY_CENTER, EARTH_RADIUS_KM


def unit_price(price: Column, area: Column, places: int = 2) -> Column:
    """Return the price per square foot, rounded half up, or null if the area is 0."""
    return F.round(try_divide(price, area), places)


def log_price(price: Column) -> Column:
    """Return the natural logarithm of the price, rounded to four decimals."""
    return F.round(ln(price), 4)


def ordinal_code(
    category: Column, codes: Mapping[str, int], default: int | None = None
) -> Column:
    """Return the category's ordinal code, or `default` if the category is null or has no exact match."""
    matches = [when(category == name, code) for name, code in codes.items()]
    return coalesce(*matches, lit(default))


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio to two decimals, clamping the denominator to at least 1; null if either input is null."""
    return F.round(numerator / when(denominator < 1, 1).otherwise(denominator), 2)


def distance_km(
    latitude: Column, longitude: Column, origin: tuple[float, float] = CITY_CENTER
) -> Column:
    """Return the haversine distance from `origin`, rounded to two decimals, or null if either coordinate is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = math.cos(math.radians(origin[0])) * cos(radians(latitude))
    haversine_term = haversine(latitude - origin[0]) + cos_lat_product * haversine(
        longitude - origin[1]
    )
    # Floating-point error can push the term just outside the domain of sqrt and asin.
    central_angle = 2 * asin(sqrt(least(greatest(haversine_term, lit(0.0)), lit(1.0))))
    return when(
        latitude.isNotNull() & longitude.isNotNull(),
        F.round(EARTH_RADIUS_KM * central_angle, 2),
    )
