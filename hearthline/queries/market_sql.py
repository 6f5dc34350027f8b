"""DuckDB queries for the market reports."""

from hearthline.queries.inputs_sql import WITH_INPUTS

TOP_LOCALITIES = f"""{WITH_INPUTS}
SELECT locality, count(*) AS listing_count, round(avg(price)) AS avg_price,
    round(avg(price_per_sqft)) AS avg_price_per_sqft, round(avg(area)) AS avg_area
FROM silver GROUP BY locality ORDER BY listing_count DESC, locality NULLS LAST LIMIT 30
"""

PROPERTY_TYPE_SUMMARY = f"""{WITH_INPUTS}
SELECT property_type, count(*) AS listing_count, round(avg(price)) AS avg_price,
    round(avg(price_per_sqft)) AS avg_price_per_sqft
FROM silver GROUP BY property_type
"""

PRICE_CORRELATIONS = WITH_INPUTS + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature,
        CASE WHEN count(DISTINCT {name}) > 1 AND count(DISTINCT price) > 1 THEN corr({name}, price) END
            AS correlation_with_price
    FROM silver
    """
    for name in (
        "area",
        "bedroom_num",
        "bathroom_num",
        "balcony_num",
        "age",
        "total_floors",
    )
)

LOCALITY_LOOKUP = f"{WITH_INPUTS} SELECT * FROM lookup"

MEDIAN_LOCALITY_COUNT = f"{WITH_INPUTS} SELECT * FROM typical"

PRICE_BY_DISTANCE_BAND = f"""{WITH_INPUTS}
SELECT (floor(distance_from_center_km / 5) * 5)::INTEGER AS band_km, property_type, count(*) AS listing_count,
    avg(price) AS avg_price, avg(price_per_sqft) AS avg_price_per_sqft, median(price_per_sqft) AS median_price_per_sqft
FROM gold GROUP BY ALL
"""

LOCALITY_AREA_REGRESSIONS = f"""{WITH_INPUTS}
SELECT locality, count(*) AS listing_count,
    CASE WHEN count(DISTINCT area) > 1 THEN regr_intercept(price, area) END AS intercept,
    CASE WHEN count(DISTINCT area) > 1 THEN regr_slope(price, area) END AS slope,
    CASE WHEN count(DISTINCT area) > 1 AND count(DISTINCT price) > 1 THEN regr_r2(price, area) END AS r2
FROM silver WHERE locality IS NOT NULL GROUP BY locality
"""
