"""DuckDB queries for request validation, serving features and predictions."""

from hearthline.queries.inputs_sql import (
    FEATURE_VALUES,
    FEATURES,
    IS_COMPLETE,
    IS_LIVE,
    RULES,
    WITH_INPUTS,
    violated_rules,
    live_predictions_sql,
    predictions_sql,
)

FORM_VIOLATIONS = violated_rules(
    {
        "area": "area BETWEEN 100 AND 20000",
        "bedroom_num": "bedroom_num BETWEEN 0 AND 10",
        "bathroom_num": "bathroom_num BETWEEN 0 AND 10",
        "balcony_num": "balcony_num BETWEEN 0 AND 10",
        "total_floors": "total_floors BETWEEN 1 AND 100",
        "age": "age BETWEEN 0 AND 100",
        "property_type": RULES["property_type"],
        "furnished": RULES["furnished"],
        "locality": "is_known",
    }
)
CHAMPION_PRICES = live_predictions_sql("served", "request_id")
_NORMALIZED_LOCALITY = """
    translate(trim(locality, ' ' || chr(9) || chr(160)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

SERVING_FEATURES = (
    f"{WITH_INPUTS} SELECT request_id, {', '.join(FEATURES)}, property_type FROM served"
)

REQUEST_VIOLATIONS = (
    f"{WITH_INPUTS} SELECT request_id, {FORM_VIOLATIONS} AS violations FROM looked_up"
)

DEFAULT_COORDINATES = f"""{WITH_INPUTS}
SELECT request_id, own.locality, placed.latitude, placed.longitude,
    own.is_known AND (own.latitude IS NULL OR own.longitude IS NULL) AS defaulted
FROM looked_up AS own JOIN served_in_place AS placed USING (request_id)
"""

ENCODED_REQUESTS = f"""{WITH_INPUTS}
SELECT request_id, coalesce(list_contains(kinds, property_type), false) AS known_type,
    CASE WHEN {IS_COMPLETE}
         THEN list_transform(kinds, lambda kind: (kind IS NOT DISTINCT FROM property_type)::DOUBLE) || {FEATURE_VALUES}
    END AS features
FROM (SELECT *, (SELECT list(DISTINCT property_type ORDER BY property_type) FROM silver) AS kinds FROM served)
"""

UNKNOWN_LOCALITIES = f"""{WITH_INPUTS}, demand AS (
    SELECT locality, count(*) AS request_count, min(requested_at) AS first_requested,
        max(requested_at) AS last_requested, {_NORMALIZED_LOCALITY} AS spelling
    FROM looked_up WHERE locality IS NOT NULL AND NOT is_known GROUP BY locality
)
SELECT * EXCLUDE (spelling), (
    SELECT locality FROM lookup WHERE {_NORMALIZED_LOCALITY} = demand.spelling
    ORDER BY locality_listing_count DESC, locality LIMIT 1
) AS likely_locality
FROM demand
"""

SCORED_REQUESTS = f"""{WITH_INPUTS}
SELECT requests.*, predicted_price FROM requests LEFT JOIN {CHAMPION_PRICES} USING (request_id)
"""

EXPORTED_PREDICTIONS = f"""
SELECT * EXCLUDE (requested_at) REPLACE (
    nullif(property_type, '') AS property_type, nullif(furnished, '') AS furnished, nullif(locality, '') AS locality
) FROM ({SCORED_REQUESTS})
"""

SCORED_FORMS = f"""{WITH_INPUTS}
SELECT request_id, len({FORM_VIOLATIONS}) = 0 AS accepted, latitude, longitude,
    CASE WHEN accepted THEN round(prices.predicted_price) END AS predicted_price,
    CASE WHEN accepted THEN round(prices.predicted_price / area) END AS predicted_price_per_sqft
FROM served_in_place LEFT JOIN {live_predictions_sql("served_in_place", "request_id")} AS prices USING (request_id)
"""

SHADOW_PRICES = f"""{WITH_INPUTS}
SELECT request_id, champion.predicted_price AS champion_price, challenger.predicted_price AS challenger_price,
    CASE WHEN isfinite(champion_price) AND isfinite(challenger_price) AND champion_price > 0
         THEN (challenger_price - champion_price) / champion_price END AS relative_change
FROM requests
LEFT JOIN {CHAMPION_PRICES} AS champion USING (request_id)
LEFT JOIN {live_predictions_sql("served", "request_id", "challenger")} AS challenger USING (request_id)
"""

PRICES_AS_OF = f"""{WITH_INPUTS}, reigns AS (
    SELECT set_at, version, run_id FROM alias_events LEFT JOIN model_versions USING (model_name, version)
    WHERE {IS_LIVE} AND alias_name = 'champion'
    QUALIFY 1 = row_number() OVER (PARTITION BY set_at ORDER BY event_id DESC)
)
SELECT request_id, requested_at, version, predicted_price
FROM requests ASOF LEFT JOIN reigns ON requested_at >= set_at
LEFT JOIN {predictions_sql("served", "request_id", "SELECT run_id FROM reigns")} USING (request_id, run_id)
"""

COMPARABLE_PRICES = f"""{WITH_INPUTS}, comparables AS (
    SELECT locality, property_type, bedroom_num, count(*) AS listed, median(price_per_sqft) AS median_price_per_sqft
    FROM silver GROUP BY ALL
)
SELECT request_id, coalesce(listed, 0) AS comparable_count, median_price_per_sqft,
    CASE WHEN isfinite(area) AND area > 0 THEN median_price_per_sqft * area END AS comparable_price, predicted_price
FROM requests LEFT JOIN comparables USING (locality, property_type, bedroom_num)
LEFT JOIN {CHAMPION_PRICES} USING (request_id)
"""
