"""DuckDB queries for the final state of the streaming jobs' sink tables."""

from hearthline.queries.inputs_sql import IS_COMPLETE, IS_LIVE, WITH_INPUTS
from hearthline.queries.serving_sql import CHAMPION_PRICES, FORM_VIOLATIONS

LOCALITY_SUMMARY = f"""{WITH_INPUTS}
SELECT locality, count(*) AS listing_count, avg(price) AS avg_price, avg(price_per_sqft) AS avg_price_per_sqft,
    avg(area) AS avg_area
FROM silver GROUP BY locality
"""

SCORED_STREAM_REQUESTS = f"""{WITH_INPUTS}
SELECT request_id, requested_at, (SELECT version FROM aliases WHERE {IS_LIVE} AND alias_name = 'champion') AS version,
    predicted_price
FROM requests LEFT JOIN {CHAMPION_PRICES} USING (request_id)
"""

DAILY_REQUEST_COUNTS = f"""{WITH_INPUTS}
SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS request_day, count(*) AS request_count,
    count(*) FILTER (len({FORM_VIOLATIONS}) > 0) AS flagged, count(*) FILTER (NOT ({IS_COMPLETE})) AS incomplete,
    count(*) FILTER (NOT is_known) AS unknown_locality
FROM served GROUP BY 1
"""
