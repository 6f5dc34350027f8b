"""DuckDB queries for the medallion layers. house_id is excluded because only its uniqueness is guaranteed."""

from hearthline.queries.inputs_sql import WITH_INPUTS

BRONZE_ROWS = f"{WITH_INPUTS} SELECT * FROM bronze"

SILVER_ROWS = f"{WITH_INPUTS} SELECT * EXCLUDE (house_id) FROM silver"

NAMED_GOLD_ROWS = f"""{WITH_INPUTS}
SELECT title, locality, price, log_price, area, bedroom_num, bathroom_num, balcony_num, total_floors, age,
    bed_bath_ratio, property_type, furnished_encoded, locality_listing_count, distance_from_center_km, latitude,
    longitude
FROM gold
"""

GOLD_ROWS = f"SELECT * EXCLUDE (title, locality) FROM ({NAMED_GOLD_ROWS})"
