"""DuckDB reference definitions of the layers, features and predictions, shared by the other `_sql` modules.

They reimplement the rules with their own literals and different logic from the library, so tests can catch mismatches.
"""

LISTING_KEY_SQL = "title, locality, area, price, bedroom_num, bathroom_num"
FEATURES = (
    "area, bedroom_num, bathroom_num, balcony_num, total_floors, age, bed_bath_ratio, furnished_encoded, "
    "locality_listing_count, distance_from_center_km, latitude, longitude"
).split(", ")
RULES = {
    "price_positive": "price > 0",
    "price_cap": "price <= 500000000",
    "area": "area > 0",
    "property_type": (
        "property_type IN ('Apartment', 'Villa', 'Independent House', 'Independent Floor', 'Studio Apartment')"
    ),
    "furnished": "furnished IN ('Unfurnished', 'Semi-Furnished', 'Furnished')",
    "bedroom_num": "bedroom_num >= 0",
    "bathroom_num": "bathroom_num >= 0",
    "balcony_num": "balcony_num >= 0",
    "total_floors": "total_floors >= 1",
    "age": "age >= 0",
    "latitude": "latitude BETWEEN 6 AND 38",
    "longitude": "longitude BETWEEN 68 AND 98",
}
IS_LIVE = "model_name = 'estate.prod.price_model'"
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
FEATURE_VALUES = f"[{', '.join(f'{name}::DOUBLE' for name in FEATURES)}]"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(value: str) -> str:
    is_numeric = rf"regexp_full_match({value}::VARCHAR, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_numeric} THEN {finite_or_null(f'TRY_CAST({value} AS DOUBLE)')} END"


def truncate_to_int(value: str) -> str:
    return f"TRY_CAST(trunc({number(value)}) AS INTEGER)"


def round_half_up(value: str, scale: int) -> str:
    """Return SQL that rounds a double by its decimal digits, not its binary value, so 1.005 rounds to 1.01."""
    return f"round(({value})::VARCHAR::DECIMAL(38, 20), {scale})::VARCHAR::DOUBLE"


def violated_rules(rules: dict[str, str]) -> str:
    cases = ", ".join(
        f"CASE WHEN ({rule}) IS NOT TRUE THEN '{name}' END"
        for name, rule in rules.items()
    )
    return f"list_filter([{cases}], lambda name: name IS NOT NULL)"


def predictions_sql(relation: str, key: str, run_ids: str) -> str:
    """Return SQL that scores each complete row of `relation` with each loadable model in `run_ids`.

    The output columns are `key`, run_id and predicted_price.
    """
    feature_value = """
        CASE WHEN starts_with(feature, 'property_type=')
             THEN (feature IS NOT DISTINCT FROM 'property_type=' || property_type)::DOUBLE
             ELSE inputs[list_position({names}, feature)] END
    """.format(names=FEATURES)
    return f"""(
        WITH RECURSIVE pairs AS (
            SELECT {key}, run_id, intercept, property_type, {FEATURE_VALUES} AS inputs
            FROM {relation} JOIN loadable ON run_id IN ({run_ids}) WHERE {IS_COMPLETE}
        ), walk AS (
            SELECT {key}, run_id, tree, 1::BIGINT AS node FROM pairs JOIN model_nodes USING (run_id) WHERE node = 1
            UNION ALL
            SELECT {key}, run_id, tree, 2 * node + CASE WHEN {feature_value} <= threshold THEN 0 ELSE 1 END
            FROM walk JOIN model_nodes USING (run_id, tree, node) JOIN pairs USING ({key}, run_id)
            WHERE feature IS NOT NULL
        ), parts AS (
            SELECT {key}, run_id, intercept AS part FROM pairs
            UNION ALL
            SELECT {key}, run_id, weight * {feature_value} FROM pairs JOIN model_terms USING (run_id)
            UNION ALL
            SELECT {key}, run_id, leaf FROM walk JOIN model_nodes USING (run_id, tree, node) WHERE feature IS NULL
        )
        SELECT {key}, run_id, sum(part) AS predicted_price FROM parts GROUP BY ALL
    )"""


def live_predictions_sql(relation: str, key: str, alias: str = "champion") -> str:
    return predictions_sql(
        relation,
        key,
        f"SELECT run_id FROM aliases WHERE {IS_LIVE} AND alias_name = '{alias}'",
    )


_HAVERSINE = """
    pow(sin((radians(latitude) - radians(18.9750)) / 2), 2)
    + cos(radians(18.9750)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(72.8258)) / 2), 2)
"""
_DERIVED_FEATURES = f"""
    {round_half_up("bedroom_num / CASE WHEN bathroom_num < 1 THEN 1 ELSE bathroom_num END", 2)} AS bed_bath_ratio,
    CASE furnished WHEN 'Furnished' THEN 2 WHEN 'Semi-Furnished' THEN 1 ELSE 0 END AS furnished_encoded,
    {round_half_up(f"2 * 6371 * asin(sqrt({_HAVERSINE}))", 2)} AS distance_from_center_km
"""

# Shared WITH clause that starts a statement. Follow it with a SELECT, or with a comma and more CTEs.
WITH_INPUTS = f"""
WITH bronze AS (
    SELECT DISTINCT
        trim(title, ' ') AS title, {number("price")} AS price, {number("area")} AS area,
        {number("price_per_sqft")} AS price_per_sqft, trim(locality, ' ') AS locality, trim(city, ' ') AS city,
        trim(property_type, ' ') AS property_type, {truncate_to_int("bedroom_num")} AS bedroom_num,
        {truncate_to_int("bathroom_num")} AS bathroom_num, {truncate_to_int("balcony_num")} AS balcony_num,
        trim(furnished, ' ') AS furnished, {truncate_to_int("age")} AS age,
        {truncate_to_int("total_floors")} AS total_floors, {number("latitude")} AS latitude,
        {number("longitude")} AS longitude, _source_file, _ingested_at
    FROM listings
), judged AS (
    SELECT *, {violated_rules(RULES)} AS violations FROM bronze
), valid AS (
    SELECT * EXCLUDE (violations) FROM judged WHERE len(violations) = 0
), silver AS (
    SELECT * REPLACE ({round_half_up("price / area", 2)} AS price_per_sqft), dense_rank() OVER (ORDER BY {LISTING_KEY_SQL}) AS house_id
    FROM valid
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {LISTING_KEY_SQL}
        ORDER BY city NULLS LAST, property_type, balcony_num, furnished, age, total_floors, latitude, longitude,
            _source_file, _ingested_at
    )
), lookup AS (
    SELECT locality, count(*) AS locality_listing_count, avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude
    FROM silver GROUP BY locality
), typical AS (
    SELECT count(*) AS localities, floor(median(locality_listing_count))::BIGINT AS median_count FROM lookup
), gold AS (
    SELECT silver.*, {round_half_up("ln(price)", 4)} AS log_price, locality_listing_count, {_DERIVED_FEATURES}
    FROM silver LEFT JOIN lookup USING (locality)
), filled AS (
    SELECT * REPLACE (coalesce(locality_listing_count, (SELECT median_count FROM typical)) AS locality_listing_count)
    FROM gold
), requests AS (
    SELECT DISTINCT * FROM score_requests
), looked_up AS (
    SELECT * REPLACE ({finite_or_null("area")} AS area, {finite_or_null("latitude")} AS latitude, {finite_or_null("longitude")} AS longitude,
        coalesce(locality_listing_count, (SELECT median_count FROM typical)) AS locality_listing_count),
        lookup.locality_listing_count IS NOT NULL AS is_known
    FROM requests LEFT JOIN lookup USING (locality)
), served AS (
    SELECT *, {_DERIVED_FEATURES} FROM looked_up
), served_in_place AS (
    SELECT *, {_DERIVED_FEATURES} FROM (
        SELECT * REPLACE (
            coalesce(latitude, avg_latitude) AS latitude, coalesce(longitude, avg_longitude) AS longitude
        ) FROM looked_up
    )
), aliases AS (
    SELECT model_name, alias_name, version, run_id, model_family, {number("test_rmse")} AS test_rmse
    FROM alias_events LEFT JOIN model_versions USING (model_name, version)
    QUALIFY 1 = row_number() OVER (PARTITION BY model_name, alias_name ORDER BY set_at DESC, event_id DESC)
), model_terms AS (
    SELECT run_id, unnest(terms, recursive := true) FROM saved_models
), model_nodes AS (
    SELECT run_id, unnest(nodes, recursive := true) FROM saved_models
), needed_nodes AS (
    SELECT run_id, tree, unnest(CASE WHEN feature IS NULL THEN [1] ELSE [1, 2 * node, 2 * node + 1] END) AS node
    FROM model_nodes
), faults AS (
    SELECT run_id FROM saved_models WHERE intercept IS NULL OR terms IS NULL OR nodes IS NULL
    UNION SELECT run_id FROM model_terms WHERE feature IS NULL OR weight IS NULL
    UNION SELECT run_id FROM model_nodes
        WHERE node IS NULL OR CASE WHEN feature IS NULL THEN leaf ELSE threshold END IS NULL
    UNION SELECT run_id FROM needed_nodes ANTI JOIN model_nodes USING (run_id, tree, node)
    UNION SELECT run_id FROM model_nodes GROUP BY run_id, tree, node HAVING count(*) > 1
    UNION SELECT run_id FROM (SELECT run_id, feature FROM model_terms UNION SELECT run_id, feature FROM model_nodes)
        WHERE NOT starts_with(feature, 'property_type=') AND NOT list_contains({FEATURES}, feature)
), loadable AS (
    SELECT run_id, intercept FROM saved_models ANTI JOIN faults USING (run_id)
)
"""
