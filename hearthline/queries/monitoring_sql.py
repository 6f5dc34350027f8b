"""DuckDB queries for the feature and model monitoring reports."""

from itertools import combinations

from hearthline.queries.inputs_sql import (
    FEATURES,
    LISTING_KEY_SQL,
    WITH_INPUTS,
    live_predictions_sql,
    predictions_sql,
)

_MEASURES = sorted(["price", "log_price", *FEATURES])
_SCORED_LISTINGS = f"""(
    FROM filled JOIN {live_predictions_sql("filled", "house_id")} USING (house_id) WHERE isfinite(predicted_price)
)"""

FEATURE_PROFILE = WITH_INPUTS + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, count(*) - count(x) AS null_count, min(x) AS min_value,
        max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS stddev_value, median(x) AS median_value
    FROM (SELECT {name}::DOUBLE AS x FROM gold)
    """ for name in _MEASURES)

FEATURE_CORRELATIONS = WITH_INPUTS + " UNION ALL ".join(f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS pair_count,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM gold WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a, b in combinations(_MEASURES, 2))

SERVING_MISMATCHES = f"""{WITH_INPUTS}
SELECT {LISTING_KEY_SQL}, 'locality_listing_count' AS feature, NULL::DOUBLE AS gold_value,
    (SELECT median_count FROM typical)::DOUBLE AS serving_value
FROM silver WHERE locality IS NULL
"""

FEATURE_DRIFT = WITH_INPUTS + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(listed) AS training_count, count(asked) AS request_count,
        avg(listed) AS training_mean, avg(asked) AS request_mean, max(abs(gap)) AS max_gap
    FROM (
        SELECT *, count(listed) OVER at_most / nullif(count(listed) OVER (), 0)
            - count(asked) OVER at_most / nullif(count(asked) OVER (), 0) AS gap
        FROM (SELECT {name} AS listed FROM filled UNION ALL BY NAME SELECT {name} AS asked FROM served)
        WINDOW at_most AS (ORDER BY coalesce(listed, asked))
    )
    """ for name in FEATURES)

ALIAS_METRICS = f"""{WITH_INPUTS}, errors AS (
    SELECT run_id, price, predicted_price, predicted_price - price AS error
    FROM filled JOIN {predictions_sql("filled", "house_id", "SELECT run_id FROM aliases")} USING (house_id)
), bad AS (
    SELECT run_id, count(*) FILTER (NOT isfinite(predicted_price) OR predicted_price <= 0) AS bad_predictions
    FROM loadable LEFT JOIN errors USING (run_id) GROUP BY run_id
), metrics AS (
    SELECT run_id, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
        1 - avg(error * error) / nullif(var_pop(price), 0) AS r2, avg(abs(error) / price) AS mape
    FROM errors GROUP BY run_id HAVING bool_and(isfinite(error))
)
SELECT model_name, alias_name, version, bad_predictions, rmse, mae, r2, mape
FROM aliases LEFT JOIN bad USING (run_id) LEFT JOIN metrics USING (run_id)
"""

ERRORS_BY_SEGMENT = f"{WITH_INPUTS}, priced AS {_SCORED_LISTINGS}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, {name}::VARCHAR AS segment, count(*) AS listing_count,
        avg(predicted_price - price) AS mean_error, sqrt(avg(pow(predicted_price - price, 2))) AS rmse,
        avg(abs(predicted_price - price)) AS mae, avg(abs(predicted_price - price) / price) AS mape
    FROM priced GROUP BY {name}
    """ for name in ("locality", "property_type", "bedroom_num")
)

UNDERPRICED_LISTINGS = f"""{WITH_INPUTS}
SELECT locality, row_number() OVER (
        PARTITION BY locality
        ORDER BY price / predicted_price, title NULLS LAST, area, price, bedroom_num, bathroom_num
    )::INTEGER AS place,
    title, area, price, bedroom_num, bathroom_num, predicted_price, price / predicted_price AS price_ratio
FROM {_SCORED_LISTINGS} WHERE locality IS NOT NULL AND predicted_price > price
QUALIFY place <= 5
"""
