"""DuckDB queries for the data quality reports."""

from hearthline.queries.inputs_sql import (
    LISTING_KEY_SQL,
    RULES,
    WITH_INPUTS,
    violated_rules,
    number,
    truncate_to_int,
)

_DOUBLE_COLUMNS = ("price", "area", "price_per_sqft", "latitude", "longitude")
_INTEGER_COLUMNS = ("bedroom_num", "bathroom_num", "balcony_num", "age", "total_floors")
_CAST_EXPRESSIONS = {
    **{name: number(name) for name in _DOUBLE_COLUMNS},
    **{name: truncate_to_int(name) for name in _INTEGER_COLUMNS},
}
_DETAIL_COLUMNS = (
    "city",
    "property_type",
    "balcony_num",
    "furnished",
    "age",
    "total_floors",
    "latitude",
    "longitude",
)

CAST_FAILURES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count(given) AS null_count,
        count(given) - count(typed) AS unreadable_count, count(*) FILTER (typed <> exact) AS truncated_count,
        count(*) FILTER (typed = exact) AS clean_count
    FROM (SELECT {name} AS given, {cast_expr} AS typed, {number(name)} AS exact FROM listings)
    """ for name, cast_expr in _CAST_EXPRESSIONS.items())

REJECTED_LISTINGS = f"{WITH_INPUTS} SELECT * FROM judged WHERE len(violations) > 0"

RULE_FUNNEL = WITH_INPUTS + " UNION ALL ".join(f"""
    SELECT {rule_no} AS rule_no, '{name}' AS rule_name,
        count(*) FILTER (list_contains(violations, '{name}')) AS failing,
        count(*) FILTER (violations[1] = '{name}') AS failing_first,
        count(*) FILTER (violations = ['{name}']) AS failing_only,
        count(*) FILTER (NOT list_has_any(violations, {list(RULES)[:rule_no]})) AS remaining
    FROM judged
    """ for rule_no, name in enumerate(RULES, 1))

SOURCE_FILE_YIELD = f"""{WITH_INPUTS}
SELECT _source_file, count(*) AS raw_rows,
    (SELECT count(*) FROM bronze WHERE _source_file = listings._source_file) AS bronze_rows,
    (SELECT count(*) FROM valid WHERE _source_file = listings._source_file) AS valid_rows,
    (SELECT count(*) FROM silver WHERE _source_file = listings._source_file) AS silver_rows
FROM listings GROUP BY _source_file
"""

DUPLICATE_GROUPS = f"""{WITH_INPUTS}
SELECT {LISTING_KEY_SQL}, count(*) AS copies, count(DISTINCT _source_file) AS source_files,
    min(_ingested_at) AS first_seen, max(_ingested_at) AS last_seen,
    {violated_rules({name: f"count(DISTINCT [{name}]) = 1" for name in _DETAIL_COLUMNS})} AS conflicts
FROM valid GROUP BY {LISTING_KEY_SQL} HAVING count(*) > 1
"""
