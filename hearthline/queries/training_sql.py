"""DuckDB definition of the training matrix."""

from hearthline.queries.inputs_sql import FEATURE_VALUES, LISTING_KEY_SQL, WITH_INPUTS

DATED_TRAINING_MATRIX = f"""{WITH_INPUTS}
SELECT {LISTING_KEY_SQL}, list_transform(kinds, lambda kind: (kind = property_type)::DOUBLE) || {FEATURE_VALUES} AS features,
    date_trunc('month', _ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_month
FROM (SELECT *, (SELECT list(DISTINCT property_type ORDER BY property_type) FROM silver) AS kinds FROM filled)
"""

TRAINING_MATRIX = f"SELECT * EXCLUDE (ingest_month) FROM ({DATED_TRAINING_MATRIX})"
