"""DuckDB queries for the model registry's reports and decisions."""

from hearthline.queries.inputs_sql import WITH_INPUTS, finite_or_null
from hearthline.queries.monitoring_sql import ALIAS_METRICS

CURRENT_ALIASES = f"{WITH_INPUTS} SELECT * FROM aliases"

LEADERBOARD = f"""
SELECT *, row_number() OVER (
    PARTITION BY model_name, job_run_id ORDER BY test_rmse NULLS LAST, run_id
)::INTEGER AS place
FROM (
    SELECT run_id, model_name, job_run_id, model_family, {finite_or_null("test_rmse")} AS test_rmse,
        {finite_or_null("test_r2")} AS test_r2
    FROM training_runs
)
"""

FAMILY_COMPARISON = f"""
SELECT model_name, coalesce(model_family, 'unknown') AS model_family, count(*) AS run_count,
    count(test_rmse) AS usable_runs, count(test_rmse) FILTER (place = 1) AS wins, min(test_rmse) AS best_rmse,
    avg(test_rmse) AS mean_rmse, median(test_rmse) AS median_rmse
FROM ({LEADERBOARD}) GROUP BY 1, 2
"""

REGISTRATIONS = f"""
WITH best AS (
    SELECT model_name, run_id, coalesce(model_family, 'unknown') AS model_family, test_rmse,
        1 + coalesce((SELECT max(version) FROM model_versions WHERE model_name = runs.model_name), 0) AS version
    FROM training_runs AS runs WHERE isfinite(test_rmse)
    QUALIFY 1 = row_number() OVER (PARTITION BY model_name ORDER BY test_rmse, run_id)
)
SELECT model_name, CASE WHEN run_id IS NULL THEN 'no_runs' ELSE 'registered' END AS status, run_id, model_family,
    test_rmse, version
FROM (SELECT DISTINCT model_name FROM training_runs) LEFT JOIN best USING (model_name)
"""

REGISTRY_AFTER_REGISTRATION = f"""{WITH_INPUTS}, models AS (
    SELECT model_name FROM training_runs
    UNION SELECT model_name FROM model_versions
    UNION SELECT model_name FROM alias_events
)
SELECT models.model_name,
    (SELECT count(*) FROM model_versions WHERE model_name = models.model_name) + (added.version IS NOT NULL)::BIGINT
        AS version_count,
    coalesce(added.version, challenger.version) AS challenger_version, champion.version AS champion_version
FROM models LEFT JOIN ({REGISTRATIONS}) AS added USING (model_name)
LEFT JOIN (FROM aliases WHERE alias_name = 'challenger') AS challenger USING (model_name)
LEFT JOIN (FROM aliases WHERE alias_name = 'champion') AS champion USING (model_name)
"""

# Notes are excluded because their wording is not guaranteed.
GATE_DECISIONS = f"""{WITH_INPUTS}
SELECT challenger.model_name, challenger.version,
    CASE WHEN bad_predictions IS NULL THEN 'unloadable' WHEN bad_predictions > 0 THEN 'bad_predictions' ELSE 'ok' END
        AS sanity,
    challenger.test_rmse AS challenger_rmse, champion.test_rmse AS champion_rmse,
    sanity = 'ok' AND (challenger_rmse > champion_rmse * 1.02) IS NOT TRUE AS passed,
    CASE WHEN passed THEN challenger.version ELSE champion.version END AS champion_after
FROM aliases AS challenger JOIN ({ALIAS_METRICS}) USING (model_name, alias_name)
LEFT JOIN (FROM aliases WHERE alias_name = 'champion') AS champion USING (model_name)
WHERE challenger.alias_name = 'challenger'
"""
