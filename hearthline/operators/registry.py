"""Model registry operations on the run, version and alias tables: run ranking, alias resolution and promotion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from hearthline.functions.numbers import finite_or_null, is_finite, parse_number
from hearthline.functions.rules import is_satisfied
from hearthline.operators.ordering import compute_exact_medians, add_row_number

CHALLENGER, CHAMPION = "challenger", "champion"
# Maximum fraction by which a challenger's RMSE may exceed the champion's.
RMSE_TOLERANCE = 0.02

JOB_KEY = ("model_name", "job_run_id")


def rank_runs(runs_df: DataFrame) -> DataFrame:
    """Rank runs within each training job by ascending RMSE, failed runs last. Non-finite metrics become null."""
    metrics = [
        finite_or_null(col(name)).alias(name) for name in ("test_rmse", "test_r2")
    ]
    metrics_df = runs_df.select("run_id", *JOB_KEY, "model_family", *metrics)
    return add_row_number(metrics_df, JOB_KEY, [asc_nulls_last("test_rmse"), "run_id"])


def get_best_run_per_job(runs_df: DataFrame) -> DataFrame:
    """Return the run with the lowest finite RMSE in each training job, omitting jobs that have none."""
    best_runs_df = (
        runs_df.filter(_has_finite_rmse())
        .groupBy(*JOB_KEY)
        .agg(_best_run().alias("best"))
    )
    return best_runs_df.select(*JOB_KEY, "best.*")


def get_best_run_per_model(runs_df: DataFrame) -> DataFrame:
    """Return each model's best run across all jobs. The run columns are null if no run has a finite RMSE."""
    best_runs_df = runs_df.groupBy("model_name").agg(_best_run().alias("best"))
    return best_runs_df.select(
        "model_name", "best.run_id", "best.model_family", "best.test_rmse"
    )


def compare_families(runs_df: DataFrame) -> DataFrame:
    """Return total runs, usable runs, jobs won, and minimum, mean and median RMSE for each model and family."""
    group_by = ["model_name", "model_family"]
    rmse_df = runs_df.select(
        "model_name",
        _family_or_unknown(),
        finite_or_null(col("test_rmse")).alias("rmse"),
    )
    stats_df = rmse_df.groupBy(*group_by).agg(
        count("*").alias("run_count"),
        count("rmse").alias("usable_runs"),
        F.min("rmse").alias("best_rmse"),
        avg("rmse").alias("mean_rmse"),
    )
    wins_df = get_best_run_per_job(runs_df).groupBy(*group_by).count()
    return (
        stats_df.join(wins_df, group_by, "left")
        .join(compute_exact_medians(rmse_df, group_by, "rmse"), group_by, "left")
        .select(
            *group_by,
            "run_count",
            "usable_runs",
            coalesce("count", lit(0)).alias("wins"),
            "best_rmse",
            "mean_rmse",
            col("median").alias("median_rmse"),
        )
    )


def get_current_aliases(events_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return the current version of each alias, with its run, family and recorded RMSE.

    The latest alias event determines the version, which after a rollback is not the highest one.
    """
    current_version = max_by("version", struct("set_at", "event_id")).alias("version")
    return (
        events_df.groupBy("model_name", "alias_name")
        .agg(current_version)
        .join(versions_df, ["model_name", "version"], "left")
        .select(
            "model_name",
            "alias_name",
            "version",
            "run_id",
            "model_family",
            parse_number(col("test_rmse")).alias("test_rmse"),
        )
    )


def build_version_rows(best_runs_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Build rows for the versions table that register each best run as its model's next version."""
    max_versions_df = versions_df.groupBy("model_name").agg(
        F.max("version").alias("highest")
    )
    return (
        best_runs_df.filter(isnotnull("run_id"))
        .join(max_versions_df, "model_name", "left")
        .select(
            "model_name",
            (coalesce("highest", lit(0)) + 1).alias("version"),
            "run_id",
            current_timestamp().alias("registered_at"),
            "model_family",
            col("test_rmse").cast("string"),
        )
    )


def build_alias_events(
    targets_df: DataFrame, events_df: DataFrame, alias: str
) -> DataFrame:
    """Build rows for the events table that assign the alias to each model_name and version in `targets_df`.

    Each event gets a higher id and no earlier timestamp than the alias's previous event, so it takes precedence even
    under clock skew.
    """
    max_event_id = events_df.agg(F.max("event_id")).scalar()
    last_updates_df = (
        events_df.filter(col("alias_name") == alias)
        .groupBy("model_name")
        .agg(F.max("set_at").alias("last"))
    )
    updates_df = targets_df.select("model_name", "version").join(
        last_updates_df, "model_name", "left"
    )
    return updates_df.select(
        (coalesce(max_event_id, lit(0)) + 1 + monotonically_increasing_id()).alias(
            "event_id"
        ),
        "model_name",
        lit(alias).alias("alias_name"),
        "version",
        greatest(current_timestamp(), "last").alias("set_at"),
    )


def evaluate_promotion_gate(
    aliases_df: DataFrame, checks_df: DataFrame, tolerance: float = RMSE_TOLERANCE
) -> DataFrame:
    """Decide whether to promote each challenger.

    `aliases_df` comes from `get_current_aliases`; `checks_df` has `sanity`, `bad_predictions` and `problem` per
    `model_name`. A challenger is promoted if it passes the sanity check and its RMSE is at most `tolerance` worse
    than the champion's. If either RMSE is null, only the sanity check applies.
    """

    def select_alias(alias: str, version_column: str) -> DataFrame:
        columns = col("version").alias(version_column), col("test_rmse").alias(
            f"{alias}_rmse"
        )
        return aliases_df.filter(col("alias_name") == alias).select(
            "model_name", *columns
        )

    exceeds_tolerance = is_satisfied(
        col("challenger_rmse") > col("champion_rmse") * (1 + tolerance)
    )
    passed = (col("sanity") == "ok") & ~exceeds_tolerance
    rejection_template = (
        f"RMSE %.0f is more than {tolerance * 100:g}%% above the champion's %.0f"
    )
    notes = concat_ws(
        "; ",
        "problem",
        when(
            exceeds_tolerance,
            format_string(rejection_template, "challenger_rmse", "champion_rmse"),
        ),
        when(isnull("standing"), "the model has no champion yet"),
        when(passed, format_string("version %d becomes champion", "version")),
    )
    return (
        select_alias(CHALLENGER, "version")
        .join(select_alias(CHAMPION, "standing"), "model_name", "left")
        .join(checks_df, "model_name")
        .select(
            "model_name",
            "version",
            "sanity",
            "bad_predictions",
            "challenger_rmse",
            "champion_rmse",
            passed.alias("passed"),
            when(passed, col("version"))
            .otherwise(col("standing"))
            .alias("champion_after"),
            notes.alias("notes"),
        )
    )


def summarize_registry(
    runs_df: DataFrame, versions_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Return the version count, challenger and champion for every model in any of the three tables."""
    combined_df = (
        get_current_aliases(events_df, versions_df)
        .select("model_name", "alias_name", "version")
        .unionByName(
            versions_df.select("model_name", col("version").alias("registered")),
            allowMissingColumns=True,
        )
        .unionByName(runs_df.select("model_name"), allowMissingColumns=True)
    )
    alias_versions = [
        F.max(when(col("alias_name") == alias, col("version"))).alias(
            f"{alias}_version"
        )
        for alias in (CHALLENGER, CHAMPION)
    ]
    return combined_df.groupBy("model_name").agg(
        count("registered").alias("version_count"), *alias_versions
    )


def _has_finite_rmse() -> Column:
    return is_finite(col("test_rmse"))


def _family_or_unknown() -> Column:
    return coalesce("model_family", lit("unknown")).alias("model_family")


def _best_run() -> Column:
    """Return an aggregate expression for the run with the lowest finite RMSE, breaking ties by lowest run_id."""
    return F.min(
        when(
            _has_finite_rmse(),
            struct("test_rmse", "run_id", _family_or_unknown(), "started_at"),
        )
    )
