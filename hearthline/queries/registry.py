"""Model registry reports on selection, registration and promotion history."""

from pyspark.sql import DataFrame, SparkSession

from hearthline import tables
from hearthline.operators.gate_replay import replay_gate
from hearthline.operators.registry import (
    compare_families,
    get_current_aliases,
    rank_runs,
)
from hearthline.queries import inputs


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each model alias to its current version, run and recorded RMSE."""
    events, versions = (
        inputs.table(spark, data_dir, name)
        for name in (tables.ALIAS_EVENTS, tables.MODEL_VERSIONS)
    )
    return get_current_aliases(events, versions)


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate runs of each training job by holdout RMSE."""
    return rank_runs(inputs.table(spark, data_dir, tables.TRAINING_RUNS))


def model_family_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model families across each model's run history to show which justify their training time."""
    return compare_families(inputs.table(spark, data_dir, tables.TRAINING_RUNS))


def promotion_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the RMSE promotion gate over the training history at tolerances of 0, 2 and 5 percent."""
    return replay_gate(inputs.table(spark, data_dir, tables.TRAINING_RUNS))
