"""Replay the RMSE promotion gate over a model's training history to measure champion degradation per tolerance.

Each decision depends on the previous one, but a long history can still be processed in parallel chunks. If any run
in a chunk passes the gate, the chunk's best run passes too, and from that point the outcome is independent of the
initial champion. Each chunk is therefore summarised independently, the small summaries are scanned in order to
compute each chunk's starting RMSE limit, and then all chunks are replayed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_union,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from hearthline.operators.registry import get_best_run_per_job
from hearthline.sources.scratch import materialize

TOLERANCES_PCT = (0, 2, 5)
RUNS_PER_CHUNK = 50_000

_REPLAY_KEY = ["model_name", "tolerance_pct"]


def replay_gate(
    runs_df: DataFrame,
    tolerances_pct: Sequence[int] = TOLERANCES_PCT,
    runs_per_stretch: int = RUNS_PER_CHUNK,
) -> DataFrame:
    """Return promotion counts, rejection counts and the final champion for each model and tolerance.

    The best run of each training job is evaluated in chronological order.
    """
    ordered_runs_df = (
        get_best_run_per_job(runs_df)
        .repartitionByRange("model_name", "started_at", "run_id")
        .sortWithinPartitions("model_name", "started_at", "run_id")
        .withColumn(
            "stretch",
            call_function("div", monotonically_increasing_id(), lit(runs_per_stretch)),
        )
    )
    chunk_runs = sort_array(collect_list(struct("started_at", "run_id", "test_rmse")))
    chunks_df = materialize(
        ordered_runs_df.groupBy("model_name", "stretch").agg(
            chunk_runs.alias("winners")
        )
    )
    trials_df = chunks_df.withColumn(
        "tolerance_pct", explode(lit(list(tolerances_pct)))
    )

    replayed_df = trials_df.join(
        _compute_starting_limits(trials_df), [*_REPLAY_KEY, "stretch"]
    ).select(
        *_REPLAY_KEY,
        "stretch",
        size("winners").alias("decisions"),
        array_min("winners.test_rmse").alias("best"),
        inline(array(_replay_chunk(col("starting_limit")))),
    )
    promotion_chunk = when(col("promotions") > 0, col("stretch"))
    return replayed_df.groupBy(*_REPLAY_KEY).agg(
        F.sum("promotions").alias("promotions"),
        F.sum(col("decisions") - col("promotions")).alias("rejections"),
        max_by("run_id", promotion_chunk).alias("champion_run_id"),
        max_by("test_rmse", promotion_chunk).alias("champion_rmse"),
        F.min("best").alias("best_rmse"),
    )


def _replay_chunk(starting_limit: Column) -> Column:
    """Apply the gate to each run in `winners`. The limit is the highest RMSE eligible for the next promotion."""
    tolerance_factor = 1 + col("tolerance_pct") / 100

    def build_state(
        limit: Column, promotions: Column, run_id: Column, rmse: Column
    ) -> Column:
        return struct(
            limit.alias("limit"),
            promotions.alias("promotions"),
            run_id.alias("run_id"),
            rmse.alias("test_rmse"),
        )

    def apply_gate(state: Column, run: Column) -> Column:
        promoted = build_state(
            run["test_rmse"] * tolerance_factor,
            state["promotions"] + 1,
            run["run_id"],
            run["test_rmse"],
        )
        return when(run["test_rmse"] <= state["limit"], promoted).otherwise(state)

    initial_state = build_state(
        starting_limit, lit(0), lit(None).cast("string"), lit(None).cast("double")
    )
    return aggregate("winners", initial_state, apply_gate)


def _compute_starting_limits(trials_df: DataFrame) -> DataFrame:
    """Compute the RMSE limit in effect at the start of each chunk."""
    rmses = col("winners.test_rmse")
    # A tolerance tightens the limit after a negative RMSE. Such values are invalid, but each is still evaluated.
    entry_limits = sort_array(
        array_union(array(array_min(rmses)), F.filter(rmses, lambda rmse: rmse < 0))
    )
    transitions = transform(
        entry_limits,
        lambda x: struct(x.alias("entry"), _replay_chunk(x)["limit"].alias("exit")),
    )

    def append_next_limit(limits: Column, summary: Column) -> Column:
        limit = element_at(limits, -1)
        transition = try_element_at(
            F.filter(summary["passages"], lambda x: x["entry"] <= limit), lit(-1)
        )
        return concat(limits, array(coalesce(transition["exit"], limit)))

    summaries = sort_array(
        collect_list(struct("stretch", transitions.alias("passages")))
    )
    limits_df = (
        trials_df.groupBy(*_REPLAY_KEY)
        .agg(summaries.alias("summaries"))
        .select(
            *_REPLAY_KEY,
            col("summaries.stretch").alias("stretch"),
            aggregate("summaries", array(lit(float("inf"))), append_next_limit).alias(
                "starting_limit"
            ),
        )
    )
    return limits_df.select(
        *_REPLAY_KEY, inline(arrays_zip("stretch", "starting_limit"))
    )
