"""Tests that skew-aware operators match single-task results when one hot key holds a third of the rows."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from hearthline.operators.dimension import Dimension, broadcast_threshold
from hearthline.operators.gate_replay import replay_gate
from hearthline.operators.ordering import (
    compute_exact_medians,
    add_running_totals,
    add_row_number,
)
from hearthline.operators.outliers import clip_unit_prices
from hearthline.queries import layers_sql, market, registry, serving, serving_sql
from hearthline.sources.scratch import create_local_dataframe
from tests import brute_force, samples
from tests.compare import (
    as_dicts,
    assert_same_rows,
    column,
    physical_plan,
    run_sql,
    settings,
    read_table_rows,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    groups = ["hot"] * 10 + [None] * 5 + ["", *"abcdefghijklmn"]
    rows = [
        (row_id, rng.choice(groups), rng.choice([None, 7.0, rng.random() * 20]))
        for row_id in range(900)
    ]
    rows += [
        (900, "one", -1.0),
        (901, "two", 1.0),
        (902, "two", 2.0),
        (903, "none", None),
    ]
    return create_local_dataframe(spark, rows, "id int, group string, value double")


def test_running_totals_and_row_numbers(skewed):
    totals_df = add_row_number(
        add_running_totals(skewed, ["group"], ["id"], ["id"]), ["group"], [desc("id")]
    )
    expected = [
        {
            **row,
            "id_so_far": running_total,
            "id_total": sum(column(rows, "id")),
            "place": len(rows) - index,
        }
        for rows in brute_force.group_rows(as_dicts(skewed), "group").values()
        for index, (row, running_total) in enumerate(
            zip(rows, accumulate(column(rows, "id")))
        )
    ]
    assert_same_rows(totals_df, expected)


def test_exact_medians(skewed):
    expected = [
        {
            "group": group,
            "value_count": len(rows),
            "median": statistics.median(column(rows, "value")),
        }
        for group, rows in brute_force.group_rows(
            as_dicts(skewed.dropna(subset="value")), "group"
        ).items()
    ]
    assert_same_rows(
        compute_exact_medians(skewed, ["group"], "value"), expected, tolerance=0
    )


def test_dimension_join_is_broadcast_within_threshold_and_salted_above(spark, skewed):
    labels = {"hot": 1, "": 2, "a": 3, "unused": 4}
    dimension = Dimension.of(
        create_local_dataframe(
            spark, [*labels.items(), (None, 5)], "group string, label int"
        ),
        ["group"],
    )
    expected = [{**row, "label": labels.get(row["group"])} for row in as_dicts(skewed)]
    for threshold, is_shuffled in (
        (dimension.size_bytes, False),
        (dimension.size_bytes - 1, True),
    ):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
            joined_df = dimension.attach_to(skewed)
            assert_same_rows(joined_df, expected)
            assert ("SortMergeJoin" in physical_plan(joined_df)) == is_shuffled
            rows_with_partition_id = joined_df.withColumn(
                "task", spark_partition_id()
            ).collect()
            assert (
                len({row.task for row in rows_with_partition_id if row.group == "hot"})
                > 1
            )


@pytest.mark.parametrize(
    ("setting", "size"), [("-1", -1), ("10MB", 10 << 20), ("1g", 1 << 30), ("77b", 77)]
)
def test_broadcast_threshold_parses_size_units(spark, setting, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_threshold(spark) == size


def test_scoring_without_broadcasts_or_ansi_mode(spark, awkward_dir):
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.ansi.enabled": "false"}):
        comparables_df = serving.request_comparables(spark, awkward_dir)
        assert_same_rows(
            comparables_df, run_sql(awkward_dir, serving_sql.COMPARABLE_PRICES)
        )


def get_clipping_outcomes(silver_rows: list[dict]) -> list[dict]:
    outcomes = []
    for locality, rows in brute_force.group_rows(silver_rows, "locality").items():
        inliers, num_rounds = brute_force.clip(column(rows, "price_per_sqft"))
        outcomes.append(
            {
                "locality": locality,
                "listing_count": len(rows),
                "kept_count": len(inliers),
                "rounds": num_rounds,
            }
            | {"min_price_per_sqft": min(inliers), "max_price_per_sqft": max(inliers)}
            | {"avg_price_per_sqft": statistics.fmean(inliers)}
        )
    return outcomes


def test_outlier_clipping(spark, data_dir):
    expected = get_clipping_outcomes(
        run_sql(data_dir, layers_sql.SILVER_ROWS).to_pylist()
    )
    assert_same_rows(market.unit_price_outlier_clipping(spark, data_dir), expected)


@pytest.mark.parametrize("max_rows_in_array", [0, 42])
def test_large_localities_are_clipped_by_distributed_passes(spark, max_rows_in_array):
    rng = random.Random(0)
    prices_by_locality = {
        None: [rng.lognormvariate(9, 0.4) for _ in range(300)],
        "shrinks below the limit": [
            *(100.0 + step for step in range(40)),
            1e3,
            1e4,
            1e5,
            1e6,
        ],
        "level": [0.1] * 70,
        "level but one": [*[0.1] * 70, 5.0],
        "single": [3.0],
    }
    rows = [
        (locality, price)
        for locality, prices in prices_by_locality.items()
        for price in prices
    ]
    silver_df = create_local_dataframe(
        spark, rows, "locality string, price_per_sqft double"
    )
    assert_same_rows(
        clip_unit_prices(silver_df, max_rows_in_array=max_rows_in_array),
        get_clipping_outcomes(as_dicts(silver_df)),
    )


def test_gate_replay(spark, data_dir):
    expected = brute_force.replay_gate(read_table_rows(data_dir, "training_runs"))
    assert_same_rows(registry.promotion_replay(spark, data_dir), expected, tolerance=0)


@pytest.mark.parametrize("runs_per_stretch", [1, 7])
def test_gate_replay_is_independent_of_chunk_size(spark, runs_per_stretch):
    rng = random.Random(0)
    rmse_by_model = {
        "noisy": [rng.uniform(100, 115) for _ in range(300)],
        "creeping": [100 * 1.015**step for step in range(50)],
        "improving": [200.0 - step for step in range(50)],
        "level": [100.0] * 20,
        "nonsense": [rng.uniform(5, 8) - step / 4 for step in range(200)],
    }
    runs = [
        samples.run(f"{model} {job}", rmse, job, model)
        for model, rmse_values in rmse_by_model.items()
        for job, rmse in enumerate(rmse_values)
    ]
    replayed_df = replay_gate(
        samples.create_df(spark, "training_runs", runs),
        runs_per_stretch=runs_per_stretch,
    )
    assert_same_rows(replayed_df, brute_force.replay_gate(runs), tolerance=0)
