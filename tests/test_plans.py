"""Guard the physical plans of the highest-volume queries against scalability regressions."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from hearthline.operators.cleaning import to_silver
from hearthline.queries import inputs, layers, serving
from tests.compare import physical_plan, settings

# The JVM never JIT-compiles methods above this size, so they always run interpreted.
JIT_LIMIT_BYTES = 8_000


@pytest.fixture(autouse=True)
def final_plans(spark):
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "5000",
        },
    ):
        yield


def get_max_method_size(df: DataFrame) -> int:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", output.getvalue())))


def test_silver_deduplicates_before_its_only_shuffle(spark, small_dir):
    post_shuffle, pre_shuffle = physical_plan(
        inputs.build_silver(spark, small_dir)
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle and "Window" in post_shuffle
    assert pre_shuffle.count("RLIKE") == 2, "price and area are each parsed once"


def test_counting_listings_skips_sort_and_prunes_tie_breaker_columns(spark, small_dir):
    plan = physical_plan(inputs.build_silver(spark, small_dir, "locality"))
    assert "Sort" not in plan and "city" not in plan and "_source_file" not in plan


def test_validation_filters_are_pushed_down_to_bronze_scan(spark, small_dir):
    pushed_filters = physical_plan(
        to_silver(layers.bronze_refresh(spark, small_dir))
    ).partition("PushedFilters")[2]
    assert (
        "GreaterThan(price,0.0)" in pushed_filters
        and "In(property_type" in pushed_filters
    )


def test_scoring_runs_in_jvm_and_shuffles_only_to_deduplicate_retries(spark, small_dir):
    scored_df = serving.score_request_batch(spark, small_dir)
    plan = physical_plan(scored_df)
    assert "Python" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert get_max_method_size(scored_df) < JIT_LIMIT_BYTES
