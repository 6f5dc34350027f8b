"""Test that merges too large to broadcast shuffle only keys and the full rows they need to compare."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hearthline.operators import matching
from hearthline.operators.cleaning import conform_to_bronze_schema, to_silver
from hearthline.operators.upserts import label_changes, detect_silver_changes
from hearthline.sources.scratch import create_local_dataframe, materialize_columnar
from tests import samples
from tests.compare import column, settings


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


def count_shuffled_rows(executed_df: DataFrame, column_name: str) -> int:
    """Count the rows written by shuffles whose schema includes the given column."""
    total = 0
    stack = [executed_df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column_name in list(
            node.schema().fieldNames()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def test_label_changes_shuffles_few_full_rows(spark):
    merged_df = spark.range(3000).select(
        col("id").alias("house_id"), F.hex("id").alias("title")
    )
    change_type = when(col("house_id") % 3 == 1, "inserted").when(
        col("house_id") % 3 == 2, "updated"
    )
    labelled_df = label_changes(
        merged_df, merged_df.withColumn("change_type", change_type).dropna()
    )
    assert [row.change_type for row in sorted(labelled_df.collect())] == [
        "unchanged",
        "inserted",
        "updated",
    ] * 1000
    assert count_shuffled_rows(labelled_df, "title") < 300


@pytest.mark.parametrize(
    "threshold", ["-1", "10m"], ids=["crowded bitmap", "broadcast keys"]
)
def test_matching_is_exact_for_nulls_duplicates_and_wider_key_types(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(matching, "_MAX_PAGES", 1)
    left_keys = [None, None, 0, 1, *range(900)]
    right_keys = [None, None, 0, *range(0, 2000, 2)]
    left_df = create_local_dataframe(spark, zip(left_keys), "id int")
    right_df = create_local_dataframe(spark, zip(right_keys), "id bigint")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for join_fn, should_match in (
            (matching.matched, True),
            (matching.unmatched, False),
        ):
            expected = [key for key in left_keys if (key in right_keys) == should_match]
            assert sorted(
                column(join_fn(left_df, right_df, ["id"]), "id"), key=repr
            ) == sorted(expected, key=repr)


def test_only_listings_with_matching_keys_are_shuffled(spark):
    existing = samples.generate_listings(500)
    incoming = [
        *({**row, "city": "A"} for row in existing[:10]),
        *existing[10:20],
        *samples.generate_listings(500, seed=1),
    ]
    silver_dfs = (
        to_silver(conform_to_bronze_schema(samples.create_df(spark, "listings", rows)))
        for rows in (existing, incoming)
    )
    changes_df = detect_silver_changes(*map(materialize_columnar, silver_dfs))
    assert (
        sorted(row.change_type for row in changes_df.collect())
        == ["inserted"] * 500 + ["updated"] * 10
    )
    assert 40 <= count_shuffled_rows(changes_df, "title") < 200
