"""Test that queries expressible in SQL match their reference SQL on real, edge-case and empty tables."""

import pytest

from hearthline.queries import (
    layers,
    layers_sql,
    market,
    quality,
    registry,
    streams,
)
from tests.compare import assert_same_rows, column, run_sql

DEFINITIONS_WITHOUT_IDS = {
    layers.silver_refresh: layers_sql.SILVER_ROWS,
    layers.gold_refresh: layers_sql.GOLD_ROWS,
    streams.stream_silver_upsert: layers_sql.SILVER_ROWS,
}


@pytest.mark.parametrize("query", DEFINITIONS_WITHOUT_IDS)
def test_layer_matches_reference_sql_and_has_unique_ids(spark, data_dir, query):
    actual = query(spark, data_dir).toArrow()
    assert_same_rows(
        actual.drop_columns("house_id"),
        run_sql(data_dir, DEFINITIONS_WITHOUT_IDS[query]),
        tolerance=0,
    )
    assert len(set(column(actual, "house_id")) - {None}) == actual.num_rows
