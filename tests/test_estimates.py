"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from hearthline.queries import layers_sql, market
from hearthline.queries.inputs_sql import WITH_INPUTS
from hearthline.schema import LISTING_KEY
from tests.brute_force import group_rows
from tests.compare import column, run_sql


def is_within_rank_error(
    estimate: float, sorted_values: list[float], quantile: float, relative_error: float
) -> bool:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_tail_percentiles(spark, data_dir):
    bronze = run_sql(data_dir, layers_sql.BRONZE_ROWS)
    rows = market.approx_price_percentiles(spark, data_dir).collect()
    assert len({(row.column_name, row.per_mille) for row in rows}) == len(rows) == 14
    for row in rows:
        values = sorted(bronze[row.column_name].drop_null().to_pylist())
        assert row.value_count == len(values)
        assert (
            is_within_rank_error(row.estimate, values, row.per_mille / 1000, 0.0001)
            if values
            else row.estimate is None
        )


def test_locality_quartiles(spark, data_dir):
    silver_by_locality = group_rows(
        run_sql(data_dir, layers_sql.SILVER_ROWS).to_pylist(), "locality"
    )
    rows = market.approx_locality_quartiles(spark, data_dir).collect()
    assert len(rows) == len(silver_by_locality)
    for locality, listing_count, *quartiles in rows:
        values = sorted(column(silver_by_locality[locality], "price_per_sqft"))
        assert listing_count == len(values) and quartiles == sorted(quartiles)
        assert all(
            is_within_rank_error(value, values, quartile / 4, 0.01)
            for quartile, value in enumerate(quartiles, 1)
        )


def test_monthly_distinct_counts(spark, data_dir):
    valid_listings = run_sql(
        data_dir,
        f"{WITH_INPUTS} SELECT *, date_trunc('month', _ingested_at)::DATE AS month FROM valid",
    )
    rows_by_month = group_rows(valid_listings.to_pylist(), "month")
    rows = sorted(market.approx_monthly_distincts(spark, data_dir).collect())
    assert [row.ingest_month for row in rows] == sorted(rows_by_month)

    cumulative_keys = set()
    for month, valid_row_count, *estimates in rows:
        keys = set(group_rows(rows_by_month[month], *LISTING_KEY))
        cumulative_keys |= keys
        exact_counts = (
            len(keys),
            len(set(column(rows_by_month[month], "locality")) - {None}),
            len(cumulative_keys),
        )
        assert valid_row_count == len(rows_by_month[month])
        assert all(
            abs(estimate - count) <= max(0.05 * count, 2)
            for estimate, count in zip(estimates, exact_counts)
        )
