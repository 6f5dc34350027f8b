"""Plausible unit price bounds for each locality, computed by iterative sigma clipping."""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    sort_array,
    stddev_samp,
    struct,
)

from hearthline.operators.dimension import Dimension
from hearthline.sources.scratch import materialize
from hearthline.workers import enable_pickle_by_value

SIGMA_THRESHOLD = 3.0
# A locality with at most this many rows fits in one array, under a megabyte.
MAX_ROWS_IN_ARRAY = 100_000

_CLIP_RESULT_SCHEMA = (
    "listed bigint, kept bigint, drops int, low double, high double, mean double"
)


def clip_unit_prices(
    silver_df: DataFrame, max_rows_in_array: int = MAX_ROWS_IN_ARRAY
) -> DataFrame:
    """Iteratively drop rows more than three sample standard deviations from their locality's mean unit price.

    Returns the row counts before and after, the number of iterations that dropped rows, and the range and mean of the
    remaining prices. Localities with at most `max_rows_in_array` rows run all iterations in one task. Larger ones
    take one distributed pass per iteration.
    """
    # Wrap the locality in a struct to make the join key null-safe.
    prices_df = silver_df.select(
        struct("locality").alias("group"), col("price_per_sqft").alias("value")
    )
    stats_df = _compute_group_stats(prices_df, "group").withColumn(
        "listed", col("kept")
    )
    large_groups = Dimension.of(
        stats_df.filter(col("listed") > max_rows_in_array), ["group"]
    )
    if large_groups.is_empty:
        results_df = _clip_in_arrays(prices_df)
    else:
        joined_df = large_groups.attach_to(prices_df)
        large_results_df = _clip_iteratively(
            materialize(
                joined_df.filter(isnotnull("listed")).select(*prices_df.columns)
            ),
            large_groups,
        )
        results_df = _clip_in_arrays(joined_df.filter(isnull("listed"))).unionByName(
            large_results_df
        )
    return results_df.select(
        "group.locality",
        col("listed").alias("listing_count"),
        col("kept").alias("kept_count"),
        col("drops").alias("rounds"),
        col("low").alias("min_price_per_sqft"),
        col("high").alias("max_price_per_sqft"),
        col("mean").alias("avg_price_per_sqft"),
    )


def _compute_group_stats(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("kept"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        avg("value").alias("mean"),
        (SIGMA_THRESHOLD * stddev_samp("value")).alias("reach"),
    )


def _clip_iteratively(df: DataFrame, groups: Dimension) -> DataFrame:
    """Sigma-clip large groups with one distributed pass per iteration.

    A group's remaining values always form a contiguous range, so each pass only narrows bounds and rewrites no rows.
    """

    def is_inlier(name: str) -> Column:
        return F.abs(col(name) - col("mean")) <= col("reach")

    has_converged = (col("low") == col("high")) | (is_inlier("low") & is_inlier("high"))
    in_next_pass = (
        ~has_converged
        & col("value").between(col("low"), col("high"))
        & is_inlier("value")
    )
    converged_dfs = []
    for iteration in count():
        converged_dfs.append(
            groups.rows.filter(has_converged)
            .withColumn("drops", lit(iteration))
            .drop("reach")
        )
        groups = Dimension.of(
            _compute_group_stats(
                groups.attach_to(df).filter(in_next_pass), "group", "listed"
            ),
            ["group"],
        )
        if groups.is_empty:
            return reduce(DataFrame.unionByName, converged_dfs)


def _clip_in_arrays(df: DataFrame) -> DataFrame:
    enable_pickle_by_value()
    groups_df = df.groupBy("group").agg(
        sort_array(collect_list("value")).alias("values")
    )
    clipped_df = groups_df.select(
        "group", arrow_udf(_clip_batch, _CLIP_RESULT_SCHEMA)("values").alias("outcome")
    )
    return clipped_df.select("group", "outcome.*")


def _clip_batch(groups: pa.Array) -> pa.Array:
    """Apply vectorized sigma clipping to all groups in an Arrow batch."""
    values = groups.flatten().to_numpy()
    initial_counts = counts = groups.value_lengths().to_numpy().astype(np.int64)
    iterations = np.zeros(len(groups), np.int32)
    while True:
        offsets = counts.cumsum() - counts
        low, high, total = (
            ufunc.reduceat(values, offsets)
            for ufunc in (np.minimum, np.maximum, np.add)
        )
        deviation = np.abs(values - np.repeat(total / counts, counts))
        threshold = SIGMA_THRESHOLD * np.sqrt(
            np.add.reduceat(deviation**2, offsets) / np.maximum(counts - 1, 1)
        )
        is_outlier = deviation > np.repeat(
            np.where(low < high, threshold, np.inf), counts
        )
        if not is_outlier.any():
            result = {
                "listed": initial_counts,
                "kept": counts,
                "drops": iterations,
                "low": low,
                "high": high,
                "mean": total / counts,
            }
            return pa.StructArray.from_arrays(list(result.values()), list(result))
        outlier_counts = np.add.reduceat(is_outlier, offsets, dtype=np.int64)
        values, counts, iterations = (
            values[~is_outlier],
            counts - outlier_counts,
            iterations + (outlier_counts > 0),
        )
