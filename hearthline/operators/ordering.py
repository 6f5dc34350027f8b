"""Running totals, ranks and exact medians within groups of any size.

A window sorts each group in one task, and Spark's exact percentile holds each group in one task's memory. These
operators use evenly sized range partitions instead, and exchange only per-partition subtotals between tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
)

from hearthline.sources.scratch import materialize


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add each group's inclusive running total `<name>_so_far` and overall total `<name>_total` for `sum_columns`.

    `order_by` must be unique within a group. Otherwise tied rows share a partition and their order is undefined.
    """
    # Range boundaries are sampled, so materialize to keep the partitions stable across the two reads below.
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn("_group", struct(*group_by))

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
        .select(
            "_group",
            "_slice",
            count("*").over(group_window).alias("_slices"),
            *[
                F.sum(name).over(preceding_window).alias(f"_{name}_before")
                for name in sum_columns
            ],
            *[
                F.sum(name).over(group_window).alias(f"_{name}_overall")
                for name in sum_columns
            ],
        )
        .filter(col("_slices") > 1)
    )

    partition_window = Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for name in sum_columns:
        totals.append(
            (
                coalesce(f"_{name}_before", lit(0)) + F.sum(name).over(running_window)
            ).alias(f"{name}_so_far")
        )
        totals.append(
            coalesce(f"_{name}_overall", F.sum(name).over(total_window)).alias(
                f"{name}_total"
            )
        )
    return partitioned_df.join(
        broadcast(offsets_df), ["_group", "_slice"], "left"
    ).select(*df.columns, *totals)


def add_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `place`, the 1-based row number within each group."""
    numbered_df = add_running_totals(
        df.withColumn("_row", lit(1)), group_by, order_by, ["_row"]
    )
    return numbered_df.select(
        *df.columns, col("_row_so_far").cast("int").alias("place")
    )


def compute_exact_medians(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Return the group columns, `value_count` and `median` (the mean of the two middle values for an even count).

    Nulls are ignored, and groups with only nulls are omitted. Values are aggregated into frequencies before sorting.
    """
    frequencies_df = (
        df.filter(isnotnull(value_column)).groupBy(*group_by, value_column).count()
    )
    cumulative_df = add_running_totals(
        frequencies_df, group_by, [value_column], ["count"]
    )
    running_count = col("count_so_far")
    total = col("count_total")
    is_middle_value = (2 * running_count >= total) & (
        2 * (running_count - col("count")) <= total
    )
    return (
        cumulative_df.filter(is_middle_value)
        .groupBy(*group_by)
        .agg(
            F.max(total).alias("value_count"),
            (F.min(value_column) / 2 + F.max(value_column) / 2).alias("median"),
        )
    )
