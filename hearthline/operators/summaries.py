"""Market summaries of the silver table, and approximate profiling statistics of the bronze table."""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    covar_pop,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from hearthline.functions.dates import utc_month
from hearthline.functions.features import distance_km
from hearthline.functions.statistics import pearson, has_multiple_values
from hearthline.operators.cleaning import listing_hash
from hearthline.operators.ordering import compute_exact_medians
from hearthline.sources.scratch import create_local_dataframe, materialize

# Number of localities in the market summary, and the attributes to correlate with price.
TOP_LOCALITIES = 30
CORRELATED_ATTRIBUTES = (
    "area",
    "bedroom_num",
    "bathroom_num",
    "balcony_num",
    "age",
    "total_floors",
)

TAIL_PER_MILLE = (1, 10, 250, 500, 750, 990, 999)
# The rank error of a quantile sketch is at most row count / accuracy.
TAIL_ACCURACY = 40_000
QUARTILE_ACCURACY = 400
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def top_localities(silver: DataFrame, count: int = TOP_LOCALITIES) -> DataFrame:
    """Return the top localities by listing count, with mean price, unit price and area. Ties are sorted by name."""
    return _compute_rounded_means(
        silver, "locality", ["price", "price_per_sqft", "area"]
    ).limit(count)


def by_property_type(silver: DataFrame) -> DataFrame:
    """Return the listing count, mean price and mean unit price per property type, by descending count."""
    return _compute_rounded_means(silver, "property_type", ["price", "price_per_sqft"])


def _compute_rounded_means(
    silver: DataFrame, group_column: str, measures: Sequence[str]
) -> DataFrame:
    means = [F.round(avg(name)).alias(f"avg_{name}") for name in measures]
    summary = silver.groupBy(group_column).agg(
        F.count("*").alias("listing_count"), *means
    )
    return summary.orderBy(desc("listing_count"), asc_nulls_last(group_column))


def correlations_with_price(
    silver: DataFrame, attributes: Sequence[str] = CORRELATED_ATTRIBUTES
) -> DataFrame:
    """Compute each attribute's Pearson correlation with price in a single pass, sorted strongest first."""
    correlations = [
        struct(
            lit(name).alias("feature"),
            pearson(col(name), col("price")).alias("correlation_with_price"),
        )
        for name in attributes
    ]
    summary = silver.agg(array(*correlations).alias("correlations")).select(
        inline("correlations")
    )
    return summary.orderBy(F.abs("correlation_with_price").desc_nulls_last(), "feature")


def summarize_by_distance_band(silver: DataFrame, band_km: int = 5) -> DataFrame:
    """Compute count, mean prices and exact median unit price by property type and distance band from the centre."""
    band = floor(distance_km(col("latitude"), col("longitude")) / band_km) * band_km
    banded = silver.withColumn("band_km", band.cast("int"))
    group_columns = ["band_km", "property_type"]
    means = banded.groupBy(*group_columns).agg(
        F.count("*").alias("listing_count"),
        avg("price").alias("avg_price"),
        avg("price_per_sqft").alias("avg_price_per_sqft"),
    )
    medians = compute_exact_medians(banded, group_columns, "price_per_sqft")
    return means.join(
        medians.select(*group_columns, col("median").alias("median_price_per_sqft")),
        group_columns,
    )


def fit_area_regressions(silver: DataFrame) -> DataFrame:
    """Fit a least-squares regression of price on area per non-null locality. The fit is null if area is constant."""
    area, price = col("area"), col("price")
    beta = when(
        has_multiple_values(price), try_divide(covar_pop(area, price), var_pop(area))
    ).otherwise(0.0)
    slope = when(has_multiple_values(area), beta)
    return (
        silver.filter(isnotnull("locality"))
        .groupBy("locality")
        .agg(
            F.count("*").alias("listing_count"),
            (avg(price) - slope * avg(area)).alias("intercept"),
            slope.alias("slope"),
            F.pow(pearson(area, price), 2).alias("r2"),
        )
    )


def estimate_unit_price_quartiles(silver: DataFrame) -> DataFrame:
    """Estimate unit price quartiles per locality. Each estimate is a value observed in that locality."""
    quartiles = percentile_approx(
        "price_per_sqft", [0.25, 0.5, 0.75], QUARTILE_ACCURACY
    )
    return silver.groupBy("locality").agg(
        F.count("*").alias("listing_count"),
        *[quartiles[index].alias(f"q{index + 1}") for index in range(3)],
    )


def estimate_tail_percentiles(
    bronze: DataFrame,
    columns: Sequence[str] = ("price", "area"),
    per_mille: Sequence[int] = TAIL_PER_MILLE,
) -> DataFrame:
    """Estimate column percentiles over both valid and invalid rows, to help choose outlier caps.

    At this accuracy each sketch takes megabytes. `approxQuantile` merges them with a tree aggregation, whereas a
    regular aggregate would send every partition's sketch to a single task.
    """
    values = materialize(bronze.select(*columns))
    counts = values.agg(*map(F.count, columns)).first()
    estimates = values.approxQuantile(
        list(columns), [level / 1000 for level in per_mille], 1 / TAIL_ACCURACY
    )
    rows = [
        (name, level, count, estimate)
        for name, count, column_estimates in zip(
            columns, counts, estimates, strict=True
        )
        for level, estimate in zip_longest(per_mille, column_estimates)
    ]
    schema = "column_name string, per_mille int, value_count bigint, estimate double"
    return create_local_dataframe(bronze.sparkSession, rows, schema)


def estimate_monthly_distinct_counts(valid_bronze: DataFrame) -> DataFrame:
    """Count rows and estimate distinct listings, distinct localities and cumulative distinct listings per UTC month."""
    locality_hash = when(isnotnull("locality"), xxhash64("locality"))
    monthly_sketches = valid_bronze.groupBy(
        utc_month(col("_ingested_at")).alias("ingest_month")
    ).agg(
        F.count("*").alias("valid_rows"),
        hll_sketch_agg(listing_hash(), DISTINCT_SKETCH_BITS).alias("listings"),
        hll_sketch_agg(locality_hash, DISTINCT_SKETCH_BITS).alias("localities"),
    )
    # The unpartitioned window is safe because it only processes one fixed-size sketch per month.
    cumulative_sketch = hll_union_agg("listings").over(Window.orderBy("ingest_month"))
    return monthly_sketches.select(
        "ingest_month",
        "valid_rows",
        hll_sketch_estimate("listings").alias("distinct_listings"),
        hll_sketch_estimate("localities").alias("distinct_localities"),
        hll_sketch_estimate(cumulative_sketch).alias("listings_to_date"),
    )
