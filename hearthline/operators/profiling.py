"""Feature profiling: summary statistics, correlations, drift and training-serving skew."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from hearthline.functions.statistics import pearson
from hearthline.operators.localities import LocalityLookup
from hearthline.operators.ordering import compute_exact_medians, add_running_totals
from hearthline.operators.requests import build_model_inputs
from hearthline.schema import (
    GOLD_COLUMNS,
    LISTING_KEY,
    MODEL_INPUTS,
    NUMERIC_FEATURES,
    REQUEST_COLUMNS,
)
from hearthline.sources.scratch import create_local_dataframe

GOLD_MEASURES = tuple(
    name for name in GOLD_COLUMNS if name not in ("house_id", "property_type")
)


def profile_columns(df: DataFrame, columns: Sequence[str] = GOLD_MEASURES) -> DataFrame:
    """Compute counts, range, mean, population standard deviation and exact median for each numeric column."""
    values_df = _unpivot(df, columns)
    stats_df = values_df.groupBy("column").agg(
        count("value").alias("value_count"),
        count_if(isnull("value")).alias("null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        stddev_pop("value").alias("stddev_value"),
    )
    medians_df = compute_exact_medians(values_df, ["column"], "value").select(
        "column", col("median").alias("median_value")
    )
    profiles_df = _attach_column_names(
        stats_df.join(medians_df, "column", "left"), columns, "column_name"
    )
    return profiles_df.fillna(0, ["value_count", "null_count"])


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str] = GOLD_MEASURES
) -> DataFrame:
    """Compute the Pearson correlation of each column pair in one pass, using rows where both are non-null."""
    names = sorted(columns)
    num_columns = len(names)
    cells = [i * num_columns + j for i, j in combinations(range(num_columns), 2)]
    x_index = floor(col("cell") / num_columns).cast("int")
    y_index = col("cell") % num_columns
    pairs_df = df.select(_to_double_array(names).alias("values")).select(
        "values", explode(lit(cells)).alias("cell")
    )
    correlations_df = (
        pairs_df.select(
            "cell", get("values", x_index).alias("x"), get("values", y_index).alias("y")
        )
        .filter(isnotnull("x") & isnotnull("y"))
        .groupBy("cell")
        .agg(
            count("*").alias("pair_count"),
            pearson(col("x"), col("y")).alias("correlation"),
        )
    )
    labels = [
        (cell, names[cell // num_columns], names[cell % num_columns]) for cell in cells
    ]
    matrix_df = create_local_dataframe(
        df.sparkSession, labels, "cell int, feature_a string, feature_b string"
    )
    return (
        matrix_df.join(correlations_df, "cell", "left")
        .drop("cell")
        .fillna(0, ["pair_count"])
    )


def compute_feature_drift(
    training_df: DataFrame,
    requests_df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Compute each feature's count and mean in both datasets and its exact two-sample Kolmogorov-Smirnov statistic."""
    datasets = ["training", "request"]
    values_df = _unpivot(training_df, features).withColumn("side", lit("training"))
    values_df = values_df.unionByName(
        _unpivot(requests_df, features).withColumn("side", lit("request"))
    )
    frequencies_df = (
        values_df.filter(isnotnull("value"))
        .groupBy("column", "value")
        .agg(*[count_if(col("side") == name).alias(name) for name in datasets])
    )
    training_cdf, request_cdf = (
        try_divide(f"{name}_so_far", f"{name}_total") for name in datasets
    )
    drift_df = (
        add_running_totals(frequencies_df, ["column"], ["value"], datasets)
        .groupBy("column")
        .agg(
            *[F.sum(name).alias(f"{name}_count") for name in datasets],
            *[
                try_divide(F.sum(col("value") * col(name)), F.sum(name)).alias(
                    f"{name}_mean"
                )
                for name in datasets
            ],
            F.max(F.abs(training_cdf - request_cdf)).alias("max_gap"),
        )
    )
    return _attach_column_names(drift_df, features, "feature").fillna(
        0, [f"{name}_count" for name in datasets]
    )


def find_serving_mismatches(
    silver_df: DataFrame, gold_df: DataFrame, lookup: LocalityLookup
) -> DataFrame:
    """Return one row per listing and model input whose serving value differs from the value stored in gold."""
    requests_df = silver_df.select(
        "house_id", struct(*LISTING_KEY).alias("listing"), *REQUEST_COLUMNS
    )
    serving_df = build_model_inputs(requests_df, lookup, "house_id", "listing")
    joined_df = serving_df.join(
        gold_df.select("house_id", struct(*MODEL_INPUTS).alias("gold")),
        "house_id",
        "left",
    )

    def compare_feature(name: str) -> Column:
        gold_value = col("gold")[name]
        serving_value = col(name)
        numeric_values = [
            value if name in NUMERIC_FEATURES else lit(None)
            for value in (gold_value, serving_value)
        ]
        mismatch = struct(
            lit(name).alias("feature"),
            numeric_values[0].cast("double").alias("gold_value"),
            numeric_values[1].cast("double").alias("serving_value"),
        )
        return when(~gold_value.eqNullSafe(serving_value), mismatch)

    mismatched_df = joined_df.filter(~struct(*MODEL_INPUTS).eqNullSafe(col("gold")))
    return mismatched_df.select(
        "listing.*", inline(array_compact(array(*map(compare_feature, MODEL_INPUTS))))
    )


def _to_double_array(columns: Sequence[str]) -> Column:
    return array(*[col(name).cast("double") for name in columns])


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per value, identified by its index in `columns`."""
    return df.select(posexplode(_to_double_array(columns)).alias("column", "value"))


def _attach_column_names(
    results_df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Replace column indices with names, including a row for each column that had no values."""
    names_df = create_local_dataframe(
        results_df.sparkSession,
        enumerate(columns),
        f"column int, {output_column} string",
    )
    return names_df.join(results_df, "column", "left").drop("column")
