"""Lookup table of listing counts and mean coordinates by locality."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, count, lit, median

from hearthline.operators.dimension import Dimension, size_in_bytes
from hearthline.schema import COORDINATE_COLUMNS
from hearthline.sources.scratch import materialize


def summarize_localities(silver_df: DataFrame) -> DataFrame:
    """Return the listing count and the mean of each available coordinate column per exact locality, including null.

    Coordinates are only needed to impute missing ones; features and pricing use just the counts.
    """
    means = [
        avg(axis).alias(f"avg_{axis}")
        for axis in COORDINATE_COLUMNS
        if axis in silver_df.columns
    ]
    return silver_df.groupBy("locality").agg(
        count("*").alias("locality_listing_count"), *means
    )


def median_listing_count() -> Column:
    """Return an aggregate expression for the exact median listing count across localities, truncated to an integer.

    Spark's median keeps one counter per distinct value. Counts that sum to n listings have fewer than sqrt(2n)
    distinct values, so the aggregation buffer stays small at any scale.
    """
    return median("locality_listing_count").cast("bigint")


@dataclass(frozen=True)
class LocalityLookup:
    """The locality summary as a joinable dimension, with a fallback listing count for unknown localities."""

    dimension: Dimension
    median_count: int | None

    @classmethod
    def from_silver(cls, silver_df: DataFrame) -> "LocalityLookup":
        return cls.from_summary(materialize(summarize_localities(silver_df)))

    @classmethod
    def from_summary(cls, summary_df: DataFrame) -> "LocalityLookup":
        """Build the lookup from a materialized result of `summarize_localities`."""
        size_bytes, median_count = summary_df.agg(
            size_in_bytes(summary_df), median_listing_count()
        ).first()
        return cls(Dimension(summary_df, ["locality"], size_bytes), median_count)

    @property
    def summary(self) -> DataFrame:
        return self.dimension.rows

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Left join the summary columns onto `df`. They are null for a null or unknown locality."""
        return self.dimension.attach_to(df)

    def fill_count(self, df: DataFrame) -> DataFrame:
        """Replace a null locality_listing_count with the median count."""
        fallback = lit(self.median_count).cast("bigint")
        return df.withColumn(
            "locality_listing_count", coalesce("locality_listing_count", fallback)
        )
