"""Build and update the raw, bronze, silver and gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from hearthline import tables
from hearthline.operators.upserts import label_changes
from hearthline.plans import refresh
from hearthline.plans.incremental import merge_into_gold, merge_into_silver
from hearthline.queries import inputs
from hearthline.schema import LISTING_COLUMNS
from hearthline.sources.namespace import Namespace


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed CSV files into the raw table as strings, recording each row's source file."""
    return refresh.ingest(
        Namespace.scratch(spark), inputs.restore_listing_files(spark, data_dir)
    ).drop("_ingested_at")


def raw_ingest_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with a schema inferred from all values; return each row's column types, string and numeric values."""
    raw = refresh.ingest(
        Namespace.scratch(spark),
        inputs.restore_listing_files(spark, data_dir),
        infer_types=True,
    )
    dtypes = dict(raw.select(*LISTING_COLUMNS).dtypes)
    return raw.select(
        "_source_file",
        lit(list(dtypes.values())).alias("column_types"),
        array(*[name for name in dtypes if dtypes[name] == "string"])
        .cast("array<string>")
        .alias("texts"),
        array(*[name for name in dtypes if dtypes[name] != "string"])
        .cast("array<double>")
        .alias("numbers"),
    )


def bronze_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze by trimming and casting the raw listings and dropping exact duplicates."""
    return refresh.refresh_bronze(inputs.namespace_with_raw(spark, data_dir))


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze, then silver: one valid row per listing, with a recomputed unit price and an ID."""
    namespace = inputs.namespace_with_raw(spark, data_dir)
    refresh.refresh_bronze(namespace)
    return refresh.refresh_silver(namespace)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the feature table that price models train on, keyed by house_id."""
    return refresh.refresh_gold(inputs.namespace_with_silver(spark, data_dir))


def files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the landed CSV files through all four layers and return the published feature table."""
    namespace = Namespace.scratch(spark)
    refresh.refresh_tables(
        namespace, inputs.restore_listing_files(spark, data_dir), only=refresh.LAYERS
    )
    return namespace.read(tables.GOLD)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog into silver, upsert the newer listings and label each row with its change type."""
    namespace = Namespace.scratch(spark)
    raw = inputs.read_listings(spark, data_dir)
    merge_into_silver(namespace, raw.filter(inputs.is_backlog()))
    changes = merge_into_silver(namespace, raw.filter(~inputs.is_backlog()))
    return label_changes(namespace.read(tables.SILVER), changes)


def gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold for the backlog and upsert newer listings, updating existing rows whose locality count grew."""
    namespace = Namespace.scratch(spark)
    raw = inputs.read_listings(spark, data_dir)
    merge_into_silver(namespace, raw.filter(inputs.is_backlog()))
    refresh.refresh_gold(namespace)
    merge_into_silver(namespace, raw.filter(~inputs.is_backlog()))
    changes = merge_into_gold(namespace)
    gold = label_changes(namespace.read(tables.GOLD), changes)
    listing_details = namespace.read(tables.SILVER).select(
        "house_id", "title", "locality"
    )
    return gold.join(listing_details, "house_id").select(
        "title", "locality", *gold.columns
    )
