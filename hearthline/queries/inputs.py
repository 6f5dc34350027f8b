"""Readers for a data folder's input tables, and shared setup for queries.

The folder holds one Parquet table `<name>.parquet` for each of:

- listings: raw listings with their lineage
- listing_files: an archive of listing CSV files (file_path, landed_at, csv_text)
- score_requests: homes to score (request_id, requested_at and the request columns)
- uploads: an archive of uploaded files of homes to score (upload_id, file_name, file_bytes)
- training_runs, model_versions, alias_events, saved_models: the model registry
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthline import tables
from hearthline.concurrency import run_concurrently, repartition_by_key
from hearthline.operators.cleaning import conform_to_bronze_schema, to_bronze, to_silver
from hearthline.operators.features import GOLD_SOURCE_COLUMNS, add_model_inputs
from hearthline.operators.localities import LocalityLookup
from hearthline.operators.requests import deduplicate_requests
from hearthline.plans.refresh import publish_silver, refresh_gold
from hearthline.plans.registry import Registry
from hearthline.schema import COORDINATE_COLUMNS, SILVER_COLUMNS
from hearthline.sources.landing import LandingFolder, UnpackedArchive
from hearthline.sources.namespace import Namespace
from hearthline.sources.scratch import materialize_columnar, new_scratch_folder
from hearthline.sources.uploads import upload_path

# The incremental and retraining jobs treat listings ingested before this cutoff as already stored, and the rest as new.
BACKLOG_END = datetime(2024, 10, 1, tzinfo=UTC)

# Two of the environments that share the registry. Scoring uses the production model.
PRODUCTION = "estate.prod"
STAGING = "estate.staging"

RUN_TABLES = (tables.TRAINING_RUNS, tables.MODEL_VERSIONS, tables.ALIAS_EVENTS)
MODEL_TABLES = (tables.MODEL_VERSIONS, tables.ALIAS_EVENTS, tables.SAVED_MODELS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "listings")


def is_backlog() -> Column:
    return col("_ingested_at") < lit(BACKLOG_END)


def build_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_bronze(read_listings(spark, data_dir))


def build_silver(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build silver, or only the given columns, as a lazy single-shuffle plan for queries that read it once."""
    return to_silver(
        conform_to_bronze_schema(read_listings(spark, data_dir)),
        columns or SILVER_COLUMNS,
    )


def materialize_silver(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the result of `build_silver` for queries that read it several times."""
    return materialize_columnar(build_silver(spark, data_dir, *columns))


def build_lookup(
    spark: SparkSession, data_dir: str, with_positions: bool = False
) -> LocalityLookup:
    return LocalityLookup.from_silver(
        build_silver(
            spark, data_dir, "locality", *(COORDINATE_COLUMNS if with_positions else ())
        )
    )


def build_listing_features(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> tuple[DataFrame, LocalityLookup]:
    """Return the listing features and their locality lookup.

    Includes the gold columns with missing values imputed, the request columns and `extra_columns` from silver.
    """
    silver = materialize_silver(spark, data_dir, *GOLD_SOURCE_COLUMNS, *extra_columns)
    lookup = LocalityLookup.from_silver(silver)
    return add_model_inputs(silver, lookup), lookup


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_requests(table(spark, data_dir, "score_requests"))


def read_archive(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with one file per row.

    Rows are expensive to process, so the table is repartitioned if it has too few partitions to use all cores.
    """
    files = table(spark, data_dir, name)
    needs_repartition = (
        files.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
    )
    return repartition_by_key(files, files.columns[0]) if needs_repartition else files


def to_listing_archive(files: DataFrame) -> DataFrame:
    """Convert listing_files rows to the schema that `UnpackedArchive.add` expects."""
    return files.select("file_path", col("csv_text").alias("file_bytes"))


def restore_listing_files(spark: SparkSession, data_dir: str) -> LandingFolder:
    """Restore the archived CSV files to a landing folder."""
    files = to_listing_archive(read_archive(spark, data_dir, "listing_files"))
    return UnpackedArchive(spark, new_scratch_folder(spark, "landing")).add(files)


def restore_uploads(uploads: DataFrame) -> LandingFolder:
    """Restore the given archived uploads to a landing folder."""
    spark = uploads.sparkSession
    files = uploads.withColumn(
        "file_path", upload_path(col("upload_id"), col("file_name"))
    )
    return UnpackedArchive(spark, new_scratch_folder(spark, "uploads")).add(files)


def namespace_with_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Namespace:
    """Create a namespace where the given input tables can be read and appended to without modifying the originals."""
    namespace = Namespace.scratch(spark, PRODUCTION)
    run_concurrently(
        spark,
        lambda name: namespace.link(name, table_path(data_dir, name)),
        table_names,
    )
    return namespace


def load_registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry(namespace_with_tables(spark, data_dir, *MODEL_TABLES))


def namespace_with_raw(spark: SparkSession, data_dir: str) -> Namespace:
    namespace = Namespace.scratch(spark)
    namespace.link(tables.RAW, table_path(data_dir, "listings"))
    return namespace


def namespace_with_silver(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Namespace:
    namespace = namespace_with_tables(spark, data_dir, *table_names)
    publish_silver(namespace, conform_to_bronze_schema(read_listings(spark, data_dir)))
    return namespace


def namespace_with_gold(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Namespace:
    namespace = namespace_with_silver(spark, data_dir, *table_names)
    refresh_gold(namespace)
    return namespace
