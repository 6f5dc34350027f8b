"""Streaming jobs that update the medallion layers and the locality summary as listings arrive.

`raw` is a streaming DataFrame of raw listings, e.g. from `read_raw_stream`. See `batches.start` for `every`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hearthline import tables
from hearthline.errors import HearthlineError
from hearthline.functions.features import unit_price
from hearthline.operators.cleaning import (
    conform_to_bronze_schema,
    is_valid,
    add_ingest_timestamp,
)
from hearthline.plans.incremental import merge_into_silver
from hearthline.schema import LISTING_KEY
from hearthline.sources.csv_lines import records_of_lines
from hearthline.sources.landing import LandingFolder, estimate_small_file_tasks
from hearthline.sources.listing_files import listing_rows
from hearthline.sources.namespace import Namespace
from hearthline.sources.scratch import create_local_dataframe
from hearthline.streaming.batches import (
    add_to_totals,
    append_batch_idempotently,
    deduplicate_stream,
    start,
    filter_new_rows,
)
from hearthline.streaming.sources import FILE_SOURCE_OPTIONS, read_parquet_stream

_AVERAGED_COLUMNS = ("price", "price_per_sqft", "area")


def ingest_stream(
    namespace: Namespace, source: LandingFolder, every: str | None = None
) -> StreamingQuery:
    """Append the records of each new source CSV file to the raw table exactly once, regardless of file size."""
    if not namespace.exists(tables.RAW):
        empty_df = create_local_dataframe(
            namespace.spark, [], "file_path string, is_header boolean, record string"
        )
        staged = namespace.stage(
            tables.RAW, add_ingest_timestamp(listing_rows(empty_df))
        )
        namespace.tagged(streamed_into=staged.folder).publish(tables.RAW, staged)
    _get_raw_path_and_schema(namespace)

    def append_batch(lines_df: DataFrame, batch_id: int) -> None:
        # Coalesce because each task calls Python and writes a file, which costs more than reading its few dozen files.
        records_df = records_of_lines(
            lines_df.coalesce(estimate_small_file_tasks(lines_df))
        )
        append_batch_idempotently(
            namespace,
            tables.RAW,
            add_ingest_timestamp(listing_rows(records_df)),
            batch_id,
        )

    writer = source.new_lines(**FILE_SOURCE_OPTIONS).writeStream.foreachBatch(
        append_batch
    )
    return start(writer, namespace, tables.RAW, every)


def read_raw_stream(namespace: Namespace) -> DataFrame:
    """Stream the committed rows of the raw table written by `ingest_stream`."""
    return read_parquet_stream(namespace.spark, *_get_raw_path_and_schema(namespace))


def bronze_stream(
    namespace: Namespace, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Cast incoming listings to the bronze schema and append those not already in the table."""

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        namespace.append(
            tables.BRONZE,
            filter_new_rows(
                namespace,
                tables.BRONZE,
                conform_to_bronze_schema(batch_df),
                "_ingested_at",
            ),
        )

    return start(
        raw.writeStream.foreachBatch(append_batch), namespace, tables.BRONZE, every
    )


def silver_stream(
    namespace: Namespace, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge incoming listings into silver. The merge is idempotent, so replaying a batch has no effect."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_into_silver(namespace, batch_df)

    return start(
        raw.writeStream.foreachBatch(merge_batch), namespace, tables.SILVER, every
    )


def locality_summary_stream(
    namespace: Namespace, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the count and the average price, unit price and area of deduplicated listings per locality.

    All three measures derive from the listing key, so it doesn't matter which duplicate arrives first. The state store
    holds one small entry per listing, with the title replaced by its hash.
    """
    keys_df = (
        conform_to_bronze_schema(raw)
        .filter(is_valid())
        .select(*LISTING_KEY)
        .withColumn("title", unhex(sha2("title", 256)))
    )

    def add_averages(totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumns(
            {
                f"avg_{name}": col(f"sum_{name}") / col("listing_count")
                for name in _AVERAGED_COLUMNS
            }
        )

    def update_totals(new_listings_df: DataFrame, batch_id: int) -> None:
        increments_df = (
            new_listings_df.withColumn(
                "price_per_sqft", unit_price(col("price"), col("area"))
            )
            .groupBy("locality")
            .agg(
                count("*").alias("listing_count"),
                *[F.sum(name).alias(f"sum_{name}") for name in _AVERAGED_COLUMNS],
            )
        )
        add_to_totals(
            namespace,
            tables.LIVE_LOCALITY_SUMMARY,
            increments_df,
            "locality",
            batch_id,
            add_averages,
        )

    writer = (
        deduplicate_stream(keys_df, LISTING_KEY)
        .writeStream.outputMode("update")
        .foreachBatch(update_totals)
    )
    return start(writer, namespace, tables.LIVE_LOCALITY_SUMMARY, every)


def _get_raw_path_and_schema(namespace: Namespace) -> tuple[str, StructType]:
    snapshot = namespace.snapshot(tables.RAW)
    if snapshot.tags.get("streamed_into") != snapshot.folder:
        raise HearthlineError(
            f"the raw table of {namespace.root} was written by batch refreshes or compaction"
        )
    return snapshot.folder, snapshot.columns
