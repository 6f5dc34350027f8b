"""Backfill the streaming jobs from the input tables.

Rows arrive out of order in several batches, and the job is restarted for each batch. Every function returns the
final state of its job's sink table.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthline import tables
from hearthline.queries import inputs
from hearthline.sources.landing import UnpackedArchive
from hearthline.sources.namespace import Namespace
from hearthline.sources.scratch import new_scratch_folder
from hearthline.streaming.listings import (
    bronze_stream,
    ingest_stream,
    locality_summary_stream,
    silver_stream,
)
from hearthline.streaming.requests import (
    request_monitor_stream,
    scoring_stream,
    upload_scoring_stream,
)
from hearthline.streaming.sources import (
    REPLAY_BATCHES,
    replay_batch_number,
    replay_table,
)


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a landing folder and append each new CSV file to the raw table exactly once."""
    namespace = Namespace.scratch(spark)
    landing = UnpackedArchive(spark, new_scratch_folder(spark, "landing"))
    files = inputs.table(spark, data_dir, "listing_files")
    for batch_number in range(REPLAY_BATCHES):
        landing.add(
            inputs.to_listing_archive(
                files.filter(replay_batch_number() == batch_number)
            )
        )
        ingest_stream(namespace, landing).awaitTermination()
    return namespace.read(tables.RAW).drop("_ingested_at")


def stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming raw listings and append them to bronze, deduplicating across batches."""
    namespace = Namespace.scratch(spark)
    replay_table(
        inputs.read_listings(spark, data_dir), lambda raw: bronze_stream(namespace, raw)
    )
    return namespace.read(tables.BRONZE)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the silver table from a stream of raw listings."""
    namespace = Namespace.scratch(spark)
    replay_table(
        inputs.read_listings(spark, data_dir), lambda raw: silver_stream(namespace, raw)
    )
    return namespace.read(tables.SILVER)


def stream_locality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain listing counts and mean prices per locality from a stream of raw listings."""
    namespace = Namespace.scratch(spark)
    replay_table(
        inputs.read_listings(spark, data_dir),
        lambda raw: locality_summary_stream(namespace, raw),
    )
    summary = namespace.read(tables.LIVE_LOCALITY_SUMMARY)
    return summary.select(
        "locality", "listing_count", "avg_price", "avg_price_per_sqft", "avg_area"
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming requests with the champion, writing exactly one prediction per request despite retries."""
    namespace = inputs.namespace_with_tables(spark, data_dir, *inputs.MODEL_TABLES)
    lookup = inputs.build_lookup(spark, data_dir)
    replay_table(
        inputs.table(spark, data_dir, "score_requests"),
        lambda stream: scoring_stream(namespace, stream, lookup),
    )
    return namespace.read(tables.LIVE_PREDICTIONS)


def stream_score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming uploads and record a receipt for each, so an invalid file never fails the stream."""
    namespace = inputs.namespace_with_tables(spark, data_dir, *inputs.MODEL_TABLES)
    lookup = inputs.build_lookup(spark, data_dir)
    replay_table(
        inputs.table(spark, data_dir, "uploads"),
        lambda stream: upload_scoring_stream(namespace, stream, lookup),
    )
    return namespace.read(tables.UPLOAD_RECEIPTS)


def stream_request_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily counts of total, out-of-bounds, incomplete and unknown-locality requests."""
    namespace = Namespace.scratch(spark)
    lookup = inputs.build_lookup(spark, data_dir)
    requests = inputs.table(spark, data_dir, "score_requests")
    replay_table(
        requests, lambda stream: request_monitor_stream(namespace, stream, lookup)
    )
    return namespace.read(tables.REQUEST_MONITOR)
