"""Streaming jobs that score and monitor incoming requests and uploads.

The champion model and the locality lookup are fixed when a stream starts; restart it to pick up a newly promoted
model. See `batches.start` for `every`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from hearthline import tables
from hearthline.concurrency import repartition_by_key
from hearthline.functions.dates import utc_day
from hearthline.operators.localities import LocalityLookup
from hearthline.operators.requests import validate_request_values, price
from hearthline.plans.registry import Registry
from hearthline.plans.scoring import score_upload_rows
from hearthline.sources.namespace import Namespace
from hearthline.sources.scratch import materialize_columnar
from hearthline.sources.uploads import build_intake_report, parse_uploads
from hearthline.streaming.batches import (
    add_to_totals,
    append_batch_idempotently,
    deduplicate_stream,
    start,
    filter_new_rows,
)


def scoring_stream(
    namespace: Namespace,
    requests_df: DataFrame,
    lookup: LocalityLookup,
    model_name: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append one prediction per request_id, along with the model version. Retries are idempotent."""
    champion = Registry(namespace).load(model_name)

    def score_batch(batch_df: DataFrame, _batch_id: int) -> None:
        unscored_df = filter_new_rows(
            namespace,
            tables.LIVE_PREDICTIONS,
            batch_df,
            "requested_at",
            key="request_id",
        )
        predictions_df = price(unscored_df, lookup, champion.model).select(
            "request_id",
            "requested_at",
            lit(champion.version).cast("bigint").alias("version"),
            "predicted_price",
        )
        namespace.append(tables.LIVE_PREDICTIONS, predictions_df)

    return start(
        requests_df.writeStream.foreachBatch(score_batch),
        namespace,
        tables.LIVE_PREDICTIONS,
        every,
    )


def upload_scoring_stream(
    namespace: Namespace,
    uploads: DataFrame,
    lookup: LocalityLookup,
    model_name: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each upload's predictions, then its receipt. Invalid files get a receipt with an error status."""
    champion = Registry(namespace).load(model_name)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize_columnar(
            parse_uploads(repartition_by_key(batch_df, "upload_id"))
        )
        predictions_df = materialize_columnar(
            score_upload_rows(parsed_df, lookup, champion.model).drop("as_written")
        )
        append_batch_idempotently(
            namespace, tables.LIVE_UPLOAD_PREDICTIONS, predictions_df, batch_id
        )
        totals_df = predictions_df.groupBy("upload_id").agg(
            count("*").alias("row_count"),
            count("predicted_price").alias("priced_rows"),
            F.sum("predicted_price").alias("total_predicted_price"),
        )
        receipts_df = (
            build_intake_report(parsed_df)
            .select("upload_id", "status")
            .join(totals_df, "upload_id", "left")
        )
        append_batch_idempotently(
            namespace,
            tables.UPLOAD_RECEIPTS,
            receipts_df.fillna(0, ["row_count", "priced_rows"]),
            batch_id,
        )

    return start(
        uploads.writeStream.foreachBatch(score_batch),
        namespace,
        tables.UPLOAD_RECEIPTS,
        every,
    )


def request_monitor_stream(
    namespace: Namespace,
    requests_df: DataFrame,
    lookup: LocalityLookup,
    every: str | None = None,
) -> StreamingQuery:
    """Count deduplicated requests per UTC day: total, flagged, incomplete and unknown locality.

    A request is flagged if it is out of bounds or its locality is unknown. State is keyed on request_id. Values are
    validated first, so each entry holds only a day, a locality and two flags.
    """

    def update_totals(new_requests_df: DataFrame, batch_id: int) -> None:
        is_unknown_locality = isnull("locality_listing_count")
        increments_df = (
            lookup.attach_to(new_requests_df)
            .groupBy("request_day")
            .agg(
                count("*").alias("request_count"),
                count_if(~col("in_bounds") | is_unknown_locality).alias("flagged"),
                count_if(~col("is_complete") | lit(lookup.median_count is None)).alias(
                    "incomplete"
                ),
                count_if(is_unknown_locality).alias("unknown_locality"),
            )
        )
        add_to_totals(
            namespace, tables.REQUEST_MONITOR, increments_df, "request_day", batch_id
        )

    dated_df = requests_df.withColumn("request_day", utc_day(col("requested_at")))
    validated_df = validate_request_values(dated_df, "request_id", "request_day")
    writer = (
        deduplicate_stream(validated_df, ["request_id"])
        .writeStream.outputMode("update")
        .foreachBatch(update_totals)
    )
    return start(writer, namespace, tables.REQUEST_MONITOR, every)
